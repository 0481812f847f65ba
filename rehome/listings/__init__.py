"""Serving tables for the new site's search and listing pages."""

from rehome.listings.categories import (
    category_cooccurrence,
    deadline_calendar,
    related_posts,
    top_awards_per_category,
)
from rehome.listings.search import (
    export_search_catalog,
    facet_counts,
    majors_with_others,
    search_listings,
)

__all__ = [
    "category_cooccurrence",
    "deadline_calendar",
    "export_search_catalog",
    "facet_counts",
    "majors_with_others",
    "related_posts",
    "search_listings",
    "top_awards_per_category",
]
