"""Previews that run individual migration steps in isolation over a full source table.

When a target row looks wrong, use these to inspect a step's output and trace the problem to the source data
or the configuration. Previews never read from or write to a target.
"""

from rehome.previews.attributes import (
    attributes_with_cut_expiry,
    attributes_with_labels,
    attributes_without_blanks,
    class_attributes,
    cut_deadlines,
    decoded_classes,
    decoded_majors,
    degree_attributes,
    label_attributes,
    latest_major_rows,
    major_attributes,
    post_attributes,
    stated_majors,
    unpivoted_versions,
)
from rehome.previews.links import (
    distinct_links,
    link_rows_per_term,
    links_rewritten_in_place,
    matched_degree_words,
    numbered_links,
    repeated_links,
    resolved_labels,
    term_counts,
    term_relationships,
)
from rehome.previews.posts import (
    alias_basenames,
    cleaned_bodies,
    current_texts,
    newest_revisions,
    node_dates,
    node_names,
    node_statuses,
    post_headers,
    selected_nodes,
    source_rows,
    undated_aliases,
)
from rehome.previews.terms import (
    categories_with_degree_slugs,
    category_slugs,
    category_taxonomy,
    category_terms,
    class_vocabulary,
    degree_vocabulary,
    fitted_terms,
    major_vocabulary,
    overwritten_terms,
    short_named_terms,
    standing_slugs,
    standing_taxonomy_ids,
    standing_terms_with_degrees,
    terms_named_like_majors,
    used_terms,
)

__all__ = [
    "alias_basenames",
    "attributes_with_cut_expiry",
    "attributes_with_labels",
    "attributes_without_blanks",
    "categories_with_degree_slugs",
    "category_slugs",
    "category_taxonomy",
    "category_terms",
    "class_attributes",
    "class_vocabulary",
    "cleaned_bodies",
    "current_texts",
    "cut_deadlines",
    "decoded_classes",
    "decoded_majors",
    "degree_attributes",
    "degree_vocabulary",
    "distinct_links",
    "fitted_terms",
    "label_attributes",
    "latest_major_rows",
    "link_rows_per_term",
    "links_rewritten_in_place",
    "major_attributes",
    "major_vocabulary",
    "matched_degree_words",
    "newest_revisions",
    "node_dates",
    "node_names",
    "node_statuses",
    "numbered_links",
    "overwritten_terms",
    "post_attributes",
    "post_headers",
    "repeated_links",
    "resolved_labels",
    "selected_nodes",
    "short_named_terms",
    "source_rows",
    "standing_slugs",
    "standing_taxonomy_ids",
    "standing_terms_with_degrees",
    "stated_majors",
    "term_counts",
    "term_relationships",
    "terms_named_like_majors",
    "undated_aliases",
    "unpivoted_versions",
    "used_terms",
]
