"""Jobs that keep URLs and links working after the migration."""

from rehome.addresses.links import (
    find_broken_links,
    rank_nodes_by_links,
    rewrite_internal_links,
)
from rehome.addresses.names import (
    build_redirect_map,
    make_category_slugs_unique,
    make_post_names_unique,
    resolve_alias_chains,
)

__all__ = [
    "build_redirect_map",
    "find_broken_links",
    "make_category_slugs_unique",
    "make_post_names_unique",
    "rank_nodes_by_links",
    "resolve_alias_chains",
    "rewrite_internal_links",
]
