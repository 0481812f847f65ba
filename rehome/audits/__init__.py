"""Data quality checks and profiling jobs to run on the source before the migration."""

from rehome.audits.collations import compare_name_collations
from rehome.audits.integrity import (
    find_key_violations,
    find_orphan_references,
    find_taxonomy_name_clashes,
    find_version_drift,
    lookup_single_parent,
)
from rehome.audits.keys import discover_source_keys, discover_source_references
from rehome.audits.markup import find_empty_markup
from rehome.audits.profiles import (
    approx_body_size_quantiles,
    approx_heavy_keys,
    approx_source_cardinalities,
    profile_sources,
)
from rehome.audits.reconciliation import (
    filter_spam_terms,
    list_authors_to_create,
    reconcile_category_links,
    reconcile_nodes,
)
from rehome.audits.sampling import sample_posts_for_review
from rehome.audits.spelling import find_similar_term_names
from rehome.audits.values import audit_unknown_codes, validate_attributes

__all__ = [
    "approx_body_size_quantiles",
    "approx_heavy_keys",
    "approx_source_cardinalities",
    "audit_unknown_codes",
    "compare_name_collations",
    "discover_source_keys",
    "discover_source_references",
    "filter_spam_terms",
    "find_empty_markup",
    "find_key_violations",
    "find_orphan_references",
    "find_similar_term_names",
    "find_taxonomy_name_clashes",
    "find_version_drift",
    "list_authors_to_create",
    "lookup_single_parent",
    "profile_sources",
    "reconcile_category_links",
    "reconcile_nodes",
    "sample_posts_for_review",
    "validate_attributes",
]
