"""Jobs that update existing tables in place instead of rebuilding them.

The target may be a folder, a catalog or a database, and target-only columns are preserved. Tables are never truncated
to apply a change, an interrupted job loses no data, and every job is idempotent.
"""

from rehome.maintenance.batches import apply_change_files, apply_changes_once
from rehome.maintenance.catch_up import sync_site_incrementally
from rehome.maintenance.change_files import write_change_files
from rehome.maintenance.in_place import maintain_target_in_place
from rehome.maintenance.posts import (
    drop_stranded_rows,
    expire_posts,
    purge_attributes,
    strip_empty_markup,
    sync_posts,
)
from rehome.maintenance.ranges import find_changed_ranges, record_source_digests
from rehome.maintenance.releases import refresh_release
from rehome.maintenance.reverting import revert_batch
from rehome.maintenance.terms import (
    add_missing_terms,
    merge_duplicate_terms,
    remap_link_ids,
    remap_stored_links,
    resolve_index_words,
    retag_as_category,
    upsert_terms,
)

__all__ = [
    "add_missing_terms",
    "apply_changes_once",
    "drop_stranded_rows",
    "expire_posts",
    "find_changed_ranges",
    "maintain_target_in_place",
    "merge_duplicate_terms",
    "purge_attributes",
    "record_source_digests",
    "refresh_release",
    "remap_link_ids",
    "remap_stored_links",
    "resolve_index_words",
    "retag_as_category",
    "revert_batch",
    "strip_empty_markup",
    "sync_posts",
    "upsert_terms",
]
