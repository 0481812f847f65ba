"""Legacy migration rules, with their bugs preserved.

Sites migrated with these rules have already published the resulting names, slugs and labels. These
jobs reproduce that output so that URLs can be preserved and corrupted values identified.
"""

from rehome.legacy.damage import (
    legacy_category_slugs,
    legacy_major_labels,
    legacy_post_names,
)

__all__ = [
    "legacy_category_slugs",
    "legacy_major_labels",
    "legacy_post_names",
]
