"""Category hierarchy jobs that handle arbitrary depth and cycles."""

from rehome.hierarchy.ancestry import (
    category_ancestors,
    category_subtree_counts,
    find_hierarchy_cycles,
)
from rehome.hierarchy.tree import (
    category_paths,
    reattach_categories,
    restore_missing_ancestors,
)

__all__ = [
    "category_ancestors",
    "category_paths",
    "category_subtree_counts",
    "find_hierarchy_cycles",
    "reattach_categories",
    "restore_missing_ancestors",
]
