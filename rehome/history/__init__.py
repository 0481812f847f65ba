"""Jobs for the revision history, which the main migration does not include."""

from rehome.history.changes import attribute_change_log, major_change_log
from rehome.history.revisions import migrate_revision_history, prune_old_revisions

__all__ = [
    "attribute_change_log",
    "major_change_log",
    "migrate_revision_history",
    "prune_old_revisions",
]
