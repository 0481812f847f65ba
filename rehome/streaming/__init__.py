"""Streaming jobs that keep the target site in sync while the source site is still being edited.

Each job streams a feed into a table in the target folder and returns that table. The result does not
depend on arrival order, micro-batch boundaries or restarts.
"""

from rehome.streaming.counts import (
    stream_category_counts,
    stream_degree_links,
    stream_edit_activity,
)
from rehome.streaming.versions import (
    stream_complete_revisions,
    stream_major_links,
    stream_post_attributes,
    stream_posts,
)

__all__ = [
    "stream_category_counts",
    "stream_complete_revisions",
    "stream_degree_links",
    "stream_edit_activity",
    "stream_major_links",
    "stream_post_attributes",
    "stream_posts",
]
