"""Build and parse node URL paths, and extract node links from HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

# Matches an internal link to a node and captures the node id.
NODE_LINK_PATTERN = r'href="/node/([0-9]{1,18})"'

# Matches a node's URL path on the source site and captures the node id.
NODE_PATH_PATTERN = r"^node/([1-9][0-9]{0,17})\z"


def build_node_path(nid: Column | str) -> Column:
    """Return the path 'node/<nid>'."""
    return concat(lit("node/"), nid)


def parse_node_id(path: Column | str) -> Column:
    """Parse the id from a canonical node path. Return null for other paths, such as 'node/05' or 'node/5/feed'."""
    return regexp_extract(path, NODE_PATH_PATTERN, 1).try_cast("bigint")


def extract_linked_ids(html: Column | str) -> Column:
    """Extract the linked node ids as raw strings, preserving order and duplicates."""
    return regexp_extract_all(html, lit(NODE_LINK_PATTERN))


def strip_date_prefix(path: Column | str) -> Column:
    """Remove a leading 'yyyy/mm/dd/', detected only by the position of its trailing slash."""
    return regexp_replace(path, r"(?s)^.{10}/", "")


def path_basename(path: Column | str) -> Column:
    """Return the text after the last '/', or the whole path if it has no slash."""
    return substring_index(path, "/", -1)
