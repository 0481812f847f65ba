"""Find and remove empty HTML elements."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    when,
)

# All quantifiers are possessive to avoid backtracking over long tags or long runs of whitespace.
NAME = "[a-z][a-z0-9]*+"
ATTRIBUTES = r"(?:[ \t\r\n][^<>]*+)?+"
FILLING = r"(?:[ \t\r\n\u00a0]++|&nbsp;)*+"

# Elements with an id or name can be link targets or be populated by a script, so they matter even when empty.
NO_ID_OR_NAME_LOOKAHEAD = r"(?![^<>]*[ \t\r\n](?:id|name)[ \t\r\n]*+=)"


def find_empty_elements(html: Column | str) -> Column:
    """Extract, verbatim, the elements that contain only whitespace and non-breaking spaces.

    For nested elements, only the innermost matches. Tag matching ignores ASCII case. Null input returns null.
    """
    return regexp_extract_all(
        html, lit(rf"(?i)<({NAME}){ATTRIBUTES}>{FILLING}</\1>"), 0
    )


def strip_empty_elements(html: Column | str, tags: Sequence[str]) -> Column:
    """Remove empty elements with the given tags and no id or name, including those emptied by the removal."""
    if not tags or not all(tag.isascii() and tag.isalnum() for tag in tags):
        raise ValueError("tags must be names of ASCII letters and digits")
    tag_pattern = "|".join(tags)
    pattern = (
        rf"(?i)<({tag_pattern}){NO_ID_OR_NAME_LOOKAHEAD}{ATTRIBUTES}>{FILLING}</\1>"
    )

    def strip_once(text: Column) -> Column:
        return struct(
            regexp_replace(text, pattern, "").alias("text"),
            octet_length(text).alias("former_size"),
        )

    def strip_next_level(state: Column, _: Column) -> Column:
        return when(
            octet_length(state.text) < state.former_size, strip_once(state.text)
        ).otherwise(state)

    # The number of closing tags is an upper bound on the nesting depth.
    levels = sequence(lit(0), regexp_count(html, lit(f"(?i)</(?:{tag_pattern})>")))
    return aggregate(
        levels, strip_once(html), strip_next_level, lambda state: state.text
    )
