"""Name normalization, slug generation and body text cleanup."""

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_replace,
    replace,
    rtrim,
    when,
)

# Replacements applied in order to a lowercased name to build its slug.
SLUG_REPLACEMENTS = ((",", " and"), ("&", "and"), (" ", "_"))

# Matches from the first '(' through the last ')', or to the end of the string if it contains no ')'.
PARENTHESISED_PATTERN = r"(?s)\(.*\)|^([^()]*)\([^)]*\z"

# The Unicode block of combining diacritical marks.
ACCENT_PATTERN = r"[\u0300-\u036F]"


def replace_each(text: Column | str, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal, case-sensitive replacements in order, one pass each."""
    result = col(text) if isinstance(text, str) else text
    for old, new in replacements:
        result = replace(result, lit(old), lit(new))
    return result


def normalize_name(name: Column | str, ignore_accents: bool = False) -> Column:
    """Normalize a name for comparison: lowercase it, trim trailing spaces and optionally strip accents."""
    normalized = lower(rtrim(name))
    return strip_accents(normalized) if ignore_accents else normalized


def normalize_name_str(name: str, ignore_accents: bool = False) -> str:
    """Normalize a Python string from the config in the same way as ``normalize_name``."""
    normalized = name.rstrip(" ").lower()
    return (
        re.sub(ACCENT_PATTERN, "", unicodedata.normalize("NFD", normalized))
        if ignore_accents
        else normalized
    )


def strip_accents(text: Column) -> Column:
    """Decompose text to NFD and remove combining accents: 'é' becomes 'e', while 'ø' and 'ß' are unchanged.

    Spark's accent-insensitive collations match more broadly than this and prevent hash joins. Decomposition therefore
    uses the ICU library bundled with Spark, and runs only on non-ASCII strings.
    """
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    return when(
        octet_length(text) > length(text),
        regexp_replace(decomposed, ACCENT_PATTERN, ""),
    ).otherwise(text)


def slugify(name: Column | str) -> Column:
    """Convert a name to a URL slug without trimming: 'Arts, Law & Co' becomes 'arts_and_law_and_co'."""
    return replace_each(lower(name), SLUG_REPLACEMENTS)


def slugify_without_parens(name: Column | str) -> Column:
    """Slugify a name after removing its parenthesised part: 'Law (Main)' becomes 'law_'."""
    return replace_each(
        regexp_replace(lower(name), PARENTHESISED_PATTERN, "$1"), SLUG_REPLACEMENTS
    )


def strip_fragments(text: Column | str, fragments: Iterable[str]) -> Column:
    """Remove the fragments in order, one pass each. New occurrences formed by a fragment's own removal remain."""
    return replace_each(text, [(fragment, "") for fragment in fragments])
