"""Parse loosely typed source columns into typed values. Unparseable values become null."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    create_map,
    expr,
    lit,
    regexp_extract,
    substring,
    try_element_at,
    when,
    year,
)

DATE_LENGTH = len("yyyy-MM-dd")
SECONDS_PER_DAY = 86_400

# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def translate(value: Column | str, mapping: Mapping) -> Column:
    """Look up a value in a small config mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), value
    )


def rename(value: Column | str, mapping: Mapping) -> Column:
    """Like ``translate``, but leave unmapped values unchanged."""
    return coalesce(translate(value, mapping), value) if mapping else _to_column(value)


def map_flag(
    value: Column | str, match: object, true_value: str, false_value: str
) -> Column:
    """Return ``true_value`` where the value equals ``match``, and ``false_value`` otherwise, including for null."""
    return when(_to_column(value) == match, true_value).otherwise(false_value)


def parse_code(text: Column | str) -> Column:
    """Parse the whole string as an integer, ignoring surrounding spaces. Accepts '01' and '1.0', but not '1x'."""
    return regexp_extract(text, r"^ *([+-]?[0-9]+)(?:\.0*)? *\z", 1).try_cast("bigint")


def parse_flag(text: Column | str) -> Column:
    """Parse exactly '1' as true and exactly '0' as false."""
    return translate(text, {"1": True, "0": False})


def truncate_date_text(text: Column | str) -> Column:
    """Truncate a timestamp string to its date part without validating it."""
    return substring(text, 1, DATE_LENGTH)


def parse_date(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date, which must be a valid date in year 1 or later."""
    return regexp_extract(text, r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def parse_amount(text: Column | str) -> Column:
    """Parse a monetary amount such as '$1,500' or '99.5'. Ranges and free text become null."""
    digits = F.translate(text, "$, ", "")
    return regexp_extract(digits, r"^[0-9]{1,10}(?:\.[0-9]{1,2})?\z", 0).try_cast(
        "decimal(12,2)"
    )


def epoch_to_datetime(seconds: Column | str, zone: str = "UTC") -> Column:
    """Convert epoch seconds to local time in ``zone``, ignoring the session time zone. Null outside years 1 to 9999."""
    seconds = _to_column(seconds)
    utc = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * expr(
        "INTERVAL 1 SECOND"
    )
    if zone == "UTC":
        return when(seconds.between(FIRST_SECOND, LAST_SECOND), utc)
    # The time zone offset can shift a timestamp into or out of the valid range.
    in_padded_range = seconds.between(
        FIRST_SECOND - SECONDS_PER_DAY, LAST_SECOND + SECONDS_PER_DAY
    )
    local = convert_timezone(lit("UTC"), lit(zone), when(in_padded_range, utc))
    return when(year(local).between(1, 9999), local)
