"""Name collision resolution using numeric suffixes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_extract

from rehome.operators.sequences import with_sequence_columns
from rehome.operators.skew import checkpoint_with_hot_keys
from rehome.runtime import checkpoint

# Matches names that could collide with a generated name: those ending in '-' and an integer of 2 or more.
NUMBERED_NAME_PATTERN = r"(?s)^(.+)-([2-9]|[1-9][0-9]{1,17})\z"


def assign_unique_names(df: DataFrame) -> DataFrame:
    """Add a unique ``name`` to each ``(id, base_name)`` row.

    The first row with a given base name keeps it. The rest get '-2', '-3' and so on in id order, skipping
    suffixes that are reserved because the result would collide with an existing base name.

    Suffixes are computed without iterative probing. A name's j-th reserved suffix t has t - j free numbers
    below it, so it shifts exactly the rows whose rank exceeds t - j. When rows and reserved suffixes are
    sorted together by that key, each row's position is its suffix.
    """
    parsed = df.withColumns(
        {
            "prefix": regexp_extract("base_name", NUMBERED_NAME_PATTERN, 1),
            "number": regexp_extract("base_name", NUMBERED_NAME_PATTERN, 2).try_cast(
                "bigint"
            ),
        }
    )
    claims = parsed.selectExpr(
        "stack(2, true, base_name, id, false, prefix, number) AS (is_row, stem, value)"
    )
    claims, hot_series = checkpoint_with_hot_keys(
        claims.dropna().distinct().selectExpr("*", "int(is_row) || stem AS series"),
        "series",
    )
    slots = (
        with_sequence_columns(claims, "series", "value", hot_series)
        .groupBy(
            "stem", expr("if(is_row, 2 * position, 2 * (value - position) + 1) AS slot")
        )
        .agg(
            expr("count(1) AS numbers"), expr("max(value) FILTER (WHERE is_row) AS id")
        )
    )
    hot_stems = sorted({series[1:] for series in hot_series})
    numbered = with_sequence_columns(
        checkpoint(slots) if hot_series else slots,
        "stem",
        "slot",
        hot_stems,
        weight="numbers",
    )
    return numbered.filter("id IS NOT NULL").selectExpr(
        "id",
        "stem AS base_name",
        "if(position = 1, stem, stem || '-' || position) AS name",
    )
