"""Operators for selecting the latest state of versioned records.

None of these sorts all of a record's versions in one task. They aggregate instead, so a record with millions
of versions is reduced to a few rows before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, explode, expr, transform

from rehome.functions.values import translate
from rehome.operators.skew import salted_join


def max_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the maximum of ``column`` for each key, keeping the column name."""
    return df.groupBy(*keys).agg(expr(f"max({column}) AS {column}"))


def latest_version(
    df: DataFrame,
    key: str,
    version: str,
    history: DataFrame | None = None,
    hot: Sequence = (),
) -> DataFrame:
    """Return all rows at each key's latest version, including ties and duplicates.

    If ``df`` has been filtered or aggregated, pass the full table as ``history`` to determine the latest
    version. The ``hot`` keys are salted to distribute their rows across tasks.
    """
    max_versions = max_per_key(df if history is None else history, [key], version).toDF(
        key, "_newest"
    )
    return (
        salted_join(df, max_versions, key, hot)
        .filter(f"{version} = _newest")
        .select(*df.columns)
    )


def latest_version_single_scan(df: DataFrame, key: str, version: str) -> DataFrame:
    """Compute ``latest_version`` in a single scan, for tables with only a few rows per version.

    Before the shuffle, each task keeps only the rows at its local maximum version for each key.
    """
    version_rank = expr(f"rank() OVER (PARTITION BY {key} ORDER BY {version} DESC)")
    return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def latest_record(
    df: DataFrame, key: str, version: str, columns: Sequence[str]
) -> DataFrame:
    """Return the key, latest version and ``columns`` of each record, for tables with one row per version."""
    fields = ", ".join([version, *columns])
    latest_df = df.groupBy(key).agg(
        expr(f"max_by(struct({fields}), {version}) AS _record")
    )
    return latest_df.selectExpr(key, "_record.*")


def latest_values(df: DataFrame, key: str, version: str, value: str) -> DataFrame:
    """Return the distinct ``(key, value)`` pairs of a multi-valued field at each key's latest version.

    Nulls are dropped only after that version is determined, so a cleared field never falls back to an older value.
    """
    last_seen = max_per_key(df, [key, value], version)
    max_versions = max_per_key(last_seen, [key], version).toDF(key, "_newest")
    # A single predicate over both sides is not pushed down, so the two sides share a scan and an aggregation.
    is_current = f"isnotnull(if({version} = _newest, {value}, NULL))"
    return last_seen.join(max_versions, key).filter(is_current).select(key, value)


def latest_choices(df: DataFrame, key: str, version: str, choice: str) -> DataFrame:
    """Return the distinct ``(key, choice, version)`` rows at each key's latest version, including null choices.

    ``choice`` must come from a codebook, which bounds the number of rows per version. Takes one scan and
    leaves the result partitioned by key.
    """
    return latest_version_single_scan(
        max_per_key(df, [key, choice], version), key, version
    )


def latest_labels(
    df: DataFrame, key: str, version: str, code: Column, codebook: Mapping[int, str]
) -> DataFrame:
    """Return the distinct ``(key, label)`` pairs at each key's latest version, for a small codebook.

    A single aggregation finds the last version in which each code occurs, avoiding a join. Unknown codes
    produce no rows, but still count towards the latest version.
    """
    last_seen = ", ".join(
        f"{int(value)}L, max(if(_code = {int(value)}, {version}, NULL))"
        for value in codebook
    )
    latest_codes_expr = (
        f"map_keys(map_filter(map({last_seen}), (code, seen) -> seen = max({version})))"
    )
    codes = (
        df.withColumn("_code", code)
        .groupBy(key)
        .agg(expr(f"{latest_codes_expr} AS _codes"))
    )
    labels = array_distinct(
        transform("_codes", lambda value: translate(value, codebook))
    )
    return codes.select(key, explode(labels).alias("label"))
