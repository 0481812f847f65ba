"""Lookup joins for code labels, vocabulary terms, scalar values and child counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, when

from rehome.functions.text import normalize_name
from rehome.functions.values import parse_code
from rehome.operators.skew import salted_join


def decode_or_null(
    df: DataFrame, column: str, codebook: DataFrame, hot: Sequence = ()
) -> DataFrame:
    """Add the ``code`` parsed from a string column and its codebook ``label``, or null if there is no match.

    ``hot`` lists the skewed codes, with null representing unparseable values.
    """
    return salted_join(
        df.withColumn("code", parse_code(column)), codebook, "code", hot, "left"
    )


def decode_or_keep(
    df: DataFrame,
    column: str,
    codebook: DataFrame,
    default: str | None = None,
    hot: Sequence = (),
) -> DataFrame:
    """Like ``decode_or_null``, but unmatched non-null values use ``default`` if given, otherwise the original value."""
    fallback = column if default is None else when(isnotnull(column), default)
    return decode_or_null(df, column, codebook, hot).withColumn(
        "label", coalesce("label", fallback)
    )


def filter_referenced(
    df: DataFrame, references: DataFrame, key: str, hot: Sequence = ()
) -> DataFrame:
    """Return rows whose key occurs in ``references``, deduplicating its keys before the semi join."""
    return salted_join(df, references.selectExpr(key).distinct(), key, hot, "left_semi")


def join_normalized(
    df: DataFrame,
    lookup: DataFrame,
    on: tuple[str, str],
    hot: Sequence[str] = (),
    how: str = "inner",
    ignore_accents: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on string columns, ignoring case, trailing spaces and optionally accents.

    ``hot`` lists the skewed join keys of ``df``, normalized the same way.
    """
    left, right = (
        side.withColumn("_folded", normalize_name(column, ignore_accents))
        for side, column in zip((df, lookup), on)
    )
    return salted_join(left, right, "_folded", hot, how).drop("_folded")


def match_vocabulary(
    terms: DataFrame,
    values: DataFrame,
    on: tuple[str, str],
    hot: Sequence[str] = (),
    ignore_accents: bool = False,
) -> DataFrame:
    """Return the terms whose name occurs in ``values``, compared as in ``join_normalized``."""
    return join_normalized(
        terms, values.selectExpr(on[1]).distinct(), on, hot, "left_semi", ignore_accents
    )


def lookup_scalar(
    df: DataFrame, lookup: DataFrame, key: str, value_column: str, strict: bool = False
) -> DataFrame:
    """Add the number of distinct ``matches`` for each row's key in ``lookup``, and the value if it is unique.

    An ambiguous lookup never picks an arbitrary value: it returns null, or fails the job if ``strict`` is set.
    """
    ambiguous_expr = (
        f"raise_error(concat('several values of {value_column} for {key} ', {key}))"
        if strict
        else "NULL"
    )
    values_by_key = lookup.groupBy(key).agg(
        expr(f"count(DISTINCT {value_column}) AS matches"),
        expr(f"min({value_column}) AS {value_column}"),
    )
    return df.join(values_by_key, key, "left").withColumns(
        {
            "matches": expr("coalesce(matches, 0)"),
            value_column: expr(f"if(matches > 1, {ambiguous_expr}, {value_column})"),
        }
    )


def count_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Set ``output_column`` on each parent to the number of its children with a non-null ``value_column``."""
    counts = children.groupBy(key).agg(expr(f"count({value_column}) AS _children"))
    return (
        parents.join(counts, key, "left")
        .withColumn(output_column, expr("coalesce(_children, 0)"))
        .drop("_children")
    )
