"""Hash-based comparison of rows and id ranges.

The digest of an id range consists of its row count and two sums of row hashes. It is independent of row order,
supports map-side partial aggregation, and can be rolled up from narrow ranges to wider ones.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    try_subtract,
    unhex,
    when,
    xxhash64,
)

from rehome.operators.membership import bloom_prefilter
from rehome.operators.reshape import union_batches
from rehome.runtime import checkpoint_measured

# By default, JSON serialization truncates timestamps to milliseconds.
PRECISE_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

SHA256_BYTES = 32

# Up to this many compacted values compress better than a row digest and are much cheaper to compute.
MAX_DIRECT_COMPARE_COLUMNS = 4

# Schema of a stored digest.
DIGEST_COLUMNS = {
    "row_count": "bigint",
    "first_sum": "decimal(31,0)",
    "second_sum": "decimal(31,0)",
}

# Decimal aggregation is slow, so intermediate sums are split into two integers: ``high * 2 ** 32 + low``. Both are
# centered on zero, so a range can hold four billion identical rows, and far more distinct ones, without overflow.
SUMS, HALF = ("first_sum", "second_sum"), 1 << 32
PARTIAL_DIGEST_COLUMNS = (
    "row_count",
    *[f"{name}_{half}" for name in SUMS for half in ("high", "low")],
)


def serialize_key(*columns: Column | str) -> Column:
    """Serialize named columns to a non-null JSON string. Nulls equal each other and differ from all other values."""
    return to_json(struct(*columns), PRECISE_TIMESTAMP_FORMATS)


def row_digest(*columns: Column | str) -> Column:
    """Return the SHA-256 hash of the columns as serialized by ``serialize_key``."""
    return unhex(sha2(serialize_key(*columns), 256))


def compact_value(value: Column, dtype: str) -> Column:
    """Compact a value for comparison. Only long string and binary values are replaced by their SHA-256 hash."""
    if dtype not in ("string", "binary"):
        return value
    return when(octet_length(value) < SHA256_BYTES, value.cast("binary")).otherwise(
        unhex(sha2(value, 256))
    )


def can_compare_directly(dtypes: Mapping[str, str]) -> bool:
    """Return whether columns of these types should be compared as compacted values rather than by row digest."""
    return len(dtypes) <= MAX_DIRECT_COMPARE_COLUMNS and set(dtypes.values()) <= {
        "bigint",
        "int",
        "string",
        "binary",
    }


def row_fingerprint(row: Column, dtypes: Mapping[str, str]) -> Column:
    """Return a compact fingerprint for null-safe equality checks on a struct with the given field types."""
    if not can_compare_directly(dtypes):
        return row_digest(row.alias("row"))
    return struct(
        *[compact_value(row[name], dtype).alias(name) for name, dtype in dtypes.items()]
    )


def compute_partial_digests(
    table_name: str, df: DataFrame, row_id: Column
) -> DataFrame:
    """Return the table ``name``, ``id`` and single-row ``PARTIAL_DIGEST_COLUMNS`` for each row with an integer id."""
    values = {
        f"_{index}": compact_value(df[column], dtype)
        for index, (column, dtype) in enumerate(df.dtypes)
    }
    compacted = df.select(
        row_id.alias("id"), *[value.alias(alias) for alias, value in values.items()]
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [expr for alias in values for expr in (col(alias), isnull(alias))]
    hashes = compacted.withColumns(
        {name: xxhash64(lit(seed), *hash_inputs) for seed, name in enumerate(SUMS, 1)}
    )
    split_templates = (
        "shiftright({0}, 32) + (shiftright({0}, 31) & 1)",
        "shiftright(shiftleft({0}, 32), 32)",
    )
    digest_exprs = [
        "1L",
        *[template.format(name) for name in SUMS for template in split_templates],
    ]
    return (
        hashes.select(lit(table_name), "id", *map(F.expr, digest_exprs))
        .toDF("name", "id", *PARTIAL_DIGEST_COLUMNS)
        .filter("id IS NOT NULL")
    )


def aggregate_digests(digests: DataFrame, width: int) -> DataFrame:
    """Aggregate to ``DIGEST_COLUMNS`` per table and id range. ``id`` is the range start, a multiple of ``width``."""
    sum_exprs = [
        f"CAST(sum({name}_high) AS decimal(20, 0)) * {HALF} + sum({name}_low)"
        for name in SUMS
    ]
    column_specs = zip(
        ["sum(row_count)", *sum_exprs], DIGEST_COLUMNS.items(), strict=True
    )
    aggregates = [
        F.expr(expr).cast(dtype).alias(column) for expr, (column, dtype) in column_specs
    ]
    return digests.groupBy("name", _range_start(lit(width)).alias("id")).agg(
        *aggregates
    )


def to_partial_digests(digests: DataFrame) -> DataFrame:
    """Convert the output of ``aggregate_digests`` to the schema returned by ``compute_partial_digests``."""
    split_exprs = [
        f"bigint({name} {operator} {HALF})"
        for name in SUMS
        for operator in ("DIV", "%")
    ]
    return digests.selectExpr("name", "id", "row_count", *split_exprs).toDF(
        "name", "id", *PARTIAL_DIGEST_COLUMNS
    )


def find_differing_ranges(
    previous: Sequence[DataFrame], current: Sequence[DataFrame], widths: Sequence[int]
) -> DataFrame:
    """Compare the digests of two snapshots and return the id ranges whose rows differ, counting duplicates.

    Each width must divide the preceding one. The result has the table ``name``, ``width``, ``first_id``, and the
    range's row counts, ``earlier_rows`` and ``current_rows``.

    The widest ranges are compared first, with minimal shuffling. Only rows in mismatched ranges are rehashed and
    shuffled at the narrowest width, and the intermediate widths are rolled up from those results.
    """
    if (
        not widths
        or widths[-1] < 1
        or any(wide <= narrow or wide % narrow for wide, narrow in pairwise(widths))
    ):
        raise ValueError(
            "widths must be positive, and each must be a proper divisor of the one before"
        )
    signed_digests = [
        *[
            digests.withColumns(
                {column: -col(column) for column in PARTIAL_DIGEST_COLUMNS}
            )
            for digests in previous
        ],
        *current,
    ]
    range_hash = xxhash64("name", _range_start(lit(widths[0]))).alias("widest")
    mismatched_ranges, metrics = checkpoint_measured(
        _aggregate_signed_digests(signed_digests, widths[0])
        .filter("differs")
        .select(range_hash),
        rows="count(1)",
    )
    # Bloom filter false positives are harmless: those ranges compare equal again.
    candidates = [
        bloom_prefilter(
            digests.select("*", range_hash),
            "widest",
            mismatched_ranges,
            metrics["rows"],
        )
        for digests in signed_digests
    ]
    return (
        _aggregate_signed_digests(candidates, widths[-1])
        .withColumn("width", explode(lit(list(widths)).cast("array<bigint>")))
        .groupBy("name", "width", _range_start(col("width")).alias("first_id"))
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("earlier_rows", "current_rows")
            ],
            F.expr("any(differs) AS differs"),
        )
        .filter("differs")
        .drop("differs")
    )


def _range_start(width: Column) -> Column:
    """Return the start of the range containing ``id``, clamped to the minimum bigint on underflow."""
    return coalesce(try_subtract("id", pmod("id", width)), lit(-(2**63)))


def _aggregate_signed_digests(
    signed_digests: Sequence[DataFrame], width: int
) -> DataFrame:
    mismatch_exprs = [
        f"sum({name}_low) % {HALF} != 0 OR sum({name}_high) + sum({name}_low) DIV {HALF} != 0"
        for name in SUMS
    ]
    return (
        union_batches(signed_digests)
        .groupBy("name", _range_start(lit(width)).alias("id"))
        .agg(
            F.expr("sum(greatest(-row_count, 0)) AS earlier_rows"),
            F.expr("sum(greatest(row_count, 0)) AS current_rows"),
            F.expr(" OR ".join(["sum(row_count) != 0", *mismatch_exprs])).alias(
                "differs"
            ),
        )
    )
