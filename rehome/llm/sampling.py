"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, shiftrightunsigned, xxhash64


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1), so task retries produce the same values."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def balanced_sample(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Sample up to ``size`` distinct labelled rows, balanced across labels as evenly as their counts allow.

    Only one count per label is collected to the driver, which is less data than a model of those labels would hold.
    """
    labelled = df.filter(col(label_col).isNotNull())
    counts = labelled.groupBy(label_col).count().collect()
    if not counts:
        return labelled
    label_count = create_map(*[lit(value) for row in counts for value in row])[
        col(label_col)
    ]
    # Approximate each row's rank in a random ordering of the rows with the same label.
    approx_rank = deterministic_uniform(*df.columns) * label_count
    return (
        labelled.filter(approx_rank <= size)
        .distinct()
        .orderBy(approx_rank, *df.columns)
        .limit(size)
    )
