"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns. Empty input produces empty output, and null text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from rehome.llm.decontamination import drop_contaminated, split_items
from rehome.llm.near_duplicates import drop_near_duplicates
from rehome.llm.pii import fit_span_classifier, redact
from rehome.llm.queries import packing_manifest, read_table, toxicity_model
from rehome.llm.toxicity import drop_toxic
from rehome.runtime import checkpoint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels. Duplicate rows get the same result."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words are all kept; rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark. Duplicate rows get the same result."""
    return drop_contaminated(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for non-null text. No rows are dropped."""
    masked = redact(docs, fit_span_classifier(docs))
    return masked.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return a manifest of their chunk positions."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), replaces=docs)
    return docs
