"""Report queries over a corpus folder, one for each operator that runs directly on the source tables.

The folder contains Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from rehome.llm.combinations import JaccardConfig
from rehome.llm.decontamination import find_leaks, split_items
from rehome.llm.jaccard_join import jaccard_components
from rehome.llm.languages import fit_language_model, identify_languages
from rehome.llm.lexical_search import search
from rehome.llm.licenses import scan_licenses
from rehome.llm.near_duplicates import group_near_duplicates
from rehome.llm.packing import pack_documents
from rehome.llm.pii import find_pii, fit_span_classifier
from rehome.llm.pii_labelers import BASE_KINDS
from rehome.llm.token_counts import count_tokens
from rehome.llm.tokenizing import tokenizer_file
from rehome.llm.toxicity import ToxicityModel, fit_on_documents, score_toxicity

SEQUENCE_LENGTH, END_OF_DOCUMENT = 2048, 1

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. 25% of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. 20% of the documents are ``held_out`` of training."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, excluding the 20% holdout set."""
    labels = read_table(spark, folder, "labels").filter(~_in_fold(0, of=5))
    return fit_on_documents(read_table(spark, folder, "documents"), labels)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document to keep in each group."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the training sequence length."""
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_table(spark, folder, "documents"), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return one row per chunk, with a checksum in place of its token IDs."""
    chunks = pack_documents(
        docs,
        tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_LENGTH,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark items, and question and answer overlap."""
    items = split_items(read_table(spark, folder, "benchmark"))
    return find_leaks(read_table(spark, folder, "documents"), items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(leaks.item_id, ',') AS items",
        *[
            f"coalesce(array_max(leaks.{name}), 0D) AS {name}"
            for name in ("score", "question_overlap", "answer_overlap")
        ],
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus all its spans as 'kind:start:end'."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_table(spark, folder, "documents")
    return find_pii(docs, fit_span_classifier(docs)).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(spans, s -> s.is_base AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ],
        f"sha2({format_spans_sql('filter(spans, s -> s.is_base)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license phrase positions, phrase and template labels, and highest containment score."""
    return scan_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, matches.label)), ',') AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item, to inspect for leaks and near misses."""
    return search(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        places=20,
    )


def resemblance_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents using an exact similarity join on 4-word shingles, with Jaccard similarity of at least 0.85."""
    return jaccard_components(
        read_table(spark, folder, "documents"),
        JaccardConfig(shingle_words=4, percent=85),
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
