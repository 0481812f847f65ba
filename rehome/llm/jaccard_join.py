"""Exact self-join of texts on the Jaccard similarity of their word shingles.

Exact duplicates are removed first. Each remaining text gets signatures from its rarest shingles, and texts that share
a signature form a bucket. A text belongs to many buckets, mostly with the same neighbours, so it is not replicated to
each one. Instead, neighbours are grouped into blocks of bounded size, and each pair of blocks that share a bucket forms
one tile, where the texts are compared. Candidate pairs are only materialized within a tile.
"""

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, inline, least, struct

from rehome.llm.batches import apply_text_udf
from rehome.llm.combinations import LINK_COLUMNS, JaccardConfig, verify_tile
from rehome.llm.components import compose_roots, connected_components, map_to_roots
from rehome.llm.lookups import Lookup
from rehome.llm.numbering import ShingleSets
from rehome.llm.shingle_order import SHINGLES_PER_SHARD, signature_entries
from rehome.operators.membership import bloom_prefilter
from rehome.operators.skew import grid_salted_join
from rehome.runtime import checkpoint, checkpoint_measured

# Target shingles per block, and the minimum weight of a text. The minimum also bounds the number of pairs per tile.
BLOCK_SHINGLES, LEAST_WEIGHT = 128_000, 250

# Maximum number of multi-block buckets to salt. Adaptive query execution handles skew in the rest.
SALTED_BUCKETS = 1000

WEIGHT = f"greatest(n_shingles, {LEAST_WEIGHT})"
DIGEST = "sha2(text, 256)"

BLOCK_COLUMNS = ("block", "facing")


class TaskSizes(NamedTuple):
    """Shingles a task processes at a time when counting (``shard``) and comparing (``block``). Results are unaffected."""

    shard: int = SHINGLES_PER_SHARD
    block: int = BLOCK_SHINGLES


class JaccardJoinResult(NamedTuple):
    """The result of a Jaccard join. Exact duplicates are not expanded into pairs.

    Attributes:
        members: Each ``doc_id`` with ``n_shingles`` and its ``original``, the smallest id with identical text.
        links: Each matching pair of originals, with ``doc_id`` < ``partner``, and the sizes of their shingle
            intersection (``shared``) and union (``united``).
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    task_sizes: TaskSizes = TaskSizes(),
) -> JaccardJoinResult:
    """Return all pairs of distinct texts whose Jaccard similarity is at or above the threshold.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text that is null or has no words is its own original
    and matches nothing. Rows with a null id are dropped, and duplicate ids resolve to the text with the greatest
    SHA-256. Other columns are ignored, and empty input gives empty output. Each text is loaded in full by one task,
    regardless of length, into arrays about twenty times its size.

    A cluster of n near-duplicates has about n * n / 2 links; ``jaccard_components`` finds it without enumerating them.
    """
    context = _JoinContext(docs, config, task_sizes)
    links = context.across_blocks(*context.unsettled(None), all_links=True)
    return JaccardJoinResult(context.members, links.rows.drop("high", "low"))


def jaccard_components(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    task_sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Links and edge cases are as in ``jaccard_join``. Oversized buckets are first linked within blocks, for as long as
    each round halves their unresolved weight, so a cluster of near-duplicates takes linear work. A final pass then
    checks all candidate pairs that are still in different components.
    """
    context = _JoinContext(docs, config, task_sizes)
    roots = None
    unresolved_weight = math.inf
    while True:
        entries, buckets = context.unsettled(roots)
        is_oversized = col("outside") > task_sizes.block
        previous_weight = unresolved_weight
        unresolved_weight = (
            buckets.rows.filter(is_oversized).agg(F.sum("outside")).first()[0] or 0
        )
        is_last = not 0 < unresolved_weight <= previous_weight / 2
        links = (
            context.across_blocks(entries, buckets)
            if is_last
            else context.within_blocks(entries.filter(is_oversized))
        )
        new_roots = connected_components(links)
        roots = new_roots if roots is None else compose_roots(roots, new_roots)
        if is_last:
            return map_to_roots(context.members, "original", roots).withColumnRenamed(
                "original", "component_id"
            )


class _JoinContext:
    """Shared state for one join: the input texts and one signature entry per original and bucket."""

    def __init__(self, docs: DataFrame, config: JaccardConfig, task_sizes: TaskSizes):
        self._resemblance = config
        self._block = task_sizes.block
        self._rows = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(binary(text), X'') AS text"
        ).dropna()
        members, metrics = checkpoint_measured(
            self._with_originals(),
            originals="count_if(doc_id = original)",
            shingles="coalesce(sum(if(doc_id = original, n_shingles, 0)), 0)",
            doubtful="count_if(is_doubtful)",
        )
        self.members = members.drop("is_doubtful")
        originals = members.filter("doc_id = original").select("doc_id", "n_shingles")

        # A Bloom filter on duplicates lets nearly all originals skip the shuffle, and no duplicate text is shuffled.
        bloom_args = ("doc_id", members.filter("is_doubtful"), metrics["doubtful"])
        bloom_hits = Lookup(bloom_prefilter(originals, *bloom_args))
        texts = bloom_prefilter(self._rows, *bloom_args, passing=False).union(
            self._texts_of(bloom_hits.rows, bloom_hits.count)
        )
        entries = signature_entries(
            texts, config, metrics["originals"], metrics["shingles"], task_sizes.shard
        )
        self._entries = checkpoint(entries)

    def _with_originals(self) -> DataFrame:
        shingle_words = self._resemblance.shingle_words
        shingle_count = apply_text_udf(
            lambda texts: pa.array(ShingleSets(texts, shingle_words).sizes),
            "bigint",
            "text",
        )
        fingerprints = checkpoint(
            self._rows.select(
                "doc_id",
                struct(
                    expr(DIGEST).alias("digest"), shingle_count.alias("n_shingles")
                ).alias("set"),
            )
            .groupBy("doc_id")
            .agg(F.max("set").alias("set"), expr("count(1) > 1 AS is_repeated"))
            .select("doc_id", "set.*", "is_repeated")
        )
        by_digest = fingerprints.filter("n_shingles > 0").groupBy("digest")
        duplicate_groups = by_digest.agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        ).filter("copies > 1")
        return (
            Lookup(duplicate_groups.drop("copies"))
            .join(fingerprints, "digest", "left")
            .selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(first, doc_id) AS original",
                "is_repeated OR coalesce(first < doc_id, false) AS is_doubtful",
            )
        )

    def _texts_of(self, target_docs: DataFrame, count: int) -> DataFrame:
        by_doc_id = bloom_prefilter(self._rows, "doc_id", target_docs, count).groupBy(
            "doc_id"
        )
        return by_doc_id.agg(expr(f"max_by(text, {DIGEST}) AS text")).join(
            target_docs.select("doc_id"), "doc_id", "left_semi"
        )

    def unsettled(self, roots: Lookup | None) -> tuple[DataFrame, Lookup]:
        """Return ``(entries, buckets)`` for buckets that could still link two components, both with bucket statistics.

        A bucket's heaviest component is its ``main`` one if it exceeds the block size. ``outside`` is the total weight
        of all but the heaviest.
        """
        entries = self._entries.withColumn("component", col("doc_id"))
        entries = (
            entries if roots is None else map_to_roots(entries, "component", roots)
        )
        component_stats = entries.groupBy("bucket", "component").agg(
            expr(f"sum({WEIGHT}) AS weight"),
            expr("min(doc_id) AS leader"),
            *_size_bound_aggregates(),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            expr("count(1) AS components"),
            expr("min(leader) AS leader"),
            expr("min(smallest) AS smallest"),
            expr("max(widest) AS widest"),
            expr(
                f"if(max(weight) > {self._block}, max_by(component, weight), NULL) AS main"
            ),
            expr("sum(weight) AS total"),
            expr("sum(weight) - max(weight) AS outside"),
        )
        buckets = Lookup(
            bucket_stats.filter("components > 1 AND smallest <= widest").drop(
                "components"
            )
        )
        return buckets.join(entries, "bucket").filter(_passes_size_filter()), buckets

    def within_blocks(self, entries: DataFrame) -> Lookup:
        """Find a subset of links in linear work by comparing one representative per bucket and component within its block."""
        entry_expr = "struct(largest_partner - n_shingles AS slack, doc_id, n_shingles, largest_partner)"
        representatives = entries.groupBy("bucket", "component", "leader").agg(
            expr(f"max({entry_expr}) AS entry")
        )
        assignments, texts = self._in_blocks(
            representatives.selectExpr("*", "entry.*", "false AS is_main")
        )
        return self._verify(
            assignments.withColumn("facing", col("block")), texts, all_links=False
        )

    def across_blocks(
        self, entries: DataFrame, buckets: Lookup, all_links: bool = False
    ) -> Lookup:
        """Compare each text against every block that contains a candidate match from another component."""
        assignments, texts = self._in_blocks(
            entries.selectExpr("*", "component <=> main AS is_main")
        )
        entries = assignments.select("*", inline("signatures")).drop("signatures")
        only_component = expr(
            "if(min(component) = max(component), min(component), NULL) AS only_component"
        )
        block_stats = entries.groupBy(
            "bucket", "is_main", col("block").alias("facing")
        ).agg(only_component, *_size_bound_aggregates())
        # Build the join key so that texts in a main component are never paired, even as intermediate join rows.
        target_blocks = block_stats.withColumn(
            "to_main", expr("explode(if(is_main, array(false), array(false, true)))")
        )
        target_blocks = target_blocks.selectExpr(
            "xxhash64(bucket, to_main) AS audience",
            "* EXCEPT (bucket, is_main, to_main)",
        )
        hot_buckets = (
            buckets.rows.filter(col("total") > 64 * self._block)
            .orderBy(desc("total"))
            .limit(SALTED_BUCKETS)
        )
        hot_keys_df = hot_buckets.selectExpr(
            "explode(array(xxhash64(bucket, false), xxhash64(bucket, true)))"
        )
        hot_keys = [row[0] for row in hot_keys_df.collect()]
        joined = grid_salted_join(
            entries.selectExpr("*", "xxhash64(bucket, is_main) AS audience"),
            target_blocks,
            "audience",
            hot_keys,
        )
        candidates = (
            joined.filter(
                _passes_size_filter()
                & expr("component IS DISTINCT FROM only_component")
            )
            .groupBy("doc_id", "component", "block", "facing")
            .agg(expr("collect_set(struct(bucket, largest_partner)) AS signatures"))
        )
        return self._verify(candidates, texts, all_links)

    def _in_blocks(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return one row per document with its ``signatures`` and assigned ``block``, plus those documents' texts.

        Documents are grouped by their smallest neighbour id (``home``), and large groups are split into blocks.
        """
        grouped_docs, metrics = checkpoint_measured(
            entries.groupBy("doc_id", "component", "n_shingles").agg(
                expr(
                    "xxhash64(min(leader), if(any(is_main), component, NULL)) AS home"
                ),
                expr(
                    "collect_list(struct(bucket, largest_partner, is_main)) AS signatures"
                ),
            ),
            rows="count(1)",
        )
        block_counts = grouped_docs.groupBy("home").agg(
            expr(f"ceil(sum({WEIGHT}) / {self._block}) AS blocks")
        )
        block_id = expr("xxhash64(home, pmod(xxhash64(doc_id), coalesce(blocks, 1)))")
        assignments = (
            Lookup(block_counts.filter("blocks > 1"))
            .join(grouped_docs, "home", "left")
            .withColumn("block", block_id)
        )
        return assignments.drop("home", "blocks"), self._texts_of(
            grouped_docs, metrics["rows"]
        )

    def _verify(
        self, candidates: DataFrame, texts: DataFrame, all_links: bool
    ) -> Lookup:
        config = self._resemblance

        def verify(tile: pa.Table) -> pa.Table:
            return verify_tile(tile, config, all_links)

        tiles = candidates.join(texts.hint("merge"), "doc_id").groupBy(
            least(*BLOCK_COLUMNS), greatest(*BLOCK_COLUMNS)
        )
        return Lookup(
            tiles.applyInArrow(
                verify, ", ".join(f"{name} bigint" for name in LINK_COLUMNS)
            )
        )


def _size_bound_aggregates() -> list[Column]:
    """Return the aggregates that ``_passes_size_filter`` uses to check whether an entry could have a match in a group."""
    return [
        F.min("n_shingles").alias("smallest"),
        F.max("largest_partner").alias("widest"),
    ]


def _passes_size_filter() -> Column:
    return expr("largest_partner >= smallest AND n_shingles <= widest")
