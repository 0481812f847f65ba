"""Near-duplicate clustering: MinHash LSH generates candidate pairs, and exact Jaccard similarity verifies them.

Only the clusters are needed, so a cluster of n copies must not cost n * n comparisons. Exact duplicates are collapsed
first. The rest are linked iteratively: each document is compared with its top few candidates outside its own
component, with a higher limit on each pass, until no document has an unchecked candidate. At that point, any two
documents in a bucket are either in the same component or known to be below the threshold.

Templated pages create hot buckets without being duplicates. If such a bucket is still fragmented after the first pass,
comparing all pairs would be quadratic, so its members are joined only on their rarest shingles, which misses no match.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    base64,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    inline,
    max_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rehome.llm.batches import iter_text_batches
from rehome.llm.combinations import JaccardConfig
from rehome.llm.components import compose_roots, connected_components, map_to_roots
from rehome.llm.jaccard_join import jaccard_components
from rehome.llm.lookups import Lookup
from rehome.llm.minhash import (
    SKETCH_SCHEMA,
    CirculantSketcher,
    BucketMember,
    MinHashConfig,
    find_nearest_candidates,
)
from rehome.operators.membership import filter_by_keys, bloom_prefilter
from rehome.operators.sequences import top_per_group
from rehome.operators.skew import salted_join
from rehome.runtime import checkpoint, checkpoint_measured, delete_checkpoints

# Approximate documents per block when splitting a bucket. A task holds a bounded number of blocks at a time.
BLOCK_SIZE = 64

# A bucket is hot if it has more than this many blocks outside its largest component.
HOT_BUCKET_BLOCKS = 8

# Multiplier applied to the per-document candidate limit on each pass.
CANDIDATE_GROWTH_FACTOR = 32

# Salt the partner join key for the leaders (smallest ids) of this many of the largest buckets. AQE handles other skew.
SALTED_LEADERS = 1000

CANDIDATE_PAIR_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "component", "partner", "partner_component")
    ]
    + [("distance", pa.float64())]
)


def group_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    Null or blank texts match nothing. Rows with a null id are dropped. A duplicate id is reported once, with its
    largest shingle count and smallest component. Other columns are ignored; empty input gives empty output. The
    threshold is inclusive. Texts are never truncated, and each needs working arrays of twenty times its size.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), col("text").cast("binary")
    ).dropna(subset="doc_id")
    sketches = checkpoint(
        texts.select("doc_id", _sketch_column(similarity).alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    with_originals = _with_originals(sketches)
    roots = _find_component_roots(
        with_originals.where("doc_id = original AND n_shingles > 0"),
        texts,
        similarity,
        block_size,
    )
    groups = checkpoint(
        map_to_roots(
            with_originals.select("doc_id", "n_shingles", "original"), "original", roots
        )
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min("original").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )
    delete_checkpoints(sketches)
    return groups


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``group_near_duplicates`` cluster.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id are dropped. Only rows
    that match a Bloom filter of the near-duplicate and non-unique ids are shuffled.
    """
    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row")).dropna(
        subset="doc_id"
    )
    duplicates = (
        group_near_duplicates(docs, similarity).where("NOT kept").select("doc_id")
    )
    flagged_ids = Lookup(
        duplicates.union(
            rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
        )
    )
    passthrough, candidates = (
        bloom_prefilter(
            rows, "doc_id", flagged_ids.rows, flagged_ids.count, keep_matches
        )
        for keep_matches in (False, True)
    )
    deduplicated = top_per_group(
        candidates.join(duplicates, "doc_id", "left_anti"),
        ["doc_id"],
        "row.text DESC",
        1,
    )
    return passthrough.select("row.*").union(deduplicated.select("row.*"))


def _sketch_column(similarity: MinHashConfig) -> Column:
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sketcher = None
        for texts in batches:
            sketcher = sketcher or CirculantSketcher(similarity)
            yield pa.concat_arrays(
                [sketcher.sketch(chunk) for chunk in iter_text_batches(texts)]
            )

    return arrow_udf(sketch, SKETCH_SCHEMA)("text")


def _with_originals(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with identical text. Documents with no words map to themselves."""
    dedup_key = when(col("n_shingles") == 0, col("doc_id").cast("string")).otherwise(
        base64("digest")
    )
    keyed = sketches.withColumn("class", dedup_key)
    id_ranges = keyed.groupBy("class").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_groups = Lookup(id_ranges.where("original < last").drop("last"))
    return duplicate_groups.join(keyed, "class", "left").withColumn(
        "original", coalesce("original", "doc_id")
    )


def _find_component_roots(
    originals: DataFrame, texts: DataFrame, similarity: MinHashConfig, block_size: int
) -> Lookup:
    """Return the component ``root`` of each ``node`` that is connected to a smaller id."""
    entries = originals.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    shared_buckets = Lookup(bucket_sizes.where("size > 1"))
    largest_buckets = (
        shared_buckets.rows.where(col("size") > 8 * block_size)
        .orderBy(desc("size"))
        .limit(SALTED_LEADERS)
    )
    leaders = sorted({row.leader for row in largest_buckets.collect()})
    buckets = collect_set(struct(*bucket_sizes.columns)).alias("buckets")
    buckets_by_doc = (
        shared_buckets.join(entries, "bucket").groupBy("doc_id").agg(buckets)
    )
    candidate_docs, metrics = checkpoint_measured(
        buckets_by_doc.join(
            originals.select("doc_id", "n_shingles", "bitmap"), "doc_id"
        ).distinct(),
        rows="count(1)",
    )
    singletons = candidate_docs.withColumn("component", col("doc_id"))
    texts = checkpoint(
        bloom_prefilter(texts, "doc_id", candidate_docs, metrics["rows"])
    )

    def explode_buckets(docs: DataFrame) -> DataFrame:
        return docs.select("*", inline("buckets")).drop("buckets")

    def find_edges(tiles: DataFrame, tries: int) -> Lookup:
        # Materialize the candidate pairs so the tile plan is not repeated for the texts on each side of the join.
        pairs = Lookup(_propose(tiles, similarity, tries))
        doc_texts, partner_texts = (
            bloom_prefilter(
                texts.toDF(key, text_col),
                key,
                pairs.rows,
                min(pairs.count, metrics["rows"]),
            )
            for key, text_col in (("doc_id", "text"), ("partner", "partner_text"))
        )
        with_texts = salted_join(
            pairs.rows.join(doc_texts, "doc_id"), partner_texts, "partner", leaders
        )
        edges = Lookup(_verify_candidates(with_texts, similarity))
        delete_checkpoints(pairs.rows)
        return edges

    tries, roots = 1, connected_components(
        find_edges(_build_initial_tiles(explode_buckets(singletons), block_size), 1)
    )
    while True:
        members = explode_buckets(map_to_roots(singletons, "component", roots))
        unresolved_buckets = _find_multi_component_buckets(members, block_size)
        hot_buckets = unresolved_buckets.rows.where(
            col("other_blocks") > HOT_BUCKET_BLOCKS
        )
        if tries == 1 and not hot_buckets.isEmpty():
            hot_doc_ids = checkpoint(
                members.join(hot_buckets, "bucket", "left_semi")
                .select("doc_id")
                .distinct()
            )
            roots = _merge_exact_links(
                roots,
                checkpoint(filter_by_keys(texts, "doc_id", hot_doc_ids)),
                similarity,
            )
            members = explode_buckets(map_to_roots(singletons, "component", roots))
            unresolved_buckets = _find_multi_component_buckets(members, block_size)
        tries *= CANDIDATE_GROWTH_FACTOR
        unresolved_tiles = _build_all_pairs_tiles(
            unresolved_buckets.join(members, "bucket").where(
                col("other_blocks") <= HOT_BUCKET_BLOCKS
            ),
            block_size,
        )
        edges = find_edges(unresolved_tiles, tries)
        roots = compose_roots(roots, connected_components(edges))
        if edges.rows.where("is_last_try").isEmpty():
            delete_checkpoints(candidate_docs, texts)
            return roots


def _build_initial_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build one tile per block, each including the bucket's leader. This connects most of a cluster in linear time."""
    n_blocks = f"ceil(size / {block_size})"
    block_ids = f"if(doc_id = leader, sequence(0, {n_blocks} - 1), array(pmod(xxhash64(doc_id, bucket), {n_blocks})))"
    return members.withColumn("block", explode(expr(block_ids))).withColumn(
        "facing", col("block")
    )


def _merge_exact_links(
    roots: Lookup, texts: DataFrame, similarity: MinHashConfig
) -> Lookup:
    """Return ``roots`` updated with all matches from an exact Jaccard self-join of ``texts``."""
    groups = jaccard_components(
        texts, JaccardConfig(similarity.shingle_words, similarity.percent)
    )
    endpoints = map_to_roots(
        map_to_roots(groups, "doc_id", roots), "component_id", roots
    )
    edges = endpoints.selectExpr(
        "greatest(doc_id, component_id) AS high", "least(doc_id, component_id) AS low"
    )
    return compose_roots(
        roots, connected_components(Lookup(edges.where("high != low").distinct()))
    )


def _find_multi_component_buckets(members: DataFrame, block_size: int) -> Lookup:
    """Return multi-component buckets with their largest component (``main``) and block counts inside and outside it."""
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        max_by("component", "count").alias("main"),
        ceil(F.max("count") / block_size).alias("main_blocks"),
        ceil((F.sum("count") - F.max("count")) / block_size).alias("other_blocks"),
    )
    return Lookup(buckets.where("other_blocks > 0"))


def _build_all_pairs_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that cover every document pair in a bucket, except pairs within its largest component.

    Each document in that component is assigned to one tile. Each such tile holds a replica of all other documents as
    block -1, and about twice as many from the component, so the replicas total less than the bucket's size.
    """
    doc_hash = "xxhash64(doc_id, bucket)"
    # A bucket that fits in one tile is not split.
    is_split = f"size > {2 * block_size}"
    n_main_tiles = "ceil(main_blocks / (2 * other_blocks))"
    main_members = members.where("component = main").selectExpr(
        "*",
        f"if({is_split}, -1, 0) AS facing",
        f"if({is_split}, other_blocks + pmod({doc_hash}, {n_main_tiles}), 0) AS block",
    )
    facing_sql = f"explode(sequence(0, if({is_split}, other_blocks + {n_main_tiles} - 1, 0))) AS facing"
    block_sql = f"CASE WHEN NOT {is_split} THEN 0 WHEN facing < other_blocks THEN pmod({doc_hash}, other_blocks) ELSE -1 END"
    other_members = (
        members.where("component != main")
        .selectExpr("*", facing_sql)
        .selectExpr("*", f"{block_sql} AS block")
    )
    return main_members.unionByName(other_members)


def _propose(tiles: DataFrame, similarity: MinHashConfig, tries: int) -> DataFrame:
    """Return each document's top ``tries`` candidates across its tiles. ``is_last_try`` means more may remain."""
    tile_key = [
        "bucket",
        "least(block, facing) AS low",
        "greatest(block, facing) AS high",
    ]
    candidates = (
        tiles.selectExpr(
            *tile_key, "block", "doc_id", "component", "n_shingles", "bitmap"
        )
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(
            partial(_search_tiles, percent=similarity.percent, count=tries),
            from_arrow_schema(CANDIDATE_PAIR_SCHEMA),
        )
        .distinct()
    )
    ranked = candidates.withColumn(
        "place",
        expr("dense_rank() OVER (PARTITION BY doc_id ORDER BY distance, partner)"),
    )
    return ranked.where(col("place") <= tries).withColumn(
        "is_last_try", col("place") == tries
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], percent: int, count: int
) -> Iterator[pa.RecordBatch]:
    def iter_candidate_pairs() -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for (_, low, high), tile in groupby(rows, key=lambda row: row[:3]):
            blocks = {low: [], high: []}
            for row in tile:
                blocks[row[3]].append(BucketMember(*row[4:]))
            for left, right in {(low, high), (high, low)}:
                for query, partner, distance in find_nearest_candidates(
                    blocks[left], blocks[right], percent, count
                ):
                    yield query.doc_id, query.component, partner.doc_id, partner.component, distance

    pairs = iter_candidate_pairs()
    while chunk := list(islice(pairs, 10_000)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), CANDIDATE_PAIR_SCHEMA)


def _verify_candidates(candidates: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return component edges (``high``, ``low``) for the candidate pairs that pass the exact Jaccard check.

    A rejected ``is_last_try`` candidate is kept as a self-loop to signal that another pass is needed.
    """

    def verify(doc_texts: pa.Array, partner_texts: pa.Array) -> pa.Array:
        shingles = lru_cache(4)(similarity.shingles)
        pairs = zip(doc_texts, partner_texts, strict=True)
        return pa.array(
            [
                similarity.links(shingles(a.as_py()), shingles(b.as_py()))
                for a, b in pairs
            ],
            pa.bool_(),
        )

    checked = candidates.withColumn(
        "linked",
        arrow_udf(verify, "boolean").asNondeterministic()("text", "partner_text"),
    )
    target = "if(linked, partner_component, component)"
    endpoints = [
        f"greatest(component, {target}) AS high",
        f"least(component, {target}) AS low",
    ]
    return checked.where("linked OR is_last_try").selectExpr(*endpoints, "is_last_try")
