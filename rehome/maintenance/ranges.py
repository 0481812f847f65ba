"""Change detection between two source snapshots, so an incremental sync rebuilds only what changed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from rehome.operators.digests import (
    DIGEST_COLUMNS,
    aggregate_digests,
    to_partial_digests,
    find_differing_ranges,
    compute_partial_digests,
)
from rehome.operators.membership import filter_by_keys
from rehome.operators.reshape import union_batches
from rehome.schema import Table, columns
from rehome.sources.locations import Location, open_source, open_target
from rehome.sources.site import Site
from rehome.sources.tables import (
    ALIASES,
    CLASS_VALUES,
    FIELDS,
    MAJOR_VALUES,
    NODES,
    POSTMETA,
    POSTS,
    REVISIONS,
    SEARCH_INDEX,
    TERM_NODES,
)

RANGE_WIDTHS = (10_000, 100, 1)

# The column that holds the node id in each table.
NODE_ID_COLUMNS = {
    **dict.fromkeys(
        (NODES, REVISIONS, TERM_NODES, CLASS_VALUES, MAJOR_VALUES, FIELDS), "nid"
    ),
    SEARCH_INDEX: "sid",
}

ALIAS_NODE_ID_EXPR = (
    "if(startswith(src, 'node/'), try_cast(substr(src, 6) AS bigint), NULL)"
)

# Name of an extra digest keyed by revision id, used to detect added and deleted revisions.
REVISION_ID_DIGEST_NAME = f"{REVISIONS.name}.vid"

SOURCE_DIGESTS = Table(
    "source_digests",
    {"name": "string", "id": "bigint", **DIGEST_COLUMNS},
    ("name", "id"),
    split_by="id",
)

CHANGED_RANGES = Table(
    "changed_ranges",
    columns(
        source_table="string",
        width="bigint",
        first_id="bigint",
        earlier_rows="bigint",
        current_rows="bigint",
    ),
    key=("source_table", "width", "first_id"),
    split_by="first_id",
)

# Nodes whose rows in a target table may differ between migrations of the two snapshots.
STALE_NODES = Table(
    "stale_nodes",
    columns(target_table="string", nid="bigint"),
    key=("target_table", "nid"),
    split_by="nid",
)


def record_source_digests(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Store a digest per source table and node, and return node and row counts per table.

    Run this on the exact snapshot being migrated or synced. ``find_changed_ranges`` can then use the
    digests in its place, so the snapshot does not need to be retained.
    """
    digests = aggregate_digests(
        union_batches(_compute_source_digests(Site(spark, source))), width=1
    )
    stored = (
        open_target(spark, target)
        .save(SOURCE_DIGESTS, digests)
        .withColumnRenamed("name", "source_table")
    )
    by_table = stored.filter(_is_keyed_by_node()).groupBy("source_table")
    return by_table.agg(expr("count(1) AS nodes"), expr("sum(row_count) AS row_count"))


def find_changed_ranges(
    spark: SparkSession,
    source: Location,
    earlier: Location,
    target: Location | None = None,
    widths: Sequence[int] = RANGE_WIDTHS,
) -> DataFrame:
    """Find the node id ranges that changed since an earlier source snapshot, from coarse to fine.

    The comparison covers all columns and includes duplicate rows. For each node-keyed table and each width, the
    result lists the changed ranges with their row counts in both snapshots, which may be equal.

    ``earlier`` is the location of the snapshot or of its digests from ``record_source_digests``. Ranges are written to
    ``changed_ranges``, including those for aliases and revision ids. Nodes with affected posts or attributes
    are written to ``stale_nodes`` for use by ``sync_site_incrementally``.
    """
    if not widths or widths[-1] != 1:
        raise ValueError("the last of the widths must be 1")
    site = Site(spark, source)
    baseline = open_source(spark, earlier)
    store = open_target(spark, target)
    has_digests = baseline.exists(SOURCE_DIGESTS)
    baseline_digests = (
        [to_partial_digests(baseline.read(SOURCE_DIGESTS))]
        if has_digests
        else _compute_source_digests(Site(spark, baseline))
    )
    changed_ranges = find_differing_ranges(
        baseline_digests, _compute_source_digests(site), widths
    )
    ranges = store.save(
        CHANGED_RANGES, changed_ranges.withColumnRenamed("name", "source_table")
    )
    store.replace(STALE_NODES, _find_stale_nodes(site, ranges.filter("width = 1")))
    return ranges.filter(_is_keyed_by_node())


def _is_keyed_by_node() -> Column:
    return col("source_table").isin([table.name for table in NODE_ID_COLUMNS])


def _compute_source_digests(site: Site) -> list[DataFrame]:
    return [
        *[
            compute_partial_digests(table.name, site[table], col(column))
            for table, column in NODE_ID_COLUMNS.items()
        ],
        compute_partial_digests(ALIASES.name, site[ALIASES], expr(ALIAS_NODE_ID_EXPR)),
        compute_partial_digests(
            REVISION_ID_DIGEST_NAME, site[REVISIONS].select("vid"), col("vid")
        ),
    ]


def _find_stale_nodes(site: Site, single_id_ranges: DataFrame) -> DataFrame:
    def get_changed_ids(*names: str) -> DataFrame:
        return single_id_ranges.filter(col("source_table").isin(*names)).selectExpr(
            "first_id AS nid"
        )

    # A node can reference a revision that is stored under a different node id.
    changed_vids = filter_by_keys(
        site[REVISIONS].select("vid", "nid"), "nid", get_changed_ids(REVISIONS.name)
    ).select("vid")
    referencing_nodes = (
        site[NODES]
        .join(
            changed_vids.union(get_changed_ids(REVISION_ID_DIGEST_NAME)),
            "vid",
            "left_semi",
        )
        .select("nid")
    )
    stale = {
        POSTS: get_changed_ids(NODES.name, ALIASES.name)
        .union(referencing_nodes)
        .distinct(),
        POSTMETA: get_changed_ids(FIELDS.name),
    }
    return union_batches(
        nodes.withColumn("target_table", lit(table.name))
        for table, nodes in stale.items()
    )
