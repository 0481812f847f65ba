"""Set overlap self-join that avoids a pair explosion on high-frequency members.

Sets are given as distinct ``(owner, member)`` rows of integers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rehome.operators.skew import checkpoint_with_hot_keys, salted_join
from rehome.runtime import checkpoint, shuffle_partitions

# Approximate rows per hash block. Groups of any size are split into blocks before collect_list.
BLOCK_SIZE = 64


def find_overlapping_sets(df: DataFrame) -> DataFrame:
    """Return exact ``(owner_a, owner_b, shared, jaccard)`` rows for all pairs of sets sharing at least two members.

    Uses prefix filtering (Chaudhuri et al., 2006). Of two shared members, the less frequent cannot be the
    most frequent member of either set. Each set's most frequent member is therefore withheld from candidate
    generation, and one lookup per pair then checks whether a withheld member is also shared. As a result,
    a member that appears in nearly every set generates no candidate pairs.
    """
    df, hot_owners, hot_members = checkpoint_with_hot_keys(df, "owner", "member")
    member_counts = df.groupBy("member").agg(expr("count(1) AS holders"))
    with_counts = checkpoint(salted_join(df, member_counts, "member", hot_members))
    owners = with_counts.groupBy("owner").agg(
        expr(
            "struct(max(struct(holders, member)) AS withheld, owner, count(1) AS size) AS entry"
        )
    )
    entries = salted_join(
        with_counts.filter("holders > 1"), owners, "owner", hot_owners
    )
    pairs = _generate_candidate_pairs(entries.filter("member != entry.withheld.member"))

    # Entries sort by their withheld member. Only the less frequent of the two can also be in the other set.
    pair_counts = pairs.groupBy(
        expr("least(a.owner, b.owner) AS owner_a"),
        expr("greatest(a.owner, b.owner) AS owner_b"),
        expr("a.size + b.size AS sizes"),
        expr("least(a, b).withheld.member AS member"),
        expr("greatest(a, b).owner AS owner"),
    ).agg(expr("count(1) AS offered"))
    joined = pair_counts.join(
        df.selectExpr("*", "1 AS also"), ["owner", "member"], "left"
    )
    overlaps = joined.selectExpr("*", "offered + coalesce(also, 0) AS shared").filter(
        "shared >= 2"
    )
    return overlaps.selectExpr(
        "owner_a", "owner_b", "shared", "shared / (sizes - shared) AS jaccard"
    )


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Generate an ``(a, b)`` pair for each member that two entries share, one tile (pair of blocks) at a time."""
    blocks = (
        entries.selectExpr("member", "entry", f"ceil(holders / {BLOCK_SIZE}) AS blocks")
        .groupBy("member", "blocks", expr("pmod(hash(entry.owner), blocks) AS block"))
        .agg(expr("collect_list(entry) AS entries"))
    )
    diagonal = blocks.selectExpr(
        "entries AS lefts", "entries AS rights", "true AS same"
    )
    multi_block = blocks.filter("blocks > 1")
    high_expr = "explode(sequence(block, blocks - 1))"
    low_expr = "explode(sequence(0L, block))"
    left = multi_block.selectExpr(
        "member", "block AS low", f"{high_expr} AS high", "entries AS lefts"
    )
    right = multi_block.selectExpr(
        "member", f"{low_expr} AS low", "block AS high", "entries AS rights"
    )
    # Tiles are small but compute-heavy, so repartition explicitly to stop AQE coalescing them into a few tasks.
    keys = ["member", "low", "high"]
    partitions = shuffle_partitions(entries.sparkSession)
    joined = (
        left.filter("low < high")
        .repartition(partitions, *keys)
        .join(right.repartition(partitions, *keys), keys)
    )
    tiles = diagonal.unionByName(joined.selectExpr("lefts", "rights", "false AS same"))
    pairs = tiles.selectExpr("same", "rights", "explode(lefts) AS a").selectExpr(
        "same", "a", "explode(rights) AS b"
    )
    return pairs.filter("NOT same OR a.owner < b.owner")
