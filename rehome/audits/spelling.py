"""Fuzzy matching of term names to detect likely typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rehome.functions.text import normalize_name
from rehome.runtime import checkpoint, shuffle_partitions
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import TERM_DATA


def find_similar_term_names(spark: SparkSession, source: Location) -> DataFrame:
    """Find all pairs of term names at Levenshtein distance 1 (one insertion, deletion or substitution).

    Names are normalized and deduplicated, keeping the oldest term. To avoid an all-pairs comparison, names are joined
    on the hashes of their single-character deletions. Two names differ by a substitution if they match after deleting
    the same position, and by an insertion if deleting a character from the longer gives the shorter. The only false
    positives are therefore hash collisions, which a final string comparison removes.
    """
    terms = Site(spark, source)[TERM_DATA].filter("rtrim(name) != ''")
    names = checkpoint(
        terms.groupBy(normalize_name("name").alias("name")).agg(expr("min(tid) AS tid"))
    )
    hashes = checkpoint(
        _single_deletion_hashes(names.repartition(shuffle_partitions(spark), "tid"))
    )
    deletion_hashes = hashes.drop("whole")
    full_hashes = hashes.filter("gap = 1").selectExpr("tid AS other", "whole AS rest")
    substitutions = deletion_hashes.hint("merge").join(
        deletion_hashes.withColumnRenamed("tid", "other"), ["rest", "gap"]
    )
    candidate_pairs = (
        substitutions.filter("tid < other")
        .unionByName(
            deletion_hashes.groupBy("tid", "rest")
            .agg(expr("min(gap) AS gap"))
            .join(full_hashes, "rest")
        )
        .groupBy(
            expr("least(tid, other) AS tid_a"), expr("greatest(tid, other) AS tid_b")
        )
        .agg(expr("min(gap) AS gap"))
        .join(names.selectExpr("tid AS tid_a", "name AS name_a"), "tid_a")
        .join(names.selectExpr("tid AS tid_b", "name AS name_b"), "tid_b")
    )
    deletion_a, deletion_b = (
        f"overlay({name}, '', gap, 1)" for name in ("name_a", "name_b")
    )
    verified_pairs = candidate_pairs.filter(
        f"{deletion_a} IN (name_b, {deletion_b}) OR name_a = {deletion_b}"
    )
    return verified_pairs.select("tid_a", "tid_b", "name_a", "name_b")


def _single_deletion_hashes(names: DataFrame) -> DataFrame:
    """For each ``tid`` and position ``gap``, hash the name without that character (``rest``) and in full (``whole``).

    A name's hash is the XOR of its (character, position) hashes. Deleting a character shifts the suffix left by
    one, so two cumulative XORs give all the hashes in time linear in the name's length.
    """
    char_hashes = names.selectExpr(
        "tid", "posexplode(split(name, '')) AS (at, character)"
    ).selectExpr(
        "tid",
        "at + 1 AS gap",
        "xxhash64(character, at) AS in_place",
        "xxhash64(character, at - 1) AS moved_up",
    )
    running_window = "OVER (PARTITION BY tid ORDER BY gap ROWS UNBOUNDED PRECEDING)"
    full_window = "OVER (PARTITION BY tid)"
    prefix_hash = f"bit_xor(in_place) {running_window} ^ in_place"
    suffix_hash = (
        f"bit_xor(moved_up) {full_window} ^ bit_xor(moved_up) {running_window}"
    )
    return char_hashes.selectExpr(
        "tid",
        "gap",
        f"{prefix_hash} ^ {suffix_hash} AS rest",
        f"bit_xor(in_place) {full_window} AS whole",
    )
