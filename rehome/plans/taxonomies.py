"""Assign target ids to terms and build the links that reference them.

Each term has two ids from different ranges, ``term_id`` and ``term_taxonomy_id``. Links reference the latter.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from rehome.config import TAXONOMIES, MigrationConfig
from rehome.functions.text import slugify
from rehome.functions.values import rename
from rehome.operators.keys import assign_ids
from rehome.operators.lookups import count_children
from rehome.operators.mutations import literal_rows
from rehome.operators.reshape import union_batches
from rehome.operators.skew import checkpoint_with_hot_keys, salted_join
from rehome.plans.categories import build_categories
from rehome.plans.labels import (
    decode_labels,
    with_term_key,
    label_terms,
    match_degree_words,
    term_key,
)
from rehome.schema import Table
from rehome.sources.site import Site
from rehome.sources.tables import SEARCH_INDEX, TAXONOMY, TERMS, TERM_NODES


class MaxIds(NamedTuple):
    """The highest ids already in use. New ids are assigned above these values."""

    term_id: int = 0
    term_taxonomy_id: int = 0


ZERO_MAX_IDS = MaxIds()


def taxonomy_rank() -> Column:
    """Return the rank of a row's ``taxonomy`` in the id assignment order."""
    return expr(f"find_in_set(taxonomy, '{','.join(TAXONOMIES)}')")


def build_unnumbered_terms(names: DataFrame, order_expr: str = "0") -> DataFrame:
    """Build terms without ids from ``(taxonomy, name)`` rows, to be numbered by ``order_expr``, then by name."""
    return names.withColumn("slug", slugify("name")).selectExpr(
        "CAST(NULL AS bigint) AS term_id",
        "name",
        "slug",
        "0L AS term_group",
        "taxonomy",
        "'' AS description",
        "0L AS parent",
        f"{order_expr} AS place",
    )


def degree_terms(site: Site) -> DataFrame:
    """Build a term for every configured degree, including unused ones, in config order."""
    rows = [
        ("degree", name, position) for position, name in enumerate(site.config.degrees)
    ]
    return build_unnumbered_terms(
        literal_rows(site.spark, ["taxonomy", "name", "place"], rows), "place"
    )


def assign_term_ids(
    categories: DataFrame | None,
    other_terms: Sequence[DataFrame],
    max_ids: MaxIds = ZERO_MAX_IDS,
) -> DataFrame:
    """Assign every term a ``term_taxonomy_id``, and non-category terms a ``term_id`` above the category ids.

    Categories sort first, so both ids can be derived from one sequence. The result is read from a
    checkpoint and includes ``source_tid``, which is 0 for non-category terms.
    """
    dfs = (
        list(other_terms)
        if categories is None
        else [categories.selectExpr("*", "0 AS place"), *other_terms]
    )
    terms = assign_ids(
        union_batches(dfs).withColumn("rank", taxonomy_rank()),
        "term_taxonomy_id",
        ["rank", "term_id", "place", "name"],
        after=max_ids.term_taxonomy_id,
    )
    category_count, max_term_id = 0, max_ids.term_id
    if categories is not None and other_terms:
        category_count, max_term_id = terms.selectExpr(
            "count(term_id)", f"greatest(max(term_id), {max_ids.term_id})"
        ).collect()[0]
    id_offset = max_term_id - max_ids.term_taxonomy_id - category_count
    return terms.selectExpr(
        "taxonomy",
        "coalesce(term_id, 0) AS source_tid",
        "name",
        "slug",
        "term_group",
        "description",
        "parent",
        f"coalesce(term_id, term_taxonomy_id + {id_offset}) AS term_id",
        "term_taxonomy_id",
    )


def _filter_coded_taxonomies(taxonomies: Sequence[str]) -> list[str]:
    return [name for name in taxonomies if name in ("class", "major")]


def build_vocabulary(
    site: Site,
    taxonomies: Sequence[str] = TAXONOMIES,
    max_ids: MaxIds = ZERO_MAX_IDS,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Build one row per term in ``taxonomies``, with ids assigned. Pass ``labels`` to avoid decoding them again."""
    term_dfs = [degree_terms(site)] if "degree" in taxonomies else []
    if coded := _filter_coded_taxonomies(taxonomies):
        term_dfs.append(
            build_unnumbered_terms(
                label_terms(decode_labels(site, coded) if labels is None else labels)
            )
        )
    return assign_term_ids(
        build_categories(site) if "category" in taxonomies else None, term_dfs, max_ids
    )


def resolve_labels(
    site: Site, labels: DataFrame, vocabulary: DataFrame, hot: Sequence[str]
) -> DataFrame:
    """Resolve ``(nid, term_key)`` rows to distinct links, each with an ``object_id`` and its term's columns.

    Labels are matched only within their own taxonomy, so a major never matches a category with the same
    name. Labels with no matching term in the vocabulary are dropped.
    """
    terms = vocabulary.filter("taxonomy != 'category'").withColumn(
        "term_key", term_key("name", site.config)
    )
    return salted_join(
        labels.selectExpr("nid AS object_id", "term_key").distinct(),
        terms,
        "term_key",
        hot,
    )


def resolve_categories(site: Site, vocabulary: DataFrame) -> DataFrame:
    """Deduplicate source links and join them to categories on the source term id, analogous to ``resolve_labels``."""
    links = (
        site[TERM_NODES].selectExpr("nid AS object_id", "tid AS source_tid").distinct()
    )
    return salted_join(
        links,
        vocabulary.filter("taxonomy = 'category'"),
        "source_tid",
        site.hot_keys(TERM_NODES, "tid"),
    )


def build_taxonomies(
    site: Site, taxonomies: Sequence[str] = TAXONOMIES, max_ids: MaxIds = ZERO_MAX_IDS
) -> tuple[DataFrame, DataFrame]:
    """Build the vocabulary and its links, decoding the node labels once for both."""
    label_dfs, hot_keys, labels = [], [], None
    if coded := _filter_coded_taxonomies(taxonomies):
        labels, hot_keys = checkpoint_with_hot_keys(
            decode_labels(site, coded), "term_key"
        )
        label_dfs.append(labels)
    if "degree" in taxonomies:
        label_dfs.append(
            with_term_key(
                match_degree_words(site, site[SEARCH_INDEX]), "degree", site.config
            )
        )
        hot_keys += [
            f"degree:{normalized_name}"
            for normalized_name in site.config.degrees_by_folded_name
        ]

    vocabulary = build_vocabulary(site, taxonomies, max_ids, labels)
    links = (
        [
            resolve_labels(site, union_batches(label_dfs), vocabulary, hot_keys).drop(
                "term_key"
            )
        ]
        if label_dfs
        else []
    )
    if "category" in taxonomies:
        links.append(resolve_categories(site, vocabulary))
    return vocabulary, union_batches(links)


def with_target_taxonomy_names(terms: DataFrame, config: MigrationConfig) -> DataFrame:
    """Map each ``taxonomy`` value to its configured name in the target."""
    return terms.withColumn("taxonomy", rename("taxonomy", config.taxonomy_names))


def with_link_counts(taxonomy_df: DataFrame, links: DataFrame) -> DataFrame:
    """Set each taxonomy row's ``count`` to the number of links that reference it."""
    return count_children(taxonomy_df, links, "term_taxonomy_id", "object_id", "count")


def build_taxonomy_tables(
    site: Site, vocabulary: DataFrame, links: DataFrame | None = None
) -> dict[Table, DataFrame]:
    """Build the term and taxonomy tables. Without ``links``, all counts are 0."""
    taxonomy_df = with_target_taxonomy_names(vocabulary, site.config)
    counted_df = (
        taxonomy_df.withColumn("count", lit(0))
        if links is None
        else with_link_counts(taxonomy_df, links)
    )
    return {TERMS: vocabulary, TAXONOMY: counted_df}
