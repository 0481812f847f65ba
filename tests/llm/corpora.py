"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SYLLABLES = {
    "north": "th er an re on st ing sh wh ea".split(),
    "south": "ción as os ue ll rr ñ ado mi bo".split(),
    "east": "ка ло ми ну ра то ви же ды пу".split(),
}
WORDS = {
    lang: ["".join(parts) for parts in product(syllables, repeat=3)]
    for lang, syllables in SYLLABLES.items()
}

# Names the operators use internally. Input columns with these names must not cause conflicts or be dropped by a filter.
CONFLICTING_COLUMN_NAMES = "row score spans leaks bucket range key ids term weight total kept place words value kind span".split()


def random_text(rng: random.Random, words: int, lang: str = "north") -> str:
    return " ".join(rng.choices(WORDS[lang], k=words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with words from the "east" vocabulary."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(WORDS["east"])
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[Sequence[int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in pending_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def colliding_words() -> tuple[str, str]:
    """Return a Thue-Morse word and its complement, which collide under polynomial hashing modulo 2 ** 64."""
    return tuple(
        "".join(letters[i.bit_count() % 2] for i in range(2048))
        for letters in ("ab", "ba")
    )


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, empty, blank and very long text, unusual characters and duplicates."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 30)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, "12 + 34 = 46!"),
        (904, "one"),
        (905, "\ufeffİstanbul ΣΑΣ e\u0301 \u212a 世界 😀\u00a0\u2003 \x00\x1f x"),
        (906, random_text(rng, 60_000, "south")),
        (907, "x" * 30_000),
        (908, duplicate_text),
        (909, duplicate_text),
        (909, duplicate_text),
        (None, random_text(rng, 12)),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, adding each conflicting column with its name as its value."""
    docs = create_df(spark, "doc_id bigint, text string", rows).coalesce(3)
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def to_document_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Append the conflicting column values to each row to match the output of ``documents``."""
    return [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
