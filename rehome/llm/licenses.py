"""License detection as an exact set-similarity join of text blocks and templates, using built-in Spark functions.

Tokens are word bigrams, so words that merely occur near each other do not match a notice. A block matches a template
if it contains a given fraction of the template's distinct tokens. Tokens are ordered by ascending corpus frequency,
and the prefix, length and positional filters of Xiao et al. (2008) prune most candidate pairs before verification,
with no false negatives.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    coalesce,
    collect_set,
    concat,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rehome.llm.expressions import bind_once, lower_ascii, named_struct, text_or_empty
from rehome.llm.license_templates import PHRASES, TEMPLATES
from rehome.operators.mutations import literal_rows
from rehome.runtime import checkpoint

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates with up to this many tokens in total are inlined in the plan and broadcast. Larger sets are shuffled.
BROADCAST_TOKENS = 200_000

MIN_STRIDE = 8


class _Template(NamedTuple):
    """A template encoded as sorted token ``ranks``. A block must contain at least ``needed`` of them to match."""

    number: int
    label: str
    ranks: list[int]
    stride: int
    needed: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = 90,
) -> DataFrame:
    """Scan each ``text`` for ``templates``, given as (label, text) pairs, and for literal ``phrases``.

    Returns ``doc_id``, ``n_words`` and two sorted arrays per row. ``places`` has the zero-based ``word`` offset and
    ``label`` of each phrase occurrence. ``matches`` has the starting ``word`` offset, ``label`` and ``containment`` of
    each block that contains at least ``percent``% of a template's tokens. A template's stride is its length rounded up
    to a power of two. Blocks start at every stride and span two strides, so no notice is missed at a block boundary.

    Only the most specific matches are kept: a match is dropped if its matched tokens are a strict subset of those of a
    match in an overlapping block.

    A null text is treated as empty and gets two empty arrays. Duplicate rows and rows with a null id are scanned
    independently, other columns are ignored, and empty input gives empty output. Texts are never truncated.
    """
    template_words = [(label, _words(text)) for label, text in templates]
    if (
        not 0 < percent <= 100
        or not template_words
        or not all(words for _, words in template_words)
    ):
        raise ValueError(
            "there must be templates, each with a word, and a percentage from 1 to 100"
        )
    token_sets = [
        (label, _stride(len(words)), set(map(" ".join, pairwise(words))) or set(words))
        for label, words in template_words
    ]
    vocabulary = sorted(set().union(*[tokens for *_, tokens in token_sets]))
    use_broadcast = sum(len(tokens) for *_, tokens in token_sets) <= BROADCAST_TOKENS

    def build_lookup_table(
        columns: Sequence[str], rows: Sequence[Sequence]
    ) -> DataFrame:
        return literal_rows(docs.sparkSession, columns, rows).hint(
            "broadcast" if use_broadcast else "merge"
        )

    def scan_words(words: Column) -> Column:
        tokens = _extract_tokens(words, vocabulary, use_broadcast)
        return named_struct(
            n_words=size(words).cast("bigint"),
            places=_places(words, phrases),
            tokens=tokens,
        )

    words = regexp_extract_all(lower_ascii(text_or_empty()), lit(WORD_PATTERN), 0)
    scanned = checkpoint(
        docs.select("doc_id", inline(array(bind_once(words, scan_words)))).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    tokens = scanned.select("row", "n_words", inline("tokens"))
    # Safe to collect: there is one count per template token, and the templates are already on the driver.
    token_counts = dict(
        tokens.groupBy("token")
        .count()
        .join(build_lookup_table(["token"], list(zip(vocabulary))), "token")
        .collect()
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            sorted(vocabulary, key=lambda token: token_counts.get(token, 0))
        )
    }
    encoded_templates = [
        _Template(
            template_id,
            label,
            sorted(map(ranks.get, token_set)),
            stride,
            -(-percent * len(token_set) // 100),
        )
        for template_id, (label, stride, token_set) in enumerate(token_sets)
    ]
    blocks = _build_blocks(
        tokens.join(
            build_lookup_table(["token", "rank"], list(ranks.items())), "token"
        ),
        encoded_templates,
    )
    matches = _keep_most_specific_matches(
        checkpoint(_match_templates(blocks, encoded_templates, build_lookup_table)),
        2 * max(stride for _, stride, _ in token_sets),
    )
    matches_by_row = matches.groupBy("row").agg(
        collect_set(struct("word", "label", "containment")).alias("matches")
    )
    return scanned.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        "places",
        sort_array(coalesce("matches", array())).alias("matches"),
    )


def _stride(words: int) -> int:
    return max(MIN_STRIDE, 1 << (words - 1).bit_length())


def _extract_tokens(
    words: Column, vocabulary: Sequence[str], filter_to_vocabulary: bool
) -> Column:
    """Return each bigram ``token`` with its word offset ``at``. Unigrams are included if any template is a single word."""

    def extract_ngrams(use_bigrams: bool) -> Column:
        known_tokens = [token for token in vocabulary if (" " in token) == use_bigrams]

        def build_entry(word: Column, position: Column) -> Column:
            token = (
                concat(word, lit(" "), get(words, position + 1))
                if use_bigrams
                else word
            )
            entry = named_struct(at=position.cast("bigint"), token=token)
            first_words = {ngram.split(" ")[0] for ngram in known_tokens}
            return (
                when(word.isin(first_words) & token.isin(known_tokens), entry)
                if filter_to_vocabulary
                else entry
            )

        return array_compact(transform(words, build_entry))

    return concat(*map(extract_ngrams, {" " in token for token in vocabulary}))


def _build_blocks(tokens: DataFrame, templates: Sequence[_Template]) -> DataFrame:
    """Return each block's starting ``word`` and sorted ``ranks``, if it has enough tokens for some template of its stride."""
    min_overlap = {}
    for *_, stride, needed in templates:
        min_overlap[stride] = min(needed, min_overlap.get(stride, needed))
    strides = array(
        *[
            named_struct(stride=lit(stride), least=lit(needed))
            for stride, needed in min_overlap.items()
        ]
    )
    return (
        tokens.select("*", inline(strides))
        .withColumn(
            "word", expr("explode(array(at - at % stride, at - at % stride - stride))")
        )
        .filter("word BETWEEN 0 AND greatest(n_words - stride - 1, 0)")
        .groupBy("row", "stride", "least", "word")
        .agg(sort_array(collect_set("rank")).alias("ranks"))
        .filter("size(ranks) >= least")
    )


def _match_templates(
    blocks: DataFrame, templates: Sequence[_Template], table: Callable[..., DataFrame]
) -> DataFrame:
    """Return the (block, template) pairs that meet the threshold, with their shared token ranks as ``found``."""
    prefixes = [
        (template_id, stride, rank, needed, len(ranks) - position)
        for template_id, _, ranks, stride, needed in templates
        for position, rank in enumerate(ranks[: len(ranks) - needed + 1])
    ]
    length_filter = "size(ranks) >= needed"
    positional_filter = "least(size(ranks) - place, remaining) >= needed"
    return (
        blocks.selectExpr(
            "*", "posexplode(slice(ranks, 1, size(ranks) - least + 1)) AS (place, rank)"
        )
        .join(
            table(["number", "stride", "rank", "needed", "remaining"], prefixes),
            ["stride", "rank"],
        )
        .filter(f"{length_filter} AND {positional_filter}")
        .dropDuplicates(["row", "stride", "least", "word", "number"])
        .join(
            table(
                ["number", "label", "template"],
                [template[:3] for template in templates],
            ),
            "number",
        )
        .withColumn("found", array_intersect("template", "ranks"))
        .filter("size(found) >= needed")
        .withColumns(
            {
                "end": expr("word + 2 * stride"),
                "containment": expr("size(found) / size(template)"),
            }
        )
        .select("row", "word", "end", "label", "found", "containment")
    )


def _keep_most_specific_matches(matches: DataFrame, max_block_words: int) -> DataFrame:
    """Drop matches subsumed by an overlapping match, joining by region to avoid quadratic work on texts with many notices."""
    regions = (
        f"explode(sequence(word div {max_block_words} - 1, end div {max_block_words}))"
    )
    other_matches = matches.selectExpr(
        "row AS rival_row", f"{regions} AS region", "struct(word, end, found) AS rival"
    )
    overlaps = f"row = rival_row AND word div {max_block_words} = region AND word < rival.end AND rival.word < end"
    is_subsumed = (
        "size(rival.found) > size(found) AND size(array_except(found, rival.found)) = 0"
    )
    return matches.join(
        other_matches, expr(f"{overlaps} AND {is_subsumed}"), "left_anti"
    )


def _places(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        def match_at(word: Column, position: Column) -> Column:
            is_match = word == phrase[0]
            for offset, expected in enumerate(phrase[1:], 1):
                is_match &= get(words, position + offset) == expected
            return when(
                is_match, named_struct(word=position.cast("bigint"), label=lit(label))
            )

        return when(
            array_contains(words, phrase[0]), array_compact(transform(words, match_at))
        ).otherwise(empty_array)

    empty_array = array().cast("array<struct<word: bigint, label: string>>")
    return sort_array(
        concat(
            empty_array,
            *[find_phrase(_words(phrase), label) for phrase, label in phrases.items()],
        )
    )


def _words(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
