"""Weakly supervised PII detection and redaction using built-in Spark functions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on them. Spark counts each
combination of votes and span features across the corpus. From that table, whose size is bounded by the labelers,
expectation-maximisation estimates each labeler's reliability. The posteriors then train a span classifier that
is applied as a Spark expression.
"""

from dataclasses import dataclass
from math import log1p
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from rehome.llm.expressions import bind_once, named_struct, prefix_scan, text_or_empty
from rehome.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    SPAN_FEATURES,
    WELL_FORMED_SQL,
)
from rehome.llm.weak_supervision import (
    BASE_RATE,
    estimate_reliabilities,
    fit_logistic,
    logit,
    posterior,
)

CONTEXT_CHARACTERS = 40

CANDIDATES_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, value: string, before: string>>"
)


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities, and logistic regression coefficients for the intercept, votes and span features."""

    reliabilities: dict[str, float]
    coefficients: list[float]


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on the unlabeled candidate spans in ``text``. Falls back to the priors if there are none."""
    patterns = sorted(
        docs.select(inline(_candidates_with_features()))
        .groupBy("features")
        .count()
        .collect()
    )
    feature_rows = [pattern.features for pattern in patterns]
    counts = [pattern["count"] for pattern in patterns]
    votes = [row[1 : 1 + len(LABELERS)] for row in feature_rows]
    reliabilities = estimate_reliabilities(votes, counts, len(LABELERS))
    targets = [posterior(row, reliabilities) for row in votes]
    initial_coefficients = [
        logit(BASE_RATE),
        *map(logit, reliabilities),
        *[0.0] * len(SPAN_FEATURES),
    ]
    # Log-scale the counts so that heavily duplicated passages do not dominate rare patterns.
    coefficients = fit_logistic(
        feature_rows, targets, [log1p(count) for count in counts], initial_coefficients
    )
    return SpanClassifier(dict(zip(LABELERS, reliabilities, strict=True)), coefficients)


def pii_spans(classifier: SpanClassifier) -> Column:
    """Return the PII spans in ``text`` as an array of ``kind``, ``start``, ``end`` and ``is_base`` structs.

    Offsets are in code points and end-exclusive. Spans are sorted by kind (in ``KINDS`` order), then by start. Base
    spans are well-formed emails, IP addresses, card numbers and phone numbers. Other candidates are included if the
    classifier accepts them and no base span covers them. A null or empty text has no spans.
    """

    def is_accepted(candidate: Column) -> Column:
        terms = [
            candidate["features"][i] * weight
            for i, weight in enumerate(classifier.coefficients)
        ]
        return candidate["is_base"] | (sum(terms[1:], terms[0]) > 0)

    def key_by_start(span: Column) -> Column:
        return named_struct(
            start=span["start"],
            is_added=~span["is_base"],
            end=span["end"],
            kind=span["kind"],
        )

    def drop_covered(spans: Column) -> Column:
        base_ends = transform(
            spans, lambda span: when(span["is_added"], 0).otherwise(span["end"])
        )
        return bind_once(
            prefix_scan(greatest, base_ends),
            lambda max_ends: F.filter(
                spans, lambda span, i: ~span["is_added"] | (span["end"] > max_ends[i])
            ),
        )

    def key_by_kind(span: Column) -> Column:
        fields = named_struct(
            kind=span["kind"],
            start=span["start"],
            end=span["end"],
            is_base=~span["is_added"],
        )
        return named_struct(
            order=array_position(lit(list(KINDS)), span["kind"]), span=fields
        )

    spans = bind_once(
        sort_array(
            transform(F.filter(_candidates_with_features(), is_accepted), key_by_start)
        ),
        drop_covered,
    )
    return sort_array(transform(spans, key_by_kind))["span"]


def find_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a ``spans`` column computed by ``pii_spans``, replacing any existing column of that name."""
    return docs.withColumn("spans", pii_spans(classifier))


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as [EMAIL]. Overlapping spans share the first span's placeholder.

    All rows and other columns are preserved. Texts without PII, including null and empty ones, are unchanged.
    """

    def mask_text(spans: Column) -> Column:
        # UTF-32 can be sliced directly by code point offset, whereas UTF-8 must be scanned from the start.
        encoded = encode(concat(lit("\ufeff"), "text"), "UTF-32")
        state = named_struct(text=encoded, reach=prefix_scan(greatest, spans["end"]))
        return when(
            size(spans) > 0,
            bind_once(
                state, lambda bound: _mask_spans(bound["text"], spans, bound["reach"])
            ),
        )

    def key_by_start(span: Column) -> Column:
        return named_struct(start=span["start"], end=span["end"], kind=span["kind"])

    keyed_spans = transform(pii_spans(classifier), key_by_start)
    return docs.withColumn(
        "text", coalesce(bind_once(sort_array(keyed_spans), mask_text), "text")
    )


def _mask_spans(encoded: Column, spans: Column, max_ends: Column) -> Column:
    def decode_slice(start: Column, end: Column) -> Column:
        # Prepend the byte order mark to each slice so the decoder does not strip one that belongs to the text.
        slice_bytes = substring(encoded, 4 * start + 5, 4 * (end - start))
        return decode(concat(substring(encoded, 1, 4), slice_bytes), "UTF-32")

    def render_segment(span: Column, i: Column) -> Column:
        prev_end = coalesce(get(max_ends, i - 1), lit(0))
        placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
        return when(
            span["start"] >= prev_end,
            concat(decode_slice(prev_end, span["start"]), placeholder),
        )

    suffix = decode_slice(element_at(max_ends, -1), (length(encoded) / 4).cast("int"))
    return concat(array_join(transform(spans, render_segment), ""), suffix)


def _candidates_with_features() -> Column:
    """Return the candidate spans in ``text`` with ``is_base`` and ``features`` (intercept, votes, span features)."""
    features = ", ".join(["1", *LABELERS.values(), *SPAN_FEATURES.values()])
    is_base = f"span.kind IN {tuple(BASE_KINDS)} AND well_formed"
    span_fields = "span.kind AS kind, span.start AS start, span.end AS end"
    struct_sql = (
        f"struct({span_fields}, {is_base} AS is_base, array({features}) AS features)"
    )
    featurize = expr(
        f"span -> transform(array({WELL_FORMED_SQL}), well_formed -> {struct_sql})[0]"
    )
    return call_function("transform", _extract_candidates(text_or_empty()), featurize)


def _extract_candidates(text: Column) -> Column:
    empty = array().cast(CANDIDATES_SCHEMA)
    groups = []
    for prefilter in dict.fromkeys(kind.needs for kind in KINDS.values()):
        matches = [
            coalesce(_find_matches(text, name), empty)
            for name, kind in KINDS.items()
            if kind.needs == prefilter
        ]
        groups.append(when(text.rlike(prefilter), concat(*matches)).otherwise(empty))
    return concat(*groups)


def _find_matches(text: Column, kind: str) -> Column:
    """Return the regex matches for one PII kind, or null if none. Offsets are derived from match and gap lengths."""
    pattern = lit(KINDS[kind].pattern)

    def with_offsets(values: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            left_context = right(gaps[i], lit(CONTEXT_CHARACTERS))
            return struct(
                lit(kind), end - length(values[i]), end, values[i], left_context
            )

        ends = prefix_scan(
            add, transform(values, lambda value, i: length(gaps[i]) + length(value))
        )
        return transform(ends, build_candidate).cast(CANDIDATES_SCHEMA)

    return bind_once(
        regexp_extract_all(text, pattern, 0),
        lambda values: when(
            size(values) > 0,
            bind_once(split(text, pattern), lambda gaps: with_offsets(values, gaps)),
        ),
    )
