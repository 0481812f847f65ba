import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rehome.llm.batches import (
    NOT_SPACE,
    WordBatch,
    bounds_to_segment_ids,
    iter_text_batches,
)

TEXTS = st.lists(st.none() | st.text("abAB é😀\n\t\x00", max_size=12), max_size=8)


@given(TEXTS, st.integers(1, 30))
@settings(deadline=None, database=None)
def test_batching_and_tokenization_match_python_reference(texts, max_bytes):
    actual, hash_by_word = [], {}
    for batch in iter_text_batches(
        pa.array(["passed over", *texts], pa.string())[1:], max_bytes
    ):
        words = WordBatch(batch, NOT_SPACE)
        row_ids = bounds_to_segment_ids(words.bounds)
        words_by_row = [[] for _ in range(len(batch))]
        spans = zip(
            batch.code_points(row_ids, words.starts),
            batch.code_points(row_ids, words.ends),
            strict=True,
        )
        for row_id, (start, end), digest in zip(
            row_ids, spans, words.hashes(), strict=True
        ):
            word = texts[len(actual) + row_id][start:end].encode().lower()
            words_by_row[row_id].append(word)
            assert hash_by_word.setdefault(word, digest) == digest
        actual += words_by_row
    assert actual == [(text or "").encode().lower().split() for text in texts]
    assert len(set(hash_by_word.values())) == len(hash_by_word)
