import json
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rehome.llm.batches import iter_text_batches
from rehome.llm.packing import assemble_sequences, hilbert_index, pack_documents
from rehome.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, packing_manifest
from rehome.llm.token_counts import count_tokens
from rehome.llm.tokenizing import Vocabulary, tokenizer_file
from tests.llm.corpora import SYLLABLES, documents, edge_case_rows, random_text
from tests.support import assert_rows_equal

FRAGMENTS = [*" \t\r\n\x0b\x1c\x85\xa0\u2003\u3000.,!?'×ßéèΣİ\u0301世😀19<|>"]
FRAGMENTS += [" ", "  ", "'s", "The", "ing", "<|endoftext|>"]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@cache
def loaded(name):
    return Vocabulary(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name, text):
    return loaded(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@given(st.lists(TEXT, min_size=1, max_size=4))
@settings(deadline=None, database=None, max_examples=300)
def test_token_ids_match_reference_tokenizer(name, texts):
    ids, offsets = loaded(name)[0].ids(next(iter_text_batches(pa.array(texts))))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_rejects_tokenizer_that_cannot_encode_words_independently(tmp_path):
    definition = json.loads(
        Path(tokenizer_file(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition), encoding="utf-8")
    with pytest.raises(ValueError, match="independently"):
        Vocabulary(str(tmp_path / "other.json"))


@pytest.mark.parametrize("common_pre_tokens", [0, 200])
def test_token_counts_match_reference_regardless_of_broadcast_size(
    spark, common_pre_tokens
):
    rng = random.Random(0)
    rows = [
        *enumerate(
            f"{random_text(rng, 80).title()}, it's 2024.<|endoftext|>"
            for _ in range(40)
        ),
        *edge_case_rows(),
    ]
    assert_rows_equal(
        count_tokens(
            documents(spark, rows),
            tokenizer_file(COUNTING_TOKENIZER),
            common_pre_tokens,
        ),
        [
            (
                doc_id,
                len((text or "").encode()),
                len(reference_token_ids(COUNTING_TOKENIZER, text)),
            )
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(1) == 1).all()


def test_packing_round_trips_without_gaps_and_clusters_similar_documents(spark):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 40
    rows = [
        *enumerate(random_text(rng, 300, lang) for lang in languages),
        *edge_case_rows(),
    ]
    packed_df = pack_documents(
        documents(spark, rows),
        tokenizer_file(PACKING_TOKENIZER),
        end_id=1,
        sequence_length=512,
    )
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )

    position = 0
    unpacked = []
    sequences = defaultdict(bytes)
    for segment in segments:
        assert (
            divmod(position, 512) == (segment.sequence_id, segment.offset)
            and 0 < segment.length <= 512 - segment.offset
        )
        if segment.start == 0:
            unpacked.append((segment.doc_id, segment.doc_tokens, []))
        assert segment.start == len(unpacked[-1][2])
        unpacked[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
        sequences[segment.sequence_id] += segment.ids
        position += segment.length
    expected = [
        (doc_id, [*reference_token_ids(PACKING_TOKENIZER, text), 1])
        for doc_id, text in rows
    ]
    assert_rows_equal(unpacked, [(doc_id, len(ids), ids) for doc_id, ids in expected])
    assert dict(assemble_sequences(packed_df).collect()) == sequences

    packed_languages = [
        languages[doc_id] for doc_id, *_ in unpacked if doc_id in range(len(languages))
    ]
    assert np.mean(np.array(packed_languages[1:]) == packed_languages[:-1]) > 0.85


def test_manifest_is_independent_of_row_order(spark):
    rows = [(doc_id, f"same words {doc_id % 3}") for doc_id in range(30)]
    manifest = packing_manifest(documents(spark, rows)).collect()
    assert_rows_equal(
        packing_manifest(documents(spark, rows[::-1]).repartition(2)), manifest
    )
    for segment in manifest:
        ids = [*reference_token_ids(PACKING_TOKENIZER, rows[segment.doc_id][1]), 1]
        assert segment.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_file(COUNTING_TOKENIZER)).collect()
        == []
    )
    assert packing_manifest(documents(spark, [])).collect() == []
