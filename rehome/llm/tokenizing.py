"""Apply a ``tokenizers`` vocabulary once per distinct pre-token instead of once per occurrence.

A pre-token is a span of raw text between two boundaries that no token crosses. Boundaries occur where whitespace
begins and where sentence punctuation follows a Latin letter.
"""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from rehome.llm.batches import TextBatch, sizes_to_bounds, iter_text_batches

SPACES, PUNCTUATION = (
    np.isin(np.arange(256), list(chars)) for chars in (b" \t\r\n", b".,;:!?")
)
ASCII_LETTERS = np.array([bytes([byte]).isalpha() for byte in range(256)])

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
MULTIBYTE_SPACE_MARKERS = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# Characters with this UTF-8 lead byte are accented letters, except for the multiplication and division signs.
LATIN_LEAD, LATIN_SIGNS = 0xC3, (0x97, 0xB7)

# The regex that byte-level tokenizers use to split text before applying BPE merges.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches deduplicate better, because a smaller fraction of their pre-tokens is distinct.
TOKENIZE_BATCH_BYTES = 3 << 20

PRE_TOKENS_PER_CALL = 4096
LONGEST_PLAIN_BYTES = 256

PROBE_TEXT = " It's  a\tTEST,\n\n of 12 cafés. Été?!  世界!\nEnd \r\n"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def pre_tokenize(texts: TextBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, each occurrence's dictionary index, and the bounds of each text's occurrences."""
    data = texts.data
    space_positions = np.flatnonzero(SPACES[data])
    punct_positions = np.flatnonzero(PUNCTUATION[data])
    last = data.take(punct_positions - 1, mode="clip")
    second_last = data.take(punct_positions - 2, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        punct_positions[
            ASCII_LETTERS[last]
            | (second_last == LATIN_LEAD) & ~np.isin(last, LATIN_SIGNS)
        ]
    ] = True
    is_boundary[space_positions[~_may_follow_space(data, space_positions)]] = (
        is_boundary[texts.bounds]
    ) = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(offsets, texts.bounds),
    )


class Vocabulary:
    """Reproduces the exact output of a JSON-defined tokenizer, without added special tokens, truncation or padding.

    A tokenizer is rejected if its tokens cross pre-token boundaries on a probe text. The file's content is
    serialized with the object, so executors do not need access to the file.
    """

    def __init__(self, path: str):
        self.__setstate__(Path(path).read_text(encoding="utf-8"))
        probe = PROBE_TEXT + "".join(
            f"{special} a{special}b {special} " for special in self._specials
        )
        expected = self._library.encode(probe, add_special_tokens=False).ids
        if self.ids(next(iter_text_batches(pa.array([probe]))))[0].tolist() != expected:
            raise ValueError(
                f"the tokenizer in {path} does not treat words independently of each other"
            )

    def __getstate__(self) -> str:
        return self._definition

    def __setstate__(self, tokenizer_json: str) -> None:
        # Spark already runs one worker per core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition, self._library = tokenizer_json, Tokenizer.from_str(
            tokenizer_json
        )
        self._library.no_truncation()
        self._library.no_padding()
        self.size = self._library.get_vocab_size()
        self._specials = {
            token.content: token_id
            for token_id, token in self._library.get_added_tokens_decoder().items()
        }
        self._ranked = _RankedMerges.of(json.loads(tokenizer_json), self._specials)

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens in each pre-token."""
        return pa.array(map(len, self._encodings(pre_tokens)), pa.int32())

    def ids(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the bounds of each text within them."""
        distinct, occurrences, bounds = pre_tokenize(texts)
        is_plain = (
            _are_plain(distinct) if self._ranked else np.zeros(len(distinct), bool)
        )
        fallback_encodings = self._encodings(distinct.filter(~is_plain))
        id_arrays = [
            pa.array(
                (encoding.ids for encoding in fallback_encodings),
                pa.large_list(pa.uint32()),
            )
        ]
        if is_plain.any():
            id_arrays += [
                self._ranked.encode(batch)
                for batch in iter_text_batches(distinct.filter(is_plain))
            ]
        indices = (
            np.where(
                is_plain, len(id_arrays[0]) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        expanded = pa.concat_arrays(id_arrays).take(indices[occurrences])
        return expanded.values.to_numpy(), expanded.offsets.to_numpy()[bounds]

    def _encodings(self, pre_tokens: pa.Array) -> chain:
        def encode_batch(start: int) -> list:
            texts = [
                raw.decode(errors="replace")
                for raw in pre_tokens[start : start + PRE_TOKENS_PER_CALL].tolist()
            ]
            return self._library.encode_batch_fast(texts, add_special_tokens=False)

        return chain.from_iterable(
            map(encode_batch, range(0, len(pre_tokens), PRE_TOKENS_PER_CALL))
        )


class _RankedMerges:
    """A tiktoken fast path for standard byte-level BPE vocabularies whose token IDs follow merge order."""

    def __init__(self, ranks: dict[bytes, int], special_tokens: dict[str, int]):
        self._encoding = tiktoken.Encoding(
            "",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._lengths = np.zeros(self._encoding.n_vocab, np.int64)
        self._lengths[[*ranks.values(), *special_tokens.values()]] = [
            *map(len, ranks),
            *(len(s.encode()) for s in special_tokens),
        ]

    @classmethod
    def of(cls, config: dict, special_tokens: dict[str, int]) -> "_RankedMerges | None":
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex"),
        ]
        unsupported += [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        unsupported += [
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or model.get("type") != "BPE"
            or any(unsupported)
        ):
            return None
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merged_ids != sorted(set(merged_ids)) or len(
            model["vocab"].keys() - special_tokens
        ) != 256 + len(merged_ids):
            return None
        # Byte-level BPE maps printable bytes to themselves and all other bytes to code points starting at 256.
        unprintable = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable, 256))
        tokens = (
            (token, token_id)
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        )
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): token_id
                for token, token_id in tokens
            },
            special_tokens,
        )

    def encode(self, pre_tokens: TextBatch) -> pa.Array:
        """Return the token IDs of each plain pre-token.

        The pre-tokens are encoded as one concatenated text, which is safe because each still starts a new token.
        """
        ids = self._encoding.encode_to_numpy(
            pre_tokens.data.tobytes().decode(), allowed_special="all"
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_bounds(self._lengths[ids]), pre_tokens.bounds), ids
        )


def _are_plain(pre_tokens: pa.Array) -> np.ndarray:
    """Return a mask of the pre-tokens that are short, start with whitespace and have no trailing whitespace."""

    def compute_mask(batch: TextBatch) -> np.ndarray:
        is_short = np.diff(batch.bounds) <= LONGEST_PLAIN_BYTES
        return (
            is_short
            & SPACES[batch.data[batch.bounds[:-1]]]
            & ~_may_follow_space(batch.data, batch.bounds[1:])
        )

    return np.concatenate(
        [np.zeros(0, bool), *map(compute_mask, iter_text_batches(pre_tokens))]
    )


def _may_follow_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    last = data.take(positions - 1, mode="clip")
    second_last = data.take(positions - 2, mode="clip")
    return (last <= ord(" ")) | (last > 127) & MULTIBYTE_SPACE_MARKERS[second_last]
