"""Unicode normalisation, so that words match regardless of typographic differences."""

import re
import unicodedata

import pyarrow as pa

from rehome.llm.batches import TextBatch, to_text_batch

NON_ASCII_PATTERN = re.compile(r"[^\x00-\x7F]+")

# Unicode character name prefixes for scripts written without spaces.
UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TIBETAN",
)


class UnicodeNormalizer(dict):
    """A lazily populated translation table for non-ASCII characters.

    Normalises case, ligatures, full-width forms and composed or decomposed accents. Removes invisible characters,
    replaces punctuation, symbols and whitespace with a space, and splits unspaced scripts into one word per character.
    """

    def __missing__(self, code_point: int) -> str:
        normalized = unicodedata.normalize(
            "NFKD", unicodedata.normalize("NFKD", chr(code_point)).casefold()
        )
        self[code_point] = "".join(map(_pad_unspaced_character, normalized))
        return self[code_point]

    def apply(self, texts: TextBatch) -> TextBatch:
        content = texts.data.tobytes()
        bounds = texts.bounds.tolist()
        normalized = []
        for text in map(content.__getitem__, map(slice, bounds, bounds[1:])):
            if not text.isascii():
                text = NON_ASCII_PATTERN.sub(
                    lambda match: match[0].translate(self),
                    text.decode(errors="replace"),
                ).encode()
            normalized.append(text)
        return to_text_batch(pa.array(normalized, pa.large_binary()))


def _pad_unspaced_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] not in "LMN":
        return "" if category == "Cf" else " "
    return (
        f" {character} "
        if unicodedata.name(character, "").startswith(UNSPACED_SCRIPTS)
        else character
    )
