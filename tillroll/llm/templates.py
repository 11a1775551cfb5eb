"""Tokenize texts into templates with typed placeholders for numbers, names and units."""

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tillroll.llm.hashing import (
    RaggedArray,
    counts_to_offsets,
    hash_spans,
    hash_windows,
    concat_ranges,
    mix64,
)

WORD, NUMBER, UNIT, NAME = range(4)

# Window forms: a template that is at least half words, a template that is mostly placeholders, or literal tokens.
TELLING, LOOSE, LITERAL = range(3)

# Character classes: separator, part of a word, part of a number, or single-character token (e.g. an ideograph).
_GAP, _LETTER, _DIGIT, _ALONE = range(4)
_NUMBER_SEPARATORS = [ord(separator) for separator in ".,/:"]
_UNIT_SYMBOLS = "$€£¥%"

# English words for numbers and units of measure, and common sentence starters that should not be treated as names.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"""
_UNIT_WORDS = "mm cm km ft mg kg lb lbs oz ml mph kph percent"
_UNIT_NOUNS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile
    gram kilogram ounce pound ton liter litre gallon second minute hour day week month year cent dollar euro degree"""
_SENTENCE_STARTERS = """a after an and are as at before but by each every for from he her his how i if in is it of on she so that
    the then there they this to was we what when where which while who why with you"""

_PLURAL_TO_SINGULAR = {f"{noun}s": noun for noun in _UNIT_NOUNS.split()} | {
    "feet": "foot",
    "inches": "inch",
}

_TOKEN_TYPES = {
    **dict.fromkeys(_NUMBER_WORDS.split(), NUMBER),
    **dict.fromkeys(
        [
            *_UNIT_SYMBOLS,
            *_UNIT_WORDS.split(),
            *_UNIT_NOUNS.split(),
            *_PLURAL_TO_SINGULAR,
        ],
        UNIT,
    ),
    **dict.fromkeys(_SENTENCE_STARTERS.split(), WORD),
}

_PLACEHOLDER_HASHES = mix64(np.arange(4, dtype=np.uint64))


class TokenWindows(NamedTuple):
    """Hashes, forms and batch-wide start offsets of fixed-width token windows, for one ``with_names`` setting."""

    with_names: bool
    hashes: np.ndarray
    forms: np.ndarray
    starts: np.ndarray


class TokenizedTemplates(NamedTuple):
    """Token hashes and types for a batch of texts. Hashes ignore case and treat plural units as singular."""

    tokens: RaggedArray
    kinds: np.ndarray

    def slot_kinds(self, with_names: bool) -> np.ndarray:
        """Return token types, optionally treating names as words, since a copy may have lost their capitalisation."""
        return (
            self.kinds if with_names else np.where(self.kinds == NAME, WORD, self.kinds)
        )

    def windows(self, width: int) -> Iterator[TokenWindows]:
        """Yield the template hashes of all sliding windows, with and without name placeholders.

        A run of placeholders would match anything, so windows that are mostly placeholders are also hashed as
        literal tokens. Literal hashes do not depend on ``with_names``.
        """
        starts = concat_ranges(
            self.tokens.bounds[:-1], np.maximum(self.tokens.counts - width + 1, 0)
        )
        for with_names in (False, True):
            token_types = self.slot_kinds(with_names)
            word_prefix_sums = counts_to_offsets(token_types == WORD)
            is_mostly_placeholders = (
                2 * (word_prefix_sums[starts + width] - word_prefix_sums[starts])
                < width
            )
            forms = np.where(is_mostly_placeholders, np.int8(LOOSE), np.int8(TELLING))
            template = np.where(
                token_types == WORD,
                self.tokens.values,
                _PLACEHOLDER_HASHES.take(token_types),
            )
            yield TokenWindows(
                with_names,
                hash_windows(template, width)[starts] + np.uint64(with_names),
                forms,
                starts,
            )
            if not with_names:
                literal_starts = starts[is_mostly_placeholders]
                literal_hashes = hash_windows(self.tokens.values, width)[literal_starts]
                yield TokenWindows(
                    with_names,
                    literal_hashes,
                    np.full(len(literal_starts), LITERAL, np.int8),
                    literal_starts,
                )


class TemplateTokenizer:
    """Tokenize texts into templates using lookup tables over all UTF-16 code units. Punctuation is ignored."""

    def __init__(self) -> None:
        characters = list(map(chr, range(1 << 16)))
        self._classes = np.array(list(map(_classify_character, characters)), np.uint8)
        self._folded = np.array(
            [ord(character.casefold()[0]) for character in characters], "<u2"
        )
        self._is_capital = np.array(list(map(str.isupper, characters)))
        lexicon_hashes = self._hashes(_TOKEN_TYPES)
        singular_hashes = self._hashes(
            _PLURAL_TO_SINGULAR.get(word, word) for word in _TOKEN_TYPES
        )
        order = np.argsort(lexicon_hashes)
        self._listed = lexicon_hashes[order]
        self._singulars = singular_hashes[order]
        self._listed_kinds = np.array(list(_TOKEN_TYPES.values()))[order]

    def read(self, texts: list[bytes]) -> TokenizedTemplates:
        templates = self._by_shape(texts)
        lexicon_indices = np.searchsorted(self._listed[:-1], templates.tokens.values)
        in_lexicon = self._listed[lexicon_indices] == templates.tokens.values
        templates.kinds[in_lexicon] = self._listed_kinds[lexicon_indices[in_lexicon]]
        templates.tokens.values[in_lexicon] = self._singulars[
            lexicon_indices[in_lexicon]
        ]
        return templates

    def _hashes(self, words: Iterable[str]) -> np.ndarray:
        return self._by_shape([" ".join(words).encode()]).tokens.values

    def _by_shape(self, texts: list[bytes]) -> TokenizedTemplates:
        """Tokenize and classify by word shape: digits indicate a number, and a single leading capital a name."""
        normalised = (
            unicodedata.normalize("NFKC", text.decode(errors="replace"))
            for text in texts
        )
        encoded = [
            f" {text} ".replace("ß", "ss").encode("utf-16-le") for text in normalised
        ]
        code_units = np.frombuffer(b"".join(encoded), "<u2")
        classes = self._classes.take(code_units)
        digit_indices = np.flatnonzero(classes == _DIGIT)
        between_digits = digit_indices[:-1][np.diff(digit_indices) == 2] + 1
        classes[
            between_digits[np.isin(code_units[between_digits], _NUMBER_SEPARATORS)]
        ] = _DIGIT

        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _ALONE)) + 1
        )
        start_indices = np.flatnonzero(classes[boundaries] != _GAP)
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        hashes = hash_spans(
            self._folded.take(code_units).tobytes(), 2 * starts, 2 * (ends - starts)
        )
        counts = np.diff(
            np.searchsorted(
                starts,
                counts_to_offsets(np.array([len(text) // 2 for text in encoded])),
            )
        )

        token_types = np.full(len(starts), WORD, np.int8)
        token_types[
            self._is_capital[code_units[starts]]
            & ~self._is_capital[code_units[starts + 1]]
        ] = NAME
        token_types[classes[starts] == _DIGIT] = NUMBER
        return TokenizedTemplates(RaggedArray(hashes, counts), token_types)


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _ALONE if unicodedata.east_asian_width(character) == "W" else _LETTER
    if character.isdecimal():
        return _DIGIT
    return _ALONE if character in _UNIT_SYMBOLS else _GAP
