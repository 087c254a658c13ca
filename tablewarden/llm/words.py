"""Array representations of the words in a batch of texts, for vectorized feature extraction."""

import functools
import sys
import unicodedata
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tablewarden.llm.arrays import (
    KEY_BYTES,
    SpanHasher,
    to_binary_array,
    lengths_to_offsets,
    hash_keys,
    parent_indices,
    concat_ranges,
    binary_buffers,
    row_sums,
    prefix_keys,
)

# Sentence terminators, and other punctuation common in prose.
SENTENCE_ENDS = ".!?…。！？।؟"
_PROSE_PUNCTUATION = ",;:'\"¿¡、，；：،"


class CharacterKind(IntEnum):
    """Character classes. The first three are word characters; caseless letters count as LOWER."""

    LOWER = 0
    UPPER = 1
    MARK = 2
    DIGIT = 3
    STOP = 4
    PUNCTUATION = 5
    SYMBOL = 6


class WordSpans:
    """Byte spans of the words in a batch of texts, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = binary_buffers(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = hash_keys(prefix_keys(self.data, self.starts, self.lengths))
        for i in np.flatnonzero(self.lengths > KEY_BYTES):
            hashes[i] = xxh3_64_intdigest(
                self.data[self.starts[i] :][: self.lengths[i]]
            )
        return hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Features are computed once per dictionary entry."""

    chars: np.ndarray
    """The concatenated code points of all dictionary entries."""
    lengths: np.ndarray
    """The number of characters in each dictionary entry."""
    codes: np.ndarray
    """The dictionary index of each word, in text order."""
    counts: np.ndarray
    """The number of words in each text."""

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        spans = WordSpans(texts)
        codes, unique_hashes = pd.factorize(spans.hashes())
        representatives = np.empty(len(unique_hashes), np.int64)
        representatives[codes] = np.arange(len(codes))
        sizes = spans.lengths[representatives]
        data = spans.data[concat_ranges(spans.starts[representatives], sizes)]
        lengths = pc.utf8_length(
            to_binary_array(data, lengths_to_offsets(sizes)).view(pa.large_string())
        )
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        return cls(chars, np.asarray(lengths), codes, spans.counts)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Extract lowercased runs of letters and their combining marks. Entries may repeat."""
        words = cls.between_spaces(texts)
        in_word = words.kinds <= CharacterKind.MARK
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[words.edges] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        marks = np.flatnonzero(words.kinds == CharacterKind.MARK)
        has_letter = (
            np.searchsorted(marks, ends) - np.searchsorted(marks, starts)
            < ends - starts
        )
        in_word[concat_ranges(starts[~has_letter], (ends - starts)[~has_letter])] = (
            False
        )
        run_offsets = np.searchsorted(starts[has_letter], words.edges)
        runs_per_word = np.diff(run_offsets)[words.codes]
        return cls(
            _character_tables()[1].take(words.chars[in_word]),
            (ends - starts)[has_letter],
            concat_ranges(run_offsets[words.codes], runs_per_word),
            words.per_text(runs_per_word),
        )

    @functools.cached_property
    def edges(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    @functools.cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.counts)

    @functools.cached_property
    def kinds(self) -> np.ndarray:
        """The `CharacterKind` of each code point in `chars`."""
        return _character_tables()[0].take(self.chars)

    @functools.cached_property
    def hasher(self) -> SpanHasher:
        """A hasher for spans of `chars`."""
        return SpanHasher(self.chars)

    @functools.cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each dictionary entry, stable across batches."""
        return self.hasher(self.edges[:-1], self.edges[1:])

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        return row_sums(word_values, self.counts)


@functools.cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the `CharacterKind` and lowercase form of every code point."""
    kinds = np.full(sys.maxunicode + 1, CharacterKind.SYMBOL, np.uint8)
    lowercase = np.arange(len(kinds), dtype=np.uint32)
    categories = np.fromiter(
        map(unicodedata.category, map(chr, range(len(kinds)))), "S2"
    )
    for kind, category_names in {
        CharacterKind.LOWER: b"Ll Lm Lo",
        CharacterKind.UPPER: b"Lu Lt",
        CharacterKind.MARK: b"Mn Mc Me",
        CharacterKind.DIGIT: b"Nd Nl No",
        CharacterKind.PUNCTUATION: b"Pd Ps Pe Pi Pf Zs",
    }.items():
        kinds[np.isin(categories, category_names.split())] = kind
    kinds[[*map(ord, _PROSE_PUNCTUATION)]] = CharacterKind.PUNCTUATION
    kinds[[*map(ord, SENTENCE_ENDS)]] = CharacterKind.STOP
    uppercase = np.flatnonzero(kinds == CharacterKind.UPPER)
    lowercase[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return kinds, lowercase
