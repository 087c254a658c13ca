"""Encode batches of texts as token ids using a `tokenizers` file."""

import functools
import itertools
import os
import re
import string
import threading
from array import array
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tablewarden.llm.arrays import (
    KEY_BYTES,
    to_binary_array,
    lengths_to_offsets,
    hash_keys,
    concat_ranges,
    binary_buffers,
    prefix_keys,
)
from tablewarden.llm.words import SENTENCE_ENDS

ID_TYPE = np.dtype("<u4")
"""The dtype of the token ids in every binary `ids` column."""

# Cache capacity per Python worker, in text pieces and in token ids (96 MiB in total).
_SLOTS = 2**21
_POOL_IDS = 2**23
_IDLE_TIMEOUT_SECONDS = 20

# ASCII character classes that determine where a text is split into pieces.
_OTHER, _GAP, _VISIBLE, _SIGN, _LETTER = range(5)
_CHARACTER_KINDS = {
    **dict.fromkeys(" \n", _GAP),
    **dict.fromkeys(string.digits + string.punctuation, _VISIBLE),
    **dict.fromkeys('.,;:!?")#$%&*', _SIGN),
    **dict.fromkeys(string.ascii_letters, _LETTER),
}
_BYTE_KINDS = bytes(_CHARACTER_KINDS.get(chr(byte), _OTHER) for byte in range(256))

# Synthetic text covering every kind of boundary that `_find_split_offsets` detects.
_PROBE_TEXT = (
    "It's one, (two).\n\nA  b \n c?! 12. d.e:f; é, ü\nG.\nÉ\n i) j\" k# l$ m% n& o*"
)

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class TextEncoder:
    """Encodes whole texts without special tokens and appends `end_id` to each.

    The tokenizer file is read once on the driver and serialized with the tasks.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.narrow_type = np.min_scalar_type(max_id).newbyteorder("<")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        ids, offsets = _tokenizer_cache(self._definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def sentence_starts(self, ids: np.ndarray) -> np.ndarray:
        """Return the indices in `ids` after a newline, or a sentence terminator and whitespace."""
        terminators, newlines, leading_spaces = _tokenizer_cache(
            self._definition
        ).token_classes
        candidates = np.flatnonzero(
            (terminators | newlines).take(ids[:-1], mode="clip")
        )
        followed_by_space = leading_spaces.take(ids[candidates + 1], mode="clip")
        return (
            candidates[followed_by_space | newlines.take(ids[candidates], mode="clip")]
            + 1
        )


class _CachingTokenizer:
    """A tokenizer that caches the token ids of each distinct word.

    Tokens never cross pre-tokenizer boundaries. If the pre-tokenizer splits on words, texts are
    split into pieces at those boundaries and known pieces are read from the cache, which gives the
    same ids several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = self._splits_at_words()
        self._spelling = self._plain_spelling()
        # Each cache slot holds a piece's key, and the offset and count of its ids in the pool.
        self._slots = np.zeros((_SLOTS, 4), np.uint64)
        self._pool = np.empty(_POOL_IDS, ID_TYPE)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_pieces:
            return self._encode_each(texts.to_pylist())
        if self._used > _POOL_IDS * 7 // 8:
            self._slots[:] = self._used = 0
        data, text_offsets = binary_buffers(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        spans = self._look_up(data, split_offsets).view(np.int64)
        starts, counts = spans >> 32, spans & 0xFFFFFFFF
        offsets = lengths_to_offsets(counts)[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return self._pool.take(concat_ranges(starts, counts)), offsets

    @functools.cached_property
    def token_classes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Masks by token id: trailing sentence terminator, trailing newline, leading whitespace."""
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        texts = self._tokenizer.decode_batch(
            [[token_id] for token_id in range(vocab_size)]
        )
        # Vocabularies with an end-of-word suffix have no whitespace tokens.
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        terminators = tuple(char + word_suffix for char in SENTENCE_ENDS)
        return (
            np.array([text.endswith(terminators) for text in texts]),
            np.array([text.endswith("\n") for text in texts]),
            np.array([bool(word_suffix) or text[:1].isspace() for text in texts]),
        )

    def _look_up(self, data: np.ndarray, split_offsets: np.ndarray) -> np.ndarray:
        """Return each piece's packed pool offset and count. A miss overwrites its hash slot."""
        lengths = np.diff(split_offsets)
        keys = prefix_keys(data, split_offsets[:-1], lengths)
        slots = (hash_keys(keys) & (_SLOTS - 1)).view(np.int64)
        *cached_keys, spans = self._slots.take(slots, axis=0).T.copy()
        misses = np.flatnonzero(
            np.any([a != b for a, b in zip(cached_keys, keys.T)], axis=0)
        )
        pieces = to_binary_array(data, split_offsets).take(misses).dictionary_encode()
        unique_pieces = pieces.dictionary.view(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        ids, offsets = self._encode_each(unique_pieces)
        if self._used + len(ids) > len(self._pool):
            self._pool = np.resize(self._pool, self._used + len(ids))
        self._pool[self._used : self._used + len(ids)] = ids
        spans[misses] = ((self._used + offsets[:-1]) << 32 | np.diff(offsets))[
            pieces.indices
        ]
        self._used += len(ids)
        cacheable = misses[lengths[misses] <= KEY_BYTES]
        self._slots[slots[cacheable]] = np.column_stack(
            [keys[cacheable], spans[cacheable]]
        )
        return spans

    def _encode_each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts one by one. Plain words need no splitting and go directly to the model."""
        ids = array("I")
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for text in texts:
            if self._spelling and _PLAIN_WORD.fullmatch(text):
                ids.fromlist(
                    [token.id for token in tokenize(text.translate(self._spelling))]
                )
            else:
                [encoding] = self._tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )
                ids.fromlist(encoding.ids)
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(offsets)

    def _splits_at_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.pre_tokenizer is not None
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(len(_pre_tokenize(token.content)) == 1 for token in added_tokens)
            and self._splits(_PROBE_TEXT)
            == [*itertools.chain(*map(self._splits, _pre_tokenize(_PROBE_TEXT)))]
        )

    def _plain_spelling(self) -> dict[int, str] | None:
        """Return a per-character mapping from plain words to model input, if there is one."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not self._by_pieces or any(
            _PLAIN_WORD.fullmatch(token.content) for token in added_tokens
        ):
            return None
        char_map = {
            ord(char): "".join(self._splits(char)) for char in f" {_LATIN_LETTERS}"
        }
        probe_words = (
            prefix + _LATIN_LETTERS + _LATIN_LETTERS[::-1] for prefix in ("", " ")
        )
        is_valid = all(
            self._splits(word) == [word.translate(char_map)] for word in probe_words
        )
        return char_map if is_valid else None

    def _splits(self, text: str) -> list[str]:
        """Normalize and pre-tokenize `text` into the pieces passed to the tokenizer's model."""
        if (normalizer := self._tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


class _WorkerCache:
    """Caches one tokenizer per Python worker across tasks and evicts it after an idle timeout."""

    def __init__(self):
        self._load = functools.lru_cache(maxsize=1)(_CachingTokenizer)
        self._expiry = None

    def __call__(self, definition: str) -> _CachingTokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._expiry:
            self._expiry.cancel()
        self._expiry = threading.Timer(_IDLE_TIMEOUT_SECONDS, self._load.cache_clear)
        self._expiry.daemon = True
        self._expiry.start()
        return self._load(definition)


_tokenizer_cache = _WorkerCache()


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of word ends, trailing punctuation and line-initial words."""
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    is_letter = kinds == _LETTER
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    continuation_idx = np.flatnonzero(data == 0xC3) + 1
    continuation_idx = continuation_idx[(data[continuation_idx] | 0x20) != 0xB7]
    is_letter[continuation_idx - 1] = is_letter[continuation_idx] = True
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_letter | (kinds >= _VISIBLE))[:-1] & (kinds[1:] == _GAP)
    is_split[1:-1] |= is_split[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
    is_split[1:-1] |= is_letter[:-1] & (kinds[1:] == _SIGN)
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _pre_tokenize(text: str) -> list[str]:
    data = text.encode()
    split_offsets = _find_split_offsets(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )
    return [
        data[start:end].decode() for start, end in itertools.pairwise(split_offsets)
    ]
