"""Naive reference implementations of the corpus operators, over dicts of texts keyed by ID."""

import itertools
import math
import re
from collections.abc import Mapping

import xxhash
from tokenizers import Tokenizer

from tablewarden.llm.tokens import tokenizer_path

Texts = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_texts(texts: Texts, tokenizer_file: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return {
        doc_id: [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            1,
        ]
        for doc_id in sorted(texts)
    }


def remove_repeated_phrases(texts: Texts, window: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen.update(ngrams)
    return deduplicated


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def components(fingerprints: Mapping[int, int], radius: int) -> dict[int, int]:
    labels = {}
    for root in sorted(fingerprints):
        stack = [] if root in labels else [root]
        labels.setdefault(root, root)
        while stack:
            current = fingerprints[stack.pop()]
            neighbours = [
                n
                for n in fingerprints
                if n not in labels and (current ^ fingerprints[n]).bit_count() <= radius
            ]
            labels.update(dict.fromkeys(neighbours, root))
            stack += neighbours
    return labels


def overlaps(
    texts: Texts, items: Texts, window: int = 13, max_mismatches: int = 2
) -> set[tuple]:
    """Return each (doc_id, start, length) span matching a benchmark item within the mismatch limit."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    matches = set()
    for (doc_id, text), item in itertools.product(
        texts.items(), map(tokenize, items.values())
    ):
        words, length = tokenize(text), min(window, len(item))
        mismatch_limit = max_mismatches if length == window else 1
        for doc_start, item_start in itertools.product(
            *(range(len(seq) - length + 1) for seq in (words, item))
        ):
            mismatches = sum(
                x != y
                for x, y in zip(
                    words[doc_start : doc_start + length], item[item_start:]
                )
            )
            if length >= 8 and mismatches <= mismatch_limit:
                matches.add((doc_id, doc_start, length))
    return matches


def nearest(
    vectors: Mapping[int, list], query_id: int, k: int
) -> list[tuple[float, int]]:
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
        for vec_id in candidate_ids
    )[:k]
