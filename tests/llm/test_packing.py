import functools
import itertools
import random

import pytest

from tablewarden.llm import packing, queries
from tablewarden.llm.tokens import TextEncoder, tokenizer_path
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    decode_token_ids,
    make_edge_case_documents,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"


@pytest.mark.parametrize("seed", range(20))
def test_find_optimal_splits_minimizes_cost(seed):
    rng, capacity = random.Random(seed), 20
    positions = [0, *itertools.accumulate(rng.randint(1, 9) for _ in range(60))]
    penalties = [rng.choice([0, 3, 30]) for _ in positions]

    @functools.cache
    def min_cost(end: int) -> int:
        starts = (
            start
            for start in range(end)
            if positions[end] - positions[start] <= capacity
        )
        return end and min(map(min_cost, starts)) + capacity + penalties[end]

    splits = packing.find_optimal_splits(positions, penalties, capacity)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert all(0 < end - start <= capacity for start, end in itertools.pairwise(splits))
    assert sum(
        capacity + penalties[positions.index(split)] for split in splits[1:]
    ) == min_cost(60)


def test_packing_preserves_tokens_and_order_for_edge_case_documents(spark, as_if_huge):
    encoder = TextEncoder(tokenizer_path(BYTE_BPE_FILE), 1)
    packed = packing.pack_documents(
        make_edge_case_documents(spark), encoder, capacity=512, run_tokens=50_000
    )
    chunks = sorted(
        packed.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    expected = brute_force.tokenize_texts(EDGE_CASE_TEXTS, BYTE_BPE_FILE)
    assert decode_token_ids(b"".join(chunk.ids for chunk in chunks)) == [
        *itertools.chain(*expected.values())
    ]
    for chunk in chunks:
        assert chunk.doc_tokens == len(expected[chunk.doc_id])
        assert (
            decode_token_ids(chunk.ids)
            == expected[chunk.doc_id][chunk.start :][: chunk.length]
        )

    sequences = sorted(packing.build_sequences(packed, 512, pad_id=7).collect())
    chunks_by_sequence = itertools.groupby(chunks, lambda chunk: chunk.sequence_id)
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    for sequence, (_, sequence_chunks) in zip(sequences, chunks_by_sequence):
        chunk_tokens = [decode_token_ids(chunk.ids) for chunk in sequence_chunks]
        assert [*sequence.offsets, sequence.length] == [
            0,
            *itertools.accumulate(map(len, chunk_tokens)),
        ]
        assert decode_token_ids(sequence.ids) == sum(chunk_tokens, []) + [7] * (
            512 - sequence.length
        )


def test_splits_prefer_document_then_sentence_then_word_boundaries(spark):
    texts = {1: "One two. Three", 2: "Four. Five six", 3: "a b c d e. f g h i 3.5"}
    packed = packing.pack_documents(
        documents(spark, texts), TextEncoder(tokenizer_path(BYTE_BPE_FILE), 1), 8
    )
    actual = sorted(packed.select("doc_id", "start", "length", "sequence_id").collect())
    assert actual == [(1, 0, 5, 0), (2, 0, 5, 1), (3, 0, 6, 2), (3, 6, 8, 3)]


def test_sample_documents_need_little_padding(spark, tiny_dir):
    chunks = queries.packed_sequences(spark, tiny_dir).toPandas()
    lengths = chunks.groupby("sequence_id")["length"].sum()
    assert lengths.max() <= 2048 and lengths.mean() > 0.98 * 2048
