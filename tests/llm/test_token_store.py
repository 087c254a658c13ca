import zlib

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tablewarden.llm import queries, tokens
from tablewarden.llm.addressable_codes import AddressableCodes
from tablewarden.llm.token_store import TokenStore
from tablewarden.llm.tokens import TextEncoder, tokenizer_path
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    decode_token_ids,
    make_edge_case_documents,
)
from tests.support import make_df

WORD_BPE_FILE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"aB .,$×'\n\t7é\xa0 ́\x00\x1fΣ商",
    "'s",
    "word",
    "<|endoftext|>",
    "x" * 22,
]


@pytest.mark.parametrize("size", [0, 1, 63, 512, 5000])
@pytest.mark.parametrize("bits", [0, 7, 16, 32])
def test_addressable_codes_round_trip_and_support_random_access(size, bits):
    rng = np.random.default_rng(size)
    values = (
        rng.integers(0, 2**bits, size) >> rng.integers(0, bits + 1, size)
    ).astype("<u4")
    codes = AddressableCodes.from_words(AddressableCodes.encode(values).to_words())
    indices = rng.permutation(size)
    assert codes.decode().tolist() == values.tolist()
    assert codes.take(indices).tolist() == values[indices].tolist()
    with pytest.raises(IndexError):
        codes.take([size])


def test_addressable_codes_compress_small_values():
    values = np.where(np.arange(100_000) % 100, 5, 60_000).astype("<u4")
    codes = AddressableCodes.encode(values)
    assert [(level.width, level.count) for level in codes.levels] == [
        (3, 100_000),
        (13, 1000),
    ]
    assert codes.to_words().nbytes * 8 < 4.3 * len(values)


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json", "unsplit"])
def test_cached_encoding_matches_tokenizer_ids(tmp_path, monkeypatch, name):
    monkeypatch.setattr(tokens, "_SLOTS", 64)
    monkeypatch.setattr(tokens, "_POOL_IDS", 256)
    tokenizer = Tokenizer.from_file(
        tokenizer_path(WORD_BPE_FILE if name == "unsplit" else name)
    )
    if name == "unsplit":
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    encoder = TextEncoder(path, end_id=1)

    @hypothesis.settings(deadline=None, database=None, max_examples=150)
    @hypothesis.given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_edge_case_documents_round_trip_and_support_position_lookup(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "a store"))
    encoder = TextEncoder(tokenizer_path(WORD_BPE_FILE), 1)
    store.write(make_edge_case_documents(spark), encoder, segment_bytes=1000)
    expected = brute_force.tokenize_texts(EDGE_CASE_TEXTS, WORD_BPE_FILE)
    stream = [token for ids in expected.values() for token in ids]
    rows = store.documents().collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (
            decode_token_ids(row.ids)
            == expected[row.doc_id]
            == stream[row.start :][: row.n_tokens]
        )

    valid_positions = [*range(0, len(stream), 997), len(stream) - 1]
    positions_df = make_df(
        spark,
        "position long",
        [(n,) for n in (*valid_positions, -1, len(stream), None)],
    )
    assert dict(store.tokens_at(positions_df).collect()) == {
        n: stream[n] for n in valid_positions
    }
    with pytest.raises(FileExistsError):
        store.write(documents(spark, {}), encoder)


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, {}), TextEncoder(tokenizer_path(WORD_BPE_FILE), 1))
    assert store.documents().collect() == []


def test_sample_documents_are_stored_across_multiple_files(
    spark, tiny_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "100k"})
    actual = sorted(
        queries.stored_tokens(spark, tiny_dir, str(tmp_path / "store")).collect()
    )
    expected, start = [], 0
    texts = read_column_by_id(tiny_dir, "documents", "text")
    for doc_id, ids in brute_force.tokenize_texts(texts, WORD_BPE_FILE).items():
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert actual == expected
    assert len(list(tmp_path.rglob("*.dac"))) > 1
