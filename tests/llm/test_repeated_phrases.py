import random
from unittest.mock import Mock

from tablewarden.llm import queries, repeated_phrases
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import connect_duckdb, normalize_rows


def assert_removal_matches_brute_force(actual, texts, window):
    expected = brute_force.remove_repeated_phrases(texts, window)
    rows = actual.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words = brute_force.split_words(texts[row.doc_id])
        assert brute_force.split_words(row.kept) == expected[row.doc_id]
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(words),
            len(expected[row.doc_id]),
        )
        assert row.n_removed or row.kept == (texts[row.doc_id] or "")


def test_handles_edge_case_documents_across_shards(spark, as_if_huge):
    actual = repeated_phrases.remove_repeated_spans(
        make_edge_case_documents(spark), shard_bytes=100_000
    )
    assert_removal_matches_brute_force(actual, EDGE_CASE_TEXTS, 13)


def test_removes_overlapping_repeats_when_words_are_substrings_of_each_other(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices(["a", "aa", "A", "é", "ab"], k=rng.randrange(60)))
        for doc_id in rng.sample(range(1000), 80)
    }
    actual = repeated_phrases.remove_repeated_spans(
        documents(spark, texts), window=5, shard_bytes=1000
    )
    assert_removal_matches_brute_force(actual, texts, 5)


def test_deduplication_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    texts = {1: "a b c", 2: "x\ty\na  b c z\nw", 3: "a b\nc", 4: None}
    deduplicated = repeated_phrases.deduplicate_passages(
        documents(spark, texts), window=3
    )
    assert normalize_rows(deduplicated) == [(1, "a b c"), (2, "x\ty\nz\nw"), (4, None)]


def test_sample_results_match_reference_sql(spark, tiny_dir):
    expected = connect_duckdb(tiny_dir).sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert normalize_rows(queries.repeated_passages(spark, tiny_dir)) == normalize_rows(
        expected
    )


def test_removes_standalone_excerpt_of_repeated_passage(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    passage = generate_text(1, 30)
    unshared_passage = generate_text(2, 20)
    excerpt = " ".join(passage.split()[5:18])
    texts = {
        1: passage,
        2: f"{passage} x {excerpt} y",
        3: f"{unshared_passage} x {unshared_passage}",
    }
    assert_removal_matches_brute_force(
        repeated_phrases.remove_repeated_spans(documents(spark, texts)), texts, 13
    )


def test_shard_receives_each_window_shared_by_near_duplicates_once(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    words = generate_text(1, 80).split()
    rng = random.Random(2)
    texts = {0: " ".join(words)}
    for doc_id in range(1, 400):
        changed_positions = rng.sample(range(len(words)), 2)
        texts[doc_id] = " ".join(
            str(doc_id) if i in changed_positions else w for i, w in enumerate(words)
        )
    map_cogroups_spy = Mock(wraps=repeated_phrases.map_cogroups)
    monkeypatch.setattr(repeated_phrases, "map_cogroups", map_cogroups_spy)
    assert_removal_matches_brute_force(
        repeated_phrases.remove_repeated_spans(documents(spark, texts)), texts, 13
    )
    passages = [
        row.passage.split() for row in map_cogroups_spy.call_args.args[1].collect()
    ]
    windows = [
        passage[i : i + 13] for passage in passages for i in range(len(passage) - 12)
    ]
    assert sorted(windows) == sorted(words[i : i + 13] for i in range(len(words) - 12))
