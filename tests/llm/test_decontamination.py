import itertools
import re

import pytest

from tablewarden.llm import decontamination, queries
from tablewarden.sources import scratch
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, normalize_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def test_overlaps_allow_at_most_two_mismatches(spark):
    words = [f"w{i}" for i in range(20)]
    items = {
        1: " ".join(words),
        2: "only nine words make up this short test item",
        3: "too short",
    }
    mismatch_cases = [
        *itertools.combinations(range(13), 2),
        (0, 6, 12),
        (0, 1, 2),
        (10, 11, 12),
    ]
    passages = [
        " ".join(
            "other" if i in mismatches else word for i, word in enumerate(words[3:16])
        )
        for mismatches in mismatch_cases
    ]
    passages += [
        items[1].upper().replace(" ", ",\n"),
        " ".join(words[:12]),
        *items.values(),
    ]
    passages += [f"before {passage} after" for passage in passages[::7]]
    texts = dict(enumerate([*passages, items[2].replace("item", "case")]))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items.items())
    actual = decontamination.find_overlaps(documents(spark, texts), benchmark)
    expected = brute_force.overlaps(texts, items)
    assert normalize_rows(actual.drop("item_id")) == normalize_rows(expected)
    assert {doc_id for doc_id, *_ in expected if doc_id < len(mismatch_cases)} == set(
        range(78)
    )


def test_short_items_allow_at_most_one_mismatch(spark):
    # The benchmark items and their variants are synthetic.
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in range(7, 13)}
    texts, expected = {}, []
    for size, words in items.items():
        mismatch_cases = (
            itertools.combinations(range(size), count) for count in range(3)
        )
        for mismatches, padding in itertools.product(
            itertools.chain(*mismatch_cases), ([], ["margin"] * 9)
        ):
            variant = [
                "other" if i in mismatches else word for i, word in enumerate(words)
            ]
            if size >= 8 and len(mismatches) <= 1:
                expected.append((len(texts), len(padding), size, size))
            texts[len(texts)] = " ".join(padding + variant + padding)
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(size, " ".join(words)) for size, words in items.items()],
    )
    actual = normalize_rows(
        decontamination.find_overlaps(documents(spark, texts), benchmark)
    )
    assert len(actual) == len(expected)
    assert actual == normalize_rows(expected)


def test_rejects_min_words_not_covered_by_short_masks(spark):
    with pytest.raises(ValueError, match="miss an overlap of 7 words"):
        decontamination.find_overlaps(
            documents(spark, {}), make_df(spark, BENCHMARK_SCHEMA, []), min_words=7
        )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        decontamination.SpacedSeeds(masks=("#######",))


def test_handles_edge_case_documents_and_benchmark_items(spark, as_if_huge):
    suffix = " ".join(EDGE_CASE_TEXTS[2**40].split()[-15:])
    items = [
        (5, generate_text(1, 14)),
        (4, generate_text(1, 14)),
        (None, suffix),
        (6, None),
        (7, ""),
        (7, ""),
    ]
    actual = decontamination.detect_contamination(
        make_edge_case_documents(spark), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    expected = dict.fromkeys(EDGE_CASE_TEXTS, (False, 0, []))
    expected |= dict.fromkeys([-5, 7, 8], (True, 14, [4]))
    expected |= dict.fromkeys([2**40, 2**41], (True, 15, []))
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, *row) for doc_id, row in expected.items()
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, {1: generate_text(1, 30)})
    assert (
        decontamination.drop_contaminated(
            docs, make_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )


def test_detects_sample_contamination_without_python_udfs(spark, tiny_dir, monkeypatch):
    materialized_dfs = []
    original_materialize = scratch.materialize
    for module in (scratch, decontamination):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(df) or original_materialize(df),
        )
    actual = queries.benchmark_contamination(spark, tiny_dir)
    texts, items = (
        read_column_by_id(tiny_dir, table, "text")
        for table in ("documents", "benchmark")
    )
    expected_ids = {
        doc_id
        for doc_id in texts
        if any(item in texts[doc_id] for item in items.values())
    }
    assert (
        expected_ids
        and {row.doc_id for row in actual.collect() if row.contaminated} == expected_ids
    )
    for df in (*materialized_dfs, actual):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("Python|Arrow|Pandas", plan)
