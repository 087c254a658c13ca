"""Check that approximate results stay within their documented error bounds."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from tablewarden.operators.profiling import find_reference_candidates
from tablewarden.operators.sketches import find_orphans_with_bloom_filter
from tablewarden.queries import profiles
from tablewarden.queries.statements import statement
from tests.support import (
    connect_duckdb,
    normalize_rows,
    run_reference_sql,
    write_tables,
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_key_counts_are_within_tolerance(spark, folder):
    keys_sql = f"""
        SELECT table_name, unnest([strftime(loaded_at, '%Y-%m'), 'all']) AS period, key_text
        FROM ({statement("raw_keys")}) WHERE key_text IS NOT NULL"""
    counts_sql = f"""
        SELECT table_name, period, count(*), count(DISTINCT key_text) FROM ({keys_sql}) GROUP BY ALL"""
    expected = normalize_rows(connect_duckdb(folder).sql(counts_sql).fetchall())
    actual = normalize_rows(profiles.approx_uniqueness(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, row_count, estimate), (*_, exact_count) in zip(actual, expected):
        assert estimate <= row_count and abs(estimate - exact_count) <= max(
            2, 0.02 * exact_count
        )


def test_approx_orphans_have_no_false_positives_and_high_recall(spark, folder):
    detected = set(normalize_rows(profiles.approx_integrity(spark, folder)))
    exact = {
        row[:3]
        for row in normalize_rows(run_reference_sql("orphan_values", folder))
        if "nation" not in row[0]
    }
    assert detected <= exact
    for column in {row[0] for row in exact}:
        orphans = {row for row in exact if row[0] == column}
        assert len(orphans - detected) <= max(3, 0.05 * len(orphans))


def test_bloom_filter_results_match_with_and_without_broadcast(spark, settings):
    parent_df = spark.range(128_000).select(F.col("id").cast("int"))
    child_df = spark.range(100_000, 178_000)
    orphans_df = find_orphans_with_bloom_filter(child_df, "id", parent_df, "id")
    assert orphans_df.filter("orphan_value < 128000").isEmpty()
    assert 49_850 < orphans_df.count() < 50_000
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    shuffled_df = find_orphans_with_bloom_filter(child_df, "id", parent_df, "id")
    assert (
        "Broadcast" not in shuffled_df._jdf.queryExecution().executedPlan().toString()
    )
    assert normalize_rows(shuffled_df) == normalize_rows(orphans_df)


def test_sampled_rates_are_within_tolerance_and_deterministic(spark, folder, settings):
    exact = {
        row[0]: row
        for row in normalize_rows(run_reference_sql("business_rule_check", folder))
    }
    actual = normalize_rows(profiles.sampled_rule_rates(spark, folder))
    assert len(actual) == 4
    for rule_id, row_count, sample_size, invalid_count, rate in actual:
        exact_rate = exact[rule_id][2] / row_count
        assert row_count == exact[rule_id][1]
        assert abs(sample_size - row_count / 10) <= 1.5 * math.sqrt(row_count) + 1
        assert rate == pytest.approx(invalid_count / sample_size)
        assert (
            abs(rate - exact_rate)
            <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
            + 3 / sample_size
        )
    settings({"spark.sql.files.maxPartitionBytes": 50_000})
    assert normalize_rows(profiles.sampled_rule_rates(spark, folder)) == actual


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    folder = write_tables(tmp_path, {"raw_lineitem": [{"l_orderkey": 1}] * 10_000})
    assert 850 < profiles.sampled_rule_rates(spark, folder).first().sample_rows < 1150


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    quantiles = profiles.approx_value_quantiles(spark, folder).collect()
    table_by_column = {
        column: t
        for t, columns in profiles.AMOUNT_COLUMNS.items()
        for column in columns
    }
    assert len(quantiles) == len(table_by_column) * len(profiles.PERCENTILES)
    db = connect_duckdb(folder)
    for column, percentile, count, estimate in quantiles:
        non_null_sql = f"SELECT {column}::DOUBLE AS v FROM {table_by_column[column]} WHERE v NOT NULL"
        values = sorted(value for (value,) in db.sql(non_null_sql).fetchall())
        assert count == len(values) and estimate in values
        assert (
            bisect.bisect_left(values, estimate)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            bisect.bisect_right(values, estimate)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_approx_heavy_hitters_are_within_tolerance(spark, folder):
    heavy_hitters = normalize_rows(profiles.approx_heavy_keys(spark, folder))
    for table, columns in profiles.REFERRING_COLUMNS.items():
        for column in columns:
            counts_sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} NOT NULL GROUP BY 1"
            exact = dict(connect_duckdb(folder).sql(counts_sql).fetchall())
            total = sum(exact.values())
            reported = {row[1]: row[2:] for row in heavy_hitters if row[0] == column}
            assert {
                value for value in exact if exact[value] >= 0.01 * total
            } <= reported.keys()
            for value, (count, estimate) in reported.items():
                assert count == total and exact[value] >= 0.005 * total
                assert abs(estimate - exact[value]) <= 0.005 * total


def test_finds_reference_candidates_across_more_than_64_columns(spark):
    wide_df = spark.range(10).select(
        *((F.col("id") + 100 * n).alias(f"c{n}") for n in range(70))
    )
    candidates_df = find_reference_candidates(
        {"wide": wide_df, "narrow": spark.range(6900, 6905)}, 0.9
    )
    assert normalize_rows(candidates_df) == [
        ("narrow.id", "wide.c69", 5, 10, 5, 1.0, True),
        ("wide.c69", "narrow.id", 10, 5, 5, 0.5, False),
    ]
