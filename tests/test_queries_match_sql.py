"""Check that every query expressible in SQL matches its reference SQL statement."""

import pytest
from tablewarden.queries import statements
from tablewarden.queries.index import all_queries
from tests.support import normalize_rows, run_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statements.names()]


def assert_query_matches_sql(spark, name: str, folder: str) -> int:
    result = QUERIES[name](spark, folder)
    expected = run_reference_sql(name, folder)
    assert result.columns == expected.column_names
    assert normalize_rows(result) == normalize_rows(expected)
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert assert_query_matches_sql(spark, name, small_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_code_paths(
    spark, awkward_dir, as_if_huge, name
):
    assert assert_query_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "failure_incidents",
        "flaky_testcases",
        "quarantine_lines",
        "stream_failure_alerts",
        "stream_late_parents",
    ],
)
def test_matches_sql_on_edge_cases_with_only_explicit_broadcasts(
    spark, awkward_dir, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert assert_query_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_queries_without_reference_sql_run_on_empty_tables(spark, empty_dir, name):
    expected_counts = {"sampled_rule_rates": 4, "approx_value_quantiles": 30}
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_counts.get(
        name, 0
    )
