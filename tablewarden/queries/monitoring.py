"""Reports and maintenance jobs for the result history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablewarden.jobs.maintenance import compact_history
from tablewarden.operators import history, versions
from tablewarden.queries.retail import (
    TODAY,
    previous_month_start,
    create_seeded_store,
    tables,
)


def latest_status(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each testcase's status, including new regressions and checks that stopped running."""
    return history.get_current_status(
        *_load_history_and_testcases(spark, data_dir), today
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weighted score from the latest outcomes per table, per schema and overall."""
    return history.build_scorecard(*_load_history_and_testcases(spark, data_dir))


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by schema and day, with a rolling seven-day pass rate."""
    return history.compute_daily_trend(*_load_history_and_testcases(spark, data_dir))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failures into incidents, with their size and time to recovery."""
    return history.find_incidents(tables(spark, data_dir)["result_history"])


def flaky_testcases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 flakiest checks per schema, among those with at least 10 results."""
    return history.rank_flaky_testcases(
        *_load_history_and_testcases(spark, data_dir), min_results=10, limit=10
    )


def reevaluate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical results whose outcome would change under the current bounds."""
    return history.reevaluate_results(*_load_history_and_testcases(spark, data_dir))


def results_on_outdated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans that ran testcases from an already superseded model version."""
    registry = tables(spark, data_dir)["schema_versions"]
    return versions.find_outdated_results(
        *_load_history_and_testcases(spark, data_dir), registry
    )


def compact_result_history(
    spark: SparkSession, data_dir: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Archive consecutive duplicate results from before last month; return the remaining history."""
    store = create_seeded_store(tables(spark, data_dir), output, "result_history")
    compact_history(
        store.history,
        store.results_table("result_archive"),
        previous_month_start(today),
    )
    return store.history.read()


def _load_history_and_testcases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = tables(spark, data_dir)
    return inputs["result_history"], inputs["testcases"]
