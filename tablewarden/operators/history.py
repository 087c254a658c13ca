"""Result history analysis: current status, scores, trends, incidents and flakiness."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.names import extract_schema_name
from tablewarden.functions.outcomes import evaluate_bounds, percent, safe_divide
from tablewarden.functions.text import normalize_text
from tablewarden.functions.times import timestamp_literal, seconds_between
from tablewarden.model import (
    KO,
    LOWER_BOUND,
    OK,
    RESULT_COLUMNS,
    RESULT_KEY,
    UPPER_BOUND,
)
from tablewarden.operators.checks import total
from tablewarden.operators.relational import first_per_key, top_per_key, union_all
from tablewarden.operators.skew import join_lookup, prefilter_by_keys
from tablewarden.operators.timeline import (
    min_after,
    next_row,
    previous_row,
    with_running_aggregates,
)
from tablewarden.sources.scratch import materialize

TESTCASE, TIME, VALUE, OUTCOME = RESULT_COLUMNS


def judged(history: DataFrame) -> DataFrame:
    """Filter to passed or failed results, since errors and skips do not reflect data quality."""
    return history.filter(F.col(OUTCOME).isin(OK, KO))


def get_latest_results(history: DataFrame) -> DataFrame:
    return first_per_key(history, [TESTCASE], [F.desc(TIME)])


def get_latest_outcomes(history: DataFrame, *group_columns: Column) -> DataFrame:
    """Return `passed` and `failed` flags for the latest result per `tst_idf` and group.

    Comparing max timestamps needs only a hash aggregation, whereas selecting the latest row would
    need a sort.
    """

    def is_latest_outcome(outcome: str) -> Column:
        return _last_outcome_time(outcome).eqNullSafe(F.max(TIME))

    return history.groupBy(F.col(TESTCASE).alias("tst_idf"), *group_columns).agg(
        is_latest_outcome(OK).alias("passed"), is_latest_outcome(KO).alias("failed")
    )


def get_current_status(
    history: DataFrame, testcases: DataFrame, today: date
) -> DataFrame:
    """Return each testcase's last two outcomes, last success time and days since its last run."""

    def value_at(position: int, column: str) -> Column:
        return F.max(F.when(F.col("position") == position, F.col(column)))

    recent_results = (
        top_per_key(history, [TESTCASE], [F.desc(TIME)], 2, "position")
        .groupBy(TESTCASE)
        .agg(
            value_at(1, TIME).alias("last_run_at"),
            value_at(1, VALUE).alias("last_value"),
            value_at(1, OUTCOME).alias("last_outcome"),
            value_at(2, OUTCOME).alias("previous_outcome"),
        )
    )
    run_stats = history.groupBy(TESTCASE).agg(
        F.count("*").alias("run_count"), _last_outcome_time(OK).alias("last_ok_at")
    )
    run_summary = recent_results.join(run_stats, TESTCASE).withColumnRenamed(
        TESTCASE, "tst_idf"
    )
    is_regression = F.col("last_outcome").eqNullSafe(KO) & F.col(
        "previous_outcome"
    ).eqNullSafe(OK)
    return testcases.join(run_summary, "tst_idf", "left").select(
        "tst_idf",
        F.zeroifnull("run_count").alias("run_count"),
        "last_run_at",
        "last_value",
        "last_outcome",
        "previous_outcome",
        "last_ok_at",
        F.datediff(F.lit(today), F.to_date("last_run_at")).alias("days_idle"),
        is_regression.alias("is_regression"),
    )


def find_unreported_checks(
    plan: DataFrame, history: DataFrame, project_testcases: DataFrame
) -> DataFrame:
    """Find planned checks with no result from the latest project scan that should have run them.

    A check whose result never reaches the history neither passes nor fails, so scores miss it.
    `project_testcases` maps each `project_name` to all its current and former `tst_idf` values, and
    any result for these indicates a scan. A rerun includes only planned checks that had not passed,
    so any other result implies a full scan. A check that last passed is expected in full scans
    only, and all others in every scan.
    """
    join_key = ["project_name", "tst_idf"]
    plan_columns = [*join_key, "dataset", "kind"]
    plan = materialize(plan.select(*plan_columns, F.lit(True).alias("is_planned")))
    with_previous = with_running_aggregates(
        history, [TESTCASE], [TIME], previous=previous_row(TIME, OUTCOME)
    )
    run_time_after_pass = F.when(F.col(f"previous.{OUTCOME}") == OK, F.col(TIME))
    run_stats = with_previous.groupBy(F.col(TESTCASE).alias("tst_idf")).agg(
        F.max(TIME).alias("last_run_at"),
        F.max(run_time_after_pass).alias("last_repeated_at"),
        _last_outcome_time(OK).eqNullSafe(F.max(TIME)).alias("passed"),
    )
    checks = materialize(
        plan.join(project_testcases.select(*join_key), join_key, "full").join(
            run_stats, "tst_idf", "left"
        )
    )
    full_scan_time = F.when(F.col("is_planned"), F.col("last_repeated_at"))
    scans = checks.groupBy("project_name").agg(
        F.max("last_run_at").alias("last_scan_at"),
        F.max(full_scan_time.otherwise(F.col("last_run_at"))).alias(
            "last_full_scan_at"
        ),
    )
    expected_at = F.when(F.col("passed"), F.col("last_full_scan_at")).otherwise(
        F.col("last_scan_at")
    )
    return (
        join_lookup(checks.filter("is_planned"), scans, ["project_name"])
        .filter(F.coalesce(F.col("last_run_at") < expected_at, expected_at.isNotNull()))
        .select(*plan_columns, expected_at.alias("last_scan_at"), "last_run_at")
    )


def build_scorecard(history: DataFrame, testcases: DataFrame) -> DataFrame:
    """Compute the weighted percentage of passing testcases per dataset, per schema and overall."""
    weight = F.coalesce("tst_poids", F.lit(1.0))
    dataset_stats = (
        get_latest_outcomes(history)
        .join(testcases, "tst_idf")
        .groupBy(normalize_text("tst_table_cible").alias("dataset"))
        .agg(
            F.count("*").alias("testcase_count"),
            F.count_if("passed").alias("ok_count"),
            F.count_if("failed").alias("ko_count"),
            total(F.when(F.col("passed"), weight)).alias("passed_weight"),
            total(F.when(F.col("passed") | F.col("failed"), weight)).alias(
                "judged_weight"
            ),
        )
    )
    aggs = [
        total(name).alias(name) for name in ("testcase_count", "ok_count", "ko_count")
    ]
    aggs.append(percent(F.sum("passed_weight"), F.sum("judged_weight")).alias("score"))
    scores_by_level = {
        "dataset": dataset_stats.groupBy(F.col("dataset").alias("scope_name")).agg(
            *aggs
        ),
        "schema": dataset_stats.groupBy(
            extract_schema_name("dataset").alias("scope_name")
        ).agg(*aggs),
        "total": dataset_stats.agg(F.lit("ALL").alias("scope_name"), *aggs),
    }
    return union_all(
        df.select(F.lit(level).alias("level"), "*")
        for level, df in scores_by_level.items()
    )


def compute_daily_trend(history: DataFrame, testcases: DataFrame) -> DataFrame:
    """Count each day's final outcomes per schema, with daily and rolling 7-day pass rates."""
    schemas = _get_testcase_schemas(testcases).withColumnRenamed("tst_idf", TESTCASE)
    results = join_lookup(history, schemas, [TESTCASE])
    daily_counts = (
        get_latest_outcomes(
            results, F.col("schema_name"), F.to_date(TIME).alias("run_date")
        )
        .groupBy("schema_name", "run_date")
        .agg(
            F.count_if("passed").alias("ok_count"),
            F.count_if("failed").alias("ko_count"),
            F.count_if(~F.col("passed") & ~F.col("failed")).alias("other_count"),
        )
    )
    window_7d = (
        Window.partitionBy("schema_name")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-6, 0)
    )
    passed_count = F.col("ok_count")
    evaluated_count = F.col("ok_count") + F.col("ko_count")
    return daily_counts.withColumns(
        {
            "pass_rate": safe_divide(passed_count, evaluated_count),
            "pass_rate_7d": safe_divide(
                F.sum(passed_count).over(window_7d),
                F.sum(evaluated_count).over(window_7d),
            ),
        }
    )


def find_incidents(history: DataFrame) -> DataFrame:
    """Group consecutive failures into incidents, with the time of the resolving pass, if any."""
    hours_to_resolve = (
        seconds_between(F.col("started_at"), F.col("resolved_at")).cast("double") / 3600
    )
    return (
        _failures_with_recovery(history)
        .groupBy(TESTCASE, "resolved_at")
        .agg(
            F.min(TIME).alias("started_at"),
            F.max(TIME).alias("last_failed_at"),
            F.count("*").alias("failure_count"),
            F.max(VALUE).alias("max_value"),
        )
        .select(
            TESTCASE,
            "started_at",
            "last_failed_at",
            "failure_count",
            "max_value",
            "resolved_at",
            hours_to_resolve.alias("hours_to_resolve"),
        )
    )


def get_first_incident_failures(history: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` failures of each incident, with `position` and `resolved_at`."""
    failures = _failures_with_recovery(history)
    return top_per_key(failures, [TESTCASE, "resolved_at"], [TIME], limit, "position")


def alerts(failures: DataFrame, failure_threshold: int) -> DataFrame:
    """Return one alert per incident that reaches `failure_threshold` consecutive failures.

    `failures` is the output of `get_first_incident_failures`.
    """
    return failures.filter(F.col("position") == failure_threshold).select(
        TESTCASE,
        F.col(TIME).alias("raised_at"),
        F.col(VALUE).alias("raised_value"),
        F.col("resolved_at").alias("cleared_at"),
    )


def with_flips(history: DataFrame) -> DataFrame:
    """Return pass/fail results with `failed` and `flipped` (outcome changed) flags.

    `flipped` is null for a testcase's first result. Testcases that never failed have no flips and
    may be omitted.
    """
    failed = (F.col(OUTCOME) == KO).alias("failed")
    results = _prefilter_failed_testcases(history).select(TESTCASE, TIME, failed)
    with_previous = with_running_aggregates(
        results, [TESTCASE], [TIME], previous=previous_row(TIME, "failed")
    )
    flipped = F.col("failed") != F.col("previous.failed")
    return with_previous.select(*results.columns, flipped.alias("flipped"))


def rank_flaky_testcases(
    history: DataFrame, testcases: DataFrame, min_results: int, limit: int
) -> DataFrame:
    """Return the `limit` testcases with the highest pass/fail flip rate in each schema."""
    flip_rates = (
        with_flips(history)
        .groupBy(F.col(TESTCASE).alias("tst_idf"))
        .agg(
            F.count("*").alias("evaluated_count"),
            F.count_if("flipped").alias("flip_count"),
        )
        .filter((F.col("evaluated_count") >= min_results) & (F.col("flip_count") > 0))
        .withColumn(
            "flip_rate", safe_divide(F.col("flip_count"), F.col("evaluated_count") - 1)
        )
    )
    return top_per_key(
        flip_rates.join(_get_testcase_schemas(testcases), "tst_idf"),
        ["schema_name"],
        [F.desc("flip_rate"), "tst_idf"],
        limit,
        "flaky_rank",
    ).select("schema_name", "flaky_rank", *flip_rates.columns)


def reevaluate_results(history: DataFrame, testcases: DataFrame) -> DataFrame:
    """Return past results whose outcome would differ under their testcase's current bounds."""
    bounds = testcases.select(
        F.col("tst_idf").alias(TESTCASE), LOWER_BOUND, UPPER_BOUND
    ).filter(F.col(LOWER_BOUND).isNotNull() & F.col(UPPER_BOUND).isNotNull())
    new_outcome = evaluate_bounds(F.col(VALUE), F.col(LOWER_BOUND), F.col(UPPER_BOUND))
    return (
        join_lookup(judged(history), bounds, [TESTCASE])
        .withColumnRenamed(OUTCOME, "old_outcome")
        .select(*RESULT_KEY, VALUE, "old_outcome", new_outcome.alias("new_outcome"))
        .filter(F.col("old_outcome") != F.col("new_outcome"))
    )


def mark_redundant(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Add `is_redundant` for results before `cutoff_date` that repeat the previous result.

    Both value and outcome must match. A testcase's latest result is never redundant.
    """
    with_neighbours = with_running_aggregates(
        history,
        [TESTCASE],
        [TIME],
        previous=previous_row(TIME, VALUE, OUTCOME),
        following=next_row(TIME),
    )
    is_redundant = (
        (F.col(TIME) < timestamp_literal(cutoff_date))
        & F.col("following").isNotNull()
        & F.equal_null(OUTCOME, f"previous.{OUTCOME}")
        & F.equal_null(VALUE, f"previous.{VALUE}")
    )
    return with_neighbours.select(*RESULT_COLUMNS, is_redundant.alias("is_redundant"))


def _last_outcome_time(outcome: str) -> Column:
    return F.max(F.when(F.col(OUTCOME) == outcome, F.col(TIME)))


def _get_testcase_schemas(testcases: DataFrame) -> DataFrame:
    return testcases.select(
        "tst_idf", extract_schema_name("tst_table_cible").alias("schema_name")
    )


def _prefilter_failed_testcases(history: DataFrame) -> DataFrame:
    """Prefilter pass/fail results to testcases that have ever failed, since most never do.

    The output may still include other testcases.
    """
    return prefilter_by_keys(
        judged(history), history.filter(F.col(OUTCOME) == KO), [TESTCASE]
    )


def _failures_with_recovery(history: DataFrame) -> DataFrame:
    """Return failures with the time of the next pass, which all failures of an incident share."""
    next_pass_time = min_after(F.when(F.col(OUTCOME) == OK, F.col(TIME)))
    results = with_running_aggregates(
        _prefilter_failed_testcases(history),
        [TESTCASE],
        [TIME],
        resolved_at=next_pass_time,
    )
    return results.filter(F.col(OUTCOME) == KO)
