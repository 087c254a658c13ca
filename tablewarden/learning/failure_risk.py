"""Predict the probability that a check fails on its next run."""

import itertools
from collections import Counter
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import timestamp_literal
from tablewarden.model import KO, LOWER_BOUND, RESULT_KEY, UPPER_BOUND
from tablewarden.operators.history import OUTCOME, TESTCASE, TIME, judged
from tablewarden.operators.skew import join_lookup
from tablewarden.operators.timeline import (
    previous_row,
    sum_before,
    with_running_aggregates,
)
from tablewarden.sources.scratch import materialize

UNKNOWN = -1

# Features available before a run and their possible values, most predictive first.
# There are 528 combinations in total.
FEATURES = {
    "last_outcome": range(UNKNOWN, 2),
    "failure_decile": range(UNKNOWN, 10),
    "pause": range(UNKNOWN, 3),
    "bounds": range(UNKNOWN, 3),
}

# Weight of the prior (the estimate with one fewer feature), as a pseudo-count of runs.
SMOOTHING = 20.0


def build_features(history: DataFrame, testcases: DataFrame) -> DataFrame:
    """Return each evaluated result with its `failed` label, `prior_count` and `FEATURES`.

    Historical features use only earlier results, to avoid target leakage.
    """
    running_stats = with_running_aggregates(
        judged(history).select(*RESULT_KEY, (F.col(OUTCOME) == KO).alias("failed")),
        [TESTCASE],
        [TIME],
        runs=sum_before(F.lit(1)),
        failures=sum_before(F.col("failed").cast("int")),
        previous=previous_row(TIME, "failed"),
    )
    gap_days = F.datediff(F.to_date(TIME), F.to_date(f"previous.{TIME}"))
    features = running_stats.select(
        *RESULT_KEY,
        "failed",
        F.zeroifnull("runs").alias("prior_count"),
        F.col("previous.failed").cast("int").alias("last_outcome"),
        F.ceil(F.col("failures") * 9 / F.col("runs"))
        .cast("int")
        .alias("failure_decile"),
        F.when(gap_days <= 2, 0)
        .when(gap_days <= 14, 1)
        .when(gap_days > 14, 2)
        .alias("pause"),
    )
    low, high = F.col(LOWER_BOUND), F.col(UPPER_BOUND)
    bounds_type = F.when(low > high, 0).when(low == high, 1).when(low < high, 2)
    definitions = testcases.select(
        F.col("tst_idf").alias(TESTCASE), bounds_type.alias("bounds")
    )
    return join_lookup(features, definitions, [TESTCASE], "left").fillna(
        UNKNOWN, list(FEATURES)
    )


def predict_failure_risk(
    history: DataFrame, testcases: DataFrame, train_before: date
) -> DataFrame:
    """Train on results before `train_before` and score the rest using point-in-time features."""
    features = materialize(build_features(history, testcases))
    is_training = F.col(TIME) < timestamp_literal(train_before)
    return (
        features.filter(~is_training)
        .join(F.broadcast(fit_risk_model(features.filter(is_training))), list(FEATURES))
        .select(*RESULT_KEY, "failed", "prior_count", "failure_probability")
    )


def fit_risk_model(training_df: DataFrame) -> DataFrame:
    """Return a lookup table with the `failure_probability` of every feature combination.

    Each probability is the observed failure rate, smoothed towards the estimate with one fewer
    feature. Fitting uses a single integer aggregation, so it is deterministic. Combinations unseen
    in training back off to their longest observed prefix.
    """
    runs, failures = Counter(), Counter()
    counts = training_df.groupBy(*FEATURES).agg(F.count("*"), F.count_if("failed"))
    for *feature_values, run_count, failure_count in counts.collect():
        for prefix in _feature_prefixes(tuple(feature_values)):
            runs[prefix] += run_count
            failures[prefix] += failure_count

    def estimate_risk(feature_values: tuple) -> float:
        estimate = 0.5
        for prefix in _feature_prefixes(feature_values):
            estimate = (failures[prefix] + SMOOTHING * estimate) / (
                runs[prefix] + SMOOTHING
            )
        return estimate

    rows = [
        (*values, estimate_risk(values))
        for values in itertools.product(*FEATURES.values())
    ]
    table = pa.table(list(zip(*rows)), names=[*FEATURES, "failure_probability"])
    return training_df.sparkSession.createDataFrame(table)


def _feature_prefixes(feature_values: tuple) -> list[tuple]:
    return [feature_values[:length] for length in range(len(feature_values) + 1)]
