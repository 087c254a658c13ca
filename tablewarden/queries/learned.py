"""Learn thresholds, failure risks, expected prices, rules and failure groups from the data."""

import functools
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.times import timestamp_literal
from tablewarden.learning.amounts import fit_amount_model, is_anomalous
from tablewarden.learning.failure_risk import predict_failure_risk
from tablewarden.learning.related_failures import failure_groups
from tablewarden.learning.rule_mining import suggest_rules
from tablewarden.learning.thresholds import learn_bounds
from tablewarden.operators.skew import join_lookup
from tablewarden.queries.retail import (
    KEYS,
    LINES,
    LOADED_AT,
    OFFERS,
    REFERRING_COLUMNS,
    TODAY,
    union_with_label,
    previous_month_start,
    tables,
)
from tablewarden.session import run_in_parallel

ANOMALY_FACTOR = 3.0


def learn_thresholds(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Learn bounds for each check with at least 20 passing results before last month."""
    history = tables(spark, data_dir)["result_history"]
    return learn_bounds(history, previous_month_start(today), min_values=20)


def predict_check_failures(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Predict the failure probability of each of last month's results from its prior history."""
    inputs = tables(spark, data_dir)
    return predict_failure_risk(
        inputs["result_history"], inputs["testcases"], previous_month_start(today)
    )


def score_price_anomalies(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Predict the last two months' order line prices from earlier lines and flag outliers."""
    inputs = tables(spark, data_dir)
    amount = F.col("l_extendedprice")
    quantity = F.col("l_quantity")
    unit_costs = (
        inputs[OFFERS]
        .filter(F.col("ps_supplycost") > 0)
        .groupBy(
            F.col("ps_partkey").alias("l_partkey"),
            F.col("ps_suppkey").alias("l_suppkey"),
        )
        .agg(F.min("ps_supplycost").alias("unit_cost"))
    )
    valid_lines = inputs[LINES].filter((quantity > 0) & (amount > 0))
    lines = join_lookup(valid_lines, unit_costs, ["l_partkey", "l_suppkey"])
    is_training = F.col(LOADED_AT) < timestamp_literal(
        previous_month_start(previous_month_start(today))
    )
    model = fit_amount_model(
        lines.filter(is_training), "l_extendedprice", "l_quantity", "unit_cost"
    )
    expected_price = model.expected(quantity, F.col("unit_cost"))
    return lines.filter(~is_training).select(
        *KEYS[LINES],
        LOADED_AT,
        amount,
        expected_price.alias("expected_price"),
        is_anomalous(amount, expected_price, ANOMALY_FACTOR).alias("is_anomaly"),
    )


def suggest_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest allowed-value, range, pattern and date-order rules that nearly all raw rows satisfy."""
    inputs = tables(spark, data_dir)

    def suggest_for_table(name: str) -> DataFrame:
        return suggest_rules(
            inputs[name], [*KEYS[name], *REFERRING_COLUMNS.get(name, [])]
        )

    suggestions = run_in_parallel(
        spark, *(functools.partial(suggest_for_table, name) for name in KEYS)
    )
    return union_with_label("table_name", zip(KEYS, suggestions))


def group_related_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group checks that fail and recover together, so each group needs only one alert."""
    inputs = tables(spark, data_dir)
    return failure_groups(inputs["result_history"], inputs["testcases"])
