"""Diagnostics that identify the keys, rows and sources responsible for a failed check."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.outcomes import percent, safe_divide
from tablewarden.functions.rules import Rule
from tablewarden.operators.checks import (
    union_reference_values,
    is_complete,
    count_rows_per_value,
)
from tablewarden.operators.relational import top_per_key
from tablewarden.operators.skew import join_lookup
from tablewarden.sources.scratch import materialize


def find_duplicate_keys(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, ignoring keys that contain a null."""
    return (
        table.filter(is_complete(key))
        .groupBy(*key)
        .count()
        .filter("count > 1")
        .select(*key)
    )


def duplicate_details(
    table: DataFrame, key: Sequence[str], load_time: str
) -> DataFrame:
    """Return the row count, variant count and load time range of each duplicate key.

    A single variant means the same record was redelivered. Duplicates are detected on the key
    alone, so only their rows need a full comparison.
    """
    content_columns = [name for name in table.columns if name != load_time]
    return (
        join_lookup(table, find_duplicate_keys(table, key), key, "left_semi")
        .groupBy(*content_columns)
        .agg(
            F.count("*").alias("_rows"),
            F.min(load_time).alias("_first"),
            F.max(load_time).alias("_last"),
        )
        .groupBy(*key)
        .agg(
            F.sum("_rows").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.min("_first").alias("first_loaded_at"),
            F.max("_last").alias("last_loaded_at"),
        )
        .select(F.concat_ws(",", *key).alias("key_text"), "*")
        .drop(*key)
    )


def get_orphan_details(
    child: DataFrame,
    child_column: str,
    parent: DataFrame,
    parent_column: str,
    load_time: str,
) -> DataFrame:
    """Return the row count and load time range of each child value that has no parent."""
    reference_values = union_reference_values(
        child, child_column, parent, parent_column, child_extras=[load_time]
    )
    value_counts = count_rows_per_value(
        reference_values,
        F.min(load_time).alias("first_loaded_at"),
        F.max(load_time).alias("last_loaded_at"),
    )
    return (
        value_counts.filter(F.col("parent_rows") == 0)
        .drop("parent_rows")
        .withColumnsRenamed({"value": "orphan_value", "child_rows": "row_count"})
    )


def get_violation_samples(
    table: DataFrame,
    rules: Sequence[Rule],
    key: Sequence[str],
    load_time: str,
    limit: int,
) -> DataFrame:
    """Return each rule's `limit` most recently loaded violations and its total violation count."""
    conditions = {rule.rule_id: rule.violation(table.sparkSession) for rule in rules}
    violated_rule_ids = F.array(
        *(F.when(condition, rule_id) for rule_id, condition in conditions.items())
    )
    violations = (
        table.filter(functools.reduce(operator.or_, conditions.values()))
        .select(F.explode(violated_rule_ids).alias("rule_id"), *key, load_time)
        .filter(F.col("rule_id").isNotNull())
    )
    # One row per rule, so this is small enough to broadcast.
    violation_counts = violations.groupBy("rule_id").agg(
        F.count("*").alias("invalid_count")
    )
    sort_order = [F.desc(load_time), *map(F.asc_nulls_last, key)]
    return (
        top_per_key(violations, ["rule_id"], sort_order, limit, "sample_rank")
        .join(F.broadcast(violation_counts), "rule_id")
        .select("rule_id", "sample_rank", *key, load_time, "invalid_count")
    )


def compute_defect_rates(
    table: DataFrame, group_column: Column | str, is_defect: Column
) -> DataFrame:
    """Compute the row count, defect count and defect percentage per group."""
    return (
        table.groupBy(group_column)
        .agg(
            F.count("*").alias("row_count"), F.count_if(is_defect).alias("defect_count")
        )
        .withColumn(
            "defect_percent", percent(F.col("defect_count"), F.col("row_count"))
        )
    )


def rank_sources_by_defects(
    table: DataFrame, source_column: str, is_defect: Column
) -> DataFrame:
    """Rank sources by defect count, with the cumulative share of all defects at each rank.

    The unpartitioned window runs over distinct defect counts rather than sources: n defects yield
    at most 1 + sqrt(2n) distinct counts, which is under 1.5 million for a trillion defects.
    """
    source_rates = materialize(compute_defect_rates(table, source_column, is_defect))
    cumulative_window = Window.orderBy(F.desc("defect_count"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    defect_sum = F.sum(F.col("defect_count") * F.col("count"))
    ranks = (
        source_rates.groupBy("defect_count")
        .count()
        .select(
            "defect_count",
            (F.sum("count").over(cumulative_window) - F.col("count") + 1).alias(
                "defect_rank"
            ),
            safe_divide(
                defect_sum.over(cumulative_window), defect_sum.over(total_window)
            ).alias("cumulative_share"),
        )
    )
    return join_lookup(source_rates, ranks, ["defect_count"]).select(
        *source_rates.columns, "defect_rank", "cumulative_share"
    )
