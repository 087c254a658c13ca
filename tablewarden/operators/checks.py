"""The five core data quality checks. Each one pre-aggregates its rows before any shuffle."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.outcomes import evaluate_bounds, percent, safe_divide
from tablewarden.functions.rules import Rule
from tablewarden.functions.text import null_to_empty, quoted
from tablewarden.operators.relational import explode_records, union_all
from tablewarden.operators.skew import join_lookup


def is_complete(key: Sequence[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    return functools.reduce(
        operator.and_, (F.col(quoted(name)).isNotNull() for name in key)
    )


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null when there are none."""
    return F.zeroifnull(F.sum(value))


def missing_percent(column: str) -> Column:
    """Return an aggregate expression for the percentage of null values in the column."""
    return percent(F.count("*") - F.count(quoted(column)), F.count("*"))


def check_completeness(
    table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count nulls per column in one pass. Empty strings and placeholders are not counted."""
    non_null_counts = explode_records(
        {"column_name": name, "filled": F.count(quoted(name))}
        for name in columns or table.columns
    )
    missing_count = F.col("row_count") - F.col("filled")
    missing_pct = percent(missing_count, F.col("row_count"))
    return table.agg(F.count("*").alias("row_count"), non_null_counts).select(
        "column_name",
        "row_count",
        missing_count.alias("missing_count"),
        missing_pct.alias("missing_percent"),
        evaluate_bounds(missing_pct).alias("outcome"),
    )


def check_uniqueness(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Summarize duplicate keys in one row. A key containing a null is never a duplicate."""
    is_key_complete = is_complete(key)
    # Collapse incomplete keys into one group, since they only contribute to the row count.
    group_columns = (F.when(is_key_complete, F.col(quoted(name))) for name in key)
    key_counts = table.groupBy(*group_columns).agg(
        F.count("*").alias("rows"), F.count_if(is_key_complete).alias("copies")
    )
    duplicate_key_count = F.count_if(F.col("copies") > 1)
    return key_counts.agg(
        total("rows").alias("row_count"),
        duplicate_key_count.alias("duplicate_keys"),
        total(F.greatest(F.col("copies") - 1, F.lit(0))).alias("excess_rows"),
        percent(duplicate_key_count, F.sum("rows")).alias("duplicate_percent"),
    ).withColumn("outcome", evaluate_bounds(F.col("duplicate_percent")))


def union_reference_values(
    child: DataFrame,
    child_column: str,
    parent: DataFrame,
    parent_column: str,
    child_extras: Sequence[str] = (),
    parent_extras: Sequence[str] = (),
) -> DataFrame:
    """Union the non-null child and parent values of a foreign key as `value` and `is_child`.

    Grouping the result by value replaces a join. Counts are partially aggregated before the
    shuffle, so hot child keys and duplicate parent keys cannot cause skew or row fan-out.
    """

    def select_values(
        table: DataFrame, column: str, is_child: bool, extras: Sequence[str]
    ) -> DataFrame:
        value = F.col(quoted(column))
        return table.filter(value.isNotNull()).select(
            value.alias("value"), F.lit(is_child).alias("is_child"), *extras
        )

    child_values = select_values(child, child_column, True, child_extras)
    return union_all(
        [child_values, select_values(parent, parent_column, False, parent_extras)]
    )


def count_rows_per_value(reference_values: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `child_rows`, `parent_rows` and `extra_aggs` per value of `union_reference_values`."""
    return reference_values.groupBy("value").agg(
        F.count_if("is_child").alias("child_rows"),
        F.count_if(~F.col("is_child")).alias("parent_rows"),
        *extra_aggs,
    )


def check_referential_integrity(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return one row counting `orphans` among `child_rows` and `childless` among `parent_rows`."""
    child_count = F.col("child_rows")
    parent_count = F.col("parent_rows")
    return count_rows_per_value(
        union_reference_values(child, child_column, parent, parent_column)
    ).agg(
        total(child_count).alias("child_rows"),
        total(F.when(parent_count == 0, child_count)).alias("orphans"),
        total(parent_count).alias("parent_rows"),
        total(F.when(child_count == 0, parent_count)).alias("childless"),
    )


def count_rule_violations(table: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violating rows per rule in one pass. A rule that evaluates to null is not violated."""
    violation_counts = explode_records(
        {
            "rule_id": rule.rule_id,
            "invalid_count": F.count_if(rule.violation(table.sparkSession)),
        }
        for rule in rules
    )
    row_count = F.col("row_count")
    invalid_count = F.col("invalid_count")
    return table.agg(F.count("*").alias("row_count"), violation_counts).select(
        "rule_id",
        row_count,
        invalid_count,
        safe_divide(row_count - invalid_count, row_count).alias("valid_ratio"),
        evaluate_bounds(invalid_count).alias("outcome"),
    )


def check_traceability(checks: DataFrame, warehouse_columns: DataFrame) -> DataFrame:
    """Add to each check the fraction of matching catalog entries that have no column comment.

    `checks` must contain `dataset`, `check_columns` and `high`. A column missing from the
    warehouse catalog is assigned its upper bound plus one, so that the check fails.
    """
    join_key = ["table_schema", "table_name", "check_columns"]
    catalog_counts = (
        warehouse_columns.withColumnRenamed("column_name", "check_columns")
        .groupBy(*join_key)
        .agg(
            F.count("*").alias("listed"),
            F.count_if(null_to_empty("column_comment") == "").alias("undocumented"),
        )
    )
    name_parts = F.split("dataset", r"\.", 2)
    keyed_checks = checks.withColumns(
        {"table_schema": F.get(name_parts, 0), "table_name": F.get(name_parts, 1)}
    )
    undocumented_ratio = safe_divide(F.col("undocumented"), F.col("listed"))
    return join_lookup(keyed_checks, catalog_counts, join_key, "left").select(
        *checks.columns,
        F.zeroifnull("listed").alias("matched_rows"),
        F.coalesce(undocumented_ratio, F.col("high") + 1).alias("measured_value"),
    )
