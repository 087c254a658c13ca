"""Operators that flag individual rows with the checks they fail. None adds or drops rows."""

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.text import non_empty
from tablewarden.operators.checks import (
    union_reference_values,
    is_complete,
    count_rows_per_value,
)
from tablewarden.operators.evidence import find_duplicate_keys
from tablewarden.operators.skew import join_lookup

REASONS = "reasons"


def has_any_fault(faults: Mapping[str, Column]) -> Column:
    return functools.reduce(operator.or_, faults.values())


def concat_fault_names(faults: Mapping[str, Column]) -> Column:
    """Return a row's fault names, comma-separated and in order, or null for a valid row."""
    fault_names = (F.when(condition, name) for name, condition in faults.items())
    return non_empty(F.concat_ws(",", *fault_names)).alias(REASONS)


def mark_duplicates(df: DataFrame, key: Sequence[str], flag_column: str) -> DataFrame:
    """Add `flag_column`: true for every row with a duplicate key, null otherwise."""
    return join_lookup(
        df,
        find_duplicate_keys(df, key).withColumn(flag_column, F.lit(True)),
        key,
        "left",
    )


def mark_orphans(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`: true where the column's value has no parent, null otherwise.

    Joins against the small set of orphan keys rather than the much larger parent table.
    """
    orphan_keys = (
        count_rows_per_value(union_reference_values(df, column, parent, parent_column))
        .filter(F.col("parent_rows") == 0)
        .select(F.col("value").alias(column), F.lit(True).alias(flag_column))
    )
    return join_lookup(df, orphan_keys, [column], "left")


def propagate_rejections(
    df: DataFrame,
    key: Sequence[str],
    column: str,
    parent: DataFrame,
    parent_column: str,
) -> DataFrame:
    """Add `reasons`: missing_key, orphan, parent_rejected, or null for a valid row.

    `parent` must have its own `reasons` column. A parent key is valid if at least one of its rows
    was not rejected.
    """
    reference_values = union_reference_values(
        df, column, parent, parent_column, parent_extras=[REASONS]
    )
    valid_parent_count = F.count_if(~F.col("is_child") & F.col(REASONS).isNull()).alias(
        "kept_parents"
    )
    cause = F.when(F.col("parent_rows") == 0, "orphan").otherwise("parent_rejected")
    rejected_keys = (
        count_rows_per_value(reference_values, valid_parent_count)
        .filter((F.col("kept_parents") == 0) & (F.col("child_rows") > 0))
        .select(F.col("value").alias(column), cause.alias("_cause"))
    )
    reasons = F.when(is_complete(key), F.col("_cause")).otherwise("missing_key")
    flagged_rows = join_lookup(df, rejected_keys, [column], "left")
    return flagged_rows.select(*df.columns, reasons.alias(REASONS))
