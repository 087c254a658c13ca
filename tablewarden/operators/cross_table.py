"""Checks that compare composite keys, dates or amounts between two tables."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.checks import is_complete, total
from tablewarden.operators.skew import join_lookup
from tablewarden.sources.scratch import materialize


def check_composite_integrity(
    child: DataFrame,
    child_key: Sequence[str],
    parent: DataFrame,
    parent_key: Sequence[str],
    labels: Sequence[str],
) -> DataFrame:
    """Count child rows and distinct key pairs by the match status of a two-column foreign key.

    `pair_missing` means both values exist in the parent but never in the same row, which
    single-column checks cannot detect. `labels` names the two columns in the `<label>_missing`
    statuses.
    """
    key_columns = ["first", "second"]
    children = (
        child.select(*child_key).toDF(*key_columns).withColumn("is_child", F.lit(True))
    )
    parents = (
        parent.select(*parent_key)
        .toDF(*key_columns)
        .withColumn("is_child", F.lit(False))
    )
    initial_status = F.when(~is_complete(key_columns), "null_key").when(
        F.col("has_parent"), "matched"
    )
    # Collapse matched and null-key pairs (usually nearly all), so only unmatched pairs need the
    # per-column lookups.
    pair_counts = materialize(
        children.union(parents)
        .groupBy(*key_columns)
        .agg(
            F.count_if("is_child").alias("rows"),
            (~F.bool_and("is_child")).alias("has_parent"),
        )
        .filter(F.col("rows") > 0)
        .groupBy(
            initial_status.alias("settled"),
            *(
                F.when(initial_status.isNull(), F.col(name)).alias(name)
                for name in key_columns
            ),
        )
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("pairs"))
    )
    for name in key_columns:
        parent_values = parents.select(
            name, F.lit(True).alias(f"has_{name}")
        ).distinct()
        pair_counts = join_lookup(pair_counts, parent_values, [name], "left")
    status = (
        F.when(F.col("settled").isNotNull(), F.col("settled"))
        .when(F.col("has_first") & F.col("has_second"), "pair_missing")
        .when(F.col("has_second"), f"{labels[0]}_missing")
        .when(F.col("has_first"), f"{labels[1]}_missing")
        .otherwise("both_missing")
    )
    return pair_counts.groupBy(status.alias("status")).agg(
        F.sum("rows").alias("row_count"), F.sum("pairs").alias("pair_count")
    )


def count_earlier_than_parent(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Count child rows dated before their parent's latest row. Both inputs are (key, day)."""
    latest_parent_days = (
        parents.toDF("key", "day")
        .dropna()
        .groupBy("key")
        .agg(F.max("day").alias("latest"))
    )
    child_day_counts = (
        children.toDF("key", "day").dropna().groupBy("key", "day").count()
    )
    return child_day_counts.join(latest_parent_days, "key").agg(
        total("count").alias("checked_rows"),
        total(F.when(F.col("day") < F.col("latest"), F.col("count"))).alias(
            "invalid_count"
        ),
    )


def total_mismatch(
    children: DataFrame, parents: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Count parent rows whose amount differs from their children's sum by more than `tolerance`.

    Both inputs are (key, amount). Each side is aggregated before the join, so duplicate parents
    cannot fan out child rows.
    """
    child_totals = (
        children.toDF("key", "amount")
        .groupBy("key")
        .agg(F.sum("amount").alias("sum"))
        .dropna()
    )
    parent_amounts = (
        parents.toDF("key", "amount").dropna().groupBy("key", "amount").count()
    )
    exceeds_tolerance = F.abs(F.col("amount") - F.col("sum")) > F.lit(tolerance)
    return join_lookup(parent_amounts, child_totals, ["key"]).agg(
        total("count").alias("checked_rows"),
        total(F.when(exceeds_tolerance, F.col("count"))).alias("invalid_count"),
    )
