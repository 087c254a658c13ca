"""Cumulative full-table checks, backfilled for past dates or updated incrementally per load."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.functions.outcomes import evaluate_bounds, percent
from tablewarden.functions.rules import Rule
from tablewarden.functions.times import timestamp_literal
from tablewarden.operators.checks import (
    union_reference_values,
    is_complete,
    count_rows_per_value,
    total,
)
from tablewarden.operators.relational import explode_records, union_all
from tablewarden.session import run_in_parallel
from tablewarden.sources.stored import StoredTable

# Sentinel check name used to store a table's row count alongside its violation counts.
_ROW_COUNT_KEY = "(rows)"


@dataclass(frozen=True)
class CheckSuite:
    """Checks for one table and its parent table, with the names used to report them.

    `required` maps check names to columns that must not be null. Rules are reported by ID.
    """

    key: Sequence[str]
    column: str
    parent_column: str
    required: Mapping[str, str]
    rules: Sequence[Rule]
    duplicates_name: str = "duplicate_key"
    orphans_name: str = "orphans"
    childless_name: str | None = None

    def row_faults(self, spark: SparkSession) -> dict[str, Column]:
        null_checks = {
            name: F.col(column).isNull() for name, column in self.required.items()
        }
        return null_checks | {
            rule.rule_id: rule.violation(spark) for rule in self.rules
        }

    def reference_faults(
        self, child_count: Column, parent_count: Column
    ) -> dict[str, Column]:
        """Count referential integrity violations for a value from its child and parent row counts."""
        violations = {
            self.orphans_name: F.when(parent_count == 0, child_count).otherwise(0)
        }
        if self.childless_name:
            violations[self.childless_name] = F.when(
                child_count == 0, parent_count
            ).otherwise(0)
        return violations

    def judged(self, counts: DataFrame, period_col: str) -> DataFrame:
        """Compute metrics and outcomes from (`period_col`, check_name, count) rows.

        `counts` must include the table's row count for each period.
        """
        row_count = F.max(F.when(F.col("check_name") == _ROW_COUNT_KEY, F.col("count")))
        value = F.when(
            F.col("check_name").isin(self.duplicates_name, *self.required),
            percent(F.col("count"), row_count.over(Window.partitionBy(period_col))),
        ).otherwise(F.col("count").cast("double"))
        return (
            counts.select(period_col, "check_name", value.alias("measured_value"))
            .filter(F.col("check_name") != _ROW_COUNT_KEY)
            .withColumn("outcome", evaluate_bounds(F.col("measured_value")))
        )


def backfill(
    suite: CheckSuite,
    df: DataFrame,
    parent_df: DataFrame,
    load_time_col: str,
    dates: Sequence[date],
    output_path: str,
) -> DataFrame:
    """Run the checks on rows loaded before each date and write the results partitioned by date.

    Each aggregation has one conditional count per date, so all dates share the same scan and
    shuffles.
    """
    spark = df.sparkSession
    loaded_before = {
        day: F.col(load_time_col) < timestamp_literal(day) for day in dates
    }
    df = df.filter(loaded_before[max(dates)])
    parent_df = parent_df.filter(loaded_before[max(dates)])

    def count_by_date(name: str, condition: Column) -> list[Column]:
        return [
            F.count_if(condition & loaded_before[day]).alias(f"{name} {day}")
            for day in dates
        ]

    def aggregate_by_date(
        table: DataFrame, build_counts: Callable[[date], dict[str, Column]]
    ) -> DataFrame:
        return table.agg(
            explode_records(
                {"as_of": day, "check_name": name, "count": count}
                for day in dates
                for name, count in build_counts(day).items()
            )
        )

    def count_row_violations(day: date) -> dict[str, Column]:
        return {
            name: F.count_if(condition & loaded_before[day])
            for name, condition in conditions.items()
        }

    def count_duplicate_keys(day: date) -> dict[str, Column]:
        return {suite.duplicates_name: F.count_if(F.col(f"copies {day}") > 1)}

    def count_fk_violations(day: date) -> dict[str, Column]:
        violations = suite.reference_faults(
            F.col(f"children {day}"), F.col(f"parents {day}")
        )
        return {name: total(count) for name, count in violations.items()}

    conditions = {_ROW_COUNT_KEY: F.lit(True), **suite.row_faults(spark)}
    keyed_df = df.filter(is_complete(suite.key))
    key_counts = keyed_df.groupBy(*suite.key).agg(*count_by_date("copies", F.lit(True)))
    value_counts = (
        union_reference_values(
            df,
            suite.column,
            parent_df,
            suite.parent_column,
            [load_time_col],
            [load_time_col],
        )
        .groupBy("value")
        .agg(
            *count_by_date("children", F.col("is_child")),
            *count_by_date("parents", ~F.col("is_child")),
        )
    )
    counts = union_all(
        [
            aggregate_by_date(df, count_row_violations),
            aggregate_by_date(key_counts, count_duplicate_keys),
            aggregate_by_date(value_counts, count_fk_violations),
        ]
    )
    results = StoredTable(spark, output_path, partition=F.col("as_of"))
    partitions = [day.isoformat() for day in dates]
    results.replace(suite.judged(counts, "as_of"), partitions)
    return results.read(partitions)


class IncrementalScan:
    """Maintains a suite's cumulative metrics without rescanning previously loaded rows.

    For each load, the state stores row counts per key and per referenced value, plus the delta to
    each check's count. A new load looks up only its own keys and values in that state. Its deltas
    are written last, so each load is applied atomically.
    """

    def __init__(self, spark: SparkSession, folder: str, suite: CheckSuite):
        self.spark = spark
        self._suite = suite
        table_options = {"partition": F.col("_load"), "rebalance": False}
        self._keys = StoredTable(spark, f"{folder}/key_counts", **table_options)
        self._values = StoredTable(spark, f"{folder}/value_counts", **table_options)
        self._changes = StoredTable(
            spark,
            f"{folder}/changes",
            "serial int, load string, check_name string, change bigint",
        )

    def apply(self, load_id: str, df: DataFrame, parent_df: DataFrame) -> None:
        """Process new rows from the table and its parent, unless `load_id` was already applied."""
        load_seq = self._changes.version + 1
        if (
            load_seq > 1
            and not self._changes.read().filter(F.col("load") == load_id).isEmpty()
        ):
            return
        suite = self._suite
        conditions = {_ROW_COUNT_KEY: F.lit(True), **suite.row_faults(self.spark)}
        key_counts = df.filter(is_complete(suite.key)).groupBy(*suite.key).count()
        value_counts = count_rows_per_value(
            union_reference_values(df, suite.column, parent_df, suite.parent_column)
        )
        key_counts, value_counts = run_in_parallel(
            self.spark,
            lambda: _update_key_counts(self._keys, key_counts, suite.key, load_seq),
            lambda: _update_key_counts(self._values, value_counts, ["value"], load_seq),
        )
        is_new_duplicate = (F.col("count_after") > 1) & (F.col("count_before") <= 1)
        before, after = (
            suite.reference_faults(
                F.col(f"child_rows_{suffix}"), F.col(f"parent_rows_{suffix}")
            )
            for suffix in ("before", "after")
        )
        delta_aggs = [
            (
                df,
                {name: F.count_if(condition) for name, condition in conditions.items()},
            ),
            (key_counts, {suite.duplicates_name: F.count_if(is_new_duplicate)}),
            (value_counts, {name: total(after[name] - before[name]) for name in after}),
        ]
        self._changes.append(
            union_all(
                table.agg(
                    explode_records(
                        {
                            "serial": load_seq,
                            "load": load_id,
                            "check_name": name,
                            "change": delta,
                        }
                        for name, delta in deltas.items()
                    )
                )
                for table, deltas in delta_aggs
            )
        )

    def measures(self) -> DataFrame:
        """Return the cumulative metrics after each `load`."""
        running_total = F.sum("change").over(
            Window.partitionBy("check_name").orderBy("serial")
        )
        return self._suite.judged(
            self._changes.read().withColumn("count", running_total), "load"
        )


def _update_key_counts(
    state: StoredTable, counts: DataFrame, key: Sequence[str], load_seq: int
) -> DataFrame:
    """Store a load's counts and return the cumulative `_before` and `_after` counts for its keys."""
    partition = str(load_seq)
    state.replace(counts.withColumn("_load", F.lit(load_seq)), [partition])
    new_counts = state.read([partition])
    previous_counts = state.read({str(seq) for seq in range(1, load_seq)})
    count_cols = [name for name in counts.columns if name not in key]
    return (
        new_counts.unionByName(previous_counts.join(new_counts, list(key), "left_semi"))
        .groupBy(*key)
        .agg(
            *(
                total(F.when(F.col("_load") < load_seq, F.col(name))).alias(
                    f"{name}_before"
                )
                for name in count_cols
            ),
            *(total(name).alias(f"{name}_after") for name in count_cols),
        )
    )
