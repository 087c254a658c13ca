"""Streaming data quality checks on incoming rows.

None of them uses a watermark, because a quality check must count every row, however late.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewarden.functions.outcomes import evaluate_bounds
from tablewarden.functions.times import truncate_to_month
from tablewarden.jobs.quarantine import RoutedTable
from tablewarden.operators.checks import union_reference_values, is_complete
from tablewarden.operators.faults import REASONS
from tablewarden.operators.relational import union_all
from tablewarden.operators.skew import join_lookup
from tablewarden.sources.scratch import materialize
from tablewarden.sources.stored import StoredTable
from tablewarden.streaming.changes import REMOVED, ChangeLog, should_compact
from tablewarden.streaming.runner import (
    limit_state_partitions,
    start_stream,
    use_rocksdb_state_store,
)


class HourlyChecks:
    """Counts rows and faults per hourly window in `table`. State is one row of counts per hour."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.table = StoredTable(
            spark, f"{folder}/hours", partition=truncate_to_month("window_start")
        )

    def start(
        self,
        df: DataFrame,
        load_time_column: str,
        fault_conditions: Mapping[str, Column],
        interval: str | None = None,
    ) -> StreamingQuery:
        fault_counts = {
            f"{name}_count": F.count_if(condition)
            for name, condition in fault_conditions.items()
        }
        hourly_counts = (
            df.groupBy(F.window(load_time_column, "1 hour"))
            .agg(
                F.count("*").alias("row_count"),
                *(c.alias(name) for name, c in fault_counts.items()),
            )
            .select(
                F.col("window.start").alias("window_start"), "row_count", *fault_counts
            )
            .withColumn("outcome", evaluate_bounds(sum(map(F.col, fault_counts))))
        )

        def write_batch(batch: DataFrame, _: int) -> None:
            self.table.upsert(batch, ["window_start"])

        self.table.schema = hourly_counts.schema
        with limit_state_partitions(df.sparkSession):
            return start_stream(
                hourly_counts, self._folder, write_batch, interval, "update"
            )


class DuplicateMonitor:
    """Tracks duplicate keys in `table`.

    Spark's state store holds one fixed-size row per key, and partial aggregation combines a hot
    key's rows before they reach it. Each batch writes only the keys that changed.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        self._folder = folder
        self._key = list(key)
        self.table = ChangeLog(spark, f"{folder}/duplicates", key)

    def start(
        self,
        df: DataFrame,
        load_time_column: str,
        amount_column: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. `has_conflict` flags keys whose rows differ in `amount_column`."""
        has_conflict = F.coalesce(
            F.min(amount_column) != F.max(amount_column), F.lit(False)
        )
        duplicates = (
            df.filter(is_complete(self._key))
            .groupBy(*self._key)
            .agg(
                F.count("*").alias("row_count"),
                F.min(load_time_column).alias("first_loaded_at"),
                F.max(load_time_column).alias("last_loaded_at"),
                has_conflict.alias("has_conflict"),
            )
            .filter(F.col("row_count") > 1)
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if self.table.has_batch(batch_id):
                # Force evaluation: the state store only commits a batch that is computed.
                batch.write.format("noop").mode("append").save()
            else:
                self.table.record(batch, batch_id)

        self.table.declare(duplicates.schema)
        with use_rocksdb_state_store(df.sparkSession):
            return start_stream(
                duplicates, self._folder, write_batch, interval, "update"
            )


class QuarantineRouter:
    """Writes each incoming row to `table` exactly once, as either accepted or quarantined."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.table = RoutedTable(spark, f"{folder}/rows")

    def start(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], DataFrame],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. `validate` must add the `reasons` column to each micro-batch."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.table.append(validate(batch), batch_id)

        self.table.schema = df.withColumn(REASONS, F.lit(None).cast("string")).schema
        return start_stream(df, self._folder, write_batch, interval)


class LateParentMonitor:
    """Tracks keys in `table` whose child rows had no parent within `grace_period`.

    A stream-stream join would require a watermark and drop late rows. Instead, this relies on a
    parent's earliest load time never increasing: a child matched in time stays matched and can be
    discarded. Spark's state store holds the earliest parent and child times per key, and a log
    holds the children that were orphaned on arrival. Each batch writes only the keys it contains.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_period: timedelta):
        self.spark = spark
        self._folder = folder
        deadline = F.col("child_at") + F.make_dt_interval(
            secs=F.lit(grace_period.total_seconds())
        )
        self._is_stranded = F.coalesce(
            F.col("parent_at") > deadline, deadline.isNotNull()
        )
        self._waiting = StoredTable(spark, f"{folder}/stranded_children")
        self.table = ChangeLog(spark, f"{folder}/stranded_keys", ["value"])

    def start(
        self,
        children: DataFrame,
        child_column: str,
        parents: DataFrame,
        parent_column: str,
        load_time_column: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        key_values = union_reference_values(
            children,
            child_column,
            parents,
            parent_column,
            [load_time_column],
            [load_time_column],
        )
        first_parent_at = F.min(F.when(~F.col("is_child"), F.col(load_time_column)))
        first_child_at = F.min(F.when(F.col("is_child"), F.col(load_time_column)))
        key_states = key_values.groupBy("value").agg(
            first_parent_at.alias("parent_at"), first_child_at.alias("child_at")
        )
        value_ddl = f"value {dict(key_values.dtypes)['value']}"
        self._waiting.schema = StructType.fromDDL(
            f"{value_ddl}, child_at timestamp_ntz, rows bigint"
        )
        self.table.declare(
            f"{value_ddl}, stranded_rows bigint, first_child_at timestamp_ntz, parent_at timestamp_ntz"
        )
        stream = union_all(
            [
                key_states,
                key_values.filter("is_child").withColumnRenamed(
                    load_time_column, "child_at"
                ),
            ]
        )
        with use_rocksdb_state_store(self.spark):
            return start_stream(stream, self._folder, self._store, interval, "update")

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch containing new child rows and the state of each affected key."""
        batch = materialize(batch)
        if self.table.has_batch(batch_id):
            return
        if should_compact(batch_id) and not self._waiting.has_batch(batch_id):
            self._waiting.replace(
                self._stranded(self._waiting.read(), self.table.read())
            )
        key_states = batch.filter(F.col("is_child").isNull())
        orphan_keys = key_states.filter(self._is_stranded)
        new_orphans = self._stranded(
            batch.filter("is_child").drop("parent_at"), orphan_keys
        )
        self._waiting.append(
            new_orphans.groupBy("value", "child_at").agg(F.count("*").alias("rows")),
            batch_id,
        )
        orphan_counts = (
            self._stranded(self._waiting.read(), orphan_keys)
            .groupBy("value", "parent_at")
            .agg(
                F.sum("rows").alias("stranded_rows"),
                F.min("child_at").alias("first_child_at"),
            )
        )
        resolved_keys = self.table.read(
            only=key_states.filter(~self._is_stranded).select("value")
        )
        changes = union_all([orphan_counts, resolved_keys.select("value")])
        self.table.record(
            changes.withColumn(REMOVED, F.col("stranded_rows").isNull()), batch_id
        )

    def _stranded(self, children: DataFrame, key_states: DataFrame) -> DataFrame:
        parents = key_states.select("value", "parent_at")
        return join_lookup(children, parents, ["value"]).filter(self._is_stranded)
