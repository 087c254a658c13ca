"""Deduplicate a table that failed a uniqueness check by keeping the latest record per key."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.times import timestamp_literal, truncate_to_month
from tablewarden.operators.checks import is_complete
from tablewarden.session import run_in_parallel
from tablewarden.sources.stored import StoredTable

_MONTHLY_COUNTS_COLUMN = "rows_by_month"


class LatestRecordsTable:
    """A table of the latest record per key, upserted one load month at a time.

    Each record tracks the input row count per month for its key. Merging a month overwrites that
    month's count, so merges are idempotent and can run in any order. The table is partitioned by
    load month, and a merge rewrites only the partitions that contain an incoming key.

    :param tie_breakers: columns that break ties on load time; the highest values take precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        load_time_col: str,
        tie_breakers: Sequence[str] = (),
    ):
        self.spark = spark
        self._key = list(key)
        self._load_time = load_time_col
        self._order = [load_time_col, *tie_breakers]
        table_options = {
            "partition": truncate_to_month(load_time_col),
            "rebalance": False,
        }
        self._table = StoredTable(spark, f"{folder}/latest", **table_options)
        self.keyless = StoredTable(spark, f"{folder}/keyless", **table_options)

    def merge_all(self, df: DataFrame) -> None:
        """Merge every month in `df`. If there are none, merge an empty month to create the table."""
        for month in sorted(self.keyless.partitions_of(df)) or ["1970-01-01"]:
            self.merge_month(df, date.fromisoformat(month))

    def merge_month(self, df: DataFrame, month: date) -> None:
        """Upsert rows loaded in the given calendar month and quarantine those with a missing key."""
        month = month.replace(day=1)
        next_month = (month + timedelta(days=31)).replace(day=1)
        load_time = F.col(self._load_time)
        df = df.filter(
            (load_time >= timestamp_literal(month))
            & (load_time < timestamp_literal(next_month))
        )
        has_key = is_complete(self._key)
        run_in_parallel(
            self.spark,
            lambda: self._upsert(df.filter(has_key), month),
            lambda: self.keyless.replace(df.filter(~has_key), [month.isoformat()]),
        )

    def read(self) -> DataFrame:
        """Return the latest records, with the number of duplicates removed in `dropped_rows`."""
        row_count = F.aggregate(
            F.map_values(_MONTHLY_COUNTS_COLUMN),
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )
        return (
            self._table.read()
            .withColumn("dropped_rows", row_count - 1)
            .drop(_MONTHLY_COUNTS_COLUMN)
        )

    def _upsert(self, df: DataFrame, month: date) -> None:
        # Structs compare field by field with nulls first, so the max struct is the latest record.
        other_cols = [
            name for name in df.columns if name not in self._order + self._key
        ]
        row_struct = F.struct(*self._order, *other_cols)
        merged_df = df.groupBy(*self._key).agg(
            F.max(row_struct).alias("_row"),
            F.create_map(F.lit(month), F.count("*")).alias(_MONTHLY_COUNTS_COLUMN),
        )
        affected_partitions = {month.isoformat()}
        if self._table.version:
            incoming_keys = df.select(*self._key).distinct()
            matched_df = self._table.read().join(incoming_keys, self._key, "left_semi")
            affected_partitions.update(self._table.partitions_of(matched_df))
            existing_df = self._table.read(affected_partitions).select(
                *self._key,
                row_struct.alias("_old_row"),
                F.col(_MONTHLY_COUNTS_COLUMN).alias("_old_tally"),
            )
            updated_counts = F.map_zip_with(
                "_old_tally",
                _MONTHLY_COUNTS_COLUMN,
                lambda _, old, new: F.coalesce(new, old),
            )
            merged_df = merged_df.join(existing_df, self._key, "full").withColumns(
                {
                    "_row": F.greatest("_row", "_old_row"),
                    _MONTHLY_COUNTS_COLUMN: F.coalesce(
                        updated_counts, _MONTHLY_COUNTS_COLUMN, "_old_tally"
                    ),
                }
            )
        latest_df = merged_df.select(
            *self._key, "_row.*", _MONTHLY_COUNTS_COLUMN
        ).select(*df.columns, _MONTHLY_COUNTS_COLUMN)
        self._table.replace(latest_df, affected_partitions)
