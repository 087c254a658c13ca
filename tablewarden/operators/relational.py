"""Relational helpers that avoid single-task bottlenecks on large groups and global sorts."""

import functools
import itertools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.sources.scratch import materialize
from tablewarden.sources.sizes import is_small


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator column that emits one row per record of columns or literals (unpivot)."""
    cached_lit = functools.cache(F.lit)

    def to_struct(record: Mapping[str, object]) -> Column:
        fields = ((cached_lit(name), F.lit(value)) for name, value in record.items())
        return F.named_struct(*itertools.chain(*fields))

    return F.inline(F.array(*map(to_struct, records)))


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each task shuffles few rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def number_rows(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Assign consecutive row numbers, starting at 1, in the given order.

    Rows are range-partitioned and sorted; only per-partition counts pass through a single task.
    """
    if is_small(rows):
        return rows.withColumn(
            name, F.row_number().over(Window.orderBy(*order)).cast("bigint")
        )
    sorted_df = materialize(
        rows.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_range"))
    offsets_df = partition_stats_df.select(
        "_range", (cumulative_count - F.col("last")).alias("_shift")
    )
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *rows.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )
