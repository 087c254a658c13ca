"""Run vectorized functions in Spark tasks on Arrow batches and groups of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.sources.scratch import materialize_measured
from tablewarden.sources.shipping import ship_library

Columns = Mapping[str, Any]
"""Return type of a task function: maps each output column name to an array or list."""

# Sized so that the arrays derived from one batch of text fit in a core's CPU cache.
BATCH_BYTES = 768 * 1024

# Applied while materializing a step: clean up shuffle files eagerly and cap the Arrow batch size.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "10m",
}


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `function` to each partition, passed as batches of at most `batch_bytes` or one row."""
    arrow_schema = _prepare_executors(df.sparkSession, schema)

    def process_partition(batches):
        chunks = (
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        )
        for columns in function(chunks):
            yield from pa.table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `function` to each batch. Only single-row batches can exceed `batch_bytes`."""
    return map_partitions(
        df, lambda batches: map(function, batches), schema, batch_bytes
    )


def map_groups(
    df: DataFrame, key: str, function: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `function` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_executors(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(function(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup by `keys` and apply `function` to each pair of groups; either may be empty."""
    arrow_schema = _prepare_executors(left.sparkSession, schema)
    # Re-alias the columns to avoid ambiguous references when both sides share the same lineage.
    right = right.select(*(F.col(name).alias(name) for name in right.columns))
    cogroups = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogroups.applyInArrow(
        lambda a, b: pa.table(function(a, b), arrow_schema), schema
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory and clean up its shuffle files."""
    return materialize_with_metrics(df, count=F.count("*"))[0]


def materialize_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    conf = df.sparkSession.conf
    previous_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return materialize_measured(df, **metrics)
    finally:
        for name, value in previous_settings.items():
            conf.set(name, value)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _prepare_executors(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    """Ship the library to the executors and return `schema` as an Arrow schema."""
    ship_library(spark)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
