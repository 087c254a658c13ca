"""Helpers for starting streaming queries that merge micro-batches into stored tables."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewarden.sources.scratch import scratch_scope

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SMALL_STATE_PARTITIONS = 4


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use RocksDB for queries started in the block, unless a state store provider is already set.

    Spark's default provider keeps all state on the executor heap, which per-key state outgrows.
    """
    return _override_setting(
        spark, _STATE_PROVIDER, spark.conf.get(_STATE_PROVIDER, None) or _ROCKSDB
    )


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager:
    """Limit the number of state store partitions for queries started in the block.

    Spark creates one state store per shuffle partition, and each writes files in every batch.
    """
    return _override_setting(
        spark, "spark.sql.shuffle.partitions", str(_SMALL_STATE_PARTITIONS)
    )


def start_stream(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under `folder`.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Otherwise it
    processes the available data and terminates. Spark replays the last batch after a failure, so
    `write_batch` must be idempotent.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value.

    A streaming query copies the config when it starts, so the value can be restored right after.
    """
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)
