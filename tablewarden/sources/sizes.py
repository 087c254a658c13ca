"""Estimate DataFrame sizes from plan statistics, without running a job.

The estimates only select an execution strategy and never affect results.
"""

from pyspark.sql import DataFrame

# Spark's minimum file split size under the default config.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Below this on-disk size, a separate task isn't worth the overhead even for expensive rows.
_SMALLEST_TASK_BYTES = 128 * 1024

# Target input size per task for compressed text, which expands many times over when parsed.
_PARSING_TASK_BYTES = 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the DataFrame's largest source table."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Whether every table behind the rows is within `spark.sql.autoBroadcastJoinThreshold`.

    No key of such rows can overload a task, so looking for hot keys would only cost time.
    """
    return input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_for_parallelism(
    table: DataFrame, key: str, *, unless_split: bool = False
) -> DataFrame:
    """Repartition to use more cores, for rows that cost much more to process than to shuffle.

    Skips the shuffle if the table is large enough to give every core a split. With `unless_split`,
    also skips it if there is at least one file per task, since the read is already parallel.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(table)
    num_partitions = min(num_cores, size_bytes // _SMALLEST_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= num_cores * _MIN_SPLIT_BYTES:
        return table
    if unless_split and len(table.inputFiles()) >= num_partitions:
        return table
    return table.repartition(num_partitions, key)


def repartition_by_size(df: DataFrame, key: str) -> DataFrame:
    """Repartition text by `key` before parsing, scaling the partition count with input size."""
    if not df.inputFiles():
        return df.repartition(key)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    num_partitions = max(
        1,
        min(num_cores, size_bytes // _SMALLEST_TASK_BYTES),
        size_bytes // _PARSING_TASK_BYTES,
    )
    return df.repartition(num_partitions, key)
