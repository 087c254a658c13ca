"""Intermediate tables, stored in the shared checkpoint folder to survive executor loss."""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablewarden.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active scratch scope, or else the application folder."""
    return f"{_scope.get() or application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary folder that is deleted on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    folder = scratch_path(spark, "scope")
    filesystem, hadoop_path = files.get_fs_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back, so they are computed once and have size stats."""
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and return them with the metrics observed during the write."""
    observation = Observation()
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *aggregates)), observation.get


def application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared checkpoint folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = _local_temp_folder().name
    return f"{checkpoint_dir.rstrip('/')}/tablewarden-{sc.applicationId}"


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="tablewarden-", ignore_cleanup_errors=True
    )
