"""Session defaults, library tuning settings, and concurrent execution of Spark actions."""

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tablewarden.broadcastBytes"
HOT_KEY_ROWS = "spark.tablewarden.hotKeyRows"
CONCURRENT_JOBS = "spark.tablewarden.concurrentJobs"

_TUNING_DEFAULTS = {
    BROADCAST_BYTES: 32 * 1024 * 1024,
    HOT_KEY_ROWS: 100_000,
    CONCURRENT_JOBS: 8,
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run consists of many short queries. These three settings reduce the overhead of building
    # and compiling each one.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("tablewarden")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_tuning_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a `spark.tablewarden.*` setting, or its default."""
    return int(spark.conf.get(name, str(_TUNING_DEFAULTS[name])))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that a small one doesn't leave the cluster idle."""
    with ThreadPoolExecutor(get_tuning_setting(spark, CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
