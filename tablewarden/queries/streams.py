"""Streaming jobs that process all currently available data and then stop.

Rerunning a job with the same `output` resumes it and processes only newly added files.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.faults import concat_fault_names, mark_orphans
from tablewarden.operators.skew import prefilter_by_keys
from tablewarden.queries.retail import (
    CUSTOMERS,
    KEYS,
    LINES,
    LOADED_AT,
    ORDERS,
    line_faults,
    order_faults,
    resolve_output_folder,
    create_seeded_store,
    tables,
)
from tablewarden.streaming.results import FailureAlerts, ReportPublisher
from tablewarden.streaming.rows import (
    DuplicateMonitor,
    HourlyChecks,
    LateParentMonitor,
    QuarantineRouter,
)

MAX_ORDER_DELAY = timedelta(hours=24)
FAILURES_PER_ALERT = 3


def stream_publish_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish reports as they arrive; return the published results, each with its source report."""
    folder = tables(spark, data_dir)
    store = create_seeded_store(folder, output, "result_history")
    publisher = ReportPublisher(spark, f"{store.path}/report_stream", store.history)
    publisher.start(folder.stream("scan_reports")).awaitTermination()
    return publisher.published()


def stream_row_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count missing keys and rule violations per hour in incoming order lines."""
    checks = HourlyChecks(spark, resolve_output_folder(spark, output))
    lines_df = tables(spark, data_dir).stream(LINES)
    checks.start(lines_df, LOADED_AT, line_faults(spark)).awaitTermination()
    return checks.table.read()


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect duplicate order keys and flag those with conflicting total prices."""
    monitor = DuplicateMonitor(
        spark, resolve_output_folder(spark, output), KEYS[ORDERS]
    )
    orders_df = tables(spark, data_dir).stream(ORDERS)
    monitor.start(orders_df, LOADED_AT, "o_totalprice").awaitTermination()
    return monitor.table.read().withColumnRenamed("has_conflict", "price_conflict")


def stream_quarantine_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accept or quarantine each incoming order; return the quarantined rows with reasons."""
    folder = tables(spark, data_dir)
    customer_keys_df = folder[CUSTOMERS].select(F.col("c_custkey").alias("o_custkey"))

    def validate_orders(orders_df: DataFrame) -> DataFrame:
        parent_keys_df = prefilter_by_keys(customer_keys_df, orders_df, ["o_custkey"])
        flagged_df = mark_orphans(
            orders_df, "o_custkey", parent_keys_df, "o_custkey", "is_orphan"
        )
        faults = order_faults(spark, orphan_customer=F.col("is_orphan"))
        return flagged_df.select(*orders_df.columns, concat_fault_names(faults))

    router = QuarantineRouter(spark, resolve_output_folder(spark, output))
    router.start(folder.stream(ORDERS), validate_orders).awaitTermination()
    return router.table.quarantined().select(
        "o_orderkey", "o_custkey", LOADED_AT, "reasons"
    )


def stream_late_parents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return order keys with lines whose parent order didn't arrive within 24 hours of them."""
    folder = tables(spark, data_dir)
    monitor = LateParentMonitor(
        spark, resolve_output_folder(spark, output), MAX_ORDER_DELAY
    )
    lines_df = folder.stream(LINES)
    orders_df = folder.stream(ORDERS)
    monitor.start(
        lines_df, "l_orderkey", orders_df, "o_orderkey", LOADED_AT
    ).awaitTermination()
    output_columns = (
        "l_orderkey",
        "stranded_lines",
        "first_line_at",
        "order_loaded_at",
    )
    return monitor.table.read().toDF(*output_columns)


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per streak of three or more failures, cleared by the next pass."""
    alerts = FailureAlerts(
        spark, resolve_output_folder(spark, output), FAILURES_PER_ALERT
    )
    alerts.start(tables(spark, data_dir).stream("result_history")).awaitTermination()
    return alerts.table.read()
