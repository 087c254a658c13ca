"""Jobs that act on the retail tables: quarantine, deduplication, quality gates, running totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.rules import Rule
from tablewarden.functions.times import timestamp_literal
from tablewarden.jobs.cumulative import CheckSuite, IncrementalScan, backfill
from tablewarden.jobs.deduplication import LatestRecordsTable
from tablewarden.jobs.quarantine import (
    ForeignKeyLink,
    LoadQualityGate,
    RoutedTable,
    cascade,
)
from tablewarden.operators.faults import (
    has_any_fault,
    concat_fault_names,
    mark_duplicates,
    mark_orphans,
)
from tablewarden.queries.retail import (
    CUSTOMERS,
    KEYS,
    LINES,
    LOADED_AT,
    ORDERS,
    TODAY,
    line_faults,
    previous_month_start,
    resolve_output_folder,
    tables,
)

MAX_DEFECT_PERCENT = 5
BACKFILL_MONTHS = 6

LINE_CHECKS = CheckSuite(
    key=KEYS[LINES],
    column="l_orderkey",
    parent_column="o_orderkey",
    required={"missing_orderkey": "l_orderkey"},
    rules=[Rule("bad_quantity", "l_quantity", "{column} <= 0")],
    orphans_name="orphan_lines",
    childless_name="childless_orders",
)

ORDER_CHECKS = CheckSuite(
    key=KEYS[ORDERS],
    column="o_custkey",
    parent_column="c_custkey",
    required={"missing_custkey": "o_custkey"},
    rules=[Rule("bad_price", "o_totalprice", "{column} <= 0")],
    orphans_name="orphan_orders",
)


def quarantine_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split order lines into valid and quarantined rows; return the latter with reasons."""
    folder = tables(spark, data_dir)
    lines_df = folder[LINES]
    flagged_df = mark_duplicates(lines_df, KEYS[LINES], "is_duplicate")
    flagged_df = mark_orphans(
        flagged_df, "l_orderkey", folder[ORDERS], "o_orderkey", "is_orphan"
    )
    faults = line_faults(
        spark, duplicate_key=flagged_df.is_duplicate, orphan_order=flagged_df.is_orphan
    )
    routed_table = RoutedTable(spark, f"{resolve_output_folder(spark, output)}/{LINES}")
    routed_table.replace(
        flagged_df.select(*lines_df.columns, concat_fault_names(faults))
    )
    return routed_table.quarantined().select(*KEYS[LINES], LOADED_AT, "reasons")


def cascade_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish customers, orders and lines whose parents are published; return counts by status."""
    folder = tables(spark, data_dir)
    foreign_keys = (
        (CUSTOMERS, "c_nationkey", "n_nationkey"),
        (ORDERS, "o_custkey", "c_custkey"),
        (LINES, "l_orderkey", "o_orderkey"),
    )
    links = [
        ForeignKeyLink(name, folder[name], KEYS[name], *columns)
        for name, *columns in foreign_keys
    ]
    return cascade(folder["nation"], links, resolve_output_folder(spark, output))


def resolve_duplicate_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate orders by merging them month by month, keeping the latest record per key."""
    output = resolve_output_folder(spark, output)
    latest_table = LatestRecordsTable(
        spark, output, KEYS[ORDERS], LOADED_AT, tie_breakers=["o_totalprice"]
    )
    latest_table.merge_all(tables(spark, data_dir)[ORDERS])
    return latest_table.read().select(
        "o_orderkey", LOADED_AT, "o_totalprice", "dropped_rows"
    )


def daily_load_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish daily order line loads with a defect rate of at most 5%, and hold back the rest."""
    quality_gate = LoadQualityGate(
        spark, resolve_output_folder(spark, output), LOADED_AT
    )
    is_defective = has_any_fault(line_faults(spark))
    return quality_gate.admit(
        tables(spark, data_dir)[LINES], is_defective, MAX_DEFECT_PERCENT
    )


def backfill_monthly_checks(
    spark: SparkSession, data_dir: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Backfill the order line checks as of the first day of each of the last six months."""
    folder = tables(spark, data_dir)
    as_of_dates = [today.replace(day=1)]
    while len(as_of_dates) < BACKFILL_MONTHS:
        as_of_dates.append(previous_month_start(as_of_dates[-1]))
    results_path = f"{resolve_output_folder(spark, output)}/monthly_checks"
    return backfill(
        LINE_CHECKS, folder[LINES], folder[ORDERS], LOADED_AT, as_of_dates, results_path
    )


def incremental_scan(
    spark: SparkSession, data_dir: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Check orders loaded before last month, then update the results from the newer rows only."""
    folder = tables(spark, data_dir)
    scan = IncrementalScan(spark, resolve_output_folder(spark, output), ORDER_CHECKS)
    is_base_load = F.col(LOADED_AT) < timestamp_literal(previous_month_start(today))
    for load_name, predicate in (("base", is_base_load), ("updated", ~is_base_load)):
        scan.apply(
            load_name,
            folder[ORDERS].filter(predicate),
            folder[CUSTOMERS].filter(predicate),
        )
    return scan.measures().withColumnRenamed("load", "stage")
