"""Queries that parse scan reports and publish them to the result history."""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.jobs.publishing import (
    DeliveryLog,
    load_reports,
    preview_changes,
    publish,
)
from tablewarden.model import RESULT_COLUMNS
from tablewarden.operators import reports
from tablewarden.queries.retail import (
    resolve_output_folder,
    create_seeded_store,
    tables,
)
from tablewarden.sources.inputs import TableFolder
from tablewarden.sources.report_files import write_report_files
from tablewarden.sources.scratch import scratch_path
from tablewarden.sources.sizes import repartition_for_parallelism


def scan_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all parseable reports as typed result rows."""
    results_df = reports.identified(_load_report_entries(tables(spark, data_dir)))
    return results_df.select("report_id", "check_pos", *RESULT_COLUMNS)


def consolidate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per report and testcase, flagging failures masked by a pass."""
    return reports.consolidate(_load_report_entries(tables(spark, data_dir)))


def result_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run `publish_results`, returning the history rows it would insert or update."""
    folder = tables(spark, data_dir)
    return preview_changes(_load_report_entries(folder), folder["result_history"])


def recover_legacy_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries that have no ID, with the legacy numeric ID inferred from their label."""
    folder = tables(spark, data_dir)
    return reports.legacy_matches(_load_report_entries(folder), folder["testcases"])


def publish_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge pending reports into the result history and return the full history."""
    folder = tables(spark, data_dir)
    store = create_seeded_store(folder, output, "result_history")
    publish(_waiting(folder), store.history, DeliveryLog(spark, store.path))
    return store.history.read()


def load_report_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each pending report to a file, load the folder and return each file's outcome."""
    report_folder = scratch_path(spark, "reports")
    write_report_files(tables(spark, data_dir)["scan_reports"], report_folder)
    return load_reports(spark, report_folder, resolve_output_folder(spark, output))


def _waiting(folder: TableFolder) -> DataFrame:
    return repartition_for_parallelism(folder["scan_reports"], "report_id")


def _load_report_entries(folder: TableFolder) -> DataFrame:
    return reports.report_entries(_waiting(folder))
