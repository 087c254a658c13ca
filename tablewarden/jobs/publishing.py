"""Ingest scan reports and merge their results into the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.model import RESULT_COLUMNS, RESULT_KEY
from tablewarden.operators.reports import (
    identified,
    merge_preview,
    report_accounts,
    report_entries,
    unidentified,
    winning_results,
)
from tablewarden.operators.skew import prefilter_by_keys
from tablewarden.session import run_in_parallel
from tablewarden.sources.report_files import read_report_files
from tablewarden.sources.scratch import materialize, scratch_scope
from tablewarden.sources.stored import StoredTable


class DeliveryLog:
    """Audit log of per-report counts, entries without an ID and unparseable report bodies."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.accounts = StoredTable(spark, f"{folder}/report_accounts")
        self.unidentified = StoredTable(spark, f"{folder}/unidentified_entries")
        self.unreadable = StoredTable(spark, f"{folder}/unreadable_reports")

    def record(self, entries: DataFrame) -> None:
        """Log new or newly parseable reports, given the output of `report_entries`."""
        self._forget_mended(entries)

        def append_new(table: StoredTable, df: DataFrame) -> None:
            if table.version:
                logged_ids = table.read().select("report_id").distinct()
                df = df.join(logged_ids, "report_id", "left_anti")
            table.append(df)

        malformed = entries.filter(~F.col("readable")).select(
            "report_id", "received_at", "body"
        )
        run_in_parallel(
            self.spark,
            lambda: append_new(self.accounts, report_accounts(entries)),
            lambda: append_new(self.unidentified, unidentified(entries)),
            lambda: append_new(self.unreadable, malformed),
        )

    def _forget_mended(self, entries: DataFrame) -> None:
        """Delete the log records of previously malformed reports that can now be parsed.

        `unreadable` is updated last, so a retry after an interruption finds these reports again.
        """
        if not self.unreadable.partitions():
            return
        logged_ids = self.unreadable.read().select("report_id")
        fixed_ids = logged_ids.intersect(entries.filter("readable").select("report_id"))
        if not fixed_ids.isEmpty():
            for table in (self.accounts, self.unreadable):
                if table.version:
                    table.replace(
                        table.read().join(fixed_ids, "report_id", "left_anti")
                    )


def publish(
    reports: DataFrame, history: StoredTable, delivery_log: DeliveryLog
) -> None:
    """Upsert report results into the history, preferring the most recently received report.

    The history is updated atomically, and is left unchanged if it already contains these results.
    """
    with scratch_scope(history.spark):
        entries = materialize(report_entries(reports))
        run_in_parallel(
            history.spark,
            lambda: history.upsert(winning_results(entries), RESULT_KEY),
            lambda: delivery_log.record(entries),
        )


def preview_changes(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Return the history inserts and updates that publishing these `report_entries` would make.

    Results of other scans cannot change, so they are filtered out before the join shuffle.
    The filter needs only one execution time per report, regardless of its number of entries.
    """
    # Materialize so that extracting the execution times does not parse the reports again.
    entries = materialize(
        identified(entries).select(
            *RESULT_COLUMNS, "report_id", "received_at", "check_pos"
        )
    )
    times = materialize(entries.select("res_date_execution").distinct())
    return merge_preview(
        prefilter_by_keys(history, times, times.columns), winning_results(entries)
    )


def load_reports(spark: SparkSession, report_folder: str, output: str) -> DataFrame:
    """Parse a folder of report files into `entries` and `quarantine`; return a summary per file."""
    entries = materialize(report_entries(read_report_files(spark, report_folder)))
    parsed = entries.filter(F.col("check_pos").isNotNull()).drop("body", "readable")
    malformed = entries.filter(~F.col("readable")).select(
        "report_id", "file_name", "body"
    )
    run_in_parallel(
        spark,
        lambda: StoredTable(spark, f"{output}/entries").replace(parsed),
        lambda: StoredTable(spark, f"{output}/quarantine").replace(malformed),
    )
    return report_accounts(entries)
