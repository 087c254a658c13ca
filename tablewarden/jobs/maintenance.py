"""Maintenance jobs for the control tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.model import RESULT_KEY
from tablewarden.operators.catalog import with_new_comments
from tablewarden.operators.history import mark_redundant
from tablewarden.operators.versions import retire_superseded_testcases
from tablewarden.sources.control import ControlStore
from tablewarden.sources.scratch import materialize, scratch_scope
from tablewarden.sources.stored import StoredTable


def compact_history(
    history: StoredTable, archive: StoredTable, cutoff_date: date
) -> None:
    """Move results before `cutoff_date` to the archive if they repeat the previous result.

    The archive is written first. An interruption between the two writes leaves the rows in both
    tables, and the next run completes the move without creating duplicates in the archive.
    """
    with scratch_scope(history.spark):
        flagged = materialize(mark_redundant(history.read(), cutoff_date))
        redundant = flagged.filter("is_redundant").drop("is_redundant")
        archive.upsert(redundant, RESULT_KEY)
        history.update(
            flagged.filter(~F.col("is_redundant")).drop("is_redundant"), redundant
        )


def retire_testcases(store: ControlStore, run_time: datetime) -> DataFrame:
    """Retire generated testcases of superseded versions; return all testcases with `is_retired`."""
    updated = retire_superseded_testcases(
        store.testcases.read(), store.versions.read(), run_time
    )
    store.testcases.update(updated.drop("is_retired"), updated.filter("is_retired"))
    return updated


def fill_comments(
    warehouse_columns: StoredTable, declared_columns: DataFrame
) -> DataFrame:
    """Backfill empty column comments from declared notes and return the updated columns."""
    proposed = materialize(
        with_new_comments(warehouse_columns.read(), declared_columns)
    )
    filled = proposed.filter(F.col("new_comment").isNotNull())
    updated = proposed.withColumn(
        "column_comment", F.coalesce("new_comment", "column_comment")
    )
    warehouse_columns.update(updated.drop("new_comment"), filled)
    return filled.groupBy(
        "table_catalog", "table_schema", "table_name", "column_name", "new_comment"
    ).agg(F.count("*").alias("filled_rows"))
