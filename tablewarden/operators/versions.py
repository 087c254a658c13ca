"""Model version history. A series is one project's versions for one schema, oldest first."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.text import null_to_empty, normalize_text
from tablewarden.functions.times import as_utc, timestamp_literal
from tablewarden.model import GENERATED, KO, LOWER_BOUND, UPPER_BOUND
from tablewarden.operators.history import OUTCOME, TESTCASE, TIME
from tablewarden.operators.relational import explode_records, union_all
from tablewarden.operators.skew import join_lookup
from tablewarden.operators.timeline import max_before, next_row, with_running_aggregates
from tablewarden.sources.scratch import materialize

_SERIES_KEY = ["project", "schema"]
_VERSION = "tst_id_dbml_version"
_ORDER = ["created", _VERSION]


def find_outdated_results(
    history_df: DataFrame, testcases_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Summarize results run on a superseded version, by version used and version current at run time."""
    series_df = _get_version_series(versions_df)
    superseded_df = _with_successor(series_df).select(
        _VERSION, *_SERIES_KEY, F.col("successor.created").alias("replaced_at")
    )
    stale_testcases_df = join_lookup(
        testcases_df.select(F.col("tst_idf").alias(TESTCASE), _VERSION),
        superseded_df,
        [_VERSION],
    )
    outdated_df = materialize(
        join_lookup(history_df, stale_testcases_df, [TESTCASE])
        .filter(F.col(TIME) >= F.col("replaced_at"))
        .select(TESTCASE, TIME, OUTCOME, _VERSION, *_SERIES_KEY)
    )
    effective_versions_df = _join_version_as_of(
        outdated_df.select(*_SERIES_KEY, TIME).distinct(), series_df
    )
    return (
        join_lookup(outdated_df, effective_versions_df, [*_SERIES_KEY, TIME])
        .groupBy(F.col(_VERSION).alias("used_dbv_idf"), "current_dbv_idf")
        .agg(
            F.count("*").alias("result_count"),
            F.count_if(F.col(OUTCOME) == KO).alias("ko_count"),
            F.count_distinct(TESTCASE).alias("testcase_count"),
            F.min(TIME).alias("first_run_at"),
            F.max(TIME).alias("last_run_at"),
        )
    )


def diff_checks_between_versions(
    versions_df: DataFrame, testcases_df: DataFrame
) -> DataFrame:
    """Return checks added, removed or with changed bounds between consecutive versions in use."""
    transitions_df = _with_successor(
        _get_series_in_use(versions_df, testcases_df)
    ).select(
        F.col(_VERSION).alias("old_dbv_idf"),
        F.col(f"successor.{_VERSION}").alias("new_dbv_idf"),
    )
    # A version appears in up to two transitions: the new side of one and the old side of the next.
    transition_sides_df = transitions_df.select(
        "*",
        explode_records(
            {_VERSION: F.col(f"{side}_dbv_idf"), "age": side} for side in ("old", "new")
        ),
    )
    checks_df = testcases_df.select(
        _VERSION,
        normalize_text("tst_table_cible").alias("dataset"),
        normalize_text("tst_champ_cible").alias("check_columns"),
        normalize_text("tst_idf_metrique").alias("metric"),
        LOWER_BOUND,
        UPPER_BOUND,
    )
    group_keys = ["new_dbv_idf", "dataset", "check_columns", "metric", "old_dbv_idf"]
    change_type = (
        F.when(~F.bool_or("in_old"), "added")
        .when(~F.bool_or("in_new"), "removed")
        .when(F.bool_or(F.col("in_old") != F.col("in_new")), "bounds_changed")
    )
    return (
        join_lookup(checks_df, transition_sides_df, [_VERSION])
        .groupBy(*group_keys, LOWER_BOUND, UPPER_BOUND)
        .agg(
            *(
                F.bool_or(F.col("age") == side).alias(f"in_{side}")
                for side in ("old", "new")
            )
        )
        .groupBy(*group_keys)
        .agg(change_type.alias("change_type"))
        .filter(F.col("change_type").isNotNull())
    )


def find_superseded_versions(
    versions_df: DataFrame, testcases_df: DataFrame
) -> DataFrame:
    """Return the IDs of versions in use that have a later version also in use."""
    return _with_successor(_get_series_in_use(versions_df, testcases_df)).select(
        _VERSION
    )


def retire_superseded_testcases(
    testcases_df: DataFrame, versions_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return all testcases, expiring superseded generated ones on the run date and setting `is_retired`."""
    run_date = F.lit(as_utc(run_time).date())
    superseded_df = find_superseded_versions(versions_df, testcases_df).withColumn(
        "is_superseded", F.lit(True)
    )
    should_retire = (
        F.col("is_superseded").isNotNull()
        & F.col("tst_type").eqNullSafe(GENERATED)
        & (
            F.col("tst_valide_jusqua").isNull()
            | (F.col("tst_valide_jusqua") > run_date)
        )
    )
    updates = {
        "tst_valide_jusqua": run_date,
        "tst_date_mise_a_jour": timestamp_literal(run_time),
    }
    return (
        join_lookup(testcases_df, superseded_df, [_VERSION], "left")
        .select(*testcases_df.columns, should_retire.alias("is_retired"))
        .withColumns(
            {
                name: F.when(F.col("is_retired"), value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
    )


def _get_version_series(versions_df: DataFrame) -> DataFrame:
    return versions_df.select(
        null_to_empty("dbv_projet_name").alias("project"),
        null_to_empty("dbv_schema_cible").alias("schema"),
        F.col("dbv_date_creation").alias("created"),
        F.col("dbv_idf").alias(_VERSION),
    )


def _get_series_in_use(versions_df: DataFrame, testcases_df: DataFrame) -> DataFrame:
    return _get_version_series(versions_df).join(
        testcases_df.select(_VERSION).distinct(), _VERSION
    )


def _with_successor(series_df: DataFrame) -> DataFrame:
    """Add each version's successor, dropping the latest version of each series."""
    successors_df = with_running_aggregates(
        series_df, _SERIES_KEY, _ORDER, successor=next_row(*_ORDER)
    )
    return successors_df.filter(F.col("successor").isNotNull())


def _join_version_as_of(timestamps_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """As-of join timestamps to versions, using a union and a window to avoid a many-to-many join."""
    timeline_df = union_all(
        [
            series_df.withColumn("is_moment", F.lit(False)),
            timestamps_df.select(
                *_SERIES_KEY,
                F.col(TIME).alias("created"),
                F.lit(True).alias("is_moment"),
            ),
        ]
    )
    latest_version = max_before(F.when(~F.col("is_moment"), F.struct(*_ORDER)))
    return (
        with_running_aggregates(
            timeline_df, _SERIES_KEY, ["created", "is_moment"], current=latest_version
        )
        .filter("is_moment")
        .select(
            *_SERIES_KEY,
            F.col("created").alias(TIME),
            F.col(f"current.{_VERSION}").alias("current_dbv_idf"),
        )
    )
