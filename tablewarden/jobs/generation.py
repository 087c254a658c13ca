"""Update the version registry, metric catalogue and testcase catalogue."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import as_utc
from tablewarden.plans.declared import MATCHED, DeclaredModels
from tablewarden.plans.derive import to_catalogue_rows, build_testcases
from tablewarden.plans.metrics import build_rule_metrics
from tablewarden.plans.projects import build_missing_versions, with_stored_version
from tablewarden.session import run_in_parallel
from tablewarden.sources.control import ControlStore
from tablewarden.sources.scratch import materialize
from tablewarden.sources.stored import StoredTable


def register_versions(
    store: ControlStore, manifests: DataFrame, run_time: datetime
) -> DataFrame:
    """Register missing versions and return each project's version with an `is_new` flag."""
    inserted_df = _insert_missing_versions(store, manifests, run_time)
    current_versions = with_stored_version(manifests, store.versions.read())
    return _flag_new_rows(current_versions, inserted_df, "dbv_idf").select(
        "project_name", "dbv_idf", "dbv_date_creation", "is_new"
    )


def register_metrics(
    store: ControlStore, rule_targets: DataFrame, run_time: datetime
) -> DataFrame:
    """Register missing metrics for rules in use and return the catalogue with an `is_new` flag."""
    inserted_df = _insert_missing_metrics(store, rule_targets, run_time)
    return _flag_new_rows(store.metrics.read(), inserted_df, "met_idf")


def generate(
    store: ControlStore,
    models: DeclaredModels,
    run_time: datetime,
    unmatched_table: StoredTable,
) -> DataFrame:
    """Insert missing versions, rule metrics and testcases, and return the new testcases.

    Rule targets that match no declared column are written to `unmatched_table`. Testcases are
    written last so they never reference a missing version or metric.
    """
    metrics = store.metrics.read()
    targets, _, _ = run_in_parallel(
        store.spark,
        lambda: materialize(models.rule_targets()),
        lambda: _insert_missing_versions(store, models.manifests, run_time),
        store.testcases.create,
    )
    testcases, _, _ = run_in_parallel(
        store.spark,
        lambda: build_testcases(models, targets, metrics, store.versions.read()),
        lambda: _insert_missing_metrics(store, targets, run_time),
        lambda: unmatched_table.refresh(targets.filter(F.col("status") != MATCHED)),
    )
    catalogue_rows = to_catalogue_rows(testcases, metrics, as_utc(run_time).date())
    return store.testcases.insert_missing(catalogue_rows, ["tst_idf"])


def _insert_missing_versions(
    store: ControlStore, manifests: DataFrame, run_time: datetime
) -> DataFrame:
    return store.versions.append(
        build_missing_versions(manifests, store.versions.read(), run_time)
    )


def _insert_missing_metrics(
    store: ControlStore, rule_targets: DataFrame, run_time: datetime
) -> DataFrame:
    required_metrics = build_rule_metrics(
        rule_targets.filter(F.col("status") == MATCHED), run_time
    )
    return store.metrics.insert_missing(required_metrics, ["met_idf"])


def _flag_new_rows(df: DataFrame, inserted_df: DataFrame, join_key: str) -> DataFrame:
    flags = inserted_df.select(join_key, F.lit(True).alias("is_new"))
    return df.join(flags, join_key, "left").fillna({"is_new": False})
