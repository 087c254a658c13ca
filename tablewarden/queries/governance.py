"""Keep models, the warehouse and catalogues in sync, and trace lineage through foreign keys."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tablewarden.jobs import maintenance
from tablewarden.operators import catalog, lineage, versions
from tablewarden.plans import selection
from tablewarden.plans.declared import (
    DeclaredModels,
    declared_datasets,
    declared_references,
)
from tablewarden.plans.model_audit import audit_declared_tables
from tablewarden.queries.retail import RUN_TIME, TODAY, create_seeded_store, tables
from tablewarden.sources.inputs import TableFolder


def control_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken references and inconsistencies in the control tables."""
    inputs = tables(spark, data_dir)
    table_names = ("result_history", "testcases", "metric_catalog", "schema_versions")
    return catalog.audit_control_tables(*(inputs[name] for name in table_names))


def audit_declared_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing primary keys, invalid names and broken references in the declared models."""
    return audit_declared_tables(tables(spark, data_dir)["declared_tables"])


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between the declared models and the live warehouse."""
    inputs = tables(spark, data_dir)
    return catalog.drift(_load_declared_columns(inputs), inputs["warehouse_columns"])


def check_coverage(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute documentation coverage and active data check coverage for each live table."""
    inputs = tables(spark, data_dir)
    table_names = ("manifests", "schema_versions", "testcases", "metric_catalog")
    active = selection.active_testcases(*(inputs[name] for name in table_names), today)
    return catalog.coverage(inputs["warehouse_columns"], active)


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the checks that were added, removed or had their bounds changed in each model version."""
    inputs = tables(spark, data_dir)
    return versions.diff_checks_between_versions(
        inputs["schema_versions"], inputs["testcases"]
    )


def retire_superseded_testcases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Expire generated testcases whose model version is superseded by one already in use."""
    store = create_seeded_store(
        tables(spark, data_dir), output, "testcases", "schema_versions"
    )
    return maintenance.retire_testcases(store, run_time).select(
        "tst_idf", "tst_valide_jusqua", "tst_date_mise_a_jour", "is_retired"
    )


def fill_column_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill empty warehouse comments from model notes and return the updated columns."""
    inputs = tables(spark, data_dir)
    columns_table = create_seeded_store(inputs, output, "warehouse_columns").table(
        "warehouse_columns"
    )
    return maintenance.fill_comments(columns_table, _load_declared_columns(inputs))


def reference_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downstream tables that a defect in each table can affect through foreign keys."""
    return lineage.find_downstream_datasets(
        declared_references(tables(spark, data_dir)["declared_tables"])
    )


def table_check_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort tables into topological levels, parents first, and flag reference cycles."""
    declared = tables(spark, data_dir)["declared_tables"]
    return lineage.compute_check_order(
        declared_datasets(declared), declared_references(declared)
    )


def reference_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into connected components that can be snapshotted and scanned independently."""
    declared = tables(spark, data_dir)["declared_tables"]
    return lineage.find_dataset_components(
        declared_datasets(declared), declared_references(declared)
    )


def root_cause_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failing tables, flagging those furthest upstream as root causes."""
    inputs = tables(spark, data_dir)
    references = declared_references(inputs["declared_tables"])
    return lineage.find_root_causes(
        references, inputs["result_history"], inputs["testcases"]
    )


def _load_declared_columns(inputs: TableFolder) -> DataFrame:
    return DeclaredModels(inputs["manifests"], inputs["declared_tables"]).columns
