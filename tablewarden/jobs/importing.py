"""Import project manifests and model files into the definition tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.functions.text import null_to_empty
from tablewarden.operators.relational import number_rows, union_all
from tablewarden.operators.skew import join_lookup
from tablewarden.plans.declared import DeclaredModels, project_scope
from tablewarden.plans.metrics import build_standard_metrics
from tablewarden.plans.projects import resolve_setting
from tablewarden.session import run_in_parallel
from tablewarden.sources.control import ControlStore
from tablewarden.sources.delivered_models import KINDS, UNREADABLE, DeliveredModels
from tablewarden.sources.inputs import TableFolder
from tablewarden.sources.manifest_files import (
    MODEL_KEYS,
    ManifestFile,
    read_manifest_texts,
)
from tablewarden.sources.model_files import ModelTexts, read_model_files
from tablewarden.sources.scratch import materialize, scratch_scope
from tablewarden.sources.stored import StoredTable

IMPORTED = "imported"

_SUMMARY_COLUMNS = ["folder_id", "project_name", "project_version", "status"]

# Maximum number of errors listed in an InvalidModelError message.
_MAX_REPORTED_ERRORS = 20


class InvalidModelError(ValueError):
    """Raised when a model file cannot be fully parsed. Nothing is imported."""


def import_projects(spark: SparkSession, manifest_path: str, folder: str) -> list[str]:
    """Upsert the project definitions from a manifest file and return the project names.

    The import is idempotent and leaves other projects unchanged. If the folder has no metric
    catalog, one is created with a metric for each technical check type.
    """
    manifest = ManifestFile(spark, manifest_path)
    model_paths = manifest.model_paths()
    with scratch_scope(spark):
        models = ModelTexts(read_model_files(spark, model_paths))
        projects = manifest.projects().join(models.versions(), "project_name", "left")
        _validate_models(models, projects)
        _store_definitions(folder, projects, _add_serial_numbers(models.tables()))
    return list(model_paths)


def import_deliveries(folders: DataFrame, output: str) -> DataFrame:
    """Import rows of `folder_id`, `manifest_text` and `model_text`; return a summary per folder.

    A folder is written to `rejected_folders` if its manifest cannot be parsed, if its model lacks a
    name, a version or a closing brace, or if a later valid folder contains the same project.
    Unparseable lines are recorded in `unreadable_statements` and do not block the import. Otherwise
    this behaves like `import_projects`.
    """
    spark = folders.sparkSession
    models, manifests = run_in_parallel(
        spark,
        lambda: DeliveredModels(folders),
        lambda: materialize(read_manifest_texts(folders)),
    )
    deliveries = materialize(
        _add_import_status(models.summaries().join(manifests, "folder_id"))
    )
    is_imported = F.col("status") == IMPORTED
    name_matches = F.filter(
        "models", lambda model: model.project_name == F.col("project_name")
    )
    model_entry = F.coalesce(F.get(name_matches, 0), F.get("models", 0))
    projects = deliveries.filter(is_imported).withColumns(
        {name: model_entry[name] for name in MODEL_KEYS if name != "project_name"}
    )
    folder_projects = projects.select("folder_id", "project_name")
    tables = materialize(_select_project_tables(models.tables(), folder_projects))
    rejected = deliveries.filter(~is_imported).select(*_SUMMARY_COLUMNS)
    unreadable = models.statements().filter(F.col("kind") == UNREADABLE)
    store = ControlStore(spark, output)
    run_in_parallel(
        spark,
        lambda: _store_definitions(output, projects, tables),
        lambda: store.table("rejected_folders").refresh(rejected),
        lambda: store.table("unreadable_statements").refresh(
            unreadable.select("folder_id", "line_no", "line_text")
        ),
    )
    return union_all([_build_import_summary(projects, store), rejected])


def _add_import_status(folders: DataFrame) -> DataFrame:
    has_metadata = (
        F.col("project_name").isNotNull() & F.col("project_version").isNotNull()
    )
    error = F.when(F.col("models").isNull(), "bad_manifest").when(
        ~(has_metadata & F.col("is_whole")), "bad_model"
    )
    valid_by_project = folders.filter(error.isNull()).groupBy("project_name")
    latest = valid_by_project.agg(F.max("folder_id").alias("latest"))
    status = error.when(F.col("folder_id") < F.col("latest"), "superseded").otherwise(
        IMPORTED
    )
    return join_lookup(folders, latest, ["project_name"], "left").withColumn(
        "status", status
    )


def _add_serial_numbers(tables: DataFrame) -> DataFrame:
    return number_rows(tables, ["project_name", "position"], "serial")


def _select_project_tables(tables: DataFrame, folder_projects: DataFrame) -> DataFrame:
    """Return the tables of the given folders, with `project_name` and `serial` added.

    Numbering sorts only the keys, to avoid shuffling the column and reference definitions. A
    folder's tables are consecutive, so their serials can be derived from that of the first table.
    """
    keys = tables.select("folder_id", "position").join(folder_projects, "folder_id")
    offsets = _add_serial_numbers(keys).filter(F.col("position") == 1).drop("position")
    # A folder ID that is imported n times has n copies of each table.
    offsets = offsets.withColumn(
        "copies", F.count("*").over(Window.partitionBy("folder_id"))
    )
    serial = F.col("serial") + (F.col("position") - 1) * F.col("copies")
    return (
        join_lookup(tables, offsets, ["folder_id"])
        .withColumn("serial", serial)
        .drop("copies")
    )


def _build_import_summary(projects: DataFrame, store: ControlStore) -> DataFrame:
    models = DeclaredModels(
        store.table("manifests").read(), store.table("declared_tables").read()
    )
    column_counts = models.columns.groupBy("project_name").count()
    summary = projects.select(
        *_SUMMARY_COLUMNS,
        "target_schema",
        "repo_url",
        "repo_tag",
        null_to_empty(project_scope(projects)).alias("scope_schema"),
        *(
            resolve_setting(name).alias(name)
            for name in ("source_id", "weight", "low", "high", "freq")
        ),
        *(f"{kind}_count" for kind in KINDS),
        F.size(F.flatten("validations.targets")).cast("bigint").alias("target_count"),
    )
    return summary.join(column_counts, "project_name", "left").select(
        *summary.columns, F.zeroifnull("count").alias("scoped_columns")
    )


def _store_definitions(folder: str, projects: DataFrame, tables: DataFrame) -> None:
    """Upsert the definitions. `table_no` is `serial` plus the other projects' highest number."""
    spark = projects.sparkSession
    existing = TableFolder(spark, folder)
    seeds = {
        name: existing[name]
        for name in ("manifests", "declared_tables")
        if name in existing
    }
    store = ControlStore(spark, folder, seeds)
    if "metric_catalog" not in existing:
        store.metrics.replace(build_standard_metrics(spark))

    def read_other_projects(table: StoredTable) -> DataFrame:
        df = table.read()
        project_names = projects.select("project_name")
        return join_lookup(df, project_names, ["project_name"], "left_anti").select(
            *df.columns
        )

    manifests = store.table("manifests")
    declared_tables = store.table("declared_tables")
    other_tables = read_other_projects(declared_tables)
    max_table_no = other_tables.agg(F.zeroifnull(F.max("table_no"))).scalar()
    tables = tables.withColumn("table_no", max_table_no + F.col("serial"))
    declared_tables.refresh(other_tables.union(tables.select(*other_tables.columns)))
    manifests.refresh(
        read_other_projects(manifests).union(projects.select(*manifests.schema.names))
    )


def _validate_models(models: ModelTexts, projects: DataFrame) -> None:
    unversioned = projects.filter(F.col("project_version").isNull()).select(
        "project_name", F.lit("there is no Project block with a version")
    )
    if errors := models.faults().union(unversioned).take(_MAX_REPORTED_ERRORS):
        details = "".join(
            f"\n  {project}: {statement}" for project, statement in errors
        )
        raise InvalidModelError(
            f"Nothing was imported. These parts of the models are at fault:{details}"
        )
