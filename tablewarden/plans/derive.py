"""Derive testcases of all five kinds from declared models and business rules."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.names import dataset_name
from tablewarden.functions.testcase_text import (
    describe,
    display_name,
    embedded_rule,
    stable_id,
)
from tablewarden.functions.text import non_empty, null_to_empty, strip
from tablewarden.model import (
    BUSINESS_RULE,
    COMPLETENESS,
    GENERATED,
    INTEGRITY,
    LOWER_BOUND,
    TRACEABILITY,
    UNIQUENESS,
    UPPER_BOUND,
)
from tablewarden.operators.relational import first_per_key, union_all
from tablewarden.operators.skew import build_hot_key_predicate, join_lookup
from tablewarden.plans.declared import MATCHED, DeclaredModels
from tablewarden.plans.metrics import RULE_METRIC_TYPE, get_default_metrics
from tablewarden.plans.projects import SETTINGS, resolve_setting, with_stored_version

_TABLE_KEY = ["project_name", "table_no", "schema_name", "table_name"]

# Minimum number of declared tables that justifies the overhead of a task and an output file.
_MIN_TABLES_PER_TASK = 100

# Above this ratio of duplicate table declarations, checks are deduplicated before the shuffle.
_MAX_DUPLICATE_RATIO = 0.05

# Settings that are not part of the testcase id, mapped to their catalogue columns.
_STORED_SETTINGS = {
    "low": LOWER_BOUND,
    "high": UPPER_BOUND,
    "weight": "tst_poids",
    "freq": "tst_freq",
    "valid_from": "tst_valide_de",
    "valid_until": "tst_valide_jusqua",
}


def build_testcases(
    models: DeclaredModels,
    rule_targets: DataFrame,
    metrics: DataFrame,
    versions: DataFrame,
) -> DataFrame:
    """Derive testcases from the declared models, returning one row per testcase id.

    `versions` must contain every project's current version. Technical kinds with no metric in
    the catalogue are skipped. Duplicate declarations are deduplicated by keeping the first.
    """
    checks = union_all(
        [
            _build_column_checks(models.columns),
            _build_key_checks(models.tables),
            _build_reference_checks(models.reference_pairs()),
            _build_rule_checks(rule_targets),
        ]
    )
    projects = with_stored_version(models.manifests, versions).select(
        "project_name",
        "dbv_idf",
        *(resolve_setting(name).alias(name) for name in SETTINGS),
    )
    is_rule = F.col("kind") == BUSINESS_RULE
    resolved = (
        join_lookup(checks, projects, ["project_name"])
        .join(F.broadcast(get_default_metrics(metrics)), "kind", "left")
        .withColumns(
            {
                "tst_idf_metrique": F.coalesce("rule_metric", "default_metric"),
                "low": F.when(is_rule, F.col("rule_low")).otherwise(F.col("low")),
                "high": F.when(is_rule, F.col("rule_high")).otherwise(F.col("high")),
            }
        )
        .filter(F.col("tst_idf_metrique").isNotNull())
    )
    dataset = dataset_name("schema_name", "table_name")
    testcase_id = stable_id(
        kind=F.col("kind"),
        dataset=dataset,
        columns=F.coalesce("sorted_key", "tst_champ_cible"),
        metric=F.col("tst_idf_metrique"),
        source_id=F.col("source_id"),
        version_id=F.col("dbv_idf"),
        qualifier=F.coalesce("referenced", "validation_id"),
    )
    partitioned = _repartition_by_id(resolved, testcase_id, models.declared_tables)
    checks_with_ids = partitioned.withColumns(
        {"tst_table_cible": dataset, "tst_idf": testcase_id}
    )
    return first_per_key(checks_with_ids, ["tst_idf"], ["table_no", "position"])


def mark_new(derived: DataFrame, testcases: DataFrame) -> DataFrame:
    """Add an `is_new` flag that is true for ids not yet in the catalogue."""
    stored_ids = testcases.select("tst_idf", F.lit(False).alias("is_new"))
    return derived.join(stored_ids, "tst_idf", "left").fillna({"is_new": True})


def find_stale_definitions(derived: DataFrame, testcases: DataFrame) -> DataFrame:
    """Return stored testcases that differ from the derived ones, with their `differences`.

    Generation never updates a stored testcase, so an edit to a manifest's bounds, defaults or
    rules has no effect until the model version is bumped.
    """
    mismatches = {
        name: ~F.equal_null(name, stored) for name, stored in _STORED_SETTINGS.items()
    }
    is_same_rule = F.equal_null(
        non_empty(strip("rule_sql")), embedded_rule("tst_description")
    )
    mismatches["rule_sql"] = (F.col("kind") == BUSINESS_RULE) & ~is_same_rule
    changed = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in mismatches.items())
    )
    return (
        derived.join(testcases, "tst_idf")
        .select("project_name", "tst_idf", "kind", changed.alias("differences"))
        .filter(F.col("differences") != "")
    )


def to_catalogue_rows(derived: DataFrame, metrics: DataFrame, today: date) -> DataFrame:
    """Convert derived testcases to the catalogue schema, adding names and descriptions."""
    criteria = metrics.select(
        F.col("met_idf").alias("tst_idf_metrique"),
        null_to_empty("met_type").alias("criterion"),
    )
    name = display_name(
        criterion=F.coalesce("criterion", F.lit(RULE_METRIC_TYPE)),
        schema=F.col("schema_name"),
        table=F.col("table_name"),
        columns=F.col("tst_champ_cible"),
        tst_idf=F.col("tst_idf"),
    )
    description = describe(
        kind=F.col("kind"),
        dataset=F.col("tst_table_cible"),
        columns=F.col("tst_champ_cible"),
        referenced=F.col("referenced"),
        rule_name=F.col("validation_name"),
        rule_sql=F.col("rule_sql"),
    )
    return join_lookup(derived, criteria, ["tst_idf_metrique"], "left").select(
        "tst_idf",
        name.alias("tst_nom_test"),
        F.col("source_id").alias("tst_source_cible_id"),
        "tst_table_cible",
        "tst_champ_cible",
        "tst_idf_metrique",
        F.lit(GENERATED).alias("tst_type"),
        description.alias("tst_description"),
        F.col("weight").alias("tst_poids"),
        F.col("low").alias(LOWER_BOUND),
        F.col("high").alias(UPPER_BOUND),
        F.col("freq").alias("tst_freq"),
        F.lit(None).cast("timestamp_ntz").alias("tst_date_mise_a_jour"),
        F.lit(today).alias("tst_date_creation"),
        F.col("valid_from").alias("tst_valide_de"),
        F.col("valid_until").alias("tst_valide_jusqua"),
        F.col("dbv_idf").alias("tst_id_dbml_version"),
    )


def _repartition_by_id(
    checks: DataFrame, testcase_id: Column, declared_tables: DataFrame
) -> DataFrame:
    """Repartition by testcase id before adding the column, to avoid shuffling incompressible hashes.

    Later steps keyed on the id need no further shuffle. Skipped for small models, and for those
    with many duplicates or a hot table key, because `first_per_key` deduplicates before its shuffle.
    """
    num_partitions = int(checks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["project_name", "dataset"]
    tables = declared_tables.withColumn(
        "dataset", dataset_name("schema_name", "table_name")
    )
    total, distinct = tables.select(F.count("*"), F.count_distinct(*key)).first()
    is_small = total < num_partitions * _MIN_TABLES_PER_TASK
    if (
        is_small
        or total - distinct > total * _MAX_DUPLICATE_RATIO
        or build_hot_key_predicate(tables, key) is not None
    ):
        return checks
    # Without an explicit count, AQE would coalesce these smaller partitions and tasks would sort more rows.
    return checks.repartition(num_partitions, testcase_id)


def _build_column_checks(columns: DataFrame) -> DataFrame:
    """Build traceability checks for all columns and completeness checks for required ones."""
    kinds = F.when(F.col("is_required"), F.lit([TRACEABILITY, COMPLETENESS])).otherwise(
        F.lit([TRACEABILITY])
    )
    return columns.select(
        *_TABLE_KEY,
        F.explode(kinds).alias("kind"),
        F.col("column_name").alias("tst_champ_cible"),
        F.array("ordinal").alias("position"),
    )


def _build_key_checks(tables: DataFrame) -> DataFrame:
    """Build a uniqueness check for each primary key.

    Key columns are displayed in declared order but sorted for the id, so reordering them does
    not change the id.
    """
    key_columns = F.filter(
        "cols", lambda column: column.is_pk & column.column_name.isNotNull()
    )
    return (
        tables.withColumn("key", key_columns.column_name)
        .filter(F.size("key") > 0)
        .select(
            *_TABLE_KEY,
            F.lit(UNIQUENESS).alias("kind"),
            F.array_join("key", ",").alias("tst_champ_cible"),
            F.array_join(F.sort_array("key"), ",").alias("sorted_key"),
        )
    )


def _build_reference_checks(reference_pairs: DataFrame) -> DataFrame:
    return reference_pairs.select(
        *_TABLE_KEY,
        F.lit(INTEGRITY).alias("kind"),
        F.col("column_name").alias("tst_champ_cible"),
        F.concat_ws(".", "ref_dataset", "ref_column").alias("referenced"),
        "position",
    )


def _build_rule_checks(rule_targets: DataFrame) -> DataFrame:
    return rule_targets.filter(F.col("status") == MATCHED).select(
        *_TABLE_KEY,
        F.lit(BUSINESS_RULE).alias("kind"),
        F.col("column_name").alias("tst_champ_cible"),
        F.col("met_idf").alias("rule_metric"),
        F.col("low").alias("rule_low"),
        F.col("high").alias("rule_high"),
        "validation_id",
        "validation_name",
        "rule_sql",
        F.array("rule_pos", "target_pos").alias("position"),
    )
