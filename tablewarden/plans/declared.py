"""Flatten declared models into the columns, references and rule targets that each project checks."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.names import dataset_name, logical_schema
from tablewarden.functions.text import null_to_empty
from tablewarden.operators.relational import explode_records, first_per_key
from tablewarden.operators.skew import join_lookup
from tablewarden.plans.metrics import rule_metric_id
from tablewarden.plans.projects import named_logical_schema, resolve_setting
from tablewarden.sources.sizes import repartition_for_parallelism

FORWARD = "forward"
REVERSE = "reverse"
MATCHED = "matched"

# Placeholder used when the other side of a reference lists no columns.
UNKNOWN_COLUMN = "UNKNOWN"

_TABLE_NAMES = ["schema_name", "table_name"]
_COLUMN_NAMES = [*_TABLE_NAMES, "column_name"]


def project_scope(manifests: DataFrame) -> Column:
    """Return the schema a project owns: its `logical_schema`, falling back to `target_schema`."""
    return logical_schema(F.coalesce(named_logical_schema(manifests), "target_schema"))


def declared_references(declared_tables: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per declared reference from a `child` dataset to a `parent` dataset."""
    return (
        declared_tables.select("*", F.posexplode("refs").alias("ref_pos", "ref"))
        .filter(F.col("ref.parent_table").isNotNull())
        .select(
            "project_name",
            F.col("table_no").alias("declared_in"),
            "ref_pos",
            dataset_name("schema_name", "table_name").alias("child"),
            _compact_or_empty("ref.child_cols").alias("child_cols"),
            dataset_name("ref.parent_schema", "ref.parent_table").alias("parent"),
            _compact_or_empty("ref.parent_cols").alias("parent_cols"),
            *extra_cols,
        )
    )


def declared_datasets(declared_tables: DataFrame) -> DataFrame:
    """Return every declared or referenced dataset across all projects."""
    datasets_df = declared_tables.select(
        dataset_name("schema_name", "table_name").alias("dataset")
    )
    return datasets_df.union(
        declared_references(declared_tables).select("parent")
    ).distinct()


class DeclaredModels:
    """The models of the projects in `manifests`, limited to each project's own schema.

    A model may contain stubs of other projects' tables in order to reference them; those tables
    are checked by the projects that own them.

    :param both_directions: also check references from the parent side, so that a parent row
        without children is a violation.
    """

    def __init__(
        self,
        manifests: DataFrame,
        declared_tables: DataFrame,
        both_directions: bool = True,
    ):
        self.manifests = manifests
        # This shuffle includes all nested columns and reruns every time the tables are used.
        self.declared_tables = repartition_for_parallelism(
            declared_tables, "table_no", unless_split=True
        )
        self.both_directions = both_directions

    @cached_property
    def tables(self) -> DataFrame:
        """The in-scope declared tables, with a `dataset` column."""
        scopes_df = self.manifests.select(
            "project_name",
            F.concat(project_scope(self.manifests), F.lit(".")).alias("scope"),
        )
        return (
            join_lookup(self.declared_tables, scopes_df, ["project_name"])
            .withColumn("dataset", dataset_name("schema_name", "table_name"))
            .filter(F.startswith("dataset", "scope"))
            .drop("scope")
        )

    @cached_property
    def columns(self) -> DataFrame:
        """One row per named column of each in-scope table."""
        is_key = F.col("col.is_pk").eqNullSafe(True)
        return (
            self.tables.select("*", F.posexplode("cols"))
            .filter(F.col("col.column_name").isNotNull())
            .select(
                "table_no",
                (F.col("pos") + 1).alias("ordinal"),
                "project_name",
                "schema_name",
                "table_name",
                "dataset",
                "col.column_name",
                "col.data_type",
                "col.note",
                is_key.alias("is_key"),
                (is_key | F.col("col.not_null").eqNullSafe(True)).alias("is_required"),
            )
        )

    def reference_pairs(self) -> DataFrame:
        """Return the column pairs implied by references, from the child and parent sides.

        A reference applies to an in-scope column even if an out-of-scope table declares it.
        `position` sorts a table's pairs in declaration order.
        """
        parent_only_cols = F.when(
            F.col("child") == F.col("parent"),
            F.array_except("parent_cols", "child_cols"),
        ).otherwise(F.col("parent_cols"))
        sides = [_side(FORWARD, "child", F.col("child_cols"), other="parent")]
        if self.both_directions:
            sides.append(_side(REVERSE, "parent", parent_only_cols, other="child"))
        # References are cheap to shuffle but fan out before a sort, so repartition across all cores.
        endpoints_df = (
            declared_references(
                repartition_for_parallelism(self.declared_tables, "table_no")
            )
            .select("project_name", "declared_in", "ref_pos", explode_records(sides))
            .withColumn("column_name", F.explode("own_cols"))
            .select("*", F.posexplode("ref_cols").alias("ref_column_pos", "ref_column"))
        )
        # A frequently referenced parent column is a hot key in this join.
        join_keys = ["project_name", "dataset", "column_name"]
        columns_df = self.columns.select(
            *join_keys, *_TABLE_NAMES, "table_no", "ordinal"
        )
        pairs_df = join_lookup(endpoints_df, columns_df, join_keys).select(
            "table_no",
            "column_name",
            "ref_dataset",
            "ref_column",
            "project_name",
            "schema_name",
            "table_name",
            "dataset",
            "direction",
            F.array("ordinal", "declared_in", "ref_pos", "ref_column_pos").alias(
                "position"
            ),
        )
        return first_per_key(
            pairs_df,
            ["table_no", "column_name", "ref_dataset", "ref_column"],
            [F.col("direction") != FORWARD, "position"],
        )

    def rule_targets(self) -> DataFrame:
        """Return every business rule target with its bounds and whether its column exists.

        A bound set explicitly on the target is preserved even if null, so that the error
        surfaces during testcase validation.
        """
        targets_df = (
            self.manifests.select(
                "*", F.posexplode("validations").alias("rule_index", "rule")
            )
            .select("*", F.posexplode("rule.targets").alias("target_index", "target"))
            .select(
                "project_name",
                (F.col("rule_index") + 1).alias("rule_pos"),
                (F.col("target_index") + 1).alias("target_pos"),
                *_uppercase_columns(_COLUMN_NAMES, "target."),
                rule_metric_id("rule.validation_id").alias("met_idf"),
                _resolve_bound("min", "low"),
                _resolve_bound("max", "high"),
                "rule.validation_id",
                "rule.validation_name",
                "rule.description",
                "rule.formula",
                "target.rule_sql",
            )
        )
        table_keys = ["project_name", *_TABLE_NAMES]
        columns_df = self.columns.groupBy(
            "project_name", *_uppercase_columns(_COLUMN_NAMES)
        ).agg(F.min("table_no").alias("table_no"))
        tables_df = (
            self.tables.filter(F.array_max("cols.column_name").isNotNull())
            .select(
                "project_name",
                *_uppercase_columns(_TABLE_NAMES),
                F.lit(True).alias("has_table"),
            )
            .distinct()
        )
        status = (
            F.when(F.col("has_table").isNull(), "no_table")
            .when(F.col("table_no").isNull(), "no_column")
            .otherwise(MATCHED)
        )
        return (
            targets_df.join(columns_df, [*table_keys, "column_name"], "left")
            .join(tables_df, table_keys, "left")
            .withColumn("dataset", F.concat_ws(".", "schema_name", "table_name"))
            .withColumn("status", status)
            .drop("has_table")
        )


def _compact_or_empty(array_col: str) -> Column:
    return F.coalesce(F.array_compact(array_col), F.array().cast("array<string>"))


def _side(
    direction: str, dataset_col: str, own_cols: Column, other: str
) -> dict[str, object]:
    ref_cols = F.col(f"{other}_cols")
    return {
        "direction": direction,
        "dataset": F.col(dataset_col),
        "own_cols": own_cols,
        "ref_dataset": F.col(other),
        "ref_cols": F.when(F.size(ref_cols) > 0, ref_cols).otherwise(
            F.lit([UNKNOWN_COLUMN])
        ),
    }


def _uppercase_columns(names: list[str], prefix: str = "") -> list[Column]:
    return [F.upper(null_to_empty(prefix + name)).alias(name) for name in names]


def _resolve_bound(bound_type: str, name: str) -> Column:
    target_override = F.when(
        F.col(f"target.has_{bound_type}"), F.col(f"target.threshold_{bound_type}")
    )
    return target_override.otherwise(resolve_setting(name)).alias(name)
