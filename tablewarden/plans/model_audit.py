"""Audit declared models for errors that would cause incorrect, missing or blocking checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.names import dataset_name, is_identifier
from tablewarden.functions.text import remove_spaces
from tablewarden.operators.relational import explode_records, first_per_key
from tablewarden.operators.skew import join_lookup
from tablewarden.plans.declared import declared_references

_FINDING_KEY = ["table_no", "finding", "project_name"]


def audit_declared_tables(declared_tables: DataFrame) -> DataFrame:
    """Return one row per table and `finding`, with the `item_count` of affected columns or references.

    Table findings are `no_key` and `bad_name` (invalid column names). A reference gets the first
    match of: `unknown_parent`, `bad_arity`, `unknown_column`, `parent_not_key`, `type_mismatch`.
    """
    named_cols = F.filter(
        F.coalesce("cols", F.array()), lambda col: col.column_name.isNotNull()
    )
    tables = declared_tables.withColumn("cols", named_cols)
    table_findings = {
        "no_key": F.size(_key("cols")) == 0,
        "bad_name": F.size(
            F.filter("cols.column_name", lambda name: ~is_identifier(name))
        ),
    }
    counts = explode_records(
        {"finding": name, "item_count": n.cast("bigint")}
        for name, n in table_findings.items()
    )
    reference_findings = _audit_references(tables).groupBy(*_FINDING_KEY)
    return (
        reference_findings.agg(F.count("finding").alias("item_count"))
        .unionByName(tables.select("table_no", "project_name", counts))
        .filter(F.col("item_count") > 0)
    )


def _audit_references(tables: DataFrame) -> DataFrame:
    """Validate each reference against the project's first declaration of its parent dataset."""
    join_key = ["project_name", "parent"]
    datasets = tables.withColumn("parent", dataset_name("schema_name", "table_name"))
    parents = first_per_key(datasets, join_key, ["table_no"]).select(*join_key, "cols")
    references = declared_references(tables, "cols").withColumn(
        "types", _lookup_column_types("child_cols")
    )

    arity = F.size("child_cols")
    child_types = F.col("types")
    parent_types = _lookup_column_types("parent_cols")
    type_mismatches = F.zip_with(
        child_types, parent_types, lambda a, b: a.data_type != b.data_type
    )
    finding = (
        F.when(F.col("cols").isNull(), "unknown_parent")
        .when((arity == 0) | (arity != F.size("parent_cols")), "bad_arity")
        .when(F.exists(F.concat(child_types, parent_types), F.isnull), "unknown_column")
        .when(_as_set(F.col("parent_cols")) != _as_set(_key("cols")), "parent_not_key")
        .when(F.array_contains(type_mismatches, True), "type_mismatch")
    )
    return join_lookup(references.drop("cols"), parents, join_key, "left").select(
        F.col("declared_in").alias("table_no"), finding.alias("finding"), "project_name"
    )


def _lookup_column_types(names_col: str) -> Column:
    """Map each name to a struct with the normalized `data_type` of its first match in `cols`, or null."""

    def lookup_type(name: Column) -> Column:
        column = F.get(
            "cols", (F.array_position("cols.column_name", name) - 1).cast("int")
        )
        normalized_type = F.upper(remove_spaces(column.data_type))
        return F.when(column.isNotNull(), F.struct(normalized_type.alias("data_type")))

    return F.transform(names_col, lookup_type)


def _key(cols: str) -> Column:
    return F.filter(cols, lambda col: col.is_pk)["column_name"]


def _as_set(names: Column) -> Column:
    return F.sort_array(F.array_distinct(names))
