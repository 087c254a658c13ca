"""Resolve each project's testcase defaults and current model version from its manifest."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.outcomes import is_finite
from tablewarden.functions.text import (
    regexp_extract_or_null,
    non_empty,
    null_to_empty,
    strip,
)
from tablewarden.functions.times import timestamp_literal
from tablewarden.operators.relational import first_per_key, number_rows


def _parse_integer(text: Column) -> Column:
    return regexp_extract_or_null(strip(text), r"\A([+-]?\d+)\z").try_cast("bigint")


def _parse_finite_number(text: Column) -> Column:
    numeric_text = regexp_extract_or_null(
        strip(text), r"\A([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\z"
    )
    number = numeric_text.try_cast("double")
    return F.when(is_finite(number), number)


def _parse_date(text: Column) -> Column:
    return regexp_extract_or_null(text, r"\A(?!0000)(\d{4}-\d\d-\d\d)\z").try_cast(
        "date"
    )


# Maps each setting to its parser and the default used when the value is missing or invalid.
SETTINGS = {
    "source_id": (_parse_integer, 1),
    "weight": (_parse_finite_number, 1.0),
    "low": (_parse_finite_number, 0.0),
    "high": (_parse_finite_number, 0.0),
    "freq": (non_empty, "J"),
    "valid_from": (_parse_date, date(1900, 1, 1)),
    "valid_until": (_parse_date, date(2099, 12, 31)),
}


def resolve_setting(name: str) -> Column:
    """Return an expression that parses a manifest setting, falling back to its default."""
    parse, default = SETTINGS[name]
    return F.coalesce(parse(F.col(f"settings.{name}")), F.lit(default))


def testcase_defaults(manifests: DataFrame) -> DataFrame:
    """Return each project's resolved settings. An invalid setting doesn't affect the others."""
    return manifests.select(
        "project_name", *(resolve_setting(name).alias(name) for name in SETTINGS)
    )


def named_logical_schema(manifests: DataFrame) -> Column:
    """Return the manifest's `logical_schema`, or null if it is empty or the column is missing."""
    has_column = "logical_schema" in manifests.columns
    return non_empty("logical_schema") if has_column else F.lit(None).cast("string")


def with_stored_version(manifests: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `dbv_idf` and `dbv_date_creation` of each project's current version, null if unknown.

    If a version was registered more than once, the latest registration is used.
    """
    join_key = ["project_name", "project_version", "_schema"]
    registered = versions.select(
        F.col("dbv_projet_name").alias("project_name"),
        F.col("dbv_projet_version").alias("project_version"),
        null_to_empty("dbv_schema_cible").alias("_schema"),
        "dbv_idf",
        "dbv_date_creation",
    )
    latest = first_per_key(
        registered, join_key, [F.desc("dbv_date_creation"), F.desc("dbv_idf")]
    )
    return (
        manifests.withColumn("_schema", null_to_empty("target_schema"))
        .join(latest, join_key, "left")
        .drop("_schema")
    )


def build_missing_versions(
    manifests: DataFrame, versions: DataFrame, run_time: datetime
) -> DataFrame:
    """Build registry rows for unregistered versions, with sequential ids after the max stored id."""
    unregistered = (
        with_stored_version(manifests, versions)
        .filter(F.col("dbv_idf").isNull())
        .select(
            F.col("project_name").alias("dbv_projet_name"),
            F.col("project_version").alias("dbv_projet_version"),
            F.col("repo_url").alias("dbv_repo_url"),
            F.col("repo_tag").alias("dbv_repo_tag"),
            F.col("target_schema").alias("dbv_schema_cible"),
        )
    )
    max_id = versions.agg(F.coalesce(F.max("dbv_idf"), F.lit(0))).scalar()
    return number_rows(unregistered, ["dbv_projet_name"], "serial").select(
        (max_id + F.col("serial")).alias("dbv_idf"),
        *unregistered.columns,
        timestamp_literal(run_time).alias("dbv_date_creation"),
    )
