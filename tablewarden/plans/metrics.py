"""Classify catalogue metrics by check kind and build metrics for business rules."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.text import non_empty, normalize, null_to_empty
from tablewarden.functions.times import timestamp_literal
from tablewarden.model import (
    BUSINESS_RULE,
    COMPLETENESS,
    CONTROL_SCHEMAS,
    INTEGRITY,
    OTHER_KIND,
    TECHNICAL_KINDS,
    TRACEABILITY,
    UNIQUENESS,
)
from tablewarden.operators.relational import first_per_key
from tablewarden.operators.skew import join_lookup

# (kind, metric name substrings, criterion codes), in order of precedence.
KIND_MARKERS = (
    (COMPLETENESS, ("compl",), ("EXH",)),
    (UNIQUENESS, ("unic",), ("UNI", "UNQ")),
    (TRACEABILITY, ("traç",), ("TRA",)),
    (INTEGRITY, ("intégr", "integr"), ("INT", "FK", "REF")),
    (BUSINESS_RULE, ("validation",), ("VAL", "VAL_METIER", "VAL_FORMAT")),
)

# Id prefix, name prefix and criterion code for business rule metrics.
RULE_METRIC_ID_PREFIX = "MET_VAL_"
RULE_METRIC_NAME_PREFIX = "Validation Métier - "
RULE_METRIC_TYPE = "VAL_METIER"

# Seed metrics for a new catalogue: (id, name, criterion code).
STANDARD_METRICS = (
    ("MET_EXH", "Complétude", "EXH"),
    ("MET_UNI", "Unicité", "UNI"),
    ("MET_TRA", "Traçabilité", "TRA"),
    ("MET_INT", "Intégrité", "INT"),
)


def build_standard_metrics(spark: SparkSession) -> DataFrame:
    rows = [(*metric, None, None, None) for metric in STANDARD_METRICS]
    return spark.createDataFrame(rows, CONTROL_SCHEMAS["metric_catalog"]).coalesce(1)


def metric_kind() -> Column:
    """Return an expression that classifies a metric catalogue row by check kind."""
    name = F.lower(null_to_empty("met_nom_metrique"))
    code = normalize("met_type")
    matches = (
        F.when(name.rlike("|".join(substrings)) | code.isin(*codes), kind)
        for kind, substrings, codes in KIND_MARKERS
    )
    return F.coalesce(*matches, F.lit(OTHER_KIND))


def get_default_metrics(metrics: DataFrame) -> DataFrame:
    """Return the smallest metric id for each technical kind (at most four rows)."""
    return (
        metrics.groupBy(metric_kind().alias("kind"))
        .agg(F.min("met_idf").alias("default_metric"))
        .filter(F.col("kind").isin(*TECHNICAL_KINDS))
    )


def with_metric_classification(metrics: DataFrame) -> DataFrame:
    """Return each metric's kind and whether it is the default for testcases of that kind."""
    return (
        metrics.withColumn("kind", metric_kind())
        .join(F.broadcast(get_default_metrics(metrics)), "kind", "left")
        .select(
            "met_idf",
            "kind",
            F.equal_null("met_idf", "default_metric").alias("is_default"),
        )
    )


def with_kind(
    testcases: DataFrame, metrics: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each testcase's `kind`. With a left join it is null where the metric is unknown."""
    kinds = metrics.select(
        F.col("met_idf").alias("tst_idf_metrique"), metric_kind().alias("kind")
    )
    return join_lookup(testcases, kinds, ["tst_idf_metrique"], how)


def rule_metric_id(validation_id: Column | str) -> Column:
    return F.concat(F.lit(RULE_METRIC_ID_PREFIX), F.upper(null_to_empty(validation_id)))


def build_rule_metrics(matched_targets: DataFrame, run_time: datetime) -> DataFrame:
    """Build one catalogue row per rule metric, keeping the first by project and rule position."""
    return first_per_key(
        matched_targets, ["met_idf"], ["project_name", "rule_pos"]
    ).select(
        "met_idf",
        F.concat(
            F.lit(RULE_METRIC_NAME_PREFIX), null_to_empty("validation_name")
        ).alias("met_nom_metrique"),
        F.lit(RULE_METRIC_TYPE).alias("met_type"),
        null_to_empty("description").alias("met_description"),
        non_empty("formula").alias("met_formule_calcul"),
        timestamp_literal(run_time).alias("met_date_mise_a_jour"),
    )
