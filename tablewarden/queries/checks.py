"""Individual data quality checks on the retail tables, and queries for diagnosing failures."""

import functools
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.names import tidy_dataset
from tablewarden.functions.outcomes import evaluate_bounds
from tablewarden.functions.rules import Rule
from tablewarden.functions.text import normalize
from tablewarden.model import LOWER_BOUND, TRACEABILITY, UPPER_BOUND
from tablewarden.operators import catalog, checks, cross_table, evidence, loads
from tablewarden.operators.faults import has_any_fault
from tablewarden.operators.relational import explode_records, union_all
from tablewarden.plans.declared import FORWARD, REVERSE
from tablewarden.plans.metrics import with_kind
from tablewarden.plans.scanner import try_rules
from tablewarden.queries.retail import (
    KEYS,
    LINES,
    LOADED_AT,
    OFFERS,
    ORDERS,
    PROJECT,
    REFERENCES,
    RULES,
    TODAY,
    Reference,
    union_with_label,
    line_faults,
    tables,
    warehouse,
)
from tablewarden.session import run_in_parallel

SAMPLES_PER_RULE = 100
TOTAL_TOLERANCE = Decimal("0.01")

# Proposed order line rules that are not yet in any manifest.
DRAFT_RULES = (
    Rule("1", "l_shipdate", '{column} > "L_RECEIPTDATE"'),
    Rule("2", "l_commitdate", '{column} < t."L_SHIPDATE"'),
    Rule("3", "l_linestatus", '{column} <> "F"'),
    Rule("4", "l_comment", """{column} LIKE '%"%"%'"""),
    Rule("5", "l_shipmode", "NOT RLIKE({column}, '[A-Z]+')"),
    Rule("6", "l_shipinstruct", "{column} NOT RLIKE ('[A-Z ]{1,25}')"),
    Rule("7", "l_comment", "NOT REGEXP_LIKE({column}, '([a-z]|[ ;])*')"),
    Rule(
        "8",
        "l_orderkey",
        'NOT EXISTS (SELECT 1 FROM RETAIL.RAW_ORDERS r WHERE r."O_ORDERKEY" = {column})',
    ),
)


def completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every column in the raw tables."""
    inputs = tables(spark, data_dir)
    return union_with_label(
        "table_name", ((name, checks.check_completeness(inputs[name])) for name in KEYS)
    )


def uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure primary key duplication in each raw table."""
    inputs = tables(spark, data_dir)
    results = (
        (name, checks.check_uniqueness(inputs[name], key)) for name, key in KEYS.items()
    )
    return union_with_label("table_name", results)


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned child rows and unreferenced parent rows for each foreign key."""
    inputs = tables(spark, data_dir)

    def check_both_directions(reference: Reference) -> DataFrame:
        child = reference.child_label
        parent = reference.parent_label
        columns = (
            "checked_column",
            "ref_column",
            "direction",
            "checked_rows",
            "invalid_count",
        )
        directions = (
            (child, parent, FORWARD, F.col("child_rows"), F.col("orphans")),
            (parent, child, REVERSE, F.col("parent_rows"), F.col("childless")),
        )
        counts = checks.check_referential_integrity(*reference.ends(inputs))
        return counts.select(
            explode_records(dict(zip(columns, values)) for values in directions)
        )

    results = union_all(map(check_both_directions, REFERENCES))
    return results.withColumn("outcome", evaluate_bounds(F.col("invalid_count")))


def traceability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored traceability testcase's column exists and has a comment."""
    inputs = tables(spark, data_dir)
    testcases = (
        with_kind(inputs["testcases"], inputs["metric_catalog"])
        .filter(
            (F.col("kind") == TRACEABILITY) & F.col("tst_table_cible").contains(".")
        )
        .select(
            "tst_idf",
            tidy_dataset("tst_table_cible").alias("dataset"),
            normalize("tst_champ_cible").alias("check_columns"),
            F.col(LOWER_BOUND).alias("low"),
            F.col(UPPER_BOUND).alias("high"),
        )
        .filter("low IS NOT NULL AND high IS NOT NULL AND check_columns <> ''")
    )
    outcome = evaluate_bounds(F.col("measured_value"), F.col("low"), F.col("high"))
    return checks.check_traceability(testcases, inputs["warehouse_columns"]).select(
        "tst_idf", "matched_rows", "measured_value", outcome.alias("outcome")
    )


def business_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each standard business rule."""
    inputs = tables(spark, data_dir)
    return union_all(
        checks.count_rule_violations(inputs[name], rules)
        for name, rules in RULES.items()
    )


def composite_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each order line's (part, supplier) composite key exists in the offers table."""
    inputs = tables(spark, data_dir)
    foreign_key = ["l_partkey", "l_suppkey"]
    statuses = cross_table.check_composite_integrity(
        inputs[LINES],
        foreign_key,
        inputs[OFFERS],
        KEYS[OFFERS],
        labels=["part", "supplier"],
    )
    return statuses.withColumnRenamed("row_count", "line_count")


def cross_table_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines shipped before the order date and orders whose total doesn't match their lines."""
    inputs = tables(spark, data_dir)
    lines, orders = inputs[LINES], inputs[ORDERS]
    line_total = (
        F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax"))
    )
    results = {
        "ship_before_order": cross_table.count_earlier_than_parent(
            lines.select("l_orderkey", "l_shipdate"),
            orders.select("o_orderkey", "o_orderdate"),
        ),
        "total_mismatch": cross_table.total_mismatch(
            lines.select("l_orderkey", line_total),
            orders.select("o_orderkey", "o_totalprice"),
            TOTAL_TOLERANCE,
        ),
    }
    return union_with_label("rule_id", results.items()).withColumn(
        "outcome", evaluate_bounds(F.col("invalid_count"))
    )


def declared_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for strings that exceed the varchar lengths declared in the retail model."""
    inputs = tables(spark, data_dir)
    model = inputs["declared_tables"].filter(F.col("project_name") == PROJECT)
    return catalog.check_varchar_lengths(model, {name: inputs[name] for name in KEYS})


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys, distinguishing redelivered records from conflicting ones."""
    inputs = tables(spark, data_dir)
    tasks = (
        functools.partial(evidence.duplicate_details, inputs[name], key, LOADED_AT)
        for name, key in KEYS.items()
    )
    return union_with_label("table_name", zip(KEYS, run_in_parallel(spark, *tasks)))


def orphan_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing parent keys that cause integrity failures, and the rows each affects."""
    inputs = tables(spark, data_dir)
    results = (
        (
            reference.child_label,
            evidence.get_orphan_details(*reference.ends(inputs), LOADED_AT),
        )
        for reference in REFERENCES
    )
    return union_with_label("checked_column", results)


def failed_row_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently loaded order lines that violate each rule."""
    lines = tables(spark, data_dir)[LINES]
    return evidence.get_violation_samples(
        lines, RULES[LINES], KEYS[LINES], LOADED_AT, SAMPLES_PER_RULE
    )


def defects_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by defective order lines to show whether a few cause most defects."""
    is_defect = has_any_fault(line_faults(spark))
    ranking = evidence.rank_sources_by_defects(
        tables(spark, data_dir)[LINES], "l_suppkey", is_defect
    )
    return ranking.withColumnRenamed("row_count", "line_count")


def try_draft_rules(
    spark: SparkSession, data_dir: str, drafts: Sequence[Rule] = DRAFT_RULES
) -> DataFrame:
    """Dry-run draft rules with numeric ids on the order lines. Each ERROR's cause is logged."""
    datasets = warehouse(tables(spark, data_dir), PROJECT)
    results = try_rules(spark, datasets, f"{PROJECT}.{LINES}", drafts)
    return results.select(
        F.col("rule_id").cast("int").alias("rule_no"), "invalid_count", "outcome"
    )


def load_volume_check(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report daily volume and freshness per raw table, flagging missed, partial and doubled loads."""
    inputs = tables(spark, data_dir)
    volumes = (
        (name, loads.compute_daily_volumes(inputs[name], LOADED_AT, today))
        for name in KEYS
    )
    return union_with_label("table_name", volumes)
