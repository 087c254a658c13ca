"""Exact and approximate profiling of the retail tables, as a basis for writing checks."""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators import profiling, sketches
from tablewarden.operators.relational import union_all
from tablewarden.queries.retail import (
    CUSTOMERS,
    KEYS,
    LINES,
    LOADED_AT,
    OFFERS,
    ORDERS,
    REFERENCES,
    REFERRING_COLUMNS,
    RULES,
    union_with_label,
    tables,
)

POSSIBLE_KEY_COLUMNS = (
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_linenumber",
    "l_extendedprice",
    "l_shipdate",
)
CODED_COLUMNS = ("l_returnflag", "l_linestatus", "l_shipinstruct", "l_shipmode")
AMOUNT_COLUMNS = {
    CUSTOMERS: ["c_acctbal"],
    ORDERS: ["o_totalprice"],
    LINES: ["l_quantity", "l_extendedprice"],
    OFFERS: ["ps_availqty", "ps_supplycost"],
}
PERCENTILES = (1, 25, 50, 75, 99)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min, max and mode for every data column in the raw tables."""
    inputs = tables(spark, data_dir)
    return profiling.profile_tables(
        {name: inputs[name].drop(LOADED_AT) for name in KEYS}
    )


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keys: order line columns and column pairs that are at least 98% unique."""
    return profiling.find_key_candidates(
        tables(spark, data_dir)[LINES], POSSIBLE_KEY_COLUMNS, 0.98
    )


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate foreign keys with at least 90% of their values in another table's key column."""
    inputs = tables(spark, data_dir)
    source_tables = {name: inputs[name] for name in (*KEYS, "nation", "region")}
    key_columns = {
        name: table.select(
            [column for column in table.columns if column.endswith("key")]
        )
        for name, table in source_tables.items()
    }
    return profiling.find_reference_candidates(key_columns, 0.9)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in the categorical order line columns."""
    return profiling.compute_monthly_drift(
        tables(spark, data_dir)[LINES], CODED_COLUMNS, LOADED_AT
    )


def approx_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts to estimated distinct keys, monthly and overall, to spot duplicate loads."""
    inputs = tables(spark, data_dir)
    results = (
        (name, sketches.estimate_distinct_keys_by_month(inputs[name], key, LOADED_AT))
        for name, key in KEYS.items()
    )
    return union_with_label("table_name", results)


def approx_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys between raw tables using Bloom filters.

    May miss a few orphans, but never reports a valid value.
    """
    inputs = tables(spark, data_dir)
    results = (
        (
            reference.child_label,
            sketches.find_orphans_with_bloom_filter(*reference.ends(inputs)),
        )
        for reference in REFERENCES
        if reference.parent in KEYS
    )
    return union_with_label("checked_column", results)


def sampled_rule_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rule violation rates from a 10% random sample of the order lines."""
    return sketches.estimate_violation_rates(
        tables(spark, data_dir)[LINES], RULES[LINES], 0.1
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the amount and quantity columns, as a guide for range rules."""
    inputs = tables(spark, data_dir)
    return union_all(
        sketches.estimate_quantiles(inputs[name], columns, PERCENTILES)
        for name, columns in AMOUNT_COLUMNS.items()
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of a column, which suggests placeholder records."""
    inputs = tables(spark, data_dir)
    return union_all(
        sketches.find_heavy_hitters(inputs[name], column, 0.01)
        for name, columns in REFERRING_COLUMNS.items()
        for column in columns
    )
