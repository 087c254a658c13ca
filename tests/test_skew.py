"""Check that skew handling spreads hot keys across tasks and matches plain joins and windows."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.times import timestamp_literal
from tablewarden.operators.relational import number_rows
from tablewarden.operators.skew import (
    build_hot_key_predicate,
    join_lookup,
    prefilter_by_keys,
)
from tablewarden.operators.timeline import (
    max_before,
    min_after,
    next_row,
    previous_row,
    sum_before,
    with_running_aggregates,
)
from tablewarden.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.support import normalize_rows

NUM_ROWS = 24_000


@pytest.fixture(autouse=True)
def fixed_partitions(settings):
    settings(
        {
            HOT_KEY_ROWS: 1000,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    return max(sizes.field("counts").to_pylist()) / NUM_ROWS


@pytest.fixture
def copies(spark):
    """Return skewed data: a third of the rows share one key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, NUM_ROWS, 1, 16).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return (
        spark.range(NUM_ROWS // 2)
        .select(F.col("id").cast("int"), F.hex("id"))
        .toDF("key", "name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "SortMergeJoin"), (50_000, "ShuffledHashJoin")]
)
def test_large_lookup_uses_salted_join(
    settings, copies, lookup, capsys, how, limit, join
):
    settings({BROADCAST_BYTES: limit})
    joined_df = join_lookup(copies, lookup, ["key"], how)
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert normalize_rows(joined_df) == normalize_rows(copies.join(lookup, "key", how))
    assert (
        get_max_partition_fraction(joined_df)
        < 0.2
        < get_max_partition_fraction(copies.join(lookup, "key", how))
    )


def test_small_lookup_is_broadcast_without_shuffle(copies, lookup, capsys):
    join_lookup(copies, lookup, ["key"], "left").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_above_byte_limit_is_not_broadcast(settings, copies, spark, capsys):
    settings({BROADCAST_BYTES: 10_000})
    wide_row_df = spark.range(1).select("id", F.lit("x" * 20_000)).toDF("key", "text")
    join_lookup(copies, wide_row_df, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_skew_handling_is_skipped_only_for_small_inputs(settings, copies, lookup):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    assert build_hot_key_predicate(copies, ["key"]) is None
    assert join_lookup(copies, lookup, ["key"]).inputFiles() == []
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    assert build_hot_key_predicate(copies, ["key"]) is not None


def test_small_key_set_prefilters_large_table(settings, spark):
    df = spark.range(NUM_ROWS)
    keys_df = spark.range(-2, 2).select(F.col("id").cast("int"))
    assert normalize_rows(prefilter_by_keys(df, keys_df, ["id"])) == [(0,), (1,)]
    assert (
        prefilter_by_keys(df, spark.range(NUM_ROWS // 2), ["id"]).count()
        == NUM_ROWS // 2
    )
    assert prefilter_by_keys(df, spark.range(NUM_ROWS * 2), ["id"]) is df
    settings({BROADCAST_BYTES: 1000})
    assert prefilter_by_keys(df, spark.range(NUM_ROWS // 2), ["id"]) is df


def test_uniform_distribution_has_no_hot_keys(spark):
    assert build_hot_key_predicate(spark.range(NUM_ROWS), ["id"]) is None


def test_running_aggregates_split_hot_key_across_partitions(spark):
    df = spark.range(NUM_ROWS).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key"),
        F.timestamp_add(
            "SECOND", F.col("id"), timestamp_literal(datetime(2025, 3, 9))
        ).alias("time"),
        F.when(F.col("id") % 101 == 0, F.hash("id") % 50).alias("value"),
    )
    value = F.col("value")
    actual_df = with_running_aggregates(
        df,
        ["key"],
        ["time"],
        highest=max_before(value),
        total=sum_before(value),
        lowest=min_after(value),
        previous=previous_row("time", "value"),
        following=next_row("time", "value"),
    )
    preceding_window, following_window = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("time"), F.desc("time"))
    )
    row = F.struct("time", "value")
    key_window = Window.partitionBy("key").orderBy("time")
    expected_df = df.select(
        "*",
        F.max(value).over(preceding_window),
        F.sum(value).over(preceding_window),
        F.min(value).over(following_window),
        F.lag(row).over(key_window),
        F.lead(row).over(key_window),
    )
    assert normalize_rows(actual_df) == normalize_rows(expected_df)
    assert (
        get_max_partition_fraction(actual_df)
        < 0.2
        < get_max_partition_fraction(expected_df)
    )


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(NUM_ROWS).select(F.md5(F.col("id").cast("string")).alias("name"))
    numbered_rows = normalize_rows(number_rows(df, ["name"], "serial"))
    assert [row_number for _, row_number in numbered_rows] == list(
        range(1, NUM_ROWS + 1)
    )
