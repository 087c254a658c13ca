"""Exact table profiling: column statistics, candidate keys, foreign key candidates and drift."""

import itertools
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.outcomes import safe_divide
from tablewarden.functions.text import quoted
from tablewarden.functions.times import truncate_to_month
from tablewarden.operators.checks import is_complete, total
from tablewarden.operators.relational import explode_records, union_all
from tablewarden.sources.scratch import materialize

_MASK_BITS = 63


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the counts, min, max and mode of every column, with values cast to strings.

    Columns of the same type are unpivoted and counted by value together. Each column is read once
    and keeps its native sort order, with one large shuffle per type instead of one per column.
    """
    fields = [(name, field) for name, df in tables.items() for field in df.schema]
    records_by_type = defaultdict(lambda: defaultdict(list))
    for index, (name, field) in enumerate(fields):
        records_by_type[field.dataType][name].append(
            {"slot": index, "value": F.col(quoted(field.name))}
        )

    def compute_stats(records_by_table: Mapping[str, list]) -> DataFrame:
        values_df = union_all(
            tables[name].select(explode_records(records))
            for name, records in records_by_table.items()
        )
        most_frequent = F.min(F.struct(-F.col("count"), "value"))["value"]
        return (
            values_df.filter(F.col("value").isNotNull())
            .groupBy("slot", "value")
            .count()
            .groupBy("slot")
            .agg(
                F.sum("count").alias("value_count"),
                F.count("*").alias("distinct_count"),
                F.min("value").cast("string").alias("min_value"),
                F.max("value").cast("string").alias("max_value"),
                most_frequent.cast("string").alias("top_value"),
                F.max("count").alias("top_count"),
            )
        )

    # One row per column with non-null values; the left join below adds the remaining columns.
    stats_df = union_all(map(compute_stats, records_by_type.values()))
    column_names = explode_records(
        {"slot": index, "table_name": name, "column_name": field.name}
        for index, (name, field) in enumerate(fields)
    )
    return (
        stats_df.sparkSession.range(0, 1, 1, 1)
        .select(column_names)
        .join(F.broadcast(stats_df), "slot", "left")
        .drop("slot")
        .fillna(0, ["value_count", "distinct_count", "top_count"])
    )


def find_key_candidates(
    df: DataFrame, columns: Sequence[str], min_ratio: float
) -> DataFrame:
    """Measure the uniqueness of each column and column pair, and flag minimal candidate keys.

    Each combination is aggregated in a separate plan branch that reads only its columns. Branches
    run in parallel, with much smaller hash tables than a single combined aggregation would need.
    """

    def measure_uniqueness(key: Sequence[str]) -> DataFrame:
        grouped = df.filter(is_complete(key)).groupBy(*map(quoted, key))
        return grouped.agg(F.count("*").alias("_rows")).agg(
            F.lit(list(key)).alias("key"),
            total("_rows").alias("complete_rows"),
            F.count("*").alias("distinct_keys"),
            safe_divide(F.count("*"), F.sum("_rows")).alias("unique_ratio"),
        )

    keys = [*itertools.combinations(columns, 1), *itertools.combinations(columns, 2)]
    is_single_column = F.size("key") == 1
    is_nearly_unique = F.coalesce(F.col("unique_ratio") >= min_ratio, F.lit(False))
    # This unpartitioned window has only one row per column combination, regardless of table size.
    single_column_keys = F.collect_list(
        F.when(is_nearly_unique & is_single_column, F.get("key", 0))
    ).over(Window.partitionBy())
    is_minimal = is_single_column | ~F.arrays_overlap("key", single_column_keys)
    return union_all(map(measure_uniqueness, keys)).select(
        F.array_join("key", ",").alias("key_columns"),
        "complete_rows",
        "distinct_keys",
        "unique_ratio",
        (is_nearly_unique & is_minimal).alias("is_candidate"),
    )


def find_reference_candidates(
    tables: Mapping[str, DataFrame], min_containment: float
) -> DataFrame:
    """Find foreign key candidates by the containment of distinct integer values across tables.

    One shuffle builds a bitmask of the columns that contain each value. Values with the same
    bitmask are counted together, so column pairs are generated per bitmask rather than per value.
    """
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    mask_cols = [f"mask_{word}" for word in range(-(-len(columns) // _MASK_BITS))]
    records_by_table = defaultdict(list)
    members = []
    for index, (name, column) in enumerate(columns):
        mask_col, bit = mask_cols[index // _MASK_BITS], F.lit(
            1 << index % _MASK_BITS
        ).cast("bigint")
        zero_masks = dict.fromkeys(mask_cols, F.lit(0).cast("bigint"))
        value = F.col(quoted(column)).try_cast("bigint")
        records_by_table[name].append({"value": value, **zero_masks, mask_col: bit})
        member = F.struct(
            F.lit(name).alias("table"), F.lit(f"{name}.{column}").alias("column")
        )
        members.append(F.when(F.col(mask_col).bitwiseAND(bit) != 0, member))
    overlaps_df = (
        union_all(
            tables[name].select(explode_records(records))
            for name, records in records_by_table.items()
        )
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(*(F.bit_or(mask_col).alias(mask_col) for mask_col in mask_cols))
        .groupBy(*mask_cols)
        .count()
        .withColumn("members", F.array_compact(F.array(*members)))
        .withColumn("child", F.explode("members"))
        .withColumn("parent", F.explode("members"))
        .groupBy("child", "parent")
        .agg(F.sum("count").alias("shared_values"))
    )
    # A column's largest overlap is with itself, which equals its distinct count.
    distinct_counts = {
        f"{side}_values": F.max("shared_values").over(Window.partitionBy(side))
        for side in ("child", "parent")
    }
    containment = safe_divide(F.col("shared_values"), F.col("child_values"))
    return (
        overlaps_df.withColumns(distinct_counts)
        .filter(F.col("child.table") != F.col("parent.table"))
        .select(
            F.col("child.column").alias("child_column"),
            F.col("parent.column").alias("parent_column"),
            *distinct_counts,
            "shared_values",
            containment.alias("containment"),
            (containment >= min_containment).alias("is_candidate"),
        )
    )


def compute_monthly_drift(
    df: DataFrame, columns: Sequence[str], load_time_col: str
) -> DataFrame:
    """Compute the month-over-month total variation distance of each column's value distribution."""
    month = truncate_to_month(load_time_col).alias("month")
    values = explode_records(
        {"column_name": name, "value": F.col(quoted(name)).cast("string")}
        for name in columns
    )

    def align_with_previous_month(counts_df: DataFrame, *keys: str) -> DataFrame:
        current_and_previous = explode_records(
            [
                {"load_month": F.col("month"), "now": F.col("count"), "before": 0},
                {
                    "load_month": F.add_months("month", 1),
                    "now": 0,
                    "before": F.col("count"),
                },
            ]
        )
        return (
            counts_df.select(*keys, current_and_previous)
            .groupBy(*keys, "load_month")
            .agg(total("now").alias("now"), total("before").alias("before"))
        )

    unpivoted_df = df.select(month, values)
    counts_df = materialize(
        unpivoted_df.groupBy("month", "column_name", "value").count()
    )
    # One row per column and month, regardless of table size.
    monthly_totals_df = (
        align_with_previous_month(counts_df, "column_name")
        .filter((F.col("now") > 0) & (F.col("before") > 0))
        .toDF("column_name", "load_month", "rows_now", "rows_before")
    )
    share_delta = F.col("now") / F.col("rows_now") - F.col("before") / F.col(
        "rows_before"
    )
    return (
        align_with_previous_month(counts_df, "column_name", "value")
        .join(F.broadcast(monthly_totals_df), ["column_name", "load_month"])
        .groupBy("column_name", "load_month")
        .agg(
            (F.sum(F.abs(share_delta)) / 2).alias("distance"),
            F.count_if(F.col("before") == 0).alias("new_values"),
            F.count_if(F.col("now") == 0).alias("lost_values"),
        )
    )
