"""Approximate checks for very large tables, using fixed-size sketches to avoid shuffling keys."""

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.outcomes import safe_divide
from tablewarden.functions.rules import Rule
from tablewarden.functions.text import quoted
from tablewarden.functions.times import truncate_to_month
from tablewarden.operators.checks import union_reference_values, is_complete
from tablewarden.operators.relational import explode_records

# 2**17 registers give a standard error of 0.3% at 64 KiB per sketch.
_HLL_LOG_REGISTERS = 17

# Limits the rank error to 0.02%.
_QUANTILE_ACCURACY = 5000

# Each key sets 7 bits in one 64-bit word; at 2.5 keys per word the false positive rate is 0.1%.
_BLOOM_BITS_PER_KEY = 7
_BLOOM_KEYS_PER_WORD = 2.5
_BLOOM_MIN_WORDS = 512


def estimate_distinct_keys_by_month(
    df: DataFrame, keys: Sequence[str], load_time_col: str
) -> DataFrame:
    """Count rows and estimate distinct keys per month, merging the HLL sketches for an "all" row."""
    sketch = F.hll_sketch_agg(F.xxhash64(*map(quoted, keys)), _HLL_LOG_REGISTERS)
    periods = F.array(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        df.filter(is_complete(keys))
        .groupBy(truncate_to_month(load_time_col).alias("month"))
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("rows").alias("keyed_rows"),
            F.least(estimate, F.sum("rows")).alias("distinct_estimate"),
        )
    )


def find_orphans_with_bloom_filter(
    child_df: DataFrame, child_column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return child values missing from a Bloom filter of parent keys, with exact row counts.

    Every reported value is a true orphan, but false positives hide about 0.1% of orphans. The filter
    is a table of 64-bit words, using 16 bytes per two or three parents regardless of key width, and
    is joined to the child's per-value counts.
    """
    values_df = union_reference_values(child_df, child_column, parent_df, parent_column)
    num_words = max(
        _BLOOM_MIN_WORDS, math.ceil(parent_df.count() / _BLOOM_KEYS_PER_WORD)
    )
    word_index = F.pmod(F.xxhash64("value"), F.lit(num_words)).alias("word")
    bitmask = _bloom_bits(F.col("value"))
    bloom_df = (
        values_df.filter(~F.col("is_child"))
        .groupBy(word_index)
        .agg(F.bit_or(bitmask).alias("set_bits"))
    )
    child_counts_df = (
        values_df.filter("is_child")
        .groupBy("value")
        .agg(F.count("*").alias("row_count"))
    )
    return (
        child_counts_df.select("*", word_index)
        .join(bloom_df, "word", "left")
        .filter(F.zeroifnull("set_bits").bitwiseAND(bitmask) != bitmask)
        .select(F.col("value").alias("orphan_value"), "row_count")
    )


def estimate_violation_rates(
    df: DataFrame, rules: Sequence[Rule], fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate rule violation rates from a random sample of a file-based table.

    Sampling hashes each row's file and row index. Duplicate rows are therefore sampled
    independently, and the sample is deterministic across file splits and task retries.
    """
    metadata = df.metadataColumn("_metadata")
    row_location = (metadata.file_name, metadata.file_size, metadata.row_index)
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *row_location), 11
    ) / float(2**53)
    sample_rows = F.count("*")
    violation_counts = {
        rule.rule_id: F.count_if(rule.violation(df.sparkSession)) for rule in rules
    }
    rates_df = df.filter(uniform_hash < fraction).agg(
        explode_records(
            {
                "rule_id": rule_id,
                "sample_rows": sample_rows,
                "sample_invalid": violation_count,
                "estimated_rate": safe_divide(violation_count, sample_rows),
            }
            for rule_id, violation_count in violation_counts.items()
        )
    )
    row_count = df.agg(F.count("*")).scalar().alias("row_count")
    return rates_df.select("rule_id", row_count, *rates_df.columns[1:])


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of numeric columns in one pass. Each estimate is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries_df = df.agg(
        explode_records(
            {
                "column_name": name,
                "value_count": F.count(quoted(name)),
                "estimates": F.percentile_approx(
                    F.col(quoted(name)).cast("double"),
                    probabilities,
                    _QUANTILE_ACCURACY,
                ),
            }
            for name in columns
        )
    )
    exploded_percentiles = F.posexplode(F.lit(list(percentiles))).alias(
        "index", "percentile"
    )
    return summaries_df.select("*", exploded_percentiles).select(
        "column_name",
        "percentile",
        "value_count",
        F.get("estimates", "index").alias("estimate"),
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return all values with a frequency of at least `min_share`, and none below half of it.

    The frequent-items sketch is sized to keep its error below a tenth of `min_share`, and the
    cutoff is midway between the two bounds.
    """
    value = F.col(quoted(column))
    top_k = F.call_function(
        "approx_top_k",
        value,
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(30 / min_share)),
    )
    return (
        df.filter(value.isNotNull())
        .agg(F.count("*").alias("value_count"), top_k.alias("top"))
        .select("value_count", F.inline("top").alias("key_value", "estimated_rows"))
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("value_count"))
        .select(
            F.lit(column).alias("column_name"),
            "key_value",
            "value_count",
            "estimated_rows",
        )
    )


def _bloom_bits(value: Column) -> Column:
    value_hash = F.xxhash64(F.lit("bits"), value)
    positions = (
        F.shiftright(value_hash, 6 * i).bitwiseAND(63)
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return functools.reduce(lambda a, b: a.bitwiseOR(b), bits)
