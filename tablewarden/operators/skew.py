"""Skew-aware joins that keep partitions balanced when one key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablewarden.functions.text import quoted
from tablewarden.session import BROADCAST_BYTES, HOT_KEY_ROWS, get_tuning_setting
from tablewarden.sources.scratch import materialize_measured
from tablewarden.sources.sizes import input_bytes, is_small

# Any key ranked below this limit accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 200

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches hot keys, or None if there are none.

    Sampling is sufficient because the predicate only affects partitioning, never results.
    """
    if is_small(df):
        return None
    hot_key_threshold = get_tuning_setting(df.sparkSession, HOT_KEY_ROWS)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    key_hash = _digest(df, keys)
    hot_keys = (
        df.select(key_hash.alias("digest"))
        .sample(fraction, seed=0)
        .groupBy("digest")
        .count()
        .filter(F.col("count") >= hot_key_threshold * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.digest for row in hot_keys]) if hot_keys else None


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    The lookup is materialized and measured first. A small lookup is broadcast to avoid shuffling
    `df`. Otherwise hot keys are salted, and only their lookup rows are replicated. If `df` comes
    from small tables, a plain join is used instead. `how` must be inner, left, left_semi or
    left_anti.
    """
    spark = df.sparkSession
    keys = list(keys)
    if is_small(df):
        return df.join(lookup_df, keys, how)
    lookup_df, lookup_bytes = _materialize_with_size(lookup_df)
    broadcast_threshold = get_tuning_setting(spark, BROADCAST_BYTES)
    if lookup_bytes <= broadcast_threshold:
        return df.join(F.broadcast(lookup_df), keys, how)
    # If each lookup partition fits within the threshold, use a shuffle hash join to avoid a sort.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    strategy = (
        "shuffle_hash"
        if lookup_bytes <= broadcast_threshold * num_partitions
        else "merge"
    )
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return df.join(lookup_df.hint(strategy), keys, how)
    # Salting by input partition also spreads exact duplicates and is stable across task retries.
    salted_df = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_partitions).otherwise(0)
    )
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
    replicated_df = lookup_df.withColumn("_salt", F.explode(salt_values))
    return salted_df.join(replicated_df.hint(strategy), [*keys, "_salt"], how).drop(
        "_salt"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose keys appear in `keys_df`, without shuffling `df`.

    Use this to reduce a large table before a shuffle. Filtering is skipped when it isn't worthwhile:
    if `keys_df` has a larger input than `df`, or its key hashes exceed the broadcast threshold.
    """
    if is_small(df) or input_bytes(keys_df) > input_bytes(df):
        return df
    key_hash = _digest(df, keys)
    hashes_df, size_bytes = _materialize_with_size(
        keys_df.select(key_hash.alias("_digest")).distinct()
    )
    if size_bytes > get_tuning_setting(df.sparkSession, BROADCAST_BYTES):
        return df
    return df.join(F.broadcast(hashes_df), key_hash == F.col("_digest"), "left_semi")


def _digest(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys, cast to their types in `df` so hashes also match for tables with wider types."""
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its estimated broadcast size in bytes."""
    df, metrics = materialize_measured(df, size=F.sum(_estimate_row_bytes(df.schema)))
    return df, metrics["size"] or 0


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of one row in a hash table."""
    row_bytes = F.lit(16 + 8 * len(schema)).cast("bigint")
    for field in schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            string_value = F.col(quoted(field.name)).cast("string")
            row_bytes += F.coalesce(F.octet_length(string_value), F.lit(0))
    return row_bytes
