"""Edge-case handling and DataFrame transformations shared by all document operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.operators.relational import first_per_key
from tablewarden.operators.skew import join_lookup
from tablewarden.sources.scratch import materialize


def documents(
    docs_df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Deduplicate documents by id, preserving all columns. Every operator starts from this result.

    * Rows with a null id are dropped.
    * Rows that share an id are one document; the row whose text sorts last is kept.
    * Null text is treated as empty, and invalid UTF-8 as the replacement character.
    * Text is never truncated. A task holds a few megabytes of text, or a single document.
    * Other columns don't affect results, regardless of their names and values.
    * Empty input produces an empty result.

    Only ids are shuffled unless there are duplicates.
    """
    docs_df = docs_df.filter(F.col(id_column).isNotNull())
    id_counts_df = docs_df.groupBy(F.col(id_column).alias("key")).count()
    if (id_counts_df.agg(F.max("count")).first()[0] or 0) <= 1:
        return docs_df
    nested_df = docs_df.select(F.struct("*").alias("row"))
    order_by = [F.desc(f"row.{content_column}"), F.col("row").cast("string")]
    return first_per_key(nested_df, [f"row.{id_column}"], order_by).select("row.*")


def select_texts(docs_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select a bigint `doc_id`, a non-null `text` and any extra columns from `documents`."""
    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    return documents(docs_df).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text.alias("text"),
        *extra_columns,
    )


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the `documents` whose id is not in `rejected_df`, preserving all columns."""
    nested_df = documents(docs_df).select("doc_id", F.struct("*").alias("row"))
    return join_lookup(
        nested_df, rejected_df.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")


def sample(docs_df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic uniform sample: the `size` documents with the lowest id hashes."""
    id_hash = F.xxhash64("doc_id")
    lowest_hashes_df = docs_df.select(id_hash.alias("draw")).orderBy("draw").limit(size)
    return docs_df.filter(
        id_hash <= F.lit(lowest_hashes_df.agg(F.max("draw")).first()[0])
    )


def add_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_column: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of `value`, ordered by `order_by` within each `per` group.

    Rows are range-partitioned evenly, so only per-partition subtotals are combined in one task.
    """
    sorted_df = materialize(
        df.orderBy(*per, *order_by).withColumn("_range", F.spark_partition_id())
    )
    keys = [*per, "_range"]
    subtotals_df = sorted_df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    partition_offset = F.sum("_sum").over(
        Window.partitionBy(*per).orderBy("_range")
    ) - F.col("_sum")
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_lookup(
        sorted_df, subtotals_df.select(*keys, partition_offset.alias("_shift")), keys
    ).select(
        *df.columns,
        (F.col("_shift") + F.sum(value).over(cumulative_window) - value).alias(
            output_column
        ),
    )
