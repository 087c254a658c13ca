"""Size-balanced sharding of indivisible document groups using Karmarkar-Karp differencing."""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm import corpus
from tablewarden.llm.execution import Columns, map_groups, materialize
from tablewarden.operators.skew import join_lookup

# A group counts as light if this many groups of its size fit into one shard's share of a batch.
_LIGHT_GROUPS_PER_SHARD = 64


def assign_shards(
    docs: DataFrame,
    shards: int,
    group_key: Column | None = None,
    batch_groups: int = 50_000,
) -> DataFrame:
    """Return each `doc_id` with its `size`, `text_crc32`, `shard` and `slot`.

    `slot` is the position within the shard in id order, and `size` is the text's UTF-8 byte length
    plus one. Documents with the same `group_key` (the text by default) share a shard, as do all
    those with a null key. A group larger than the average shard gets a dedicated shard, and the
    rest are balanced. Texts are never shuffled.

    Null texts are treated as empty, with size 1. Ties are broken by group hash, so the assignment
    is deterministic. Duplicate ids count once, rows with a null id are dropped, and other columns
    are ignored. With fewer groups than shards, some shards stay empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    texts_df = corpus.select_texts(
        docs, *([] if group_key is None else [group_key.cast("string").alias("group")])
    )
    group_hash = F.unhex(F.sha2("text" if group_key is None else "group", 256))
    metadata_df = materialize(
        texts_df.select(
            "doc_id",
            (F.octet_length("text").cast("bigint") + 1).alias("size"),
            F.crc32("text").alias("text_crc32"),
            F.coalesce(group_hash, F.lit(b"")).alias("group"),
        )
    )
    groups_df = materialize(
        metadata_df.groupBy("group").agg(F.sum("size").alias("size"))
    )
    group_shards_df = balance_shards(groups_df, shards, batch_groups).drop("size")
    assignments_df = join_lookup(metadata_df, group_shards_df, ["group"]).drop("group")
    return corpus.add_prefix_sum(
        assignments_df, ["doc_id"], F.lit(1), "slot", per=["shard"]
    )


def write_shards(docs: DataFrame, assignments_df: DataFrame, path: str) -> None:
    """Write `doc_id`, `text` and `slot` as Parquet, partitioned by shard and sorted by slot."""
    slots_df = assignments_df.select("doc_id", "shard", "slot")
    sharded_df = join_lookup(corpus.select_texts(docs), slots_df, ["doc_id"])
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def balance_shards(groups_df: DataFrame, shards: int, batch_groups: int) -> DataFrame:
    """Assign a `shard` to each (`group`, `size`) row, with about `batch_groups` groups per task.

    Heavy groups, which are too large to balance within one batch, are assigned first, recursively.
    Each batch of light groups then starts from a proportional share of the existing shard loads, so
    it corrects its share of the imbalance.
    """
    num_groups, total_size = groups_df.agg(F.count("*"), F.sum("size")).first()
    loads, heavy_df = np.zeros(shards), None
    if num_groups > batch_groups:
        size_threshold = (
            total_size
            / num_groups
            * max(2, batch_groups / shards / _LIGHT_GROUPS_PER_SHARD)
        )
        heavy_df = balance_shards(
            groups_df.filter(F.col("size") > size_threshold), shards, batch_groups
        )
        groups_df = groups_df.filter(F.col("size") <= size_threshold)
        for shard, load in heavy_df.groupBy("shard").sum("size").collect():
            loads[shard] = load

    def assign_batch(batch: pa.Table) -> Columns:
        batch = batch.sort_by("group")
        sizes = np.asarray(batch["size"])
        initial_loads = loads * (sizes.sum() / (total_size - loads.sum()))
        # Rotate the shards per batch so that small surpluses don't accumulate in the first shard.
        rotation = batch["batch"][0].as_py()
        shard_ids = (
            karmarkar_karp_partition(
                sizes.tolist(), np.roll(initial_loads, -rotation).tolist()
            )
            + rotation
        ) % shards
        return {"group": batch["group"], "size": sizes, "shard": shard_ids}

    num_batches = max(1, math.ceil(num_groups / batch_groups))
    batched_df = groups_df.withColumn(
        "batch", F.pmod(F.xxhash64("group"), F.lit(num_batches))
    )
    light_df = materialize(
        map_groups(
            batched_df, "batch", assign_batch, "group binary, size long, shard int"
        )
    )
    return light_df if heavy_df is None else light_df.union(heavy_df)


def karmarkar_karp_partition(
    sizes: Sequence[int], initial_loads: Sequence[float]
) -> np.ndarray:
    """Assign each size to a bin so that the bin totals, including `initial_loads`, are balanced.

    Uses the largest differencing method (Karmarkar and Karp, 1982). Each size starts as its own
    partial partition. The two with the largest spread are merged, pairing the fullest bin of one
    with the emptiest of the other, until one remains. A partial partition lists its used bins as
    (load, root) in descending load order; each item points to the root of the bin it merged into.
    """
    num_bins = len(initial_loads)
    parents = list(range(num_bins + len(sizes)))

    def make_heap_entry(partition: list[tuple]) -> tuple:
        partition.sort(reverse=True)
        min_load = partition[-1][0] if len(partition) == num_bins else 0
        return min_load - partition[0][0], partition[0][1], partition

    heap = [
        make_heap_entry([(size, num_bins + item_idx)])
        for item_idx, size in enumerate(sizes)
    ]
    heap.append(
        make_heap_entry([(load, bin_idx) for bin_idx, load in enumerate(initial_loads)])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        first = heapq.heappop(heap)[2]
        second = heapq.heappop(heap)[2]
        first_unpaired = num_bins - len(second)
        second_unpaired = num_bins - len(first)
        merged = first[:first_unpaired] + second[:second_unpaired]
        for (load_a, root_a), (load_b, root_b) in zip(
            first[first_unpaired:], reversed(second[second_unpaired:])
        ):
            parents[max(root_a, root_b)] = min(root_a, root_b)
            merged.append((load_a + load_b, min(root_a, root_b)))
        heapq.heappush(heap, make_heap_entry(merged))
    for node in range(num_bins, len(parents)):
        parents[node] = parents[parents[node]]
    return np.array(parents[num_bins:], np.int64)
