"""Near-duplicate detection with SimHash, comparing 64 fingerprints at a time using bit planes."""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewarden.llm import corpus
from tablewarden.llm.arrays import lengths_to_offsets, concat_ranges, run_boundaries
from tablewarden.llm.execution import (
    Columns,
    map_batches,
    map_groups,
    materialize,
    materialize_with_metrics,
)
from tablewarden.operators import graph
from tablewarden.operators.skew import join_lookup

_SEED = 42
_ALL_LANES = np.uint64(2**64 - 1)

# Small buckets are bundled so that each call compares about this many fingerprints.
_BUNDLE_ROWS = 50_000

# Number of shingles counted, or blocks compared, per chunk.
_CHUNK_SIZE = 2**14


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, tile: int = 8192
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and its group's smallest id as `component_id`.

    Groups are the connected components of fingerprints within Hamming distance `radius`; no such
    pair is missed. Fingerprints are deduplicated before comparison. See `links` for `tile`.

    Null and blank texts have fingerprint zero and are matched like any other. Long texts are not
    truncated. Duplicate ids count once, rows with a null id are dropped, and other columns are
    ignored.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = np.array(
            [fingerprint(text, shingle) for text in texts], np.uint64
        )
        return {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}

    fingerprints_df = materialize(
        map_batches(
            corpus.select_texts(docs),
            compute_fingerprints,
            "doc_id long, fingerprint long",
        )
    )
    nodes_df, metrics = materialize_with_metrics(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        count=F.count("*"),
    )
    components_df = graph.connected_components(
        nodes_df, links(nodes_df, metrics["count"], radius, tile)
    )
    component_ids_df = components_df.select(
        "fingerprint", F.col("component").alias("component_id")
    )
    return join_lookup(fingerprints_df, component_ids_df, ["fingerprint"]).select(
        *fingerprints_df.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the lowest-id document in each `near_duplicates` group, preserving all columns."""
    groups_df = near_duplicates(docs, shingle, radius)
    return corpus.exclude_documents(
        docs, groups_df.filter(F.col("doc_id") != F.col("component_id"))
    )


def fingerprint(text: bytes, shingle: int) -> int:
    """Compute a UTF-8 text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than
    `shingle` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bit_counts += _unpack_bits(hashes[start : start + _CHUNK_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def links(nodes_df: DataFrame, num_nodes: int, radius: int, tile: int) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `radius` bits.

    `nodes_df` has `num_nodes` rows of `node` and `fingerprint`. The bits are split into
    `radius` + 2 bands. Any matching pair agrees on at least two, so only fingerprints that share a
    bucket for some pair of bands are compared. Buckets with more than `tile` rows are split into
    tiles, and each tile pair is compared separately. Tasks return spanning forests, not all pairs.
    """
    if not 0 <= radius <= 62:
        raise ValueError("The radius must lie between 0 and 62 bits")
    blocking_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in _blocking_masks(radius)
    ]
    bucketed_df = nodes_df.withColumn("bucket", F.explode(F.array(*blocking_keys)))
    tile_counts_df = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile).alias("tiles")
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tile_id = F.pmod(F.xxhash64("fingerprint"), num_tiles)
    other_tile_id = F.col("other")
    tile_pair_key = F.xxhash64(
        "bucket", F.least(tile_id, other_tile_id), F.greatest(tile_id, other_tile_id)
    )
    num_bundles = max(1, math.ceil(num_nodes * len(blocking_keys) / _BUNDLE_ROWS))
    bundled_df = (
        join_lookup(bucketed_df, tile_counts_df.filter("tiles > 1"), ["bucket"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            F.when(num_tiles > 1, tile_pair_key)
            .otherwise(F.pmod(tile_pair_key, F.lit(num_bundles)))
            .alias("bundle"),
            tile_pair_key.alias("meeting"),
            *nodes_df.columns,
        )
    )
    build_forest = functools.partial(_spanning_forest, radius)
    return materialize(
        map_groups(bundled_df, "bundle", build_forest, "child long, parent long")
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs i < j < ends[i] within Hamming distance `radius`, in bounded chunks."""
    planes = _bit_planes(fingerprints)
    query_indices = np.flatnonzero(ends > np.arange(len(fingerprints)) + 1)
    first_blocks = (query_indices + 1) // 64
    block_counts = (ends[query_indices] - 1) // 64 - first_blocks + 1
    for lo, hi in itertools.pairwise(
        run_boundaries(lengths_to_offsets(block_counts)[:-1] // _CHUNK_SIZE)
    ):
        query_idx = np.repeat(query_indices[lo:hi], block_counts[lo:hi])
        block_idx = concat_ranges(first_blocks[lo:hi], block_counts[lo:hi])
        candidate_masks = _lane_mask_from(
            query_idx + 1 - 64 * block_idx
        ) & ~_lane_mask_from(ends[query_idx] - 64 * block_idx)
        match_indices, match_masks = _within(
            planes, fingerprints[query_idx], block_idx, candidate_masks, radius
        )
        row, lane = np.nonzero(_unpack_bits(match_masks))
        yield query_idx[match_indices[row]], 64 * block_idx[match_indices[row]] + lane


def _within(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's selected lanes; return matching indices and lane masks.

    A block's 64 Hamming distances are accumulated in vertical counters, one word per binary digit.
    A carry-save adder consumes two bit planes at a time. Counters are initialised to overflow as
    soon as the distance exceeds `radius`, and a block is pruned once all its lanes have overflowed.
    """
    num_digits = max(1, radius.bit_length())
    initial_count = 2**num_digits - 1 - radius
    counters = np.zeros((num_digits, len(queries)), np.uint64)
    counters[[digit for digit in range(num_digits) if initial_count >> digit & 1]] = (
        _ALL_LANES
    )
    active_indices = np.arange(len(queries))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane_idx].take(blocks) ^ (queries >> plane_idx & 1) * _ALL_LANES
            for plane_idx in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            counter[:], carry = counter ^ carry, counter & carry
        lane_masks = lane_masks & ~carry
        if bit % 8 == 6:
            keep_idx = np.flatnonzero(lane_masks)
            active_indices, queries, blocks, lane_masks = (
                active_indices[keep_idx],
                queries[keep_idx],
                blocks[keep_idx],
                lane_masks[keep_idx],
            )
            counters = counters.take(keep_idx, axis=1)
    return active_indices, lane_masks


def _spanning_forest(radius: int, bundle: pa.Table) -> Columns:
    bundle = bundle.sort_by([("meeting", "ascending"), ("node", "ascending")])
    boundaries = run_boundaries(np.asarray(bundle["meeting"]))
    fingerprints = np.asarray(bundle["fingerprint"]).view(np.uint64)
    roots = np.arange(len(bundle))
    for left, right in find_close_pairs(
        fingerprints, np.repeat(boundaries[1:], np.diff(boundaries)), radius
    ):
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    nodes = np.asarray(bundle["node"])
    has_parent = nodes != nodes[roots]
    return {"child": nodes[has_parent], "parent": nodes[roots[has_parent]]}


def _blocking_masks(radius: int) -> list[int]:
    """Return a signed 64-bit mask for each pair of the `radius` + 2 interleaved bands."""
    band_masks = [
        sum(1 << bit for bit in range(band, 64, radius + 2))
        for band in range(radius + 2)
    ]
    pair_masks = [a | b for a, b in itertools.combinations(band_masks, 2)]
    return np.array(pair_masks, np.uint64).view(np.int64).tolist()


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: row b holds bit b of each, packed 64 per word."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < 64,
        _ALL_LANES << first_lane.clip(0, 63).astype(np.uint64),
        np.uint64(0),
    )
