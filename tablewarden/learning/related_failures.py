"""Cluster checks that fail and recover on the same days, which suggests a common root cause."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.names import extract_schema_name
from tablewarden.functions.text import normalize_text
from tablewarden.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    parent_indices,
    run_boundaries,
)
from tablewarden.llm.execution import Columns, map_groups
from tablewarden.operators import graph
from tablewarden.operators.history import TESTCASE, TIME, with_flips
from tablewarden.operators.relational import explode_records
from tablewarden.operators.skew import join_lookup
from tablewarden.sources.scratch import materialize, materialize_measured

# Minimum Jaccard similarity between the state changes of two related checks.
MIN_SIMILARITY = 0.4

# Related checks must also share this many changes. A single shared outage is significant within a
# table, but may be a coincidence across tables.
MIN_SHARED_IN_TABLE = 2
MIN_SHARED_IN_SCHEMA = 4

# Thresholds are stricter across schemas, where coincidental matches are much more likely.
MIN_SIMILARITY_GLOBAL = 0.8
MIN_SHARED_GLOBAL = 6

# Histories with up to this many changes are blocked on pairs of change codes, which are highly
# selective. Two longer histories would produce too many pairs, so they are blocked on single codes.
_PAIRED_CHANGES = 8


def state_changes(history: DataFrame, testcases: DataFrame) -> DataFrame:
    """Return the encoded `changes` of each testcase whose outcome has ever changed.

    There are at most two change codes per calendar day. Changes are compared instead of failing
    days because any two long-failing checks share most of their failing days, even if unrelated.
    `failing_since` is the start date of an ongoing failure.
    """
    change_code = F.unix_date(F.to_date(TIME)) * 2 + F.col("failed").cast("int")
    last_failure = F.max(F.when(F.col("failed"), F.col(TIME)))
    since = F.when(last_failure == F.max(TIME), F.to_date(last_failure))
    return (
        with_flips(history)
        .filter("flipped")
        .groupBy(F.col(TESTCASE).alias("tst_idf"))
        .agg(
            F.sort_array(F.collect_set(change_code)).alias("changes"),
            since.alias("failing_since"),
        )
        .join(
            testcases.select(
                "tst_idf", normalize_text("tst_table_cible").alias("dataset")
            ),
            "tst_idf",
        )
    )


def failure_groups(
    history: DataFrame, testcases: DataFrame, tile: int = 1024
) -> DataFrame:
    """Assign each check that has changed outcome to a group, identified by its smallest check ID.

    Groups are connected components of related checks, identical to those of an all-pairs
    comparison. Histories are deduplicated first, then compared if they share rare changes. Large
    buckets are split into tiles of about `tile` histories, which does not affect the result.
    """
    checks = materialize(state_changes(history, testcases))
    nodes = checks.select(
        F.col("tst_idf").alias("node"),
        "dataset",
        F.size("changes").alias("change_count"),
    )
    edges = _link_similar_histories(checks, tile).union(_link_common_outages(checks))
    members = graph.connected_components(nodes, edges).withColumnsRenamed(
        {"node": "tst_idf", "component": "group_id"}
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_distinct("dataset").alias("group_datasets"),
    )
    return join_lookup(members, group_stats, ["group_id"]).select(
        "tst_idf", "dataset", "change_count", *group_stats.columns
    )


def _link_common_outages(checks: DataFrame) -> DataFrame:
    """Return edges between checks on the same table that have been failing since the same day."""
    keys = ["dataset", "failing_since"]
    failing = checks.filter(F.col("failing_since").isNotNull())
    parents = failing.groupBy(*keys).agg(F.min("tst_idf").alias("parent"))
    return join_lookup(failing, parents, keys).select(
        F.col("tst_idf").alias("child"), "parent"
    )


def _link_similar_histories(checks: DataFrame, tile: int) -> DataFrame:
    """Return similarity edges at table, schema and global scope. Wider scopes are stricter."""
    scopes = [
        (F.col("dataset"), MIN_SHARED_IN_TABLE, MIN_SIMILARITY),
        (extract_schema_name("dataset"), MIN_SHARED_IN_SCHEMA, MIN_SIMILARITY),
        (F.lit(""), MIN_SHARED_GLOBAL, MIN_SIMILARITY_GLOBAL),
    ]
    fields = ["scope", "least_shared", "least_similarity"]
    scoped = materialize(
        _sort_changes_by_frequency(checks)
        .select(
            "tst_idf",
            "changes",
            explode_records(dict(zip(fields, scope)) for scope in scopes),
        )
        .filter(
            F.col("scope").isNotNull() & (F.size("changes") >= F.col("least_shared"))
        )
    )
    keys = [*fields, "changes"]
    histories = materialize(scoped.groupBy(*keys).agg(F.min("tst_idf").alias("node")))
    exact_edges = (
        join_lookup(scoped, histories, keys)
        .select("tst_idf", "node")
        .toDF(*graph.EDGE_COLUMNS)
    )
    return materialize(exact_edges.union(_build_similarity_edges(histories, tile)))


def _sort_changes_by_frequency(checks: DataFrame) -> DataFrame:
    """Sort each check's `changes` into a consistent order by global frequency, rarest first."""
    codes = checks.select("tst_idf", "dataset", F.explode("changes").alias("change"))
    sorted_changes = F.sort_array(F.collect_set(F.struct("count", "change")))
    return (
        join_lookup(codes, codes.groupBy("change").count(), ["change"])
        .groupBy("tst_idf", "dataset")
        .agg(sorted_changes["change"].alias("changes"))
    )


def _build_similarity_edges(histories: DataFrame, tile: int) -> DataFrame:
    """Return edges that give the same connected components as the full set of related pairs.

    Histories are compared pairwise within each bucket. Buckets larger than `tile` are split into
    tiles, and each tile pair is processed separately; smaller buckets are batched together. Each
    task returns a spanning forest.
    """
    entries = histories.withColumn("bucket", F.explode(_blocking_keys())).drop("scope")
    bucket_sizes, metrics = materialize_measured(
        entries.groupBy("bucket").count().filter(F.col("count") > 1),
        entries=F.sum("count"),
    )
    num_bundles = math.ceil((metrics["entries"] or 1) / tile)
    num_tiles = F.ceil(F.col("count") / tile)
    node_tile = F.pmod(F.xxhash64("node"), num_tiles)
    other_tile = F.col("other")
    pair_id = F.xxhash64(
        "bucket", F.least(node_tile, other_tile), F.greatest(node_tile, other_tile)
    )
    bundle_id = F.when(num_tiles > 1, pair_id).otherwise(
        F.pmod(pair_id, F.lit(num_bundles))
    )
    tiled_entries = (
        join_lookup(entries, bucket_sizes, ["bucket"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns({"bundle": bundle_id, "meeting": pair_id})
        .drop("bucket", "count", "other")
    )
    return map_groups(
        tiled_entries, "bundle", _spanning_forest, "child string, parent string"
    )


def _blocking_keys() -> Column:
    """Return a history's blocking keys. Any two related histories share at least one key.

    Uses prefix filtering: if two histories share n changes, the rarest is followed by n - 1 others
    in both, and the next by n - 2. A history's most frequent changes therefore need no key.
    """
    size = F.size("changes")
    min_similarity = F.col("least_similarity")
    # The epsilon prevents floating-point error from raising the required overlap by one.
    min_overlap = F.greatest("least_shared", F.ceil(size * min_similarity - 1e-9)).cast(
        "int"
    )
    prefix_length = size - min_overlap + 1
    prefix = F.slice("changes", 1, prefix_length)

    def hash_codes(*codes: Column) -> Column:
        return F.xxhash64("scope", "least_shared", *codes)

    def hash_pairs(first: Column, index: Column) -> Column:
        following = F.slice("changes", index + 2, prefix_length - index)
        return F.transform(following, lambda second: hash_codes(first, second))

    pair_keys = F.when(
        min_overlap <= _PAIRED_CHANGES, F.flatten(F.transform(prefix, hash_pairs))
    )
    single_keys = F.when(
        size > _PAIRED_CHANGES, F.transform(prefix, lambda code: hash_codes(code))
    )
    return F.concat(pair_keys.otherwise(F.array()), single_keys.otherwise(F.array()))


def _spanning_forest(bundle: pa.Table) -> Columns:
    bundle = bundle.sort_by([("meeting", "ascending"), ("node", "ascending")])
    min_overlap = np.asarray(bundle["least_shared"])
    min_similarity = np.asarray(bundle["least_similarity"])
    codes, sizes = flatten_lists(bundle["changes"])
    offsets = lengths_to_offsets(sizes)
    roots = np.arange(len(bundle))
    for start, end in itertools.pairwise(run_boundaries(np.asarray(bundle["meeting"]))):
        overlap = _intersection_sizes(
            codes[offsets[start] : offsets[end]], sizes[start:end]
        )
        similarity = overlap / (sizes[start:end, None] + sizes[start:end] - overlap)
        adjacency = (overlap >= min_overlap[start]) & (
            similarity >= min_similarity[start]
        )
        for root, members in _traverse_components(adjacency):
            roots[start + members] = start + root
    children = np.flatnonzero(roots != np.arange(len(bundle)))
    return {
        "child": bundle["node"].take(children),
        "parent": bundle["node"].take(roots[children]),
    }


def _intersection_sizes(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the codes shared by each pair of histories, given their flattened codes and sizes."""
    unique_codes, column_indices = np.unique(codes, return_inverse=True)
    incidence = np.zeros((len(sizes), len(unique_codes)), np.float32)
    incidence[parent_indices(sizes), column_indices] = 1
    return incidence @ incidence.T


def _traverse_components(adjacency: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Traverse each component breadth-first from its first row, yielding (root, frontier) pairs."""
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        frontier = np.array([root] if unvisited[root] else [], int)
        while len(frontier):
            unvisited[frontier] = False
            yield root, frontier
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
