"""Approximate nearest neighbours by Euclidean distance: greedy search on an NN-descent graph.

The index stays partitioned in blocks on the executors and is never collected. Queries are shuffled
to the blocks they need.
"""

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tablewarden.llm import corpus
from tablewarden.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    parent_indices,
    run_boundaries,
)
from tablewarden.llm.execution import (
    Columns,
    map_batches,
    map_cogroups,
    materialize,
    materialize_with_metrics,
)
from tablewarden.llm.neighbour_graph import GraphLayout, run_nn_descent, to_matrix
from tablewarden.operators.relational import top_per_key
from tablewarden.operators.skew import join_lookup

# Blocks are sized so that the vectors they link to total at most this many components.
_BLOCK_COMPONENTS = 2**24

# A block processes about this many queries at a time, even if every query is routed to it.
_QUERIES_PER_BATCH = 50_000

_RESULT_SCHEMA = "query long, distance double, node long"


@dataclass(frozen=True)
class NeighbourIndex:
    rows: DataFrame
    """Each valid `vec_id` with its `vector`."""
    nodes: DataFrame
    """Each distinct `vector` with a sequential `node` id, assigned in random order."""
    graph: DataFrame
    layout: GraphLayout

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        degree: int = 32,
        tolerance: float = 0.15,
        max_rounds: int = 30,
        block_size: int | None = None,
    ) -> "NeighbourIndex":
        """Build an index from (`vec_id`, `embedding`) rows. Identical vectors share one node.

        A row is dropped if its id is null, or if its vector is null, zero, has a null or
        non-finite component, or isn't of the most common length. For duplicate ids, the greatest
        vector is kept. Other columns are ignored, and empty input produces an empty index.
        """
        valid_df = _filter_valid_embeddings(embeddings)
        length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
        dimensions = (length_counts.orderBy(F.desc("count"), "length").first() or [1])[
            0
        ]
        valid_df = valid_df.filter(F.size("vector") == dimensions)
        distinct_vectors = valid_df.groupBy("vector").agg(
            F.xxhash64(F.min("vec_id")).alias("draw")
        )
        indexed_vectors = corpus.add_prefix_sum(
            distinct_vectors, ["draw"], F.lit(1), "node"
        ).drop("draw")
        nodes, metrics = materialize_with_metrics(indexed_vectors, count=F.count("*"))
        block_size = block_size or max(
            1, _BLOCK_COMPONENTS // (2 * degree * max(dimensions, 64))
        )
        dtype = np.dtype("<f4" if _is_float_vector(valid_df, "vector") else "<f8")
        layout = GraphLayout(metrics["count"], degree, block_size, dimensions, dtype)
        return cls(
            valid_df,
            nodes,
            run_nn_descent(nodes, layout, tolerance, max_rounds),
            layout,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int = 192,
        min_recall: float = 0.95,
        recall_sample: int = 50,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each (`vec_id`, `embedding`) row.

        Returns `query_id`, a 1-based `rank`, `vec_id` and the double-precision distance as `score`.
        The query's own id is excluded, and ties go to the smaller id. Queries that would be invalid
        for indexing return no rows.

        Beam search keeps the `beam` nearest nodes seen for each query and expands them until no
        closer node is found. Recall is then measured against brute force on `recall_sample`
        queries, and the beam width is doubled while recall is below `min_recall`.
        """
        query_mapping, state, num_batches = self._walkers(queries)
        sample = materialize(state.orderBy(F.xxhash64("query")).limit(recall_sample))
        bounds = self._scan(sample, 1, k + 1).groupBy("query")
        bounds = materialize(
            bounds.agg(F.max("distance").alias("bound"), F.count("*").alias("due"))
        )
        nearest = F.slice("beam", 1, k + 1)
        hit_count = F.size(
            F.filter(nearest, lambda candidate: candidate.distance <= F.col("bound"))
        )
        beam_width = max(beam, k + 1)
        while True:
            state = self._walk(state, num_batches, beam_width)
            recall = (
                state.join(bounds, "query")
                .agg(F.sum(hit_count) / F.sum("due"))
                .first()[0]
            )
            if (
                recall is None
                or recall >= min_recall
                or beam_width >= self.layout.count
            ):
                return self._ranked(
                    query_mapping, state.select("query", F.inline(nearest)), k
                )
            state = state.withColumn("fresh", F.col("beam.node"))
            beam_width = 2 * beam_width

    def exact(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Find the exact `k` nearest neighbours by brute force, in the same format as `search`."""
        query_mapping, state, num_batches = self._walkers(queries)
        return self._ranked(query_mapping, self._scan(state, num_batches, k + 1), k)

    def _walkers(self, queries: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return the `query_id` to `query` mapping, the initial search state and the batch count.

        The state has one row per distinct vector, which starts at its own node if it is indexed.
        """
        valid_df = _filter_valid_embeddings(queries).filter(
            F.size("vector") == self.layout.dimensions
        )
        distinct_vectors = valid_df.groupBy("vector").agg(
            F.min("vec_id").alias("query")
        )
        state, metrics = materialize_with_metrics(
            distinct_vectors.join(self.nodes, "vector", "left").select(
                "query",
                "vector",
                F.array()
                .cast("array<struct<distance: double, node: bigint>>")
                .alias("beam"),
                F.array_compact(F.array("node")).alias("fresh"),
            ),
            count=F.count("*"),
        )
        query_mapping = join_lookup(
            valid_df, state.select("vector", "query"), ["vector"]
        )
        num_batches = max(1, math.ceil(metrics["count"] / _QUERIES_PER_BATCH))
        return (
            query_mapping.select("query", F.col("vec_id").alias("query_id")),
            state,
            num_batches,
        )

    def _walk(self, state: DataFrame, num_batches: int, beam_width: int) -> DataFrame:
        """Run beam search until no `beam` has unexpanded (`fresh`) nodes.

        The first step also probes `beam_width` random entry points. Early steps expand only the
        nearest few nodes, which tightens the distance bound before most candidates are evaluated.
        """
        num_nodes = F.lit(max(self.layout.count, 1))
        start_node = F.pmod(F.xxhash64("query"), num_nodes)
        entry_points = F.transform(
            F.sequence(start_node, start_node + beam_width - 1),
            lambda node: node % num_nodes,
        )
        for step in itertools.count(1):
            expansion_limit = min(beam_width, 4**step)
            deferred = F.slice("fresh", expansion_limit + 1, beam_width)
            frontier = state.select(
                "query", F.explode(F.slice("fresh", 1, expansion_limit)).alias("node")
            )
            neighbours = frontier.join(self.graph, "node").groupBy("query")
            neighbours = neighbours.agg(
                F.flatten(F.collect_list("links")).alias("ahead")
            )
            probes = state.join(neighbours, "query", "left").select(
                "query",
                "vector",
                F.get("beam", beam_width - 1).distance.alias("bound"),
                F.array_except(
                    F.concat(_null_to_empty_array("ahead"), entry_points), "beam.node"
                ).alias("nodes"),
            )
            split_fn = functools.partial(_split_by_block, self.layout.block_size)
            schema = probes.withColumn("block", F.col("query")).schema
            candidates = self._measure(
                map_batches(probes, split_fn, schema), num_batches, beam_width
            ).groupBy("query")
            candidates = candidates.agg(
                F.collect_list(F.struct("distance", "node")).alias("found")
            )
            next_beam = F.slice(
                F.sort_array(F.concat("beam", _null_to_empty_array("found"))),
                1,
                beam_width,
            )
            state, metrics = materialize_with_metrics(
                state.join(candidates, "query", "left")
                .withColumns(
                    {
                        "beam": next_beam,
                        "followed": F.array_except("beam.node", deferred),
                    }
                )
                .withColumn("fresh", F.array_except("beam.node", "followed"))
                .drop("found", "followed"),
                fresh=F.sum(F.size("fresh")),
            )
            if not metrics["fresh"]:
                return state
            entry_points = F.array()

    def _scan(self, state: DataFrame, num_batches: int, limit: int) -> DataFrame:
        last_block = F.lit(
            max(self.layout.count - 1, 0) // self.layout.block_size
        ).cast("bigint")
        probes = state.select(
            "query",
            "vector",
            F.lit(None).cast("double").alias("bound"),
            F.array().cast("array<bigint>").alias("nodes"),
            F.explode(F.sequence(F.lit(0), last_block)).alias("block"),
        )
        candidates = self._measure(probes, num_batches, limit)
        return top_per_key(
            candidates, ["query"], ["distance", "node"], limit, "rank"
        ).drop("rank")

    def _measure(self, probes: DataFrame, num_batches: int, limit: int) -> DataFrame:
        batch_ids = F.explode(
            F.sequence(F.lit(0), F.lit(num_batches - 1).cast("bigint"))
        )
        blocks = self.nodes.select("*", self.layout.block, batch_ids.alias("wave"))
        probes = probes.withColumn(
            "wave", F.pmod(F.xxhash64("query"), F.lit(num_batches))
        )
        search_fn = functools.partial(_nearest_in_block, limit)
        return map_cogroups(
            blocks, probes, ["block", "wave"], search_fn, _RESULT_SCHEMA
        )

    def _ranked(
        self, query_mapping: DataFrame, candidates: DataFrame, k: int
    ) -> DataFrame:
        """Map nodes back to ids and rank them. Only a vector's `k` + 1 smallest ids can qualify."""
        eligible_df = top_per_key(self.rows, ["vector"], ["vec_id"], k + 1, "copy")
        node_mapping = eligible_df.join(self.nodes, "vector").select("node", "vec_id")
        matches = join_lookup(candidates, node_mapping, ["node"]).drop("node")
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        return (
            join_lookup(query_mapping, matches, ["query"])
            .filter(F.col("vec_id") != F.col("query_id"))
            .select(
                "query_id",
                rank.alias("rank"),
                "vec_id",
                F.col("distance").alias("score"),
            )
            .filter(F.col("rank") <= k)
        )


def _is_float_vector(df: DataFrame, vector_col: str) -> bool:
    return df.schema[vector_col].dataType.elementType == FloatType()


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float = _is_float_vector(embeddings, "embedding")
    df = corpus.documents(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    ).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding")
        .cast("array<float>" if is_float else "array<double>")
        .alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(is_finite & F.exists("vector", lambda value: value != 0))


def _null_to_empty_array(array_col: str) -> Column:
    return F.coalesce(array_col, F.array())


def _split_by_block(block_size: int, probes: pa.RecordBatch) -> Columns:
    nodes, sizes = flatten_lists(probes["nodes"])
    probe_indices = parent_indices(sizes)
    nodes = np.concatenate(
        [
            np.sort(probe_nodes)
            for probe_nodes in np.split(nodes, lengths_to_offsets(sizes)[1:-1])
        ]
    )
    boundaries = run_boundaries(probe_indices, nodes // block_size)
    probe_cols = {
        name: probes[name].take(probe_indices[boundaries[:-1]])
        for name in ("query", "vector", "bound")
    }
    blocks = nodes[boundaries[:-1]] // block_size
    return {
        **probe_cols,
        "nodes": to_list_array(nodes, np.diff(boundaries)),
        "block": blocks,
    }


def _nearest_in_block(limit: int, block: pa.Table, probes: pa.Table) -> Columns:
    """Return each probe's nearest `nodes` within `bound`. An empty list scans the whole block."""
    block = block.sort_by("node")
    ids = np.asarray(block["node"])
    vectors = to_matrix(block["vector"]).astype(np.float64)
    probes = probes if len(block) else probes[:0]
    nodes, sizes = flatten_lists(probes["nodes"])
    bounds = np.asarray(probes["bound"].fill_null(np.inf))
    candidate_lists = np.split(nodes, lengths_to_offsets(sizes)[1:-1])
    neighbours, distances = [], []
    for vector, bound, candidates in zip(
        to_matrix(probes["vector"]), bounds, candidate_lists
    ):
        candidates = candidates if len(candidates) else ids
        candidate_distances = np.sqrt(
            np.square(vectors[candidates - ids[0]] - vector).sum(axis=1)
        )
        nearest = np.flatnonzero(candidate_distances <= bound)
        nearest = nearest[
            np.argsort(candidate_distances[nearest], kind="stable")[:limit]
        ]
        neighbours.append(candidates[nearest])
        distances.append(candidate_distances[nearest])
    return {
        "query": np.repeat(np.asarray(probes["query"]), list(map(len, neighbours))),
        "distance": np.concatenate([bounds[:0], *distances]),
        "node": np.concatenate([ids[:0], *neighbours]),
    }
