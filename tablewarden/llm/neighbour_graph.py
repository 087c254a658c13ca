"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Starting from random links, each round
joins every node's neighbours with their vectors, compares them pairwise to generate candidate
edges, and keeps the nearest candidates found so far for each node.

Nodes are numbered from 0, and a task processes one block of consecutive nodes. A node has at most
`degree` links in each direction, and vector requests are deduplicated per batch, so hub nodes
don't cause task skew.
"""

import functools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.arrays import (
    to_list_array,
    flatten_lists,
    serialize_by_partition,
    concat_ranges,
    to_structured_array,
    run_boundaries,
    deserialize_records,
)
from tablewarden.llm.execution import (
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    materialize_with_metrics,
)
from tablewarden.operators.relational import union_all

_REQUEST = np.dtype([("asker", "<i8"), ("node", "<i8")])
_EDGE = np.dtype(
    [("node", "<i8"), ("other", "<i8"), ("distance", "<f4"), ("is_new", "?")]
)

_GRAPH_SCHEMA = (
    "node long, links array<long>, is_new array<boolean>, "
    "nearest array<long>, distances array<float>"
)

# Maximum candidates per round that a node gets from each neighbourhood it belongs to.
_LOCAL_JOIN_CANDIDATES = 4

# Batch size, in bytes of links, over which vector requests are deduplicated.
_REQUEST_BYTES = 2**24

# Distances are computed for about this many vector components at a time.
_CHUNK_SIZE = 2**19


@dataclass(frozen=True)
class GraphLayout:
    count: int
    """The number of nodes."""
    degree: int
    block_size: int
    dimensions: int
    component: np.dtype

    @property
    def member(self) -> np.dtype:
        """The record dtype used to send a node to the blocks that link to it."""
        vector_field = ("vector", self.component, (self.dimensions,))
        return np.dtype([("node", "<i8"), ("radius", "<f4"), vector_field])

    @property
    def block(self) -> Column:
        return F.expr(f"node div {self.block_size}").alias("block")


def run_nn_descent(
    nodes: DataFrame, layout: GraphLayout, tolerance: float, max_rounds: int
) -> DataFrame:
    """Return the `nearest` neighbours and forward and reverse `links` of (`node`, `vector`) rows.

    Stops when the fraction of new links is at most `tolerance`, or after `max_rounds`.
    """
    num_nodes = F.lit(layout.count)
    random_links = (
        F.pmod(F.xxhash64("node", F.lit(n)), num_nodes)
        for n in range(2 * layout.degree - 1)
    )
    ring_link = F.pmod(F.col("node") + 1, num_nodes)
    graph = nodes.select(
        "node", F.array_distinct(F.array(ring_link, *random_links)).alias("links")
    ).select(
        "*",
        F.array_repeat(F.lit(True), F.size("links")).alias("is_new"),
        F.array().cast("array<long>").alias("nearest"),
        F.array().cast("array<float>").alias("distances"),
    )
    for _ in range(max_rounds):
        graph, metrics = materialize_with_metrics(
            _refine_graph(nodes, graph, layout),
            links=F.sum(F.size("links")),
            new=F.sum(F.size(F.array_remove("is_new", False))),
        )
        if not metrics["links"] or metrics["new"] <= tolerance * metrics["links"]:
            break
    return graph.select("node", "nearest", "links")


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    values, lengths = flatten_lists(vectors)
    return values.reshape(len(lengths), lengths.max(initial=0))


def _refine_graph(nodes: DataFrame, graph: DataFrame, layout: GraphLayout) -> DataFrame:
    """Run one NN-descent round: three cogroups of each block's nodes with its incoming messages."""

    def cogroup_by_block(
        df: DataFrame, addressed: DataFrame, step_fn: Callable, schema: str
    ) -> DataFrame:
        cogroup_fn = functools.partial(step_fn, layout)
        return map_cogroups(
            df.select(layout.block, "*"), addressed, ["block"], cogroup_fn, schema
        )

    adjacency = graph.drop("nearest", "distances")
    current_neighbours = graph.drop("links", "is_new")
    request_fn = functools.partial(_request_vectors, layout)
    schema = "block long, requests binary"
    requests = map_batches(adjacency.drop("is_new"), request_fn, schema, _REQUEST_BYTES)
    radii = graph.select(
        "node", F.get("distances", layout.degree - 1).alias("radius")
    ).dropna()
    responses = cogroup_by_block(
        union_all([nodes, radii]),
        requests,
        _serve_vector_requests,
        "block long, members binary",
    )
    candidates = cogroup_by_block(
        adjacency, responses, _local_join, "block long, edges binary"
    )
    selected_edges = cogroup_by_block(
        current_neighbours,
        candidates,
        _select_neighbours,
        "block long, is_reverse boolean, edges binary",
    )
    return map_groups(
        selected_edges,
        "block",
        functools.partial(_build_adjacency_lists, layout),
        _GRAPH_SCHEMA,
    )


def _request_vectors(layout: GraphLayout, circles: pa.RecordBatch) -> Columns:
    links, sizes = flatten_lists(circles["links"])
    node_ids = np.asarray(circles["node"])
    source_blocks = (
        np.concatenate([np.repeat(node_ids, sizes), node_ids]) // layout.block_size
    )
    unique_requests = pd.DataFrame(
        {"asker": source_blocks, "node": np.concatenate([links, node_ids])}
    ).drop_duplicates()
    requests = to_structured_array(_REQUEST, **unique_requests)
    by_block = serialize_by_partition(requests, requests["node"] // layout.block_size)
    return {"block": list(by_block), "requests": list(by_block.values())}


def _serve_vector_requests(
    layout: GraphLayout, block: pa.Table, addressed: pa.Table
) -> Columns:
    """Send the vector and radius of each requested node to the requesting block."""
    nodes, radii = (
        block.select(["node", name]).drop_null() for name in ("vector", "radius")
    )
    nodes = nodes.sort_by("node")
    records = to_structured_array(
        layout.member,
        node=nodes["node"],
        radius=np.inf,
        vector=to_matrix(nodes["vector"]),
    )
    records["radius"][np.asarray(radii["node"]) % layout.block_size] = radii["radius"]
    requests = deserialize_records(addressed["requests"], _REQUEST)
    by_block = serialize_by_partition(
        records.take(requests["node"] % layout.block_size), requests["asker"]
    )
    return {"block": list(by_block), "members": list(by_block.values())}


def _local_join(layout: GraphLayout, circles: pa.Table, answers: pa.Table) -> Columns:
    """Generate candidate edges from each node in a neighbourhood to the nearest others in it.

    Pairs in which neither node is new are skipped because they have already been compared.
    Candidates beyond a node's radius (the distance to its farthest neighbour) are pruned because
    they would not be selected.
    """
    members = deserialize_records(answers["members"], layout.member)
    ids = members["node"].copy()
    radii = members["radius"].copy()
    vectors = members["vector"]
    links, sizes = flatten_lists(circles["links"])
    # Each neighbourhood starts with its own node, which also serves as padding.
    neighbourhoods = np.repeat(
        np.asarray(circles["node"])[:, None], sizes.max() + 1, axis=1
    )
    is_new, is_valid = np.zeros((2, *neighbourhoods.shape), bool)
    is_valid[:] = np.arange(neighbourhoods.shape[1]) <= sizes[:, None]
    neighbourhoods[:, 1:][is_valid[:, 1:]] = links
    is_new[:, 1:][is_valid[:, 1:]] = flatten_lists(circles["is_new"])[0]
    id_order = np.argsort(ids)
    neighbourhoods = id_order[np.searchsorted(ids[id_order], neighbourhoods)]

    candidates = []
    chunk_rows = max(
        1,
        _CHUNK_SIZE
        // (neighbourhoods.shape[1] * max(vectors.shape[1], neighbourhoods.shape[1])),
    )
    for rows in (
        slice(start, start + chunk_rows)
        for start in range(0, len(neighbourhoods), chunk_rows)
    ):
        chunk = neighbourhoods[rows]
        sq_distances = _squared_distances(vectors[chunk])
        pair_mask = is_new[rows, :, None] | is_new[rows, None, :]
        pair_mask &= is_valid[rows, None, :] & (chunk[:, :, None] != chunk[:, None, :])
        sq_distances[~pair_mask] = np.inf
        for _ in range(_LOCAL_JOIN_CANDIDATES):
            nearest = sq_distances.argmin(axis=2, keepdims=True)
            distance = np.sqrt(
                np.take_along_axis(sq_distances, nearest, 2)[..., 0].clip(min=0)
            )
            np.put_along_axis(sq_distances, nearest, np.inf, 2)
            is_candidate = is_valid[rows] & (distance < radii[chunk])
            src = ids[chunk[is_candidate]]
            dst = ids[np.take_along_axis(chunk, nearest[..., 0], 1)[is_candidate]]
            edges = to_structured_array(
                _EDGE, node=src, other=dst, distance=distance[is_candidate], is_new=True
            )
            candidates.append(edges)
    return _partition_edges(
        layout,
        _top_k_edges(_deduplicate_edges(np.concatenate(candidates)), layout.degree),
    )


def _select_neighbours(
    layout: GraphLayout, held: pa.Table, offers: pa.Table
) -> Columns:
    """Select each node's shortest existing or candidate edges and send them to both endpoints."""
    dst, sizes = flatten_lists(held["nearest"])
    src = np.repeat(np.asarray(held["node"]), sizes)
    distance = flatten_lists(held["distances"])[0]
    existing_edges = to_structured_array(
        _EDGE, node=src, other=dst, distance=distance, is_new=False
    )
    edges = _deduplicate_edges(
        np.concatenate([existing_edges, deserialize_records(offers["edges"], _EDGE)])
    )
    forward = _top_k_edges(edges, layout.degree)
    reverse = forward.copy()
    reverse["node"], reverse["other"] = forward["other"], forward["node"]
    forward_cols = _partition_edges(layout, forward)
    reverse_cols = _partition_edges(layout, _top_k_edges(reverse, layout.degree))
    is_reverse = [False] * len(forward_cols["block"]) + [True] * len(
        reverse_cols["block"]
    )
    return {
        "is_reverse": is_reverse,
        **{name: forward_cols[name] + reverse_cols[name] for name in forward_cols},
    }


def _build_adjacency_lists(layout: GraphLayout, block: pa.Table) -> Columns:
    is_reverse = np.asarray(block["is_reverse"])
    forward = deserialize_records(block["edges"].filter(~is_reverse), _EDGE)
    reverse = _top_k_edges(
        _deduplicate_edges(
            deserialize_records(block["edges"].filter(is_reverse), _EDGE)
        ),
        layout.degree,
    )
    links = _deduplicate_edges(np.concatenate([forward, reverse]))
    nodes, sizes = np.unique(links["node"], return_counts=True)
    out_degrees = np.bincount(
        np.searchsorted(nodes, forward["node"]), minlength=len(nodes)
    )
    return {
        "node": nodes,
        "links": to_list_array(links["other"], sizes),
        "is_new": to_list_array(links["is_new"], sizes),
        "nearest": to_list_array(forward["other"], out_degrees),
        "distances": to_list_array(forward["distance"], out_degrees),
    }


def _squared_distances(circles: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances within each neighbourhood.

    Vectors are centred first to avoid catastrophic cancellation when they are close together.
    """
    centred = np.subtract(circles, circles[:, :1], dtype=np.float64)
    sq_distances = centred @ (-2 * centred).transpose(0, 2, 1)
    sq_norms = np.einsum("cii->ci", sq_distances) / -2
    sq_distances += sq_norms[:, :, None]
    sq_distances += sq_norms[:, None, :]
    return sq_distances


def _deduplicate_edges(edges: np.ndarray) -> np.ndarray:
    """Keep the first edge for each (`node`, `other`) pair, sorted by that key."""
    edges = edges.take(np.lexsort([edges["other"], edges["node"]]))
    return edges.take(run_boundaries(edges["node"], edges["other"])[:-1])


def _top_k_edges(edges: np.ndarray, k: int) -> np.ndarray:
    """Return each node's `k` shortest edges, sorted by node and distance."""
    edges = edges.take(np.lexsort([edges["distance"], edges["node"]]))
    return edges[concat_ranges(0, np.diff(run_boundaries(edges["node"]))) < k]


def _partition_edges(layout: GraphLayout, edges: np.ndarray) -> dict[str, list]:
    by_block = serialize_by_partition(edges, edges["node"] // layout.block_size)
    return {"block": list(by_block), "edges": list(by_block.values())}
