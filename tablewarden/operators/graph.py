"""Graph algorithms over edges (`child`, `parent`) and nodes (`node`) of any sortable type.

Reference chains can be long, so each iteration either doubles the distance covered or shrinks the
graph by a constant fraction. There is no depth limit. Each iteration is materialized to shared
storage, which truncates the query plan and lets progress survive executor loss. Joins on a node
split the rows of high-degree nodes to mitigate skew.
"""

import functools
import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.checks import (
    union_reference_values,
    count_rows_per_value,
    total,
)
from tablewarden.operators.relational import explode_records, union_all
from tablewarden.operators.skew import join_lookup
from tablewarden.session import run_in_parallel
from tablewarden.sources.scratch import materialize, materialize_measured

EDGE_COLUMNS = ["child", "parent"]

# Budget for path doubling in `compute_depths`: node pairs allowed per edge, and the minimum budget.
_STRIDES_PER_EDGE = 20
_STRIDES_ANYWAY = 25_000_000

# Keep trimming while an iteration retains at most this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.75


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes where `child` reaches `parent`, with the minimum `hops`.

    Uses path doubling: once all paths of up to n hops are known, any new shortest path of up to 2n
    hops is a path of exactly n hops followed by a known one. Each iteration writes only new pairs.
    """
    new_paths = _normalize_edges(edges).withColumn("hops", F.lit(1))
    layers = []
    for span in (2**power for power in itertools.count()):
        layer, metrics = materialize_measured(new_paths, longest=F.max("hops"))
        layers.append(layer)
        known_paths = union_all(layers)
        if metrics["longest"] != span:
            return known_paths
        frontier = layer.filter(F.col("hops") == span).select(
            "child", F.col("parent").alias("via")
        )
        new_paths = (
            join_lookup(
                frontier, known_paths.withColumnRenamed("child", "via"), ["via"]
            )
            .filter(F.col("child") != F.col("parent"))
            .groupBy(*EDGE_COLUMNS)
            .agg((F.min("hops") + span).alias("hops"))
            .join(known_paths, EDGE_COLUMNS, "left_anti")
        )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`: the smallest node in each node's weakly connected component."""
    return _label_by_min_node(nodes, [_contract_graph(edges)], "component")


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `group_id`: the smallest node in each node's strongly connected component (SCC).

    Nodes with mutual edges are merged first. Each node is then labelled with the lowest-hashed node
    it reaches and the lowest-hashed node that reaches it. If they match, that pivot identifies its
    SCC. An edge whose endpoints have different labels cannot be on a cycle and is dropped. The
    process repeats on the remaining graph with a new hash seed. Intermediate data stays linear in
    the size of the graph, even if most of it is a single SCC.
    """
    edges, edge_count = _trim_edges(edges)
    mutual_edges = edges.join(
        edges.toDF(*reversed(EDGE_COLUMNS)), EDGE_COLUMNS, "left_semi"
    )
    label_maps = []
    if edge_count and (labels := _contract_graph(mutual_edges)):
        label_maps.append(materialize(labels))
        edges, edge_count = _trim_edges(_relabel_edges(edges, label_maps[0]))
    while edge_count:
        pivots = materialize(_find_min_reachable(edges, seed=len(label_maps)))
        in_pivot_scc = F.col("above") == F.col("below")
        label_maps.append(
            pivots.filter(in_pivot_scc).select("node", F.col("above").alias("label"))
        )
        child_pivots, parent_pivots = (
            pivots.filter(~in_pivot_scc).toDF(endpoint, "above", "below")
            for endpoint in EDGE_COLUMNS
        )
        edges = join_lookup(edges, child_pivots, ["child"])
        edges, edge_count = _trim_edges(
            join_lookup(edges, parent_pivots, parent_pivots.columns, "left_semi")
        )
    return _label_by_min_node(nodes, label_maps, "group_id")


def compute_depths(edges: DataFrame) -> DataFrame:
    """Compute the longest-path `depth` of each `node` that has a parent. The graph must be acyclic.

    `strides` pairs each node with its ancestors exactly `span` hops away. One join with it extends
    depths that are correct up to `covered_depth` to `covered_depth + span`. The span doubles in
    each iteration, unless the graph is so dense that the pairs would far outnumber the edges.
    """
    strides, stride_count = _materialize_and_count(_normalize_edges(edges))
    max_strides = max(_STRIDES_ANYWAY, _STRIDES_PER_EDGE * stride_count)
    depths = strides.select(
        F.col("child").alias("node"), F.lit(1).alias("depth")
    ).distinct()
    span = covered_depth = 1

    def extend_depths() -> tuple[DataFrame, dict]:
        ancestor_depths = join_lookup(
            strides, depths.toDF("parent", "depth"), ["parent"]
        )
        candidates = depths.union(
            ancestor_depths.select("child", F.col("depth") + span)
        )
        max_depths = candidates.groupBy("node").agg(F.max("depth").alias("depth"))
        return materialize_measured(max_depths, deepest=F.max("depth"))

    def count_self_join_rows() -> int:
        degrees = count_rows_per_value(
            union_reference_values(strides, "child", strides, "parent")
        )
        return degrees.agg(total(F.col("child_rows") * F.col("parent_rows"))).first()[0]

    def double_strides() -> tuple[DataFrame, int] | None:
        if stride_count**2 > max_strides and count_self_join_rows() > max_strides:
            return None
        joined_strides = join_lookup(
            strides.toDF("child", "via"), strides.toDF("via", "parent"), ["via"]
        )
        return _materialize_and_count(_normalize_edges(joined_strides))

    while True:
        (depths, metrics), doubling_result = run_in_parallel(
            edges.sparkSession, extend_depths, double_strides
        )
        covered_depth += span
        if metrics["deepest"] != covered_depth:
            return depths
        if doubling_result is not None:
            (strides, stride_count), span = doubling_result, span * 2


def compute_topological_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its SCC `group_id`, `in_cycle` and `wave` (level, parents first)."""
    members, scc_edges = _condense_graph(nodes, edges)
    levels = compute_depths(scc_edges).toDF("group_id", "wave")
    cyclic_groups = scc_edges.filter(F.col("child") == F.col("parent")).select(
        F.col("child").alias("group_id"), F.lit(True).alias("in_cycle")
    )
    groups = (
        union_all([levels, cyclic_groups])
        .groupBy("group_id")
        .agg(F.max("in_cycle").alias("in_cycle"), F.max("wave").alias("wave"))
    )
    return (
        join_lookup(members, groups, ["group_id"], "left")
        .select("node", *groups.columns)
        .fillna({"in_cycle": False, "wave": 0})
    )


def count_ancestors_and_descendants(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's `ancestors` and `descendants` counts and an `is_top` flag.

    A top node has no ancestor outside its own SCC. Each SCC is condensed into one node weighted by
    its size. A single-parent node belongs to its parent's tree, where counts are summed without
    enumerating pairs. Only multi-parent nodes are paired with their ancestors, since their parents
    may have ancestors in common.
    """
    members, scc_edges = _condense_graph(nodes, edges)
    sizes = members.groupBy(F.col("group_id").alias("node")).agg(
        F.count("*").alias("size")
    )
    trees, non_tree_edges = _compute_tree_sums(
        sizes, materialize(_normalize_edges(scc_edges))
    )
    paths = shortest_paths(non_tree_edges)

    def sum_reachable_weights(
        group_column: str, other_column: str, weight_column: str
    ) -> DataFrame:
        weights = trees.select(F.col("node").alias(other_column), weight_column)
        return (
            join_lookup(paths, weights, [other_column])
            .groupBy(group_column)
            .agg(F.sum(weight_column))
        )

    ancestor_sums = sum_reachable_weights("child", "parent", "size").toDF(
        "root", "higher"
    )
    descendant_sums = sum_reachable_weights("parent", "child", "below").toDF(
        "node", "lower"
    )
    upstream_size = F.col("above") + F.zeroifnull("higher")
    downstream_size = F.col("below") + F.zeroifnull("lower")
    groups = join_lookup(
        trees.join(descendant_sums, "node", "left"), ancestor_sums, ["root"], "left"
    ).select(
        F.col("node").alias("group_id"),
        (upstream_size - 1).alias("ancestors"),
        (downstream_size - 1).alias("descendants"),
        (upstream_size == F.col("size")).alias("is_top"),
    )
    return join_lookup(members, groups, ["group_id"]).drop("group_id")


def _compute_tree_sums(
    sizes: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return size sums over the forest of single-parent edges, and the non-tree edges.

    Each `node` gets its tree's `root`, the sum of `size` from the root to itself as `above`, and
    the sum over its subtree as `below`. Pointer jumping doubles the distance to `up`, and the range
    of both sums, in each iteration. Each non-tree edge is extended to all tree ancestors of its
    parent.
    """
    parents = edges.groupBy(F.col("child").alias("node")).agg(
        F.when(F.count("*") == 1, F.min("parent")).alias("up")
    )
    multi_parent_nodes = parents.filter(F.col("up").isNull()).select(
        F.col("node").alias("child")
    )
    non_tree_edges = join_lookup(edges, multi_parent_nodes, ["child"], "left_semi")
    trees = sizes.join(parents, "node", "left").withColumns(
        {"root": F.col("node"), "above": F.col("size"), "below": F.col("size")}
    )
    while True:
        (trees, metrics), non_tree_edges = run_in_parallel(
            edges.sparkSession,
            functools.partial(materialize_measured, trees, unfinished=F.count("up")),
            functools.partial(materialize, non_tree_edges),
        )
        if not metrics["unfinished"]:
            return trees, non_tree_edges
        active_nodes = trees.filter(F.col("up").isNotNull())
        jumps = active_nodes.select(F.col("node").alias("parent"), "up")
        non_tree_edges = non_tree_edges.union(
            join_lookup(non_tree_edges, jumps, ["parent"]).select("child", "up")
        )
        ancestor_state = trees.select(
            F.col("node").alias("up"), F.struct("*").alias("upper")
        )
        updated_nodes = join_lookup(active_nodes, ancestor_state, ["up"]).select(
            "node",
            "size",
            "upper.up",
            "upper.root",
            (F.col("above") + F.col("upper.above")).alias("above"),
            "below",
        )
        subtree_contributions = active_nodes.select(F.col("up").alias("node"), "below")
        trees = (
            union_all(
                [
                    trees.filter(F.col("up").isNull()),
                    updated_nodes,
                    subtree_contributions,
                ]
            )
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in ("size", "up", "root", "above")),
                F.sum("below").alias("below"),
            )
        )


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    df, metrics = materialize_measured(df, size=F.count("*"))
    return df, metrics["size"]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select(*EDGE_COLUMNS).filter(F.col("child") != F.col("parent")).distinct()
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    return _normalize_edges(
        edges.select(
            F.greatest(*EDGE_COLUMNS).alias("child"),
            F.least(*EDGE_COLUMNS).alias("parent"),
        )
    )


def _condense_graph(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each `node` with its SCC `group_id`, and the SCC edges (acyclic except self-loops)."""
    members = materialize(strongly_connected_components(nodes, edges))
    merged_nodes = members.filter(F.col("node") != F.col("group_id")).select(
        "node", "group_id"
    )
    return members, _relabel_edges(edges, merged_nodes.toDF("node", "label"))


def _contract_graph(edges: DataFrame) -> DataFrame | None:
    """Return a component `label` for each `node` with an edge, or None if there are no edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge with low-hashed
    neighbours until no edges remain. A new hash seed per iteration keeps the number of iterations
    logarithmic regardless of the graph's shape.
    """
    label_maps = []
    edges, edge_count = _materialize_and_count(_to_undirected(edges))
    while edge_count:
        label_maps.append(_merge_neighbours(edges, seed=len(label_maps)))
        edges, edge_count = _materialize_and_count(
            _to_undirected(_relabel_edges(edges, label_maps[-1]))
        )
    if not label_maps:
        return None
    # Compose the mappings starting from the last (smallest), so only one join involves all nodes.
    return functools.reduce(
        lambda acc, labels: _relabel(labels, "label", acc), reversed(label_maps)
    )


def _label_by_min_node(
    nodes: DataFrame, label_maps: Iterable[DataFrame | None], name: str
) -> DataFrame:
    """Apply `label_maps` in order and add the smallest node per final label as column `name`."""
    labelled_nodes = nodes.withColumn("label", F.col("node"))
    for labels in filter(None, label_maps):
        labelled_nodes = materialize(_relabel(labelled_nodes, "label", labels))
    min_nodes = labelled_nodes.groupBy("label").agg(F.min("node").alias(name))
    return join_lookup(labelled_nodes, min_nodes, ["label"]).select(
        *nodes.columns, name
    )


def _ranked(node: str, seed: int) -> Column:
    """Build a (`rank`, `label`) struct that orders nodes pseudo-randomly by a seeded hash."""
    return F.struct(
        F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("label")
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with an edge by the lowest-hashed node among itself and its neighbours."""
    min_endpoint = F.least(*(_ranked(endpoint, seed) for endpoint in EDGE_COLUMNS))
    candidates = edges.select(
        F.explode(F.array(*EDGE_COLUMNS)).alias("node"), min_endpoint.alias("choice")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("choice").label.alias("label"))
    )


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Prune source and sink nodes (best effort) and return the remaining edges and their count."""
    edges, edge_count = _materialize_and_count(_normalize_edges(edges))
    while previous_count := edge_count:
        children, parents = (
            edges.select(endpoint).distinct() for endpoint in EDGE_COLUMNS
        )
        edges = join_lookup(edges, parents.toDF("child"), ["child"], "left_semi")
        edges = join_lookup(edges, children.toDF("parent"), ["parent"], "left_semi")
        edges, edge_count = _materialize_and_count(edges.select(*EDGE_COLUMNS))
        if edge_count > previous_count * _TRIM_RATIO_THRESHOLD:
            break
    return edges, edge_count


def _find_min_reachable(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's lowest-hashed ancestor (`above`) and descendant (`below`), itself included.

    Labels propagate from direct neighbours and along a jump pointer whose distance doubles in each
    iteration, so long chains and cycles converge in a logarithmic number of iterations.
    """
    directions = {"above": EDGE_COLUMNS, "below": EDGE_COLUMNS[::-1]}
    adjacency = edges.select(
        explode_records(
            {"way": direction, "node": F.col(src), "next": F.col(dst)}
            for direction, (src, dst) in directions.items()
        )
    )
    node_rank = _ranked("node", seed)
    neighbour_rank = _ranked("next", seed)
    candidates = adjacency.select(
        "way",
        "node",
        F.least(node_rank, neighbour_rank).alias("lowest"),
        F.col("next").alias("far"),
    ).union(adjacency.select("way", "next", neighbour_rank, F.lit(None)))
    candidates = candidates.withColumn("is_held", F.lit(False))
    while True:
        previous_min = F.min(F.when(F.col("is_held"), F.col("lowest")))
        state, metrics = materialize_measured(
            candidates.groupBy("way", "node").agg(
                F.min("lowest").alias("lowest"),
                F.max("far").alias("far"),
                previous_min.eqNullSafe(F.min("lowest")).alias("is_held"),
            ),
            changed=F.count_if(~F.col("is_held")),
        )
        if not metrics["changed"]:
            min_labels = (
                F.min(F.when(F.col("way") == direction, F.col("lowest.label")))
                for direction in directions
            )
            return state.groupBy("node").agg(*min_labels).toDF("node", *directions)
        jumps = state.select("way", "node", F.col("far").alias("next"))
        propagation_edges = union_all(
            [adjacency, jumps.dropna().withColumn("is_jump", F.lit(True))]
        )
        messages = join_lookup(
            propagation_edges, state.withColumnRenamed("node", "next"), ["way", "next"]
        )
        # Update `far` only from jump edges, otherwise the jump distance would stop doubling.
        candidates = messages.select(
            "way",
            "node",
            "lowest",
            F.when(F.col("is_jump"), F.col("far")).alias("far"),
            F.lit(False).alias("is_held"),
        ).union(state.select("way", "node", "lowest", F.lit(None), F.lit(True)))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("_new")
    )
    return (
        join_lookup(df, label_lookup, [column], "left")
        .withColumn(column, F.coalesce("_new", column))
        .select(*df.columns)
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return _relabel(_relabel(edges, "child", labels), "parent", labels)
