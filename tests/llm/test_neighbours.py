import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewarden.llm.neighbours import NeighbourIndex
from tests.llm import brute_force
from tests.support import make_df, normalize_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def expected_neighbour_rows(vectors: dict, query_ids, k: int) -> list[tuple]:
    return normalize_rows(
        (query_id, rank, vec_id, distance)
        for query_id in query_ids
        for rank, (distance, vec_id) in enumerate(
            brute_force.nearest(vectors, query_id, k), 1
        )
    )


def test_nn_descent_and_search_meet_recall_targets_across_blocks(spark):
    points = np.random.default_rng(1).normal(size=(1500, 12)).astype(np.float32)
    points[1000:] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, vectors.items())
    index = NeighbourIndex.build(
        embeddings.filter("vec_id != 100"), degree=10, block_size=300
    )

    nodes = dict(index.nodes.select("node", "vector").collect())
    edges = dict(index.graph.select("node", "nearest").collect())
    assert sorted(edges) == sorted(nodes) == list(range(999))
    true_edges = [
        (src, dst)
        for src in range(50)
        for _, dst in brute_force.nearest(nodes, src, 10)
    ]
    assert np.mean([dst in edges[src] for src, dst in true_edges]) > 0.8

    queries = embeddings.filter("vec_id % 20 = 0")
    expected = expected_neighbour_rows(vectors, range(0, 1500, 20), 10)
    actual = normalize_rows(index.search(queries, beam=32, min_recall=0))
    pairs = [{(row[0], *row[2:]) for row in rows} for rows in (actual, expected)]
    assert len(actual) == len(expected) and len(pairs[0] & pairs[1]) >= 0.95 * len(
        expected
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors = {
        -1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [0.0, 1.0],
        4: [0.0, -1.0],
        5: [3.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (2, [1.0, 0.0]),
    ]
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        {"node": F.lit(1), "vector": F.lit("")}
    )
    index = NeighbourIndex.build(embeddings)
    assert normalize_rows(index.search(embeddings)) == expected_neighbour_rows(
        vectors, vectors, 10
    )
    assert normalize_rows(index.exact(embeddings, k=2)) == expected_neighbour_rows(
        vectors, vectors, 2
    )


@pytest.mark.parametrize("vectors", [{}, {1: [1.0], 2: [1.0]}])
def test_search_handles_index_without_edges(spark, vectors):
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, vectors.items())
    actual = NeighbourIndex.build(embeddings).search(embeddings)
    assert normalize_rows(actual) == expected_neighbour_rows(vectors, vectors, 10)
