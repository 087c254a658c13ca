import itertools
import random

import numpy as np
import pytest

from tablewarden.llm import queries, simhash
from tablewarden.operators import graph
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_edge_case_documents,
)
from tests.support import make_df


def generate_similar_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints by flipping up to five bits of an earlier fingerprint."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_find_close_pairs_matches_brute_force_per_bucket(radius):
    fingerprints = [0, *generate_similar_fingerprints(300)]
    bucket_ends = np.where(np.arange(len(fingerprints)) < 130, 130, len(fingerprints))
    batches = simhash.find_close_pairs(
        np.array(fingerprints, np.uint64), bucket_ends, radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (a, b)
        for a, b in itertools.combinations(range(len(fingerprints)), 2)
        if b < bucket_ends[a]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def test_tiling_large_buckets_preserves_connected_components(spark):
    fingerprints = dict(enumerate(generate_similar_fingerprints(300)))
    signed_fingerprints = (
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    )
    nodes_df = make_df(
        spark, "node long, fingerprint long", enumerate(signed_fingerprints)
    )
    components_df = graph.connected_components(
        nodes_df, simhash.links(nodes_df, len(fingerprints), radius=3, tile=4)
    )
    assert dict(
        components_df.select("node", "component").collect()
    ) == brute_force.components(fingerprints, 3)


def test_near_duplicates_match_brute_force_on_edge_cases(spark, as_if_huge):
    fingerprints = {
        doc_id: brute_force.fingerprint(text)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    components = brute_force.components(fingerprints, 3)
    actual = sorted(simhash.near_duplicates(make_edge_case_documents(spark)).collect())
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ] == [
        (doc_id, fingerprints[doc_id], components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (components[2], components[7], components[2**41]) == (0, -5, 2**40)


def test_near_duplicate_groups_match_brute_force_on_sample_data(spark, tiny_dir):
    texts = read_column_by_id(tiny_dir, "documents", "text")
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    components = brute_force.components(fingerprints, 3)
    assert sorted(queries.near_duplicate_groups(spark, tiny_dir).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
