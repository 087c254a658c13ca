import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewarden.llm import queries, sharding
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_edge_case_documents
from tests.support import make_df


def test_karmarkar_karp_matches_known_results():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(
        np.bincount(sharding.karmarkar_karp_partition(sizes, [0, 0]), sizes)
    ) == [14, 16]
    assert sorted(
        np.bincount(sharding.karmarkar_karp_partition(sizes, [0, 0, 0]), sizes)
    ) == [8, 11, 11]


@pytest.mark.parametrize("parts", [2, 5, 16])
def test_karmarkar_karp_balances_better_than_greedy_partitioning(parts):
    sizes = random.Random(parts).sample(range(10**5, 10**6), 1003)
    greedy_loads = np.zeros(parts)
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.argmin()] += size
    loads = np.bincount(sharding.karmarkar_karp_partition(sizes, [0] * parts), sizes)
    assert np.ptp(loads) < np.ptp(greedy_loads) / 10


def test_batches_of_small_groups_offset_skew_from_large_groups(spark):
    rng = random.Random(1)
    sizes = [900_000, 300_000, 200_000, *(rng.randint(1, 500) for _ in range(6000))]
    groups_df = make_df(
        spark, "group binary, size long", [(b"%d" % n, s) for n, s in enumerate(sizes)]
    )
    assignment_pdf = sharding.balance_shards(
        groups_df, shards=5, batch_groups=1000
    ).toPandas()
    *other_loads, max_load = sorted(assignment_pdf.groupby("shard")["size"].sum())
    assert (
        len(assignment_pdf) == len(sizes)
        and max_load == 900_000
        and np.ptp(other_loads) < 30
    )


def test_edge_case_documents_with_duplicate_text_share_a_shard(
    spark, tmp_path, as_if_huge
):
    assignment_df = sharding.assign_shards(make_edge_case_documents(spark), 3)
    rows = assignment_df.toPandas().set_index("doc_id").sort_index()
    encoded_texts = [
        (EDGE_CASE_TEXTS[doc_id] or "").encode() for doc_id in sorted(EDGE_CASE_TEXTS)
    ]
    assert list(zip(rows["size"], rows.text_crc32)) == [
        (len(text) + 1, zlib.crc32(text)) for text in encoded_texts
    ]
    assert rows.shard[-5] == rows.shard[7] and rows.shard[0] == rows.shard[1]
    assert rows.slot.tolist() == rows.groupby("shard").cumcount().tolist()

    sharding.write_shards(
        make_edge_case_documents(spark), assignment_df, str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert dict(written_df.collect()) == rows.shard.to_dict()


def test_assign_shards_handles_empty_input_and_null_group_keys(spark):
    assert sharding.assign_shards(documents(spark, {}), 4).collect() == []
    rows = sharding.assign_shards(
        make_edge_case_documents(spark), 4, F.col("lang")
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and len({row.shard for row in rows}) == 1


def test_sample_shard_sizes_are_balanced(spark, small_dir):
    loads = (
        queries.balanced_shards(spark, small_dir)
        .toPandas()
        .groupby("shard")["size"]
        .sum()
    )
    assert loads.index.tolist() == list(range(16)) and np.ptp(loads) < 20
