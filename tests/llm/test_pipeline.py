import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewarden.llm.execution import materialize
from tests.llm.samples import make_edge_case_documents, generate_text
from tests.support import make_arrow_table

LEAK = generate_text(1000, 20)
PASSAGE = generate_text(1001, 60)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 300) for doc_id in range(40)}
DEFECTIVE_TEXTS = {
    50: "BUY!! NOW$$$ " * 100,
    51: None,
    52: CLEAN_TEXTS[3],
    53: CLEAN_TEXTS[4].capitalize() + "\n",
    54: f"{generate_text(54, 200)} {PASSAGE}",
    55: f"{PASSAGE}\n{generate_text(55, 200)}",
    56: f"{generate_text(56, 100)} {LEAK} {generate_text(57, 100)}",
    57: generate_text(58, 30_000),
}


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = make_arrow_table("item_id long, text string", [(1, LEAK)])
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    pq.write_table(
        make_arrow_table("doc_id long, text string", []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_injected_defects(spark, folder):
    texts = CLEAN_TEXTS | DEFECTIVE_TEXTS
    docs = make_edge_case_documents(spark, texts).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    expected_dtypes = docs.dtypes
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [{50, 51}, {52, 53}, set(), {56}], strict=True
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if name == "repeated_passages":
            texts[55] = generate_text(55, 200)
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == expected_dtypes
        actual = sorted(docs.select("doc_id", "text", "n_chars").collect())
        assert actual == [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    assert {
        chunk.doc_id for chunk in pack(spark, docs, folder).collect()
    } == texts.keys()


def test_pipeline_handles_empty_input(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
