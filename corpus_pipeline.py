"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
regardless of their names. Rows with a null `doc_id` are dropped, rows are deduplicated by `doc_id`,
and null text is treated as empty; nulls in other columns are preserved. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm import decontamination, quality, queries, repeated_phrases, simhash
from tablewarden.llm.execution import materialize
from tablewarden.sources.inputs import TableFolder


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents, then drop low-quality and blank ones."""
    return quality.train(docs).drop_junk(docs, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Blank documents form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, update `n_chars`, and drop emptied documents."""
    return repeated_phrases.deduplicate_passages(docs, window=13)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the `benchmark` table in `sf_dir`. Blank documents are kept."""
    return decontamination.drop_contaminated(
        docs, TableFolder(spark, sf_dir)["benchmark"]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the chunks with their token IDs."""
    return queries.training_pieces(docs)


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = TableFolder(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
