"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding). Results contain hashes instead of texts and
token ids.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import (
    decontamination,
    language,
    packing,
    quality,
    repeated_phrases,
    sharding,
    simhash,
    toxicity,
)
from tablewarden.llm.neighbours import NeighbourIndex
from tablewarden.llm.token_store import TokenStore
from tablewarden.llm.tokens import TextEncoder, tokenizer_path
from tablewarden.operators.skew import join_lookup
from tablewarden.sources.inputs import TableFolder
from tablewarden.sources.scratch import scratch_path

END_ID = 1
SEQUENCE_TOKENS = 2048
SHARDS = 16
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5

# DuckDB SQL reference implementation of `repeated_passages`, independent of the Spark code.
REPEATED_PASSAGES_SQL = (
    resources.files(__package__) / "sql/repeated_passages.sql"
).read_text()


def stored_tokens(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the documents' token ids as directly addressable codes, and read them back."""
    store = TokenStore(spark, output_path or scratch_path(spark, "tokens"))
    encoder = TextEncoder(tokenizer_path("word_bpe_49k.json"), END_ID)
    store.write(TableFolder(spark, data_dir)["documents"], encoder)
    return store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, for each id divisible by 100."""
    embeddings_df = TableFolder(spark, data_dir)["embeddings"]
    return NeighbourIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 100 = 0"), k=10
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document; return word counts and a text hash."""
    docs = TableFolder(spark, data_dir)["documents"].select("doc_id", "text")
    deduped_df = repeated_phrases.remove_repeated_spans(docs, window=13)
    normalised_text = F.trim(
        F.regexp_replace("kept", f"[{repeated_phrases.WHITE_SPACE}]+", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity. Negative labels are used only to estimate the prior."""
    tables = TableFolder(spark, data_dir)
    docs = tables["documents"]
    labels_df = tables["labels"].filter(~held_out())
    train_df = docs.select("doc_id", "text").filter(~held_out())
    is_toxic = F.col("toxic").cast("int") == 1
    toxic_df = join_lookup(
        train_df, labels_df.filter(is_toxic).select("doc_id"), ["doc_id"], "left_semi"
    )
    prior = labels_df.agg(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scores_df = toxicity.train(toxic_df, train_df, prior).score(docs)
    return scores_df.select("doc_id", held_out(), "score", predicted.alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its group (Hamming distance <= 3)."""
    groups_df = simhash.near_duplicates(
        TableFolder(spark, data_dir)["documents"], shingle=3, radius=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on heuristic labels and score the same documents with it."""
    docs = TableFolder(spark, data_dir)["documents"]
    return (
        quality.train(docs)
        .score(docs)
        .withColumn("keep", F.col("score") >= QUALITY_THRESHOLD)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, co-locating identical texts."""
    return sharding.assign_shards(
        TableFolder(spark, data_dir)["documents"], SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token training sequences, returning one row per chunk."""
    return training_pieces(TableFolder(spark, data_dir)["documents"]).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with the benchmark, allowing up to two changed words."""
    tables = TableFolder(spark, data_dir)
    return decontamination.detect_contamination(
        tables["documents"], tables["benchmark"]
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's dominant language from the languages of its words."""
    docs = TableFolder(spark, data_dir)["documents"]
    predictions_df = language.train(docs.filter(~held_out())).predict(docs)
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents using the byte-level tokenizer; return each chunk's token ids and CRC."""
    encoder = TextEncoder(tokenizer_path("byte_bpe_50k.json"), END_ID)
    return packing.pack_documents(docs, encoder, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def held_out() -> Column:
    """Flag the holdout set: the 25% of ids whose labels these queries never train on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
