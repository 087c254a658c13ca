"""Small synthetic corpora for the tests."""

import random
from collections.abc import Mapping

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "shard",
    "start",
    "ids",
    "count",
    "key",
    "_rank",
    "_range",
    "a.b",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", "", "", ",", "."]) for word in words
    )


EDGE_CASE_TEXTS = {
    -5: generate_text(1, 40),
    0: None,
    1: "",
    2: " \t\r\n\v\f",
    3: "One",
    4: "ONE  two",
    7: generate_text(1, 40),
    8: f"Élan\xa0vital \x00 \x1f 商店 🙂 <|endoftext|>\n\n{generate_text(1, 20).replace(' ', ' \n')}",
    9: f"{generate_text(2, 20)} {'z' * 200_000} {generate_text(3, 20)}",
    10: f"{generate_text(2, 20)} {'z' * 200_000} {generate_text(4, 20)}",
    11: "echo " * 3000,
    12: "echo " * 20,
    2**40: generate_text(5, 30_000),
    2**41: generate_text(5, 30_000) + " and more",
}


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", texts.items())


def make_edge_case_documents(
    spark: SparkSession, texts: Mapping[int, str | None] = EDGE_CASE_TEXTS
) -> DataFrame:
    """Build out-of-order documents with a null ID, duplicate rows and IDs, and conflicting columns."""
    rows = [
        *reversed(texts.items()),
        (None, "no id"),
        *list(texts.items())[:2],
        (min(texts), None),
    ]
    extra_columns = {
        name: F.lit(None).cast("string") for name in ("lang", *CONFLICTING_COLUMNS)
    }
    return make_df(spark, "doc_id long, text string", rows).withColumns(extra_columns)


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def decode_token_ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, "<u4").tolist()
