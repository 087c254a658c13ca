"""Tokenized corpus storage with random access to tokens, using directly addressable codes (DACs).

A store is a directory. The `codes/part-N.dac` files hold the documents sorted by `doc_id`, as a
series of segments. A segment consists of little-endian 64-bit words: magic bytes, the document
count, the document ids, their token offsets, and the tokens as `AddressableCodes`. `index/` is a
Parquet table with each segment's `file`, byte `offset` and `size`, `n_tokens` and global `start`.
The index is written last, so a store without one is incomplete.

Tasks access the files through pyarrow, which must support the store's file system.
"""

import functools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import corpus
from tablewarden.llm.addressable_codes import WORD, AddressableCodes
from tablewarden.llm.arrays import to_binary_array, run_boundaries
from tablewarden.llm.execution import Columns, map_partitions, materialize
from tablewarden.llm.tokens import TextEncoder
from tablewarden.operators.skew import join_lookup
from tablewarden.sources import files

_MAGIC_BYTES = b"TOKDAC01"

_SEGMENT_SCHEMA = "file string, offset long, size long, n_tokens long"

# Positions are binned into chunks of this many tokens, so they can be equi-joined to segments.
_CHUNK_TOKENS = 2**20


@dataclass(frozen=True)
class Segment:
    doc_ids: np.ndarray
    edges: np.ndarray
    codes: AddressableCodes

    def to_bytes(self) -> bytes:
        header = np.concatenate([[len(self.doc_ids)], self.doc_ids, self.edges]).astype(
            "<i8"
        )
        return _MAGIC_BYTES + header.tobytes() + self.codes.to_words().tobytes()

    @classmethod
    def open(cls, uri: str, offset: int, size: int) -> "Segment":
        """Open a segment. Local files are memory-mapped, so only the accessed pages are read."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as file:
            file.seek(offset)
            buffer = file.read_buffer(size)
        if (
            len(buffer) != size
            or buffer[: len(_MAGIC_BYTES)].to_pybytes() != _MAGIC_BYTES
        ):
            raise ValueError(f"{uri} has no whole segment at byte {offset}")
        words = np.frombuffer(buffer, "<i8")
        doc_ids, token_offsets, codes = np.split(
            words[2:], [words[1], 2 * words[1] + 1]
        )
        return cls(
            doc_ids, token_offsets, AddressableCodes.from_words(codes.view(WORD))
        )


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    def write(
        self, docs: DataFrame, encoder: TextEncoder, segment_bytes: int = 2**20
    ) -> None:
        """Tokenize the documents into a new store. Raise FileExistsError if the path exists.

        Texts are range-partitioned by id in a single shuffle. A segment holds up to `segment_bytes`
        of text, or one larger document. A null or empty text is stored as just the end token.
        Documents are deduplicated by id, rows with a null id are dropped, and other columns are
        ignored. Empty input produces an empty store. Files are written under a temporary name and
        renamed on completion, so tasks are safe to retry.
        """
        if files.exists(self.spark, self.path):
            raise FileExistsError(f"{self.path} exists already")
        files.make_folder(self.spark, f"{self.path}/codes")
        write_file = functools.partial(_write_file, self._codes_uri(), encoder)
        sorted_df = corpus.select_texts(docs).orderBy("doc_id")
        segments = materialize(
            map_partitions(sorted_df, write_file, _SEGMENT_SCHEMA, segment_bytes)
        )
        index = corpus.add_prefix_sum(
            segments, ["file", "offset"], F.col("n_tokens"), "start"
        )
        index.write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        return self.spark.read.schema(f"{_SEGMENT_SCHEMA}, start long").parquet(
            f"{self.path}/index"
        )

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its global token offset `start`, `n_tokens` and 32-bit `ids`."""
        codes_uri = self._codes_uri()

        def read_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                segment = _open_segment(codes_uri, entry)
                yield {
                    "doc_id": segment.doc_ids,
                    "start": entry["start"] + segment.edges[:-1],
                    "n_tokens": np.diff(segment.edges),
                    "ids": to_binary_array(segment.codes.decode(), segment.edges),
                }

        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        entries = self.index().repartition(num_partitions, "start")
        return map_partitions(
            entries, read_docs, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the token `id` at each distinct `position`, dropping out-of-range positions."""
        codes_uri = self._codes_uri()

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                boundaries = run_boundaries(np.asarray(batch["start"]))
                for run_start, run_end in zip(boundaries, boundaries[1:]):
                    [entry] = batch[run_start : run_start + 1].to_pylist()
                    requested = np.asarray(batch["position"][run_start:run_end])
                    ids = _open_segment(codes_uri, entry).codes.take(
                        requested - entry["start"]
                    )
                    yield {"position": requested, "id": ids}

        position = F.col("position")
        start = F.col("start")
        last_position = start + F.col("n_tokens") - 1
        chunks = F.sequence(
            F.floor(start / _CHUNK_TOKENS), F.floor(last_position / _CHUNK_TOKENS)
        )
        requested_df = positions.select(position.cast("bigint")).distinct()
        matched_df = join_lookup(
            requested_df.withColumn("stretch", F.floor(position / _CHUNK_TOKENS)),
            self.index().withColumn("stretch", F.explode(chunks)),
            ["stretch"],
        ).filter(position.between(start, last_position))
        return map_partitions(
            matched_df.orderBy("position"), read_tokens, "position long, id long"
        )

    def _codes_uri(self) -> str:
        filesystem, codes_path = files.get_fs_and_path(self.spark, f"{self.path}/codes")
        return filesystem.makeQualified(codes_path).toUri().toASCIIString()


def _open_segment(folder: str, entry: dict) -> Segment:
    return Segment.open(f"{folder}/{entry['file']}", entry["offset"], entry["size"])


def _write_file(
    folder: str, encoder: TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    filename = f"part-{TaskContext.get().partitionId():08d}.dac"
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        for batch in batches:
            ids, id_offsets = encoder.encode(batch["text"])
            segment = Segment(
                np.asarray(batch["doc_id"]), id_offsets, AddressableCodes.encode(ids)
            )
            offset, size = file.tell(), file.write(segment.to_bytes())
            yield {
                "file": [filename],
                "offset": [offset],
                "size": [size],
                "n_tokens": [len(ids)],
            }
    filesystem.move(temp_path, f"{path}/{filename}")
