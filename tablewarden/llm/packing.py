"""Order-preserving packing of documents into training sequences, using dynamic programming."""

import functools
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm import corpus
from tablewarden.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    concat_ranges,
    binary_buffers,
)
from tablewarden.llm.execution import Columns, map_batches, map_groups, materialize
from tablewarden.llm.tokens import ID_TYPE, TextEncoder
from tablewarden.operators.skew import join_lookup

_PIECE_SCHEMA = "doc_id long, start long, length long, sequence_id long, offset long"


@dataclass(frozen=True)
class SplitPenalties:
    """Costs of splitting a document, in padding tokens. Splits between documents are free."""

    between_sentences: int = 16
    within_sentence: int = 128
    sentence_step: int = 64
    """The number of tokens between candidate split points within a sentence."""


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    penalties: SplitPenalties = SplitPenalties(),
    run_tokens: int = 2**22,
) -> DataFrame:
    """Pack documents, in `doc_id` order, into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, its `start` and `length` in the document, `sequence_id`
    (contiguous from 0), `offset` in the sequence, `doc_tokens` and the 32-bit token `ids`. See
    `plan` for how splits are chosen. Texts are tokenized once, in their existing partitions, and
    only their metadata is sorted.

    A null or empty text yields only the end-of-text token, and a long one spans as many sequences
    as it needs. Ids are deduplicated, null ids are dropped, and other columns are ignored. Empty
    input produces no pieces.
    """
    schema = "doc_id long, doc_tokens long, sentences array<int>, ids binary"
    tokenize_fn = functools.partial(_tokenize_batch, encoder)
    tokenized = materialize(map_batches(corpus.select_texts(docs), tokenize_fn, schema))
    pieces = plan(tokenized.drop("ids"), capacity, penalties, run_tokens)
    storage_dtype = encoder.narrow_type
    byte_start, byte_length = (
        F.col(name) * storage_dtype.itemsize for name in ("start", "length")
    )
    sliced_df = join_lookup(tokenized.drop("sentences"), pieces, ["doc_id"]).withColumn(
        "ids", F.substring("ids", (byte_start + 1).cast("int"), byte_length.cast("int"))
    )

    def upcast_ids(batch: pa.RecordBatch) -> Columns:
        data, offsets = binary_buffers(batch["ids"])
        ids = to_binary_array(
            data.view(storage_dtype).astype(ID_TYPE), offsets // storage_dtype.itemsize
        )
        return {**dict(zip(batch.column_names, batch.columns)), "ids": ids}

    return map_batches(
        sliced_df, upcast_ids, f"{_PIECE_SCHEMA}, doc_tokens long, ids binary"
    )


def plan(
    doc_metadata: DataFrame, capacity: int, penalties: SplitPenalties, run_tokens: int
) -> DataFrame:
    """Plan the pieces from each document's `doc_id`, `doc_tokens` and `sentences` start offsets.

    Documents that start in the same window of `run_tokens` tokens form a run, whose splits minimise
    padding plus penalties. Runs are solved in parallel; each adds less than one sequence of padding
    compared with a single global run. The result doesn't depend on how the input is partitioned.
    """
    if min(capacity, penalties.sentence_step, run_tokens) < 1:
        raise ValueError(
            "The capacity, the sentence step and the run size must be positive"
        )
    docs_with_offsets = corpus.add_prefix_sum(
        doc_metadata, ["doc_id"], F.col("doc_tokens"), "before"
    )
    runs = docs_with_offsets.withColumn("run", F.expr(f"before div {run_tokens}"))
    plan_fn = functools.partial(_plan_run, capacity, penalties)
    pieces = materialize(map_groups(runs, "run", plan_fn, f"run long, {_PIECE_SCHEMA}"))
    sequence_counts = pieces.groupBy("run").agg(
        (F.max("sequence_id") + 1).alias("count")
    )
    run_offsets = corpus.add_prefix_sum(
        sequence_counts, ["run"], F.col("count"), "first"
    ).drop("count")
    return (
        join_lookup(pieces, run_offsets, ["run"])
        .withColumn("sequence_id", F.col("first") + F.col("sequence_id"))
        .drop("run", "first")
    )


def build_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, piece `offsets` and padded `ids`."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = F.rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids")
    return sequences.select(
        "sequence_id", "length", F.col("pieces.offset").alias("offsets"), padded_ids
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return minimum-cost splits, at most `capacity` apart, from the first position to the last.

    The token count is fixed, so each split costs `capacity` in padded size plus its penalty. A
    monotonic queue tracks the cheapest previous split in range, giving linear time. Ties go to
    the later split, so earlier sequences are filled first.
    """
    backpointers = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > capacity:
            queue.popleft()
        cost, _, backpointers[index] = queue[0]
        cost += capacity + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(backpointers[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _tokenize_batch(encoder: TextEncoder, batch: pa.RecordBatch) -> Columns:
    ids, doc_offsets = encoder.encode(batch["text"])
    starts = encoder.sentence_starts(ids)
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    # Keep the end-of-text token with the last sentence.
    is_interior = (starts > doc_offsets[doc_indices]) & (
        starts < doc_offsets[doc_indices + 1] - 1
    )
    counts = np.bincount(doc_indices[is_interior], minlength=len(batch))
    return {
        "doc_id": batch["doc_id"],
        "doc_tokens": np.diff(doc_offsets),
        "sentences": to_list_array(
            (starts - doc_offsets[doc_indices])[is_interior].astype(np.int32), counts
        ),
        "ids": to_binary_array(ids.astype(encoder.narrow_type), doc_offsets),
    }


def _plan_run(capacity: int, penalties: SplitPenalties, run: pa.Table) -> Columns:
    run = run.sort_by("doc_id")
    doc_offsets = lengths_to_offsets(np.asarray(run["doc_tokens"]))
    sentence_starts, counts = flatten_lists(run["sentences"])
    boundaries = np.sort(
        np.concatenate(
            [doc_offsets, sentence_starts + np.repeat(doc_offsets[:-1], counts)]
        )
    )
    step = min(penalties.sentence_step, capacity)
    step_counts = np.append(-(-np.diff(boundaries) // step), 1)
    positions = np.repeat(boundaries, step_counts) + step * concat_ranges(
        0, step_counts
    )
    costs = np.full(len(positions), penalties.within_sentence)
    costs[np.searchsorted(positions, boundaries)] = penalties.between_sentences
    costs[np.searchsorted(positions, doc_offsets)] = 0

    splits = np.array(find_optimal_splits(positions.tolist(), costs.tolist(), capacity))
    piece_offsets = np.union1d(splits, doc_offsets)
    doc_indices, sequence_ids = (
        np.searchsorted(offsets, piece_offsets[:-1], side="right") - 1
        for offsets in (doc_offsets, splits)
    )
    return {
        "run": run["run"].take(doc_indices),
        "doc_id": run["doc_id"].take(doc_indices),
        "start": piece_offsets[:-1] - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "sequence_id": sequence_ids,
        "offset": piece_offsets[:-1] - splits[sequence_ids],
    }
