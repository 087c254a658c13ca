"""Cross-document passage deduplication using sharded Aho-Corasick automata.

1. Group word windows by hash and link each window to its first occurrence.
2. Merge consecutive links into passages and fetch their text from the source document.
3. Partition the corpus into shards. Each shard compiles its repeated passages into automata and
   scans all its documents with them. Words are removed only on an exact match.

A shard's automata are bounded by a multiple of its own text size, so nothing is broadcast and each
document is processed by one shard, regardless of the number of passages in the corpus. Passages in
a shard never share a window, so at most one match ends at each word, regardless of the number of
near-duplicates in the shard.
"""

import functools
import hashlib
import itertools
import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tablewarden.functions.text import quoted
from tablewarden.llm import corpus
from tablewarden.llm.arrays import (
    SpanHasher,
    lengths_to_offsets,
    hash_integers,
    serialize_by_partition,
    concat_ranges,
    to_structured_array,
    run_boundaries,
    deserialize_records,
)
from tablewarden.llm.execution import (
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    materialize,
)
from tablewarden.llm.words import WordSpans
from tablewarden.operators.skew import join_lookup

WHITE_SPACE = r"\x20\x09-\x0D"

_WHITE_SPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_WORD_MASK_TABLE = re.sub(rb"\S", b"x", bytes(range(256)))

_WINDOW = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("start", "<i4")])
_LINK = np.dtype(
    [("doc_id", "<i8"), ("shift", "<i4"), ("source", "<i8"), ("start", "<i4")]
)

# The automata traverse their tries recursively, so patterns must stay short. Longer passages are
# matched in overlapping chunks, and longer words by their SHA-256.
_PASSAGE_WINDOWS = 256
_WORD_BYTES = 64

# Passage bytes per automaton. Each passage byte uses about 80 bytes of memory.
_AUTOMATON_BYTES = 2**20

_RUN_SCHEMA = "shard long, source long, start int, end int"
_REMOVAL_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_repeated_spans(
    docs: DataFrame, window: int = 13, shard_bytes: int = 3 * 2**20
) -> DataFrame:
    """Remove every span of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim, always against the original input.
    Returns `doc_id`, `n_words`, `n_removed`, the `removed` word spans, the `kept` text with its
    original whitespace, and the input columns in the struct `row`, where `text` is replaced by a
    not-null flag. Each shard holds about `shard_bytes` of text.

    Null texts, blank texts, texts shorter than `window` and repeats within a single document have
    nothing removed. Long texts are not truncated. Duplicate ids count once, and rows with a null id
    are dropped.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    row_struct = F.struct("*").withField("text", F.col("text").isNotNull())
    input_df = corpus.select_texts(docs, row_struct.alias("row"))
    total_bytes = (
        input_df.agg(F.sum(F.octet_length("text").cast("bigint") + 64)).first()[0] or 1
    )
    shards = math.ceil(total_bytes / shard_bytes)
    shard_col = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard")
    texts_df = input_df.drop("row")
    spans_df = materialize(_find_repeated_passages(texts_df, window, shards))
    join_keys = ["source", "start", "length"]
    passages_df = join_lookup(
        spans_df,
        _fetch_passages(texts_df, spans_df.select(*join_keys).distinct()),
        join_keys,
    )
    schema = StructType.fromDDL(f"{_REMOVAL_SCHEMA}, kept string").add(
        input_df.schema["row"]
    )
    return map_cogroups(
        input_df.select("*", shard_col),
        passages_df,
        ["shard"],
        _deduplicate_shard,
        schema,
    )


def deduplicate_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Apply `remove_repeated_spans` to each document's text, preserving all columns.

    Documents with no words removed are unchanged, and those with all words removed are dropped. For
    the rest, the `n_chars` column is recomputed if present.
    """
    deduped_df = remove_repeated_spans(docs, window).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: F.col(f"row.{quoted(name)}") for name in docs.columns}
    columns["text"] = F.when(columns["text"], deduped_df.kept)
    if "n_chars" in columns:
        new_length = F.length(deduped_df.kept).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(deduped_df.n_removed > 0, new_length).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(expr.alias(name) for name, expr in columns.items()))


def _find_repeated_passages(texts_df: DataFrame, window: int, shards: int) -> DataFrame:
    """Find passages (`source`, `start`, `length`) that cover all duplicates in each `shard`."""
    bucketed_df = map_batches(
        texts_df,
        functools.partial(_partition_windows, window, shards),
        "bucket long, windows binary, links binary",
    )
    link_bucket = functools.partial(_link_windows, shards)
    links_df = map_groups(
        bucketed_df, "bucket", link_bucket, "bucket long, links binary"
    )
    runs_df = map_groups(
        links_df,
        "bucket",
        functools.partial(_merge_links_into_runs, shards),
        _RUN_SCHEMA,
    )
    length = (F.col("end") - F.col("start") + window - 1).alias("length")
    return map_groups(runs_df, "shard", _split_overlapping_runs, _RUN_SCHEMA).select(
        "shard", "source", "start", length
    )


def _partition_windows(window: int, buckets: int, batch: pa.RecordBatch) -> Columns:
    """Serialize the batch's distinct windows by bucket, linking in-batch duplicates map-side.

    This limits skew: even a very frequent window reaches its bucket only once per batch. A second
    hash selects the bucket, so the 64-bit window hash only needs to be unique within a bucket.
    """
    words = WordSpans(batch["text"])
    word_hashes = words.hashes()
    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], window_counts)
    windows = to_structured_array(
        _WINDOW,
        hash=SpanHasher(word_hashes)(starts, starts + window),
        doc_id=np.repeat(np.asarray(batch["doc_id"]), window_counts),
        start=concat_ranges(0, window_counts),
    )
    first_indices, links = _first_occurrences(windows)
    starts = starts[first_indices]
    bucket_hashes = SpanHasher(hash_integers(word_hashes))(starts, starts + window)
    windows = serialize_by_partition(
        windows.take(first_indices), bucket_hashes % buckets
    )
    links = _partition_by_document(links, links["source"], buckets)
    bucket_ids = list(windows.keys() | links.keys())
    return {
        "bucket": bucket_ids,
        "windows": list(map(windows.get, bucket_ids)),
        "links": list(map(links.get, bucket_ids)),
    }


def _link_windows(buckets: int, bucket: pa.Table) -> Columns:
    """Link first occurrences across batches, co-locating each one's incoming and outgoing links."""
    _, cross_batch_links = _first_occurrences(
        deserialize_records(bucket["windows"], _WINDOW)
    )
    in_batch_links = deserialize_records(bucket["links"], _LINK)
    doc_ids = np.concatenate([cross_batch_links["doc_id"], in_batch_links["source"]])
    links = _partition_by_document(
        np.concatenate([cross_batch_links, in_batch_links]), doc_ids, buckets
    )
    return {"bucket": list(links), "links": list(links.values())}


def _first_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash's first occurrence, and links to it from its duplicates.

    Duplicates within a document are linked too, since another batch may hold an earlier document.
    """
    hash_order = np.argsort(windows["hash"])
    group_sizes = np.diff(run_boundaries(windows["hash"][hash_order]))
    indices = hash_order[np.repeat(group_sizes > 1, group_sizes)]
    indices = indices[
        np.lexsort([windows[name][indices] for name in ("start", "doc_id", "hash")])
    ]
    group_sizes = group_sizes[group_sizes > 1]
    first_indices = np.repeat(
        indices[lengths_to_offsets(group_sizes)[:-1]], group_sizes
    )
    is_duplicate = indices != first_indices
    duplicates = windows[indices[is_duplicate]]
    originals = windows[first_indices[is_duplicate]]
    is_first = np.ones(len(windows), bool)
    is_first[indices] = ~is_duplicate
    return np.flatnonzero(is_first), to_structured_array(
        _LINK,
        doc_id=duplicates["doc_id"],
        shift=duplicates["start"] - originals["start"],
        source=originals["doc_id"],
        start=originals["start"],
    )


def _partition_by_document(
    links: np.ndarray, doc_ids: np.ndarray, buckets: int
) -> dict[int, bytes]:
    return serialize_by_partition(links, hash_integers(doc_ids) % buckets)


def _resolve_links(links: np.ndarray) -> np.ndarray:
    """Resolve links to the global first occurrence, keeping only links to an earlier document."""
    link_index = pd.MultiIndex.from_arrays(
        [links["doc_id"], links["start"] + links["shift"]]
    )
    next_indices = link_index.get_indexer(
        pd.MultiIndex.from_arrays([links["source"], links["start"]])
    )
    final_links = links[np.where(next_indices < 0, np.arange(len(links)), next_indices)]
    return to_structured_array(
        _LINK,
        doc_id=links["doc_id"],
        shift=links["start"] + links["shift"] - final_links["start"],
        source=final_links["source"],
        start=final_links["start"],
    )[final_links["source"] < links["doc_id"]]


def _merge_links_into_runs(shards: int, bucket: pa.Table) -> Columns:
    """Merge windows that are consecutive in both documents into runs, deduplicated per shard."""
    links = _resolve_links(deserialize_records(bucket["links"], _LINK))
    links = links[np.lexsort([links[name] for name in reversed(_LINK.names)])]
    run_keys = links["start"] - np.arange(len(links))
    chunk_ids = links["start"] // _PASSAGE_WINDOWS
    boundaries = run_boundaries(
        links["doc_id"], links["shift"], links["source"], run_keys, chunk_ids
    )
    doc_ids, source, start = (
        links[name][boundaries[:-1]] for name in ("doc_id", "source", "start")
    )
    shard = _compute_shard_ids(doc_ids, shards)
    end = start + np.diff(boundaries)
    return _split_overlapping_runs(
        {"shard": shard, "source": source, "start": start, "end": end}
    )


def _compute_shard_ids(doc_ids: np.ndarray, shards: int) -> np.ndarray:
    """Compute shard ids that match Spark's `pmod(xxhash64(doc_id), shards)`."""
    codes, unique_ids = pd.factorize(doc_ids)
    hashes = [xxh64_intdigest(doc_id.tobytes(), seed=42) for doc_id in unique_ids]
    return np.array(hashes, np.uint64).view(np.int64)[codes] % shards


def _split_overlapping_runs(runs: Columns | pa.Table) -> Columns:
    """Split the runs of each shard and source into disjoint segments at every run boundary.

    Each segment is returned once. A text that contains a run also contains all of its segments.
    """
    shard, source = (np.tile(runs[name], 2) for name in ("shard", "source"))
    bounds = np.concatenate([runs["start"], runs["end"]])
    order = np.lexsort([bounds, source, shard])
    open_runs = np.where(order < len(order) // 2, 1, -1).cumsum()
    segments = np.flatnonzero((open_runs[:-1] > 0) & (np.diff(bounds[order]) > 0))
    start_idx = order[segments]
    end_idx = order[segments + 1]
    return {
        "shard": shard[start_idx],
        "source": source[start_idx],
        "start": bounds[start_idx],
        "end": bounds[end_idx],
    }


def _fetch_passages(texts_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Look up the `passage` text for each (`source`, `start`, `length`) span."""
    source_spans_df = spans_df.groupBy("source").agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )
    all_words = F.regexp_extract_all("text", F.lit(f"[^{WHITE_SPACE}]+"), 0)
    passage = F.array_join(F.slice("words", F.col("start") + 1, "length"), " ")
    return (
        join_lookup(
            texts_df.withColumnRenamed("doc_id", "source"), source_spans_df, ["source"]
        )
        .select("source", "spans", all_words.alias("words"))
        .select("source", "words", F.inline("spans"))
        .select(*spans_df.columns, passage.alias("passage"))
    )


def _deduplicate_shard(docs: pa.Table, passages: pa.Table) -> Columns:
    texts = docs["text"].cast(pa.large_binary()).to_pylist()
    search_strings = [_to_search_string(text) for text in texts]
    keep_masks = [
        np.ones(search_string.count(" ") - 1, bool) for search_string in search_strings
    ]
    for automaton in _build_automata(passages):
        for doc_id, search_string, keep_mask in zip(
            docs["doc_id"].to_pylist(), search_strings, keep_masks
        ):
            char_offset = word_offset = 0
            for end, (source, length) in automaton.iter(search_string):
                if source < doc_id:
                    char_offset, word_offset = end, word_offset + search_string.count(
                        " ", char_offset, end
                    )
                    keep_mask[word_offset - length : word_offset] = False
    removed_spans = [_false_spans(keep_mask) for keep_mask in keep_masks]
    return {
        "doc_id": docs["doc_id"],
        "n_words": list(map(len, keep_masks)),
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
        "kept": list(map(_filter_words, texts, keep_masks)),
        "row": docs["row"],
    }


def _build_automata(passages: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that map each passage to its earliest `source` and `length`."""
    grouped = passages.group_by(["passage", "length"], use_threads=False)
    unique_passages = grouped.aggregate([("source", "min")]).to_pylist()
    sizes = np.array([len(row["passage"]) for row in unique_passages], np.int64)
    for start, end in itertools.pairwise(
        run_boundaries(sizes.cumsum() // _AUTOMATON_BYTES)
    ):
        automaton = ahocorasick.Automaton()
        for row in unique_passages[start:end]:
            pattern = _to_search_string(row["passage"].encode())
            automaton.add_word(pattern, (row["source_min"], row["length"]))
        automaton.make_automaton()
        yield automaton
        automaton.clear()


def _to_search_string(text: bytes) -> str:
    """Delimit every word with single spaces on both sides, decoding one character per byte."""
    if b"x" * (_WORD_BYTES + 1) in text.translate(_WORD_MASK_TABLE):
        text = re.sub(rb"\S+", lambda word: _hash_long_word(word[0]), text)
    padded = b" %b " % text.translate(_WHITE_SPACE_TO_SPACE)
    while b"  " in padded:
        padded = padded.replace(b"  ", b" ")
    return padded.decode("latin-1")


def _hash_long_word(word: bytes) -> bytes:
    """Replace a long word with its SHA-256, prefixed with a byte that never occurs in UTF-8."""
    return (
        word
        if len(word) <= _WORD_BYTES
        else b"\xff" + hashlib.sha256(word).hexdigest().encode()
    )


def _false_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    spans = [] if mask.all() else itertools.pairwise(run_boundaries(mask).tolist())
    return [(start, end) for start, end in spans if not mask[start]]


def _filter_words(text: bytes, keep: np.ndarray) -> bytes:
    if keep.all():
        return text
    return b"".join(
        itertools.compress(re.findall(rb"\S+\s*", text), keep.tolist())
    ).rstrip()
