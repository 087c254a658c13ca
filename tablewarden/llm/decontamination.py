"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's `#` positions and ignores those at its `.` positions.
Document seeds are joined with benchmark seeds, and each hit is verified by comparing the
surrounding words. Only built-in DataFrame functions are used.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm import corpus
from tablewarden.operators.skew import join_lookup
from tablewarden.sources.scratch import materialize

_WORD = r"[\p{L}\p{N}\p{M}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, symbol in enumerate(mask) if symbol == "#"]


def _validate_mask_coverage(
    masks: Sequence[str], length: int, substitutions: int
) -> None:
    """Refuse masks that can miss an overlap of this length. Others miss no longer one either."""
    placements = [
        {shift + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for shift in range(length - len(mask) + 1)
    ]
    if not placements:
        raise ValueError(f"No mask fits into {length} words")
    for mismatches in itertools.combinations(range(length), substitutions):
        if not any(placement.isdisjoint(mismatches) for placement in placements):
            raise ValueError(
                f"These masks miss an overlap of {length} words if {mismatches} differ"
            )


@dataclass(frozen=True)
class SpacedSeeds:
    """Settings for matching `window` consecutive words with at most `substitutions` mismatches.

    For every combination of mismatch positions, some mask must fit in the window and skip them all,
    so that no overlap is missed. Masks without this guarantee are rejected. `short_substitutions`
    and `short_masks` are the equivalent settings for items shorter than the window.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###.#..###", "##..###.#.#")
    short_substitutions: int = 1
    short_masks: tuple[str, ...] = ("######", "##.####", "####.##")

    def __post_init__(self):
        _validate_mask_coverage(self.masks, self.window, self.substitutions)

    @property
    def reach(self) -> int:
        """Maximum offset of a seed, in words, from the start of its window or short item."""
        spans = [*map(len, self.masks), *(len(mask) + 1 for mask in self.short_masks)]
        return self.window - min(spans)


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_words: int = 8,
) -> DataFrame:
    """Return each `doc_id` with a `contaminated` flag, `overlap_words` count and `item_ids`.

    `benchmark_df` has `item_id` and `text` columns. See `find_overlaps` for the matching rules.
    Documents whose text is null, empty or too short are clean, as are all documents if the
    benchmark is empty. Long texts are not truncated. Duplicate ids count once, rows with a null id
    are dropped, and other columns are ignored.
    """
    overlap_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    contaminated_df = (
        find_overlaps(docs_df, benchmark_df, seeds, min_words)
        .groupBy("doc_id")
        .agg(
            F.size(
                F.array_distinct(F.flatten(F.collect_list(overlap_positions)))
            ).alias("words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return join_lookup(
        corpus.select_texts(docs_df).select("doc_id"),
        contaminated_df,
        ["doc_id"],
        "left",
    ).select(
        "doc_id",
        F.col("words").isNotNull().alias("contaminated"),
        F.coalesce("words", F.lit(0)).cast("bigint").alias("overlap_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_words: int = 8,
) -> DataFrame:
    """Drop the documents matched by `find_overlaps`, preserving all columns."""
    overlaps_df = find_overlaps(docs_df, benchmark_df, seeds, min_words)
    return corpus.exclude_documents(docs_df, overlaps_df.select("doc_id").distinct())


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_words: int = 8,
) -> DataFrame:
    """Return each overlap's `doc_id`, `start` and `length` in words, and smallest `item_id`.

    Words are lowercased runs of letters and digits. An item shorter than the window must match in
    full, with at most `short_substitutions` mismatches. Items with fewer than `min_words` words are
    ignored because they could match by chance. Items with a null id are included; passages shared
    by several items are compared once.

    Documents are first prefiltered by seed hash. Only those with a hit are tokenized again, and
    only the words around each hit are passed on for verification.
    """
    if min_words < seeds.window:
        _validate_mask_coverage(seeds.short_masks, min_words, seeds.short_substitutions)
    texts_df = corpus.select_texts(docs_df)
    benchmark_seeds_df = materialize(_benchmark_seeds(benchmark_df, seeds, min_words))
    has_short_items = not benchmark_seeds_df.filter(
        F.col("length") < seeds.window
    ).isEmpty()
    masks = (*seeds.masks, *seeds.short_masks) if has_short_items else seeds.masks
    hashes = F.transform(_tokenize("text"), lambda word: F.xxhash64(word))
    doc_seeds_df = (
        texts_df.select("doc_id", hashes.alias("hashes"))
        .select("doc_id", "hashes", F.explode(_places("hashes")).alias("place"))
        .select(
            "doc_id", "place", F.explode(F.array(*_seed_hashes(masks))).alias("seed")
        )
    )
    hits_df = (
        join_lookup(
            doc_seeds_df,
            benchmark_seeds_df.select("seed").distinct(),
            ["seed"],
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("place", "seed")).alias("hits"))
    )
    candidates_df = materialize(
        join_lookup(texts_df, hits_df, ["doc_id"])
        .select("doc_id", "hits", _tokenize("text").alias("words"))
        .select("doc_id", "words", F.inline("hits"))
        .select("doc_id", "place", "seed", _context_words(seeds).alias("found"))
    )
    return (
        join_lookup(candidates_df, benchmark_seeds_df, ["seed"])
        .withColumn(
            "marks", F.array_join(F.zip_with("found", "expected", _compare_words), "")
        )
        .select(
            "doc_id",
            "length",
            "item_id",
            F.explode(_verified_starts(seeds)).alias("start"),
        )
        .groupBy("doc_id", "start", "length")
        .agg(F.min("item_id").alias("item_id"))
    )


def _benchmark_seeds(
    benchmark_df: DataFrame, seeds: SpacedSeeds, min_words: int
) -> DataFrame:
    """Return each distinct `seed` with its `expected` context words and the `length` to compare."""
    word_count = F.size("words")
    masks = (*seeds.masks, *seeds.short_masks)
    is_short = word_count < seeds.window
    mask_conditions = [~is_short] * len(seeds.masks) + [is_short] * len(
        seeds.short_masks
    )
    valid_seeds = [
        F.when(is_applicable & (F.col("place") + len(mask) <= word_count), seed)
        for mask, is_applicable, seed in zip(
            masks, mask_conditions, _seed_hashes(masks)
        )
    ]
    return (
        benchmark_df.select("item_id", _tokenize("text").alias("words"))
        .filter(word_count >= min_words)
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("place", F.explode(_places("words")))
        .withColumn("seed", F.explode(F.array_compact(F.array(*valid_seeds))))
        .groupBy(
            "seed",
            _context_words(seeds).alias("expected"),
            F.least(word_count, F.lit(seeds.window)).alias("length"),
        )
        .agg(F.min("item_id").alias("item_id"))
    )


def _verified_starts(seeds: SpacedSeeds) -> Column:
    """Return the document offsets of windows around a hit that meet the substitution limit."""
    length = F.col("length")
    is_short = length < seeds.window
    max_substitutions = F.when(is_short, seeds.short_substitutions).otherwise(
        seeds.substitutions
    )

    def is_match(shift: Column) -> Column:
        alignment = F.substring("marks", shift + 1, length)
        return ~alignment.contains("-") & (
            F.length(F.replace(alignment, F.lit("="))) <= max_substitutions
        )

    shifts = F.filter(F.sequence(F.lit(0), F.lit(seeds.reach)), is_match)
    return F.transform(shifts, lambda shift: F.col("place") - seeds.reach + shift)


def _compare_words(found: Column, expected: Column) -> Column:
    """Return `=` for a match, `x` for a mismatch, or `-` for a position outside either text."""
    return F.when(found == expected, "=").when(found != expected, "x").otherwise("-")


def _tokenize(text_column: str) -> Column:
    return F.regexp_extract_all(F.lower(text_column), F.lit(_WORD), 0)


def _places(array_column: str) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(array_column) - 1, F.lit(0)))


def _seed_hashes(masks: Sequence[str]) -> Iterator[Column]:
    """Yield each mask's seed hash, computed from the word `hashes` starting at index `place`."""
    for mask_index, mask in enumerate(masks):
        word_hashes = (
            F.get("hashes", F.col("place") + offset) for offset in _mask_offsets(mask)
        )
        yield F.xxhash64(F.lit(mask_index), *word_hashes)


def _context_words(seeds: SpacedSeeds) -> Column:
    """Return the `words` of all windows that can hold the seed at `place`, padded with nulls."""
    offsets = range(-seeds.reach, seeds.window)
    return F.array(*(F.get("words", F.col("place") + offset) for offset in offsets))
