"""Word-level language identification for mixed text with a linear-chain CRF.

A word's features are its affixes, its character n-grams and its frequency in each language's
lexicon. Learned transition scores use neighbouring words to resolve ambiguous ones.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm import corpus
from tablewarden.llm.arrays import (
    hash_integers,
    parent_indices,
    concat_ranges,
    row_sums,
    run_boundaries,
)
from tablewarden.llm.chain import SequenceBatch
from tablewarden.llm.execution import Columns, map_batches, materialize
from tablewarden.llm.linear import minimise
from tablewarden.llm.words import Words
from tablewarden.operators.relational import top_per_key
from tablewarden.operators.skew import join_lookup

UNDETERMINED = "und"

_AFFIX_LENGTHS = (1, 2, 3, 4)
_MAX_NGRAM_LENGTH = 3
_BUCKETS = 2**16

# Each synthetic training sentence concatenates this many spans of up to this many words.
_SPANS_PER_SENTENCE = 4
_SPAN_WORDS = 12

# Rarer words are excluded from the lexicon, so training also covers out-of-vocabulary words.
_MIN_OCCURRENCES = 3

_WEIGHT_DECAY = 0.3


@dataclass(frozen=True)
class Lexicon:
    words: np.ndarray
    """Word hashes."""
    bands: np.ndarray
    """Frequency band per word and language: 0 if absent, higher if rarer. The last row is all 0."""

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        return self.bands[pd.Index(self.words).get_indexer(hashes.view(np.int64))]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    """Emission weights per hashed feature and language."""
    transitions: np.ndarray
    """Transition log-scores from one language (row) to the next (column)."""

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with its dominant language (`lang_pred`) and word share (`score`).

        Words are runs of letters. Null texts and texts without words get `und` with score 0. Ties
        go to the language that sorts first. Long texts are scored as one sequence, without
        truncation. Ids are deduplicated, null ids are dropped, and no other column is read.
        """

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            words, marginals = self._label(batch["text"])
            expected_counts = words.per_text(marginals)
            predictions = np.array(self.languages, object)[
                expected_counts.argmax(axis=1)
            ]
            predictions[words.counts == 0] = UNDETERMINED
            share = (
                expected_counts.max(axis=1)
                / np.maximum(words.counts, 1)
                * (predictions != UNDETERMINED)
            )
            return {
                "doc_id": batch["doc_id"],
                "lang_pred": predictions,
                "score": share.clip(0, 1),
            }

        schema = "doc_id long, lang_pred string, score double"
        return map_batches(corpus.select_texts(docs), predict_batch, schema)

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return monolingual word spans: `doc_id`, `start`, `length`, `lang` and mean `score`."""

        def extract_spans(batch: pa.RecordBatch) -> Columns:
            words, marginals = self._label(batch["text"])
            labels = marginals.argmax(axis=1)
            boundaries = run_boundaries(words.owners, labels)
            starts = boundaries[:-1]
            lengths = np.diff(boundaries)
            return {
                "doc_id": batch["doc_id"].take(words.owners[starts]),
                "start": concat_ranges(0, words.counts)[starts],
                "length": lengths,
                "lang": np.array(self.languages, object)[labels[starts]],
                "score": np.bincount(parent_indices(lengths), marginals.max(axis=1))
                / lengths,
            }

        schema = "doc_id long, start long, length long, lang string, score double"
        return map_batches(corpus.select_texts(docs), extract_spans, schema)

    def _label(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = Words.of_letters(texts)
        scores = (
            _Features(words, self.lexicon)
            .scores(self.weights)
            .take(words.codes, axis=0)
        )
        return words, SequenceBatch(words.counts).marginals(scores, self.transitions)


def train(
    docs: DataFrame,
    spans_per_language: int = 1000,
    lexicon_size: int = 20_000,
    steps: int = 60,
) -> LanguageModel:
    """Train on documents labelled with one `lang`, skipping those with a null label or no words.

    The lexicon is built from all labelled documents and contains words whose relative frequency in
    a language is at least 1 / `lexicon_size`. The conditional random field is fitted on at most
    `spans_per_language` short spans per language, concatenated into mixed-language sentences.
    Without training data, the model predicts `und` for every text.
    """
    labelled = corpus.select_texts(docs, F.col("lang").cast("string").alias("lang"))
    labelled = labelled.where(F.col("lang").isNotNull())
    spans = _sample_spans(labelled, spans_per_language)
    if not len(spans):
        empty_lexicon = Lexicon(np.empty(0, np.int64), np.zeros((1, 1), np.uint8))
        return LanguageModel(
            (UNDETERMINED,), empty_lexicon, np.zeros((_BUCKETS, 1)), np.zeros((1, 1))
        )
    labels, languages = pd.factorize(spans["lang"].to_pandas(), sort=True)
    lexicon = _build_lexicon(labelled, languages, lexicon_size)
    words = Words.of_letters(spans["text"].combine_chunks())
    sentence_lengths = np.bincount(words.owners // _SPANS_PER_SENTENCE)
    parameters = _fit(words, labels[words.owners], sentence_lengths, lexicon, steps)
    return LanguageModel(tuple(languages), lexicon, *parameters)


class _Features:
    """Hashed features for each vocabulary entry: word-level features and character n-grams."""

    def __init__(self, words: Words, lexicon: Lexicon):
        starts = words.edges[:-1]
        ends = words.edges[1:]
        salts = itertools.count()
        word_features = [
            hash_integers(bands, next(salts))
            for bands in lexicon.look_up(words.hashes).T
        ]
        for affix_length in _AFFIX_LENGTHS:
            length = np.minimum(words.lengths, affix_length)
            word_features.append(words.hasher(starts, starts + length, next(salts)))
            word_features.append(words.hasher(ends - length, ends, next(salts)))
        # Bit-pack each n-gram at 21 bits per code point, zero-padded past the end of the word.
        chars = words.chars.astype(np.uint64)
        ngram, ngram_features = chars, []
        for _ in range(1, _MAX_NGRAM_LENGTH):
            suffix = np.roll(ngram, -1)
            suffix[ends - 1] = 0
            ngram = suffix << 21 | chars
            ngram_features.append(hash_integers(ngram, next(salts)))
        self._lengths = words.lengths
        self._whole, self._grams = (
            [(hashes & (_BUCKETS - 1)).view(np.int64) for hashes in group]
            for group in (word_features, ngram_features)
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores per vocabulary entry and language."""
        word_scores, ngram_scores = (
            sum(weights.take(buckets, axis=0) for buckets in group)
            for group in (self._whole, self._grams)
        )
        return word_scores + row_sums(ngram_scores, self._lengths)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Return the gradient per bucket and language, given the errors per vocabulary entry."""
        char_errors = np.repeat(errors, self._lengths, axis=0)
        rows = np.concatenate(
            [errors] * len(self._whole) + [char_errors] * len(self._grams)
        )
        return _scatter_add(rows, np.concatenate(self._whole + self._grams), _BUCKETS)


def _scatter_add(rows: np.ndarray, indices: np.ndarray, num_rows: int) -> np.ndarray:
    """Sum `rows` into a new matrix at the given row `indices`."""
    return np.column_stack(
        [np.bincount(indices, column, num_rows) for column in rows.T]
    )


def _fit(
    words: Words,
    labels: np.ndarray,
    sentence_lengths: np.ndarray,
    lexicon: Lexicon,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the L2-regularised conditional log-likelihood.

    The loss gradient is the expected minus the observed feature counts, plus weight decay.
    """
    features = _Features(words, lexicon)
    sequences = SequenceBatch(sentence_lengths)
    one_hot = np.eye(lexicon.bands.shape[1])[labels]
    observed_pairs = one_hot[sequences.followers - 1].T @ one_hot[sequences.followers]

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, transitions = np.split(parameters, [_BUCKETS])
        marginals, expected_pairs = sequences.expectations(
            features.scores(weights)[words.codes], transitions
        )
        errors = _scatter_add(marginals - one_hot, words.codes, len(words.lengths))
        grad = np.concatenate(
            [features.gradient(errors), expected_pairs - observed_pairs]
        )
        return grad + _WEIGHT_DECAY * parameters

    initial_params = np.zeros((_BUCKETS + len(observed_pairs), len(observed_pairs)))
    weights, transitions = np.split(
        minimise(compute_gradient, initial_params, steps, rate=0.1), [_BUCKETS]
    )
    return weights.astype(np.float32), transitions


def _sample_spans(labelled: DataFrame, spans_per_language: int) -> pa.Table:
    """Sample spans (`lang`, `text`) from sampled documents, in a deterministic random order."""
    hashed_ids = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
    sampled_ids = top_per_key(
        hashed_ids, ["lang"], ["draw"], spans_per_language, "rank"
    ).select("doc_id")
    word_pattern = r"\p{L}[\p{L}\p{M}]*+"
    span_pattern = F.lit(
        rf"{word_pattern}(?:\P{{L}}++{word_pattern}){{0,{_SPAN_WORDS - 1}}}"
    )
    spans = (
        join_lookup(labelled, sampled_ids, ["doc_id"], "left_semi")
        .select(
            "lang",
            F.explode(F.regexp_extract_all("text", span_pattern, 0)).alias("text"),
        )
        .withColumn("draw", F.xxhash64("text"))
    )
    sample = top_per_key(
        spans.distinct(), ["lang"], ["draw"], spans_per_language, "rank"
    ).toArrow()
    return sample.sort_by([("draw", "ascending"), ("lang", "ascending")])


def _build_lexicon(
    labelled: DataFrame, languages: pd.Index, lexicon_size: int
) -> Lexicon:
    def count_words(batch: pa.RecordBatch) -> Columns:
        words = Words.of_letters(batch["text"])
        labels = languages.get_indexer(batch["lang"].to_pandas())[words.owners]
        packed_keys, counts = np.unique(
            (labels << 32 | words.codes)[labels >= 0], return_counts=True
        )
        hashes = words.hashes[packed_keys & 0xFFFFFFFF].view(np.int64)
        return {"label": packed_keys >> 32, "word": hashes, "count": counts}

    partial_counts = map_batches(
        labelled, count_words, "label int, word long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("label", "word").agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("label").agg(F.sum("count").alias("total"))
    inverse_frequency = F.col("total") / F.col("count")
    entries = (
        join_lookup(counts.where(F.col("count") >= _MIN_OCCURRENCES), totals, ["label"])
        .where(inverse_frequency <= lexicon_size)
        .select(
            "word", "label", (F.floor(F.log(4.0, inverse_frequency)) + 1).alias("band")
        )
        .toArrow()
    )
    hashes, rows = np.unique(np.asarray(entries["word"]), return_inverse=True)
    bands = np.zeros((len(hashes) + 1, len(languages)), np.uint8)
    bands[rows, np.asarray(entries["label"])] = np.asarray(entries["band"])
    return Lexicon(hashes, bands)
