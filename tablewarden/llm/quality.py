"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document. Expectation-maximisation estimates each heuristic's
accuracy from their agreement (Dawid and Skene, 1979), which converts a document's votes into the
probability that it is good. A linear model over hashed features is trained on these soft labels.
"""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm import corpus
from tablewarden.llm.arrays import (
    SpanHasher,
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    hash_integers,
    parent_indices,
)
from tablewarden.llm.execution import Columns, map_batches
from tablewarden.llm.linear import SPARSE_COLUMNS, SparseRows, minimise, sigmoid
from tablewarden.llm.words import CharacterKind, Words

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior and bounds for a labeller's accuracy on bad (row 0) and good (row 1) documents. A heuristic
# detects only some kinds of low-quality text, but rarely flags good text. Without the bounds, an
# all-good or all-bad corpus would still be split into two classes.
_PRIOR_ACCURACY = np.array([[0.5], [0.99]])
_MIN_ACCURACY = np.array([[0.1], [0.9]])
_MAX_ACCURACY = np.array([[0.9], [0.9999]])
_PRIOR_VOTE_COUNT = 10

# Pattern features and word features are each hashed into this many buckets.
_BUCKETS = 2**14

# Down-weight word features relative to patterns so that topic doesn't dominate the score.
_WORD_SCALE = 0.2

_WEIGHT_DECAY = 1e-5


class TextSignals:
    """Word and character statistics for a batch of texts, used by labellers and features."""

    def __init__(self, texts: pa.Array):
        self.words = Words.between_spaces(texts)
        self.hashes = self.words.hashes[self.words.codes]
        self._own_hashes = (
            self.hashes + hash_integers(np.arange(len(texts)))[self.words.owners]
        )

    def characters(self, *kinds: CharacterKind) -> np.ndarray:
        """Count the characters of the given kinds in each word."""
        return self._census[list(kinds)].sum(axis=0).take(self.words.codes)

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        return self.words.per_text(word_values) / np.maximum(self.words.counts, 1)

    def share(
        self,
        kinds: Sequence[CharacterKind],
        total_kinds: Sequence[CharacterKind] = tuple(CharacterKind),
    ) -> np.ndarray:
        """Return each text's ratio of `kinds` characters to `total_kinds` characters."""
        counts, totals = (
            self.words.per_text(self.characters(*kind_group))
            for kind_group in (kinds, total_kinds)
        )
        return counts / np.maximum(totals, 1)

    @functools.cached_property
    def _census(self) -> np.ndarray:
        """Character counts, indexed by character kind and distinct word."""
        vocab_size = len(self.words.lengths)
        flat_indices = self.words.kinds * np.int64(vocab_size) + parent_indices(
            self.words.lengths
        )
        return np.bincount(
            flat_indices, minlength=len(CharacterKind) * vocab_size
        ).reshape(len(CharacterKind), vocab_size)

    @functools.cached_property
    def echoes(self) -> np.ndarray:
        """Boolean mask of words that equal the previous word."""
        return self._own_hashes == _lag(self._own_hashes)

    @functools.cached_property
    def ends_repeated_phrase(self) -> np.ndarray:
        """Boolean mask of words that end a trigram seen earlier in the same text."""
        ngram_hashes = self._own_hashes
        for _ in range(2):
            ngram_hashes = hash_integers(_lag(ngram_hashes)) + self._own_hashes
        is_full_trigram = (
            np.arange(len(ngram_hashes))
            >= lengths_to_offsets(self.words.counts)[self.words.owners] + 2
        )
        return pd.Series(ngram_hashes).duplicated().to_numpy() & is_full_trigram


@dataclass(frozen=True)
class LabellingFunction:
    """Votes good or bad by thresholding a metric; abstains in between and on short texts."""

    name: str
    measure: Callable[[TextSignals], np.ndarray]
    good_up_to: float
    bad_from: float
    min_words: int = 3

    def votes(self, signals: TextSignals) -> np.ndarray:
        values = self.measure(signals)
        is_short = signals.words.counts < self.min_words
        conditions = [is_short, values >= self.bad_from, values <= self.good_up_to]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN).astype(np.int8)


_LETTERS = (CharacterKind.LOWER, CharacterKind.UPPER, CharacterKind.MARK)
_SIGNS = (CharacterKind.STOP, CharacterKind.PUNCTUATION, CharacterKind.SYMBOL)

LABELLERS = (
    LabellingFunction("symbols", lambda s: s.share([CharacterKind.SYMBOL]), 0.02, 0.06),
    LabellingFunction(
        "words with symbols",
        lambda s: s.mean(s.characters(CharacterKind.SYMBOL) > 0),
        0.1,
        0.3,
    ),
    LabellingFunction("signs", lambda s: s.share(_SIGNS), 0.08, 0.2, 8),
    LabellingFunction("not letters", lambda s: 1 - s.share(_LETTERS), 0.1, 0.4, 20),
    LabellingFunction(
        "words without letters",
        lambda s: s.mean(s.characters(*_LETTERS) == 0),
        0.1,
        0.35,
    ),
    LabellingFunction(
        "capitals", lambda s: s.share([CharacterKind.UPPER], _LETTERS), 0.15, 0.5
    ),
    LabellingFunction(
        "piled-up stops",
        lambda s: s.mean(s.characters(CharacterKind.STOP) > 1),
        0.05,
        0.3,
        5,
    ),
    LabellingFunction(
        "no sentences",
        lambda s: s.mean(s.characters(CharacterKind.STOP) == 0),
        0.98,
        0.997,
        80,
    ),
    LabellingFunction("echoed words", lambda s: s.mean(s.echoes), 0.05, 0.3, 5),
    LabellingFunction(
        "repeated phrases", lambda s: s.mean(s.ends_repeated_phrase), 0.2, 0.6, 10
    ),
)


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: np.ndarray
    """Each labeller's accuracy on bad (row 0) and good (row 1) documents."""

    @classmethod
    def estimate(
        cls, votes: np.ndarray, counts: np.ndarray, num_iterations: int = 200
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation, weighting each vote vector by `counts`."""
        model = cls(0.8, np.repeat(_PRIOR_ACCURACY, votes.shape[1], axis=1))
        for _ in range(num_iterations):
            good_counts = counts * model.posterior(votes)
            bad_counts = counts - good_counts
            correct_votes = np.stack(
                [bad_counts @ (votes == BAD), good_counts @ (votes == GOOD)]
            )
            total_votes = np.stack([bad_counts, good_counts]) @ (votes != ABSTAIN)
            accuracies = (correct_votes + _PRIOR_VOTE_COUNT * _PRIOR_ACCURACY) / (
                total_votes + _PRIOR_VOTE_COUNT
            )
            good_share = np.clip(
                (good_counts.sum() + 1) / (counts.sum() + 2), 0.05, 0.95
            )
            model = cls(
                float(good_share), accuracies.clip(_MIN_ACCURACY, _MAX_ACCURACY)
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each vote vector."""
        accuracy_on_bad, accuracy_on_good = self.accuracies
        log_odds = np.log(self.good_share / (1 - self.good_share))
        log_odds = log_odds + (votes == GOOD) @ np.log(
            accuracy_on_good / (1 - accuracy_on_bad)
        )
        return sigmoid(
            log_odds + (votes == BAD) @ np.log((1 - accuracy_on_good) / accuracy_on_bad)
        )


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray
    """One weight per hashed feature, followed by the bias."""

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with a quality `score` from 0 (worst) to 1, in a single pass.

        The full text is scored, and null or blank texts score 0. Duplicate ids are scored once,
        rows with a null id are dropped, and no other columns are read.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            signals = TextSignals(batch["text"])
            probabilities = sigmoid(
                _extract_features(signals).times(self.weights) + self.weights[-1]
            )
            return {
                "doc_id": batch["doc_id"],
                "score": probabilities * (signals.words.counts > 0),
            }

        return map_batches(
            corpus.select_texts(docs), score_batch, "doc_id long, score double"
        )

    def drop_junk(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score at least `threshold`, preserving all columns."""
        return corpus.exclude_documents(
            docs, self.score(docs).where(F.col("score") < threshold)
        )


def train(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLERS,
    sample_size: int = 8000,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on at most `sample_size` of them.

    The label model collects only one count per distinct vote vector to the driver, so at most
    3 ** len(labellers) rows. If there are no documents, the classifier accepts any text with at
    least one word.
    """
    texts_df = corpus.select_texts(docs)

    def apply_labellers(signals: TextSignals) -> pa.Array:
        votes = np.column_stack([labeller.votes(signals) for labeller in labellers])
        return to_list_array(votes.ravel(), np.full(len(votes), len(labellers)))

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return flatten_lists(table["votes"])[0].reshape(-1, len(labellers))

    def build_examples(batch: pa.RecordBatch) -> Columns:
        signals = TextSignals(batch["text"])
        features = _extract_features(signals).columns()
        return {
            "doc_id": batch["doc_id"],
            "votes": apply_labellers(signals),
            **features,
        }

    def label_batch(batch: pa.RecordBatch) -> Columns:
        return {"votes": apply_labellers(TextSignals(batch["text"]))}

    vote_counts = (
        map_batches(texts_df, label_batch, "votes array<byte>")
        .groupBy("votes")
        .count()
        .toArrow()
    )
    label_model = LabelModel.estimate(
        to_vote_matrix(vote_counts), np.asarray(vote_counts["count"])
    )
    schema = f"doc_id long, votes array<byte>, {SPARSE_COLUMNS}"
    sample = map_batches(corpus.sample(texts_df, sample_size), build_examples, schema)
    sample = sample.where("size(features) > 0").toArrow().sort_by("doc_id")
    weights = _fit_logistic_regression(
        SparseRows.from_table(sample), label_model.posterior(to_vote_matrix(sample))
    )
    return QualityModel(label_model, weights)


def _fit_logistic_regression(features: SparseRows, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on soft labels and return its weights."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (sigmoid(features.times(weights) + weights[-1]) - targets) / max(
            features.height, 1
        )
        weight_gradient = (
            features.transposed_times(errors, 2 * _BUCKETS)
            + _WEIGHT_DECAY * weights[:-1]
        )
        return np.append(weight_gradient, errors.sum())

    return minimise(
        compute_gradient, np.append(np.zeros(2 * _BUCKETS), 1), steps=100, rate=0.3
    )


def _extract_features(signals: TextSignals) -> SparseRows:
    """Return hashed features for each text, weighted by sqrt(feature count / word count).

    Each word yields three features: the word, its pattern, and the bigram of the previous word's
    shape and its own. A shape is a sequence of character kinds; a pattern adds repetition flags.
    """
    words = signals.words
    is_run_start = words.kinds != _lag(words.kinds)
    is_run_start[words.edges[:-1]] = True
    # Include the second character of a run to distinguish "I" from "IT" and "!" from "!!".
    shape_mask = is_run_start | _lag(is_run_start) & (
        words.kinds != CharacterKind.LOWER
    )
    offsets = lengths_to_offsets(shape_mask)[words.edges]
    shapes = SpanHasher(hash_integers(words.kinds[shape_mask]))(
        offsets[:-1], offsets[1:]
    )[words.codes]
    prev_shapes = _lag(shapes) * (words.owners == _lag(words.owners))
    patterns = shapes + signals.echoes + signals.ends_repeated_phrase * np.uint64(2)
    features = [
        hash_integers(patterns) % _BUCKETS,
        hash_integers(shapes + hash_integers(prev_shapes)) % _BUCKETS,
    ]
    features.append(_BUCKETS + signals.hashes % _BUCKETS)
    row_indices = np.tile(words.owners, len(features))
    counts = SparseRows.counting(
        len(words.counts), row_indices, np.concatenate(features)
    )
    scale = np.where(counts.features < _BUCKETS, 1, _WORD_SCALE)
    values = scale * np.sqrt(counts.values / words.counts[counts.rows])
    return SparseRows(counts.height, counts.rows, counts.features, values)


def _lag(values: np.ndarray) -> np.ndarray:
    """Shift the values right by one position, filling the first with zero."""
    return np.concatenate([np.zeros_like(values[:1]), values[:-1]])
