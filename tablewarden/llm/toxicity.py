"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts, without negatives.

Uses non-negative positive-unlabelled (nnPU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).
The unlabelled data is a mixture with a known fraction of toxic text, the class prior. The risk on
negatives is therefore the risk on unlabelled text minus the prior times the risk on positives.
That estimate only falls below zero through overfitting, so training reverses its gradient whenever
it does.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm import corpus
from tablewarden.llm.arrays import lengths_to_offsets, concat_ranges
from tablewarden.llm.execution import Columns, map_batches, map_partitions
from tablewarden.llm.linear import SPARSE_COLUMNS, SparseRows, minimise, sigmoid
from tablewarden.llm.words import Words

# Terms are whole words plus their prefixes of these lengths, which approximate stemming.
_STEM_LENGTHS = (4, 5, 7)

# Minimum log-likelihood ratio for a term over-represented in toxic texts to become a feature.
_MIN_EVIDENCE = 4.5

# Each task pre-aggregates term counts over this many batches before returning them to Spark.
_BATCHES_PER_AGGREGATION = 16

_WEIGHT_DECAY = 0.01
_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    cues: np.ndarray
    """Hashes of the terms selected as features."""
    weights: np.ndarray
    """One weight per selected term, followed by the text length weight and the bias."""

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with a `score` from 0 to 1 for its full text, in a single pass.

        Null texts and texts without words score 0. Documents are deduplicated by id, rows with a
        null id are dropped, and no other columns are read.
        """
        vocabulary = pd.Index(self.cues)
        weights = self.weights

        def score_batch(batch: pa.RecordBatch) -> Columns:
            words = Words.of_letters(batch["text"])
            probabilities = sigmoid(_extract_features(words, vocabulary).times(weights))
            return {
                "doc_id": batch["doc_id"],
                "score": probabilities * (words.counts > 0),
            }

        return map_batches(
            corpus.select_texts(docs), score_batch, "doc_id long, score double"
        )


def train(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, sample_size: int = 30_000
) -> ToxicityModel:
    """Fit a linear classifier. `prior` is the fraction of toxic texts in `unlabelled`.

    Terms are counted over both full datasets, and those significantly more frequent in toxic texts
    become the features. Their weights are fitted on at most `sample_size` documents from each
    dataset. If either dataset is empty, or the prior is 0 or 1, the model predicts the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1")
    datasets = [corpus.select_texts(toxic), corpus.select_texts(unlabelled)]
    sizes = [texts.count() for texts in datasets]
    bias = math.log(max(prior, 1e-12) / max(1 - prior, 1e-12))
    if 0 in sizes or prior in (0, 1):
        return ToxicityModel(np.empty(0, np.int64), np.array([0, bias]))
    vocabulary = pd.Index(_select_indicative_terms(*datasets, *sizes))

    def sample_features(texts: DataFrame) -> SparseRows:
        def featurize_batch(batch: pa.RecordBatch) -> Columns:
            features = _extract_features(Words.of_letters(batch["text"]), vocabulary)
            return {"doc_id": batch["doc_id"], **features.columns()}

        sample_df = corpus.sample(texts, sample_size)
        table = map_batches(
            sample_df, featurize_batch, f"doc_id long, {SPARSE_COLUMNS}"
        ).toArrow()
        return SparseRows.from_table(table.sort_by("doc_id"))

    positives, unlabelled_sample = map(sample_features, datasets)
    decay = np.append(
        np.full(len(vocabulary) + 1, _WEIGHT_DECAY * prior / positives.height), 0
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            risk_gradient(weights, positives, unlabelled_sample, prior)
            + decay * weights
        )

    initial_weights = np.append(np.zeros(len(vocabulary) + 1), bias)
    return ToxicityModel(
        vocabulary.to_numpy(),
        minimise(compute_gradient, initial_weights, _STEPS, rate=0.1),
    )


def risk_gradient(
    weights: np.ndarray, positives: SparseRows, unlabelled: SparseRows, prior: float
) -> np.ndarray:
    """Return the gradient of the prior-corrected sigmoid risk.

    If the risk on negatives is below zero, return its negated gradient to drive it back to zero.
    """

    def mean_score_and_gradient(features: SparseRows) -> tuple[float, np.ndarray]:
        scores = sigmoid(features.times(weights))
        derivatives = scores * (1 - scores) / features.height
        return scores.mean(), features.transposed_times(derivatives, len(weights))

    positive_score, positive_gradient = mean_score_and_gradient(positives)
    unlabelled_score, unlabelled_gradient = mean_score_and_gradient(unlabelled)
    negative_risk_gradient = unlabelled_gradient - prior * positive_gradient
    if unlabelled_score - prior * positive_score < 0:
        return -negative_risk_gradient
    return negative_risk_gradient - prior * positive_gradient


def _select_indicative_terms(
    toxic: DataFrame, unlabelled: DataFrame, toxic_size: int, unlabelled_size: int
) -> np.ndarray:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_counts in itertools.batched(
            map(_term_counts, batches), _BATCHES_PER_AGGREGATION
        ):
            yield dict(
                pd.concat(batch_counts)
                .groupby("term", sort=False, as_index=False)
                .sum()
            )

    all_docs = toxic.withColumn("is_toxic", F.lit(True)).union(
        unlabelled.select("*", F.lit(False))
    )
    counts = map_partitions(
        all_docs, count_terms, "term long, toxic int, unlabelled int"
    )
    observed = F.sum("toxic")
    expected = (F.sum("unlabelled") + 1) * (toxic_size / unlabelled_size)
    llr = F.when(
        observed > expected, observed * F.log(observed / expected) - observed + expected
    )
    selected_terms = (
        counts.groupBy("term")
        .agg(llr.alias("evidence"))
        .where(F.col("evidence") >= _MIN_EVIDENCE)
        .select("term")
    )
    return np.sort(selected_terms.toArrow()["term"].to_numpy())


def _term_counts(batch: pa.RecordBatch) -> pd.DataFrame:
    """Return each `term` with its `toxic` and `unlabelled` document frequencies in the batch."""
    words = Words.of_letters(batch["text"])
    word_codes, hashes = _extract_terms(words)
    term_ids, terms = pd.factorize(hashes)
    counts = _count_features(words, word_codes, term_ids)
    is_toxic = np.asarray(batch["is_toxic"])[counts.rows]
    toxic_counts, unlabelled_counts = (
        np.bincount(counts.features[mask], minlength=len(terms))
        for mask in (is_toxic, ~is_toxic)
    )
    return pd.DataFrame(
        {"term": terms, "toxic": toxic_counts, "unlabelled": unlabelled_counts}
    )


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word code and hash of every term, ordered by word code."""
    starts, lengths = words.edges[:-1], words.lengths
    stems = (
        words.hasher(starts, starts + lengths.clip(max=n), salt=n)
        for n in _STEM_LENGTHS
    )
    has_term = lengths[:, None] >= (0, *_STEM_LENGTHS)
    return np.nonzero(has_term)[0], np.column_stack([words.hashes, *stems])[
        has_term
    ].view(np.int64)


def _count_features(
    words: Words, word_codes: np.ndarray, features: np.ndarray
) -> SparseRows:
    """Count each feature per text, given parallel arrays sorted by word code."""
    per_code = np.bincount(word_codes, minlength=len(words.lengths))
    per_word = per_code[words.codes]
    occurrences = features[
        concat_ranges(lengths_to_offsets(per_code)[words.codes], per_word)
    ]
    return SparseRows.counting(
        len(words.counts), np.repeat(words.owners, per_word), occurrences
    )


def _extract_features(words: Words, vocabulary: pd.Index) -> SparseRows:
    """Build the feature matrix: log-scaled term counts, log-scaled text length and a bias term."""
    word_codes, hashes = _extract_terms(words)
    term_ids = vocabulary.get_indexer(hashes)
    counts = _count_features(words, word_codes[term_ids >= 0], term_ids[term_ids >= 0])
    text_idx = np.arange(counts.height)
    rows = np.concatenate([counts.rows, text_idx, text_idx])
    features = np.concatenate(
        [
            counts.features,
            np.repeat([len(vocabulary), len(vocabulary) + 1], len(text_idx)),
        ]
    )
    values = np.concatenate(
        [np.log1p(counts.values), np.log1p(words.counts / 100), text_idx * 0 + 1]
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(counts.height, rows[order], features[order], values[order])
