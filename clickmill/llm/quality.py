"""A quality classifier: logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013), whose L1 regularization leaves most weights at exactly zero.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from clickmill.llm.arrays import Ragged, change_mask, find_runs, sigmoid
from clickmill.llm.batches import make_text_udf, text_slices
from clickmill.llm.samples import Sample, SampleLimits, sample_labelled_texts
from clickmill.llm.text import (
    folded_code_points,
    is_letter_or_digit,
    is_space,
    ngrams,
    row_hashes,
)

NGRAM_WORDS = (1, 2)
HASH_BITS = 20
# Small samples are trained for extra epochs to reach roughly MIN_UPDATES updates.
EPOCHS, MIN_UPDATES = 4, 10_000

_BIAS_INDEX = 1 << HASH_BITS
_REPEAT_TOKEN = 1


@dataclass(frozen=True)
class FtrlParams:
    """FTRL L1/L2 penalties and learning rate, ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized cumulative linearized loss.

        As in the paper, ``z`` accumulates adjusted gradients and ``n`` squared gradients.
        """
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityModel:
    """Sparse logistic regression model storing the nonzero weights and their feature indices."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, computed over the full text.

        Null or empty text is scored using only the bias. A model trained on no examples returns 0.5.
        """
        dense_weights = self._table()
        score_udf = make_text_udf(
            lambda texts: {"score": _score_texts(dense_weights, texts)}, "score double"
        )
        return score_udf(text)["score"]

    def predict(self, texts: list[str]) -> np.ndarray:
        """Compute ``score`` for an in-memory list of texts."""
        return _score_texts(self._table(), texts)

    def _table(self) -> np.ndarray:
        dense_weights = np.zeros(_BIAS_INDEX + 1, np.float32)
        dense_weights[self.features] = self.weights
        return dense_weights


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=8000, text_bytes=16 << 20),
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Fit a model on a sample of the documents whose ``doc_id`` has a ``label`` (0 or 1)."""
    return train(sample_labelled_texts(docs, labels, limits), ftrl)


def train(
    sample: Sample, ftrl: FtrlParams = FtrlParams(), seed: int = 0
) -> QualityModel:
    vectors = []
    for texts in text_slices(sample.texts):
        features, values = vectorize_texts(texts)
        for row_features, row_values in zip(
            features.rows(), features.holding(values).rows()
        ):
            vectors.append(
                (
                    np.append(row_features, np.int32(_BIAS_INDEX)),
                    np.append(row_values, np.float32(1)),
                )
            )

    z = np.zeros(_BIAS_INDEX + 1)
    n = np.zeros(_BIAS_INDEX + 1)
    rng = np.random.default_rng(seed)
    for _ in range(max(EPOCHS, MIN_UPDATES // max(len(vectors), 1))):
        for row in rng.permutation(len(vectors)):
            features, values = vectors[row]
            n_old = n[features]
            weights = ftrl.weights(z[features], n_old)
            gradient = (sigmoid(weights @ values) - sample.labels[row]) * values
            n[features] = n_new = n_old + gradient**2
            z[features] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / ftrl.alpha * weights
            )
    weights = ftrl.weights(z, n)
    return QualityModel(np.flatnonzero(weights), weights[weights != 0])


def vectorize_texts(texts: list[str]) -> tuple[Ragged, np.ndarray]:
    """Return each text's feature indices and values (sqrt of relative frequency, unit L2 norm)."""
    tokens = _tokenize(texts)
    ngram_hashes = [ngrams(tokens, width) for width in NGRAM_WORDS]
    flat_indices = [
        hashes.owners << HASH_BITS | (hashes.values >> (64 - HASH_BITS)).view(np.int64)
        for hashes in ngram_hashes
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = flat_indices >> HASH_BITS
    totals = sum(hashes.sizes for hashes in ngram_hashes)
    features = Ragged(
        (flat_indices % _BIAS_INDEX).astype(np.int32),
        np.bincount(rows, minlength=len(texts)),
    )
    return features, np.sqrt(counts / totals[rows]).astype(np.float32)


def _tokenize(texts: list[str]) -> Ragged:
    """Hash words and symbol runs, replacing consecutive repeats with ``_REPEAT_TOKEN``."""
    codes = folded_code_points(texts)
    space_mask = is_space(codes.values)
    starts, sizes = find_runs(space_mask, is_letter_or_digit(codes.values))
    starts, sizes = starts[~space_mask[starts]], sizes[~space_mask[starts]]
    hashes = row_hashes(Ragged(codes.values[~space_mask], sizes))
    tokens = Ragged(hashes, np.diff(np.searchsorted(starts, codes.offsets)))
    return tokens.holding(
        np.where(change_mask(hashes, tokens.owners), hashes, _REPEAT_TOKEN)
    )


def _score_texts(dense_weights: np.ndarray, texts: list[str]) -> np.ndarray:
    features, values = vectorize_texts(texts)
    products = features.holding(
        dense_weights[features.values] * values.astype(np.float64)
    )
    return sigmoid(products.reduce() + dense_weights[_BIAS_INDEX])
