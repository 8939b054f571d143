"""Language identification with a linear softmax classifier over averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained with stochastic gradient descent on snippets of varying length so that it also handles short
texts. A holdout set is then used to calibrate when predictions are rejected.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from clickmill.llm.arrays import Ragged, softmax, spans, find_true_runs
from clickmill.llm.batches import make_text_udf, text_slices
from clickmill.llm.samples import Sample, SampleLimits, sample_labelled_texts
from clickmill.llm.text import folded_code_points, is_letter, ngrams, padded_word_chars

UNDETERMINED = "und"
SUBWORD_CHARS = (2, 3, 4)
HASH_BITS, DIMENSIONS = 20, 16
EPOCHS = 2
MIN_STEPS = 400
BATCH_SNIPPETS = 32
LEARNING_RATE = 0.5
MAX_SNIPPET_WORDS = 48
# Hold out one in HOLD_BACK texts per language, then sample CALIBRATION_SNIPPETS from them in total.
HOLD_BACK, CALIBRATION_SNIPPETS = 8, 4000


@dataclass(frozen=True)
class LanguageModel:
    languages: np.ndarray
    # Maps each hash bucket to a row of ``embeddings``. Row 0 is a zero vector for unseen buckets.
    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    # Logits are multiplied by ``sharpness * subword_count ** growth``.
    sharpness: float = 1.0
    growth: float = 0.0
    min_familiarity: float = 0.0

    def identify(self, text: Column | str, min_score: float = 0.5) -> Column:
        """Return a struct of ``language``, its calibrated probability ``score``, and ``rejected``.

        The full text is scored. A prediction is rejected if its score is below ``min_score`` or if
        subword coverage is far lower than for the training languages, e.g. for an unseen script.
        Texts that are null or have no letters are labelled ``und``, scored 0 and rejected, as are
        all texts if the model had no training data.
        """
        schema = "language string, score double, rejected boolean"
        return make_text_udf(lambda texts: self.predict(texts, min_score), schema)(text)

    def predict(
        self, texts: list[str], min_score: float = 0.5
    ) -> dict[str, np.ndarray]:
        """Return the same fields as ``identify`` for in-memory texts."""
        logits, counts, coverage = self._evidence(texts)
        probs = softmax(logits * self.sharpness * counts[:, None] ** self.growth)
        scores = np.where(
            (counts > 0) & (len(self.embeddings) > 1), probs.max(axis=1), 0.0
        )
        return {
            "language": np.where(
                scores > 0, self.languages[probs.argmax(axis=1)], UNDETERMINED
            ),
            "score": scores,
            "rejected": (scores == 0)
            | (scores < min_score)
            | (coverage < self.min_familiarity),
        }

    def _evidence(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, subword count and fraction of in-vocabulary subwords."""
        embedding_sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts, in_vocab_counts = np.zeros((2, len(texts)))
        buckets_by_width, word_counts = _hash_subwords(texts)
        for buckets in buckets_by_width:
            rows = Ragged(
                self.rows[buckets.values], Ragged(buckets.sizes, word_counts).reduce()
            )
            embedding_sums += rows.holding(
                self.embeddings.take(rows.values, axis=0)
            ).reduce()
            in_vocab_counts += rows.holding(rows.values > 0).reduce()
            counts += rows.sizes
        divisor = np.maximum(counts, 1)
        return (
            embedding_sums @ self.weights / divisor[:, None],
            counts,
            in_vocab_counts / divisor,
        )


def fit_language_model(
    docs: DataFrame, limits: SampleLimits = SampleLimits(rows=4000, text_bytes=4 << 20)
) -> LanguageModel:
    """Fit a model on a language-balanced sample of ``text`` with non-null ``lang`` labels."""
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    return train(sample_labelled_texts(docs, labels, limits, balanced=True))


def train(sample: Sample, seed: int = 0) -> LanguageModel:
    has_letters = [any(map(str.isalpha, text)) for text in sample.texts]
    sample, rng = sample.pick(np.flatnonzero(has_letters)), np.random.default_rng(seed)
    if not sample.texts:
        rows = np.zeros(1 << HASH_BITS, np.int32)
        zeros = np.zeros((1, 1), np.float32)
        return LanguageModel(np.array([UNDETERMINED]), rows, zeros, zeros)

    languages, labels, counts = np.unique(
        sample.labels, return_inverse=True, return_counts=True
    )
    sample, language_order = Sample(sample.texts, labels), np.argsort(
        labels, kind="stable"
    )
    is_holdout = spans(1, counts) % HOLD_BACK == 0
    model = _run_gradient_descent(
        languages, _SnippetSampler(sample.pick(language_order[~is_holdout])), rng
    )
    has_holdout = counts.max() >= HOLD_BACK
    return _calibrate(
        model, sample.pick(language_order[is_holdout]) if has_holdout else sample, rng
    )


def _hash_subwords(texts: list[str]) -> tuple[list[Ragged], np.ndarray]:
    """Return each word's subword hash buckets per n-gram width, and each text's word count."""
    code_points = folded_code_points(texts)
    starts, ends = find_true_runs(is_letter(code_points.values))
    words = padded_word_chars(code_points, starts, ends)
    word_counts = np.diff(starts.searchsorted(code_points.offsets))
    hashes_by_width = [ngrams(words, width) for width in SUBWORD_CHARS]
    return [
        hashes.holding(hashes.values >> (32 - HASH_BITS)) for hashes in hashes_by_width
    ], word_counts


class _SnippetSampler:
    """Samples random word spans from labelled texts, with equal probability for each language."""

    def __init__(self, sample: Sample):
        batches = [_hash_subwords(texts) for texts in text_slices(sample.texts)]
        self.words = Ragged.stack(
            [Ragged.side_by_side(buckets_by_width) for buckets_by_width, _ in batches]
        )
        self.word_counts = np.concatenate([counts for _, counts in batches])
        self._offsets = self.words.offsets
        self._labels, self._ends = sample.labels, np.cumsum(self.word_counts)
        weights = (
            self.word_counts
            / np.bincount(sample.labels, self.word_counts)[sample.labels]
        )
        self._chances = weights / weights.sum()

    def draw(self, count: int, rng: np.random.Generator) -> tuple[Ragged, np.ndarray]:
        """Sample ``count`` snippets and return their subword buckets and labels."""
        text_indices = rng.choice(len(self._labels), count, p=self._chances)
        word_counts = self.word_counts[text_indices]
        sizes = np.minimum(
            (MAX_SNIPPET_WORDS ** rng.random(count)).astype(int), word_counts
        )
        ends = self._ends[text_indices] - rng.integers(word_counts - sizes + 1)
        start_offsets = self._offsets[ends - sizes]
        end_offsets = self._offsets[ends]
        buckets = Ragged(
            self.words.values[spans(start_offsets, end_offsets - start_offsets)],
            end_offsets - start_offsets,
        )
        return buckets, self._labels[text_indices]


def _mean_pool(embeddings: np.ndarray, rows: Ragged) -> np.ndarray:
    sums = rows.holding(embeddings.take(rows.values, axis=0)).reduce()
    return sums / rows.sizes[:, None].astype(np.float32)


def _run_gradient_descent(
    languages: np.ndarray, sampler: _SnippetSampler, rng: np.random.Generator
) -> LanguageModel:
    seen = np.zeros(1 << HASH_BITS, bool)
    seen[sampler.words.values] = True
    bucket_to_row = (np.cumsum(seen) * seen).astype(np.int32)
    embeddings = np.zeros((seen.sum() + 1, DIMENSIONS), np.float32)
    weights = rng.standard_normal((DIMENSIONS, len(languages)), np.float32)

    mean_words = MAX_SNIPPET_WORDS / np.log(MAX_SNIPPET_WORDS)
    steps = max(
        MIN_STEPS,
        int(EPOCHS * sampler.word_counts.sum() / (BATCH_SNIPPETS * mean_words)),
    )
    for learning_rate in np.linspace(
        LEARNING_RATE, 0, steps, endpoint=False, dtype=np.float32
    ):
        buckets, labels = sampler.draw(BATCH_SNIPPETS, rng)
        rows = buckets.holding(bucket_to_row[buckets.values])
        hidden = _mean_pool(embeddings, rows)
        errors = softmax(hidden @ weights)
        errors[np.arange(len(labels)), labels] -= 1
        updates = (learning_rate * errors @ weights.T / rows.sizes[:, None]).astype(
            np.float32
        )
        weights -= learning_rate * hidden.T @ errors / len(labels)
        for column, update in zip(embeddings.T, updates.T):
            np.subtract.at(column, rows.values, np.repeat(update, rows.sizes))
    # Reduce the embeddings to at most one dimension per language; the logits are unchanged.
    basis, weights = np.linalg.qr(weights)
    return LanguageModel(languages, bucket_to_row, embeddings @ basis, weights)


def _calibrate(
    model: LanguageModel, sample: Sample, rng: np.random.Generator
) -> LanguageModel:
    """Fit a temperature that decreases with text length, and the minimum subword coverage."""
    buckets, labels = _SnippetSampler(sample).draw(CALIBRATION_SNIPPETS, rng)
    logits = (
        _mean_pool(model.embeddings, buckets.holding(model.rows[buckets.values]))
        @ model.weights
    )

    def compute_log_loss(scaling: tuple[float, float]) -> float:
        probs = softmax(logits * scaling[0] * buckets.sizes[:, None] ** scaling[1])
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-6).mean()

    grid = product(np.geomspace(0.05, 2, 20), np.linspace(0, 0.5, 6))
    logit_scale, length_exponent = min(grid, key=compute_log_loss)
    coverage = np.concatenate(
        [model._evidence(batch)[2] for batch in text_slices(sample.texts)]
    )
    min_coverage = np.quantile(coverage, 0.01) / 2
    return replace(
        model,
        sharpness=logit_scale,
        growth=length_exponent,
        min_familiarity=min_coverage,
    )
