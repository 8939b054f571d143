"""A toxicity classifier that reads every text in overlapping windows of words.

Each word enters a bidirectional gated recurrent network as its own embedding and the pooled
embeddings of its character n-grams, so that unseen inflections and misspellings count too.
Attention pools a window into a logit, and a text is as toxic as its worst window. Since labels mark
whole texts, training moves the worst window of each.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from clickmill.llm import gru
from clickmill.llm.arrays import Ragged, sigmoid, spans, find_true_runs
from clickmill.llm.batches import make_text_udf, text_slices
from clickmill.llm.samples import Sample, SampleLimits, sample_labelled_texts
from clickmill.llm.text import (
    find_words,
    folded_code_points,
    is_letter_or_digit,
    ngrams,
    tokenize_alphanumeric,
    shingles,
    padded_word_chars,
)

WINDOW_WORDS, STRIDE_WORDS = 32, 24
NGRAM_CHARS = (3, 5)
HASH_BITS, EMBEDDING, HIDDEN = 20, 6, 12
# A word or n-gram gets an embedding if it occurs in this many training texts.
MIN_TEXTS = 3
# Standard errors by which a feature's lean toward toxic texts is discounted at the start.
UNCERTAINTY_PENALTY = 1.5
EPOCHS, MIN_STEPS, BATCH_TEXTS = 2, 150, 32
NETWORK_RATE, EMBEDDING_RATE = 0.02, 0.002

_BUCKETS = 1 << HASH_BITS
_BATCH_WINDOWS = 512
_SKETCH_SIZE = 16
_SLICE_BYTES = 1 << 19


class _EncodedTexts(NamedTuple):
    """Texts as indices into their distinct words, and the hash buckets of those words."""

    texts: Ragged
    words: np.ndarray
    char_ngrams: Ragged


class _Windows(NamedTuple):
    """The first word and the number of words of each window, and how many each text has."""

    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    # The row of ``embeddings`` for each hash bucket. Row 0 is zero and stands for the unknown.
    rows: np.ndarray
    embeddings: np.ndarray
    network: gru.Network

    def score(self, text: Column | str) -> Column:
        """A struct: the worst window's ``score``, the number of ``windows``, and ``toxic_windows``.

        The windows cover the whole text. One without words, such as null, is a single blank
        window. A model without examples scores 0.5.
        """
        fields = "score double, windows long, toxic_windows long"
        return make_text_udf(self.predict, fields, _SLICE_BYTES)(text)

    def predict(self, texts: list[str]) -> dict[str, np.ndarray]:
        """The fields of ``score`` for texts in memory."""
        encoded = _encode(texts)
        logits = self._logits(
            encoded, self._vectors(encoded), _build_windows(encoded.texts)
        )
        return {
            "score": sigmoid(logits.reduce(np.maximum).astype(np.float64)),
            "windows": logits.sizes,
            "toxic_windows": logits.holding(logits.values >= 0).reduce(),
        }

    def _vectors(self, encoded: _EncodedTexts) -> np.ndarray:
        """The network's input for each distinct word and, last, for a blank."""
        ngram_rows = encoded.char_ngrams.holding(self.rows[encoded.char_ngrams.values])
        vectors = np.zeros((len(encoded.words) + 1, 2 * EMBEDDING + 1), np.float32)
        vectors[:-1, :EMBEDDING] = self.embeddings.take(
            self.rows[encoded.words], axis=0
        )
        sums = ngram_rows.holding(
            self.embeddings.take(ngram_rows.values, axis=0)
        ).reduce()
        vectors[:-1, EMBEDDING:-1] = sums * _pooling_weights(ngram_rows)
        vectors[:, -1] = 1
        return vectors

    def _logits(
        self, encoded: _EncodedTexts, vectors: np.ndarray, windows: _Windows
    ) -> Ragged:
        logits = np.empty(len(windows.starts), np.float32)
        for first in range(0, len(logits), _BATCH_WINDOWS):
            some = slice(first, first + _BATCH_WINDOWS)
            words, mask = _gather_window_words(encoded, windows, some)
            logits[some] = gru.forward(
                self.network, vectors.take(words, axis=0), mask
            ).logits
        return Ragged(logits, windows.counts)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(rows=6000, text_bytes=16 << 20),
) -> ToxicityModel:
    """Learn from a sample of the documents whose ``doc_id`` has a ``label``, 0 or 1."""
    return train(sample_labelled_texts(docs, labels, bound, balanced=True))


def train(sample: Sample, seed: int = 0) -> ToxicityModel:
    sample = _drop_near_duplicates(sample)
    random = np.random.default_rng(seed)
    network = gru.Network.random(2 * EMBEDDING + 1, HIDDEN, random)
    model = ToxicityModel(*_init_embeddings(sample), network)
    if not sample.texts:
        network.readout[:] = 0
        return model

    optimisers = gru.Adam(network), gru.Adam((model.embeddings,))
    # The rarer label is drawn more often than it occurs, but not as often as the other.
    chances = np.bincount(sample.labels)[sample.labels] ** -0.5
    steps = max(MIN_STEPS, EPOCHS * len(sample.texts) // BATCH_TEXTS)
    for pace in np.linspace(1, 0, steps, endpoint=False).tolist():
        batch = sample.pick(
            random.choice(len(chances), BATCH_TEXTS, p=chances / chances.sum())
        )
        to_network, to_embeddings = _compute_gradients(model, batch)
        optimisers[0].step(to_network, pace * NETWORK_RATE)
        optimisers[1].step((to_embeddings,), pace * EMBEDDING_RATE)
    return model


def _encode(texts: list[str]) -> _EncodedTexts:
    codes = folded_code_points(texts)
    inside = is_letter_or_digit(codes.values)
    hashes = find_words(codes, inside).hashes
    distinct, indices = np.unique(hashes.values, return_inverse=True)
    examples = np.empty(len(distinct), np.int64)
    examples[indices] = np.arange(len(indices))
    starts, ends = find_true_runs(inside)
    spelled = padded_word_chars(codes, starts[examples], ends[examples])
    char_ngrams = Ragged.side_by_side([ngrams(spelled, width) for width in NGRAM_CHARS])
    # Words take the first half of the buckets and character n-grams the second.
    buckets = char_ngrams.holding(_BUCKETS + char_ngrams.values % _BUCKETS)
    return _EncodedTexts(
        hashes.holding(indices), (distinct % _BUCKETS).astype(np.uint32), buckets
    )


def _pooling_weights(char_ngrams: Ragged) -> np.ndarray:
    return np.maximum(char_ngrams.sizes, 1, dtype=np.float32)[:, None] ** -0.5


def _build_windows(texts: Ragged) -> _Windows:
    """A window every ``STRIDE_WORDS``, with the last moved back to end where its text does."""
    slack = np.maximum(texts.sizes - WINDOW_WORDS, 0)
    counts = -(-slack // STRIDE_WORDS) + 1
    starts = np.minimum(spans(0, counts) * STRIDE_WORDS, np.repeat(slack, counts))
    sizes = np.repeat(np.minimum(texts.sizes, WINDOW_WORDS), counts)
    return _Windows(starts + np.repeat(texts.starts, counts), sizes, counts)


def _gather_window_words(
    encoded: _EncodedTexts, windows: _Windows, chosen: slice | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The word at each step of some windows, -1 for a blank, and the steps to attend to."""
    steps = np.arange(WINDOW_WORDS)[:, None]
    filled = steps < windows.sizes[chosen]
    words = np.full(filled.shape, -1)
    words[filled] = encoded.texts.values[(steps + windows.starts[chosen])[filled]]
    return words, filled | (steps == 0)


def _drop_near_duplicates(sample: Sample) -> Sample:
    """Copies of one toxic text would make all its rare words look toxic.

    A text counts as a copy if earlier texts of its label have half of its least shingle hashes.
    """
    parts = (
        shingles(tokenize_alphanumeric(texts).hashes, 3)
        for texts in text_slices(sample.texts)
    )
    sets = (row for part in parts for row in part.distinct().rows())
    seen = set()
    kept = []
    for row, (hashes, label) in enumerate(zip(sets, sample.labels)):
        least = {(label, value) for value in hashes[:_SKETCH_SIZE].tolist()}
        if not least or 2 * len(least & seen) < len(least):
            kept.append(row)
        seen |= least
    return sample.pick(np.array(kept, int))


def _init_embeddings(sample: Sample) -> tuple[np.ndarray, np.ndarray]:
    """Rows and embeddings that start with how surely each feature is commoner in toxic texts.

    A few words in thousands make a text toxic. From random embeddings the network would sooner
    learn its few examples by heart than find those words.
    """
    counts = np.zeros((2, 2 * _BUCKETS), np.int32)
    for label in (0, 1):
        for texts in text_slices(
            sample.pick(np.flatnonzero(sample.labels == label)).texts
        ):
            encoded = _encode(texts)
            used = encoded.texts.distinct()
            spelled = encoded.char_ngrams.take(used.values)
            char_ngrams = Ragged(
                spelled.values, used.holding(spelled.sizes).reduce()
            ).distinct()
            buckets = np.concatenate([encoded.words[used.values], char_ngrams.values])
            np.add.at(counts[label], buckets, np.int32(1))

    known = counts.sum(axis=0) >= MIN_TEXTS
    clean, toxic = counts[:, known] + 1.0
    log_ratio = np.log(toxic / clean * (clean.sum() + 1) / (toxic.sum() + 1))
    embeddings = np.zeros((known.sum() + 1, EMBEDDING), np.float32)
    embeddings[1:, 0] = np.maximum(
        log_ratio - UNCERTAINTY_PENALTY * np.sqrt(1 / toxic + 1 / clean), 0
    )
    return (np.cumsum(known) * known).astype(np.int32), embeddings


def _compute_gradients(
    model: ToxicityModel, batch: Sample
) -> tuple[gru.Network, np.ndarray]:
    """The slopes of the cross-entropy of each text's worst window against the text's label."""
    encoded = _encode(batch.texts)
    vectors = model._vectors(encoded)
    windows = _build_windows(encoded.texts)
    logits = model._logits(encoded, vectors, windows)
    worst = logits.starts + [row.argmax() for row in logits.rows()]
    words, mask = _gather_window_words(encoded, windows, worst)
    run = gru.forward(model.network, vectors[words], mask, trace=True)
    errors = (sigmoid(run.logits) - batch.labels.astype(np.float32)) / len(worst)
    to_network, to_inputs = gru.backward(model.network, run, errors)

    to_inputs = to_inputs[words >= 0]
    words = words[words >= 0]
    char_ngrams = encoded.char_ngrams.take(words)
    to_embeddings = np.zeros_like(model.embeddings)
    to_ngrams = to_inputs[:, EMBEDDING:-1] * _pooling_weights(char_ngrams)
    np.add.at(to_embeddings, model.rows[encoded.words[words]], to_inputs[:, :EMBEDDING])
    np.add.at(
        to_embeddings, model.rows[char_ngrams.values], to_ngrams[char_ngrams.owners]
    )
    to_embeddings[0] = 0
    return to_network, to_embeddings
