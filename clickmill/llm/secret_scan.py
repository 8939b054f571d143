"""Secret detection using fixed regex patterns and formats learned from examples.

A probabilistic automaton is inferred for each kind of labelled credential. Each long token in the
corpus is then scored by the likelihood ratio between the best format and a background model of
ordinary long tokens. This detects a standalone key if similar keys follow ``token =`` elsewhere.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    concat,
    inline,
    lit,
    overlay,
    repeat,
    transform,
    xxhash64,
)

from clickmill.llm.automata import (
    END,
    SYMBOLS,
    Automaton,
    build_bigram_automaton,
    infer_automaton,
)
from clickmill.llm.batches import Batches, to_strings, make_text_udf
from clickmill.llm.workspace import workspace
from clickmill.scratch import materialize

# (regex, minimum secret length) by kind. The secret is the last capture group.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED = "learned"
# Longer labelled values are bulk key material rather than formats, and would bloat the prefix tree.
MAX_EXAMPLE_CHARS = 128
# How far a token's log-likelihood may fall below most of a format's examples, in nats per character.
FIT_MARGIN = 0.5
# Tokens at least this long are always scored; shorter ones only if a learned format is shorter.
LONG_TOKEN_CHARS = 16

# Maximum number of trailing "=" padding characters in Base64.
_PADDING = 2
_TOKENS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"


@dataclass(frozen=True)
class Format:
    """A credential format: its automaton, minimum length and minimum per-character log-likelihood."""

    automaton: Automaton
    min_chars: float
    min_fit: float

    @classmethod
    def infer(cls, values: list[bytes]) -> "Format":
        automaton = infer_automaton(values)
        example_stats = [
            (len(value), automaton.log_likelihood(value) / len(value))
            for value in values
        ]
        min_chars, min_fit = np.quantile(example_stats, 0.02, axis=0, method="lower")
        return cls(automaton, min_chars, min_fit - FIT_MARGIN)

    def log_likelihood(self, value: bytes) -> float:
        score = self.automaton.log_likelihood(value)
        return (
            score
            if len(value) >= self.min_chars and score >= self.min_fit * len(value)
            else -np.inf
        )


@dataclass(frozen=True)
class SecretFormatModel:
    credentials: list[Format]
    ordinary: Automaton

    def log_odds(self, token: str) -> float:
        """Return the best format's log-likelihood ratio for an ASCII token, or -inf if none match."""
        value = token.encode()
        best_score = max(
            (fmt.log_likelihood(value) for fmt in self.credentials), default=-np.inf
        )
        return best_score - self.ordinary.log_likelihood(value)


def scan_secrets(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = 1000,
    min_log_odds: float = 10.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``start``, ``end``, ``kind``).

    Offsets are zero-based code points with exclusive ends. Spans are sorted by start, then by
    ``PATTERNS`` order; a ``learned`` span is never contained in another span. Formats are learned
    from at most ``max_examples`` distinct ``credentials`` (``kind``, ``value``), sampled evenly
    across kinds. ``credentials`` defaults to the pattern matches in ``docs``. An assignment's span
    covers only its value, or starts at the keyword if ``whole_matches`` is set.

    Null or empty text has no spans. Duplicate rows and rows without an ID are scanned as usual,
    other columns are ignored, and empty input produces empty output. Secret values are stored only
    for the duration of the scan.
    """
    with workspace(docs.sparkSession) as store:
        tokens = store(_extract_tokens(docs, LONG_TOKEN_CHARS, whole_matches))
        if credentials is None:
            credentials = tokens.select(inline("matches"))
        model = learn_formats(
            credentials, tokens.select(inline("candidates")), max_examples
        )
        min_chars = min(
            (fmt.min_chars - _PADDING for fmt in model.credentials), default=np.inf
        )
        if min_chars < LONG_TOKEN_CHARS:
            tokens = store(_extract_tokens(docs, int(min_chars), whole_matches))
            model = learn_formats(
                credentials, tokens.select(inline("candidates")), max_examples
            )

        @arrow_udf("array<double>")
        def log_odds(values: pa.Array) -> pa.Array:
            scores = [list(map(model.log_odds, row)) for row in values.to_pylist()]
            return pa.array(scores, pa.list_(pa.float64()))

        scored = tokens.withColumn("log_odds", log_odds("candidates.value"))
        learned_spans = F.filter(
            "candidates", lambda _, index: scored.log_odds[index] >= min_log_odds
        )
        sorted_spans = array_sort(
            concat("matches", learned_spans), lambda a, b: a["start"] - b["start"]
        )
        spans = transform(sorted_spans, lambda span: span.dropFields("value"))
        return materialize(
            scored.select("doc_id", spans.alias("spans")), "secret-spans"
        )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace the characters covered by ``spans`` with asterisks."""

    def mask(masked: Column, span: Column) -> Column:
        asterisks = repeat(lit("*"), span["end"] - span["start"])
        return overlay(masked, asterisks, span["start"] + 1)

    return aggregate(spans, text, mask)


def learn_formats(
    credentials: DataFrame, background: DataFrame, max_examples: int = 1000
) -> SecretFormatModel:
    """Learn formats from labelled ``credentials`` and a background model from ``background.value``."""
    is_valid_example = col("value").rlike(rf"\A[!-~]{{1,{MAX_EXAMPLE_CHARS}}}\z")
    examples = credentials.select("kind", "value").where(is_valid_example).distinct()
    sort_key = (xxhash64("value") / 2.0**64 + 0.5) * col("count")
    sorted_examples = examples.join(examples.groupBy("kind").count(), "kind").orderBy(
        sort_key, "kind", "value"
    )
    by_kind = groupby(
        sorted(sorted_examples.limit(max_examples).collect()), itemgetter(0)
    )
    formats = [
        Format.infer([row.value.encode() for row in rows]) for _, rows in by_kind
    ]

    # Unlabelled secrets would contaminate the background model, so the second pass excludes them.
    tokens = background.select("value").distinct()
    model = None
    for _ in range(2):
        bigrams = tokens.mapInArrow(
            partial(_count_pairs, model), "pair long, count long"
        )
        counts = np.zeros(SYMBOLS**2, np.int64)
        for bigram, count in bigrams.groupBy("pair").sum("count").collect():
            counts[bigram] = count
        model = SecretFormatModel(
            formats, build_bigram_automaton(counts.reshape(SYMBOLS, SYMBOLS))
        )
    return model


def _find_pattern_matches(text: str, whole: bool) -> Iterator[tuple]:
    for kind, (pattern, min_chars) in PATTERNS.items():
        # The assignment regex is the slowest and requires ":" or "=", which most prose lacks.
        if kind != "assign" or ":" in text or "=" in text:
            for match in re.finditer(pattern, text):
                if len(secret := match[match.lastindex]) >= min_chars:
                    yield *match.span(0 if whole else match.lastindex), kind, secret


def _extract_tokens(docs: DataFrame, min_chars: int, whole: bool) -> DataFrame:
    """Extract pattern ``matches``, and ``candidates`` of at least ``min_chars`` excluding padding."""
    tail_pattern = (
        rf"[\w+/.-]{{{min_chars - 2},}}[\w+/-]"
        if min_chars > 1
        else r"(?:[\w+/.-]*[\w+/-])?"
    )
    find_tokens = partial(
        _find_tokens,
        re.compile(rf"(?<![\w+/-])[\w+/-]{tail_pattern}=*", re.ASCII),
        whole,
    )
    tokens = make_text_udf(
        find_tokens, f"matches {_TOKENS_SCHEMA}, candidates {_TOKENS_SCHEMA}"
    )("text")
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def _find_tokens(
    candidate: re.Pattern, whole: bool, texts: list[str]
) -> dict[str, list]:
    matches = [list(_find_pattern_matches(text, whole)) for text in texts]
    candidates = []
    for text, text_matches in zip(texts, matches):
        match_mask = bytearray(len(text))
        for start, end, _, _ in text_matches:
            match_mask[start:end] = b"\1" * (end - start)
        uncovered = (
            token
            for token in candidate.finditer(text)
            if match_mask.find(0, *token.span()) >= 0
        )
        candidates.append([(*token.span(), LEARNED, token[0]) for token in uncovered])
    return {"matches": matches, "candidates": candidates}


def _count_pairs(suspects: SecretFormatModel | None, batches: Batches) -> Batches:
    counts = np.zeros(SYMBOLS**2, np.int64)
    for batch in batches:
        tokens = [
            t
            for t in to_strings(batch["value"])
            if not suspects or suspects.log_odds(t) <= 0
        ]
        joined = "".join(token + chr(END) for token in ["", *tokens]).encode()
        symbols = np.frombuffer(joined, np.uint8).astype(np.int16)
        counts += np.bincount(
            symbols[:-1] * SYMBOLS + symbols[1:], minlength=len(counts)
        )
    yield pa.record_batch({"pair": np.flatnonzero(counts), "count": counts[counts > 0]})
