"""Tests for secret scanning. All credentials are synthetic, and random ones use a fixed seed."""

import hashlib
import re
import string
from math import exp
from random import Random

import pytest

from clickmill.llm.automata import infer_automaton
from clickmill.llm.queries import document_secrets
from clickmill.llm.secret_scan import redact, scan_secrets
from tests.llm.corpus import TextGenerator, documents, make_edge_case_documents
from tests.support import make_df, read_rows, collect_sorted_rows

CREDENTIAL_SCHEMA = "kind string, value string"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def make_fake_secret(
    rng, prefix="demo_", alphabet=string.ascii_letters + string.digits, size=28
):
    return prefix + "".join(rng.choices(alphabet, k=size))


def find_regex_spans(text, whole=False):
    matches = [
        (
            start := match.start(0 if whole else group),
            priority,
            f"{kind}:{start}:{match.end(group)}",
        )
        for priority, (kind, pattern, flags, group, min_length) in enumerate(
            [
                ("assign", ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE, 2, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 0, 20),
                ("hex", "[0-9a-f]+", 0, 0, 24),
            ]
        )
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def format_spans(spans):
    return [f"{kind}:{start}:{end}" for start, end, kind in spans]


def test_state_merging_preserves_prefix_and_collapses_random_suffix_into_loop():
    rng = Random(0)

    automaton = infer_automaton([make_fake_secret(rng).encode() for _ in range(300)])

    unseen_secret = make_fake_secret(rng)
    log_likelihood = automaton.log_likelihood(unseen_secret.encode())
    assert len(automaton.successors) <= 12
    assert log_likelihood > automaton.log_likelihood(unseen_secret[::-1].encode()) + 20
    assert all(
        sum(map(exp, log_probs)) == pytest.approx(1)
        for log_probs in automaton.log_chances
    )


def test_state_merging_recovers_known_automaton():
    rng = Random(0)
    samples = []
    for _ in range(2000):
        samples.append(b"")
        while rng.random() < 0.6:
            samples[-1] += b"+-"

    automaton = infer_automaton(samples)

    assert len(automaton.successors) == 2
    assert exp(automaton.log_likelihood(b"+-+-")) == pytest.approx(
        0.6 * 0.6 * 0.4, abs=0.01
    )


def test_patterns_respect_min_length_case_sensitivity_and_order(spark):
    texts = [
        f"😀 token = \"{'a1' * 12}\" and {'b' * 23} and AKIA{'7' * 24}",
        f"API_KEY':abcdef passwd=abcde apikey:AKIA{'X' * 16} AKIA{'X' * 15}",
        "ſecret=abcdefgh toKen=abcdefgh token\t=abcdefgh secret=token=abcdef token=token: abcdef",
    ]

    regex_only_df = scan_secrets(
        documents(spark, texts), make_df(spark, CREDENTIAL_SCHEMA, [])
    )

    actual = [format_spans(spans) for _, spans in collect_sorted_rows(regex_only_df)]
    assert actual == [find_regex_spans(text) for text in texts]
    assert actual[0] == ["assign:11:35", "hex:11:35", "access:69:97", "hex:73:97"]


@pytest.mark.parametrize(
    "labelled", [False, True], ids=["from assignments", "from a table"]
)
def test_detects_standalone_key_by_learned_format(spark, labelled):
    rng = Random(1)
    generator = TextGenerator(syllables="ba de ki lo mu na pe ri so tu")
    training_keys, standalone_keys = (
        [make_fake_secret(rng) for _ in range(count)] for count in (60, 10)
    )
    benign_tokens = [
        separator.join(generator.words(5)) for separator in "-_/." for _ in range(20)
    ]
    benign_tokens += [
        make_fake_secret(rng, "", string.digits, 16),
        "demo_" + "".join(generator.words(5)),
    ]
    texts = [f"Use {token}." for token in standalone_keys + benign_tokens]
    credentials_df = make_df(
        spark, CREDENTIAL_SCHEMA, [("demo", key) for key in training_keys]
    )
    if not labelled:
        texts = texts + [f"token={key}" for key in training_keys]
        credentials_df = None
    docs_df = documents(spark, texts)

    scanned_df = docs_df.join(scan_secrets(docs_df, credentials_df), "doc_id")

    redacted = [
        text
        for _, text in collect_sorted_rows(
            scanned_df.select("doc_id", redact("text", "spans"))
        )
    ]
    assert redacted[: len(standalone_keys)] == [f"Use {'*' * 33}."] * len(
        standalone_keys
    )
    assert redacted[len(standalone_keys) :][: len(benign_tokens)] == [
        f"Use {token}." for token in benign_tokens
    ]


@pytest.mark.parametrize(
    "alphabet, size",
    [(string.ascii_uppercase + string.digits, 8), ("0123456789abcdef", 24)],
    ids=["short", "around a hex run"],
)
def test_detects_full_span_of_standalone_key(spark, alphabet, size):
    rng = Random(2)
    generator = TextGenerator(syllables="ba de ki lo mu na pe ri so tu")
    keys = [make_fake_secret(rng, alphabet=alphabet, size=size) for _ in range(70)]
    benign_texts = [f"Use {'_'.join(generator.words(3))}." for _ in range(60)]
    texts = (
        [f"Use {key}." for key in keys[:10]]
        + benign_texts
        + [f"token={key}" for key in keys[10:]]
    )
    docs_df = documents(spark, texts)

    scanned_df = docs_df.join(scan_secrets(docs_df), "doc_id")

    redacted = [
        text
        for _, text in collect_sorted_rows(
            scanned_df.select("doc_id", redact("text", "spans"))
        )
    ]
    assert redacted[:70] == [f"Use {'*' * len(keys[0])}."] * 10 + benign_texts


def test_handles_edge_case_rows_and_very_long_text(spark):
    result_df = scan_secrets(
        make_edge_case_documents(spark, "x" * 1_000_000 + " secret: " + "z" * 5000)
    )

    span = (1_000_009, 1_005_009, "assign")
    assert collect_sorted_rows(result_df) == [
        (None, [span]),
        *((doc_id, []) for doc_id in (1, 2, 3)),
        *[(4, [span]), (4, [span]), (5, []), (5, [span])],
    ]


def test_empty_table_has_no_secrets(spark):
    assert collect_sorted_rows(scan_secrets(documents(spark, []))) == []


def test_document_secrets_match_regex_reference(spark, medium_store):
    expected = []
    for row in read_rows(medium_store, "documents"):
        spans = ",".join(find_regex_spans(row["text"], whole=True))
        counts = map(spans.count, ("assign", "access", "hex"))
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )

    actual = collect_sorted_rows(
        document_secrets(spark, medium_store).drop("n_learned")
    )

    assert actual == sorted(expected)
    assert any(row[-1] for row in actual)


def test_digest_uses_assignment_span_starting_at_keyword(spark, tmp_path):
    texts = [f"😀 Token = '{'a1' * 12}' passwd=short", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    actual = collect_sorted_rows(
        document_secrets(spark, str(tmp_path)).drop("n_learned")
    )

    spans = "assign:2:35,hex:11:35"
    assert actual == [
        (0, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
