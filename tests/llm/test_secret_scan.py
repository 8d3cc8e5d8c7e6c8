"""Test the secret-scanning automaton against Python's ``re`` module. All credentials are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from farelake.llm import queries
from farelake.llm.automaton import compile_patterns
from farelake.llm.secret_scan import GENERIC_RULES, RULES, find_secrets, redact_secrets
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    collect_sorted,
    random_text,
)

EXAMPLES = {
    "assign": "API_Key' : 'hunter22",
    "access": "AKIA" + "EXAMPLE0" * 2,
    "hex": "0123456789abcdef" * 2,
    "github": "ghp_" + "Xy1" * 12,
    "slack": "xoxb-" + "Made-Up-" * 3,
    "stripe": "sk_live_" + "MadeUp" * 4,
    "google": "AIza" + "Made_Up" * 5,
    "jwt": "eyJ" + "MadeUp" * 2 + ".eyJ" + "MadeUp" * 2 + ".Sig",
    "bearer": "Authorization: Bearer " + "MadeUp" * 3,
    "url_login": "ftp://ada:pw@host",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTWFkZVVw\n-----END RSA PRIVATE KEY-----",
}


def scan_with_regex(text, rules=RULES):
    spans = [
        dict(
            kind=rule.kind,
            start=match.start(),
            value_start=match.start("value"),
            end=match.end(),
        )
        for rule in rules
        for match in re.finditer(
            f"{rule.context}(?P<value>{rule.value})", text or "", re.ASCII
        )
        if len(match["value"]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_automaton_finds_all_match_starts():
    patterns = [
        r"ab*c?",
        r"(?i)a[^b]{2,3}c",
        r"(ab|ba)+\d",
        r"c.\S",
        r"a[b]*1",
        r"(a|b)*c",
    ]
    rng = random.Random(1)
    text = "".join(
        rng.choices(["a", "b", "c", "A", "1", "\n", "b" * 600], [40] * 6 + [1], k=3000)
    )
    automaton = compile_patterns(patterns, find_starts=True)
    start_mask = automaton.accepts[
        automaton.run(np.frombuffer(text.encode(), np.uint8)[::-1])[::-1]
    ]
    for actual, pattern in zip(start_mask.T.tolist(), map(re.compile, patterns)):
        assert actual == [
            bool(pattern.match(text, start)) for start in range(len(text))
        ]


@pytest.mark.parametrize("size", [1, 255, 256, 257, 100_000])
def test_matches_do_not_cross_document_boundaries(size):
    automaton = compile_patterns(["a+b+"], find_starts=True)
    reversed_bytes = np.frombuffer(b"ab" + b"a" * size + b"b" * size, np.uint8)[::-1]
    start_mask = automaton.accepts[automaton.run(reversed_bytes, restarts=[size])[::-1]]
    assert np.flatnonzero(start_mask).tolist() == [0]


def test_equivalent_patterns_minimize_to_same_state_count():
    patterns = ["(a|b)*abb", "(a*b*)*abb", "[ab]*abb|b*abb"]
    assert {len(compile_patterns([pattern]).transitions) for pattern in patterns} == {5}


@pytest.mark.parametrize("pattern", [r"(a)\1", r"a(?=b)", r"^a", r"a+?"])
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError, match="cannot match"):
        compile_patterns([pattern])


def test_spans_match_per_rule_regex_scan(spark):
    rng = random.Random(2)
    examples = list(EXAMPLES.values())
    fragments = [
        "token",
        "PASSWD",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
        "abc",
        "AKIA",
        "\n",
    ]
    parts = examples + [example[:-3] for example in examples] + fragments * 5
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(1500)]
    texts += ["token=token: abcdefgh", "a" * 23, "a" * 23, "token=", "abcdefgh"]
    rows = collect_sorted(
        find_secrets(documents(spark, examples + EDGE_CASE_TEXTS + texts).coalesce(1))
    )
    assert [row["secrets"][0]["kind"] for row in rows[: len(examples)]] == list(
        EXAMPLES
    )
    for row in rows:
        assert row["secrets"] == scan_with_regex(row["text"]), row["text"]


def test_counts_and_digests_match_regex_scan(spark, source_dir):
    def format_spans(spans, start_field="start"):
        return ",".join(
            f"{span['kind']}:{span[start_field]}:{span['end']}" for span in spans
        )

    expected = []
    for doc_id, text in values(
        run_corpus_sql("SELECT doc_id, text FROM documents", source_dir)
    ):
        generic_spans, spans = scan_with_regex(text, GENERIC_RULES), scan_with_regex(
            text
        )
        counts = [
            sum(s["kind"] == kind for s in generic_spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(format_spans(generic_spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                format_spans(spans),
                format_spans(spans, "value_start"),
            )
        )
    assert values(queries.secret_spans(spark, source_dir)) == expected


def test_scans_long_texts_and_secrets_without_truncation(spark):
    texts = [f"é {random_text(1, 600_000)} token=abcxyz", "f" * 30_000]
    for row in collect_sorted(find_secrets(documents(spark, texts))):
        assert row["secrets"] == scan_with_regex(row["text"]) != []


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    texts = [f'é token = "{"a1" * 20}Z" and {EXAMPLES["access"]}', *EDGE_CASE_TEXTS]
    redacted = [
        row["text"] for row in collect_sorted(redact_secrets(documents(spark, texts)))
    ]
    assert redacted == ['é token = "[REDACTED]" and [REDACTED]', *EDGE_CASE_TEXTS]
