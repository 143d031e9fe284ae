"""Tests for secret scanning. All credentials are fake, and most are randomly generated."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.automata import BYTE_TO_SYMBOL, infer_automaton
from rollbook.llm.secret_scan import fit_scanner, redact_secrets
from tests.helpers import row_multiset, make_df, listed
from tests.llm.corpus import documents, edge_case_rows, stored, with_conflicting_columns

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_spans_with_regex(text: str | None, group: int = 2) -> list[tuple]:
    text = text or ""
    spans = [
        ("assign", *m.span(group), 12)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
    ]
    spans += [("access", *m.span(), 18) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    spans += [("hex", *m.span(), 16) for m in re.finditer("[0-9a-f]+", text)]
    return sorted(
        (
            (kind, start, end)
            for kind, start, end, min_len in spans
            if end - start >= min_len
        ),
        key=lambda s: s[1],
    )


def fake_api_key(seed: int) -> str:
    return "demo_" + "".join(
        random.Random(seed).choices(string.ascii_letters + "0123456789", k=24)
    )


def scan_texts(scanner, texts) -> list[list[tuple]]:
    rows = documents(enumerate(texts)).select("doc_id", scanner.spans()).collect()
    return [list(map(tuple, spans)) for _, spans in sorted(rows)]


def test_state_merging_preserves_prefix_and_generalizes_suffix():
    def log_likelihood(text: str) -> float:
        symbols = np.frombuffer(text.encode().translate(BYTE_TO_SYMBOL), np.uint8)
        return automaton.log_likelihood(symbols, np.array([0]), np.array([len(text)]))[
            0
        ]

    automaton = infer_automaton(map(fake_api_key, range(300)))
    unseen_key = fake_api_key(-1000)
    assert 6 <= len(automaton.next_state) < 40
    assert np.exp(automaton.log_probability).sum(axis=1) == pytest.approx(1)
    assert log_likelihood(unseen_key) > -24 * np.log(62) - 10
    assert (
        log_likelihood(unseen_key)
        > log_likelihood(unseen_key.replace("demo", "fast")) + 20
    )


def test_batch_scoring_matches_sequential_scoring_for_varying_lengths():
    def score_sequentially(text: str) -> float:
        state, total = 0, 0.0
        for symbol in f"{text} ".encode().translate(BYTE_TO_SYMBOL):
            total += automaton.log_probability[state, symbol]
            state = automaton.next_state[state, symbol]
        return total

    automaton = infer_automaton(map(fake_api_key, range(50)))
    text = fake_api_key(99) * 40
    symbols = np.frombuffer(text.encode().translate(BYTE_TO_SYMBOL), np.uint8)
    ends = np.array([12, 1000, 256, 0, 257, 29])
    actual = automaton.log_likelihood(symbols, np.zeros_like(ends), ends)
    assert actual == pytest.approx([score_sequentially(text[:end]) for end in ends])


def test_patterns_match_leftmost_and_drop_short_values():
    rng = random.Random(0)
    parts = [
        "token",
        "PassWd",
        "api_key",
        "apiKEY",
        "toKen",
        "ſecret",
        "AKIA",
        "AKIA0Z",
    ]
    parts += [*"=:'\" \né🙂", "= ", "abc123def", "0123456", "XYZ9876", "+/_.-"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    texts += [text for _, text in edge_case_rows()] + [
        "token=token: abcdefghijklm",
        "x" + "0" * 50_000,
    ]
    assert scan_texts(fit_scanner(documents([])), texts) == list(
        map(find_spans_with_regex, texts)
    )


def test_detects_held_out_credentials_of_learned_format_in_prose(small_dir):
    rows = stored(small_dir, "documents", "doc_id text")
    examples = [("demo", fake_api_key(n)) for n in range(100)]
    examples += [("demo", None), (None, "x" * 20), ("demo", "not a credential")]
    scanner = fit_scanner(
        documents(rows), make_df("kind string, value string", examples)
    )
    clean_texts = [text for _, text in rows if not re.search(r"\d", text)]
    texts_with_secrets = [
        f"{text} é {fake_api_key(1000 + n)}." for n, text in enumerate(clean_texts)
    ]
    expected = [
        [("learned", len(text) - 30, len(text) - 1)] for text in texts_with_secrets
    ]
    assert (
        len(clean_texts) > 100 and scan_texts(scanner, texts_with_secrets) == expected
    )


def test_redaction_changes_only_the_credentials():
    text_with_secrets = f'é token = "{"0a" * 10}" and {"1" * 16}'
    rows = [
        (1, text_with_secrets, 0),
        (1, text_with_secrets, 0),
        (2, "token = short", 0),
        (None, None, None),
    ]
    input_df = with_conflicting_columns(
        make_df("doc_id bigint, text string, n_chars bigint", rows)
    )
    redacted_df = redact_secrets(input_df, fit_scanner(input_df))
    expected = 'é token = "[REDACTED]" and [REDACTED]'
    assert redacted_df.dtypes == input_df.dtypes
    assert row_multiset(redacted_df, "doc_id text n_chars") == Counter(
        [(1, expected, len(expected))] * 2 + rows[2:]
    )
    assert redact_secrets(documents([]), fit_scanner(documents([]))).collect() == []


def test_secrets_query_starts_assignment_spans_at_keyword(spark, tmp_path):
    cases = [
        (f'🙂 Token = "{"0a" * 8}"', (1, 0, 1), "assign:2:27,hex:11:27"),
        (f"APIKEY':AKIA{'Z' * 14}", (1, 1, 0), "assign:0:26,access:8:26"),
        ("passwd=short", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    input_df = documents(enumerate(text for text, _, _ in cases))
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(listed(queries.document_secrets(spark, str(tmp_path)))) == [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]


def test_secrets_query_returns_hash_of_pattern_spans(spark, data_dir):
    texts = dict(stored(data_dir, "documents", "doc_id text"))
    results = listed(queries.document_secrets(spark, data_dir))
    assert len(results) == len(texts)
    for doc_id, *counts, digest, spans in results:
        expected_spans = find_spans_with_regex(texts[doc_id], group=0)
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        ]
        assert counts == [
            sum(s[0] == kind for s in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
        assert not spans or re.search(r"\d", texts[doc_id])
