"""Detect and redact credentials using fixed regex patterns and formats learned from examples.

The patterns match credentials with a recognizable keyword, prefix or shape. Labelled credentials,
by default the pattern matches in the corpus, are used to train one automaton per kind (see
``automata``). Each long token is scored by the likelihood ratio of the best-matching format to a
background model of the corpus's long tokens. This detects credentials of a known format even when
no pattern matches them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    struct,
    when,
)

from rollbook.llm import arrays, tasks
from rollbook.llm.automata import (
    ALPHABET,
    END,
    BYTE_TO_SYMBOL,
    Automaton,
    infer_automaton,
)
from rollbook.llm.texts import Characters, find_class_runs

LEARNED_KIND = "learned"

# Maps each kind to its regex, whose last group is the credential, and the minimum credential length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

MAX_KINDS = 64

_MIN_CANDIDATE_LENGTH = 12
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """Learned credential formats and a background character bigram model of long tokens."""

    formats: dict[str, Automaton]
    background: np.ndarray
    min_log_odds: float

    def spans(self, text: Column | str = "text", whole_matches: bool = False) -> Column:
        """Return an array of structs with ``kind`` and code point offsets ``start`` and ``end``.

        Includes the leftmost matches of each of ``PATTERNS``, which may overlap across kinds, plus
        a ``learned`` span for each token they do not fully cover whose log odds are at least
        ``min_log_odds``. Spans are sorted by start, then by kind in that order. A null or empty
        text has no spans, and long texts are never truncated.

        By default a span covers only the credential. With ``whole_matches`` it covers the full
        regex match, so the span of an assignment starts at its keyword.
        """

        def scan(texts: pa.Array) -> pa.Array:
            return pa.array(self._scan(texts, whole_matches), pa.list_(_SPAN_TYPE))

        return_type = "array<struct<kind string, start bigint, end bigint>>"
        return tasks.make_text_udf(scan, return_type)(tasks.sanitize_text(text))

    def redacted(
        self, text: Column | str = "text", placeholder: str = "[REDACTED]"
    ) -> Column:
        """Replace each merged credential span with ``placeholder``. Nulls are preserved."""

        def redact(texts: pa.Array) -> pa.Array:
            spans_by_row = self._scan(texts.fill_null(""))
            redacted_texts = [
                _replace_spans(texts[row].as_py(), spans, placeholder)
                for row, spans in enumerate(spans_by_row)
                if spans
            ]
            has_spans = list(map(bool, spans_by_row))
            return pc.replace_with_mask(
                texts, has_spans, pa.array(redacted_texts, texts.type)
            )

        return tasks.make_text_udf(redact, "string")(make_valid_utf8(text))

    def _scan(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        spans_by_row = _find_pattern_spans(texts, whole_matches)
        symbols, bounds, start, end = _find_candidate_tokens(texts)
        best_score = np.full(len(start), -np.inf)
        for automaton in self.formats.values():
            best_score = np.maximum(
                best_score, automaton.log_likelihood(symbols, start, end)
            )
        token_idx, bigram_ids = _extract_bigrams(symbols, start, end)
        log_odds = best_score - np.bincount(
            token_idx, self.background.take(bigram_ids), len(start)
        )

        hits = np.flatnonzero(log_odds >= self.min_log_odds)
        rows = np.searchsorted(bounds, start[hits], "right") - 1
        for row in np.unique(rows).tolist():
            text = Characters(texts[row : row + 1])
            row_hits = hits[rows == row]
            covered = np.zeros(len(text.points), bool)
            for _, span_start, span_end in spans_by_row[row]:
                covered[span_start:span_end] = True
            offsets = np.searchsorted(
                text.byte_at, np.stack([start[row_hits], end[row_hits]]) - bounds[row]
            )
            spans_by_row[row] += [
                (LEARNED_KIND, a, b)
                for a, b in offsets.T.tolist()
                if not covered[a:b].all()
            ]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def fit_scanner(
    documents: DataFrame,
    credentials: DataFrame | None = None,
    examples_per_kind: int = 1_000,
    max_example_length: int = 200,
    min_log_odds: float = 14.0,
) -> SecretScanner:
    """Learn credential formats and fit a background token model on the ``text`` column.

    ``credentials`` has ``kind`` and ``value`` columns and defaults to the matches of ``PATTERNS``
    in the documents. Each kind is trained on at most ``examples_per_kind`` distinct values, sampled
    by hash from those with at most ``max_example_length`` characters, all in ``ALPHABET``. Nulls
    are skipped. With no examples, the scanner only reports pattern matches. Raises ``ValueError``
    if there are more than ``MAX_KINDS`` kinds.
    """
    observations = tasks.map_partitions(
        documents.select(tasks.sanitize_text().alias("text")),
        _extract_matches_and_bigrams,
        "kind string, value string, bigram bigint, count bigint",
    )
    observations = tasks.settle(observations)
    totals = (
        observations.dropna(subset="bigram").groupBy("bigram").sum("count").toArrow()
    )
    counts = np.ones((END + 1, END + 1))
    counts.flat[totals[0].to_numpy()] += totals[1].to_numpy()

    labelled = observations if credentials is None else credentials
    examples = _collect_examples(labelled, examples_per_kind, max_example_length)
    formats = {
        kind: infer_automaton(sorted(values))
        for kind, values in sorted(examples.items())
    }
    return SecretScanner(
        formats, np.log(counts / counts.sum(axis=1, keepdims=True)), min_log_odds
    )


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner, length_column: str = "n_chars"
) -> DataFrame:
    """Redact ``text`` in every row, updating ``length_column`` (if present) for changed rows.

    Rows are scanned independently, including duplicates. All other columns pass through unchanged.
    """
    rows = documents.select(struct("*").alias("row"), scanner.redacted().alias("text"))
    row = col("row").withField("text", col("text"))
    if length_column in documents.columns:
        length = F.length("text").cast(documents.schema[length_column].dataType)
        row = row.withField(length_column, length)
    is_changed = col("text") != col("row.text")
    return rows.select(when(is_changed, row).otherwise(col("row")).alias("row")).select(
        "row.*"
    )


def _collect_examples(
    credentials: DataFrame, max_per_kind: int, max_length: int
) -> dict[str, list[str]]:
    # Candidate tokens exclude padding and surrounding periods, so trim the examples to match.
    values = credentials.select(
        "kind", btrim("value", lit(".=")).alias("value")
    ).dropna()
    is_valid = col("value").rlike(rf"\A[{re.escape(ALPHABET)}]{{1,{max_length}}}\z")
    valid_values = values.filter(is_valid).distinct()
    kind_counts = valid_values.groupBy("kind").count().take(MAX_KINDS + 1)
    if len(kind_counts) > MAX_KINDS:
        raise ValueError(f"A scanner learns at most {MAX_KINDS} kinds of credentials.")
    examples = defaultdict(list)
    if kind_counts:
        # Collect about twice the sample size to the driver, then keep the lowest hashes.
        kinds, fractions = zip(
            *((kind, 2 * max_per_kind / count) for kind, count in kind_counts)
        )
        fraction = map_from_arrays(lit(list(kinds)), lit(list(fractions)))[col("kind")]
        hashed = valid_values.select(tasks.draw("value").alias("draw"), "kind", "value")
        for _, kind, value in sorted(hashed.filter(col("draw") < fraction).collect()):
            examples[kind].append(value)
    return {kind: values[:max_per_kind] for kind, values in examples.items()}


def _extract_matches_and_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    """Yield one row per pattern match, followed by the bigram counts of the candidate tokens."""
    counts = np.zeros((END + 1) ** 2, np.int64)
    for batch in batches:
        for texts in (
            batch["text"][part] for part in tasks.iter_text_slices(batch["text"])
        ):
            symbols, _, start, end = _find_candidate_tokens(texts)
            counts += np.bincount(
                _extract_bigrams(symbols, start, end)[1], minlength=len(counts)
            )
            matches = [
                (kind, match[1]) for _, kind, match in _iter_pattern_matches(texts)
            ]
            kinds, values = map(list, zip(*matches)) if matches else ([], [])
            nulls = pa.nulls(len(matches))
            yield {"kind": kinds, "value": values, "bigram": nulls, "count": nulls}
    bigram_ids = np.flatnonzero(counts)
    nulls = pa.nulls(len(bigram_ids))
    yield {
        "kind": nulls,
        "value": nulls,
        "bigram": bigram_ids,
        "count": counts[bigram_ids],
    }


def _iter_pattern_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match[str]]]:
    """Yield (row, kind, match) for each credential. A fast Arrow prefilter skips most texts."""
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            yield from (
                (row, kind, match) for match in matches if len(match[1]) >= min_length
            )


def _find_pattern_spans(texts: pa.Array, whole_matches: bool) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for row, kind, match in _iter_pattern_matches(texts):
        spans_by_row[row].append((kind, *match.span(0 if whole_matches else 1)))
    return spans_by_row


def _find_candidate_tokens(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' bytes as symbols, the text bounds, and each long token's start and end.

    A period is part of a token only when it lies between two other token characters.
    """
    data, bounds = arrays.byte_view(texts)
    symbols = np.frombuffer(data.tobytes().translate(BYTE_TO_SYMBOL), np.uint8)
    is_dot = data == ord(".")
    in_token = (symbols != END) & ~is_dot
    adjacent = np.ones(len(data) + 1, bool)
    adjacent[bounds] = False
    in_token[1:-1] |= (
        is_dot[1:-1] & in_token[:-2] & in_token[2:] & adjacent[1:-2] & adjacent[2:-1]
    )
    start, end = find_class_runs(in_token, bounds)
    is_candidate = end - start >= _MIN_CANDIDATE_LENGTH
    return symbols, bounds, start[is_candidate], end[is_candidate]


def _extract_bigrams(
    symbols: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the token index and id of each bigram, padding every token with END on both sides."""
    lengths = end - start
    padded = np.insert(
        symbols[arrays.concat_ranges(start, lengths)],
        arrays.lengths_to_offsets(lengths),
        END,
    )
    return (
        arrays.group_indices(lengths + 1),
        padded[:-1].astype(np.int64) * (END + 1) + padded[1:],
    )


def _replace_spans(text: str, spans: list[Span], placeholder: str) -> str:
    segments, prev_end = [], -1
    for _, start, end in spans:
        if start > prev_end:
            segments.append(text[max(prev_end, 0) : start])
        prev_end = max(prev_end, end)
    return placeholder.join([*segments, text[prev_end:]])
