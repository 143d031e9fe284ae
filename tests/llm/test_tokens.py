"""Tests for encoding, packing and section token counts against full-text tokenization."""

from __future__ import annotations

import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rollbook.llm import queries
from rollbook.llm.encoding import Encoder, read_tokenizer
from rollbook.llm.packing import (
    AttentionCost,
    assemble_sequences,
    balance,
    pack_documents,
)
from rollbook.llm.texts import Characters
from rollbook.llm.token_counts import (
    BoundaryPolicy,
    count_section_tokens,
    concat_fields,
)
from tests.helpers import row_multiset, make_df, listed
from tests.llm.corpus import documents, edge_case_rows, random_text, stored

WORD_TOKENIZER = read_tokenizer(queries.TRAINING_TOKENIZER)
BYTE_TOKENIZER = read_tokenizer(queries.COUNTING_TOKENIZER)
SECTIONS_SCHEMA = (
    "doc_id bigint, text string, parts array<struct<name string, start int, end int>>"
)

FRAGMENTS = [
    *"aZéΣİß漢🙂7.,'<|> \n\t\r\v\x1c\x85  　̸́\x00",
    *["'s", "'LL", "word", "  ", "\n\n", "<|endoftext|>"],
]


def with_prefix_space(definition: str) -> str:
    config = json.loads(definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    return json.dumps(config)


@pytest.mark.parametrize(
    "definition",
    [WORD_TOKENIZER, BYTE_TOKENIZER, with_prefix_space(BYTE_TOKENIZER)],
    ids=["words", "bytes", "uncut"],
)
def test_cached_encoding_matches_full_text_tokenization(definition):
    encoder = Encoder(definition, with_spans=True)
    tokenizer = Tokenizer.from_str(definition)

    @settings(deadline=None, derandomize=True, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
        )
    )
    def assert_matches_tokenizer(values):
        texts = Characters(pa.array(values, pa.string()))
        tokens = encoder.encode(texts)
        bounds = tokens.bounds(texts)
        spans = np.column_stack(tokens.spans())
        for text, text_offset, start, end in zip(
            values, texts.bounds, bounds, bounds[1:]
        ):
            expected = tokenizer.encode(text, add_special_tokens=False)
            assert tokens.ids()[start:end].tolist() == expected.ids
            assert list(map(tuple, spans[start:end] - text_offset)) == expected.offsets

    assert_matches_tokenizer()


def test_balance_assigns_longest_items_first_to_cheapest_sequence_with_capacity():
    placements = list(balance([3, 6, 4, 2, 3], 10, AttentionCost(model_width=1)))
    # Length 6 costs 12 and 4 + 3 costs 11.2, so the second 3 goes to the longer sequence and fills it.
    order = [(item, sequence) for item, _, _, sequence, _ in placements]
    assert order == [(1, 0), (2, 1), (0, 1), (4, 1), (3, 0)]
    # Attention is quadratic, so length 60 costs more than 31 + 31 despite having fewer tokens.
    assert list(balance([60, 31, 31, 5], 70, AttentionCost(model_width=1)))[-1][3] == 1


def test_costs_are_more_even_than_with_plain_concatenation():
    rng = random.Random(0)
    cost = AttentionCost(model_width=64)
    lengths = [min(1000, int(rng.expovariate(1 / 200)) + 1) for _ in range(2000)]
    balanced = Counter()
    for _, _, length, sequence, _ in balance(lengths, 2048, cost):
        balanced[sequence] += cost(length)
    boundaries = np.union1d(np.cumsum(lengths), range(0, sum(lengths), 2048))
    baseline = np.bincount(boundaries[:-1] // 2048, cost(np.diff(boundaries)))
    assert len(balanced) == len(baseline)
    assert (
        max(balanced.values()) < baseline.max()
        and np.std([*balanced.values()]) < baseline.std()
    )


def assert_packed(rows, pieces, capacity):
    tokenizer = Tokenizer.from_str(WORD_TOKENIZER)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and len(ids) == piece.length > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    assert actual == expected and all(
        length <= capacity for length in sequence_lengths.values()
    )
    assert expected.total() >= 0.98 * capacity * len(sequence_lengths)


def test_packs_each_token_of_edge_case_rows_once_regardless_of_partitioning():
    rows = edge_case_rows() + [(n, random_text(n % 50, n % 50)) for n in range(200)]
    pieces_df = pack_documents(
        documents(rows), WORD_TOKENIZER, 1, capacity=128, pool_bytes=1 << 15
    )
    pieces = pieces_df.collect()
    assert_packed(rows, pieces, 128)
    repacked_df = pack_documents(
        documents(rows[::-1]).coalesce(1), WORD_TOKENIZER, 1, 128, pool_bytes=1 << 15
    )
    assert row_multiset(repacked_df) == Counter(map(tuple, pieces))

    expected_sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        expected_sequences[piece.sequence_id] += piece.token_ids
    assert (
        dict(listed(assemble_sequences(pieces_df), "sequence_id token_ids"))
        == expected_sequences
    )


def test_packing_query_reports_checksums(spark, small_dir):
    tokenizer = Tokenizer.from_str(WORD_TOKENIZER)
    texts = stored(small_dir, "documents", "doc_id text")
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-total_tokens // 2048)


def test_empty_input_returns_no_pieces_or_counts():
    assert pack_documents(documents([]), WORD_TOKENIZER, 1).collect() == []
    assert count_section_tokens(documents([]), BYTE_TOKENIZER).collect() == []


@pytest.mark.parametrize("crossing", list(BoundaryPolicy))
def test_allocates_tokens_to_arbitrary_sections_by_boundary_policy(crossing):
    def compute_weight(token_start: int, token_end: int, start: int, end: int) -> float:
        return {
            BoundaryPolicy.FIRST: start <= token_start < end,
            BoundaryPolicy.LAST: start < token_end <= end,
            BoundaryPolicy.PROPORTIONAL: max(
                0, min(token_end, end) - max(token_start, start)
            )
            / (token_end - token_start),
        }[crossing]

    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(BYTE_TOKENIZER)
    texts = [
        "".join(rng.choices([*FRAGMENTS, " international"], k=60)) for _ in range(30)
    ]
    section_bounds = [
        [sorted(rng.choices(range(len(t)), k=2)) for _ in range(8)] for t in texts
    ]
    rows = [
        (n, texts[n], [("part", *span) for span in section_bounds[n]])
        for n in range(30)
    ]
    results = count_section_tokens(
        make_df(SECTIONS_SCHEMA, rows), BYTE_TOKENIZER, col("parts"), crossing
    ).collect()
    assert len(results) == 240
    for row in results:
        offsets = tokenizer.encode(texts[row.doc_id]).offsets
        start, end = section_bounds[row.doc_id][row.section_no]
        assert row.n_tokens == pytest.approx(
            sum(compute_weight(*span, start, end) for span in offsets)
        )
        assert row.n_inside == sum(
            start <= token_start and token_end <= end
            for token_start, token_end in offsets
        )


def test_clips_null_and_invalid_section_bounds():
    sections = [("all", None, None), ("beyond", -5, 99), ("reversed", 4, 2), None]
    input_df = make_df(
        SECTIONS_SCHEMA,
        [(1, "one two", sections), (2, "one", None), (3, None, [("a", 0, 3)])],
    )
    result_df = count_section_tokens(input_df, BYTE_TOKENIZER, col("parts")).orderBy(
        "doc_id", "section_no"
    )
    assert listed(result_df, "doc_tokens name n_tokens") == [
        (2, "all", 2),
        (2, "beyond", 2),
        (2, "reversed", 0),
        (2, None, 2),
        (1, None, None),
        (0, "a", 0),
    ]


def test_token_with_leading_separator_is_counted_in_following_field():
    input_df = make_df(
        "doc_id bigint, ask string, answer string", [(1, "Say hello", "hello world")]
    )
    text, sections = concat_fields({"ask": col("ask"), "answer": col("answer")}, " ")
    result_df = count_section_tokens(
        input_df.withColumn("text", text), BYTE_TOKENIZER, sections
    )
    assert listed(result_df, "name n_tokens n_crossing") == [
        ("ask", 2, 1),
        ("answer", 2, 1),
    ]


def test_paragraph_token_counts_sum_to_document_totals(spark, small_dir):
    tokenizer = Tokenizer.from_str(BYTE_TOKENIZER)
    stored_rows = stored(small_dir, "documents", "doc_id text")
    for rows, result_df in [
        (
            edge_case_rows(),
            count_section_tokens(documents(edge_case_rows()), BYTE_TOKENIZER),
        ),
        (stored_rows, queries.section_token_counts(spark, small_dir)),
    ]:
        expected, actual = Counter(), Counter()
        for doc_id, text in rows:
            expected[doc_id] += len(tokenizer.encode(text or ""))
        for doc_id, n_tokens in listed(result_df, "doc_id n_tokens"):
            actual[doc_id] += n_tokens or 0
        assert dict(actual) == dict(expected)
