"""Token counts per document field or section.

Tokens can cross section boundaries, so encoding sections separately gives counts that do not sum
to the document total. Instead, each document is encoded once, token character spans are joined to
section spans, and a ``BoundaryPolicy`` allocates the tokens that cross a boundary.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from enum import StrEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    length,
    lit,
    posexplode_outer,
    struct,
)

from rollbook.llm import arrays, tasks
from rollbook.llm.encoding import get_cached_encoder
from rollbook.llm.texts import Characters

# Matches the first sentence, then each subsequent line, including trailing whitespace.
LEAD_AND_PARAGRAPHS = re.compile(
    r"(?P<lead>\A.+?(?:[.!?]\s+|\n\s*|\Z))|(?P<paragraph>.+\s*|\s+)"
)

_TOKEN_COUNTS_TYPE = (
    "struct<doc_tokens bigint, sections array<struct<name string, start bigint, end bigint, "
    "n_tokens double, n_inside bigint, n_crossing bigint>>>"
)


class BoundaryPolicy(StrEnum):
    """How to allocate a token that crosses a section boundary."""

    FIRST = "first"
    """Assign it to the section containing its first character."""
    LAST = "last"
    """Assign it to the section containing its last character, so " word" counts with the word."""
    PROPORTIONAL = "proportional"
    """Split it across sections in proportion to their share of its characters."""


def count_section_tokens(
    documents: DataFrame,
    tokenizer: str,
    sections: Column | re.Pattern[str] = LEAD_AND_PARAGRAPHS,
    crossing: BoundaryPolicy = BoundaryPolicy.LAST,
) -> DataFrame:
    """Count tokens, returning one row per document section.

    ``tokenizer`` is the content of a tokenizer file. ``sections`` is either an array of structs
    with ``name``, ``start`` and ``end`` in code points, or a regex whose matches are the sections,
    each named after the matching group. The output columns are ``doc_id``, ``doc_tokens``,
    ``section_no``, ``name``, ``start``, ``end``, ``n_tokens``, and the counts of fully contained
    (``n_inside``) and partially overlapping (``n_crossing``) tokens. If the sections cover a text
    exactly once, ``n_tokens`` sums to ``doc_tokens``. Overlapping sections are counted separately.

    Null text is treated as empty. A document without sections yields one row with null section
    columns. Sections are clipped to the text, a null start or end defaults to that of the text,
    and a section that ends before it starts is empty. Rows are processed independently, regardless
    of id or length. Empty input returns an empty DataFrame.
    """
    count_fn = partial(_count_tokens, tokenizer, BoundaryPolicy(crossing))
    if isinstance(sections, re.Pattern):
        count_udf = tasks.make_text_udf(
            lambda text: count_fn(text, _match_sections(sections, text)),
            _TOKEN_COUNTS_TYPE,
        )
        token_counts = count_udf(tasks.sanitize_text())
    else:
        token_counts = tasks.make_text_udf(count_fn, _TOKEN_COUNTS_TYPE)(
            tasks.sanitize_text(), sections
        )
    exploded_sections = posexplode_outer("counted.sections").alias(
        "section_no", "section"
    )
    return (
        documents.select("doc_id", token_counts.alias("counted"))
        .select("doc_id", "counted.doc_tokens", exploded_sections)
        .select("doc_id", "doc_tokens", "section_no", "section.*")
    )


def concat_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate the fields in order and return the text and its sections, one per field.

    Each separator belongs to the preceding field. Null fields are treated as empty.
    """
    values = [tasks.sanitize_text(value) for value in fields.values()]
    sections, start = [], lit(0).cast("long")
    for name, value in zip(fields, values):
        end = start + length(value) + len(separator)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    return concat_ws(separator, *values), array(*sections)


def _match_sections(pattern: re.Pattern[str], texts: pa.Array) -> pa.Array:
    matches = [
        [(match.lastgroup, *match.span()) for match in pattern.finditer(text)]
        for text in texts.to_pylist()
    ]
    section_type = pa.struct(
        {"name": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )
    return pa.array(matches, pa.list_(section_type))


def _count_tokens(
    tokenizer: str, crossing: BoundaryPolicy, values: pa.Array, sections: pa.Array
) -> pa.Array:
    texts = Characters(values)
    tokens = get_cached_encoder(tokenizer, with_spans=True).encode(texts)
    text_idx, sections = arrays.flatten(sections)
    fields = dict(zip(sections.type.names, sections.flatten()))
    text_offset = texts.bounds[text_idx]
    text_length = np.diff(texts.bounds)[text_idx]
    start = np.clip(fields["start"].fill_null(0).to_numpy(), 0, text_length)
    end = np.clip(
        fields["end"].fill_null(texts.bounds[-1].item()).to_numpy(), start, text_length
    )

    counts = _allocate_tokens(
        *tokens.spans(), text_offset + start, text_offset + end, crossing
    )
    section_counts = arrays.make_struct_array(
        name=fields["name"], start=start, end=end, **counts
    )
    return arrays.make_struct_array(
        doc_tokens=np.diff(tokens.bounds(texts)),
        sections=arrays.make_list_array(text_idx, len(values), section_counts),
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    crossing: BoundaryPolicy,
) -> dict[str, np.ndarray]:
    """Allocate tokens to the sections they overlap. Token starts and ends are both sorted, so
    overlaps are found by binary search and only boundary tokens are inspected individually.
    """
    low = np.searchsorted(token_ends, start, "right")
    high = np.where(
        start < end, np.maximum(np.searchsorted(token_starts, end), low), low
    )
    inner_low = np.clip(np.searchsorted(token_starts, start), low, high)
    inner_high = np.clip(np.searchsorted(token_ends, end, "right"), inner_low, high)

    n_leading = inner_low - low
    n_trailing = high - inner_high
    tok_idx = np.append(
        arrays.concat_ranges(low, n_leading),
        arrays.concat_ranges(inner_high, n_trailing),
    )
    sec_idx = np.append(
        arrays.group_indices(n_leading), arrays.group_indices(n_trailing)
    )
    tok_start = token_starts[tok_idx]
    tok_end = token_ends[tok_idx]
    sec_start = start[sec_idx]
    sec_end = end[sec_idx]
    weights = {
        BoundaryPolicy.FIRST: tok_start >= sec_start,
        BoundaryPolicy.LAST: tok_end <= sec_end,
        BoundaryPolicy.PROPORTIONAL: (
            np.minimum(tok_end, sec_end) - np.maximum(tok_start, sec_start)
        )
        / (tok_end - tok_start),
    }[crossing]
    n_inside = inner_high - inner_low
    return {
        "n_tokens": n_inside + np.bincount(sec_idx, weights, len(start)),
        "n_inside": n_inside,
        "n_crossing": n_leading + n_trailing,
    }
