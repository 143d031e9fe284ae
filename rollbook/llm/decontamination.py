"""Detect benchmark contamination in training documents using winnowing.

The method is from Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document
fingerprinting" (2003). The n-gram with the lowest hash in each window is kept as its fingerprint.
Two texts that share a window select the same n-gram from it, so joining on fingerprints finds
every shared window. Each hit is then extended word by word, which makes the result exact.

A benchmark within the size limit is sent to every task, so documents are not shuffled. A larger
one is joined to the documents on its distinct fingerprints. Each hit is expanded to the windows
that selected it, and those are joined on their words, so common phrases cause no join fan-out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    struct,
)

from rollbook.llm import arrays, tasks
from rollbook.llm.texts import Words
from rollbook.operators.joins import lookup_join, bloom_prefilter

# ASCII letters, ASCII digits and all non-ASCII bytes count as word characters.
_WORD_BYTE_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_HITS_PER_BATCH = 1 << 18
_SPANS_TYPE = "array<struct<start bigint, end bigint>>"

Matches = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 1 << 23,
) -> DataFrame:
    """Find the spans in each document that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. A shorter item is treated as one window, and
    an item without words matches nothing. ASCII case and punctuation are ignored. The output has
    ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` of matched word positions, and the sorted
    distinct ``item_ids``. An item with a null id still matches but is omitted from ``item_ids``.

    A null text has no words. Each row of ``documents`` produces one output row, regardless of its
    id or length, and duplicate items count once. Either DataFrame may be empty.
    """
    checked = _check_contamination(
        documents.select("doc_id", "text"), benchmark, window, broadcast_bytes
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return checked.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 1 << 23,
) -> DataFrame:
    """Return the input rows, unchanged, for which ``find_contamination`` finds no match."""
    null_id_items = benchmark.select(lit(None).cast("long").alias("item_id"), "text")
    checked = _check_contamination(documents, null_id_items, window, broadcast_bytes)
    return checked.filter(size("spans") == 0).select("row.*")


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of the minimum in each window of ``width`` hashes, including ties."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    window_mins = np.pad(arrays.sliding_min(hashes, width), width - 1)
    max_window_min = ~arrays.sliding_min(~window_mins, width)
    return np.flatnonzero(max_window_min == hashes)


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), _WORD_BYTE_MASK)


def _choose_ngram_size(length: int, window: int) -> int:
    """Return the fingerprint n-gram size: half of ``window``, rounded up, capped at ``length``."""
    return min(length, (window + 1) // 2)


def _compute_fingerprints(
    word_hashes: np.ndarray, offsets: np.ndarray, length: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, position, hash) of fingerprints covering every ``length``-word window."""
    hashes = arrays.hash_ngrams(word_hashes, ngram_size)
    positions = winnow(hashes, length - ngram_size + 1)
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + ngram_size <= offsets[text_idx + 1]
    return text_idx[in_bounds], positions[in_bounds], hashes[positions[in_bounds]]


class _BenchmarkIndex:
    """A fingerprint index of benchmark texts, built lazily in the task. Word codes start at 1."""

    def __init__(self, texts: pa.Array, window: int):
        words = _words(texts)
        encoded = words.values().dictionary_encode()
        self._window, self._bounds = window, words.bounds
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy() + 1

    @cached_property
    def _tables(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Fingerprints per window length, as (item index, position, hash) sorted by hash."""
        lengths = np.minimum(np.diff(self._bounds), self._window)
        tables = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            ngram_size = _choose_ngram_size(length, self._window)
            item_idx, positions, hashes = _compute_fingerprints(
                arrays.mix64(self._codes), self._bounds, length, ngram_size
            )
            selected = np.flatnonzero(lengths[item_idx] == length)
            selected = selected[np.argsort(hashes[selected])]
            tables[length] = item_idx[selected], positions[selected], hashes[selected]
        return tables

    def matches(self, words: Words) -> Matches:
        """Return (text index, item index, start, end) of the spans covered by an item's windows."""
        codes = (
            pc.index_in(words.values(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        merged_spans = (np.zeros(0, np.int64),) * 3
        for batch_spans in self._extended_hits(codes, words.bounds):
            merged_spans = arrays.merge_spans(
                *map(np.append, merged_spans, batch_spans)
            )
        pair_key, start, end = merged_spans
        text_idx, item_idx = np.divmod(pair_key, len(self._bounds))
        return (
            text_idx,
            item_idx,
            start - words.bounds[text_idx],
            end - words.bounds[text_idx],
        )

    def _extended_hits(self, codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        word_hashes = arrays.mix64(codes)
        for length, (
            item_indices,
            item_positions,
            sorted_hashes,
        ) in self._tables.items():
            ngram_size = _choose_ngram_size(length, self._window)
            text_indices, text_positions, hashes = _compute_fingerprints(
                word_hashes, offsets, length, ngram_size
            )
            first_match = np.searchsorted(sorted_hashes, hashes)
            matched = np.flatnonzero(
                sorted_hashes.take(first_match, mode="clip") == hashes
            )
            counts = (
                np.searchsorted(sorted_hashes, hashes[matched], "right")
                - first_match[matched]
            )
            for batch in arrays.slice_by_size(counts, _HITS_PER_BATCH):
                text_hits = np.repeat(matched[batch], counts[batch])
                item_hits = arrays.concat_ranges(
                    first_match[matched[batch]], counts[batch]
                )
                text_idx = text_indices[text_hits]
                text_pos = text_positions[text_hits]
                item_idx = item_indices[item_hits]
                item_pos = item_positions[item_hits]
                # Longer matches contain more fingerprints, so one window per direction is enough.
                max_left = np.minimum(
                    text_pos - offsets[text_idx], item_pos - self._bounds[item_idx]
                )
                max_right = np.minimum(
                    offsets[text_idx + 1] - text_pos,
                    self._bounds[item_idx + 1] - item_pos,
                )
                left = self._agreeing(
                    codes, text_pos - 1, item_pos - 1, -1, max_left.clip(max=length)
                )
                right = self._agreeing(
                    codes, text_pos, item_pos, 1, max_right.clip(max=length)
                )
                covers_window = left + right >= length
                pair_key = text_idx * len(self._bounds) + item_idx
                yield pair_key[covers_window], (text_pos - left)[covers_window], (
                    text_pos + right
                )[covers_window]

    def _agreeing(
        self,
        codes: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        step: int,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Count consecutive matching words from each position pair in the direction of ``step``."""
        match_lengths = np.zeros(len(text_pos), np.int64)
        active = np.arange(len(text_pos))
        num_steps = 0
        while len(active := active[max_lengths[active] > num_steps]):
            shift = step * num_steps
            active = active[
                codes[text_pos[active] + shift] == self._codes[item_pos[active] + shift]
            ]
            match_lengths[active] = num_steps = num_steps + 1
        return match_lengths


def _check_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``n_words``, ``spans`` and ``item_ids``."""
    if window < 1:
        raise ValueError(f"A window must have at least one word, not {window}.")
    rows = documents.select(struct("*").alias("row"))
    items = benchmark.select("item_id", "text").filter(col("text").isNotNull())
    id_type = items.schema["item_id"].dataType.simpleString()
    if tasks.compute_num_groups(items, tasks.estimate_row_bytes(), broadcast_bytes) > 1:
        rows = _check_by_join(rows, items, window, id_type)
    else:
        ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
        check_udf = tasks.make_text_udf(
            partial(_check_texts, _BenchmarkIndex(texts, window), ids),
            f"struct<n_words bigint, spans {_SPANS_TYPE}, item_ids array<{id_type}>>",
        )
        rows = rows.select("row", check_udf("row.text").alias("found")).select(
            "row", "found.*"
        )
    return rows.withColumn(
        "item_ids", array_sort(array_distinct(array_compact("item_ids")))
    )


def _check_texts(items: _BenchmarkIndex, ids: pa.Array, texts: pa.Array) -> pa.Array:
    words = _words(texts)
    text_idx, item_idx, start, end = items.matches(words)
    item_ids = arrays.make_list_array(text_idx, len(texts), ids.take(item_idx))
    return arrays.make_struct_array(
        **_build_span_summary(words, text_idx, start, end), item_ids=item_ids
    )


def _build_span_summary(
    words: Words, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tasks.Columns:
    text_idx, start, end = arrays.merge_spans(text_idx, start, end)
    spans = arrays.make_list_array(
        text_idx, len(words.bounds) - 1, arrays.make_struct_array(start=start, end=end)
    )
    return {"n_words": np.diff(words.bounds), "spans": spans}


def _check_by_join(
    rows: DataFrame, items: DataFrame, window: int, id_type: str
) -> DataFrame:
    """Like ``_check_contamination``, for any benchmark size. Duplicate texts are checked once."""
    schema = f"item_id {id_type}, length int, fingerprint bigint, words binary"
    item_windows = tasks.settle(
        tasks.map_texts(
            items, partial(_extract_item_windows, window), schema
        ).distinct()
    )
    lengths = [row.length for row in item_windows.select("length").distinct().collect()]
    item_fingerprints = tasks.settle(item_windows.select("fingerprint").distinct())

    rows = rows.withColumn("key", tasks.content_hash("row.text"))
    texts = tasks.settle(rows.select("key", "row.text").distinct())
    schema = "key binary, fingerprint bigint"
    text_fingerprints = tasks.map_texts(
        texts, partial(_fingerprint_texts, window, lengths), schema
    )
    text_fingerprints = tasks.settle(
        bloom_prefilter(text_fingerprints, item_fingerprints, ["fingerprint"])
    )
    hits = lookup_join(text_fingerprints, item_fingerprints, "fingerprint", "inner")
    hits = (
        hits.groupBy("key")
        .agg(collect_set("fingerprint").alias("hits"))
        .join(texts, "key")
    )

    schema = "key binary, start bigint, end bigint, words binary"
    candidate_windows = tasks.settle(
        tasks.map_texts(
            hits, partial(_extract_matching_windows, window, lengths), schema
        )
    )
    matches = lookup_join(
        candidate_windows, item_windows.select("words", "item_id"), "words", "inner"
    )
    matches_by_text = matches.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans"),
        collect_set("item_id").alias("ids"),
    )
    summary_udf = tasks.make_text_udf(
        _summarize_spans, f"struct<n_words bigint, spans {_SPANS_TYPE}>"
    )
    return (
        lookup_join(rows, tasks.settle(matches_by_text), "key")
        .select("row", summary_udf("row.text", "spans").alias("found"), "ids")
        .select("row", "found.*", coalesce("ids", array()).alias("item_ids"))
    )


def _fingerprint_windows(words: Words, window: int, lengths: list[int]) -> np.ndarray:
    """Return a 4 x N array of (text index, position, length, fingerprint), a column per window."""
    word_hashes = words.hashes()
    parts = [np.zeros((4, 0), np.int64)]
    for length in lengths:
        ngram_size = _choose_ngram_size(length, window)
        window_mins = arrays.sliding_min(
            arrays.hash_ngrams(word_hashes, ngram_size), length - ngram_size + 1
        )
        counts = np.maximum(np.diff(words.bounds) - length + 1, 0)
        positions = arrays.concat_ranges(words.bounds[:-1], counts)
        fingerprints = (window_mins[positions] + length).view(np.int64)
        parts.append(
            np.stack(
                [
                    arrays.group_indices(counts),
                    positions,
                    np.full(len(positions), length),
                    fingerprints,
                ]
            )
        )
    return np.hstack(parts)


def _join_window_words(
    words: Words, positions: np.ndarray, length: np.ndarray
) -> pa.Array:
    """Concatenate the words of each window, separated by spaces."""
    values = words.values().take(arrays.concat_ranges(positions, length))
    return pc.binary_join(
        arrays.make_list_array(arrays.group_indices(length), len(positions), values),
        b" ",
    )


def _extract_item_windows(window: int, items: pa.RecordBatch) -> tasks.Columns:
    words = _words(items["text"])
    window_lengths = np.minimum(np.diff(words.bounds), window)
    windows = _fingerprint_windows(
        words, window, np.unique(window_lengths[window_lengths > 0]).tolist()
    )
    item_idx, positions, length, fingerprint = windows[
        :, window_lengths[windows[0]] == windows[2]
    ]
    ids = items["item_id"].take(item_idx)
    window_texts = _join_window_words(words, positions, length)
    return {
        "item_id": ids,
        "length": length,
        "fingerprint": fingerprint,
        "words": window_texts,
    }


def _fingerprint_texts(
    window: int, lengths: list[int], texts: pa.RecordBatch
) -> tasks.Columns:
    """Return one row per run of consecutive windows with the same fingerprint."""
    text_idx, _, _, fingerprint = _fingerprint_windows(
        _words(texts["text"]), window, lengths
    )
    run_starts = arrays.find_run_offsets(text_idx, fingerprint)[:-1]
    return {
        "key": texts["key"].take(text_idx[run_starts]),
        "fingerprint": fingerprint[run_starts],
    }


def _extract_matching_windows(
    window: int, lengths: list[int], texts: pa.RecordBatch
) -> tasks.Columns:
    """Return the windows whose fingerprint appears in the batch's ``hits`` column."""
    words = _words(texts["text"])
    windows = _fingerprint_windows(words, window, lengths)
    text_idx, positions, length, _ = windows[
        :, np.isin(windows[3], texts["hits"].flatten().to_numpy())
    ]
    start = positions - words.bounds[text_idx]
    window_texts = _join_window_words(words, positions, length)
    return {
        "key": texts["key"].take(text_idx),
        "start": start,
        "end": start + length,
        "words": window_texts,
    }


def _summarize_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return arrays.make_struct_array(
        **_build_span_summary(_words(texts), *arrays.flatten_spans(spans))
    )
