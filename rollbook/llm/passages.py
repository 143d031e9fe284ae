"""Partition a corpus into shards of bounded size so that identical windows are co-located.

A text index only finds duplicates within its shard, and querying every shard for every document
would be quadratic. Instead, each window of a fixed number of bytes or words gets a *route* (a shard
key) that depends only on its content, and is indexed only in that shard:

1. Documents are hashed into *home* partitions of a few megabytes. Duplicate texts within a
   partition are processed once.
2. A window's *anchor* is its minimizer: the minimum hash of the shorter n-grams inside it. Adjacent
   windows usually share an anchor, so counting anchors across the corpus is cheap. A window whose
   anchor occurs only once cannot be a duplicate.
3. A rare anchor is routed by one of the texts that contain it, which keeps long shared spans
   contiguous. A common anchor is its own route. Windows with a hot anchor are routed by their own
   hashes, so that no route exceeds the shard size.
4. Consecutive windows with the same route form a *passage*. Each distinct passage is indexed once,
   along with its occurrence count and its first document.
5. Spans found in a passage are joined back to each home partition containing it and removed there.

Hashes only determine where a window is compared. Collisions add work but do not affect results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, least, lit, pmod, xxhash64

from rollbook.llm import arrays, tasks
from rollbook.llm.relay import ShuffleRouter
from rollbook.llm.texts import Bytes, Words
from rollbook.operators.joins import lookup_join

_BLOCK_WINDOWS = 1 << 16
_SEGMENT_SYMBOLS = 1 << 12
_HOT_PASSAGE_WINDOWS = 1 << 8
_BY_WINDOW = 0
_SPAN_DTYPE = np.dtype([("start", np.int32), ("end", np.int32), ("first_id", np.int64)])

Unit = type[Bytes] | type[Words]

# Takes a shard's ``passage``, ``copies`` and ``first_id``. Returns spans of the passages as four
# arrays: passage index (ascending), start, end, and the first document known to contain the span.
ShardSearch = Callable[
    [pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits that bound per-task memory. None of them affects results."""

    home_bytes: int = 1 << 22
    bucket_anchors: int = 1 << 19
    shard_symbols: int = 1 << 18
    common_anchor: int = 1 << 6
    hot_anchor: int = 1 << 15
    fan_out: int = 1 << 12
    gram_share: float = 0.6
    """Ratio of n-gram to window length. Higher means more anchors but fewer chance matches."""


def remove_repeated_spans(
    documents: DataFrame,
    unit: Unit,
    window_size: int,
    search_fn: ShardSearch,
    config: ShardingConfig,
    spare_first: bool,
) -> DataFrame:
    """Remove the spans reported by ``search_fn`` from every text.

    With ``spare_first``, the first document containing a span keeps it. Each output row has
    ``doc_id``, the ``kept`` bytes, and ``length``, ``n_removed`` and the merged ``removed`` spans,
    all measured in ``unit``.
    """
    if window_size < 1:
        raise ValueError(f"A window must have a positive length, not {window_size}.")
    rows = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    num_partitions = tasks.compute_num_groups(
        rows, tasks.estimate_row_bytes(), config.home_bytes
    )
    rows = _assign_home_partitions(rows, num_partitions, config)

    ngram_size = min(max(1, round(window_size * config.gram_share)), window_size)
    num_anchors = (
        2
        * num_partitions
        * config.home_bytes
        // (unit.TYPICAL_BYTES * (window_size - ngram_size + 2))
    )
    router = _PassageRouter(
        unit,
        window_size,
        ngram_size,
        num_partitions,
        num_anchors // config.bucket_anchors + 1,
        config,
    )
    passages = tasks.settle(_extract_passages(rows, router))
    matches = tasks.settle(_search_shards(passages, search_fn, config))

    occurrences = lookup_join(
        passages.select("home", "passage_key", "places"),
        matches,
        "passage_key",
        "inner",
    )
    return tasks.map_cogroups(
        rows,
        occurrences.drop("passage_key"),
        "home",
        partial(_remove_spans, unit, spare_first),
        "doc_id bigint, kept binary, length bigint, n_removed bigint, "
        "removed array<struct<start bigint, end bigint>>",
    )


def _assign_home_partitions(
    rows: DataFrame, num_partitions: int, config: ShardingConfig
) -> DataFrame:
    """Add a content hash ``key`` and a ``home`` partition, salting hot keys to avoid skew."""
    keyed = rows.withColumn("key", tasks.content_hash("text"))
    num_salts = least(
        count("*"), ceil(4 * F.sum(tasks.estimate_row_bytes()) / config.home_bytes)
    )
    hot_keys = (
        keyed.groupBy("key").agg(num_salts.alias("salts")).filter(col("salts") > 1)
    )
    salt = pmod(xxhash64("doc_id"), coalesce("salts", lit(1)))
    return lookup_join(keyed, tasks.settle(hot_keys), "key").select(
        pmod(xxhash64("key", salt), lit(num_partitions)).alias("home"),
        "key",
        "doc_id",
        "text",
    )


def _extract_passages(rows: DataFrame, router: _PassageRouter) -> DataFrame:
    """Return each partition's distinct passages. Both passes over the texts reuse one shuffle."""
    partitioned = rows.repartition("home")
    to_buckets = router.to_buckets
    to_homes = router.to_homes
    counts = tasks.map_groups(
        partitioned, ["home"], router.count_anchors, to_buckets.schema
    )
    routes = tasks.map_groups(
        to_buckets.deliver(counts), ["stop"], router.route_anchors, to_homes.schema
    )
    passages = tasks.map_cogroups(
        partitioned.toDF(*partitioned.columns),
        to_homes.deliver(routes).withColumnRenamed("stop", "home"),
        "home",
        router.cut_passages,
        "home bigint, route bigint, passage binary, length bigint, first_id bigint, copies bigint, "
        "places binary",
    )
    return passages.withColumn("passage_key", tasks.content_hash("passage"))


def _search_shards(
    passages: DataFrame, search_fn: ShardSearch, config: ShardingConfig
) -> DataFrame:
    def search_shard(shard: pa.RecordBatch) -> tasks.Columns:
        passage_idx, *spans = search_fn(shard)
        bounds = arrays.find_run_offsets(passage_idx)
        keys = shard["passage_key"].take(passage_idx[bounds[:-1]])
        return {
            "passage_key": keys,
            "spans": arrays.pack_binary(np.rec.fromarrays(spans, _SPAN_DTYPE), bounds),
        }

    num_shards = tasks.compute_num_groups(passages, col("length"), config.shard_symbols)
    deduplicated = passages.groupBy(
        pmod(xxhash64("route"), lit(num_shards)).alias("shard"),
        "passage_key",
        "passage",
    ).agg(F.min("first_id").alias("first_id"), F.sum("copies").alias("copies"))
    return tasks.map_groups(
        deduplicated, ["shard"], search_shard, "passage_key binary, spans binary"
    )


class _HomePartition:
    """The distinct texts of one home partition, ordered independently of the input row order."""

    def __init__(self, rows: pa.RecordBatch, unit: Unit):
        keys = arrays.unpack_binary(rows["key"], "V16")[0]
        self.keys, first_row, self.text_of_row, self.copies = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        self.number = rows["home"][0].as_py()
        self.texts = unit(rows["text"].take(first_row))
        self.ids = rows["doc_id"].cast(pa.int64()).fill_null(tasks.MAX_ID).to_numpy()
        self.first_ids = self.ids[first_row]
        np.minimum.at(self.first_ids, self.text_of_row, self.ids)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows in one text that are anchored on the same n-gram occurrence."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class _PassageRouter:
    """Executor-side routing steps. An anchor is its count bucket id followed by a 32-bit tag."""

    unit: Unit
    window: int
    gram: int
    homes: int
    buckets: int
    sharding: ShardingConfig

    @property
    def to_buckets(self) -> ShuffleRouter:
        return ShuffleRouter(
            ("tag", "origin", "count", "holder"), self.buckets, self.sharding.fan_out
        )

    @property
    def to_homes(self) -> ShuffleRouter:
        return ShuffleRouter(
            ("bucket", "tag", "route"), self.homes, self.sharding.fan_out
        )

    def count_anchors(self, rows: pa.RecordBatch) -> tasks.Columns:
        """Send each distinct anchor to its bucket with its local count and minimum segment hash."""
        partition = _HomePartition(rows, self.unit)
        text_idx, start, _, anchor = map(
            np.concatenate, zip(*self._runs(partition.texts))
        )
        segment_idx = (start - partition.texts.bounds[text_idx]) // _SEGMENT_SYMBOLS
        text_hashes = partition.keys.view(np.int64)[::2]
        segment_hashes = arrays.mix64(text_hashes[text_idx] ^ segment_idx).astype(
            np.uint32
        )

        order = np.argsort(anchor)
        group_starts = arrays.find_run_offsets(anchor[order])[:-1]
        anchor = anchor[order[group_starts]]
        counts = np.add.reduceat(
            np.minimum(partition.copies, 2)[text_idx[order]], group_starts
        )
        min_hashes = np.minimum.reduceat(segment_hashes[order], group_starts)
        origins = np.full(len(group_starts), partition.number)
        return self.to_buckets.send(
            partition.number, anchor >> 32, anchor, origins, counts, min_hashes
        )

    def route_anchors(self, blocks: pa.RecordBatch) -> tasks.Columns:
        """Assign routes to this bucket's repeated anchors and send them to their source partitions."""
        tags, origins, counts, segment_hashes = self.to_buckets.receive(blocks)
        unique_tags, anchor_idx = np.unique(tags, return_inverse=True)
        counts = np.bincount(anchor_idx, counts)
        routes = np.full(len(unique_tags), np.iinfo(np.uint32).max, np.uint32)
        np.minimum.at(routes, anchor_idx, segment_hashes)
        routes = np.where(counts > self.sharding.common_anchor, unique_tags, routes) | 1
        routes[counts > self.sharding.hot_anchor] = _BY_WINDOW

        bucket = blocks["stop"][0].as_py()
        repeated = np.flatnonzero((counts > 1)[anchor_idx])
        replies = (
            np.full(len(repeated), bucket),
            tags[repeated],
            routes[anchor_idx[repeated]],
        )
        return self.to_homes.send(bucket, origins[repeated], *replies)

    def cut_passages(
        self, rows: pa.RecordBatch, blocks: pa.RecordBatch
    ) -> tasks.Columns:
        """Use anchor routes to extract a partition's distinct passages and their start offsets."""
        partition = _HomePartition(rows, self.unit)
        buckets, tags, routes = self.to_homes.receive(blocks)
        anchors = buckets.astype(np.int64) << 32 | tags
        order = np.argsort(anchors)
        anchors, routes = np.append(anchors[order], self.buckets << 32), routes[order]

        parts = (
            self._join(partition.texts, runs, anchors, routes)
            for runs in self._runs(partition.texts)
        )
        text_idx, start, end, route = map(np.concatenate, zip(*parts))
        content = partition.texts.data.tobytes()
        spans = map(
            slice,
            *(offsets.tolist() for offsets in partition.texts.byte_spans(start, end)),
        )
        passages = pa.array(
            [content[span] for span in spans], pa.binary()
        ).dictionary_encode()
        order = np.argsort(passages.indices.to_numpy(), kind="stable")
        bounds = arrays.lengths_to_offsets(np.bincount(passages.indices.to_numpy()))
        text_idx = text_idx[order]
        first_idx = order[bounds[:-1]]
        return {
            "home": np.full(len(first_idx), partition.number),
            "route": route[first_idx],
            "passage": passages.dictionary,
            "length": (end - start)[first_idx],
            "first_id": np.minimum.reduceat(partition.first_ids[text_idx], bounds[:-1]),
            "copies": np.add.reduceat(partition.copies[text_idx], bounds[:-1]),
            "places": arrays.pack_binary(start[order], bounds),
        }

    def _runs(self, texts: Bytes | Words) -> Iterator[_AnchorRuns]:
        """Yield the anchor runs of all windows, in blocks small enough to fit in the CPU cache."""
        bounds = texts.bounds
        window_ends = np.maximum(bounds[1:] - self.window + 1, bounds[:-1])
        forced_breaks = np.union1d(bounds, window_ends)
        for offset in range(0, bounds[-1] + 1, _BLOCK_WINDOWS):
            block = slice(offset, offset + _BLOCK_WINDOWS + self.window - 1)
            hashes = arrays.hash_ngrams(texts.hashes(block), self.gram)
            min_hashes = arrays.sliding_min(hashes, self.window - self.gram + 1)
            prev_min = min_hashes[:-1]
            is_break = np.ones(len(min_hashes) + 1, bool)
            is_break[1:-1] = (min_hashes[1:] != prev_min) | (
                hashes[: len(prev_min)] == prev_min
            )
            is_break[
                forced_breaks[
                    (forced_breaks > offset)
                    & (forced_breaks < offset + len(min_hashes))
                ]
                - offset
            ] = True
            run_offsets = np.flatnonzero(is_break)
            start = run_offsets[:-1] + offset
            text_idx = np.searchsorted(bounds, start, "right") - 1
            anchor = (
                arrays.mix64(min_hashes[run_offsets[:-1]]) % (self.buckets << 32)
            ).astype(np.int64)
            valid = np.flatnonzero(start < window_ends[text_idx])
            yield _AnchorRuns(
                text_idx[valid],
                start[valid],
                np.diff(run_offsets)[valid],
                anchor[valid],
            )

    def _join(
        self,
        texts: Bytes | Words,
        runs: _AnchorRuns,
        anchors: np.ndarray,
        routes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Merge a block's routed windows into passages, as (text index, start, end, route)."""
        anchor_idx = np.searchsorted(anchors, runs.anchor)
        routed = np.flatnonzero(anchors[anchor_idx] == runs.anchor)
        window_counts = runs.windows[routed]
        start = arrays.concat_ranges(runs.start[routed], window_counts)
        text_idx = np.repeat(runs.text[routed], window_counts)
        route = np.repeat(routes[anchor_idx[routed]], window_counts)
        chunk_idx = np.zeros(len(start), np.int64)
        if len(hot := np.flatnonzero(route == _BY_WINDOW)):
            first, last = start[hot[[0, -1]]]
            hashes = arrays.hash_ngrams(
                texts.hashes(slice(first, last + self.window)), self.window
            )
            route[hot] = arrays.mix64(hashes[start[hot] - first])
            chunk_idx[hot] = start[hot] // _HOT_PASSAGE_WINDOWS
        offsets = arrays.find_run_offsets(
            text_idx, route, chunk_idx, start - np.arange(len(start))
        )
        first, last = offsets[:-1], offsets[1:] - 1
        return text_idx[first], start[first], start[last] + self.window, route[first]


def _remove_spans(
    unit: Unit, spare_first: bool, rows: pa.RecordBatch, found: pa.RecordBatch
) -> tasks.Columns:
    """Remove the spans found in a partition's passages from every row containing those passages."""
    partition = _HomePartition(rows, unit)
    texts = partition.texts
    text_idx = partition.text_of_row
    positions, position_bounds = arrays.unpack_binary(found["places"], np.int64)
    spans, span_bounds = arrays.unpack_binary(found["spans"], _SPAN_DTYPE)

    order = np.argsort(positions)
    first_idx = np.searchsorted(positions[order], texts.bounds)
    counts = np.diff(first_idx)[text_idx]
    row = arrays.group_indices(counts)
    position_idx = order[arrays.concat_ranges(first_idx[text_idx], counts)]
    passage_idx = arrays.group_indices(np.diff(position_bounds))[position_idx]
    counts = np.diff(span_bounds)[passage_idx]
    row = np.repeat(row, counts)
    offset = np.repeat(positions[position_idx], counts)
    spans = spans[arrays.concat_ranges(span_bounds[passage_idx], counts)]
    if spare_first:
        is_duplicate = spans["first_id"] < partition.ids[row]
        row = row[is_duplicate]
        offset = offset[is_duplicate]
        spans = spans[is_duplicate]
    row, start, end = arrays.merge_spans(
        row, offset + spans["start"], offset + spans["end"]
    )

    data, byte_bounds = arrays.byte_view(rows["text"])
    shift = (byte_bounds[:-1] - texts.byte_bounds[text_idx])[row, None]
    byte_ranges = np.column_stack(texts.byte_spans(start, end)) + shift
    lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(data))
    retained_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    removed_offsets = arrays.lengths_to_offsets(
        np.bincount(row, lengths[1::2], len(rows))
    )
    offset = texts.bounds[text_idx[row]]
    removed_spans = arrays.make_struct_array(start=start - offset, end=end - offset)
    return {
        "doc_id": rows["doc_id"],
        "kept": arrays.pack_binary(retained_bytes, byte_bounds - removed_offsets),
        "length": np.diff(texts.bounds)[text_idx],
        "n_removed": np.bincount(row, end - start, len(rows)),
        "removed": arrays.make_list_array(row, len(rows), removed_spans),
    }
