"""Self-join documents on the Jaccard similarity of their word n-grams using MinHash LSH.

1. Exact duplicates are collapsed into one text, weighted by the number of copies.
2. Texts that match on a band of MinHash values share a bucket and become candidates.
3. A candidate with too many n-grams found in no other candidate cannot reach the threshold and is
   pruned. This removes the many texts that share only boilerplate.
4. Buckets are never expanded into pairs. Texts are grouped by the smallest tag in their
   neighborhood, and each group is split into *cells* of bounded size. A *tile* holds the texts of
   one cell, or of two cells that share buckets. Every candidate pair belongs to exactly one tile.
5. A task verifies a tile's candidates on their full n-gram sets with one matrix product and returns
   one row per text. Each text is therefore shuffled once per tile rather than once per pair.
6. A group that spans several cells is *skewed*. Its texts are first compared with its majority
   n-grams. Those that are close enough provably link with each other and form the group's *core*.
   Cells within a core are never compared, and its links are counted with a single sum.

The cost of a skewed group is thus proportional to its size times the number of its non-core texts.
That work is distributed across tiles, so no task or result grows with the group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from rollbook.llm import arrays, tasks
from rollbook.llm.relay import ShuffleRouter
from rollbook.llm.texts import Words
from rollbook.operators.components import connected_components
from rollbook.operators.joins import lookup_join

_SIGNATURE_SLICE_BYTES = 1 << 19
_TRANSFER_BATCH_BYTES = 1 << 22
_NGRAMS_PER_MATMUL = 1 << 11
_MEMBER_TYPE = "struct<id bigint, key binary>"

# Tolerance, in n-grams, below which slack is indistinguishable from rounding error.
_EPSILON = 1e-6


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and recall settings for the join. Cell size limits never affect recall."""

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    """Minimum probability of finding a pair that is exactly at the threshold."""
    max_hashes: int = 192
    cell_texts: int = 1 << 10
    cell_bytes: int = 1 << 22

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) that meet the recall with the fewest false positives."""
        if self.words < 1 or not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                f"Words must be positive, and threshold and recall be shares: {self}"
            )
        for rows in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows
            if miss_prob ** (self.max_hashes // rows) <= 1 - self.recall:
                return (
                    math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
                ), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


def cluster_near_duplicates(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cluster (``class_id``) and links to other rows (``n_links``).

    The cluster id is the smallest ``doc_id`` in the connected component. Texts are lowercased and
    split on ASCII whitespace. A text with fewer than n words counts as a single n-gram.

    Null texts and texts without words have no links. Duplicate rows link with each other, and rows
    that share only an id are separate documents. Null ids sort last. Texts are never truncated,
    and empty input produces empty output.
    """
    return _assign_clusters(documents, join, count_links=True).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one unchanged row with the smallest id per cluster (see ``cluster_near_duplicates``)."""
    clusters = _assign_clusters(documents, join, count_links=False)
    representatives = clusters.filter("is_first").select("member").distinct()
    rows = documents.select(
        struct("*").alias("row"), _member_struct(_key()).alias("member")
    )
    return (
        rows.join(tasks.settle(representatives), "member")
        .dropDuplicates(["member"])
        .select("row.*")
    )


def find_similar_pairs(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``jaccard`` for each similar pair of distinct texts.

    A text is identified by the smallest id among its exact duplicates. Unlike the clustering
    output, this result grows quadratically with the size of a near-duplicate group.
    """

    def find_tile_pairs(tile: pa.RecordBatch) -> tasks.Columns:
        left, right, jaccard = _verify_candidates(join, tile)
        ids = tile["member"].field("id")
        return {"one": ids.take(left), "other": ids.take(right), "jaccard": jaccard}

    texts = _deduplicate_texts(_compute_signatures(documents, join))
    tiles = _build_tiles(*_find_candidates(documents, texts, join))
    pairs = tasks.map_groups(
        tiles, ["low", "high"], find_tile_pairs, "one long, other long, jaccard double"
    )
    return pairs.select(
        tasks.from_sortable_id(least("one", "other")).alias("left_id"),
        tasks.from_sortable_id(greatest("one", "other")).alias("right_id"),
        "jaccard",
    )


def _key() -> Column:
    return tasks.content_hash(tasks.sanitize_text())


def _member_struct(key: Column) -> Column:
    """Build the composite key that identifies and orders rows: id, then content hash."""
    return struct(tasks.to_sortable_id("doc_id").alias("id"), key.alias("key"))


def _assign_clusters(
    documents: DataFrame, join: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    """Assign each row to a cluster. ``n_links`` is valid only if ``count_links`` is set."""
    signatures = _compute_signatures(documents, join)
    texts = _deduplicate_texts(signatures)
    links = tasks.settle(
        _compute_links(*_find_candidates(documents, texts, join), join, count_links)
    )
    components = connected_components(links, "member", "root")
    partial_stats = (
        texts.select(
            "member.key", col("member").alias("first"), expr("copies - 1 AS links")
        )
        .union(links.select("member.key", "root", "links"))
        .union(components.select("node.key", "component", lit(0)))
    )
    text_stats = partial_stats.groupBy("key").agg(
        F.min("first").alias("first"), F.sum("links").alias("links")
    )
    members = signatures.select(
        "doc_id", "key", _member_struct(col("key")).alias("member")
    )
    representative = coalesce("first", "member")
    return lookup_join(members, tasks.settle(text_stats), "key").select(
        "doc_id",
        "member",
        tasks.from_sortable_id(representative["id"]).alias("class_id"),
        coalesce("links", lit(0)).alias("n_links"),
        (representative == col("member")).alias("is_first"),
    )


def _compute_signatures(documents: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return each row's ``doc_id``, content hash (``key``), size (``bytes``) and band hashes."""
    hash_bands = partial(_compute_band_hashes, join.words, *join.banding())
    bands = tasks.make_text_udf(hash_bands, "array<bigint>", _SIGNATURE_SLICE_BYTES)(
        tasks.sanitize_text()
    )
    columns = (
        _key().alias("key"),
        tasks.estimate_row_bytes().alias("bytes"),
        bands.alias("bands"),
    )
    return tasks.settle(documents.select("doc_id", *columns))


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Return one row per distinct text with words. ``tag`` is its compact id within buckets."""
    texts = (
        rows.filter(size("bands") > 0)
        .groupBy("key")
        .agg(
            F.min(_member_struct(col("key"))).alias("member"),
            count("*").alias("copies"),
            first("bytes").alias("bytes"),
            first("bands").alias("bands"),
        )
    )
    return tasks.settle(texts.withColumn("tag", xxhash64("key")).drop("key"))


def _find_candidates(
    documents: DataFrame, texts: DataFrame, join: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the texts that share a bucket, and cell assignments for those left after pruning."""
    collisions = _aggregate_over_buckets(texts, F.min("tag"), F.min("found"))
    rows = documents.select(
        _member_struct(_key()).alias("member"), tasks.sanitize_text().alias("text")
    )
    candidates = texts.join(collisions, "tag", "left_semi").join(rows, "member")
    candidates = tasks.settle(candidates.dropDuplicates(["member"]))

    remaining = collisions.join(
        _find_low_overlap_candidates(candidates, join), "tag", "left_anti"
    )
    group_members = _aggregate_over_buckets(
        tasks.settle(remaining), F.min("around"), F.min("found")
    )
    group_members = group_members.join(candidates.select("tag", "bytes"), "tag").select(
        "tag",
        "bands",
        "bytes",
        col("around").alias("group"),
        lit(False).alias("in_core"),
    )
    return candidates, _assign_cells(tasks.settle(group_members), join)


def _cell_id(group: Column | str, part: Column | str) -> Column:
    return xxhash64(group, part)


def _assign_cells(group_members: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Split each ``group`` into ``parts`` of bounded size and assign each member a ``cell``."""
    num_parts = greatest(count("*") / join.cell_texts, F.sum("bytes") / join.cell_bytes)
    groups = tasks.settle(
        group_members.groupBy("group").agg(ceil(num_parts).alias("parts"))
    )
    cells = lookup_join(group_members, groups, "group")
    return tasks.settle(
        cells.withColumn("cell", _cell_id("group", pmod("tag", "parts")))
    )


def _compute_links(
    candidates: DataFrame, cells: DataFrame, join: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    """Return edges from ``member`` to a connected ``root``, with partial ``links`` counts."""

    def verify_tiles(cells: DataFrame) -> DataFrame:
        schema = f"member {_MEMBER_TYPE}, root {_MEMBER_TYPE}, links bigint"
        summarize = partial(_summarize_tile, join)
        return tasks.map_groups(
            _build_tiles(candidates, cells), ["low", "high"], summarize, schema
        )

    skewed_groups = cells.filter(col("parts") > 1)
    if skewed_groups.isEmpty():
        return verify_tiles(cells)
    core = _find_cores(_compute_slack(candidates, skewed_groups, join), count_links)
    totals = core.groupBy("group").agg(
        F.min("member").alias("root"), F.sum("copies").alias("rows")
    )
    core_links = lookup_join(core, tasks.settle(totals), "group")

    flagged_cells = cells.join(
        core.select("tag", xxhash64("group").alias("core")), "tag", "left"
    )
    regrouped = flagged_cells.select(
        "tag",
        "bands",
        "bytes",
        coalesce("core", "group").alias("group"),
        col("core").isNotNull().alias("in_core"),
    )
    verified_links = verify_tiles(_assign_cells(tasks.settle(regrouped), join))
    return verified_links.union(
        core_links.select("member", "root", col("rows") - col("copies"))
    )


def _compute_slack(
    candidates: DataFrame, skewed_groups: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Compute each text's ``slack`` in its skewed group. Two texts link if their sum is positive.

    Given a pivot set of p n-grams, suppose two texts lack a and b of them and have x and y others.
    Their intersection is at least p - a - b and their union at most p + x + y, so they reach a
    threshold t if a + tx + b + ty <= (1 - t)p. This holds for any pivot set. Using the n-grams found
    in the majority of texts in the group's first cell makes the bound tight.
    """

    def find_majority_ngrams(cell: pa.RecordBatch) -> tasks.Columns:
        ngrams, doc_freqs = np.unique(
            _hash_distinct_ngrams(join.words, cell["text"])[0], return_counts=True
        )
        pivot_ngrams = ngrams[2 * doc_freqs > len(cell)]
        return {
            "group": cell["group"][:1],
            "parts": cell["parts"][:1],
            "grams": [pivot_ngrams.tobytes()],
        }

    def compute_cell_slack(
        cell: pa.RecordBatch, pivot: pa.RecordBatch
    ) -> tasks.Columns:
        pivot_ngrams, _ = arrays.unpack_binary(pivot["grams"], np.uint64)
        ngrams, text_idx = _hash_distinct_ngrams(join.words, cell["text"])
        overlap = np.bincount(text_idx, np.isin(ngrams, pivot_ngrams))
        distance = (
            len(pivot_ngrams)
            - overlap
            + join.threshold * (np.bincount(text_idx) - overlap)
        )
        slack = (1 - join.threshold) * len(pivot_ngrams) / 2 - distance
        return {name: cell[name] for name in cell.column_names} | {"slack": slack}

    def with_texts(cells: DataFrame) -> DataFrame:
        texts = candidates.select("tag", "member", "copies", "text")
        return cells.select("tag", "group", "parts", "cell").join(texts, "tag")

    first_cells = with_texts(skewed_groups.filter(pmod("tag", "parts") == 0))
    schema = "group bigint, parts bigint, grams binary"
    pivots = (
        tasks.settle(
            tasks.map_groups(first_cells, ["group"], find_majority_ngrams, schema)
        )
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .select(_cell_id("group", "part").alias("cell"), "grams")
    )
    schema = (
        f"tag bigint, group bigint, member {_MEMBER_TYPE}, copies bigint, slack double"
    )
    return tasks.settle(
        tasks.map_cogroups(
            with_texts(skewed_groups), pivots, "cell", compute_cell_slack, schema
        )
    )


def _find_cores(texts: DataFrame, count_links: bool) -> DataFrame:
    """Return the texts in each skewed group that need not be compared with each other.

    Counting links requires that they all link with each other. Clustering only requires that they
    all link with the text that has the most slack.
    """
    if count_links:
        return texts.filter(col("slack") > _EPSILON)
    max_slack = tasks.settle(texts.groupBy("group").agg(F.max("slack").alias("most")))
    linked = lookup_join(texts, max_slack, "group").filter(
        col("slack") + col("most") > _EPSILON
    )
    return tasks.settle(linked)


def _build_tiles(candidates: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the texts of each tile, keyed by its ``low`` and ``high`` cell ids.

    Buckets collect groups rather than cells, so the lists stay short however large a group is.
    """
    all_groups = array_distinct(flatten(collect_list("found")))
    neighbor_groups = _aggregate_over_buckets(
        cells, collect_set(struct("group", "parts")), all_groups
    )
    neighbor_cell = _cell_id("visited.group", "part")
    return (
        candidates.join(cells.select("tag", "group", "in_core", "cell"), "tag")
        .join(neighbor_groups.drop("bands"), "tag")
        .withColumn("visited", explode("around"))
        .filter(~col("in_core") | (col("visited.group") != col("group")))
        .withColumn("part", explode(sequence(lit(0), col("visited.parts") - 1)))
        .withColumns(
            {
                "low": least("cell", neighbor_cell),
                "high": greatest("cell", neighbor_cell),
            }
        )
        .select("member", "copies", "bands", "text", "cell", "low", "high")
    )


def _aggregate_over_buckets(
    texts: DataFrame, bucket_agg: Column, text_agg: Column
) -> DataFrame:
    """Return ``tag``, the shared ``bands`` and ``around`` for each text that shares a bucket.

    ``bucket_agg`` aggregates each bucket's texts into ``found``. ``text_agg`` then aggregates
    ``found`` across a text's shared buckets into ``around``.
    """
    exploded = texts.withColumn("band", explode("bands"))
    buckets = exploded.groupBy("band").agg(
        bucket_agg.alias("found"), count("*").alias("size")
    )
    buckets = tasks.settle(buckets.filter(col("size") > 1).drop("size"))
    collisions = lookup_join(exploded.select("tag", "band"), buckets, "band", "inner")
    agg_exprs = collect_list("band").alias("bands"), text_agg.alias("around")
    return tasks.settle(collisions.groupBy("tag").agg(*agg_exprs))


def _find_low_overlap_candidates(
    candidates: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return the ``tag`` of each candidate that shares too few n-grams with all others combined."""
    num_targets = tasks.compute_num_groups(candidates, col("bytes"), join.cell_bytes)
    ngram_router = ShuffleRouter(("gram", "high", "low", "size"), num_targets)
    count_router = ShuffleRouter(("high", "low", "size", "own"), num_targets)

    def route_ngrams(rows: pa.RecordBatch) -> tasks.Columns:
        ngrams, text_idx = _hash_distinct_ngrams(join.words, rows["text"])
        offsets = arrays.find_run_offsets(ngrams)
        tags = rows["tag"].to_numpy()
        distinct_ngrams = ngrams[offsets[:-1]]
        first_idx = text_idx[offsets[:-1]]
        # An n-gram shared within the batch is sent once, with size 0 so it never counts as unshared.
        sizes = np.bincount(text_idx)[first_idx] * (np.diff(offsets) == 1)
        targets = (distinct_ngrams >> 32).astype(np.int64) % num_targets
        return ngram_router.send(
            tags[0].item(),
            targets,
            distinct_ngrams,
            tags[first_idx] >> 32,
            tags[first_idx],
            sizes,
        )

    def aggregate_by_tag(
        *columns: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tag_high, tag_low, sizes, unshared_counts = columns
        tags = tag_high.astype(np.int64) << 32 | tag_low
        tags, first_idx, text_idx = np.unique(
            tags, return_index=True, return_inverse=True
        )
        return tags, sizes[first_idx], np.bincount(text_idx, unshared_counts)

    def count_unshared_ngrams(blocks: pa.RecordBatch) -> tasks.Columns:
        ngrams, tag_high, tag_low, sizes = ngram_router.receive(blocks)
        _, first_idx, sender_counts = np.unique(
            ngrams, return_index=True, return_counts=True
        )
        unshared_idx = first_idx[(sender_counts == 1) & (sizes[first_idx] > 0)]
        tags, sizes, unshared_counts = aggregate_by_tag(
            tag_high[unshared_idx], tag_low[unshared_idx], sizes[unshared_idx], None
        )
        return count_router.send(
            blocks["stop"][0].as_py(),
            tags % num_targets,
            tags >> 32,
            tags,
            sizes,
            unshared_counts,
        )

    def find_low_overlap_tags(blocks: pa.RecordBatch) -> tasks.Columns:
        tags, sizes, unshared_counts = aggregate_by_tag(*count_router.receive(blocks))
        return {"tag": tags[(sizes - unshared_counts) / sizes < join.threshold]}

    ngram_blocks = tasks.map_texts(
        candidates.select("tag", "text"),
        route_ngrams,
        ngram_router.schema,
        _TRANSFER_BATCH_BYTES,
    )
    count_blocks = tasks.map_groups(
        ngram_router.deliver(ngram_blocks),
        ["stop"],
        count_unshared_ngrams,
        count_router.schema,
    )
    return tasks.map_groups(
        count_router.deliver(count_blocks),
        ["stop"],
        find_low_overlap_tags,
        "tag bigint",
    )


def _hash_word_ngrams(
    words_per_gram: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all n-grams and the n-gram count of each text."""
    words = Words(pc.utf8_lower(texts))
    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, np.maximum(words_per_gram - lengths, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(lengths + padding - words_per_gram + 1, 0)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(lengths + padding)[:-1], counts
    )
    return arrays.mix64(arrays.hash_ngrams(word_hashes, words_per_gram)[starts]), counts


def _hash_distinct_ngrams(
    words_per_gram: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram hash, text index) pairs as two arrays, sorted by hash."""
    ngrams, counts = _hash_word_ngrams(words_per_gram, texts)
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_idx = arrays.group_indices(counts)[order]
    distinct_idx = arrays.find_run_offsets(ngrams, text_idx)[:-1]
    return ngrams[distinct_idx], text_idx[distinct_idx]


def _compute_band_hashes(
    words_per_gram: int, bands: int, rows: int, texts: pa.Array
) -> pa.Array:
    ngrams, counts = _hash_word_ngrams(words_per_gram, texts)
    nonempty_idx = np.flatnonzero(counts)
    ngrams, starts = (
        ngrams.astype(np.uint32),
        arrays.lengths_to_offsets(counts)[nonempty_idx],
    )
    # The n-gram hashes are already uniform, so each odd multiplier gives a new permutation.
    multipliers = (arrays.mix64(np.arange(bands * rows)) | 1).astype(np.uint32)
    minhashes = np.stack(
        [np.minimum.reduceat(ngrams * factor, starts) for factor in multipliers]
    )
    hashes = arrays.mix64(np.arange(bands))[:, None]
    for row in minhashes.reshape(rows, bands, len(nonempty_idx)):
        hashes = arrays.mix64(hashes ^ row)
    return arrays.make_list_array(
        np.repeat(nonempty_idx, bands), len(texts), hashes.T.ravel().view(np.int64)
    )


def _verify_candidates(
    join: JaccardJoinConfig, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarity of a tile's candidate pairs that meet the threshold."""
    ngrams, text_idx = _hash_distinct_ngrams(join.words, tile["text"])
    sizes = np.bincount(text_idx)
    doc_freqs = np.diff(arrays.find_run_offsets(ngrams))
    text_idx = text_idx[np.repeat(doc_freqs > 1, doc_freqs)]
    ngram_idx = arrays.group_indices(doc_freqs[doc_freqs > 1])

    cell, low, high = (tile[name].to_numpy() for name in ("cell", "low", "high"))
    left = np.flatnonzero(cell == low)
    right = np.flatnonzero(cell == high)
    intersection = np.zeros((len(left), len(right)))
    chunk_offsets = arrays.find_run_offsets(ngram_idx // _NGRAMS_PER_MATMUL)
    for start, end in zip(chunk_offsets, chunk_offsets[1:]):
        column_idx = ngram_idx[start:end] - ngram_idx[start]
        incidence = np.zeros((len(tile), column_idx[-1] + 1), np.float32)
        incidence[text_idx[start:end], column_idx] = 1
        intersection += incidence[left] @ incidence[right].T
    jaccard = intersection / (sizes[left, None] + sizes[right] - intersection)

    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    is_linked = (bands[left, None] == bands[right]).any(axis=2) & (
        jaccard >= join.threshold
    )
    left_pos, right_pos = np.nonzero(
        np.triu(is_linked, 1) if low[0] == high[0] else is_linked
    )
    return left[left_pos], right[right_pos], jaccard[left_pos, right_pos]


def _summarize_tile(join: JaccardJoinConfig, tile: pa.RecordBatch) -> tasks.Columns:
    """Return the link count and component root of each linked text in a tile.

    The root has the smallest id, so tiles tend to agree, saving connected components iterations.
    """
    tile = tile.take(pc.sort_indices(tile["member"].field("id")))
    left, right, _ = _verify_candidates(join, tile)
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(np.append(left, right), copies[np.append(right, left)])
    linked_idx = np.flatnonzero(link_counts)
    roots = arrays.find_component_roots(len(tile), left, right)[linked_idx]
    members = tile["member"]
    return {
        "member": members.take(linked_idx),
        "root": members.take(roots),
        "links": link_counts[linked_idx],
    }
