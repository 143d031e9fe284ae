"""Pack tokenized documents into full sequences with roughly equal training cost.

With attention masked at document boundaries, a sequence of one long document costs more than one of
many short ones, and a training step waits for its most expensive sequence. Pieces are therefore
assigned longest first, each to the lowest-cost sequence with enough remaining capacity.

Documents are hash-partitioned into pools of bounded size, and each pool is packed by one task.
Neither a large input nor a very long document increases pool size, and token ids are shuffled once.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rollbook.llm import arrays, tasks
from rollbook.llm.encoding import get_cached_encoder
from rollbook.llm.texts import Characters

_SEQUENCE_BITS = 28
_ENCODED_BYTES = 1 << 21


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a transformer layer on ``n`` tokens: 24 n width^2 + 4 n^2 width FLOPs."""

    model_width: int = 1024

    def __call__(self, num_tokens: int) -> float:
        """Return the cost of one piece, in units of the linear cost of one token."""
        return num_tokens + num_tokens * num_tokens / (6 * self.model_width)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = 1 << 20,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack into sequences of ``capacity`` tokens.

    ``tokenizer`` is the content of a tokenizer file. Returns one row per document piece:
    ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``sequence_id``, its ``offset`` in that sequence, its ``cost``, and ``token_ids`` as
    little-endian uint32. A document is split only if it fits in no sequence, and each pool has less
    than one sequence of padding. Sequence ids are not contiguous and do not depend on partitioning.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and null
    ids. Ties in length are broken by id, and an empty input produces an empty output.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}.")
    num_pools = tasks.compute_num_groups(
        documents, tasks.estimate_row_bytes(), pool_bytes
    )
    id_type = _narrowest_token_dtype(tokenizer, end_id)
    chunks = tasks.map_texts(
        documents.select("doc_id", tasks.sanitize_text().alias("text")),
        partial(_chunks, tokenizer, end_id, capacity, id_type),
        "doc_id bigint, start bigint, doc_tokens bigint, token_ids binary",
        _ENCODED_BYTES,
    )
    return tasks.map_groups(
        chunks.withColumn("pool", pmod(xxhash64(*chunks.columns), lit(num_pools))),
        ["pool"],
        partial(_pack_pool, capacity, cost, id_type),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint, cost double, token_ids binary",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``cost``, and the ``doc_ids`` and
    ``lengths`` of its pieces, which a trainer uses to build the attention mask."""
    sorted_parts = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_parts.alias("parts"), F.sum("cost").alias("cost")
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        "cost",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def balance(
    lengths: list[int], capacity: int, cost: AttentionCost
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack items into the fewest sequences, yielding (item, item offset, length, sequence, offset).

    An item that fits in no sequence fills the one with the most free space, and its remainder is
    requeued. Lengths never increase, so a sequence that is too full is skipped until an item fits.
    """
    num_sequences = -(-sum(lengths) // capacity)
    queue = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(queue)
    usage_heap = [(0, 0.0, sequence) for sequence in range(num_sequences)]
    cost_heap: list[tuple[float, int, int]] = []
    while queue:
        neg_length, item, start = heapq.heappop(queue)
        remaining = -neg_length
        while usage_heap and usage_heap[0][0] + remaining <= capacity:
            used, total_cost, sequence = heapq.heappop(usage_heap)
            heapq.heappush(cost_heap, (total_cost, sequence, used))
        if cost_heap:
            total_cost, sequence, used = heapq.heappop(cost_heap)
        else:
            used, total_cost, sequence = heapq.heappop(usage_heap)
        length = min(remaining, capacity - used)
        yield item, start, length, sequence, used
        heapq.heappush(usage_heap, (used + length, total_cost + cost(length), sequence))
        if length < remaining:
            heapq.heappush(queue, (length - remaining, item, start + length))


def _narrowest_token_dtype(tokenizer: str, end_id: int) -> np.dtype:
    """Return the smallest integer dtype that fits every token id, for use in the shuffle."""
    config = json.loads(tokenizer)
    vocabulary = config["model"]["vocab"]
    ids = vocabulary.values() if isinstance(vocabulary, dict) else [len(vocabulary)]
    return np.min_scalar_type(
        max(end_id, *ids, *(token["id"] for token in config["added_tokens"]))
    )


def _chunks(
    tokenizer: str, end_id: int, capacity: int, id_type: np.dtype, rows: pa.RecordBatch
) -> tasks.Columns:
    """Tokenize each document and split its ids into chunks of at most ``capacity`` tokens."""
    texts = Characters(rows["text"])
    tokens = get_cached_encoder(tokenizer).encode(texts)
    bounds = tokens.bounds(texts)
    ids = np.insert(tokens.ids().astype(id_type), bounds[1:], end_id)
    sizes = np.diff(bounds) + 1
    num_chunks = -(-sizes // capacity)
    row = arrays.group_indices(num_chunks)
    start = arrays.concat_ranges(0, num_chunks) * capacity
    return {
        "doc_id": rows["doc_id"].take(row),
        "start": start,
        "doc_tokens": sizes[row],
        "token_ids": arrays.pack_binary(
            ids, arrays.lengths_to_offsets(np.minimum(sizes[row] - start, capacity))
        ),
    }


def _pack_pool(
    capacity: int, cost: AttentionCost, id_type: np.dtype, pool: pa.RecordBatch
) -> tasks.Columns:
    pool = pool.sort_by([(name, "ascending") for name in pool.column_names])
    ids, bounds = arrays.unpack_binary(pool["token_ids"], id_type)
    assignments = np.array(list(balance(np.diff(bounds).tolist(), capacity, cost)))
    chunk, start, length, sequence, offset = assignments[
        np.lexsort(assignments.T[[4, 3]])
    ].T
    ids = ids[arrays.concat_ranges(bounds[chunk] + start, length)].astype("<u4")
    return {
        "doc_id": pool["doc_id"].take(chunk),
        "start": pool["start"].to_numpy()[chunk] + start,
        "length": length,
        "doc_tokens": pool["doc_tokens"].take(chunk),
        "sequence_id": pool["pool"][0].as_py() << _SEQUENCE_BITS | sequence,
        "offset": offset,
        "cost": cost(length),
        "token_ids": arrays.pack_binary(ids, arrays.lengths_to_offsets(length)),
    }
