"""Find near-duplicate embeddings using NN-descent.

The method is from Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for
generic similarity measures" (2011). Every distinct vector has a short list of nearest neighbours.
A *link* is a pair whose cosine similarity is at least the threshold.

1. Random-hyperplane locality-sensitive hashing (LSH) initializes the neighbour lists.
2. Each pass compares the neighbours and reverse neighbours of every vector with each other.
3. A list that contains only links is saturated, and its capacity doubles.
4. A vector that saturates the maximum capacity is marked ``crowded``, making its component *dense*.
   Once a pass finds few new links, the links in dense components are counted exactly, block by
   block, without materializing the pairs.
5. Recall is estimated by brute-force search on samples from inside and outside dense components.
   If either is below the target, new LSH buckets are added and the search continues.

Vectors within half the threshold angle of a common direction are guaranteed to link to each other.
Blocks of such a *core* are therefore never compared with each other, and the cost of a dense
component is proportional to its size times the number of its vectors outside the core.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    isnan,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    nvl,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from rollbook.llm import arrays, tasks
from rollbook.operators.components import connected_components
from rollbook.operators.joins import lookup_join

_NUM_HYPERPLANES = 40
_COSINES_PER_BATCH = 1 << 22

# Size of each additional sample of recall probes, as a multiple of the first sample.
_RESAMPLE_FACTOR = 4

# Tolerance for floating-point rounding error when comparing cosines.
_EPSILON = 1e-9

# The numeric columns of the vectors that are compared together.
Tile = dict[str, np.ndarray]


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for NN-descent."""

    threshold: float = 0.98
    neighbours: int = 8
    max_neighbours: int = 32
    tables: int | None = None
    """Number of LSH tables per seeding round; derived from the target recall by default."""
    bucket_vectors: int = 64
    block_vectors: int = 512
    audit_vectors: int = 2_000
    linked_probes: int = 500
    """Probes are sampled until this many have true links, or every vector has been sampled."""
    target_recall: float = 0.99
    converged_share: float = 0.01
    """Recall is estimated once a pass adds at most this fraction of the graph's links."""
    max_passes: int = 12

    def tables_for(self, num_planes: int, variance: float = 1.0) -> int:
        """Return ``tables`` if set, or enough LSH tables for a quarter of the allowed miss rate.

        ``variance`` is the mean squared distance of the unit vectors from the hyperplanes' common
        origin. The smaller it is, the wider the angle between two linked vectors.
        """
        angle = math.acos(1 - (1 - self.threshold) / variance)
        miss_prob = 1 - (1 - angle / math.pi) ** num_planes
        max_miss_rate = max(1 - self.target_recall, 1e-4) / 4
        return self.tables or (
            math.ceil(math.log(max_miss_rate, miss_prob)) if miss_prob else 1
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity meets the threshold.

    Returns one row per input row: ``vec_id``, its ``n_links`` to other rows, ``component_id`` (the
    smallest id in its connected component), ``kept`` (whether the row has that id), and the run's
    ``audited_recall``. Cosines are computed in double precision, so no pair below the threshold is
    linked. Recall is the mean fraction of true links to other vectors found per linked probe. It
    is estimated separately inside and outside dense components, and the lower value is reported.

    A row has no links if its label or vector is null, or the vector is empty, zero, or contains a
    null or non-finite value. Vectors of different dimensions never link. Identical vectors always
    do, including duplicate rows. Null ids sort last, and empty input produces empty output.
    """
    if not 0 < descent.neighbours <= descent.max_neighbours or descent.max_passes < 1:
        raise ValueError(
            f"Lists and passes must be positive, and lists able to grow: {descent}"
        )
    if descent.block_vectors < 2 * descent.max_neighbours:
        raise ValueError(
            f"Half a block must be able to saturate the longest list: {descent}"
        )
    if min(descent.audit_vectors, descent.linked_probes) < 1:
        raise ValueError(f"An audit needs probes: {descent}")
    rows = embeddings.select(
        "vec_id", "embedding", *_build_vector_keys("label", "embedding")
    )
    vectors = _deduplicate_vectors(rows)
    assignments, recall = _run_nn_descent(vectors, descent)
    link_count = col("links") + col("copies") - 1
    by_vector = assignments.select("key", "component_id", link_count.alias("links"))

    component_id = coalesce(tasks.from_sortable_id("component_id"), "vec_id")
    return lookup_join(rows.select("vec_id", "key"), by_vector, "key").select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _build_vector_keys(label_col: str, vector_col: str) -> tuple[Column, Column]:
    """Return the blocking key ``space`` and a 128-bit ``key`` that is null for invalid rows."""
    is_finite = forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        col(label_col).isNotNull() & is_finite & exists(vector_col, lambda x: x != 0)
    )
    key_halves = (
        xxhash64(lit(half), label_col, vector_col).alias(half)
        for half in ("high", "low")
    )
    space = xxhash64(label_col, F.size(vector_col))
    return space.alias("space"), when(is_valid, struct(*key_halves)).alias("key")


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    vectors = (
        rows.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min(tasks.to_sortable_id("vec_id")).alias("first_id"),
            count("*").alias("copies"),
            first("space").alias("space"),
            first("embedding").alias("embedding"),
        )
    )
    return tasks.settle(vectors.withColumn("node", monotonically_increasing_id()))


def _run_nn_descent(
    vectors: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Return each vector's component and link count, along with the estimated recall."""
    component_edges = []

    def refine_graph(graph: DataFrame | None, groups: DataFrame) -> DataFrame:
        with_cutoffs = vectors.withColumn("floor", lit(-2.0))
        if graph is not None:
            cutoffs = graph.filter(col("place") == col("capacity")).select(
                "node", "cosine"
            )
            with_cutoffs = with_cutoffs.join(cutoffs, "node", "left").withColumn(
                "floor", nvl("cosine", "floor")
            )
        schema = "node bigint, neighbour bigint, cosine double"
        edges = tasks.settle(
            _compare_within_groups(
                groups, with_cutoffs, descent, _propose_neighbours, schema
            )
        )
        component_edges.append(edges.filter(isnan("cosine")))
        candidates = edges.filter(~isnan("cosine")).withColumn("fresh", lit(True))
        if graph is not None:
            candidates = candidates.union(
                graph.select("node", "neighbour", "cosine", lit(False))
            )
        return tasks.settle(_select_top_neighbours(candidates, descent))

    with_centroids = tasks.settle(
        _with_centroids(vectors.select("node", "space", "embedding"))
    )
    graph = refine_graph(None, _build_lsh_buckets(with_centroids, descent, 0))
    for pass_num in range(1, descent.max_passes + 1):
        graph = refine_graph(graph, _build_neighbourhoods(graph))
        links = graph.filter(col("cosine") >= descent.threshold)
        num_new_links, num_links = links.agg(count_if("fresh"), count("*")).first()
        is_last = pass_num == descent.max_passes
        if num_new_links <= descent.converged_share * num_links or is_last:
            assignments = _assign_components(
                vectors, graph, reduce(DataFrame.union, component_edges), descent
            )
            recall = _estimate_stratified_recall(vectors, assignments, descent)
            if recall >= descent.target_recall or is_last:
                break
            graph = refine_graph(
                graph, _build_lsh_buckets(with_centroids, descent, pass_num)
            )
    if recall < descent.target_recall:
        warnings.warn(
            f"The recall is only {recall:.3f} after {pass_num} passes.", stacklevel=3
        )
    return assignments, recall


def _assign_components(
    vectors: DataFrame,
    graph: DataFrame,
    component_edges: DataFrame,
    descent: NNDescentConfig,
) -> DataFrame:
    """Compute each vector's ``component_id``, ``has_crowd`` and ``links`` to other vectors' rows."""
    components = connected_components(component_edges, "node", "neighbour")
    assignments = vectors.select("node", "key", "first_id", "copies").join(
        components, "node", "left"
    )
    assignments = assignments.join(
        _count_graph_links(graph, vectors, descent), "node", "left"
    )
    assignments = tasks.settle(
        assignments.withColumn("component", coalesce("component", "node"))
    )
    summary = assignments.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.max("crowded").alias("has_crowd")
    )
    assignments = tasks.settle(
        lookup_join(assignments, tasks.settle(summary.fillna(False)), "component")
    )

    dense_components = assignments.filter("has_crowd").select(
        col("component").alias("group"), "node"
    )
    exact_counts = _compare_within_groups(
        dense_components,
        vectors,
        descent,
        _count_tile_links,
        "node bigint, links bigint",
    )
    assignments = assignments.join(
        exact_counts.groupBy("node").agg(F.sum("links").alias("exact")), "node", "left"
    )
    link_count = coalesce("exact", "listed", lit(0)).alias("links")
    return tasks.settle(
        assignments.select(
            "node", "key", "copies", "component_id", "has_crowd", link_count
        )
    )


def _with_centroids(vectors: DataFrame) -> DataFrame:
    """Add the vector count (``size``) and mean unit vector (``centre``) of each row's ``space``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        for rows in _split_by_space(batches):
            total = _l2_normalize(rows["embedding"]).sum(axis=0)
            space, size = (
                np.full(len(total), n) for n in (rows["space"][0].as_py(), len(rows))
            )
            yield {
                "space": space,
                "axis": np.arange(len(total)),
                "total": total,
                "size": size,
            }

    schema = "space bigint, axis int, total double, size bigint"
    centroids = (
        tasks.map_partitions(
            vectors.select("space", "embedding"), compute_partial_sums, schema
        )
        .groupBy("space", "axis")
        .agg(
            (F.sum("total") / F.sum("size")).alias("mean"), F.sum("size").alias("size")
        )
        .groupBy("space")
        .agg(
            array_sort(collect_list(struct("axis", "mean")))["mean"].alias("centre"),
            F.max("size").alias("size"),
        )
    )
    return lookup_join(vectors, tasks.settle(centroids), "space")


def _build_lsh_buckets(
    with_centroids: DataFrame, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Bucket vectors by their random-hyperplane LSH signatures."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        for rows in _split_by_space(batches):
            centroid = rows["centre"][0].values.to_numpy()
            if centroid @ centroid >= descent.threshold:
                # The average pair is linked, so centring would split linked pairs at random.
                centroid = np.zeros_like(centroid)
            centred = _l2_normalize(rows["embedding"]) - centroid
            num_planes = min(
                _NUM_HYPERPLANES,
                (rows["size"][0].as_py() // descent.bucket_vectors).bit_length(),
            )
            for table in range(descent.tables_for(num_planes, 1 - centroid @ centroid)):
                planes = np.random.default_rng([seed, table]).normal(
                    size=(num_planes, centred.shape[1])
                )
                signatures = (centred @ planes.T > 0) @ (
                    1 << np.arange(num_planes)
                ) | table << _NUM_HYPERPLANES
                yield {
                    "node": rows["node"],
                    "space": rows["space"],
                    "sides": signatures,
                }

    hashed = tasks.map_partitions(
        with_centroids, compute_signatures, "node bigint, space bigint, sides bigint"
    )
    return tasks.settle(hashed.select(struct("space", "sides").alias("group"), "node"))


def _build_neighbourhoods(graph: DataFrame) -> DataFrame:
    """Group each vector with its neighbours and reverse neighbours, if any of them is new."""
    members = graph.filter(~col("crowded")).selectExpr(
        "stack(3, node, node, node, neighbour, neighbour, node) AS (group, node)",
        "fresh",
    )
    changed_groups = members.filter("fresh").select("group").distinct()
    return tasks.settle(
        members.select("group", "node").distinct().join(changed_groups, "group", "semi")
    )


def _select_top_neighbours(
    candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Keep each node's top candidates. Spark also ranks before the shuffle, limiting hub skew."""
    node_window = Window.partitionBy("node")
    link_count = count_if(col("cosine") >= descent.threshold).over(node_window)
    doublings = floor(log2(greatest(2 * col("links") / descent.neighbours, lit(1))))
    capacity = least(
        descent.neighbours * F.pow(2.0, doublings), lit(descent.max_neighbours)
    )
    return (
        candidates.groupBy("node", "neighbour")
        .agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
        .withColumn(
            "place", row_number().over(node_window.orderBy(desc("cosine"), "neighbour"))
        )
        .filter(col("place") <= descent.max_neighbours)
        .withColumn("links", link_count)
        .withColumns(
            {"capacity": capacity, "crowded": col("links") >= descent.max_neighbours}
        )
        .filter(col("place") <= col("capacity"))
    )


def _count_graph_links(
    graph: DataFrame, vectors: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return each linked node's duplicate-weighted link count (``listed``) and ``crowded`` flag."""
    links = graph.filter(col("cosine") >= descent.threshold).select(
        "node", "neighbour", "crowded"
    )
    weights = vectors.select(col("node").alias("neighbour"), "copies")
    return (
        lookup_join(links, weights, "neighbour", "inner")
        .groupBy("node")
        .agg(F.sum("copies").alias("listed"), F.max("crowded").alias("crowded"))
    )


def _estimate_stratified_recall(
    vectors: DataFrame, assignments: DataFrame, descent: NNDescentConfig
) -> float:
    """Return the lower recall of dense and non-dense components, so neither masks the other."""
    recalls = [
        _estimate_recall(
            vectors,
            assignments.filter(col("has_crowd") == is_dense),
            num_vectors,
            descent,
        )
        for is_dense, num_vectors in assignments.groupBy("has_crowd").count().collect()
    ]
    return min(recalls, default=1.0)


def _estimate_recall(
    vectors: DataFrame,
    assignments: DataFrame,
    num_vectors: int,
    descent: NNDescentConfig,
) -> float:
    """Return the mean recall of sampled probes with true links, or 1 if no vector has any."""
    sample_pos = tasks.draw("key") * num_vectors
    start = 0
    end = descent.audit_vectors
    num_linked = 0
    recall_sum = 0.0
    while start < num_vectors and num_linked < descent.linked_probes:
        sample = assignments.filter((sample_pos >= start) & (sample_pos < end)).select(
            "node", "links"
        )
        link_counts = _count_exact_links(vectors, sample, descent).join(sample, "node")
        sample_count, sample_sum = link_counts.agg(
            count("*"), F.sum(col("links") / col("wanted"))
        ).first()
        num_linked = num_linked + sample_count
        recall_sum = recall_sum + (sample_sum or 0.0)
        start = end
        end = end + _RESAMPLE_FACTOR * descent.audit_vectors
    return recall_sum / num_linked if num_linked else 1.0


def _count_exact_links(
    vectors: DataFrame, sample: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Count each sampled node's true links to other vectors' rows as ``wanted``, omitting zeros."""
    probes = (
        vectors.join(broadcast(sample), "node")
        .select("node", "space", "embedding")
        .toArrow()
    )

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        probes_by_space = {
            rows["space"][0]: (
                rows["node"].to_numpy(),
                _l2_normalize(rows["embedding"]),
            )
            for rows in _split_by_space(probes.combine_chunks().to_batches())
        }
        for rows in (
            rows
            for rows in _split_by_space(batches)
            if rows["space"][0] in probes_by_space
        ):
            nodes, unit_vectors = probes_by_space[rows["space"][0]]
            chunk_size = max(_COSINES_PER_BATCH // len(nodes), 1)
            for start in range(0, len(rows), chunk_size):
                chunk = rows[start : start + chunk_size]
                is_linked = (
                    unit_vectors @ _l2_normalize(chunk["embedding"]).T
                    >= descent.threshold
                )
                is_linked &= nodes[:, None] != chunk["node"].to_numpy()
                counts = is_linked @ chunk["copies"].to_numpy()
                yield {"node": nodes[counts > 0], "links": counts[counts > 0]}

    corpus = vectors.select("node", "space", "copies", "embedding")
    partial_counts = tasks.map_partitions(
        corpus, count_true_links, "node bigint, links bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("links").alias("wanted"))


def _compare_within_groups(
    groups: DataFrame,
    vectors: DataFrame,
    descent: NNDescentConfig,
    tile_func: Callable[[NNDescentConfig, Tile, np.ndarray], tasks.Columns],
    schema: str,
) -> DataFrame:
    """Compute pairwise cosines within each ``group`` in tiles, applying ``tile_func`` to each."""
    tile = struct("group", least("block", "other"), greatest("block", "other"))
    members = (
        _assign_blocks(groups, vectors, descent).withColumn("tile", tile).drop("group")
    )
    members = members.join(vectors.drop("key", "first_id", "space", "cosine"), "node")

    def process_tiles(rows: pa.RecordBatch, offsets: np.ndarray) -> tasks.Columns:
        numeric_batch = rows.drop_columns(["tile", "embedding"])
        columns = {
            name: numeric_batch[name].to_numpy() for name in numeric_batch.column_names
        }
        results = []
        for start, end in pairwise(offsets.tolist()):
            tile = {name: values[start:end] for name, values in columns.items()}
            unit_vectors = _l2_normalize(rows["embedding"][start:end])
            cosines = np.where(
                tile["other"][:, None] == tile["block"],
                unit_vectors @ unit_vectors.T,
                -np.inf,
            )
            np.fill_diagonal(cosines, -np.inf)
            results.append(tile_func(descent, tile, cosines))
        return {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }

    return tasks.map_many_groups(members, "tile", process_tiles, schema)


def _assign_blocks(
    groups: DataFrame, vectors: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Assign each group member a ``block``, with one row per ``other`` block it is compared to.

    A core block is compared only to itself and to non-core blocks. To cover the skipped pairs, its
    members get the core's smallest node as ``anchor`` and count its other rows as ``proven`` links.
    """

    def assign_single_block(members: DataFrame) -> DataFrame:
        block_exprs = "0L AS block", "0L AS other", "node AS anchor", "0L AS proven"
        return members.selectExpr("group", "node", *block_exprs)

    large_groups = (
        groups.groupBy("group").count().filter(col("count") > descent.block_vectors)
    )
    large_groups = tasks.settle(
        large_groups.withColumn("space", monotonically_increasing_id())
    )
    if large_groups.isEmpty():
        return assign_single_block(groups)
    members = lookup_join(groups, large_groups, "group")
    marked = _mark_cores(members.filter(col("space").isNotNull()), vectors, descent)

    in_core, num_outer_blocks, num_core_blocks, step = map(
        col, ("in_core", "outer", "inner", "step")
    )
    layouts = marked.groupBy("space").agg(
        ceil(count_if(~in_core) / descent.block_vectors).alias("outer"),
        ceil(count_if(in_core) / descent.block_vectors).alias("inner"),
        F.min(when(in_core, col("node"))).alias("lowest"),
        F.sum(when(in_core, col("copies"))).alias("rows"),
    )
    node_hash = xxhash64("node")
    block = when(
        in_core, num_outer_blocks + pmod(node_hash, num_core_blocks)
    ).otherwise(pmod(node_hash, num_outer_blocks))
    steps = sequence(
        lit(0),
        when(in_core, num_outer_blocks).otherwise(
            num_outer_blocks + num_core_blocks - 1
        ),
    )
    is_core_self_pair = in_core & (step == num_outer_blocks)
    block_assignments = (
        lookup_join(marked, tasks.settle(layouts.join(large_groups, "space")), "space")
        .withColumn("step", explode(steps))
        .select(
            "group",
            "node",
            block.alias("block"),
            when(is_core_self_pair, block).otherwise(step).alias("other"),
            when(in_core, col("lowest")).otherwise(col("node")).alias("anchor"),
            when(is_core_self_pair, col("rows") - col("copies"))
            .otherwise(0)
            .alias("proven"),
        )
    )
    return assign_single_block(members.filter(col("space").isNull())).union(
        block_assignments
    )


def _mark_cores(
    members: DataFrame, vectors: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Flag members within half the threshold angle of their group's centroid as ``in_core``."""
    half_angle_cosine = math.sqrt((1 + descent.threshold) / 2) + _EPSILON

    def mark_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for rows in _split_by_space(batches):
            centroid = rows["centre"][0].values.to_numpy()
            in_core = _l2_normalize(
                rows["embedding"]
            ) @ centroid > half_angle_cosine * np.linalg.norm(centroid)
            yield {name: rows[name] for name in ("space", "node", "copies")} | {
                "in_core": in_core
            }

    # Salt each group into roughly block-sized chunks so that tasks can compute partial sums.
    salt = pmod(xxhash64("node"), ceil(col("count") / descent.block_vectors))
    members = members.drop("group").join(
        vectors.select("node", "copies", "embedding"), "node"
    )
    members = tasks.settle(
        members.repartition("space", salt).sortWithinPartitions("space")
    )
    schema = "space bigint, node bigint, copies bigint, in_core boolean"
    return tasks.settle(
        tasks.map_partitions(_with_centroids(members), mark_partition, schema)
    )


def _propose_neighbours(
    descent: NNDescentConfig, tile: Tile, cosines: np.ndarray
) -> tasks.Columns:
    """Return each node's top candidates above its cutoff, plus an edge to its local component root.

    Component edges have a NaN cosine. They preserve connectivity when full lists drop links.
    """
    nodes = tile["node"]
    top_indices = np.argsort(-cosines, axis=1)[:, : descent.max_neighbours]
    top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
    is_candidate = (top_cosines >= descent.threshold) | (
        np.arange(top_indices.shape[1]) < descent.neighbours
    )
    node_idx, rank = np.nonzero(is_candidate & (top_cosines > tile["floor"][:, None]))

    roots = arrays.find_component_roots(
        len(nodes), *np.nonzero(cosines >= descent.threshold)
    )
    min_anchors = tile["anchor"].copy()
    np.minimum.at(min_anchors, roots, tile["anchor"])
    source_idx = np.flatnonzero(min_anchors[roots] != nodes)
    return {
        "node": np.append(nodes[node_idx], nodes[source_idx]),
        "neighbour": np.append(
            nodes[top_indices[node_idx, rank]], min_anchors[roots[source_idx]]
        ),
        "cosine": np.append(
            top_cosines[node_idx, rank], np.full(len(source_idx), np.nan)
        ),
    }


def _count_tile_links(
    descent: NNDescentConfig, tile: Tile, cosines: np.ndarray
) -> tasks.Columns:
    link_counts = (cosines >= descent.threshold) @ tile["copies"]
    return {"node": tile["node"], "links": np.maximum(link_counts, tile["proven"])}


def _split_by_space(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into one slice per ``space`` value."""
    for batch in (batch.sort_by("space") for batch in batches):
        for start, end in pairwise(
            arrays.find_run_offsets(batch["space"].to_numpy()).tolist()
        ):
            yield batch[start:end]


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling them first to avoid overflow."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]
