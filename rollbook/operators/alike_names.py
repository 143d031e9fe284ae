"""Similarity self-join that finds all name pairs within a normalized edit distance threshold.

Only names that share a *signature* are compared, and every matching pair shares at least one:

- Deletion signatures: strings k edits apart are equal after deleting up to k characters from each.
- Segment signatures: a large k produces too many deletion variants, so the longer string is split
  into k + 1 segments, one of which occurs unchanged at a nearby position in the other. See Li,
  Deng, Wang and Feng, "Pass-Join: a partition-based method for similarity joins" (2011).
- Small blocks: all names share one signature, since comparing all pairs is cheaper than filtering.

Signatures are shuffled once, and edit distances are computed within each partition. False-positive
candidate pairs, which grow quadratically with block size, are therefore never shuffled or stored.

The constants only tune the choice of strategy and never affect which matching pairs are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    overlay,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from rollbook.operators.joins import lookup_join
from rollbook.operators.skew import get_shuffle_parallelism
from rollbook.sources.scratch import materialize

_DELETION_DEPTH = 2
_SMALL_BLOCK_SIZE = 16
_NAMES_PER_TASK = 10_000
_TEXTS_PER_SALT = 256


def find_similar_names(names: DataFrame) -> DataFrame:
    """Pair each ``name`` with every similar ``other`` in its ``block``, excluding self-matches.

    All ``spellings`` of a name have the same length. Two names are similar if the edit distance
    between any of their spellings is at most the block's ``share`` times the longer length.
    """
    block_sizes = names.groupBy("block").count().filter(col("count") > 1)
    candidates = lookup_join(names, materialize(block_sizes), "block", "inner")
    names_with_id = materialize(
        candidates.withColumn("id", monotonically_increasing_id())
    )
    # Spark would size partitions by the input names, but each expands to hundreds of signatures.
    num_partitions = max(
        get_shuffle_parallelism(names.sparkSession),
        names_with_id.count() // _NAMES_PER_TASK,
    )
    use_all_pairs = (col("count") <= _SMALL_BLOCK_SIZE) | (col("share") >= 1)
    spelling_cols = "block", "id", "share", explode("spellings").alias("text")
    texts = (
        names_with_id.filter(~use_all_pairs)
        .repartition(num_partitions, "id")
        .select(*spelling_cols)
    )
    all_pairs_texts = names_with_id.filter(use_all_pairs).select(*spelling_cols)
    signatures = (
        _with_signatures(all_pairs_texts)
        .union(_deletion_signatures(texts))
        .union(_segment_signatures(texts))
    )

    name_lookup = names_with_id.select("id", "block", "name")
    pairs = _find_similar_pairs(signatures, num_partitions).join(name_lookup, "id")
    pairs = pairs.join(
        name_lookup.toDF("other_id", "block", "other"), ["other_id", "block"]
    )
    return pairs.selectExpr(
        "block", "stack(2, name, other, other, name) AS (name, other)"
    )


def _max_edit_distance(length: Column) -> Column:
    return floor(length * col("share"))


def _with_signatures(
    texts: DataFrame, *parts: Column, offers: bool = True, asks: bool = True
) -> DataFrame:
    """Add a ``signature`` and mark each row as a probe (``asks``), index entry (``offers``) or both.

    The ``allows`` column holds the maximum edit distance for index entries and is null otherwise.
    """
    max_edits = (
        when(lit(offers), _max_edit_distance(F.length("text")))
        .cast("int")
        .alias("allows")
    )
    signature = xxhash64("block", *parts).alias("signature")
    return texts.select(signature, "id", "text", max_edits, lit(asks).alias("asks"))


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate deletion signatures for pairs whose longer string has a low edit threshold."""
    variant = col("rest")
    pos = col("at")
    max_edits = _max_edit_distance(F.length("text"))
    texts = texts.filter(max_edits <= _DELETION_DEPTH)
    texts = texts.withColumns({"rest": col("text"), "at": lit(1)})
    # Delete left to right to generate each combination once. A position past the end is a no-op.
    for depth in range(1, _DELETION_DEPTH + 1):
        past_end = F.length(variant) + 1
        start = when(max_edits >= depth, pos).otherwise(past_end)
        texts = texts.withColumn("at", explode(sequence(start, past_end)))
        texts = texts.withColumn("rest", overlay(variant, lit(""), pos, 1))
    return _with_signatures(texts, variant)


def _segment_signatures(texts: DataFrame) -> DataFrame:
    """Generate Pass-Join signatures for the remaining pairs, probing each feasible match length."""
    length, segment_idx, shift = map(col, ("length", "part", "shift"))
    text_length = F.length("text").cast("long")
    max_edits = _max_edit_distance(length)
    length_diff = length - text_length
    start, end = (
        floor(idx * length / (max_edits + 1)) for idx in (segment_idx, segment_idx + 1)
    )
    segment = length, segment_idx, substr("text", start + shift + 1, end - start)
    parts = explode(sequence(lit(0), max_edits))
    length_bucket = struct("block", "length").alias("shelf")

    longer = texts.withColumn("length", text_length).filter(max_edits > _DELETION_DEPTH)
    index_df = longer.withColumn("part", parts).withColumn("shift", lit(0))

    bucket_sizes = materialize(
        longer.groupBy(length_bucket).agg(count_distinct("id").alias("names"))
    )
    match_lengths = explode(
        sequence(text_length, ceil(text_length / (1 - col("share"))))
    )
    shorter = texts.withColumn("length", match_lengths).filter(
        (max_edits > _DELETION_DEPTH) & (length_diff <= max_edits)
    )
    # Bound the shifts: some unchanged segment has no more edits than segments on each side of it.
    segments_after = max_edits - segment_idx
    shifts = sequence(
        greatest(-segment_idx, -length_diff - segments_after),
        least(segment_idx, segments_after - length_diff),
    )
    probe_df = (
        lookup_join(shorter.select("*", length_bucket), bucket_sizes, "shelf", "inner")
        .filter((length_diff > 0) | (col("names") > 1))
        .withColumn("part", parts)
        .withColumn("shift", explode(shifts))
        .filter((start + shift >= 0) & (end + shift <= text_length))
    )
    return _with_signatures(index_df, *segment, asks=False).union(
        _with_signatures(probe_df, *segment, offers=False)
    )


def _is_within_edit_distance(probe: Column, candidate: Column) -> Column:
    """Check a probe against a longer candidate's edit threshold. On length ties, the lower ID probes."""
    length_diff = F.length(candidate["text"]) - F.length(probe["text"])
    is_ordered = (length_diff > 0) | (
        (length_diff == 0) & (probe["id"] < candidate["id"])
    )
    distance = call_function(
        "levenshtein", probe["text"], candidate["text"], candidate["allows"]
    )
    return is_ordered & (distance >= 0)


def _find_similar_pairs(signatures: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``id`` and ``other_id`` of similar names, matching probes to index entries by signature.

    Signatures with few index entries are verified in their partition. Skewed ones use a salted join.
    """
    window = Window.partitionBy("signature")
    entry = struct("id", "text", "allows")
    is_probe = col("asks")
    is_indexed = col("allows").isNotNull()
    is_skewed = col("offered") > _TEXTS_PER_SALT
    has_candidates = F.max(is_probe).over(window) & (
        F.min("id").over(window) < F.max("id").over(window)
    )
    matched_ids = F.filter(
        "others", lambda candidate: _is_within_edit_distance(entry, candidate)
    )["id"]
    skewed_entry = when(
        is_skewed, struct("signature", "offered", "asks", entry.alias("own"))
    )
    results = materialize(
        signatures.repartition(num_partitions, "signature")
        .withColumns(
            {"offered": count("allows").over(window), "is_met": has_candidates}
        )
        .filter(col("is_met") & (col("offered") > 0))
        .withColumn(
            "others", collect_list(when(is_indexed & ~is_skewed, entry)).over(window)
        )
        .select(
            "id",
            when(is_probe, matched_ids).alias("near"),
            skewed_entry.alias("crowded"),
        )
        .select("id", explode_outer("near").alias("other_id"), "crowded")
        .filter(col("other_id").isNotNull() | col("crowded").isNotNull())
    )
    verified_pairs = results.filter(col("crowded").isNull()).select("id", "other_id")
    skewed_df = results.filter(col("crowded").isNotNull()).select("crowded.*")
    return verified_pairs.union(
        _find_similar_pairs_salted(skewed_df, num_partitions)
    ).distinct()


def _find_similar_pairs_salted(skewed_df: DataFrame, num_partitions: int) -> DataFrame:
    """Find similar pairs for skewed signatures, using at most ``num_partitions`` salts for each."""
    join_keys = ["signature", "salt"]
    num_salts = ceil(col("offered") / _TEXTS_PER_SALT)
    num_salts = least(num_salts, lit(num_partitions))

    def salt_and_repartition(condition: Column, salt: Column, alias: str) -> DataFrame:
        salted_df = skewed_df.filter(condition).select(
            "signature", salt.alias("salt"), col("own").alias(alias)
        )
        return salted_df.repartition(num_partitions, *join_keys)

    probe_df = salt_and_repartition(
        col("asks"), explode(sequence(lit(0), num_salts - 1)), "asking"
    )
    index_df = salt_and_repartition(
        col("own.allows").isNotNull(), pmod(xxhash64("own"), num_salts), "offer"
    )
    pairs = probe_df.join(index_df, join_keys).filter(
        _is_within_edit_distance(col("asking"), col("offer"))
    )
    return pairs.select("asking.id", col("offer.id").alias("other_id"))
