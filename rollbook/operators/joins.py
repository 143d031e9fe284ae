"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rollbook.operators.ordered import last_non_null, next_non_null, with_window_columns
from rollbook.operators.skew import fits_broadcast, sample_slices
from rollbook.sources.scratch import materialize

_BLOOM_FILTER_WORDS = 1 << 19
_BITMAP_WORDS = 16
_MOST_BROADCAST_WORDS = 1 << 23


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join a fact table to a dimension table on ``key``.

    The dimension is broadcast if its size is under Spark's threshold. Otherwise both sides are
    shuffled: fact rows with a hot key are salted across as many tasks as needed, and only those
    keys' dimension rows are replicated.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    hot_keys = _find_hot_keys(facts, key)
    if hot_keys is None:
        return facts.join(dimension, key, how)

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = rows.join(
            broadcast(hot_keys), col(key).eqNullSafe(col("_hot_key")), "left"
        )
        return joined_df.select(*rows.columns, salt.alias("_salt"))

    num_salts = coalesce("_salts", lit(1))
    salted_facts = with_salt(facts, pmod(xxhash64(*facts.columns), num_salts))
    replicated_dimension = with_salt(
        dimension, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [key, "_salt"], how).drop("_salt")


def exclude_keys(facts: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti-join ``facts`` to ``excluded`` using ``lookup_join``. Excluded keys must be distinct."""
    joined_df = lookup_join(
        facts, excluded.select(key, lit(True).alias("_excluded")), key
    )
    return joined_df.filter(col("_excluded").isNull()).select(*facts.columns)


def bloom_prefilter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys may occur in ``build_df`` (null-safe), without shuffling ``rows``.

    ``build_df`` is summarized as a blocked Bloom filter: a table of 64-bit words where each key
    sets three bits in one word. Its size is bounded, so it is safe to broadcast. There are no false
    negatives; the false-positive rate is about 2% at four million keys and rises beyond that.
    """
    hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    word_idx = expr(f"pmod(shiftright({hash_expr}, 18), {_BLOOM_FILTER_WORDS})")
    bit_positions = (
        f"int(shiftright({hash_expr}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {pos})" for pos in bit_positions))
    build_keys = build_df.select(
        *(col(name).cast(rows.schema[name].dataType) for name in keys)
    )
    bloom_filter = build_keys.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (col("_word") == word_idx) & (col("_bits").bitwiseAND(mask) == mask)
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def with_flags(rows: DataFrame, flags_df: DataFrame, id_col: str) -> DataFrame:
    """Join the boolean columns of ``flags_df`` on ``id_col``, defaulting to false if unmatched.

    IDs should form consecutive runs, like those from ``monotonically_increasing_id``, so the flags
    pack into bitmaps at one bit per row. Up to 64 MB of bitmaps are broadcast to avoid shuffling
    ``rows``. Beyond that, rows are shuffle-joined by bitmap, with at most 1,024 rows per bitmap.
    """
    flag_cols = [name for name in flags_df.columns if name != id_col]
    bitmap_idx = expr(f"`{id_col}` div {64 * _BITMAP_WORDS}")
    word_idx = expr(f"int(`{id_col}` div 64 % {_BITMAP_WORDS})")
    mask = expr(f"shiftleft(1L, int(`{id_col}` % 64))")

    def pack_flag(flag: str) -> Column:
        word_masks = (
            when(col(flag) & (word_idx == idx), mask) for idx in range(_BITMAP_WORDS)
        )
        return array(*map(bit_or, word_masks)).alias(flag)

    bitmaps = materialize(
        flags_df.groupBy(bitmap_idx.alias("_bitmap")).agg(*map(pack_flag, flag_cols))
    )
    if bitmaps.count() * len(flag_cols) * _BITMAP_WORDS <= _MOST_BROADCAST_WORDS:
        bitmaps = broadcast(bitmaps)
    unpacked_flags = (
        col(flag)[word_idx].bitwiseAND(mask).eqNullSafe(mask).alias(flag)
        for flag in flag_cols
    )
    return rows.join(bitmaps, bitmap_idx == col("_bitmap"), "left").select(
        *rows.columns, *unpacked_flags
    )


def _find_hot_keys(facts: DataFrame, key: str) -> DataFrame | None:
    """Return keys that span multiple slices, with one salt per slice (a few slices per task)."""
    sample = sample_slices(facts.select(key))
    if sample is None:
        return None
    salt_counts = sample.rows.groupBy(col(key).alias("_hot_key")).agg(
        ceil(count("*") / sample.rows_per_slice).alias("_salts")
    )
    # Collect once so that both sides of the join are salted from the same list.
    hot_keys = salt_counts.filter(col("_salts") > 1).toArrow()
    return (
        facts.sparkSession.createDataFrame(hot_keys, salt_counts.schema)
        if hot_keys.num_rows
        else None
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    direction: Literal["backward", "forward"] = "backward",
    allow_equal: bool = True,
) -> DataFrame:
    """Join each left row to the nearest right row in time with the same keys, as ``match``.

    ``match`` is a struct of the right row's non-key columns, or null if there is no row in that
    direction. Null keys and times never match. Ties between right rows with the same keys and time
    are broken deterministically. Both sides are unioned and sorted, so the work is linear in their
    sizes, whereas a range join would compare all pairs for a key.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(
            f"The direction must be 'backward' or 'forward', not {direction!r}."
        )
    payload_cols = [name for name in right.columns if name not in keys]
    right_first_on_ties = (direction == "backward") == allow_equal
    probes = left.withColumns(
        {"_time": col(left_time), "_side": lit(0), "_tie": xxhash64(*left.columns)}
    )
    candidates = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        col(right_time).alias("_time"),
        lit(-1 if right_first_on_ties else 1).alias("_side"),
        xxhash64(*payload_cols).alias("_tie"),
        struct(*payload_cols).alias("_candidate"),
    )
    nearest = (
        last_non_null("_candidate")
        if direction == "backward"
        else next_non_null("_candidate")
    )
    combined_df = probes.unionByName(candidates, allowMissingColumns=True)
    return (
        with_window_columns(
            combined_df, keys, ["_time", "_side", "_tie"], match=nearest
        )
        .filter(col("_side") == 0)
        .select(
            *left.columns, when(col("_time").isNotNull(), col("match")).alias("match")
        )
    )
