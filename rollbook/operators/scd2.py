"""SCD Type 2 dimensions: one row per version of a key, with inclusive start and end dates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from rollbook.functions.text import row_hash
from rollbook.operators.ordered import (
    OrderedGroups,
    SlicedWindowFunction,
    lead_value,
    group_max,
    group_sum,
    max_before,
    next_non_null,
    lag_value,
    row_number,
    running_sum,
)
from rollbook.schemas import Dimension
from rollbook.sources.scratch import materialize

OPEN_END = "9999-12-31"

# Merge actions for an incoming record.
NEW = "new"
CHANGE = "change"
LATE = "late"
NONE = "none"
# Reasons for rejecting all of a key's records in a batch.
SAME_DATE = "same_date"
COMPETING_CHANGES = "competing_changes"


@dataclass(frozen=True)
class MergeResult:
    """Versions and records after a merge, materialized once and shared by the views below."""

    rows: DataFrame
    history_columns: Sequence[str]
    record_columns: Sequence[str]

    @property
    def history(self) -> DataFrame:
        """All versions after the merge. New ones have no surrogate key yet."""
        return self.rows.filter(_is_version()).select(*self.history_columns)

    @property
    def accepted(self) -> DataFrame:
        """The records inserted as versions, with their ``action``."""
        accepted_df = self.rows.filter(col("action").isin(NEW, CHANGE, LATE))
        return accepted_df.select(*self.record_columns, "action")

    def added(self, action: str) -> DataFrame:
        """Return the versions inserted by the given ``action``, with their ``batch_no``."""
        return self.rows.filter(col("action") == action).select(
            *self.history_columns, "batch_no"
        )

    @property
    def expired(self) -> DataFrame:
        """The versions expired by the merge, with the ``batch_no`` of their successor."""
        expired_df = self.rows.dropna(subset="expired_in")
        return expired_df.select(
            *self.history_columns, col("expired_in").alias("batch_no")
        )

    @property
    def rejected(self) -> DataFrame:
        """The records rejected by the merge, with their ``reason``."""
        rejected_df = self.rows.filter(col("action").isin(SAME_DATE, COMPETING_CHANGES))
        return rejected_df.select(*self.record_columns, col("action").alias("reason"))


def open_end() -> Column:
    """Return the sentinel end date for an open-ended version."""
    return lit(OPEN_END).cast("date")


def merge(
    history_df: DataFrame,
    records_df: DataFrame,
    dimension: Dimension,
    repair_timeline: bool = True,
) -> MergeResult:
    """Merge one batch of records; see ``merge_batches``."""
    batch_df = records_df.withColumn("batch_no", lit(0))
    result = merge_batches(history_df, batch_df, dimension, [0], repair_timeline)
    return MergeResult(result.rows, result.history_columns, records_df.columns)


def merge_batches(
    history_df: DataFrame,
    records_df: DataFrame,
    dimension: Dimension,
    batch_numbers: Sequence[int],
    repair_timeline: bool = True,
) -> MergeResult:
    """Merge records (keys, tracked attributes, ``effective_from``, ``batch_no``) batch by batch.

    These rules apply per key, each to the result of the previous ones:

    1. A record with a new key is inserted as current version 1.
    2. A record with changed attributes, effective on or after the current version's start, expires
       that version the day before and becomes the next one.
    3. A late-arriving record, whose date precedes some version's start and matches no start date,
       becomes a non-current version that ends the day before the next version starts.

    With ``repair_timeline``, versions that cover a late record's date end the day before it, and
    late records are numbered oldest first. Without it, those versions are not truncated and a
    key's late records in one batch share the next version number.

    All of a key's records in a batch are rejected if two share a date or two would become current.

    Versions and records are sorted into one timeline per key, and each batch takes two window
    passes over it. Except for hot keys, the history is shuffled only once across all batches.
    """
    records_df = records_df.filter(col("batch_no").isin(list(batch_numbers)))
    history_columns = list(dict.fromkeys([*history_df.columns, "row_hash"]))
    output_columns = dict.fromkeys(
        [*history_columns, *records_df.columns, "action", "expired_in"]
    )
    partial_dfs = [
        _merge_sequentially(timelines, sorted(batch_numbers), repair_timeline).select(
            *output_columns
        )
        for timelines in _build_timelines(history_df, records_df, dimension).apart()
    ]
    merged_df = materialize(reduce(DataFrame.union, partial_dfs))
    return MergeResult(merged_df, history_columns, records_df.columns)


def preview_merge(
    history_df: DataFrame, records_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Dry-run the merge, evaluating each record independently against the history.

    Adds ``action``, the ``version_no`` and ``effective_to`` the record would get, and ``row_hash``.
    """
    timelines = _build_timelines(history_df, records_df, dimension)
    df = timelines.annotate(
        timelines.rows,
        **_stored_state_windows(),
        _next_start=next_non_null(when(_is_version(), col("effective_from"))),
    ).filter(~_is_version())
    action = (
        when(_is_new_key(), NEW)
        .when(_changes_current_version(), CHANGE)
        .when(_is_late_arriving(), LATE)
        .otherwise(NONE)
    )
    becomes_current = col("action").isin(NEW, CHANGE)
    is_late = col("action") == LATE
    return df.withColumn("action", action).select(
        *records_df.columns,
        "action",
        when(becomes_current, _next_version())
        .when(is_late, col("_top_version") + 1)
        .alias("version_no"),
        when(becomes_current, open_end())
        .when(is_late, date_sub("_next_start", 1))
        .alias("effective_to"),
        "row_hash",
    )


def build_history(
    records_df: DataFrame, dimension: Dimension, arrival_columns: Sequence[str]
) -> DataFrame:
    """Build a full history without gaps or overlaps from all records in date order.

    Records are deduplicated by key and date, keeping the latest by ``arrival_columns``. A record
    whose tracked attributes match the previous record's does not create a version.
    """
    start = col("effective_from")
    hashed_df = records_df.withColumn("row_hash", row_hash(*dimension.tracked))
    timelines = OrderedGroups.of(hashed_df, dimension.keys, [start, *arrival_columns])

    df = timelines.annotate(timelines.rows, _next_start=lead_value(start))
    df = df.filter(~start.eqNullSafe(col("_next_start")))
    df = timelines.annotate(df, _previous_hash=lag_value("row_hash"))
    df = df.filter(~col("row_hash").eqNullSafe(col("_previous_hash")))
    df = timelines.annotate(df, _next_start=lead_value(start), version_no=row_number())
    return df.select(
        *dimension.keys,
        *dimension.tracked,
        start,
        coalesce(date_sub("_next_start", 1), open_end()).alias("effective_to"),
        col("_next_start").isNull().alias("is_current"),
        col("version_no").cast("int"),
        "row_hash",
    )


def _build_timelines(
    history_df: DataFrame, records_df: DataFrame, dimension: Dimension
) -> OrderedGroups:
    """Order each key's rows by date; on ties, stored versions come first, then records by batch."""
    content_hash = row_hash(*dimension.tracked)
    has_hash = "row_hash" in history_df.columns
    versions_df = history_df.withColumns(
        {
            "row_hash": (
                coalesce("row_hash", content_hash) if has_hash else content_hash
            ),
            "_tie": xxhash64(dimension.surrogate_key),
        }
    )
    incoming_df = records_df.withColumns(
        {
            "row_hash": content_hash,
            "action": lit(NONE),
            "_turn": col("batch_no") if "batch_no" in records_df.columns else lit(0),
            "_tie": xxhash64(*records_df.columns),
        }
    )
    combined_df = versions_df.unionByName(incoming_df, allowMissingColumns=True)
    return OrderedGroups.of(
        combined_df, dimension.keys, ["effective_from", "_turn", "_tie"]
    )


def _is_version() -> Column:
    return col("version_no").isNotNull()


def _stored_state_windows() -> dict[str, SlicedWindowFunction]:
    """Return the window functions that summarize a key's stored versions for classification."""
    start = when(_is_version(), col("effective_from"))
    return {
        "_current": group_max(
            when(col("is_current"), _current_version_struct(col("version_no")))
        ),
        "_top_version": group_max("version_no"),
        "_last_start": group_max(start),
        "_start_before": max_before(start),
    }


def _current_version_struct(version_no: Column) -> Column:
    return struct("effective_from", version_no.alias("version_no"), "row_hash")


def _is_new_key() -> Column:
    return col("_top_version").isNull()


def _changes_current_version() -> Column:
    starts_on_or_after_current = col("effective_from") >= col("_current.effective_from")
    return starts_on_or_after_current & (col("row_hash") != col("_current.row_hash"))


def _is_late_arriving(new_current_start: Column | None = None) -> Column:
    start = col("effective_from")
    last_start = greatest("_last_start", lit(new_current_start))
    return (start < last_start) & ~start.eqNullSafe(col("_start_before"))


def _next_version() -> Column:
    return coalesce("_current.version_no", lit(0)) + 1


def _merge_sequentially(
    timelines: OrderedGroups, batch_numbers: Sequence[int], repair_timeline: bool
) -> DataFrame:
    """Classify and apply each batch in order; ``_due`` flags the records of the active batch."""
    date_batch_key = struct("effective_from", "batch_no")
    df = timelines.annotate(
        timelines.rows,
        **_stored_state_windows(),
        _previous_slot=lag_value(date_batch_key),
    )
    df = df.withColumn("_shares_date", date_batch_key.eqNullSafe(col("_previous_slot")))
    df = df.withColumn("expired_in", lit(None).cast("int"))
    retained_columns = [name for name in df.columns if name != "_previous_slot"]

    classify_windows, classify_columns = _build_classify_step()
    apply_windows, apply_columns = _build_apply_step(repair_timeline)
    for batch_no in batch_numbers:
        in_batch = col("batch_no") == batch_no
        df = timelines.settle(df.select(*retained_columns, in_batch.alias("_due")))
        df = df.withColumn("_batch", lit(batch_no))
        df = timelines.annotate(df, **classify_windows).withColumns(classify_columns)
        df = timelines.annotate(df, **apply_windows).withColumns(apply_columns)
    return df


def _build_classify_step() -> tuple[dict[str, SlicedWindowFunction], dict[str, Column]]:
    """Build the window functions and column expressions that classify a batch.

    They set ``_action`` on the batch's records, and ``_opened`` (the key's new current version, if
    any) on all rows.
    """
    in_batch = col("_due")
    becomes_current = in_batch & (_is_new_key() | _changes_current_version())
    window_fns = {
        "_openings": group_sum(becomes_current.cast("int")),
        "_opened": group_max(
            when(becomes_current, _current_version_struct(_next_version()))
        ),
        "_date_clash": group_max(in_batch & col("_shares_date")),
    }
    has_competing_changes = col("_openings") > 1
    rejection_reason = when(col("_date_clash"), SAME_DATE).when(
        has_competing_changes, COMPETING_CHANGES
    )
    action = (
        rejection_reason.when(_is_new_key(), NEW)
        .when(_changes_current_version(), CHANGE)
        .when(_is_late_arriving(col("_opened.effective_from")), LATE)
    )
    new_current_version = when(rejection_reason.isNull(), col("_opened"))
    return window_fns, {
        "_action": when(in_batch, action),
        "_opened": new_current_version,
    }


def _build_apply_step(
    repair_timeline: bool,
) -> tuple[dict[str, SlicedWindowFunction], dict[str, Column]]:
    """Build the window functions and column expressions that apply a classified batch.

    They turn accepted records into versions, end superseded versions and update the key's state.
    """
    start = col("effective_from")
    new_current_start = col("_opened.effective_from")
    becomes_current = col("_action").isin(NEW, CHANGE)
    is_late = col("_action") == LATE
    window_fns = {
        "_late_place": running_sum(when(is_late, 1)),
        "_late_count": group_sum(when(is_late, 1)),
        "_next_late": next_non_null(when(is_late, start)),
        "_next_start": next_non_null(when(becomes_current | _is_version(), start)),
        "_added_before": max_before(when(becomes_current | is_late, start)),
    }

    def compute_version_no(late_count_col: str) -> Column:
        late_count = coalesce(late_count_col, lit(0)).cast("int")
        offset = late_count if repair_timeline else least(late_count, lit(1))
        return greatest("_top_version", "_opened.version_no") + offset

    should_expire = col("is_current") & new_current_start.isNotNull()
    end = (
        when(becomes_current, open_end())
        .when(is_late, date_sub("_next_start", 1))
        .when(should_expire, date_sub(new_current_start, 1))
        .otherwise(col("effective_to"))
    )
    version_no = when(becomes_current, _next_version()).when(
        is_late, compute_version_no("_late_place")
    )
    is_current = when(becomes_current, True).when(is_late | should_expire, False)
    return window_fns, {
        "effective_to": (
            least(end, date_sub("_next_late", 1)) if repair_timeline else end
        ),
        "version_no": version_no.otherwise(col("version_no")),
        "is_current": is_current.otherwise(col("is_current")),
        "action": coalesce("_action", "action"),
        "expired_in": when(should_expire, col("_batch")).otherwise(col("expired_in")),
        "_current": coalesce("_opened", "_current"),
        "_top_version": compute_version_no("_late_count"),
        "_last_start": greatest("_last_start", new_current_start),
        "_start_before": greatest("_start_before", "_added_before"),
    }
