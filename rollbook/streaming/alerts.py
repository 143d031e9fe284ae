"""Streaming alerts for IN punches that have no matching OUT punch.

State is kept in two tables: the unmatched INs, and the OUTs received so far, which may match a
late-arriving IN. Timeouts use event time (the latest punch seen), not processing time.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.dates import timestamp_literal
from rollbook.operators.attendance import is_in_punch
from rollbook.reports.punches import MAX_VISIT_HOURS, find_unmatched_ins
from rollbook.schemas import RECEIVED_OUT, UNANSWERED_IN
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.increments import Increment, start_job

_LATEST_EVENT_TIME_KEY = "missing_out/latest_punch_at"
_ALERT_COLUMNS = ("punch_id", "user_id", "punch_at", "device_id")


def start_missing_out_alerts(
    warehouse: Warehouse, punches_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Alert on each IN that times out without an OUT; a late-arriving OUT retracts the alert."""
    return start_job(
        warehouse,
        "missing_out",
        punches_df,
        lambda batch: _process_micro_batch(warehouse, batch),
        every,
    )


def get_open_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the unmatched IN punches that have timed out."""
    return warehouse.read(UNANSWERED_IN).filter("is_alert").select(*_ALERT_COLUMNS)


def _with_adjacent_days(days: Iterable[date], step: int) -> list[date]:
    return sorted(
        {day + timedelta(days=offset) for day in days for offset in (0, step)}
    )


def _process_micro_batch(warehouse: Warehouse, batch: Increment) -> None:
    punches_df = batch.rows
    daily_max_df = punches_df.groupBy(to_date("punch_at")).agg(
        F.max("punch_at").alias("latest")
    )
    # The daily maximums are enough to derive both the affected days and the latest event time.
    event_times = [row.latest for row in daily_max_df.collect()]
    if not event_times:
        return
    if previous_max_time := warehouse.mark(_LATEST_EVENT_TIME_KEY):
        event_times.append(datetime.fromisoformat(previous_max_time))

    # A visit is shorter than a day, so a new OUT can only match an IN from the same or previous
    # day. INs that have not timed out are likewise within a day of the previous max event time.
    days = _with_adjacent_days((event_time.date() for event_time in event_times), -1)
    ins_df = warehouse.read(UNANSWERED_IN, days).withColumn("direction", lit("IN"))
    outs_df = warehouse.read(RECEIVED_OUT, _with_adjacent_days(days, 1))
    state_df = ins_df.unionByName(
        outs_df.withColumn("direction", lit("OUT")), allowMissingColumns=True
    )
    columns = [*_ALERT_COLUMNS, "direction"]

    cutoff = timestamp_literal(max(event_times) - timedelta(hours=MAX_VISIT_HOURS))
    unmatched_df = find_unmatched_ins(
        state_df.select(*columns).union(punches_df.select(*columns))
    )
    unmatched_df = unmatched_df.withColumn("is_alert", col("punch_at") < cutoff)
    warehouse.publish(
        warehouse.write(RECEIVED_OUT, punches_df.filter(~is_in_punch())),
        warehouse.write(
            UNANSWERED_IN, unmatched_df, replaces=warehouse.folders(UNANSWERED_IN, days)
        ),
        marks={**batch.marks, _LATEST_EVENT_TIME_KEY: max(event_times).isoformat()},
    )
