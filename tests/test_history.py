from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from dataclasses import astuple, dataclass
from datetime import date, timedelta

import pytest

from rollbook.functions.dates import list_days
from rollbook.operators import scd2, timelines
from rollbook.operators.constraints import ConstraintViolation
from rollbook.plans import history
from rollbook.queries import history as queries
from rollbook.schemas import (
    DIM_STUDENT_SCD2,
    IMPORT_LOG,
    SNAPSHOT_QUARANTINE,
    STUDENT_RECORD,
    STUDENT_SNAPSHOTS,
    STUDENTS,
    Dimension,
)
from rollbook.sources.extract import Extract
from rollbook.sources.snapshots import read_snapshot_files
from tests.helpers import (
    row_multiset,
    day,
    inject_publish_failure,
    make_df,
    listed,
    make_table_df,
    reopen,
    append_rows,
)

RECORD_COLUMNS = " ".join(STUDENT_RECORD)
VERSION_COLUMNS = f"{RECORD_COLUMNS} effective_to is_current version_no"
ONE_DAY = timedelta(days=1)


@dataclass
class Version:
    key: str
    name: str
    program: str
    section: str | None
    start: date
    end: date = date.max
    is_current: bool = False
    number: int = 0

    @property
    def content(self):
        return f"{self.name}|{self.program}|{self.section or ''}"


def reference_merge_for_key(versions, records, repair_timeline):
    current = next((version for version in versions if version.is_current), None)
    new_or_changed = [
        record
        for record in records
        if not versions
        or (
            current
            and record.start >= current.start
            and record.content != current.content
        )
    ]
    if len(new_or_changed) > 1 or len({record.start for record in records}) < len(
        records
    ):
        return
    for record in new_or_changed:
        record.is_current, record.number = True, current.number + 1 if current else 1
        if current:
            current.is_current, current.end = False, record.start - ONE_DAY
        versions.append(record)

    visible = versions if repair_timeline else list(versions)
    for record in sorted(records, key=lambda record: record.start):
        next_start = min(
            (v.start for v in visible if v.start >= record.start), default=record.start
        )
        if next_start > record.start:
            for version in visible:
                if repair_timeline and version.start <= record.start <= version.end:
                    version.end = record.start - ONE_DAY
            record.end, record.number = (
                next_start - ONE_DAY,
                max(v.number for v in visible) + 1,
            )
            versions.append(record)


def reference_merge(history_df, records_df, repair_timeline):
    versions = defaultdict(list)
    batches = defaultdict(list)
    for row in listed(history_df, VERSION_COLUMNS):
        versions[row[0]].append(Version(*row))
    for batch_no, *row in listed(records_df, f"batch_no {RECORD_COLUMNS}"):
        batches[batch_no, row[0]].append(Version(*row))
    for (_, key), batch in sorted(batches.items()):
        reference_merge_for_key(versions[key], batch, repair_timeline)
    return Counter(astuple(version) for group in versions.values() for version in group)


def make_inconsistent_history(seed):
    """Generate a random SCD2 history with data quality issues and one hot key.

    Includes overlaps, gaps, empty validity ranges, duplicate version numbers,
    and misplaced or missing current flags.
    """
    rng, rows = random.Random(seed), []
    for key in range(60):
        version_count = 70 if key == 0 else rng.randint(0, 5)
        current_index = rng.randint(0, version_count)
        for n in range(version_count):
            start = (
                day("2026-01-01")
                + rng.randrange(0, 160 if key == 0 else 30, 2) * ONE_DAY
            )
            end_dates = [start + days * ONE_DAY for days in (-1, 0, 0, 0, 2, 9, 20)]
            end = rng.choice([date.max, *end_dates])
            student = (f"S{key}", "Kim", "BTC", rng.choice([None, "", "A"]))
            rows.append((*student, start, end, n == current_index, rng.randint(1, 6)))
    rng.shuffle(rows)
    return make_table_df(
        DIM_STUDENT_SCD2,
        f"student_sk {VERSION_COLUMNS}",
        [(n, *r) for n, r in enumerate(rows)],
    )


@pytest.mark.parametrize("repair_timeline", [True, False])
def test_merge_batches_matches_reference_on_inconsistent_data(
    repair_timeline, at_any_size
):
    rng = random.Random(8)

    def make_record(batch_no, key, section, offset):
        return (
            batch_no,
            key,
            "Kim",
            "BTC",
            section,
            day("2026-01-01") + offset * ONE_DAY,
        )

    sections = [None, "", "A", "B"]
    rows = [
        make_record(batch_no, f"S{key}", rng.choice(sections), rng.randint(-5, 35))
        for batch_no in (1, 2, 3)
        for key in rng.choices(range(1, 75), k=130)
    ]
    rows += [
        make_record(1, "HOT", "A", 0),
        make_record(2, "HOT", "B", 200),
        make_record(1, "S0", "B", 33),
    ]
    rows += [
        make_record(2 + offset % 2, "HOT", "A", offset) for offset in range(-20, 120)
    ]
    rows += [make_record(3, "S0", "A", 7)] * 60
    history_df = make_inconsistent_history(9)
    records_df = make_table_df(SNAPSHOT_QUARANTINE, f"batch_no {RECORD_COLUMNS}", rows)

    result = scd2.merge_batches(
        history_df, records_df, STUDENTS, [1, 2, 3], repair_timeline
    )
    assert row_multiset(result.history, VERSION_COLUMNS) == reference_merge(
        history_df, records_df, repair_timeline
    )
    assert set(listed(result.accepted, "action")) == {("new",), ("change",), ("late",)}
    assert set(listed(result.rejected, "reason")) == {
        ("same_date",),
        ("competing_changes",),
    }


@pytest.mark.parametrize(
    ("query", "repair_timeline"),
    [
        (queries.merged_history, True),
        (queries.merged_history_with_overlaps, False),
    ],
)
def test_merged_history_matches_reference_on_extract(
    spark, data_dir, query, repair_timeline
):
    history_df = Extract(spark, data_dir).read(DIM_STUDENT_SCD2)
    merged_df = query(spark, data_dir)
    merged_df = merged_df.withColumn(
        "effective_to", merged_df.effective_to.cast("date")
    )
    records_df = queries.snapshot_records(spark, data_dir)
    assert row_multiset(merged_df, VERSION_COLUMNS) == reference_merge(
        history_df, records_df, repair_timeline
    )


def snapshots(*batches):
    """Build snapshots for a single student, with one batch per list of (section, date) pairs."""
    student = {"external_ref": "S1", "full_name": "Alice", "program_code": "BTC"}
    payloads = [
        json.dumps(
            [
                {**student, "section": section, "effective_from": start}
                for section, start in batch
            ]
        )
        for batch in batches
    ]
    rows = [(n, n, payload) for n, payload in enumerate(payloads, start=1)]
    return make_table_df(STUDENT_SNAPSHOTS, "payload_id batch_no payload", rows)


def read_timeline(warehouse):
    versions_df = (
        reopen(warehouse).read(DIM_STUDENT_SCD2).sort("effective_from", "version_no")
    )
    return listed(versions_df, "version_no section effective_to is_current")


FIRST = ("A", "2026-01-01")
MOVE = ("B", "2026-04-01")
CORRECTION = ("C", "2026-02-15")


def test_merge_handles_new_unchanged_changed_and_late_records(warehouse):
    snapshots_df = snapshots([FIRST], [FIRST], [MOVE], [CORRECTION])
    changed_version = (2, "B", date.max, True)
    expected_timelines = [
        [(1, "A", date.max, True)],
        [(1, "A", date.max, True)],
        [(1, "A", day("2026-03-31"), False), changed_version],
        [
            (1, "A", day("2026-02-14"), False),
            (3, "C", day("2026-03-31"), False),
            changed_version,
        ],
    ]
    for batch_no, expected in enumerate(expected_timelines, start=1):
        history.merge_snapshot_batch(warehouse, snapshots_df, batch_no)
        assert read_timeline(warehouse) == expected

    versions_df = warehouse.read(DIM_STUDENT_SCD2).dropna().sort("student_sk")
    assert listed(versions_df, "version_no") == [(1,), (2,), (3,)]


def test_late_record_overlaps_previous_version_without_repair(warehouse):
    snapshots_df = snapshots([FIRST], [MOVE], [CORRECTION])
    history.merge_snapshots(warehouse, snapshots_df, repair_timeline=False)
    assert [end for _, _, end, _ in read_timeline(warehouse)] == [
        day("2026-03-31")
    ] * 2 + [date.max]


def test_change_on_start_date_leaves_empty_validity_range(warehouse):
    history.merge_snapshots(warehouse, snapshots([FIRST], [("B", "2026-01-01")]))
    assert read_timeline(warehouse) == [
        (1, "A", day("2025-12-31"), False),
        (2, "B", date.max, True),
    ]


def test_merge_is_idempotent_and_atomic_across_restarts(warehouse):
    # If replayed after the section change, the repeated section A record would be
    # inserted as a late-arriving version.
    snapshots_df = snapshots(
        [FIRST], [("A", "2026-02-01")], [MOVE], [CORRECTION, CORRECTION]
    )
    history.merge_snapshots(
        warehouse, snapshots_df.filter("batch_no < 3"), batches_per_load=1
    )
    with inject_publish_failure(DIM_STUDENT_SCD2, OSError()), pytest.raises(OSError):
        history.merge_snapshots(warehouse, snapshots_df)
    assert read_timeline(warehouse) == [(1, "A", date.max, True)]

    for _ in range(2):
        history.merge_snapshots(reopen(warehouse), snapshots_df)
    assert [section for _, section, _, _ in read_timeline(warehouse)] == ["A", "B"]
    assert (
        listed(reopen(warehouse).read(SNAPSHOT_QUARANTINE), "reason")
        == [("same_date",)] * 2
    )
    completed_df = (
        reopen(warehouse).read(IMPORT_LOG).filter("status = 'COMPLETED'").sort("log_id")
    )
    assert listed(completed_df, "rows_affected") == [(1,), (0,), (1,), (0,)]


def test_merges_json_files_and_optionally_raises_on_conflicts(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for payload_id, payload in listed(snapshots([FIRST], [MOVE]), "payload_id payload"):
        (input_dir / f"{payload_id}.json").write_text(
            json.dumps(json.loads(payload), indent=2)
        )

    conflicting_df = read_snapshot_files(spark, str(input_dir), 1)
    with pytest.raises(ConstraintViolation, match="competing_changes"):
        history.merge_snapshots(warehouse, conflicting_df, refuse_conflicts=True)
    history.merge_snapshots(
        warehouse, read_snapshot_files(spark, str(input_dir / "1.json"), 1)
    )
    assert read_timeline(warehouse) == [(1, "A", date.max, True)]


def test_history_with_two_current_rows_per_key_is_not_published(warehouse):
    invalid_rows = [
        ("S2", "Bo", "BTC", "A", "2026-01-01", date.max, True, n) for n in (1, 2)
    ]
    append_rows(warehouse, DIM_STUDENT_SCD2, VERSION_COLUMNS, invalid_rows)
    with pytest.raises(ConstraintViolation, match="S2"):
        history.merge_snapshots(warehouse, snapshots([FIRST]))
    assert len(read_timeline(warehouse)) == 2


def test_merge_preserves_surrogate_keys_and_assigns_higher_new_keys(campus):
    id_columns = "student_sk external_ref effective_from valid_from_dt"
    before = set(listed(campus.read(DIM_STUDENT_SCD2), id_columns))
    history.merge_snapshots(campus, campus.read(STUDENT_SNAPSHOTS), batches_per_load=3)
    after = sorted(listed(campus.read(DIM_STUDENT_SCD2), id_columns))
    assert set(after[: len(before)]) == before
    assert len({row[0] for row in after}) == len(after) > len(before)


def test_merge_supports_custom_dimension_with_composite_key():
    price_dim = Dimension(("shop", "item"), ("price",), "price_sk")
    record_schema = "shop int, item string, price int, effective_from date"
    history_df = make_df(
        f"price_sk int, {record_schema}, effective_to date, is_current boolean, version_no int",
        [(1, 1, "tea", 3, "2026-01-01", date.max, True, 1)],
    )
    records_df = make_df(
        record_schema, [(1, "tea", 4, "2026-02-01"), (2, "tea", 3, "2026-02-01")]
    )
    merged_df = scd2.merge(history_df, records_df, price_dim).history
    assert sorted(listed(merged_df, "shop price version_no is_current")) == [
        (1, 3, 1, False),
        (1, 4, 2, True),
        (2, 3, 1, True),
    ]


def test_point_in_time_join_matches_brute_force_lookup(at_any_size):
    history_df = make_inconsistent_history(10)
    versions = listed(history_df, "effective_from student_sk effective_to external_ref")
    days = [*list_days(day("2025-12-30"), day("2026-07-05")), date.max]
    facts = [(f"S{key}", as_of) for key in range(60) for as_of in days]

    def find_expected_sk(key, as_of):
        candidates = [
            (start, sk)
            for start, sk, end, ref in versions
            if ref == key and start <= as_of <= end
        ]
        return max(candidates)[1] if candidates else None

    facts_df = make_df("external_ref string, dated date", facts)
    joined_df = timelines.join_point_in_time(
        facts_df, history_df, STUDENTS, "dated", ["student_sk"]
    )
    assert row_multiset(joined_df) == Counter(
        (*fact, find_expected_sk(*fact)) for fact in facts
    )


def test_repair_removes_overlaps_and_gaps_and_is_idempotent(warehouse, at_any_size):
    warehouse.replace(DIM_STUDENT_SCD2, make_inconsistent_history(11))
    before = row_multiset(warehouse.read(DIM_STUDENT_SCD2).drop("effective_to"))
    assert history.repair_history(warehouse).filter("repaired").count() > 0

    repaired_df = warehouse.read(DIM_STUDENT_SCD2)
    assert row_multiset(repaired_df.drop("effective_to")) == before
    issues_df = timelines.check_timelines(repaired_df, STUDENTS)
    assert issues_df.filter("overlap_count + gap_count > 0").count() == 0
    assert history.repair_history(warehouse).filter("repaired").count() == 0


def test_merge_rewrites_only_buckets_of_changed_students(campus):
    def merge_and_count_rewritten_buckets(batch_no: int) -> int:
        folders_before = set(campus.folders(DIM_STUDENT_SCD2))
        snapshot_row = (batch_no, batch_no, json.dumps([record]))
        history.merge_snapshots(
            campus,
            make_table_df(
                STUDENT_SNAPSHOTS, "payload_id batch_no payload", [snapshot_row]
            ),
        )
        return len(folders_before - set(campus.folders(DIM_STUDENT_SCD2)))

    version_count = campus.replace(
        DIM_STUDENT_SCD2, campus.read(DIM_STUDENT_SCD2)
    ).row_count
    external_ref = (
        campus.read(DIM_STUDENT_SCD2).filter("is_current").first().external_ref
    )
    record = dict(
        zip(STUDENT_RECORD, (external_ref, "New Name", "BTC", "A", "2030-01-01"))
    )
    assert [
        merge_and_count_rewritten_buckets(1),
        merge_and_count_rewritten_buckets(2),
    ] == [1, 0]
    assert campus.read(DIM_STUDENT_SCD2).count() == version_count + 1


def test_union_of_new_changed_and_late_versions_matches_full_merge(spark, small_dir):
    new, changed, late = (
        query(spark, small_dir).collect()
        for query in (
            queries.first_versions,
            queries.changed_versions,
            queries.late_versions,
        )
    )
    assert {row.version_no for row in new} == {1} and not any(
        row.is_current for row in late
    )
    assert len({row.external_ref for row in new}) == len(new)

    changed.sort(key=lambda row: (row.external_ref, row.batch_no, row.version_no))
    for expired, successor in zip(changed[::2], changed[1::2], strict=True):
        assert (
            expired[:2] == successor[:2]
            and successor.version_no == expired.version_no + 1
        )
        assert not expired.is_current and expired.effective_to < str(
            successor.effective_from
        )

    max_sk = max(
        listed(Extract(spark, small_dir).read(DIM_STUDENT_SCD2), "student_sk")
    )[0]
    inserted_df = queries.merged_history(spark, small_dir).filter(
        f"student_sk > {max_sk}"
    )
    assert Counter(row[1:] for row in new + changed[1::2] + late) == row_multiset(
        inserted_df.drop("student_sk")
    )
