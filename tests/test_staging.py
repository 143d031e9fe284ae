from __future__ import annotations

import gzip

import pytest

from rollbook.plans.nightly import run_nightly
from rollbook.plans.staging import (
    summarize_staged_files,
    stage_files,
    get_staging_outcomes,
)
from rollbook.schemas import DIM_USER, FACT_DAILY_ATTENDANCE, FACT_PUNCH, PUNCH_RAW
from rollbook.sources.extract import Extract
from rollbook.sources.punch_files import HEADER, stream_lines
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.punches import start_staging
from tests.helpers import (
    row_multiset,
    day,
    inject_publish_failure,
    listed,
    parse_timestamp,
    reopen,
)

VALID_LINE = "C1,2026-06-01 09:00:00,GATE,IN"


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def deliver(landing, name, *lines):
    path = landing / name
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\r\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)


def test_lines_are_staged_skipped_or_quarantined_with_reason(warehouse, landing):
    # These malformed lines are synthetic test data.
    rejected = {
        "C1,2026-06-01 09:00:00,GATE": "field_count",
        '"C,1",2026-06-01 09:00:00,GATE,IN': "field_count",
        f"{VALID_LINE},": "field_count",
        " ": "field_count",
        "C1,never,,IN": "empty_field",
        f"{'x' * 65},never,GATE,IN": "too_long",
        f"{VALID_LINE}{' ' * 9}": "too_long",
        "C1,2026-06-31 09:00:00,GATE,IN": "bad_time",
        HEADER.replace("direction", "way"): "bad_time",
    }
    valid_edge_case = f"{'𠮷' * 64},2026-06-01T23:59:59.999, gate ,?"
    deliver(
        landing, "batch_id=B1/a.csv", HEADER, *rejected, "", HEADER, valid_edge_case
    )
    stage_files(warehouse, str(landing))

    outcomes = get_staging_outcomes(warehouse)
    assert dict(listed(outcomes, "rejected_line outcome")) == {
        **rejected,
        None: "staged",
    }
    assert listed(
        warehouse.read(PUNCH_RAW), "user_external_ref punch_at device_id direction"
    ) == [("𠮷" * 64, parse_timestamp("2026-06-01 23:59:59"), " gate ", "?")]
    counts = listed(
        summarize_staged_files(warehouse), "staged_lines rejected_lines skipped_lines"
    )
    assert counts == [(1, len(rejected), 3)]


def test_batch_id_and_file_name_are_parsed_from_path(warehouse, landing):
    deliver(landing, "batch_id=007/Süd 1+2.csv.gz", VALID_LINE)
    deliver(landing, "batch_id=007/100% [a].csv", VALID_LINE)
    deliver(landing, "batch_id=a%2Fb/file_name=big.csv/part-0", VALID_LINE)
    deliver(landing, "batch_id=a%2Fb/file_name=big.csv/part-1", VALID_LINE)
    assert stage_files(warehouse, str(landing), files_per_load=3) == 4
    assert sorted(
        listed(summarize_staged_files(warehouse), "batch_id file_name staged_lines")
    ) == [
        ("007", "100% [a].csv", 1),
        ("007", "Süd 1+2.csv.gz", 1),
        ("a/b", "big.csv", 2),
    ]


def test_byte_order_mark_is_stripped(warehouse, landing):
    deliver(landing, "batch_id=B1/a.csv", f"\ufeff{HEADER}")
    stage_files(warehouse, str(landing))
    assert listed(summarize_staged_files(warehouse), "skipped_lines") == [(1,)]


def test_file_outside_batch_directory_is_ignored(warehouse, landing):
    deliver(landing, "notes.txt", VALID_LINE)
    assert stage_files(warehouse, str(landing)) == 0


def test_retry_stages_only_new_files(warehouse, landing):
    assert stage_files(warehouse, str(landing)) == 0
    deliver(landing, "batch_id=B1/a.csv", VALID_LINE, VALID_LINE, "junk")
    assert stage_files(warehouse, str(landing)) == 2
    deliver(landing, "batch_id=B1/b.csv", VALID_LINE)
    assert stage_files(warehouse, str(landing)) == 1

    assert len(set(listed(warehouse.read(PUNCH_RAW).dropna(), "stg_id"))) == 3
    assert get_staging_outcomes(warehouse).count() == 4


def test_stream_stages_each_file_exactly_once(spark, warehouse, landing):
    def process_available_files():
        lines = stream_lines(spark, str(landing), files_per_increment=1)
        start_staging(reopen(warehouse), lines).awaitTermination()

    process_available_files()
    deliver(landing, "batch_id=B1/a.csv", VALID_LINE, "junk")
    crash = inject_publish_failure(PUNCH_RAW, OSError("lost"), afterwards=True)
    with crash, pytest.raises(Exception, match="lost"):
        process_available_files()
    deliver(landing, "batch_id=B2/a.csv", HEADER)
    process_available_files()

    summaries = listed(
        summarize_staged_files(reopen(warehouse)), "batch_id staged_lines last_punch_at"
    )
    assert sorted(summaries) == [
        ("B1", 1, parse_timestamp("2026-06-01 09:00")),
        ("B2", 0, None),
    ]
    assert get_staging_outcomes(reopen(warehouse)).count() == 2


def test_nightly_run_restarted_at_each_stage_matches_uninterrupted_run(
    spark, small_dir, landing, tmp_path
):
    external_ref = Extract(spark, small_dir).read(DIM_USER).first().external_ref
    deliver(landing, "batch_id=B1/a.csv", VALID_LINE.replace("C1", external_ref))

    def run(name):
        root = str(tmp_path / name)
        date_range = (day("2026-05-29"), day("2026-06-01"))
        report = run_nightly(spark, small_dir, root, *date_range, str(landing))
        tables = (PUNCH_RAW, FACT_PUNCH, FACT_DAILY_ATTENDANCE)
        table_dfs = [
            Warehouse(spark, root).read(table).drop(*table.stamps) for table in tables
        ]
        return [
            row_multiset(df.drop("stg_id", "punch_id")) for df in (report, *table_dfs)
        ]

    for table in (PUNCH_RAW, FACT_PUNCH, FACT_DAILY_ATTENDANCE):
        with inject_publish_failure(table, OSError("lost")), pytest.raises(OSError):
            run("restarted")
        assert not Warehouse(spark, str(tmp_path / "restarted")).folders(
            FACT_DAILY_ATTENDANCE
        )
    assert run("restarted") == run("undisturbed") == run("undisturbed")


def test_ignored_files_are_reported_once(warehouse, landing):
    for name in (
        "batch_id=B/a.csv",
        "batch_id=B/_gate.csv",
        "batch_id=B/_SUCCESS",
        "stray.csv",
    ):
        deliver(landing, name, VALID_LINE)
    assert [stage_files(warehouse, str(landing)) for _ in range(2)] == [1, 0]
    ignored_files = listed(warehouse.table("ignored_file").sort("path"), "path reason")
    assert [(path.rpartition("/")[2], reason) for path, reason in ignored_files] == [
        ("_gate.csv", "hidden_name"),
        ("stray.csv", "no_batch"),
    ]
