from __future__ import annotations

import json
import shlex

import pytest

from rollbook.cli import main
from rollbook.plans.views import register_warehouse, store_date_dimension
from rollbook.schemas import STUDENT_RECORD
from tests.helpers import day

APRIL_ARGS = "--from 2026-04-01 --to 2026-04-30"


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command_line):
        command, *arguments = shlex.split(command_line)
        main([command, str(tmp_path / "warehouse"), *arguments], spark)
        return capsys.readouterr().out

    return run_command


def test_daily_workflow_end_to_end(run, small_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "batch_id=B1").mkdir(parents=True)
    (landing_dir / "batch_id=B1" / "gate.csv").write_text(
        "GATEPASS01,2026-06-01 09:00:00,G,in\n"
    )

    steps = {
        f"init {small_dir}": "dim_date",
        f"stage {landing_dir}": "Staged 1 rows",
        "import B1 --source gate.csv": "B1: COMPLETED, 1 rows",
        "import B1": "B1: SKIPPED_IDEMPOTENT",
        f"nightly {small_dir} --landing {landing_dir} {APRIL_ARGS}": "absenteeism_pct",
        "import": "Nothing is pending",
        "close --from 2026-06-01 --to 2026-06-01": "Stored",
        "merge-history": "5: COMPLETED",
        "upsert-users": "COMPLETED",
        "post-payments --as-of 2026-06-01": "Posted payments",
        f"absenteeism {APRIL_ARGS}": "working_days",
        f"collections {APRIL_ARGS} --top 3": "90+",
        "check fact_payment": "payment_amount",
        "orphans punch_raw user_external_ref dim_user external_ref": "orphan_value",
        "duplicates dim_user email --limit 1": "dup_count",
        "health fact_punch --rows-per-file 1000": "recommendation",
        "compact fact_punch --rows-per-file 1000 --what-if": "files_after",
        "unused": "/import_log/",
    }
    for command_line, expected in steps.items():
        assert expected in run(command_line), command_line


def test_sql_command_resolves_tables_views_and_functions(
    spark, run, small_dir, tmp_path
):
    run(f"init {small_dir}")
    run("close --from 2026-04-15 --to 2026-04-15")
    statement = """
        SELECT day_name, business_days_between(attendance_date, attendance_date + 2) AS days
        FROM vw_attendance_daily JOIN vw_finance_summary USING (user_id)
        JOIN dim_user USING (user_id)"""
    run(f"sql {shlex.quote(statement)} --output {tmp_path}/out")
    assert {
        tuple(row) for row in spark.read.parquet(f"{tmp_path}/out/result").collect()
    } == {("Wednesday", 3)}


def test_audit_payment_load_and_maintenance_commands(run, small_dir, tmp_path):
    record = ("NEW001", "Kim Park", "BTC", "A", "2026-06-01")
    (tmp_path / "delivery.json").write_text(
        json.dumps([dict(zip(STUDENT_RECORD, record))])
    )
    holidays_path = f"{small_dir}/holiday.parquet"
    orders_path = f"{small_dir}/orders.parquet"
    steps = {
        f"init {small_dir}": "payment_raw",
        "audit dim_user holiday": "Audited: dim_user, holiday",
        "audit dim_user --detach": "Audited: holiday",
        "import-payments FEE-2026-06-02 --source desk": "FEE-2026-06-02: COMPLETED",
        "billing --at 2026-06-04T02:00": "owed_over_90",
        "import-payments": "FEE-2026-06-02: SKIPPED_IDEMPOTENT",
        "as-of dim_user 2025-12-31 --entries audit_archive": "source_audit_id",
        f"load holiday {holidays_path} again": "again: COMPLETED, 0 rows",
        f"load holiday {holidays_path} anew --replace --strict": "anew: COMPLETED, 60 rows",
        f"merge-history --json {tmp_path}/delivery.json 9": "9: COMPLETED, 1 rows",
        f"duplicates {orders_path} o_custkey": "dup_count",
        f"orphans {orders_path} o_custkey dim_user user_id": "orphan_value",
        "health --rows-per-file 1000": "fact_payment",
        "compact --rows-per-file 1000 --what-if": "REBUILD",
    }
    for command_line, expected in steps.items():
        assert expected in run(command_line), command_line


def test_sql_business_days_uses_stored_date_dimension(spark, campus):
    store_date_dimension(campus, day("2020-01-01"), day("2030-12-31"))
    register_warehouse(campus)
    query = "SELECT business_days_between(DATE '2030-03-04', DATE '2030-03-10')"
    assert spark.sql(query).first()[0] == 5


def test_report_fails_when_warehouse_does_not_exist(run):
    with pytest.raises(SystemExit):
        run(f"absenteeism {APRIL_ARGS}")
