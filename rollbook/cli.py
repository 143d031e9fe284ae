"""Command-line interface. Run with ``python -m rollbook <command> ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.calendar import BusinessCalendar
from rollbook.functions.dates import utc_now
from rollbook.operators.constraints import count_violations
from rollbook.operators.layout import LayoutPolicy
from rollbook.operators.quality import (
    DEFAULT_LIMIT,
    Relationship,
    find_duplicates,
    find_orphans,
)
from rollbook.plans import (
    audit,
    billing,
    closing,
    history,
    imports,
    payments,
    staging,
    upkeep,
    users,
)
from rollbook.plans.gate import validate_and_load
from rollbook.plans.import_log import Attempt
from rollbook.plans.nightly import run_billing, run_nightly
from rollbook.plans.views import register_warehouse, store_date_dimension
from rollbook.reports import attendance, finance
from rollbook.rules import get_warehouse_rules
from rollbook.schemas import (
    DIM_PROGRAM,
    DIM_USER,
    FACT_DAILY_ATTENDANCE,
    FACT_INVOICE,
    HOLIDAY,
    ROW_AUDIT,
    STUDENT_SNAPSHOTS,
    TABLES,
    USER_CHANGES,
    Table,
)
from rollbook.session import build_session
from rollbook.sources.extract import Extract
from rollbook.sources.snapshots import read_snapshot_files
from rollbook.sources.warehouse import AUDITED_TABLES, Warehouse

# A command returns either a message or report DataFrames keyed by name.
Result = str | dict[str, DataFrame]
Handler = Callable[[Warehouse, argparse.Namespace], Result]


@dataclass(frozen=True)
class _TableResolver:
    """Resolve a name to a warehouse table, a Parquet path or a session catalog table."""

    warehouse: Warehouse

    def table(self, name: str) -> DataFrame:
        if name in TABLES or name in self.warehouse.table_names():
            return self.warehouse.table(name)
        spark = self.warehouse.spark
        return spark.read.parquet(name) if "/" in name else spark.table(name)


def _format_attempts(attempts: Sequence[Attempt]) -> str:
    lines = [f"{a.batch_id}: {a.status}, {a.rows_affected or 0} rows" for a in attempts]
    return "\n".join(lines) or "Nothing is pending."


def _read_source(warehouse: Warehouse, table: Table, path: str | None) -> DataFrame:
    return (
        warehouse.spark.read.schema(table.ddl).parquet(path)
        if path
        else warehouse.read(table)
    )


def _cmd_init(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Initialize a warehouse from an extract's tables and write its date dimension."""
    warehouse = Warehouse.from_extract(
        Extract(warehouse.spark, args.input), warehouse.root
    )
    store_date_dimension(warehouse)
    return f"Tables: {', '.join(warehouse.table_names())}"


def _cmd_nightly(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Stage and import data, close the working days in a date range, and report absenteeism."""
    date_range = args.from_date, args.to_date
    report_df = run_nightly(
        warehouse.spark, args.input, warehouse.root, *date_range, args.landing
    )
    return {"absenteeism_by_program": report_df}


def _cmd_stage(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Stage new reader files from a landing folder."""
    return f"Staged {staging.stage_files(warehouse, args.landing)} rows."


def _cmd_import(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Import the specified staged batches, or all pending batches."""
    if args.batch_ids:
        return _format_attempts(
            imports.import_batches(warehouse, args.batch_ids, args.source).attempts
        )
    return _format_attempts(imports.import_backlog(warehouse, args.source).attempts)


def _cmd_close(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Run the daily close for every day in a date range."""
    return f"Stored {closing.close_range(warehouse, args.from_date, args.to_date).row_count} rows."


def _cmd_merge_history(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Merge pending snapshot batches into the student history."""
    if args.json:
        path, batch_no = args.json
        snapshots_df = read_snapshot_files(warehouse.spark, path, int(batch_no))
    else:
        snapshots_df = _read_source(warehouse, STUDENT_SNAPSHOTS, args.snapshots)
    return _format_attempts(
        history.merge_snapshots(warehouse, snapshots_df, not args.keep_overlaps)
    )


def _cmd_upsert_users(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Upsert a change feed into the user table."""
    return _format_attempts(
        [
            users.upsert_users(
                warehouse, _read_source(warehouse, USER_CHANGES, args.feed)
            )
        ]
    )


def _load(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Validate Parquet rows and load them into a table, quarantining invalid rows."""
    table = warehouse.declaration(args.table)
    source_df = warehouse.spark.read.parquet(args.rows)
    options = {"replace": args.replace, "strict": args.strict}
    return _format_attempts(
        [validate_and_load(warehouse, table, source_df, args.batch_id, **options)]
    )


def _cmd_audit(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Enable or disable audit logging of future changes to the specified tables."""
    (audit.disable_audit if args.detach else audit.enable_audit)(
        warehouse, *args.tables
    )
    return f"Audited: {', '.join(warehouse.mark(AUDITED_TABLES, [])) or 'nothing'}"


def _cmd_as_of(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Reconstruct a table's point-in-time state from its audit log."""
    current_df = warehouse.table(args.table)
    audit_df = _TableResolver(warehouse).table(args.entries)
    table = warehouse.declaration(args.table)
    as_of = datetime.fromisoformat(args.time)
    return {args.table: audit.get_state_as_of(table, current_df, audit_df, as_of)}


def _cmd_import_payments(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Import the specified payment batches, or all staged payment batches."""
    if args.batch_ids:
        return _format_attempts(
            payments.import_payment_batches(warehouse, args.batch_ids, args.source)
        )
    return _format_attempts(payments.import_staged_payments(warehouse, args.source))


def _cmd_billing(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Import and post all payments, and report collection and aging by program."""
    return {
        "collection_by_program": run_billing(warehouse.spark, warehouse.root, args.at)
    }


def _cmd_post_payments(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Post new payments to their invoices, then refresh all invoice statuses."""
    result = billing.post_payments(warehouse)
    billing.refresh_invoice_status(warehouse, args.as_of)
    return f"Posted payments to {result.invoices_updated} invoices."


def _cmd_absenteeism(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Report absenteeism for the closed days in a date range."""
    date_range = args.from_date, args.to_date
    attendance_df, users_df, programs_df = map(
        warehouse.read, (FACT_DAILY_ATTENDANCE, DIM_USER, DIM_PROGRAM)
    )
    calendar = BusinessCalendar.from_holidays(warehouse.read(HOLIDAY), *date_range)
    return {
        "absenteeism": attendance.absenteeism(
            attendance_df, users_df, calendar, *date_range
        ),
        "by_program": attendance.absenteeism_by_program(
            attendance_df, users_df, programs_df, *date_range
        ),
    }


def _cmd_collections(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Report the collection rate for a date range, aging, and top programs by balance due."""
    invoices_df, users_df, programs_df = map(
        warehouse.read, (FACT_INVOICE, DIM_USER, DIM_PROGRAM)
    )
    return {
        "collection_rate": finance.collection_rate(
            invoices_df, args.from_date, args.to_date
        ),
        "aging": finance.aging_buckets(invoices_df, args.as_of),
        "top_outstanding": finance.top_outstanding(
            invoices_df, users_df, programs_df, args.top
        ),
    }


def _cmd_check(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Count rule violations in the specified tables, or in all tables."""
    counts_df = count_violations(
        warehouse, get_warehouse_rules(args.tables or warehouse.table_names())
    )
    return {
        "violations": counts_df.filter("violations > 0").orderBy(
            "table_name", "rule_name"
        )
    }


def _cmd_orphans(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """List the most frequent orphaned foreign keys. Either table may be a Parquet path."""
    relationship = Relationship(
        args.child_table, args.child_column, args.parent_table, args.parent_column
    )
    return {
        "orphans": find_orphans(_TableResolver(warehouse), relationship, args.limit)
    }


def _cmd_duplicates(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """List the most frequent duplicate keys, given comma-separated key columns."""
    return {
        "duplicates": find_duplicates(
            _TableResolver(warehouse), args.table, args.keys, args.limit
        )
    }


def _cmd_health(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Report partitions with too many small files, for one table or all tables."""
    policy = LayoutPolicy(args.rows_per_file)
    if not args.table:
        return {"health": upkeep.report_warehouse_health(warehouse, policy)}
    return {
        "health": upkeep.report_table_health(
            warehouse, warehouse.declaration(args.table), policy
        )
    }


def _cmd_compact(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Compact fragmented partitions in one table or all tables."""
    policy = LayoutPolicy(args.rows_per_file)
    if not args.table:
        return {"actions": upkeep.run_maintenance(warehouse, policy, args.what_if)}
    table = warehouse.declaration(args.table)
    return {"actions": upkeep.compact(warehouse, table, policy, args.what_if)}


def _cmd_unused(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """List folders that are no longer referenced by any table."""
    return "\n".join(warehouse.unused_folders())


def _cmd_sql(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Run a SQL query using the warehouse's tables, views and functions."""
    register_warehouse(warehouse)
    return {"result": warehouse.spark.sql(args.statement)}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Every subcommand takes the warehouse path as its first argument."""
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Campus warehouse jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Handler, *positional: str, with_date_range: bool = False
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in ("warehouse", *positional):
            subparser.add_argument(argument)
        if with_date_range:
            subparser.add_argument(
                "--from", dest="from_date", type=date.fromisoformat, required=True
            )
            subparser.add_argument(
                "--to", dest="to_date", type=date.fromisoformat, required=True
            )
        subparser.add_argument(
            "--output", help="write whole reports as Parquet under this new folder"
        )
        return subparser

    add_command("init", _cmd_init, "input")
    add_command("nightly", _cmd_nightly, "input", with_date_range=True).add_argument(
        "--landing"
    )
    add_command("stage", _cmd_stage, "landing")
    for import_parser in (
        add_command("import", _cmd_import),
        add_command("import-payments", _cmd_import_payments),
    ):
        import_parser.add_argument("batch_ids", nargs="*")
        import_parser.add_argument("--source", help="a label for the log")
    billing_parser = add_command("billing", _cmd_billing)
    billing_parser.add_argument("--at", type=datetime.fromisoformat, default=utc_now())
    load_parser = add_command("load", _load, "table", "rows", "batch_id")
    load_parser.add_argument(
        "--replace", action="store_true", help="replace the table's rows"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="refuse all rows if one is bad"
    )
    audit_parser = add_command("audit", _cmd_audit)
    audit_parser.add_argument("tables", nargs="*")
    audit_parser.add_argument("--detach", action="store_true")
    add_command("as-of", _cmd_as_of, "table", "time").add_argument(
        "--entries", default=ROW_AUDIT.name
    )
    add_command("close", _cmd_close, with_date_range=True)
    merge_parser = add_command("merge-history", _cmd_merge_history)
    source_group = merge_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--snapshots", help="Parquet payloads; by default the stored ones"
    )
    source_group.add_argument(
        "--json", nargs=2, metavar=("PATH", "BATCH_NO"), help="JSON files"
    )
    merge_parser.add_argument("--keep-overlaps", action="store_true")
    add_command("upsert-users", _cmd_upsert_users).add_argument(
        "--feed", help="by default the stored one"
    )
    add_command("absenteeism", _cmd_absenteeism, with_date_range=True)
    collections_parser = add_command(
        "collections", _cmd_collections, with_date_range=True
    )
    collections_parser.add_argument("--top", type=int, default=10)
    for as_of_parser in (
        collections_parser,
        add_command("post-payments", _cmd_post_payments),
    ):
        as_of_parser.add_argument(
            "--as-of", type=date.fromisoformat, default=date.today()
        )
    add_command("check", _cmd_check).add_argument("tables", nargs="*")
    relationship_args = ("child_table", "child_column", "parent_table", "parent_column")
    orphans_parser = add_command("orphans", _cmd_orphans, *relationship_args)
    for quality_parser in (
        orphans_parser,
        add_command("duplicates", _cmd_duplicates, "table", "keys"),
    ):
        quality_parser.add_argument("--limit", type=int, default=DEFAULT_LIMIT)
    compact_parser = add_command("compact", _cmd_compact)
    compact_parser.add_argument(
        "--what-if", action="store_true", help="only show the plan"
    )
    for layout_parser in (add_command("health", _cmd_health), compact_parser):
        layout_parser.add_argument("table", nargs="?")
        layout_parser.add_argument("--rows-per-file", type=int, required=True)
    add_command("unused", _cmd_unused)
    add_command("sql", _cmd_sql, "statement")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Show up to 200 rows per report, or write full reports with ``--output``."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)

    warehouse = Warehouse(
        spark or build_session(f"rollbook {args.command}"), args.warehouse
    )
    if "input" not in args and not warehouse.table_names():
        parser.error(
            f"There is no warehouse at {args.warehouse}. Create it with 'init'."
        )
    result = args.handler(warehouse, args)
    if isinstance(result, str):
        print(result)
        return
    for name, report_df in result.items():
        if args.output:
            report_df.write.parquet(f"{args.output}/{name}")
        else:
            print(name)
            report_df.show(200, truncate=False)
