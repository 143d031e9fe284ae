from __future__ import annotations

import pytest

from rollbook.operators.constraints import (
    Check,
    ForeignKey,
    MaxLength,
    NotNull,
    Unique,
    count_violations,
)
from rollbook.operators.quality import (
    Relationship,
    find_duplicates,
    find_orphans,
    check_referential_integrity,
)
from rollbook.plans.imports import backfill_punch_hashes, import_backlog
from rollbook.queries.quality import schema_violations
from rollbook.rules import get_warehouse_rules
from rollbook.sources.extract import Extract
from tests.comparison import connect
from tests.helpers import make_df, listed

LINK = Relationship("child", "parent.id", "parent", "id")


@pytest.fixture(scope="module", autouse=True)
def tables():
    children = [
        (1, "dup@x.com"),
        (9, "dup@x.com"),
        (9, "Dup@x.com "),
        (None, None),
        (1, None),
    ]
    make_df("`parent.id` int, email string", children).createOrReplaceTempView("child")
    parents = [(1, "DUP@X.COM"), (1, None), (None, "unique@x.com")]
    make_df("id int, email string", parents).createOrReplaceTempView("parent")


def test_null_key_is_orphan_even_if_parent_has_null_key(spark):
    assert listed(find_orphans(spark, LINK)) == [(9, 2), (None, 1)]
    assert listed(find_orphans(spark, LINK, limit=1)) == [(9, 2)]


def test_duplicate_parent_keys_do_not_inflate_counts(spark):
    assert listed(check_referential_integrity(spark, [LINK])) == [
        ("child.parent.id", "parent.id", 5, 1, 2, 1)
    ]


def test_nulls_count_as_duplicates_and_sort_first_on_ties(spark):
    assert listed(find_duplicates(spark, "child", " email ,,")) == [
        (None, 2),
        ("dup@x.com", 2),
    ]
    assert listed(find_duplicates(spark, "child", ["email", "parent.id"])) == []


def test_collation_ignores_case_and_trailing_spaces(spark):
    options = {"collation": "UTF8_LCASE_RTRIM"}
    assert listed(find_duplicates(spark, "child", "email", **options), "dup_count") == [
        (3,),
        (2,),
    ]
    by_email = Relationship("child", "email", "parent", "email")
    assert listed(find_orphans(spark, by_email, **options)) == [(None, 2)]


@pytest.mark.parametrize("keys", ["", " , ,", []])
def test_empty_key_list_is_rejected(spark, keys):
    with pytest.raises(ValueError, match="at least one"):
        find_duplicates(spark, "child", keys)


def test_counts_violations_for_each_rule_type(spark):
    rules = [
        NotNull("not_null", "child", "email"),
        MaxLength("length", "child", "email", 9),
        Check("check", "child", "email = lower(email)"),
        Unique("unique", "child", ("email",)),
        Unique("filtered", "child", ("email",), where="email IS NOT NULL"),
        ForeignKey("foreign", "child", "parent.id", "parent", "id"),
    ]
    counts = count_violations(spark, rules)
    assert set(listed(counts, "table_name rows_checked")) == {("child", 5)}
    assert dict(listed(counts, "rule_name violations")) == {
        "not_null": 2,
        "length": 1,
        "check": 1,
        "unique": 2,
        "filtered": 1,
        "foreign": 2,
    }


def test_empty_tables_return_one_row_per_rule(warehouse):
    rules = get_warehouse_rules({"dim_user", "dim_program"})
    counts = listed(count_violations(warehouse, rules), "rows_checked violations")
    assert counts == [(0, 0)] * len(rules)


def test_imports_satisfy_target_table_constraints(campus):
    backfill_punch_hashes(campus)
    import_backlog(campus)
    counts = count_violations(campus, get_warehouse_rules({"fact_punch", "import_log"}))
    assert listed(counts.filter("violations > 0")) == []


def violations_sql(rule):
    match rule:
        case NotNull(column="row_hash"):
            return "count(*)"
        case NotNull():
            return f"count(*) - count({rule.column})"
        case MaxLength():
            return f"count(*) FILTER (length({rule.column}) > {rule.length})"
        case Check():
            return f"count(*) FILTER (NOT ({rule.condition}))"
        case Unique():
            distinct_count = f"count(DISTINCT row({', '.join(rule.columns)}))"
            return f"count(*) FILTER ({rule.where}) - {distinct_count} FILTER ({rule.where})"
        case ForeignKey():
            parent_keys = f"SELECT {rule.parent_column} FROM {rule.parent_table}"
            return f"count(*) FILTER ({rule.column} NOT IN ({parent_keys}))"


def test_violation_counts_match_sql_on_extract_without_hashes(spark, data_dir):
    connection = connect(data_dir)
    expected = {
        rule.name: connection.sql(
            f"SELECT {violations_sql(rule)} FROM {rule.table}"
        ).fetchall()
        for rule in get_warehouse_rules(Extract(spark, data_dir).table_names())
    }
    actual = listed(schema_violations(spark, data_dir), "rule_name violations")
    assert {name: [(count,)] for name, count in actual} == expected
