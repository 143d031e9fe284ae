from __future__ import annotations

import hashlib
import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import expr

from rollbook.functions import dates, text
from rollbook.functions.calendar import BusinessCalendar
from rollbook.functions.numbers import percent
from rollbook.functions.sql import register_calendar, register_functions
from rollbook.reports.calendar import date_dimension
from rollbook.schemas import HOLIDAY
from tests.helpers import (
    day,
    make_df,
    listed,
    parse_timestamp,
    make_table_df,
    override_spark_conf,
)


@pytest.fixture(scope="module", autouse=True)
def sql_functions(spark):
    register_functions(spark)


def values(df, expression):
    return [value for (value,) in df.select(expression).collect()]


@pytest.mark.parametrize("by_name", [False, True])
def test_age_in_years(by_name):
    cases = [
        ("2000-02-29", "2001-02-28", 1),
        ("2000-02-29", "2004-02-28", 3),
        ("2000-02-29", "2004-02-29", 4),
        ("2000-06-15", "2000-06-14", -1),
        ("2000-06-15", "2000-06-15", 0),
        (None, "2000-06-15", None),
        ("2000-06-15", None, None),
    ]
    df = make_df("a date, b date, expected int", cases)
    age_expr = expr("age_in_years(a, b)") if by_name else dates.age_in_years("a", "b")
    assert values(df, age_expr) == values(df, "expected")


@pytest.mark.parametrize("by_name", [False, True])
def test_business_days_between_matches_brute_force_count(spark, by_name):
    holidays = {day("2026-04-14"), day("2026-04-18"), day("2025-12-31")}
    holidays_df = make_table_df(
        HOLIDAY, "holiday_date", [(holiday,) for holiday in holidays]
    )
    calendar = BusinessCalendar.from_holidays(
        holidays_df, day("2026-04-01"), day("2026-04-30")
    )
    register_calendar(spark, calendar)
    bounds = [None, *dates.list_days(day("2026-03-28"), day("2026-05-03"))]
    pairs = [(start, end) for start in bounds for end in bounds]

    def count_business_days(start, end):
        days = dates.list_days(start, end) if start and end else []
        return sum(d.month == 4 and d.weekday() < 5 and d not in holidays for d in days)

    count_expr = calendar.business_days_between("a", "b")
    actual = values(
        make_df("a date, b date", pairs),
        expr("business_days_between(a, b)") if by_name else count_expr,
    )
    assert actual == [count_business_days(*pair) for pair in pairs]
    assert max(actual) == 21


@pytest.mark.parametrize(
    ("line", "delimiter", "pieces"),
    [
        (" a, ,b,,c ", ",", ["a", "b", "c"]),
        ('"x,y",\tz', ",", ['"x', 'y"', "\tz"]),
        ("a|b|a", "|", ["a", "b", "a"]),
        ("a.b", ".", ["a", "b"]),
        ("a\\b", "\\", ["a", "b"]),
        (" , ", ",", []),
        (None, ",", []),
    ],
)
def test_split_csv(spark, line, delimiter, pieces):
    df = make_df("line string, d string", [(line, delimiter)])
    sql_df = spark.sql("SELECT s.* FROM {rows}, LATERAL split_csv(line, d) s", rows=df)
    expected = list(enumerate(pieces, start=1))
    assert (
        listed(df.select(text.split_csv("line", delimiter)))
        == listed(sql_df)
        == expected
    )


def test_split_csv_rejects_multi_character_delimiter():
    with pytest.raises(ValueError, match="one character"):
        text.split_csv("line", ", ")


@pytest.mark.parametrize(
    ("start", "end", "count"),
    [
        ("2026-01-01", "2026-01-03", 3),
        ("2026-01-03", "2026-01-01", 1),
        ("2026-01-03", None, 1),
        (None, "2026-01-03", 1),
        ("1900-01-01", "1999-12-31", 36524),
    ],
)
def test_date_range(spark, start, end, count):
    df = make_df("a date, b date", [(start, end)])
    sql_df = spark.sql(
        "SELECT full_date FROM {rows}, LATERAL date_range(a, b)", rows=df
    )
    expected = [
        start and day(start) + timedelta(days=offset) for offset in range(count)
    ]
    assert (
        values(df, dates.date_range("a", "b"))
        == values(sql_df, "full_date")
        == expected
    )


def test_weeks_start_on_sunday_and_reset_each_year():
    dim_date_df = date_dimension(
        make_table_df(HOLIDAY, "holiday_date", [("2027-01-01",)])
    )
    boundary_dates_df = dim_date_df.filter(
        "date_id IN (20240106, 20240107, 20270101, 20281231)"
    ).sort("date_id")
    assert listed(
        boundary_dates_df, "week_of_year day_of_week is_business_day is_holiday"
    ) == [
        (1, 7, False, False),
        (2, 1, False, False),
        (1, 6, True, True),
        (54, 1, False, False),
    ]


def test_percent_rounds_half_away_from_zero_without_double_rounding():
    rng = random.Random(1)
    pairs = [(124999999, 100000000000), (1, 800), (-1, 800), (1, -800), (2, 3), (0, 5)]
    pairs += [(rng.randint(-9999, 9999), rng.randint(1, 4000)) for _ in range(500)]
    expected = [
        (Decimal(100 * a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for a, b in pairs
    ]
    df = make_df("a bigint, b bigint", [*pairs, (5, 0), (None, None)])
    assert values(df, percent("a", "b")) == [*expected, 0, None]


def test_row_hash_is_sha256_of_utf16():
    students_df = make_df(
        "a string, b string, c string", [("Alice", "BTC", "A"), ("Zoë 𠮷", "|", None)]
    )
    assert values(students_df, text.to_hex(text.row_hash("a", "b", "c"))) == [
        "11c77255be6761003c3ea4949053b3d207831bcf5b56cde4d3457d005aaef691",
        hashlib.sha256("Zoë 𠮷|||".encode("utf-16-le")).hexdigest(),
    ]


def test_parse_timestamp_returns_null_for_invalid_or_malformed_input():
    valid = [
        "2026-02-28 23:59:59",
        "2026-02-28T23:59:59",
        "2026-02-28 23:59:59.9999999999",
    ]
    invalid = [
        "2026-02-29 10:00:00",
        "2026-02-28 24:00:00",
        "2026-02-28 23:59:60",
        "2026-2-28 1:00:00",
    ]
    invalid += [
        "2026-02-28 23:59:59.",
        "2026-02-28 23:59:59Z",
        " 2026-02-28 23:59:59",
        "2026-02-28",
    ]
    invalid += [
        "2026-02-28 23:59:59\n",
        "0000-01-01 00:00:00",
        "２０２６-02-28 23:59:59",
        "",
        None,
    ]
    parsed = values(
        make_df("t string", [(t,) for t in valid + invalid]), dates.parse_timestamp("t")
    )
    assert parsed == [parse_timestamp("2026-02-28 23:59:59")] * len(valid) + [
        None
    ] * len(invalid)


def test_timestamps_in_dst_gap_are_not_shifted():
    timestamps = ("2026-03-29 01:30:59", "2026-03-29 02:30:00")
    df = make_df("a timestamp_ntz, b timestamp_ntz", [timestamps])
    with override_spark_conf({"spark.sql.session.timeZone": "Europe/Berlin"}):
        actual = df.select(
            dates.minutes_between("a", "b"),
            dates.format_timestamp("b"),
            dates.hour_start("b"),
            dates.seconds_of_day("b"),
        ).first()
    assert tuple(actual) == (
        60,
        "2026-03-29 02:30:00",
        parse_timestamp("2026-03-29 02:00"),
        9000,
    )


def test_padding_and_quoting():
    df = make_df("n bigint, s string", [(7, "a]b"), (1234567, "Zoë Çé")])
    assert values(df, text.zero_pad("n", 5)) == ["00007", "1234567"]
    assert values(df, text.last_digits("n", 5)) == ["00007", "34567"]
    assert values(df, text.bracket_quote(text.strip_accents("s"))) == [
        "[a]]b]",
        "[Zoe Ce]",
    ]
