from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from aftersale.functions.arithmetic import percent, rounded_ratio
from aftersale.functions.convert import safe_cast, parse_date, to_money, parse_timestamp
from aftersale.functions.display import format_date, format_money
from aftersale.functions.periods import Period
from aftersale.functions.text import title_case, normalize_text
from tests.builders import table, values


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def assert_column_results(spark, type_name, column, expected):
    df = table(spark, f"x {type_name}", [(value,) for value in expected])
    assert dict(values(df.withColumn("y", column), "x", "y")) == expected


def test_parse_timestamp_accepts_only_iso_8601(spark):
    valid_cases = {
        "2026-03-01T09:30:00": utc_datetime(2026, 3, 1, 9, 30),
        " 2026-03-01 09:30:00.25 ": utc_datetime(2026, 3, 1, 9, 30, 0, 250000),
        "2026-03-01": utc_datetime(2026, 3, 1),
        "2026-03-01T09:30": utc_datetime(2026, 3, 1, 9, 30),
        "2026-03-01T09:30Z": utc_datetime(2026, 3, 1, 9, 30),
        "2026-03-01T00:30:00+02:00": utc_datetime(2026, 2, 28, 22, 30),
        "2026-03-01T09:30-0500": utc_datetime(2026, 3, 1, 14, 30),
    }
    invalid_inputs = [
        "",
        "n/a",
        "2026",
        "09:30:00",
        "2026-02-30",
        "17.03.2026 08:15",
        "2026-03-01T25:00:00",
        None,
    ]
    assert_column_results(
        spark,
        "string",
        parse_timestamp("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_date_requires_complete_valid_date(spark):
    invalid_inputs = ["2026-03", "2026-3-1", "2026-03-01 soon", "2026-02-29"]
    assert_column_results(
        spark,
        "string",
        parse_date("x"),
        {" 2026-03-01": date(2026, 3, 1)} | dict.fromkeys(invalid_inputs),
    )


def test_to_money_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        99999999.995: None,
        float("inf"): None,
    }
    assert_column_results(spark, "double", to_money("x", 10), expected)


@pytest.mark.parametrize(
    ("type_name", "expected"),
    [
        (
            "double",
            {
                "1e3": 1000.0,
                "-.5": -0.5,
                "1d": None,
                "NaN": None,
                "0x10": None,
                "1,5": None,
            },
        ),
        ("int", {"+7": 7, "7.0": None, "2147483648": None, "7\n": None}),
        ("boolean", {"TRUE": True, "false": False, "y": None, "1": None}),
    ],
)
def test_safe_cast_accepts_only_valid_literals_of_target_type(
    spark, type_name, expected
):
    assert_column_results(spark, "string", safe_cast(col("x"), type_name), expected)


def test_rounded_ratio_avoids_double_rounding_just_below_half_a_cent(spark):
    expected = {
        Decimal("4999999.99"): Decimal("0.00"),
        Decimal("-5000000.00"): Decimal("-0.01"),
    }
    assert_column_results(
        spark, "decimal(22,2)", rounded_ratio("x", lit(10**9), 12, 2), expected
    )


def test_percent_is_null_for_zero_denominator(spark):
    assert_column_results(spark, "bigint", percent(lit(1), "x"), {0: None, 8: 12.5})


def test_formats_money_and_dates_for_display(spark):
    amounts = {
        Decimal("1234.50"): "$1,234.50",
        Decimal("0.00"): "$0.00",
        Decimal("-5.00"): "-$5.00",
        None: None,
    }
    assert_column_results(spark, "decimal(12,2)", format_money("x"), amounts)
    assert_column_results(
        spark,
        "timestamp",
        format_date("x"),
        {utc_datetime(2026, 3, 5, 23, 59): "March 5, 2026"},
    )


def test_case_conversion_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert_column_results(
            spark,
            "string",
            normalize_text("x"),
            {" É@INBOX.example\t": "é@inbox.example\t"},
        )
        assert_column_results(
            spark, "string", title_case("x"), {" éLITE  ink-JET ": "Élite  Ink-jet"}
        )
    finally:
        locale.setDefault(original_locale)


def test_periods_cross_year_boundary():
    assert Period.quarter(utc_datetime(2026, 2, 10), -1) == Period(
        utc_datetime(2025, 10, 1), utc_datetime(2026, 1, 1)
    )
    assert Period.full_months(utc_datetime(2026, 2, 10), 2).months == [
        utc_datetime(2025, 12, 1),
        utc_datetime(2026, 1, 1),
    ]
    assert (
        Period.full_months(utc_datetime(2026, 4, 17), 6).label
        == "2025-10-01 to 2026-03-31"
    )


def test_trailing_months_clamps_to_end_of_shorter_month():
    assert Period.trailing_months(utc_datetime(2026, 8, 31), 6).start == utc_datetime(
        2026, 2, 28
    )


def test_period_boundaries_use_utc():
    still_march_in_utc = datetime(2026, 4, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert Period.quarter(still_march_in_utc).start == utc_datetime(2026, 1, 1)
