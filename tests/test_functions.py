"""Tests for money and date/time column expressions."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from tellerlake.functions.clock import (
    MINUTE,
    floor_timestamp,
    format_run_id,
    utc_date,
    utc_hour,
    utc_month,
)
from tellerlake.functions.money import (
    MONEY,
    compare_multiples,
    subtract_money,
    parse_money,
)
from tests.building import assert_rows, at, make_df


def test_parse_money_accepts_only_plain_decimals(spark):
    valid = ["0", "-0.35", "007.5", "9999999999999.99"]
    invalid = [
        "",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "1,250.00",
        "٣",
        "1" * 14,
        None,
    ]
    df = make_df(spark, {"text": "string"}, "text", zip(valid + invalid))

    expected = [(text, Decimal(text)) for text in valid] + [
        (text, None) for text in invalid
    ]
    assert_rows(df.withColumn("money", parse_money("text")), "text money", expected)


def test_money_arithmetic_preserves_nine_decimal_places(spark):
    base = Decimal("1000000000000.000000001")
    step = Decimal("0.000000001")
    pairs = {sign: (base * 10 + sign * step, base) for sign in (-1, 0, 1)}
    left, right = col("left"), col("right")

    df = make_df(spark, {"left": MONEY, "right": MONEY}, "left right", pairs.values())
    results = df.select(
        compare_multiples(left, 1, right, 10).alias("sign"), subtract_money(left, right)
    )

    assert_rows(results, "*", [(sign, lhs - rhs) for sign, (lhs, rhs) in pairs.items()])


def test_date_functions_use_utc_before_and_after_epoch(spark):
    df = make_df(
        spark,
        {"ts": "timestamp"},
        "ts",
        [(at("2025-03-01"),), (at("1969-12-31 23:59:59.5"),)],
    )

    date_parts = df.select(
        utc_date("ts"), utc_month("ts"), utc_hour("ts"), floor_timestamp("ts", MINUTE)
    )

    march = (date(2025, 3, 1), date(2025, 3, 1), 0, at("2025-03-01"))
    assert_rows(
        date_parts,
        "*",
        [march, (date(1969, 12, 31), date(1969, 12, 1), 23, at("1969-12-31 23:59"))],
    )


def test_run_id_is_utc_start_time():
    assert format_run_id(at("2025-07-01 10:00:05")) == "20250701100005"
