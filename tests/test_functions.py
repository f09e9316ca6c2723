"""Tests for the money, rounding, period and distribution functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wagerlake import Period
from wagerlake.functions import distributions
from wagerlake.functions.money import cents_to_decimal, to_cents
from wagerlake.functions.periods import ALL_TIME
from wagerlake.functions.rounding import rounded, rounded_percent, rounded_ratio


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_cents_round_trip_is_exact_across_decimal_range(spark):
    cents_expr = (
        "CASE id WHEN 0 THEN 999999999999 ELSE xxhash64(id) % 1000000000000 END"
    )
    amounts_df = spark.range(200_000).selectExpr(
        f"CAST({cents_expr} * 0.01 AS DECIMAL(12,2)) AS x"
    )
    assert amounts_df.where(cents_to_decimal(to_cents("x")) != F.col("x")).isEmpty()


@pytest.mark.parametrize(
    "part, whole, away_from_zero, to_even",
    [
        ("2.01", 2, 1.01, 1.0),
        ("-2.01", 2, -1.01, -1.0),
        ("2.03", -2, -1.02, -1.02),
        ("1", 0, None, None),
    ],
)
def test_ratio_midpoints_follow_rounding_mode(
    spark, part, whole, away_from_zero, to_even
):
    part, whole = F.lit(Decimal(part)), F.lit(whole)
    assert evaluate(
        spark,
        rounded_ratio(part, whole, 2),
        rounded_ratio(part, whole, 2, half_even=True),
        rounded_percent(part, whole * 100, 2),
    ) == (away_from_zero, to_even, away_from_zero)


def test_midpoint_rounding_ignores_floating_point_error(spark):
    below = F.lit(3.1249999999999996)
    above = F.lit(3.1250000000000004)
    assert evaluate(spark, rounded(below, 2), rounded(above, 2, half_even=True)) == (
        3.13,
        3.12,
    )


@pytest.mark.parametrize(
    "period, covered",
    [
        (Period.days(date(2024, 3, 1), date(2024, 3, 2)), [1, 2, 3]),
        (Period.between(date(2024, 3, 1), date(2024, 3, 2)), [1]),
        (Period.lookback(date(2024, 3, 1), 1), [0, 1]),
        (Period.trailing(datetime(2024, 3, 2), 1), [1, 2]),
        (Period.since(date(2024, 3, 2)), [2, 3]),
        (ALL_TIME, [0, 1, 2, 3, 4]),
    ],
)
def test_period_bounds(spark, period, covered):
    timestamps = [
        "2024-02-29 23:59:59",
        "2024-03-01",
        "2024-03-02",
        "2024-03-02 00:00:00.000001",
        None,
    ]
    df = spark.tvf.posexplode(F.lit(timestamps).cast("array<timestamp_ntz>"))
    assert [row.pos for row in df.where(period.covers("col")).collect()] == covered


# Critical values from published tables of Student's t-distribution.
@pytest.mark.parametrize(
    "alpha, df, critical",
    [
        (0.05, 1, 12.7062047362),
        (0.05, 2, 4.3026527297),
        (0.05, 30, 2.0422724563),
        (0.001, 1, 636.6192487687),
        (0.05, 1e12, 1.9599639845),
    ],
)
def test_student_critical_values(spark, alpha, df, critical):
    actual_critical, p_value = evaluate(
        spark,
        distributions.student_critical_value(alpha, F.lit(df)),
        distributions.student_p_value(F.lit(-critical), F.lit(df)),
    )
    assert actual_critical == pytest.approx(critical, rel=1e-7)
    assert p_value == pytest.approx(alpha, rel=1e-6)


def test_normal_p_value_and_quantile(spark):
    p_value, null_result, lower_quantile, upper_quantile = evaluate(
        spark,
        distributions.normal_p_value(F.lit(-1.959963984540054)),
        distributions.normal_p_value(F.lit(None).cast("double")),
        distributions.approximate_normal_quantile(F.lit(0.2)),
        distributions.approximate_normal_quantile(F.lit(0.975)),
    )
    assert p_value == pytest.approx(0.05) and null_result is None
    assert (lower_quantile, upper_quantile) == pytest.approx(
        (-0.841621, 1.959964), abs=4.5e-4
    )
