"""Sums, means and ratios with fixed result types. Division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY_TOTAL_TYPE = "decimal(22,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return an exact sum with a fixed decimal type, so precision does not grow with each aggregation."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return an unrounded percentage. A single division ensures that equal count ratios yield identical doubles."""
    return try_divide(
        _to_column(numerator).cast("double") * 100,
        _to_column(denominator).cast("double"),
    )


def rounded_ratio(
    numerator: Column | str, count: Column | str, precision: int, scale: int
) -> Column:
    """Return ``numerator / count``, rounded half away from zero.

    Spark's decimal average keeps four extra places, so rounding it again can be off by a cent (double rounding). With
    these operand types the quotient has scale 14, enough to round correctly for any count below a trillion.
    """
    quotient = try_divide(
        _to_column(numerator).cast("decimal(26,2)"),
        _to_column(count).cast("decimal(19,0)"),
    )
    return quotient.try_cast(f"decimal({precision},{scale})")


def trend_direction(current: Column, previous: Column) -> Column:
    """Label the change as increasing, decreasing or flat. Return null if either value is null."""
    return (
        when(current > previous, "increasing")
        .when(current < previous, "decreasing")
        .when(current == previous, "flat")
    )
