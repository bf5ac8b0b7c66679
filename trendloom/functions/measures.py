"""Engagement rate and rounding rules for published metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Rank rates at ten decimals so that floating-point summation order cannot break ties; display them at four.
RANKING_DECIMALS = 10
DISPLAY_DECIMALS = 4


def engagement_rate(likes: Column, comments: Column, views: Column) -> Column:
    """Return (likes + comments) / views, or null if any input is null or views is zero."""
    return F.try_divide(likes + comments, views)


def rounded_mean(column: Column, precision: str = "float") -> Column:
    """Aggregate a column to the integer mean stored in the serving tables.

    Inputs are cast to `float` or `double`. The mean is clamped to the int range and rounded half away from zero.
    """
    mean = F.avg(column.cast(precision))
    clamped_mean = (
        F.when(mean > INT_MAX, INT_MAX).when(mean < INT_MIN, INT_MIN).otherwise(mean)
    )
    return F.round(clamped_mean).cast("int")


def round_for_ranking(rate: Column) -> Column:
    """Round a rate to the precision used for ranking."""
    return F.round(rate, RANKING_DECIMALS)


def round_for_display(rate: Column) -> Column:
    """Round a rate to the precision used for display."""
    return F.round(rate, DISPLAY_DECIMALS)
