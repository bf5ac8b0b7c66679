"""Exact quantiles with linear interpolation, without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.operators.ranking import row_numbers


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group that has non-null values, with a column for each entry in `quantiles`.

    Spark's `percentile` keeps every distinct value of a group in memory, which suits day counts but not rates.
    This ranks the values across the cluster and selects only the two values adjacent to each quantile.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(*group_cols, value_col)
    ranked = row_numbers(values, group_cols, [F.asc(value_col)], size="_values")
    return ranked.groupBy(*group_cols).agg(
        *(
            _interpolate_quantile(value_col, p).alias(name)
            for name, p in quantiles.items()
        )
    )


def _interpolate_quantile(value_col: str, p: float) -> Column:
    position = (F.col("_values") - 1) * p
    lower = F.max(F.when(F.col("rank") - 1 == F.floor(position), F.col(value_col)))
    upper = F.max(F.when(F.col("rank") - 1 == F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * F.max(position - F.floor(position))
