"""Forecasts of daily trending video volume by country and category."""

import json
from datetime import date, timedelta
from math import exp, log

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.analytics.timelines import compute_category_volume
from trendloom.operators.joins import join_null_safe
from trendloom.workspace import checkpoint

DEFAULT_START = date(2024, 4, 17)
# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 56.0
# Fraction of a series' residual that carries over to the next day, since videos trend for several days.
PERSISTENCE = 0.8
# Strength of each series' shrinkage towards the global trend (in videos times days squared)
# and the global weekday seasonality (in videos).
TREND_SHRINKAGE = 8e6
WEEKDAY_SHRINKAGE = 200.0
# Growth is measured between matching weekdays four to sixteen weeks apart.
_TREND_LAGS = range(28, 113, 7)
# Cap on the absolute log-scale trend, however far it is extrapolated.
_MAX_TREND = 3.0


def forecast_volume(
    snapshots: DataFrame,
    start: date = DEFAULT_START,
    days: int = 14,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return actual and forecast video counts per country and category for `days` days from `start`.

    The model is fitted only on days before `start`, with exponentially decaying weights. Each series scales the
    global trend and weekday seasonality to its own level, and deviates from both as far as its volume supports.
    Its last residual decays over the forecast horizon.
    """
    series_keys = ["country", "category"]
    volume = checkpoint(compute_category_volume(snapshots))
    day = F.col("trending_day")
    history = volume.filter(day < F.lit(start))
    # Safe to collect: there is one row per day, and two-digit years span at most a century.
    daily_totals = dict(history.groupBy(day).sum("videos").collect())
    forecast_dates = [start + timedelta(days_ahead) for days_ahead in range(days)]
    # Days with no rows are ingestion gaps, so exclude them rather than treating them as zero volume.
    calendar = sorted(daily_totals) + forecast_dates
    daily_estimates = zip(
        calendar, _fit_global_baseline(daily_totals, calendar, half_life)
    )
    baseline = json.dumps(
        [{"trending_day": str(dt), "fit": estimate} for dt, estimate in daily_estimates]
    )
    baseline = F.from_json(
        F.lit(baseline), "array<struct<trending_day: date, fit: double>>"
    )
    grid = (
        history.select(*series_keys).distinct().select(*series_keys, F.inline(baseline))
    )
    fitted = join_null_safe(
        grid, volume, [*series_keys, "trending_day"], "left"
    ).fillna(0, ["videos"])

    series_window = Window.partitionBy(*series_keys)
    weekday_window = Window.partitionBy(*series_keys, F.weekday(day))
    videos = F.col("videos")
    fit = F.col("fit")
    offset = F.col("offset")
    days_ahead = F.datediff(day, F.lit(max(daily_totals, default=start)))

    def decayed_sum(value, window=series_window):
        return F.sum(
            F.when(
                day < F.lit(start), value * F.pow(F.lit(2.0), days_ahead / half_life)
            )
        ).over(window)

    slope = decayed_sum((videos - fit) * offset) / (
        decayed_sum(fit * offset * offset) + TREND_SHRINKAGE
    )
    trend = F.coalesce(slope * offset, F.lit(0.0))
    weekday_factor = (decayed_sum(videos, weekday_window) + WEEKDAY_SHRINKAGE) / (
        decayed_sum(fit, weekday_window) + WEEKDAY_SHRINKAGE
    )
    residual_carryover = decayed_sum(F.when(days_ahead == 0, videos - fit)) * F.pow(
        F.lit(PERSISTENCE), days_ahead
    )
    return (
        fitted.withColumn(
            "fit", fit * F.try_divide(decayed_sum(videos), decayed_sum(fit))
        )
        .withColumn(
            "offset",
            days_ahead - F.try_divide(decayed_sum(fit * days_ahead), decayed_sum(fit)),
        )
        .withColumn(
            "fit",
            fit
            * F.exp(F.greatest(F.least(trend, F.lit(_MAX_TREND)), F.lit(-_MAX_TREND))),
        )
        .withColumn("fit", fit * weekday_factor)
        .withColumn("forecast_videos", F.greatest(fit + residual_carryover, F.lit(0.0)))
        .filter(day >= F.lit(start))
        .select(*series_keys, day, videos.alias("actual_videos"), "forecast_videos")
    )


def _fit_global_baseline(
    daily_totals: dict[date, int], calendar: list[date], half_life: float
) -> list[float]:
    """Estimate the global volume for each day in `calendar` from a constant growth rate and weekday seasonality.

    Both are fitted with weighted medians, making them robust to days with partial or duplicated data.
    """
    if not daily_totals:
        return [0.0] * len(calendar)
    last_day = max(daily_totals)
    log_totals = {
        (last_day - day).days: log(total) for day, total in daily_totals.items()
    }

    def weighted_median(age_value_pairs: list[tuple[int, float]]) -> float:
        ages, values = np.array(age_value_pairs).T
        return float(
            np.quantile(
                values,
                0.5,
                weights=0.5 ** ((ages - ages.min()) / half_life),
                method="inverted_cdf",
            )
        )

    slopes = [
        (age, (log_totals[age] - log_totals[age + lag]) / lag)
        for age in log_totals
        for lag in _TREND_LAGS
        if age + lag in log_totals
    ]
    growth_rate = weighted_median(slopes) if slopes else 0.0

    def clipped_trend(age: int) -> float:
        return min(max(-growth_rate * age, -_MAX_TREND), _MAX_TREND)

    levels = [(age, value - clipped_trend(age)) for age, value in log_totals.items()]
    weekday_levels = [
        weighted_median(
            [level for level in levels if level[0] % 7 == weekday] or levels
        )
        for weekday in range(7)
    ]
    return [
        exp(weekday_levels[age % 7] + clipped_trend(age))
        for age in ((last_day - day).days for day in calendar)
    ]
