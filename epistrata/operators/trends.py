"""Time series smoothing, repair and fitting. ``reports`` must have at most one row per location and date."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistrata.operators.series import (
    location_date_window,
    daily_increase,
    moving_average,
    full_series_window,
    with_daily_increases,
    with_measures,
)
from epistrata.tables import LOCATION

MIN_GROWTH_FOR_DOUBLING = 0.001
CORRELATION_DECIMALS = 9


def calendar_moving_average(reports: DataFrame) -> DataFrame:
    """Resample each location's series to daily rows, forward-fill its count and add a seven-day moving average."""
    last_day = F.coalesce(
        F.date_sub(F.lead("report_date").over(location_date_window()), 1), "report_date"
    )
    intervals = reports.withColumns(
        {
            "rise": daily_increase("confirmed"),
            "silent_days": F.datediff(last_day, "report_date"),
        }
    )
    is_reported = F.col("days_after") == 0
    daily_rows = intervals.withColumn(
        "days_after", F.explode(F.sequence(F.lit(0), "silent_days"))
    ).select(
        *LOCATION,
        F.date_add("report_date", "days_after").alias("full_date"),
        is_reported.alias("reported"),
        "confirmed",
        F.when(is_reported, F.col("rise"))
        .otherwise(0)
        .cast("int")
        .alias("new_confirmed"),
    )
    window = Window.partitionBy(*LOCATION).orderBy("full_date")
    return daily_rows.withColumn(
        "calendar_avg_7d", moving_average("new_confirmed", window)
    )


def detect_waves(reports: DataFrame, min_rows: int = 7) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive reports with a moving average at or above half its peak."""
    average = F.col("moving_avg_7d")
    peak = F.max(average).over(full_series_window())
    cumulative_window = location_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = (
        with_measures(reports)
        .withColumn("high", (average > 0) & (average * 2 >= peak))
        .withColumn(
            "low_rows_before", F.count_if(~F.col("high")).over(cumulative_window)
        )
        .where("high")
        .groupBy(*LOCATION, "low_rows_before")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            F.count("*").alias("report_count"),
            F.sum("new_confirmed").alias("new_cases"),
            F.max(average).alias("peak_avg"),
        )
    )
    return runs.where(F.col("report_count") >= min_rows).drop("low_rows_before")


def exponential_smoothing(reports: DataFrame, weight: float = 0.25) -> DataFrame:
    """Exponentially smooth new cases over each location's full series, with ``weight`` as the smoothing factor.

    The recurrence is computed as a running sum of values divided by their cumulative decay, then rescaled. To avoid
    overflowing a double, the sum restarts in blocks of rows, and each block carries over the exact result of the
    preceding blocks.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie between 0 and 1")
    decay = 1 - weight
    block_size = int(-250 / math.log10(decay))
    row_index = F.row_number().over(location_date_window()) - 1
    decay_factor = F.pow(F.lit(decay), "step")
    series_window = Window.partitionBy(*LOCATION).orderBy("block", "report_date")
    block_window = Window.partitionBy(*LOCATION, "block").orderBy("report_date")

    block_ewma = decay_factor * F.sum(
        weight * F.col("new_confirmed") / decay_factor
    ).over(block_window.rowsBetween(Window.unboundedPreceding, 0))
    block_ends = F.collect_list(F.when(F.col("step") == block_size, F.col("own")))
    carryover = F.aggregate(
        "block_ends",
        F.lit(0.0),
        lambda acc, block_end: acc * decay**block_size + block_end,
    )
    return (
        with_daily_increases(reports)
        .withColumns(
            {
                "block": F.floor(row_index / block_size),
                "step": row_index % block_size + 1,
            }
        )
        .withColumn("own", block_ewma)
        .withColumn(
            "block_ends",
            block_ends.over(series_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(
            *LOCATION,
            "report_date",
            F.col("new_confirmed").cast("int"),
            (F.col("own") + carryover * decay_factor).alias("smoothed"),
        )
    )


def monotone_fit(reports: DataFrame) -> DataFrame:
    """Add ``fitted``, the isotonic (non-decreasing least-squares) regression of ``confirmed`` per location."""
    points = F.sort_array(F.collect_list(F.struct("report_date", "confirmed")))
    return (
        reports.groupBy(*LOCATION)
        .agg(points.alias("points"))
        .select(*LOCATION, "points.report_date", "points.confirmed")
        .withColumn("fitted", _isotonic_regression()("confirmed"))
        .select(*LOCATION, F.inline(F.arrays_zip("report_date", "confirmed", "fitted")))
    )


def growth_rates(reports: DataFrame, min_rows: int = 7) -> DataFrame:
    """Fit a linear regression of ln(1 + moving average) on day per location and month, and derive the doubling time."""
    points = with_measures(reports).select(
        *LOCATION,
        F.trunc("report_date", "month").alias("month_start"),
        (F.dayofmonth("report_date") - 1).alias("day"),
        F.log1p("moving_avg_7d").alias("level"),
    )
    fits = points.groupBy(*LOCATION, "month_start").agg(
        F.count("*").alias("report_count"),
        F.regr_slope("level", "day").alias("growth_rate"),
        F.regr_intercept("level", "day").alias("intercept"),
    )
    rate = F.col("growth_rate")
    doubling_days = F.when(rate > MIN_GROWTH_FOR_DOUBLING, math.log(2) / rate)
    return fits.where(F.col("report_count") >= min_rows).withColumn(
        "doubling_days", doubling_days
    )


def death_lags(reports: DataFrame, max_lag: int = 28, min_pairs: int = 30) -> DataFrame:
    """Find each country's lag in days with the highest case-death correlation, and the deaths per case at that lag."""
    daily_totals = (
        with_daily_increases(reports)
        .groupBy("country_region", F.unix_date("report_date").alias("day"))
        .agg(
            F.sum("new_confirmed").cast("double").alias("cases"),
            F.sum("new_deaths").cast("double").alias("deaths"),
        )
    )
    # After aggregation there is one row per country and day, so each row pairs with at most max_lag earlier rows.
    lag_window = (
        Window.partitionBy("country_region").orderBy("day").rangeBetween(-max_lag, 0)
    )
    lagged_cases = F.collect_list(
        F.struct(F.col("day").alias("case_day"), "cases")
    ).over(lag_window)
    pairs = daily_totals.withColumn("earlier", lagged_cases).select(
        "country_region", "day", "deaths", F.inline("earlier")
    )

    cases, deaths = F.col("cases"), F.col("deaths")
    stddev_product = F.sqrt(F.var_pop(cases) * F.var_pop(deaths))
    lag_stats = pairs.groupBy(
        "country_region", (F.col("day") - F.col("case_day")).alias("lag_days")
    ).agg(
        F.count("*").alias("pair_count"),
        F.try_divide(F.covar_pop(cases, deaths), stddev_product).alias("correlation"),
        F.try_divide(F.sum(cases * deaths), F.sum(cases * cases)).alias(
            "deaths_per_case"
        ),
        ((F.min(cases) < F.max(cases)) & (F.min(deaths) < F.max(deaths))).alias(
            "both_vary"
        ),
    )
    rank_window = Window.partitionBy("country_region").orderBy(
        F.round("correlation", CORRELATION_DECIMALS).desc(), "lag_days"
    )
    candidates = lag_stats.where(
        F.col("both_vary") & (F.col("pair_count") >= min_pairs)
    )
    return (
        candidates.withColumn("rank", F.row_number().over(rank_window))
        .where("rank = 1")
        .drop("rank", "both_vary")
    )


def _isotonic_regression() -> Callable[[str], Column]:
    """Build a pool-adjacent-violators UDF for arrays, as a closure so that executors need not import this package."""

    def fit(values: np.ndarray) -> np.ndarray:
        if (values[1:] >= values[:-1]).all():
            return values.astype(float)
        sums, sizes = [], []
        for pool_sum in values.tolist():
            pool_size = 1
            while sums and sums[-1] * pool_size > pool_sum * sizes[-1]:
                pool_sum += sums.pop()
                pool_size += sizes.pop()
            sums.append(pool_sum)
            sizes.append(pool_size)
        return np.repeat(np.divide(sums, sizes), sizes)

    @F.pandas_udf("array<double>")
    def fit_udf(series: pd.Series) -> pd.Series:
        return series.map(fit)

    return fit_udf
