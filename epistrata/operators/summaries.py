"""Totals and rankings by location and period. ``reports`` must have at most one row per location and date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistrata.operators.keys import join_null_safe, latest_full_rows
from epistrata.operators.marts import CUMULATIVE_NAMES
from epistrata.operators.series import (
    location_date_window,
    full_series_window,
    with_daily_increases,
    with_measures,
)
from epistrata.tables import COUNTS, LOCATION


def weekly_growth(reports: DataFrame) -> DataFrame:
    """Aggregate new cases and deaths by country and ISO week, with the week-over-week case ratio."""
    weekly_totals = (
        with_daily_increases(reports)
        .withColumn("first_of_week", _is_first_report_in_period("week"))
        .groupBy("country_region", F.trunc("report_date", "week").alias("week_start"))
        .agg(*_new_count_sums(), F.count_if("first_of_week").alias("location_count"))
    )
    window = Window.partitionBy("country_region").orderBy("week_start")
    is_consecutive = F.datediff("week_start", F.lag("week_start").over(window)) == 7
    return weekly_totals.withColumn(
        "growth",
        F.when(
            is_consecutive, F.try_divide("new_cases", F.lag("new_cases").over(window))
        ),
    )


def calendar_rollup(reports: DataFrame) -> DataFrame:
    """Roll up new cases, deaths and distinct locations by month, quarter, year and all time, per country and worldwide.

    Each location is counted at its first report in a period, which makes the distinct counts additive. Only the
    pre-aggregated totals per country and month are expanded across the eight grouping sets.
    """
    periods = {"year": F.year, "quarter": F.quarter, "month": F.month}
    first_report_flags = {
        f"first_of_{period}": _is_first_report_in_period(period) for period in periods
    }
    first_report_flags["first_of_all"] = (
        F.lag("report_date").over(location_date_window()).isNull()
    )
    period_cols = [
        date_part("report_date").cast("smallint").alias(name)
        for name, date_part in periods.items()
    ]
    monthly_totals = (
        with_daily_increases(reports)
        .withColumns(first_report_flags)
        .groupBy("country_region", *period_cols)
        .agg(
            *_new_count_sums(),
            *(F.count_if(flag).alias(flag) for flag in first_report_flags),
        )
    )
    grouping_sets = [
        [*geo_cols, *list(periods)[:depth]]
        for geo_cols in (["country_region"], [])
        for depth in range(4)
    ]
    location_count = (
        F.when(F.isnotnull("month"), F.sum("first_of_month"))
        .when(F.isnotnull("quarter"), F.sum("first_of_quarter"))
        .when(F.isnotnull("year"), F.sum("first_of_year"))
        .otherwise(F.sum("first_of_all"))
    )
    return monthly_totals.groupingSets(grouping_sets, "country_region", *periods).agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        location_count.alias("location_count"),
    )


def top_locations(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` locations by moving average per date. The ranking shuffles only each task's local top N."""
    rank_window = Window.partitionBy("report_date").orderBy(
        F.desc("moving_avg_7d"), *LOCATION
    )
    ranked = with_measures(reports).select(
        "report_date",
        F.row_number().over(rank_window).alias("position"),
        *LOCATION,
        "moving_avg_7d",
    )
    return ranked.filter(F.col("position") <= top_n)


def location_summary(reports: DataFrame) -> DataFrame:
    """Summarize each location's reporting date range, latest totals, fatality ratio and moving average peak."""
    confirmed = F.max_by("confirmed", "report_date")
    deaths = F.max_by("deaths", "report_date")
    return (
        with_measures(reports)
        .withColumn(
            "at_peak",
            F.col("moving_avg_7d") == F.max("moving_avg_7d").over(full_series_window()),
        )
        .groupBy(*LOCATION)
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").alias("report_count"),
            confirmed.alias("confirmed"),
            deaths.alias("deaths"),
            F.when(confirmed > 0, deaths / confirmed).alias("fatality_ratio"),
            F.max("moving_avg_7d").alias("peak_avg"),
            F.min(F.when(F.col("at_peak"), F.col("report_date"))).alias("peak_date"),
        )
    )


def carried_forward_totals(reports: DataFrame) -> DataFrame:
    """Compute worldwide cumulative totals for every calendar day, forward-filling locations that did not report.

    The totals are running sums of each report's signed delta, which avoids generating a row per missing report.
    """
    deltas = {
        name: F.col(column).cast("bigint")
        - F.lag(column, 1, 0).over(location_date_window())
        for column, name in CUMULATIVE_NAMES.items()
    }
    deltas["known_locations"] = (
        F.lag("report_date").over(location_date_window()).isNull().cast("bigint")
    )
    daily_deltas = (
        reports.withColumns(deltas)
        .groupBy("report_date")
        .agg(
            *(F.sum(name).alias(name) for name in deltas), F.count("*").alias("reports")
        )
    )
    # The unpartitioned window holds only one row per calendar day.
    window = Window.orderBy("report_date")
    last_day = F.coalesce(
        F.date_sub(F.lead("report_date").over(window), 1), "report_date"
    )
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(window) for name in deltas} | {"last_day": last_day}
    )
    reporting_count = F.when(
        F.col("full_date") == F.col("report_date"), F.col("reports")
    ).otherwise(0)
    return running_totals.withColumn(
        "full_date", F.explode(F.sequence("report_date", "last_day"))
    ).select("full_date", *deltas, reporting_count.alias("reporting_locations"))


def get_latest_reports(cases: DataFrame) -> DataFrame:
    """Return the latest report per location, breaking date ties by highest id. The input may contain duplicates."""
    return latest_full_rows(cases, LOCATION, F.struct("report_date", "id"))


def filter_newer_reports(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter ``get_latest_reports`` output to rows newer than the stored report, adding that as ``old`` if present."""
    previous = stored.select(
        *LOCATION, F.struct("report_date", "id", *COUNTS).alias("old")
    )
    is_newer = "old is null or report_date > old.report_date or report_date = old.report_date and id > old.id"
    return join_null_safe(incoming, previous, LOCATION, "left").filter(is_newer)


def update_country_totals(totals: DataFrame, newer_reports: DataFrame) -> DataFrame:
    """Incrementally update the per-country ``totals`` of latest reports with the result of ``filter_newer_reports``."""
    deltas = newer_reports.selectExpr(
        "country_region",
        *(f"bigint({column}) - nvl(old.{column}, 0) as {column}" for column in COUNTS),
        "bigint(old is null) as location_count",
        "report_date as last_date",
    )
    sums = (F.sum(column).alias(column) for column in (*COUNTS, "location_count"))
    return (
        totals.unionByName(deltas)
        .groupBy("country_region")
        .agg(*sums, F.max("last_date").alias("last_date"))
    )


def _new_count_sums() -> list[Column]:
    return [
        F.sum("new_confirmed").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
    ]


def _is_first_report_in_period(period: str) -> Column:
    """Return whether the row is the location's first report in its week, month, quarter or year."""
    return F.coalesce(
        F.lag("report_date").over(location_date_window())
        < F.trunc("report_date", period),
        F.lit(True),
    )
