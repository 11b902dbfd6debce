"""Time series analyses of the conformed table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epistrata.operators import (
    anomalies,
    areas,
    forecast,
    patterns,
    series,
    sketches,
    summaries,
    trends,
)
from epistrata.sources.data_folder import DataFolder
from epistrata.tables import CONFORMED

BACKTEST_START = date(2022, 1, 1)


def downward_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreases in cumulative counts, which are clipped to zero in the daily changes."""
    return anomalies.find_downward_corrections(
        _read_deduplicated_reports(spark, data_dir)
    )


def discontinued_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts that locations have stopped reporting, which cause sharp drops in the cumulative charts."""
    return anomalies.find_discontinued_counts(
        _read_deduplicated_reports(spark, data_dir)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's reporting gaps and the cases accumulated during them."""
    return anomalies.reporting_gaps(_read_deduplicated_reports(spark, data_dir))


def case_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days far above the median of the location's last fourteen reports, likely due to backlogs or errors."""
    return anomalies.find_spikes(_read_deduplicated_reports(spark, data_dir))


def location_coordinate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each location's coordinates. The dimension stores only the first version."""
    return anomalies.build_coordinate_history(
        _read_deduplicated_reports(spark, data_dir)
    )


def country_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new cases and deaths by country and ISO week, with week-over-week growth."""
    return summaries.weekly_growth(_read_deduplicated_reports(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up new cases and deaths by month, quarter, year and all time, per country and worldwide."""
    return summaries.calendar_rollup(_read_deduplicated_reports(spark, data_dir))


def top_locations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten locations with the highest moving average on each date."""
    return summaries.top_locations(_read_deduplicated_reports(spark, data_dir))


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each location's reporting date range, latest totals, fatality ratio and peak."""
    return summaries.location_summary(_read_deduplicated_reports(spark, data_dir))


def carried_forward_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worldwide cumulative totals, forward-filled so that missing reports don't cause drops."""
    return summaries.carried_forward_totals(_read_deduplicated_reports(spark, data_dir))


def approx_new_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of new cases per report, for each month."""
    return sketches.new_case_quantiles(_read_deduplicated_reports(spark, data_dir))


def calendar_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each location's new cases over seven calendar days rather than seven reports."""
    return trends.calendar_moving_average(_read_deduplicated_reports(spark, data_dir))


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a location's moving average stays at or above half its peak."""
    return trends.detect_waves(_read_deduplicated_reports(spark, data_dir))


def smoothed_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each location's new cases over its full history."""
    return trends.exponential_smoothing(_read_deduplicated_reports(spark, data_dir))


def monotone_cumulative_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit non-decreasing cumulative series, so that their daily changes add up without clipping."""
    return trends.monotone_fit(_read_deduplicated_reports(spark, data_dir))


def growth_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the exponential growth rate and doubling time of new cases, per location and month."""
    return trends.growth_rates(_read_deduplicated_reports(spark, data_dir))


def death_lag_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's lag in days from cases to deaths, and the deaths per case at that lag."""
    return trends.death_lags(_read_deduplicated_reports(spark, data_dir))


def forecast_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the week-ahead forecast, training on reports before 2022 and evaluating on the rest."""
    return forecast.backtest(
        _read_deduplicated_reports(spark, data_dir), BACKTEST_START
    )


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's moving average one week after its latest report."""
    return forecast.next_week(_read_deduplicated_reports(spark, data_dir))


def cluster_reporting_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by day-of-week reporting pattern, such as weekend gaps."""
    return patterns.cluster_profiles(
        patterns.build_weekday_profiles(_read_deduplicated_reports(spark, data_dir))
    )


def nearby_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of locations linked within 25 km, ignoring borders, with each component's cases."""
    return areas.connected_areas(
        areas.get_latest_coordinates(_read_deduplicated_reports(spark, data_dir))
    )


def _read_deduplicated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.counted(DataFolder(spark, data_dir).read(CONFORMED))
