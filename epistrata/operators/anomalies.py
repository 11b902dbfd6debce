"""Anomaly detection for each location's time series. ``reports`` must have at most one row per location and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.operators.series import (
    location_date_window,
    daily_increase,
    full_series_window,
    with_daily_increases,
)
from epistrata.operators.shaping import explode_rows
from epistrata.tables import COORDINATES, LOCATION

CUMULATIVE_COUNTS = ("confirmed", "deaths", "recovered")


def find_downward_corrections(reports: DataFrame) -> DataFrame:
    """Find every decrease in a cumulative count. Daily increases hide these because they are clamped at 0."""
    lag_columns = {
        f"previous_{column}": F.lag(column).over(location_date_window())
        for column in CUMULATIVE_COUNTS
    }
    with_previous = reports.withColumns(
        lag_columns
        | {"previous_date": F.lag("report_date").over(location_date_window())}
    )
    comparisons = explode_rows(
        {
            "measure": column,
            "previous_date": F.col("previous_date"),
            "previous_value": F.col(f"previous_{column}"),
            "value": F.col(column),
        }
        for column in CUMULATIVE_COUNTS
    )
    return (
        with_previous.select(*LOCATION, "report_date", comparisons)
        .filter("value < previous_value")
        .withColumn("fall", F.col("previous_value").cast("bigint") - F.col("value"))
    )


def find_discontinued_counts(reports: DataFrame, min_reports: int = 7) -> DataFrame:
    """Find cumulative counts that were once positive, but not in any of a location's last ``min_reports`` reports.

    Cleaning fills missing counts with 0, so global totals are missing ``last_value`` from that point on.
    """
    reported_positions = {
        column: F.when(F.col(column) > 0, F.col("position"))
        for column in CUMULATIVE_COUNTS
    }
    aggregates = (
        F.struct(
            F.max_by("report_date", position).alias("last_given"),
            F.max_by(column, position).alias("last_value"),
            (F.count("*") - F.max(position)).alias("reports_since"),
        ).alias(column)
        for column, position in reported_positions.items()
    )
    by_location = (
        reports.withColumn("position", F.row_number().over(location_date_window()))
        .groupBy(*LOCATION)
        .agg(*aggregates)
    )
    by_measure = by_location.unpivot(
        list(LOCATION), list(CUMULATIVE_COUNTS), "measure", "end"
    )
    return by_measure.select(*LOCATION, "measure", "end.*").filter(
        F.col("reports_since") >= min_reports
    )


def reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find missing date ranges between a location's consecutive reports, and the new cases reported after each gap."""
    intervals = reports.select(
        *LOCATION,
        F.date_add(F.lag("report_date").over(location_date_window()), 1).alias(
            "gap_start"
        ),
        F.date_sub("report_date", 1).alias("gap_end"),
        daily_increase("confirmed").alias("cases_after_gap"),
    )
    missing_days = (F.datediff("gap_end", "gap_start") + 1).alias("missing_days")
    return intervals.select(
        *LOCATION, "gap_start", "gap_end", missing_days, "cases_after_gap"
    ).filter("missing_days > 0")


def find_spikes(
    reports: DataFrame, baseline_rows: int = 14, factor: int = 5, min_cases: int = 100
) -> DataFrame:
    """Find reports whose new cases are at least ``min_cases`` and exceed ``factor`` times the trailing median."""
    previous_cases = F.array(
        *(
            F.lag("new_confirmed", lag).over(location_date_window())
            for lag in range(1, baseline_rows + 1)
        )
    )
    candidates = (
        with_daily_increases(reports)
        .withColumn("earlier", previous_cases)
        .filter(
            (F.col("new_confirmed") >= min_cases)
            & F.col("earlier")[baseline_rows - 1].isNotNull()
        )
        .withColumn("earlier", F.sort_array("earlier"))
    )
    median = (
        F.col("earlier")[(baseline_rows - 1) // 2]
        + F.col("earlier")[baseline_rows // 2]
    ) / 2
    return candidates.filter(F.col("new_confirmed") > factor * median).select(
        *LOCATION,
        "report_date",
        F.col("new_confirmed").cast("int"),
        median.cast("decimal(12,1)").alias("baseline"),
    )


def build_coordinate_history(reports: DataFrame) -> DataFrame:
    """Build each location's SCD Type 2 coordinate history, with one version per run of reports at the same point."""
    point = F.struct(*COORDINATES)
    geocoded_reports = reports.dropna(subset=list(COORDINATES)).withColumns(
        {
            "moved": ~point.eqNullSafe(F.lag(point).over(location_date_window())),
            "position": F.row_number().over(location_date_window()),
            "end": F.count("*").over(full_series_window()) + 1,
        }
    )
    return geocoded_reports.filter("moved").select(
        *LOCATION,
        F.row_number().over(location_date_window()).alias("version_no"),
        *COORDINATES,
        F.col("report_date").alias("valid_from"),
        F.lead("report_date").over(location_date_window()).alias("valid_to"),
        (
            F.coalesce(F.lead("position").over(location_date_window()), "end")
            - F.col("position")
        ).alias("report_count"),
    )
