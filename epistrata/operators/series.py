"""Per-location time series: daily changes, the moving average, and the history needed to compute them.

Functions here and in the analysis modules that take ``reports`` expect at most one row per location and date, as
returned by ``counted``. A location's window partition then holds at most one row per calendar day, regardless of
data skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from epistrata.operators.backlog import flag_new_dates
from epistrata.operators.keys import filter_by_keys, latest, latest_full_rows, bit_mask
from epistrata.sources.scratch import materialize
from epistrata.tables import AVERAGE, COUNTS, LOCATION, REPORT_KEY

AVERAGE_ROWS = 7
LOOKBACK_DAYS = 7
# Nine weeks is enough history even for a location that reports weekly, and fits a bigint bitmask at one bit per day.
RECENT_DAYS = 63
# Minimum fraction of a date's rows that must have changed to count as a bulk change.
COMMON_SHARE = 0.25
# Pruning history by location costs a scan and a join, so it only pays off if at least this fraction of rows is old.
OLD_SHARE = 0.5
# Skew threshold: a location only exceeds this row count if most of its rows are duplicates.
MAX_SERIES_ROWS = 100_000


def counted(cases: DataFrame) -> DataFrame:
    """Deduplicate by location and date, keeping the row with the highest id."""
    return latest(cases, REPORT_KEY, "id")


def deduplicate_by_location(cases: DataFrame) -> DataFrame:
    """Deduplicate like ``counted``, but partition and sort so that ``location_date_window`` reuses the shuffle."""
    dedup_window = Window.partitionBy(*LOCATION).orderBy("report_date", F.desc("id"))
    same_date = F.lag("report_date").over(dedup_window).eqNullSafe(F.col("report_date"))
    is_duplicate = same_date & (F.row_number().over(dedup_window) > 1)
    deduplicated = (
        _deduplicate_if_skewed(cases)
        .withColumn("displaced", is_duplicate)
        .filter("not displaced")
    )
    return deduplicated.select(
        *REPORT_KEY, *(column for column in cases.columns if column not in REPORT_KEY)
    )


def location_date_window(location_cols: Sequence[str] = LOCATION) -> WindowSpec:
    """Return a window partitioned by ``location_cols`` and ordered by ascending report date."""
    return Window.partitionBy(*location_cols).orderBy("report_date")


def full_series_window() -> WindowSpec:
    """Return an unbounded window per location, ordered like ``location_date_window`` so that both share one sort."""
    return location_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def daily_increase(column: str, location_cols: Sequence[str] = LOCATION) -> Column:
    """Return a cumulative count's increase since the location's previous report; 0 for a decrease or first report."""
    return F.greatest(
        F.col(column).cast("bigint")
        - F.lag(column).over(location_date_window(location_cols)),
        F.lit(0),
    )


def moving_average(
    column: str, window: WindowSpec, data_type: DecimalType = AVERAGE
) -> Column:
    """Return the trailing seven-row mean of a non-negative integer column, rounded half up to two decimal places."""
    frame = window.rowsBetween(1 - AVERAGE_ROWS, Window.currentRow)
    row_count = F.least(F.row_number().over(window), F.lit(AVERAGE_ROWS))
    hundredths = F.call_function(
        "div", F.sum(column).over(frame) * 200 + row_count, row_count * 2
    )
    return (hundredths.cast(DecimalType(data_type.precision, 0)) * F.expr("0.01")).cast(
        data_type
    )


def with_daily_increases(
    reports: DataFrame, location_cols: Sequence[str] = LOCATION
) -> DataFrame:
    """Add ``new_confirmed`` and ``new_deaths``, as bigint."""
    return reports.withColumns(
        {
            "new_confirmed": daily_increase("confirmed", location_cols),
            "new_deaths": daily_increase("deaths", location_cols),
        }
    )


def with_measures(
    reports: DataFrame, location_cols: Sequence[str] = LOCATION
) -> DataFrame:
    """Add ``new_confirmed``, ``new_deaths`` and ``moving_avg_7d``, in one shuffle and one sort."""
    return with_daily_increases(reports, location_cols).withColumn(
        "moving_avg_7d",
        moving_average("new_confirmed", location_date_window(location_cols)),
    )


def get_affected_reports(reports: DataFrame) -> DataFrame:
    """Return the reports whose facts depend on a row flagged ``changed``, with their measures and a ``reason``.

    A change affects the next row's daily increase, which stays in the moving average for another six rows.
    """
    is_affected = F.bool_or("changed").over(
        location_date_window().rowsBetween(-AVERAGE_ROWS, Window.currentRow)
    )
    reason = F.when(F.col("changed"), "changed").when(is_affected, "follows")
    return (
        with_measures(reports)
        .withColumn("reason", reason)
        .filter("reason is not null")
        .drop("changed")
    )


@dataclass(frozen=True)
class Changes:
    """The ``days`` with rows flagged ``changed``, and their start date ``since``, ignoring sparse earlier changes.

    ``sizes`` holds the row count for every date, changed or not.
    """

    days: list[date]
    since: date
    sizes: dict[date, int] = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def of(cls, cases: DataFrame) -> "Changes":
        """Summarize changes by date. ``since`` is the first date with a bulk change, or else the last changed date."""
        # Collects at most one row per calendar day.
        daily_stats = (
            cases.groupBy("report_date")
            .agg(F.avg(F.col("changed").cast("int")), F.count("*"))
            .collect()
        )
        change_ratios = {day: ratio for day, ratio, _ in daily_stats if ratio}
        row_counts = {day: row_count for day, _, row_count in daily_stats if day}
        bulk_dates = [
            day for day, ratio in change_ratios.items() if ratio >= COMMON_SHARE
        ]
        return cls(
            sorted(change_ratios),
            min(bulk_dates, default=max(change_ratios, default=date.max)),
            row_counts,
        )


def get_required_history(cases: DataFrame, changes: Changes) -> DataFrame:
    """Return enough deduplicated history to compute exact facts for rows flagged ``changed`` and subsequent rows.

    Reads all rows from ``RECENT_DAYS`` before ``changes.since`` onward, plus older rows for locations that changed
    earlier or have too few reports in that lookback. The facts are the same for any ``since``. Each scan filters on
    date literals to allow Parquet predicate pushdown. If the changes span most of the table, all rows are read.
    """
    old_row_count = sum(
        count
        for day, count in changes.sizes.items()
        if (changes.since - day).days > RECENT_DAYS
    )
    if old_row_count < OLD_SHARE * sum(changes.sizes.values()):
        return deduplicate_by_location(cases)

    since = changes.since
    is_recent = _in_lookback_window(changes.since, RECENT_DAYS)
    is_old_change_date = F.col("report_date").isin(
        [day for day in changes.days if (since - day).days > RECENT_DAYS]
    )
    days_before = F.datediff(F.lit(since), "report_date")
    recent_days_mask = F.bit_or(
        F.when(is_recent & (days_before > 0), bit_mask(days_before - 1))
    )
    changed_locations = (
        cases.filter(is_recent | is_old_change_date)
        .groupBy(*LOCATION)
        .agg(
            F.min(F.when(F.col("changed"), F.col("report_date"))).alias("first_change"),
            F.zeroifnull(F.bit_count(recent_days_mask)).alias("reports_before"),
        )
        .filter("first_change is not null")
    )
    full_history_locations = changed_locations.filter(
        (F.col("first_change") < since) | (F.col("reports_before") < AVERAGE_ROWS)
    )
    older_rows = filter_by_keys(
        cases.filter(~is_recent),
        materialize(full_history_locations.select(*LOCATION), "locations"),
        LOCATION,
    )
    return counted(cases.filter(is_recent).unionByName(older_rows))


def get_series_tails(cases: DataFrame) -> DataFrame:
    """Return each location's latest ``AVERAGE_ROWS`` deduplicated rows, which subsequent facts depend on.

    Dates are ranked before deduplication, so each task shuffles only its latest dates per location.
    """
    # Sorting on a numeric hash first avoids most string comparisons between different locations.
    hashed = _deduplicate_if_skewed(cases).withColumn(
        "name_hash", F.xxhash64(*LOCATION)
    )
    date_rank = F.dense_rank().over(
        Window.partitionBy("name_hash", *LOCATION).orderBy(F.desc("report_date"))
    )
    tail_rows = hashed.withColumn("dates_back", date_rank).filter(
        F.col("dates_back") <= AVERAGE_ROWS
    )
    return latest_full_rows(tail_rows, ["name_hash", *REPORT_KEY], "id").select(
        *cases.columns
    )


def get_lookback_rows(cases: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the prior rows needed for each location's first new date, flagging those within a seven-day lookback."""
    flagged = flag_new_dates(cases, dim_date, "changed")
    changes = Changes.of(flagged)
    first_new_date = F.min(F.when(F.col("changed"), F.col("report_date"))).over(
        Window.partitionBy(*LOCATION)
    )
    prior_rows = (
        get_required_history(flagged, changes)
        .withColumn("first_new", first_new_date)
        .filter("report_date < first_new")
    )
    within_lookback = _in_lookback_window(
        min(changes.days, default=date.max), LOOKBACK_DAYS
    ).alias("within_lookback")
    return _limit_to_latest_rows(prior_rows).select(
        *LOCATION, "report_date", "confirmed", "deaths", "rows_back", within_lookback
    )


def batch_window_facts(cases: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute facts for new dates using a fixed seven-day lookback, averaging over the new dates only.

    The result depends on batch boundaries. It reproduces star schemas that were loaded this way.
    """
    since = _first_new_date(cases, dim_date)
    history = counted(cases.filter(_in_lookback_window(since, LOOKBACK_DAYS)))
    batch = flag_new_dates(with_daily_increases(history), dim_date).filter("is_new")
    return batch.select(
        F.col("report_date").alias("full_date"),
        *LOCATION,
        *COUNTS,
        F.col("new_confirmed").cast("int"),
        F.col("new_deaths").cast("int"),
        moving_average("new_confirmed", location_date_window()).alias("moving_avg_7d"),
    )


def _limit_to_latest_rows(reports: DataFrame) -> DataFrame:
    newest_first = Window.partitionBy(*LOCATION).orderBy(F.desc("report_date"))
    return reports.withColumn("rows_back", F.row_number().over(newest_first)).filter(
        F.col("rows_back") <= AVERAGE_ROWS
    )


def _first_new_date(cases: DataFrame, dim_date: DataFrame) -> date:
    """Collect the earliest new date, or ``date.max`` if none. Filtering on a literal lets scans skip older files."""
    return (
        flag_new_dates(cases, dim_date)
        .filter("is_new")
        .select(F.min("report_date"))
        .first()[0]
        or date.max
    )


def _in_lookback_window(since: date, days: int) -> Column:
    return F.col("report_date") >= F.date_sub(F.lit(since), days)


def _deduplicate_if_skewed(cases: DataFrame) -> DataFrame:
    """Deduplicate ``cases`` only if duplicates would skew a partition. Triggers a count over the location columns."""
    skewed_keys = (
        cases.groupBy(F.xxhash64(*LOCATION))
        .count()
        .filter(F.col("count") > MAX_SERIES_ROWS)
    )
    return cases if skewed_keys.isEmpty() else counted(cases)
