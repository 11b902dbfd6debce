"""Star schema operations: extend dimensions, look up surrogate keys, upsert facts and read the joined tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistrata.functions.dates import calendar_attributes
from epistrata.operators.backlog import flag_new_dates
from epistrata.operators.keys import broadcast_if_small, join_null_safe
from epistrata.operators.series import full_series_window
from epistrata.tables import (
    COORDINATE,
    COORDINATES,
    COUNTS,
    DIM_DATE,
    DIM_LOCATION,
    FACTS,
    LOCATION,
    MEASURES,
    Table,
)

FACT_COLUMNS = ("full_date", *LOCATION, *COUNTS, *MEASURES)


class TableReader(Protocol):
    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class Star:
    dates: DataFrame
    locations: DataFrame
    facts: DataFrame

    @classmethod
    def of(cls, tables: TableReader) -> "Star":
        """Read the star schema from a snapshot or a data folder."""
        return cls(tables.read(DIM_DATE), tables.read(DIM_LOCATION), tables.read(FACTS))

    def joined(self) -> DataFrame:
        """Join the facts to their ``full_date`` and location attributes, dropping orphaned facts."""
        return with_full_date(self.facts, self.dates).join(
            self.locations, "location_id"
        )


def with_full_date(
    rows: DataFrame, dim_date: DataFrame, how: str = "inner"
) -> DataFrame:
    return rows.join(
        broadcast_if_small(dim_date.select("date_id", "full_date")), "date_id", how
    )


def new_dates(reports: DataFrame, dim_date: DataFrame, last_id: int) -> DataFrame:
    """Build rows for dates missing from ``dim_date``, with ids in date order so that nearby dates share a partition."""
    missing_dates = flag_new_dates(
        reports.select("report_date").distinct(), dim_date
    ).filter("is_new")
    # The unpartitioned window holds only one row per calendar day.
    date_id = (
        F.row_number().over(Window.orderBy("report_date")).cast("bigint") + last_id
    )
    return with_calendar(
        missing_dates.select(
            date_id.alias("date_id"), F.col("report_date").alias("full_date")
        )
    )


def with_calendar(dates: DataFrame) -> DataFrame:
    return dates.withColumns(calendar_attributes(F.col("full_date")))


def find_new_locations(reports: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return the locations missing from ``dim_location``, with their mean coordinates and no ids assigned yet."""
    locations = reports.groupBy(*LOCATION).agg(
        *(
            _mean_coordinate(F.sum(name), F.count(name)).alias(name)
            for name in COORDINATES
        )
    )
    return join_null_safe(
        locations, dim_location.select(*LOCATION), LOCATION, "left_anti"
    )


def with_initial_locations(reports: DataFrame) -> DataFrame:
    """For an initial load, add ``location_id`` and, on one report per location, its dimension row as ``location``.

    The id is that of the location's first loaded report. Both columns reuse the window needed for the measures,
    which avoids a second table scan and a join with a dimension too large to broadcast.
    """
    window = full_series_window()
    location_id = F.min("id").over(window)
    means = (
        _mean_coordinate(F.sum(name).over(window), F.count(name).over(window)).alias(
            name
        )
        for name in COORDINATES
    )
    location = F.when(F.col("id") == location_id, F.struct(*LOCATION, *means))
    return reports.withColumns({"location_id": location_id, "location": location})


def deduplicate_locations(dim_location: DataFrame) -> DataFrame:
    """Return one row per location, keeping the one with the lowest ``location_id``."""
    return dim_location.groupBy(*LOCATION).agg(
        F.min("location_id").alias("location_id"),
        *(F.min_by(column, "location_id").alias(column) for column in COORDINATES),
    )


def with_date_id(
    reports: DataFrame, dim_date: DataFrame, how: str = "inner"
) -> DataFrame:
    date_ids = dim_date.groupBy(F.col("full_date").alias("report_date")).agg(
        F.min("date_id").alias("date_id")
    )
    return reports.join(broadcast_if_small(date_ids), "report_date", how)


def with_dimension_ids(
    reports: DataFrame, dates: DataFrame, locations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each report's ``date_id`` and ``location_id``."""
    location_ids = deduplicate_locations(locations).drop(*COORDINATES)
    return join_null_safe(
        with_date_id(reports, dates, how), location_ids, LOCATION, how
    )


def flag_changed(reports: DataFrame, star: Star) -> DataFrame:
    """Add ``changed``, which is true if the report has no stored fact or any of its four counts differ."""
    stored = star.facts.select(*FACTS.key, F.struct(*COUNTS).alias("stored"))
    keyed_reports = with_dimension_ids(reports, star.dates, star.locations, "left")
    # Salt null location ids to avoid skew: reports without ids would all share the join key (null, null).
    salted_id = F.coalesce("location_id", F.xxhash64(*LOCATION))
    keyed_reports = keyed_reports.withColumns(
        {"known": F.isnotnull("location_id"), "location_id": salted_id}
    )
    unchanged = F.col("known") & F.struct(*COUNTS).eqNullSafe(F.col("stored"))
    return keyed_reports.join(stored, list(FACTS.key), "left").select(
        *reports.columns, (~unchanged).alias("changed")
    )


def upsert_facts(
    stored: DataFrame, incoming: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` on ``date_id`` and ``location_id``, recording the ``action`` for each row.

    Matched rows take the incoming values, except for ``cases_id`` and the columns in ``keep``. Inserted facts have no
    ``cases_id`` yet. Extra columns in ``incoming`` are passed through.
    """
    value_cols = (*COUNTS, *MEASURES)
    passthrough_cols = [
        column for column in incoming.columns if column not in FACTS.columns
    ]
    updates = incoming.select(
        *FACTS.key, F.struct(*value_cols).alias("new"), *passthrough_cols
    )
    is_stored = F.isnotnull("cases_id")
    is_incoming = F.isnotnull("new")

    def merge_column(column: str) -> Column:
        use_stored = is_stored if column in keep else ~is_incoming
        return (
            F.when(use_stored, F.col(column))
            .otherwise(F.col("new")[column])
            .alias(column)
        )

    action = (
        F.when(~is_incoming, "kept").when(is_stored, "updated").otherwise("inserted")
    )
    return stored.join(updates, list(FACTS.key), "full").select(
        *FACTS.key,
        "cases_id",
        *map(merge_column, value_cols),
        action.alias("action"),
        *passthrough_cols,
    )


def _mean_coordinate(total: Column, count: Column) -> Column:
    # Division keeps over twenty decimal places; avg would round to ten first, risking double-rounding errors.
    return F.try_divide(total, count).cast(COORDINATE)
