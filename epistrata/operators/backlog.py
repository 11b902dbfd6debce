"""Backlog and freshness of each layer, derived directly from the stored tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistrata.functions.dates import file_date
from epistrata.operators.keys import broadcast_if_small
from epistrata.operators.shaping import union_by_name, total
from epistrata.schedule import Schedule


def summarize_raw_files(raw: DataFrame) -> DataFrame:
    """Return the row count and first ingestion time of each source file in the raw table."""
    return (
        raw.filter("_source_file is not null")
        .groupBy(F.col("_source_file").alias("source_file"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.min("_ingested_at").alias("first_ingested_at"),
        )
    )


def find_unprocessed_files(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the ``summarize_raw_files`` rows whose ``source_file`` is not in ``processed``."""
    return summarize_raw_files(raw).join(
        processed.select("source_file").distinct(), "source_file", "left_anti"
    )


def get_resume_cursor(raw: DataFrame, schedule: Schedule) -> DataFrame:
    """Return one row with the backfill resume date and the impact of resuming by file name instead.

    File names start with the month, so they do not sort chronologically. ``text_resume_date`` is the day after the
    lexicographically last file, and ``rows_at_risk`` counts the stored rows that resuming there would re-ingest.
    """
    # The unpartitioned window is safe: there is only one row per calendar day.
    days = _get_loaded_days(raw).withColumn(
        "last_by_name", F.max_by("day", "source_file").over(Window.partitionBy())
    )
    return days.agg(
        F.coalesce(F.date_add(F.max("day"), 1), F.lit(schedule.first)).alias(
            "resume_date"
        ),
        F.coalesce(F.date_add(F.max("last_by_name"), 1), F.lit(schedule.first)).alias(
            "text_resume_date"
        ),
        total("rows", F.col("day") > F.col("last_by_name")).alias("rows_at_risk"),
    )


def find_missing_date_ranges(raw: DataFrame, schedule: Schedule) -> DataFrame:
    """Return the maximal contiguous ranges of scheduled dates that have no file in the raw table."""
    start_date = F.lit(schedule.first)
    end_date = F.lit(schedule.last)
    loaded_days = (
        _get_loaded_days(raw)
        .filter(F.col("day").between(start_date, end_date))
        .select("day")
    )
    sentinel_days = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.array(F.date_sub(start_date, 1), F.date_add(end_date, 1)))
    )
    # The unpartitioned window is safe: there is only one row per scheduled day.
    gaps = loaded_days.union(sentinel_days).select(
        F.date_add("day", 1).alias("first_date"),
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1).alias("last_date"),
    )
    return gaps.withColumn(
        "day_count", F.datediff("last_date", "first_date") + 1
    ).filter("day_count > 0")


def flag_new_dates(
    rows: DataFrame, dim_date: DataFrame, flag: str = "is_new"
) -> DataFrame:
    """Add a boolean column that is true when ``report_date`` is missing from the date dimension."""
    stored_dates = broadcast_if_small(
        dim_date.select(F.col("full_date").alias("stored_date"))
    )
    joined = rows.join(
        stored_dates, F.col("report_date") == F.col("stored_date"), "left"
    )
    return joined.withColumn(flag, F.isnull("stored_date")).drop("stored_date")


def find_pending_dates(cases: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the conformed dates missing from the star schema, with their row counts.

    ``is_hole`` flags dates earlier than the latest date already loaded.
    """
    max_stored_date = dim_date.select(F.max("full_date")).scalar()
    dates = cases.groupBy("report_date").agg(F.count("*").alias("row_count"))
    is_gap = F.coalesce(F.col("report_date") < max_stored_date, F.lit(False))
    return (
        flag_new_dates(dates, dim_date)
        .filter("is_new")
        .select("report_date", "row_count", is_gap.alias("is_hole"))
    )


def compute_freshness(
    landing: DataFrame,
    raw: DataFrame,
    cases: DataFrame,
    dim_date: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Return the row count, date coverage and days behind the freshest layer for each layer with dated rows."""
    count = F.count("*").alias("rows")
    daily_counts = {
        "landing": _get_loaded_days(
            landing.select(F.col("file_name").alias("_source_file"))
        ),
        "bronze": _get_loaded_days(raw),
        "silver": cases.groupBy(F.col("report_date").alias("day")).agg(count),
        "gold": facts.groupBy("date_id")
        .agg(count)
        .join(dim_date.selectExpr("date_id", "full_date as day"), "date_id"),
    }
    layers = union_by_name(
        df.select(F.lit(layer).alias("layer"), "day", "rows")
        for layer, df in daily_counts.items()
    )
    coverage = layers.groupBy("layer").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("day_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    # The unpartitioned window is safe: there is only one row per layer.
    return coverage.withColumn(
        "days_behind",
        F.datediff(F.max("last_date").over(Window.partitionBy()), "last_date"),
    )


def _get_loaded_days(raw: DataFrame) -> DataFrame:
    """Return the ``source_file``, ``day`` and row count (``rows``) of each file with a parseable date in its name."""
    files = raw.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count("*").alias("rows")
    )
    # Using explode parses each file name once; Spark would push a filter down and evaluate it on every row.
    return files.withColumn(
        "day", F.explode(F.array_compact(F.array(file_date(F.col("source_file")))))
    )
