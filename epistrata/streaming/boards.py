"""Streaming jobs that maintain small dashboard tables of current metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epistrata.functions.dates import file_date, utc_date
from epistrata.operators import summaries
from epistrata.operators.conform import coalesce_with_legacy
from epistrata.operators.shaping import union_by_name, total
from epistrata.sources.scratch import materialize, scratch_scope
from epistrata.sources.store import Store, Transaction, collect_day_numbers
from epistrata.streaming import runner
from epistrata.tables import COUNTRY_TOTALS, CURRENT_REPORTS, LOAD_MONITOR, LOCATION

# A file is normally loaded on the day after its date.
EXPECTED_DELAY_DAYS = 1
LOCATION_BUCKETS = 1024


def start_country_totals_stream(
    store: Store, cases_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the latest report per location and totals per country from conformed rows.

    Locations are stored in hash buckets. Each micro-batch reads and rewrites only the affected buckets, and updates
    the totals incrementally by applying its deltas.
    """

    @scratch_scope()
    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_df = batch_df.withColumn(
            "bucket", F.pmod(F.xxhash64(*LOCATION), F.lit(LOCATION_BUCKETS))
        )
        incoming_df = materialize(
            summaries.get_latest_reports(batch_df.select(*CURRENT_REPORTS.columns)),
            "batch",
        )
        current_df = transaction.read(
            CURRENT_REPORTS, days=collect_day_numbers(incoming_df, CURRENT_REPORTS)
        )
        updates_df = materialize(
            summaries.filter_newer_reports(incoming_df, current_df), "newer"
        )
        transaction.merge(
            CURRENT_REPORTS,
            updates_df.drop("old"),
            lambda *dfs: summaries.get_latest_reports(union_by_name(dfs)),
        )
        transaction.replace(
            COUNTRY_TOTALS,
            summaries.update_country_totals(
                transaction.read(COUNTRY_TOTALS), updates_df
            ),
        )

    return runner.start(
        store, "country_totals", cases_df, process_batch, trigger_interval
    )


def start_load_monitor_stream(
    store: Store, raw_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains load metrics per UTC ingestion date from a stream of raw rows.

    Structured Streaming does not support exact distinct counts, so the state store holds one row per date and file,
    and each micro-batch aggregates those rows by date.
    """
    file_loads_df = raw_df.groupBy(
        utc_date(F.col("_ingested_at")).alias("load_date"), "_source_file"
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(coalesce_with_legacy("country_region").isNull()).alias(
            "no_country_rows"
        ),
    )
    is_late = (
        F.datediff("load_date", file_date(F.col("_source_file"))) > EXPECTED_DELAY_DAYS
    )

    def process_batch(transaction: Transaction, all_loads_df: DataFrame) -> None:
        daily_metrics_df = all_loads_df.groupBy("load_date").agg(
            F.sum("rows").alias("row_count"),
            F.count("_source_file").alias("file_count"),
            total("rows", F.isnull("_source_file")).alias("no_file_rows"),
            F.sum("no_country_rows").alias("no_country_rows"),
            total("rows", is_late).alias("late_rows"),
        )
        transaction.replace(LOAD_MONITOR, daily_metrics_df)

    return runner.start(
        store,
        "load_monitor",
        file_loads_df,
        process_batch,
        trigger_interval,
        output_mode="complete",
    )
