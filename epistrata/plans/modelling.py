"""Star schema loads and maintenance, run standalone or as the last stage of the daily pipeline."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from epistrata.functions.dates import file_date
from epistrata.jobs import daily, gold, maintenance, silver
from epistrata.operators import backlog, conform, ingest, series
from epistrata.operators.conform import Precedence
from epistrata.operators.keys import join_null_safe, filter_by_values
from epistrata.operators.star import FACT_COLUMNS, Star, deduplicate_locations
from epistrata.schedule import FULL_SCHEDULE, Schedule
from epistrata.sources.data_folder import DataFolder
from epistrata.sources.store import Store
from epistrata.tables import (
    BIGINT,
    CONFORMED,
    COORDINATES,
    COUNTS,
    DIM_DATE,
    DIM_LOCATION,
    FACTS,
    INGEST_LOG,
    LAYER_TABLES,
    MEASURES,
    PROCESSED_FILES,
    RAW,
    REPORT_KEY,
    STAR_TABLES,
    Table,
)


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for the full schedule, loading CSV files into an empty store; return all facts."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store()
    daily.run(store, data.scratch_landing, data.rules(), FULL_SCHEDULE)
    return Star.of(store.snapshot()).joined().select(*FACT_COLUMNS)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the daily pipeline with each layer lagging its upstream layer; return the facts for new dates."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store(*LAYER_TABLES)
    daily.run(
        store, data.scratch_landing, data.rules(), FULL_SCHEDULE, Precedence.LOAD_ORDER
    )
    return _revised_facts(store).filter(_is_new(data, DIM_DATE)).select(*FACT_COLUMNS)


def daily_run_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next day into a store in sync with the conformed table; return all facts with their change status."""
    data = DataFolder(spark, data_dir)
    store = _build_up_to_date_store(data)
    source_files = data.read(CONFORMED).select("source_file").distinct()
    latest_file_date = source_files.agg(F.max(file_date(F.col("source_file")))).first()[
        0
    ]
    run_date = (
        latest_file_date + timedelta(days=1)
        if latest_file_date
        else FULL_SCHEDULE.first
    )
    before = store.snapshot()
    daily.run(
        store,
        data.scratch_landing,
        data.rules(),
        Schedule(run_date, run_date),
        Precedence.LOAD_ORDER,
    )
    after = store.snapshot()
    star_diff = Star(
        after.read(DIM_DATE),
        after.read(DIM_LOCATION),
        gold.compare_facts(before, after),
    )
    return star_diff.joined().select(*FACT_COLUMNS, "action")


def release_held_back_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline, then reprocess the files it blocked; return the outcome of each of their records."""
    data = DataFolder(spark, data_dir)
    store, rules = data.scratch_store(), data.rules()
    daily.run(store, data.scratch_landing, rules, FULL_SCHEDULE)
    before = store.snapshot()
    daily.reprocess_blocked_files(store, rules)

    blocked = before.read(PROCESSED_FILES).filter("held_back").select("source_file")
    raw = ingest.with_line_numbers(
        filter_by_values(before.read(RAW), "_source_file", blocked),
        before.read(INGEST_LOG),
    )
    merged = store.snapshot().read(
        CONFORMED, silver.MERGE_METADATA_FIELDS, after=before.version
    )
    facts = (
        _revised_facts(store)
        .withColumnRenamed("full_date", "report_date")
        .select(*REPORT_KEY, *MEASURES)
    )
    upserted = join_null_safe(
        merged.filter("action in ('inserted', 'updated')"), facts, REPORT_KEY
    )
    return conform.get_record_outcomes(
        conform.label(raw, rules), upserted, [*COUNTS, *COORDINATES, *MEASURES]
    )


def gold_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the full conformed table; return the facts joined to their dimensions."""
    store = DataFolder(spark, data_dir).scratch_store(CONFORMED)
    gold.load_all(store)
    return (
        Star.of(store.snapshot())
        .joined()
        .select(*FACT_COLUMNS, *COORDINATES, "cases_id", *FACTS.key)
    )


def gold_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the conformed dates missing from the star schema; return the inserted facts."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store(CONFORMED, *STAR_TABLES)
    gold.load_new_dates(store)
    return _revised_facts(store).select(
        *FACT_COLUMNS, _is_new(data, DIM_LOCATION).alias("new_location"), *FACTS.key
    )


def gold_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge unprocessed raw files, then update the star schema; return the written facts with a change reason."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store(*LAYER_TABLES)
    silver.load_pending(store, data.rules(), precedence=Precedence.FILE_DATE)
    gold.catch_up(store)
    reason = F.when(_is_new(data, DIM_DATE), "new_date").when(
        F.col("reason") == "changed", "merged"
    )
    return _revised_facts(store).select(
        *FACT_COLUMNS, reason.otherwise("follows").alias("reason"), *FACTS.key
    )


def propagate_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate current aliases and exclusions to the star schema to avoid double counting; return all facts."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store(CONFORMED, *STAR_TABLES)
    maintenance.reapply_country_rules(store, data.rules())
    gold.catch_up(store)
    snapshot = store.snapshot()
    star = Star(
        snapshot.read(DIM_DATE),
        snapshot.read(DIM_LOCATION),
        snapshot.read(FACTS, [gold.ACTION_FIELD]),
    )
    return star.joined().select(
        *FACT_COLUMNS, F.expr("action = 'inserted' as new_fact"), "cases_id", *FACTS.key
    )


def gold_refresh_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late and corrected conformed rows to the star schema; return the rewritten facts with a change reason."""
    store = DataFolder(spark, data_dir).scratch_store(CONFORMED, *STAR_TABLES)
    gold.refresh_affected(store)
    return _revised_facts(store).select(*FACT_COLUMNS, "reason")


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed facts for existing dates and locations; return the fact table with each row's merge action."""
    store = DataFolder(spark, data_dir).scratch_store(CONFORMED, *STAR_TABLES)
    gold.recompute_facts(store)
    facts = store.read(FACTS, [gold.ACTION_FIELD])
    return facts.select(*FACTS.key, "cases_id", *COUNTS, *MEASURES, "action")


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new report dates to the date dimension; return it with all calendar attributes."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store(CONFORMED, DIM_DATE)
    gold.load_dates(store)
    attributes = DIM_DATE.columns[2:]
    return store.read(DIM_DATE).select(
        "full_date", "date_id", *attributes, _is_new(data, DIM_DATE).alias("is_new")
    )


def load_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unseen locations from new report dates to the location dimension; return one row per location."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store(CONFORMED, DIM_DATE, DIM_LOCATION)
    gold.load_locations(store)
    return deduplicate_locations(store.read(DIM_LOCATION)).withColumn(
        "is_new", _is_new(data, DIM_LOCATION)
    )


def merge_duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge locations stored under multiple ids, whose duplicate facts inflate totals; return the fact table."""
    store = DataFolder(spark, data_dir).scratch_store(DIM_LOCATION, FACTS)
    maintenance.merge_duplicate_locations(store)
    facts = store.read(FACTS, [StructField("merged_rows", BIGINT)])
    return facts.select(*FACTS.key, "cases_id", *COUNTS, "merged_rows")


def derive_stored_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily changes and moving averages missing from exported facts; return the fact table."""
    store = DataFolder(spark, data_dir).scratch_store(DIM_DATE, FACTS)
    maintenance.backfill_measures(store)
    return store.read(FACTS)


def pending_gold_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed dates missing from the star schema with their row counts, ordered by date."""
    data = DataFolder(spark, data_dir)
    return backlog.find_pending_dates(
        data.read(CONFORMED), data.read(DIM_DATE)
    ).orderBy("report_date")


def fact_load_batch_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facts for new dates using a seven-day lookback, with moving averages limited to the batch."""
    data = DataFolder(spark, data_dir)
    return series.batch_window_facts(data.read(CONFORMED), data.read(DIM_DATE))


def history_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical rows the next fact load needs, flagging whether a seven-day lookback covers each."""
    data = DataFolder(spark, data_dir)
    return series.get_lookback_rows(data.read(CONFORMED), data.read(DIM_DATE))


def _build_up_to_date_store(data: DataFolder) -> Store:
    """Build a store as daily runs would leave it: the conformed table, its raw source rows and the star schema."""
    store = data.scratch_store(CONFORMED)
    with store.transaction() as transaction:
        conformed_files = data.read(CONFORMED).select("source_file").distinct()
        transaction.append(
            RAW, filter_by_values(data.read(RAW), "_source_file", conformed_files)
        )
    gold.load_all(store)
    maintenance.run_maintenance(store)
    return store


def _revised_facts(store: Store) -> DataFrame:
    snapshot = store.snapshot()
    revised = snapshot.read(FACTS, [gold.REASON_FIELD]).filter("reason is not null")
    return Star(snapshot.read(DIM_DATE), snapshot.read(DIM_LOCATION), revised).joined()


def _is_new(data: DataFolder, dimension: Table) -> Column:
    """Check whether a row's surrogate key exceeds the dimension's exported maximum, meaning a load generated it."""
    max_exported_id = data.read(dimension).select(F.max(dimension.id)).scalar()
    return F.coalesce(F.col(dimension.id) > max_exported_id, F.lit(True))
