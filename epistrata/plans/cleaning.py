"""Plans that conform raw data and audit the rows changed or dropped during cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from epistrata.jobs import maintenance, revisions, silver
from epistrata.operators import backlog, raw_audit, series
from epistrata.operators.conform import VALUE_COLUMNS, Precedence
from epistrata.sources.data_folder import DataFolder
from epistrata.tables import (
    BOOLEAN,
    CONFORMED,
    QUARANTINE,
    RAW,
    RELOAD_CHANGES,
    REPORT_KEY,
)


def silver_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and deduplicate all raw rows and return the conformed table."""
    data_folder = DataFolder(spark, data_dir)
    store = data_folder.scratch_store(RAW)
    silver.load_all(store, data_folder.rules())
    return store.read(CONFORMED).drop("id")


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform unprocessed files as one batch and return the upserted rows (empty if validation fails)."""
    data_folder = DataFolder(spark, data_dir)
    store = data_folder.scratch_store(RAW, CONFORMED)
    silver.load_pending(store, data_folder.rules())
    merged_df = store.read(CONFORMED, silver.MERGE_METADATA_FIELDS)
    return merged_df.filter(F.col("action").isin("inserted", "updated")).select(
        *REPORT_KEY, *VALUE_COLUMNS
    )


def silver_merge_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge unprocessed files and return each key's merge action. Late-arriving files never overwrite newer data."""
    data_folder = DataFolder(spark, data_dir)
    store = data_folder.scratch_store(RAW, CONFORMED)
    silver.load_pending(store, data_folder.rules(), precedence=Precedence.FILE_DATE)
    merged_df = store.read(CONFORMED, silver.MERGE_METADATA_FIELDS)
    unchanged_df = series.counted(merged_df.filter("action is null"))
    unchanged_with_metadata_df = unchanged_df.withColumns(
        {"action": F.lit("kept"), "stored_id": F.col("id")}
    )
    return (
        merged_df.filter("action is not null")
        .unionByName(unchanged_with_metadata_df)
        .drop("id")
    )


def reapply_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current alias and exclusion lists to the stored conformed table and return the result."""
    data_folder = DataFolder(spark, data_dir)
    store = data_folder.scratch_store(CONFORMED)
    maintenance.reapply_country_rules(store, data_folder.rules())
    return store.read(CONFORMED, [StructField("renamed", BOOLEAN)])


def reload_revised_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the current version of each ingested file and return the inserted, updated and deleted conformed rows."""
    data_folder = DataFolder(spark, data_dir)
    store = data_folder.scratch_store(RAW)
    silver.load_all(store, data_folder.rules(), by_file_date=True)
    revisions.reload_files(store, data_folder.scratch_landing, data_folder.rules())
    return store.read(RELOAD_CHANGES)


def quarantine_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows dropped during cleaning and return each row's drop reason and superseding row ID, if any."""
    data_folder = DataFolder(spark, data_dir)
    store = data_folder.scratch_store(RAW)
    silver.rebuild_quarantine(store, data_folder.rules())
    return store.read(QUARANTINE).selectExpr(
        "row_id", "_source_file as source_file", "reason", "winner_row_id"
    )


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw files with no rows in the conformed table, sorted by file name."""
    data_folder = DataFolder(spark, data_dir)
    return backlog.find_unprocessed_files(
        data_folder.read(RAW), data_folder.read(CONFORMED)
    ).orderBy("source_file")


def resolve_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's report date, date source (update timestamp or file name) and reporting lag."""
    return raw_audit.report_dates(DataFolder(spark, data_dir).read(RAW))


def country_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each country spelling is normalized, to help maintain the alias and exclusion lists."""
    data_folder = DataFolder(spark, data_dir)
    return raw_audit.country_spellings(data_folder.read(RAW), data_folder.rules())


def suggest_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for spellings that differ from a known or more frequent country name in case or accents."""
    data_folder = DataFolder(spark, data_dir)
    return raw_audit.alias_candidates(data_folder.read(RAW), data_folder.rules())


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning silently coerces to 0 or truncates, per file and count column."""
    return raw_audit.coercions(DataFolder(spark, data_dir).read(RAW))


def published_figures_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose active count or fatality ratio is inconsistent with their other counts."""
    return raw_audit.contradicted_figures(DataFolder(spark, data_dir).read(RAW))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each cleaning stage."""
    data_folder = DataFolder(spark, data_dir)
    return raw_audit.stage_counts(data_folder.read(RAW), data_folder.rules())


def silver_gate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file independently to identify the files that cause a batch to fail."""
    data_folder = DataFolder(spark, data_dir)
    return raw_audit.gate_by_file(data_folder.read(RAW), data_folder.rules())


def rollup_subregions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate county rows into province totals; the conformed table retains only the last county row."""
    data_folder = DataFolder(spark, data_dir)
    return raw_audit.province_totals(data_folder.read(RAW), data_folder.rules())


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports whose confirmed count was restated after their initial load."""
    data_folder = DataFolder(spark, data_dir)
    return raw_audit.revisions(data_folder.read(RAW), data_folder.rules())


def totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global totals per report date as of each load date, to audit the effect of late-arriving reports."""
    data_folder = DataFolder(spark, data_dir)
    return raw_audit.totals_as_known(data_folder.read(RAW), data_folder.rules())
