"""Reload files that the publisher has revised. Regular ingestion loads each file only once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from epistrata.countries import CountryRules
from epistrata.jobs import bronze, silver
from epistrata.operators import conform
from epistrata.operators.keys import broadcast_if_small
from epistrata.operators.shaping import union_by_name
from epistrata.schedule import FULL_SCHEDULE, Schedule
from epistrata.sources.landing import Source
from epistrata.sources.scratch import scratch_scope
from epistrata.sources.store import Store, Transaction, collect_day_numbers
from epistrata.tables import (
    BIGINT,
    CONFORMED,
    PROCESSED_FILES,
    QUARANTINE,
    RAW,
    RELOAD_CHANGES,
)

# A run can span several transactions, so each one tags its changes with the commit it started from.
_BASE_COMMIT_FIELD = StructField("base_commit", BIGINT)


def reload_files(
    store: Store,
    source: Source,
    rules: CountryRules,
    schedule: Schedule = FULL_SCHEDULE,
) -> bronze.IngestReport:
    """Reload the current version of each ingested file in ``schedule`` into the raw and conformed tables.

    A file that fails to read, load or write keeps its existing rows and does not block the others. The latest file
    takes precedence for each date and location, so retracting a record restores the row it superseded. This run's
    changes to the conformed table are logged in ``reload_changes`` and picked up by the next star schema load.
    """
    with store.transaction() as transaction:
        transaction.clear(RELOAD_CHANGES)
    ingested_files = bronze.get_ingested_files(store.snapshot(), schedule.file_names())
    names = [name for name in schedule.file_names() if name in ingested_files]
    return bronze.around_failures(store, names, partial(_reload, source, rules))


@scratch_scope()
def _reload(
    source: Source, rules: CountryRules, transaction: Transaction, names: list[str]
) -> bronze.IngestReport:
    previous_raw_df = transaction.read(RAW)
    last_id = transaction.last_id(RAW)
    report = bronze.append_files(transaction, source, names)
    if not report.files_loaded:
        return report
    is_reloaded = F.coalesce(
        F.col("_source_file").isin(sorted({*names} - {*report.not_loaded})),
        F.lit(False),
    )
    transaction.remove(RAW, is_reloaded & (F.col("row_id") <= last_id))

    ledger_df = silver.processed_files(transaction)
    transaction.replace(PROCESSED_FILES, ledger_df)
    accepted_files_df = (
        transaction.read(PROCESSED_FILES)
        .filter("not held_back")
        .selectExpr("source_file as _source_file")
    )
    raw_df = transaction.read(RAW).join(
        broadcast_if_small(accepted_files_df), "_source_file", "left_semi"
    )
    new_rows_df = raw_df.filter(F.col("row_id") > last_id)
    retained_quarantine_df = transaction.read(QUARANTINE).filter(~is_reloaded)
    transaction.replace(
        QUARANTINE,
        union_by_name(
            [retained_quarantine_df, conform.get_blank_country_rows(new_rows_df, rules)]
        ),
    )
    days = collect_day_numbers(
        conform.with_report_date(
            union_by_name([previous_raw_df.filter(is_reloaded), new_rows_df])
        ),
        CONFORMED,
    )
    _rebuild_conformed_dates(
        transaction, conform.filter_valid_rows(conform.label(raw_df, rules)), days
    )
    return report


def _rebuild_conformed_dates(
    transaction: Transaction, labelled_df: DataFrame, days: list[int]
) -> None:
    """Rebuild the conformed rows for ``days``. Only dates in the old or new version of a reloaded file can change."""
    latest_df = conform.cast_and_deduplicate(
        labelled_df.filter(F.unix_date("report_date").isin(days)), by_file_date=True
    )
    diff_df = conform.diff_reports(transaction.read(CONFORMED, days=days), latest_df)
    base_commit = F.lit(transaction.version)
    if not transaction.append(
        RELOAD_CHANGES,
        diff_df.withColumn(_BASE_COMMIT_FIELD.name, base_commit.cast(BIGINT)),
    ):
        return
    changes_df = (
        transaction.read(RELOAD_CHANGES, [_BASE_COMMIT_FIELD])
        .filter(F.col(_BASE_COMMIT_FIELD.name) == base_commit)
        .drop(_BASE_COMMIT_FIELD.name)
    )
    silver.mark_gold_stale(
        transaction, rows_removed=not changes_df.filter("action = 'deleted'").isEmpty()
    )
    transaction.merge(CONFORMED, changes_df, conform.apply_differences)
