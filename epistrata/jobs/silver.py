"""Silver layer jobs that load the conformed table from the raw table."""

import logging
from dataclasses import dataclass, field, replace
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from epistrata.countries import CountryRules
from epistrata.operators import backlog, conform, quality, raw_audit
from epistrata.operators.conform import Precedence
from epistrata.operators.keys import filter_by_values
from epistrata.operators.shaping import total
from epistrata.sources.scratch import staged
from epistrata.sources.store import Store, Transaction
from epistrata.tables import BIGINT, CONFORMED, PROCESSED_FILES, QUARANTINE, RAW, TEXT

log = logging.getLogger(__name__)

# Metadata columns that a merge adds to the rows it writes.
MERGE_METADATA_FIELDS = (StructField("action", TEXT), StructField("stored_id", BIGINT))
# When set, conformed rows with an id above this watermark have not been loaded into the star schema.
GOLD_WATERMARK_KEY = "modelled_up_to"
# When set, the star schema may contain facts whose conformed rows have been deleted.
CONFORMED_REPLACED_KEY = "conformed_replaced"
# The ledger covers all raw rows up to this row_id, so the scan for new files can skip their row groups.
_SILVER_WATERMARK_KEY = "processed_up_to"


class Gate(Enum):
    """What to exclude from the conformed table when a row has a blank country."""

    BATCH = "batch"
    """Reject the entire batch if any check fails."""
    FILE = "file"
    """Hold back the file containing the row. Other failed checks are only reported."""
    ROW = "row"
    """Quarantine only the row. This also releases files that were previously held back."""


@dataclass(frozen=True)
class SilverReport:
    """Row counts after reading, filtering and deduplication, and whether the batch was ``loaded``."""

    rows_read: int = 0
    rows_kept: int = 0
    rows_conformed: int = 0
    failed_checks: dict[str, int] = field(default_factory=dict)
    rows_set_aside: int = 0
    files_held_back: int = 0
    loaded: bool = False

    @property
    def refused(self) -> bool:
        return bool(self.failed_checks) and not self.loaded


def load_all(
    store: Store, rules: CountryRules, by_file_date: bool = False
) -> SilverReport:
    """Rebuild the conformed table from all raw rows, quarantining blank countries and reporting failed checks.

    One scan reads the columns to conform. A narrower scan finds the few files with blank countries, so that only
    those are read in full.
    """
    with store.transaction() as transaction, staged(
        _validate_raw_files(transaction.read(RAW), rules), "files"
    ) as files_df:
        raw_df = transaction.read(RAW)
        mark_gold_stale(transaction, rows_removed=True)
        transaction.replace(
            CONFORMED,
            conform.cast_and_deduplicate(
                conform.filter_valid_rows(conform.label(raw_df, rules)), by_file_date
            ),
        )
        rows_read = files_df.agg(total("raw_rows")).first()[0]
        report = _validate_batch(
            transaction.read(CONFORMED, [StructField("rivals", BIGINT)]),
            rules,
            rows_read,
        )
        flagged_raw_df = filter_by_values(
            raw_df, "_source_file", files_df.filter("has_blank").select("source_file")
        )
        quarantined_count = transaction.replace(
            QUARANTINE, conform.get_blank_country_rows(flagged_raw_df, rules)
        )
        transaction.replace(
            PROCESSED_FILES,
            _build_ledger_entries(files_df.filter("source_file is not null")),
        )
    return _log_report(replace(report, loaded=True, rows_set_aside=quarantined_count))


def load_pending(
    store: Store,
    rules: CountryRules,
    gate: Gate = Gate.BATCH,
    precedence: Precedence = Precedence.LOAD_ORDER,
    by_file_date: bool = False,
) -> SilverReport:
    """Conform unprocessed raw files and upsert their rows into the conformed table.

    Processed files are tracked in a ledger, so a file is not reprocessed even if it yields no rows or all of its rows
    are later superseded. The ledger also records which files were held back. Deduplication within the batch keeps
    the last loaded row, or the row from the latest file if ``by_file_date`` is set. ``precedence`` then resolves
    conflicts with existing rows.
    """
    with store.transaction() as transaction, staged(
        _get_pending_files(transaction, gate), "files"
    ) as files_df:
        file_count, rows_read, held_back_count = files_df.agg(
            F.count("*"), total("raw_rows"), F.count_if("held_back")
        ).first()
        if not file_count:
            log.info("The conformed table is up to date")
            return SilverReport()

        raw_df = filter_by_values(
            transaction.read(RAW),
            "_source_file",
            files_df.filter("not held_back").select("source_file"),
        )
        labelled_df = conform.label(raw_df, rules)
        filtered_df = (
            labelled_df.filter(conform.is_validation_candidate())
            if gate is Gate.BATCH
            else conform.filter_valid_rows(labelled_df)
        )
        with staged(
            conform.cast_and_deduplicate(filtered_df, by_file_date), "batch"
        ) as batch_df:
            report = replace(
                _validate_batch(batch_df, rules, rows_read),
                files_held_back=held_back_count,
            )
            if gate is Gate.BATCH and report.failed_checks:
                return _log_report(report)
            _mark_files_processed(transaction, files_df)
            mark_gold_stale(transaction)
            incoming_df = batch_df.drop("row_id", "rivals").withColumn(
                "action", F.lit("inserted")
            )
            transaction.merge(
                CONFORMED,
                incoming_df,
                partial(conform.merge_reports, precedence=precedence),
            )
        quarantined_count = (
            transaction.append(
                QUARANTINE, conform.get_blank_country_rows(raw_df, rules)
            )
            if gate is Gate.ROW
            else 0
        )
    return _log_report(replace(report, loaded=True, rows_set_aside=quarantined_count))


def rebuild_quarantine(store: Store, rules: CountryRules) -> int:
    """Rebuild the quarantine table from every raw row that a full load drops; return the row count."""
    with store.transaction() as transaction:
        return transaction.replace(
            QUARANTINE, raw_audit.lost_rows(transaction.read(RAW), rules)
        )


def processed_files(transaction: Transaction) -> DataFrame:
    """Return the ledger of processed files, deriving it from the conformed table's source files if it is missing."""
    if transaction.has(PROCESSED_FILES):
        return transaction.read(PROCESSED_FILES)
    return _build_ledger_entries(
        transaction.read(CONFORMED).select("source_file").dropna().distinct()
    )


def mark_gold_stale(transaction: Transaction, rows_removed: bool = False) -> None:
    """Record what the next star schema load must process. Call this before modifying the conformed table."""
    transaction.marks.setdefault(GOLD_WATERMARK_KEY, transaction.last_id(CONFORMED))
    if rows_removed:
        transaction.marks[CONFORMED_REPLACED_KEY] = 1


def _build_ledger_entries(files: DataFrame) -> DataFrame:
    return files.select("source_file", F.lit(False).alias("held_back"))


def _get_pending_files(transaction: Transaction, gate: Gate) -> DataFrame:
    """Return each unprocessed ``source_file`` with its ``raw_rows`` count and ``held_back`` flag."""
    raw_df = transaction.read(RAW)
    processed_df = processed_files(transaction)
    if gate is Gate.ROW:
        processed_df = processed_df.filter("not held_back")
    elif _SILVER_WATERMARK_KEY in transaction.marks:
        raw_df = raw_df.filter(
            F.col("row_id") > transaction.marks[_SILVER_WATERMARK_KEY]
        )
    pending_df = backlog.find_unprocessed_files(raw_df, processed_df).select(
        "source_file", "raw_rows"
    )
    if gate is not Gate.FILE:
        return pending_df.withColumn("held_back", F.lit(False))
    file_stats_df = raw_df.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count("*").alias("raw_rows"),
        (F.count_if(conform.has_blank_country()) > 0).alias("held_back"),
    )
    return filter_by_values(
        file_stats_df, "source_file", pending_df.select("source_file")
    )


def _mark_files_processed(transaction: Transaction, files: DataFrame) -> None:
    retained_entries_df = processed_files(transaction).join(
        files, "source_file", "left_anti"
    )
    transaction.replace(
        PROCESSED_FILES,
        retained_entries_df.unionByName(files.select(*PROCESSED_FILES.columns)),
    )
    transaction.marks[_SILVER_WATERMARK_KEY] = transaction.last_id(RAW)


def _validate_raw_files(raw_df: DataFrame, rules: CountryRules) -> DataFrame:
    cleaned_df = conform.with_clean_country(
        raw_df, conform.coalesce_with_legacy("country_region"), rules
    )
    return cleaned_df.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count("*").alias("raw_rows"),
        F.bool_or(F.col("country_region") == "").alias("has_blank"),
    )


def _validate_batch(
    batch_df: DataFrame, rules: CountryRules, rows_read: int
) -> SilverReport:
    checks = quality.build_validation_report(
        batch_df, rules.aliases, kept=F.col("rivals"), conformed=F.lit(1)
    ).collect()
    failed = [check for check in checks if not check.passed]
    for check in failed:
        log.warning(
            "%d rows fail the check %s: %s %s",
            check.row_count,
            check.column_name,
            check.rule,
            check.names,
        )
    failed_checks = {
        f"{check.column_name}: {check.rule}": check.row_count for check in failed
    }
    return SilverReport(rows_read, checks[0].kept, checks[0].conformed, failed_checks)


def _log_report(report: SilverReport) -> SilverReport:
    log.info(
        "%d rows read, %d left after drops, %d after deduplication",
        report.rows_read,
        report.rows_kept,
        report.rows_conformed,
    )
    if report.files_held_back:
        log.warning(
            "%d files with a blank country are held back; see %s",
            report.files_held_back,
            PROCESSED_FILES.name,
        )
    if report.refused:
        log.error("The batch failed validation and was not loaded")
    return report
