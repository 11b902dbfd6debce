"""Bronze jobs that ingest landing files into the raw table. Each file is loaded atomically and only once."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.operators import backlog, ingest
from epistrata.operators.keys import filter_by_values
from epistrata.schedule import FULL_SCHEDULE, Schedule
from epistrata.sources import landing
from epistrata.sources.archive import Archive
from epistrata.sources.scratch import scratch_scope
from epistrata.sources.store import MissingValueError, Snapshot, Store, Transaction
from epistrata.tables import FILE_MANIFEST, INGEST_LOG, RAW

log = logging.getLogger(__name__)

# This many consecutive file failures indicate a systemic problem, so jobs abort instead of skipping more files.
MAX_FAILURES_IN_A_ROW = 5


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingestion run. ``not_loaded`` maps each expected file that did not load to the reason."""

    files_loaded: int = 0
    rows_loaded: int = 0
    files_skipped: int = 0
    not_loaded: dict[str, str] = field(default_factory=dict)

    def __add__(self, other: "IngestReport") -> "IngestReport":
        return IngestReport(
            self.files_loaded + other.files_loaded,
            self.rows_loaded + other.rows_loaded,
            self.files_skipped + other.files_skipped,
            self.not_loaded | other.not_loaded,
        )


def ingest_days(
    store: Store, source: landing.Source, schedule: Schedule
) -> IngestReport:
    """Ingest the files for a single day or a date range. Any read or write error fails the run."""
    with store.transaction() as transaction:
        return ingest_files(transaction, source, schedule.file_names())


def backfill(
    store: Store,
    source: landing.Source,
    schedule: Schedule = FULL_SCHEDULE,
    files_per_commit: int | None = None,
) -> IngestReport:
    """Backfill from the day after the latest ingested file. Earlier gaps are not filled.

    A file that cannot be read or appended is logged as ``failed``, and the remaining files still load. With
    ``files_per_commit``, an interrupted backfill loses at most that many uncommitted files.
    """
    snapshot = store.snapshot()
    start_date = schedule.first
    if snapshot.has(RAW):
        start_date = (
            backlog.get_resume_cursor(snapshot.read(RAW), schedule)
            .select("resume_date")
            .first()
            .resume_date
        )
    names = Schedule(start_date, schedule.last).file_names()
    report = around_failures(
        store,
        names,
        lambda transaction, batch: ingest_files(transaction, source, batch),
        files_per_commit,
    )
    log.info(
        "Backfill from %s to %s loaded %d rows",
        start_date,
        schedule.last,
        report.rows_loaded,
    )
    return report


def ingest_files(
    transaction: Transaction, source: landing.Source, names: Sequence[str]
) -> IngestReport:
    """Append the given files that are not yet in the raw table, and log the outcome of each."""
    ingested_files = get_ingested_files(transaction, names)
    pending_files = [name for name in names if name not in ingested_files]
    return IngestReport(files_skipped=len(names) - len(pending_files)) + append_files(
        transaction, source, pending_files
    )


@scratch_scope()
def append_files(
    transaction: Transaction, source: landing.Source, names: list[str]
) -> IngestReport:
    """Append the given files that pass validation, even if they are already in the raw table.

    The first pass validates the files and the second writes them. The load fails if a file no longer matches its
    validation result at write time.
    """
    if not names:
        return IngestReport()
    spark = transaction.spark
    with landing.open_folder(
        spark, source(names) if callable(source) else source, names
    ) as files:
        validation_df = ingest.assess_files(
            landing.create_file_names_df(spark, names), files.figures()
        )
        # Safe to collect: there is one row per file name, and the caller already holds the names in memory.
        outcomes = ingest.reserve_row_ids(
            validation_df, transaction.last_id(RAW)
        ).toArrow()
        outcomes_df = spark.createDataFrame(outcomes)
        row_counts = {
            file["file_name"]: file["record_count"]
            for file in outcomes.to_pylist()
            if file["status"] == "ok"
        }
        if row_counts:
            raw_df = ingest.raw_rows(files.records(list(row_counts)), outcomes_df)
            if transaction.append(
                RAW, raw_df.withColumn("_ingested_at", F.current_timestamp())
            ) != sum(row_counts.values()):
                raise OSError("A delivered file changed while it was being loaded")
    not_loaded = {
        file["file_name"]: file["status"]
        for file in outcomes.to_pylist()
        if file["status"] != "ok"
    }
    _log_outcomes(transaction, outcomes_df.drop("header_line"))
    for name, status in not_loaded.items():
        log.warning("%s was not loaded: %s", name, status)
    log.info("Loaded %d rows from %d files", sum(row_counts.values()), len(row_counts))
    return IngestReport(
        len(row_counts), sum(row_counts.values()), not_loaded=not_loaded
    )


def get_ingested_files(snapshot: Snapshot, names: Sequence[str]) -> set[str]:
    """Return the subset of file names that have rows in the raw table."""
    if not snapshot.has(RAW):
        return set()
    source_files_df = snapshot.read(RAW).select("_source_file").distinct()
    return {
        name
        for (name,) in filter_by_values(
            source_files_df,
            "_source_file",
            landing.create_file_names_df(snapshot.spark, names),
        ).collect()
    }


def around_failures(
    store: Store,
    names: list[str],
    load: Callable[[Transaction, list[str]], IngestReport],
    files_per_commit: int | None = None,
) -> IngestReport:
    """Load files in one transaction per batch, bisecting failed batches to isolate the failing files."""
    batch_size = files_per_commit or len(names) or 1
    pending_batches = [
        names[start : start + batch_size] for start in range(0, len(names), batch_size)
    ]
    report, consecutive_failures = IngestReport(), 0
    while pending_batches:
        batch = pending_batches.pop(0)
        try:
            with store.transaction() as transaction:
                batch_report = load(transaction, batch)
            report, consecutive_failures = report + batch_report, 0
        except (Py4JJavaError, PySparkException, OSError, MissingValueError) as error:
            if (
                isinstance(error, FileNotFoundError | AnalysisException)
                or consecutive_failures >= MAX_FAILURES_IN_A_ROW
            ):
                raise
            if len(batch) > 1:
                pending_batches[:0] = batch[: len(batch) // 2], batch[len(batch) // 2 :]
            else:
                report, consecutive_failures = (
                    report + _log_failure(store, batch[0], error),
                    consecutive_failures + 1,
                )
    return report


def write_manifest(
    store: Store, archive: Archive, schedule: Schedule = FULL_SCHEDULE
) -> None:
    """Write a manifest recording whether each scheduled day's archived file is loadable and already ingested."""
    expected_files_df = landing.create_file_names_df(store.spark, schedule.file_names())
    with store.transaction() as transaction:
        transaction.replace(
            FILE_MANIFEST,
            ingest.file_manifest(expected_files_df, archive, transaction.read(RAW)),
        )


def _log_outcomes(transaction: Transaction, outcomes_df: DataFrame) -> None:
    """Append outcomes to the ingest log, skipping failures already logged for the same file and status."""
    logged_failures_df = transaction.read(INGEST_LOG).filter("status != 'ok'")
    new_entries_df = outcomes_df.join(
        logged_failures_df, ["file_name", "status"], "left_anti"
    ).coalesce(1)
    transaction.append(
        INGEST_LOG, new_entries_df.withColumn("logged_at", F.current_timestamp())
    )


def _log_failure(store: Store, name: str, error: Exception) -> IngestReport:
    log.error("%s could not be loaded: %s", name, error)
    failure_df = landing.create_file_names_df(store.spark, [name]).withColumns(
        {"status": F.lit("failed"), "record_count": F.lit(0)}
    )
    with store.transaction() as transaction:
        _log_outcomes(transaction, failure_df)
    return IngestReport(not_loaded={name: "failed"})
