"""Daily pipeline from the landing folder through the raw and conformed tables to the star schema and views."""

from dataclasses import dataclass

from epistrata.countries import CountryRules
from epistrata.jobs import bronze, catalog, gold, maintenance, silver
from epistrata.operators.conform import Precedence
from epistrata.schedule import Schedule
from epistrata.sources.landing import Source
from epistrata.sources.store import Store


@dataclass(frozen=True)
class DailyReport:
    bronze: bronze.IngestReport
    silver: silver.SilverReport
    gold: gold.GoldReport


def run(
    store: Store,
    source: Source,
    rules: CountryRules,
    schedule: Schedule,
    precedence: Precedence = Precedence.FILE_DATE,
) -> DailyReport:
    """Run the bronze, silver and gold stages for a single day or a date range, then register the reporting views.

    Each stage commits independently and detects its pending work from the store, so a rerun resumes after any
    interruption and is a no-op once complete. A file with a blank country is blocked without affecting other files.
    With the default ``precedence``, the file with the latest date takes priority regardless of arrival order.
    """
    report = DailyReport(
        bronze.ingest_days(store, source, schedule), *promote(store, rules, precedence)
    )
    catalog.define_views(store.snapshot())
    return report


def promote(
    store: Store,
    rules: CountryRules,
    precedence: Precedence = Precedence.FILE_DATE,
    gate: silver.Gate = silver.Gate.FILE,
) -> tuple[silver.SilverReport, gold.GoldReport]:
    """Run the silver and gold stages to propagate new raw rows to the star schema."""
    silver_report = silver.load_pending(
        store, rules, gate, precedence, by_file_date=precedence is Precedence.FILE_DATE
    )
    gold_report = gold.catch_up(store)
    maintenance.run_maintenance(store)
    return silver_report, gold_report


def reprocess_blocked_files(
    store: Store, rules: CountryRules
) -> tuple[silver.SilverReport, gold.GoldReport]:
    """Reprocess blocked files into the star schema, quarantining rows with a blank country."""
    return promote(store, rules, gate=silver.Gate.ROW)
