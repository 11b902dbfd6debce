"""Gold jobs that load the star schema from the conformed table. Dimensions and facts are committed atomically."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from epistrata.jobs import history
from epistrata.jobs.silver import CONFORMED_REPLACED_KEY, GOLD_WATERMARK_KEY
from epistrata.operators import series, star
from epistrata.operators.backlog import flag_new_dates
from epistrata.sources.scratch import scratch_scope, staged
from epistrata.sources.store import Snapshot, Store, Transaction, collect_day_numbers
from epistrata.tables import (
    CONFORMED,
    COORDINATES,
    COUNTS,
    DIM_DATE,
    DIM_LOCATION,
    FACTS,
    MEASURES,
    REPORT_KEY,
    STAR_TABLES,
    TEXT,
)

log = logging.getLogger(__name__)

# Audit columns: the upsert action applied to each fact, and the reason an incremental load wrote it.
ACTION_FIELD = StructField("action", TEXT)
REASON_FIELD = StructField("reason", TEXT)


@dataclass(frozen=True)
class GoldReport:
    dates_added: int = 0
    locations_added: int = 0
    facts_computed: int = 0


def load_all(store: Store) -> GoldReport:
    """Rebuild the star schema from the entire conformed table."""
    with store.transaction() as transaction:
        for table in STAR_TABLES:
            transaction.clear(table)
        report = _run_initial_load(transaction)
    return _log_report(report)


def load_new_dates(store: Store) -> GoldReport:
    """Load dates missing from the star schema. Facts for existing dates change only if conformed rows were removed."""
    with store.transaction() as transaction:
        flag_changes = partial(
            flag_new_dates, dim_date=transaction.read(DIM_DATE), flag="changed"
        )
        report = revise(transaction, flag_changes, followers=False)
    return _log_report(report)


def catch_up(store: Store) -> GoldReport:
    """Load new dates and update the facts that depend on rows conformed after the gold watermark.

    This is the daily incremental load. The resulting facts do not depend on how the days were batched.
    """
    with store.transaction() as transaction:
        dim_date_df = transaction.read(DIM_DATE)
        watermark = transaction.marks.get(GOLD_WATERMARK_KEY)
        is_changed = (
            F.col("changed")
            if watermark is None
            else F.col("changed") | (F.col("id") > watermark)
        )
        report = revise(
            transaction,
            lambda rows: flag_new_dates(rows, dim_date_df, "changed").withColumn(
                "changed", is_changed
            ),
        )
    return _log_report(report)


def refresh_affected(store: Store) -> GoldReport:
    """Compare the entire star schema with the conformed table and rewrite the facts affected by any difference."""
    with store.transaction() as transaction:
        if CONFORMED_REPLACED_KEY in transaction.marks:
            report = _sync_star_schema(transaction)
        else:
            flagged_df = star.flag_changed(
                series.counted(transaction.read(CONFORMED)), star.Star.of(transaction)
            )
            report = _upsert_affected_facts(
                transaction, series.get_affected_reports(flagged_df)
            )
            _mark_gold_up_to_date(transaction)
    return _log_report(report)


def recompute_facts(store: Store) -> None:
    """Recompute and upsert facts for existing dates and locations. Matched rows keep their ``active`` value."""
    with store.transaction() as transaction:
        measures_df = series.with_measures(series.counted(transaction.read(CONFORMED)))
        upserted_df = star.upsert_facts(
            transaction.read(FACTS),
            _join_dimension_keys(transaction, measures_df),
            keep=["active"],
        )
        transaction.replace(FACTS, upserted_df)


def load_dates(store: Store) -> int:
    """Load conformed dates into the date dimension only, and return the number inserted.

    Missing calendar attributes are backfilled for existing dates. Incremental loads treat dates in the dimension as
    already processed, so call ``refresh_affected`` afterwards to load their facts.
    """
    with store.transaction() as transaction:
        dim_date_df = transaction.read(DIM_DATE)
        if not dim_date_df.filter("year is null").isEmpty():
            transaction.replace(DIM_DATE, star.with_calendar(dim_date_df))
        return _insert_new_dates(transaction, transaction.read(CONFORMED))


def load_locations(store: Store) -> int:
    """Load unseen locations from new dates into the location dimension only, and return the number inserted."""
    with store.transaction() as transaction:
        batch_df = flag_new_dates(
            transaction.read(CONFORMED), transaction.read(DIM_DATE)
        ).filter("is_new")
        return _insert_new_locations(transaction, series.counted(batch_df))


def compare_facts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return all facts in ``after``, with ``action`` set to ``added``, ``revised`` or ``kept`` relative to ``before``.

    Only days with facts computed between the two snapshots can differ, so the join is limited to those days.
    """
    computed_df = after.read(FACTS, [ACTION_FIELD], after=before.version).filter(
        "action is distinct from 'kept'"
    )
    days = collect_day_numbers(computed_df, FACTS)
    fact_values = F.struct(*COUNTS, *MEASURES)
    previous_df = before.read(FACTS, days=days).select(
        "cases_id", fact_values.alias("earlier")
    )
    action = (
        F.when(F.isnull("earlier"), "added")
        .when(fact_values == F.col("earlier"), "kept")
        .otherwise("revised")
    )
    compared_df = (
        after.read(FACTS, days=days)
        .join(previous_df, "cases_id", "left")
        .withColumn("action", action)
    )
    unchanged_df = (
        after.read(FACTS)
        .filter(~F.col(FACTS.day).isin(days))
        .withColumn("action", F.lit("kept"))
    )
    return unchanged_df.unionByName(compared_df.drop("earlier"))


@scratch_scope()
def revise(
    transaction: Transaction,
    flag: Callable[[DataFrame], DataFrame],
    notes: Sequence[StructField] = (),
    followers: bool = True,
) -> GoldReport:
    """Upsert facts for the conformed rows that ``flag`` marks as ``changed``.

    If ``followers`` is true, later facts that depend on those rows are also updated. If rows were removed from the
    conformed table, e.g. by a full load or new aliases, all facts are resynced.
    """
    if not any(map(transaction.has, STAR_TABLES)):
        return _run_initial_load(transaction)
    if CONFORMED_REPLACED_KEY in transaction.marks:
        return _sync_star_schema(transaction)
    reports_df = history.read_changes_with_context(transaction, flag, notes)
    if followers:
        history.advance_gold_watermark(transaction)
    if reports_df is None:
        return GoldReport()
    affected = series.get_affected_reports(reports_df)
    return _upsert_affected_facts(
        transaction, affected if followers else affected.filter("reason = 'changed'")
    )


def _sync_star_schema(transaction: Transaction) -> GoldReport:
    """Sync the star schema to exactly one fact per conformed row. Dimension rows and retained facts keep their ids."""
    measures_df = series.with_measures(series.counted(transaction.read(CONFORMED)))
    with staged(
        measures_df.select(*REPORT_KEY, *COUNTS, *COORDINATES, *MEASURES), "facts"
    ) as facts_df:
        dates_added = _insert_new_dates(transaction, facts_df)
        locations_added = _insert_new_locations(transaction, facts_df)
        upserted_df = star.upsert_facts(
            transaction.read(FACTS), _join_dimension_keys(transaction, facts_df)
        )
        report = GoldReport(
            dates_added,
            locations_added,
            transaction.replace(FACTS, upserted_df.filter("action != 'kept'")),
        )
    _mark_gold_up_to_date(transaction)
    return report


def _mark_gold_up_to_date(transaction: Transaction) -> None:
    transaction.marks.pop(CONFORMED_REPLACED_KEY, None)
    history.reset_incremental_state(transaction)
    history.advance_gold_watermark(transaction)


def _run_initial_load(transaction: Transaction) -> GoldReport:
    """Populate an empty star schema. No merge is needed, so facts are written directly after the window computation."""
    conformed_df = transaction.read(CONFORMED)
    dates_added = _insert_new_dates(transaction, conformed_df)
    measures_df = series.with_measures(
        star.with_initial_locations(series.deduplicate_by_location(conformed_df))
    )
    facts_df = star.with_date_id(measures_df, transaction.read(DIM_DATE))
    facts_added = transaction.append(
        FACTS, facts_df.select(*FACTS.key, *COUNTS, *MEASURES, "location")
    )
    locations_df = transaction.read(FACTS, [facts_df.schema["location"]]).filter(
        "location is not null"
    )
    locations_added = transaction.append(
        DIM_LOCATION, locations_df.select("location_id", "location.*").hint("rebalance")
    )
    _mark_gold_up_to_date(transaction)
    return GoldReport(dates_added, locations_added, facts_added)


def _upsert_affected_facts(transaction: Transaction, affected: DataFrame) -> GoldReport:
    with staged(
        affected.select(*REPORT_KEY, *COUNTS, *COORDINATES, *MEASURES, "reason"),
        "facts",
    ) as facts_df:
        report = GoldReport(
            _insert_new_dates(transaction, facts_df),
            _insert_new_locations(transaction, facts_df),
            facts_df.count(),
        )
        affected_dates_df = star.with_date_id(facts_df, transaction.read(DIM_DATE))
        transaction.merge(
            FACTS,
            _join_dimension_keys(transaction, facts_df, "reason"),
            star.upsert_facts,
            days_from=affected_dates_df,
        )
        return report


def _insert_new_dates(transaction: Transaction, rows: DataFrame) -> int:
    return transaction.append(
        DIM_DATE,
        star.new_dates(rows, transaction.read(DIM_DATE), transaction.last_id(DIM_DATE)),
    )


def _insert_new_locations(transaction: Transaction, reports_df: DataFrame) -> int:
    return transaction.append(
        DIM_LOCATION,
        star.find_new_locations(reports_df, transaction.read(DIM_LOCATION)),
    )


def _join_dimension_keys(
    transaction: Transaction, measures_df: DataFrame, *notes: str
) -> DataFrame:
    """Look up surrogate keys in the already written dimensions, so that ids stay stable across task retries."""
    facts_df = star.with_dimension_ids(
        measures_df, transaction.read(DIM_DATE), transaction.read(DIM_LOCATION)
    )
    return facts_df.select(*FACTS.key, *COUNTS, *MEASURES, *notes)


def _log_report(report: GoldReport) -> GoldReport:
    log.info(
        "%d dates and %d locations added, %d facts computed",
        report.dates_added,
        report.locations_added,
        report.facts_computed,
    )
    return report
