"""Repair and maintenance jobs for stored tables. Each job commits its changes atomically."""

from epistrata.countries import CountryRules
from epistrata.jobs import history
from epistrata.jobs.silver import mark_gold_stale, processed_files
from epistrata.operators import repair, star
from epistrata.sources.scratch import staged
from epistrata.sources.store import Store
from epistrata.tables import (
    CONFORMED,
    DIM_DATE,
    DIM_LOCATION,
    FACTS,
    INGEST_LOG,
    PROCESSED_FILES,
    RAW,
    SERIES_TAILS,
)


def drop_earlier_loads(store: Store) -> int:
    """Keep only the latest load of each file in the raw table; return the number of files loaded more than once."""
    with store.transaction() as transaction:
        raw_df = transaction.read(RAW)
        with staged(repair.find_reloaded_files(raw_df), "files") as reloaded_files_df:
            file_count = reloaded_files_df.count()
            if file_count:
                transaction.replace(
                    RAW, repair.drop_superseded_loads(raw_df, reloaded_files_df)
                )
    return file_count


def reapply_country_rules(store: Store, rules: CountryRules) -> int:
    """Apply updated country aliases and exclusions to the conformed table; return its new row count.

    Because this renames locations, the next star schema load reconciles all facts.
    """
    with store.transaction() as transaction:
        if not transaction.has(PROCESSED_FILES):
            # Persist the ledger first so that a file still counts as processed if all of its rows are removed.
            transaction.replace(PROCESSED_FILES, processed_files(transaction))
        mark_gold_stale(transaction, rows_removed=True)
        return transaction.replace(
            CONFORMED, repair.with_current_names(transaction.read(CONFORMED), rules)
        )


def merge_duplicate_locations(store: Store) -> int:
    """Deduplicate locations, keeping the smallest id, and remap the facts to it; return the remaining fact count."""
    with store.transaction() as transaction:
        locations_df = transaction.read(DIM_LOCATION)
        facts_df = transaction.read(FACTS)
        transaction.replace(DIM_LOCATION, star.deduplicate_locations(locations_df))
        with staged(
            repair.find_duplicate_location_ids(locations_df), "ids"
        ) as duplicate_ids_df:
            return transaction.replace(
                FACTS, repair.remap_fact_location_ids(facts_df, duplicate_ids_df)
            )


def backfill_measures(store: Store) -> int:
    """Recompute derived measures from the counts in the fact table; return the number of facts.

    Facts migrated from an export lack these measures, which leaves two of the three views without values.
    """
    with store.transaction() as transaction:
        return transaction.replace(
            FACTS, repair.with_recomputed_measures(star.Star.of(transaction))
        )


def run_maintenance(store: Store, max_folders: int = 24) -> None:
    """Advance the horizon and compact small tables with more than ``max_folders`` folders to keep daily runs cheap."""
    with store.transaction() as transaction:
        history.advance_horizon(transaction)
        for table in (DIM_DATE, DIM_LOCATION, SERIES_TAILS, INGEST_LOG):
            if len(transaction.folders(table)) > max_folders:
                transaction.replace(table, transaction.read(table).hint("rebalance"))
