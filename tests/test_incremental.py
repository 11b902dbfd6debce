"""Tests that incremental loads scale with batch size and produce the same facts as a full load."""

import pytest
from pyspark.sql import functions as F

from epistrata.countries import CountryRules
from epistrata.jobs import daily, gold, maintenance, revisions, silver
from epistrata.schedule import Schedule
from epistrata.sources.store import Snapshot
from epistrata.tables import (
    CONFORMED,
    FACTS,
    QUARANTINE,
    RAW,
    RELOAD_CHANGES,
    SERIES_TAILS,
)
from tests.support import (
    case_row,
    day,
    compute_expected_facts,
    file_name_for_day,
    append_rows,
    raw_row,
    collect_sorted_rows,
    collect_star_facts,
)


@pytest.fixture
def deliver(landing):
    """Provide a function that writes a synthetic daily file and returns its records as conformed rows.

    Each record is a (country, report day offset, confirmed) tuple.
    """

    def write_daily_file(offset, *records):
        lines = (
            f"{country},{day(report_offset):%m/%d/%Y},{count}"
            for country, report_offset, count in records
        )
        (landing / file_name_for_day(offset)).write_text(
            "\n".join(["Country_Region,Last_Update,Confirmed", *lines])
        )
        return [
            case_row(offset, report_offset, count, country)
            for country, report_offset, count in records
        ]

    return write_daily_file


def days(start_offset, end_offset=None):
    return Schedule(
        day(start_offset), day(start_offset if end_offset is None else end_offset)
    )


def test_daily_run_reads_old_partitions_only_for_late_arriving_rows(
    store, landing, rules, deliver, monkeypatch
):
    cases = deliver(
        100,
        *(("Daily", n, n * n) for n in range(101)),
        *(("Silent", n, n**3) for n in range(12)),
    )
    daily.run(store, landing, rules, days(100))
    assert store.read(SERIES_TAILS).count() == 2 * 7
    first_epoch_day = (day(0) - day(0).replace(1970, 1, 1)).days
    old_folders = set(
        store.snapshot().folders(
            CONFORMED, range(first_epoch_day, first_epoch_day + 75)
        )
    )
    initial_fact_files = set(store.read(FACTS).inputFiles())
    scanned_folders = set()
    original_own_rows = Snapshot._own_rows
    monkeypatch.setattr(
        Snapshot,
        "_own_rows",
        lambda *args: scanned_folders.update(args[1]) or original_own_rows(*args),
    )

    cases += deliver(
        101, ("Daily", 101, 20_000), ("Silent", 101, 5000), ("New", 101, 1)
    )
    daily.run(store, landing, rules, days(101))
    assert old_folders and scanned_folders and not scanned_folders & old_folders
    assert initial_fact_files < set(store.read(FACTS).inputFiles())
    assert collect_star_facts(store) == compute_expected_facts(cases)

    # A late-arriving row is added to its location's series tail and is retained after the cutoff advances.
    cases += deliver(130, ("Silent", 9, 0), ("Daily", 3, 500), ("Daily", 130, 30_000))
    cases += deliver(131, ("Silent", 131, 6000), ("Daily", 131, 31_000))
    for offset in (130, 131):
        daily.run(store, landing, rules, days(offset))
    assert collect_star_facts(store) == compute_expected_facts(cases)
    assert store.read(SERIES_TAILS).agg(F.count("*"), F.max("report_date")).first() == (
        7 + 7 + 1,
        day(101),
    )


@pytest.mark.parametrize("rename", [silver.load_all, maintenance.reapply_country_rules])
def test_new_alias_does_not_double_count_country(spark, store, rules, rename):
    append_rows(
        store,
        RAW,
        [
            raw_row(n, country_region=name, confirmed=str(n))
            for name, n in (("us", 5), ("Aland", 1))
        ],
    )
    daily.promote(store, rules)
    unaffected_rows = collect_sorted_rows(store.read(FACTS).filter("confirmed = 1"))
    rename(
        store,
        CountryRules(
            spark.createDataFrame([("us", "United States")], rules.aliases.schema),
            rules.excluded,
        ),
    )
    gold.catch_up(store)
    assert collect_star_facts(store) == compute_expected_facts(
        [case_row(1, 0, 5, "United States"), case_row(2, 0, 1)]
    )
    assert (
        collect_sorted_rows(store.read(FACTS).filter("confirmed = 1"))
        == unaffected_rows
    )
    version = store.snapshot().version
    assert (
        gold.catch_up(store) == gold.GoldReport()
        and store.snapshot().version == version
    )


def test_blocked_files_are_reprocessed_exactly_once(store, landing, rules, deliver):
    cases = deliver(0, ("Aland", 0, 10))
    cases += deliver(
        1, ("Aland", 0, 11), ("Aland", 1, 20), ("Aland", 2, 25), (" ", 1, 7)
    )[:-1]
    cases += deliver(2, ("Aland", 2, 30))
    daily.run(store, landing, rules, days(0, 2))
    daily.reprocess_blocked_files(store, rules)
    assert collect_star_facts(store) == compute_expected_facts(cases)
    assert collect_sorted_rows(store.read(QUARANTINE), "confirmed", "reason") == [
        ("7", "blank_country")
    ]
    version = store.snapshot().version
    daily.reprocess_blocked_files(store, rules)
    assert store.snapshot().version == version


def test_reload_deletes_removed_records_and_keeps_rows_of_failed_file(
    store, landing, rules, deliver
):
    cases = deliver(0, ("Aland", 0, 10), ("Borvia", 0, 1))
    deliver(1, ("Aland", 0, 11), ("Aland", 1, 20), ("Borvia", 1, 2), ("Corland", 1, 3))
    daily.run(store, landing, rules, days(0, 1))

    (landing / file_name_for_day(0)).write_text(
        "Country_Region\nAland,one field too many"
    )
    cases += deliver(
        1, ("Aland", 1, 21), ("Corland", 1, 3), ("Dorland", 1, 4), (" ", 1, 7)
    )[:-1]
    assert revisions.reload_files(store, landing, rules, days(0, 5)).not_loaded == {
        file_name_for_day(0): "malformed"
    }
    assert collect_sorted_rows(store.read(RELOAD_CHANGES), "confirmed", "action") == [
        (2, "deleted"),
        (4, "inserted"),
        (10, "updated"),
        (21, "updated"),
    ]
    gold.catch_up(store)
    assert collect_star_facts(store) == compute_expected_facts(cases)

    conformed_rows = collect_sorted_rows(store.read(CONFORMED))
    revisions.reload_files(store, landing, rules, days(0, 5))
    assert (
        collect_sorted_rows(store.read(CONFORMED)) == conformed_rows
        and store.read(RELOAD_CHANGES).isEmpty()
    )
    assert (store.read(RAW).count(), store.read(QUARANTINE).count()) == (6, 1)
