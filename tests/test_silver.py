import pytest
from pyspark.errors import PySparkException

from epistrata.countries import CountryRules
from epistrata.jobs import silver
from epistrata.jobs.silver import Gate, SilverReport
from epistrata.operators.conform import Precedence
from epistrata.tables import CONFORMED, PROCESSED_FILES, QUARANTINE, RAW
from tests.support import (
    case_row,
    file_name_for_day,
    append_rows,
    raw_row,
    collect_sorted_rows,
)

ROWS = [
    raw_row(1, file_name_for_day(0), country_region="\tMainland China ", confirmed="1"),
    raw_row(2, file_name_for_day(0), country_region_v1="China", confirmed="2"),
    raw_row(3, file_name_for_day(0), country_region="MS Zaandam", confirmed="3"),
    raw_row(4, file_name_for_day(1), country_region="us", confirmed="4"),
    raw_row(5, file_name_for_day(1), country_region="  ", confirmed="5"),
]


def conformed(store):
    return collect_sorted_rows(store.read(CONFORMED), "country_region", "confirmed")


def test_full_load_quarantines_blank_countries_and_reports_row_counts(store, rules):
    append_rows(store, RAW, ROWS)
    report = silver.load_all(store, rules)
    assert report == SilverReport(
        loaded=True, rows_read=5, rows_kept=3, rows_conformed=2, rows_set_aside=1
    )
    assert conformed(store) == [("China", 2), ("us", 4)]
    assert (
        len(set(collect_sorted_rows(store.read(CONFORMED).dropna(subset="id"), "id")))
        == 2
    )
    assert collect_sorted_rows(
        store.read(QUARANTINE), "row_id", "country_region", "reason"
    ) == [(5, "  ", "blank_country")]
    assert silver.load_pending(store, rules) == SilverReport()


def test_blank_country_policy_rejects_batch_file_or_row(store, rules):
    append_rows(store, RAW, ROWS)

    report = silver.load_pending(store, rules, Gate.BATCH)
    assert report.refused and report.failed_checks == {"country_region: blank": 1}
    assert store.snapshot().version == 1

    assert silver.load_pending(store, rules, Gate.FILE).files_held_back == 1
    assert conformed(store) == [("China", 2)]
    assert collect_sorted_rows(store.read(PROCESSED_FILES)) == [
        (file_name_for_day(0), False),
        (file_name_for_day(1), True),
    ]
    assert silver.load_pending(store, rules, Gate.FILE) == SilverReport()

    assert silver.load_pending(store, rules, Gate.ROW).rows_set_aside == 1
    assert conformed(store) == [("China", 2), ("us", 4)]
    assert collect_sorted_rows(store.read(PROCESSED_FILES)) == [
        (file_name_for_day(0), False),
        (file_name_for_day(1), False),
    ]


def test_chained_alias_is_mapped_once_and_fails_validation(spark, store, rules):
    chained_aliases = spark.createDataFrame(
        [("A", "B"), ("B", "C")], rules.aliases.schema
    )
    chained_rules = CountryRules(chained_aliases, rules.excluded)
    append_rows(store, RAW, [raw_row(1, country_region="A", confirmed="1")])
    assert silver.load_pending(store, chained_rules).refused
    assert silver.load_all(store, chained_rules).failed_checks == {
        "country_region: alias": 1
    }
    assert conformed(store) == [("B", 1)]


def test_files_stay_processed_when_all_rows_are_dropped_or_superseded(store, rules):
    append_rows(store, CONFORMED, [case_row(1, 0, 1)])
    revision = raw_row(
        2,
        file_name_for_day(1),
        country_region="Aland",
        last_update="3/1/2021",
        confirmed="2",
    )
    append_rows(
        store,
        RAW,
        [
            raw_row(1, country_region="Aland", confirmed="1"),
            revision,
            raw_row(3, file_name_for_day(2)),
        ],
    )
    silver.load_pending(store, rules)
    version = store.snapshot().version
    silver.load_pending(store, rules)
    assert store.snapshot().version == version
    assert conformed(store) == [("Aland", 2)]


@pytest.fixture
def contested(store):
    """Return a store where rows from the day 5 file conflict with incoming rows from the day 2 and day 8 files."""
    append_rows(
        store,
        CONFORMED,
        [case_row(None, 0, 5, name, source_file=file_name_for_day(5)) for name in "AB"],
    )
    older_row = raw_row(
        1,
        file_name_for_day(2),
        country_region="A",
        last_update="3/1/2021",
        confirmed="2",
    )
    append_rows(
        store,
        RAW,
        [
            older_row,
            raw_row(
                2,
                file_name_for_day(8),
                country_region="B",
                last_update="3/1/2021",
                confirmed="8",
            ),
        ],
    )
    return store


@pytest.mark.parametrize(
    ("precedence", "counts"),
    [
        (Precedence.LOAD_ORDER, [2, 8]),
        (Precedence.FILE_DATE, [5, 8]),
        (Precedence.STORED, [5, 5]),
    ],
)
def test_merge_precedence_resolves_conflicts(contested, rules, precedence, counts):
    silver.load_pending(contested, rules, precedence=precedence)
    assert [count for _, count in conformed(contested)] == counts


def test_refuse_precedence_fails_load_on_conflict(contested, rules):
    with pytest.raises(PySparkException, match="already stored"):
        silver.load_pending(contested, rules, precedence=Precedence.REFUSE)
    assert not contested.snapshot().has(PROCESSED_FILES)


def test_overflow_fails_load_unless_row_is_excluded(store, rules):
    append_rows(
        store,
        RAW,
        [
            raw_row(1, country_region="Others", confirmed="3e9"),
            raw_row(2, country_region="Aland"),
        ],
    )
    silver.load_all(store, rules)
    append_rows(store, RAW, [raw_row(3, country_region="Borvia", confirmed="3e9")])
    with pytest.raises(PySparkException, match="out of range"):
        silver.load_all(store, rules)
    assert conformed(store) == [("Aland", 0)]
