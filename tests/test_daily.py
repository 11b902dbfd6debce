import pytest

from epistrata.jobs import bronze, daily, gold, silver
from epistrata.schedule import Schedule
from epistrata.tables import RAW
from tests.support import (
    case_row,
    day,
    compute_expected_facts,
    file_name_for_day,
    collect_sorted_rows,
    collect_star_facts,
)

HEADER = "Country_Region,Last_Update,Confirmed"
HISTORY = [f"Aland,{day(offset):%m/%d/%Y},{100 + offset}" for offset in range(-12, 0)]
FILES = {
    0: [*HISTORY, "Aland,,110", "US,,1"],
    1: ["Aland,,130", f"Aland,{day(-10):%m/%d/%Y},50", f"US,{day(0):%m/%d/%Y},2"],
    2: ["Aland,,999", " ,,1"],
    3: ["Aland,,120", f"United States,{day(0):%m/%d/%Y},3", f"US,{day(4):%m/%d/%Y},9"],
}
ALL_DAYS = Schedule(day(0), day(3))

# The day 2 file fails validation. Later files revise day -10 for Aland and day 0 for the United States.
EXPECTED_COUNTS = {
    "Aland": {offset: 100 + offset for offset in range(-12, 0)}
    | {-10: 50, 0: 110, 1: 130, 3: 120},
    "United States": {0: 3, 4: 9},
}
EXPECTED_FACTS = compute_expected_facts(
    case_row(0, offset, count, country)
    for country, counts in EXPECTED_COUNTS.items()
    for offset, count in counts.items()
)


@pytest.fixture
def files(landing):
    for offset, records in FILES.items():
        (landing / file_name_for_day(offset)).write_text("\n".join([HEADER, *records]))
    return landing


def test_out_of_order_daily_runs_produce_same_facts_as_single_run(store, files, rules):
    for offset in (0, 3, 2, 1):
        daily.run(store, files, rules, Schedule(day(offset), day(offset)))
    assert collect_star_facts(store) == EXPECTED_FACTS


def test_later_file_takes_precedence_even_if_ingested_first_by_interrupted_run(
    store, files, rules
):
    bronze.ingest_days(store, files, Schedule(day(3), day(3)))
    daily.run(store, files, rules, ALL_DAYS)
    assert collect_star_facts(store) == EXPECTED_FACTS


def test_interrupted_run_resumes_after_any_stage_and_is_idempotent(
    spark, store, files, rules, monkeypatch
):
    def fail_stage(*args, **kwargs):
        raise OSError("stopped")

    for module, stage in ((silver, "load_pending"), (gold, "catch_up")):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(module, stage, fail_stage)
            daily.run(store, files, rules, ALL_DAYS)
    daily.run(store, files, rules, ALL_DAYS)
    assert collect_star_facts(store) == EXPECTED_FACTS
    assert store.read(RAW).count() == sum(map(len, FILES.values()))
    assert collect_sorted_rows(spark.table("v_global_daily_cases"))[-3:] == [
        (day(1), 20),
        (day(3), 0),
        (day(4), 6),
    ]

    daily.run(store, files, rules, ALL_DAYS)
    # One commit for each of the three stages, and one for setting the horizon.
    assert store.snapshot().version == 4
