from epistrata.jobs import bronze, revisions, silver
from epistrata.operators import conform
from epistrata.schedule import Schedule
from epistrata.tables import CONFORMED, RAW, RELOAD_CHANGES
from tests.support import (
    case_row,
    day,
    file_name_for_day,
    append_rows,
    create_df,
    raw_row,
    collect_sorted_rows,
)
from tests.test_scaling import get_physical_plan


def test_diff_deduplicates_stored_rows_and_finds_changes_in_one_shuffle(spark):
    before = [
        case_row(1, 0, 5),
        case_row(2, 0, 6),
        case_row(3, 1, 7),
        case_row(5, 1, 8),
        case_row(4, 1, 9),
    ]
    after = [case_row(None, 0, 6), case_row(None, 2, 1)]
    diff_df = conform.diff_reports(
        create_df(spark, CONFORMED, before), create_df(spark, CONFORMED, after)
    )
    assert get_physical_plan(diff_df).count("- Exchange ") == 1
    assert collect_sorted_rows(diff_df, "confirmed", "action") == [
        (1, "inserted"),
        (8, "deleted"),
    ]


def test_multi_transaction_reload_applies_each_change_once(
    store, landing, rules, monkeypatch
):
    append_rows(
        store,
        RAW,
        [
            raw_row(n + 1, file_name_for_day(n), country_region="Aland", confirmed="1")
            for n in (0, 1)
        ],
    )
    silver.load_all(store, rules)
    # The revised files are synthetic test data.
    for n in (0, 1):
        (landing / file_name_for_day(n)).write_text(
            f"Country_Region,Confirmed\nAland,{n + 5}"
        )
    applied_changes = []
    original_apply = conform.apply_differences
    original_load = bronze.around_failures

    def record_and_apply(stored_df, changes_df):
        applied_changes.append(collect_sorted_rows(changes_df, "confirmed"))
        return original_apply(stored_df, changes_df)

    monkeypatch.setattr(conform, "apply_differences", record_and_apply)
    monkeypatch.setattr(
        bronze,
        "around_failures",
        lambda *args: original_load(*args, files_per_commit=1),
    )
    revisions.reload_files(store, landing, rules, Schedule(day(0), day(1)))
    assert applied_changes == [[(5,)], [(6,)]]
    assert collect_sorted_rows(store.read(RELOAD_CHANGES), "confirmed", "action") == [
        (5, "updated"),
        (6, "updated"),
    ]
    assert collect_sorted_rows(store.read(CONFORMED), "confirmed") == [(5,), (6,)]
