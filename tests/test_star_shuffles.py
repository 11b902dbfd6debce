"""Tests that building the star schema and comparing its snapshots avoid unnecessary shuffles."""

import pytest

from epistrata.jobs import gold, silver
from epistrata.operators import series
from epistrata.tables import CONFORMED
from tests.support import case_row, append_rows, create_df, collect_sorted_rows
from tests.test_scaling import get_physical_plan


@pytest.mark.parametrize(
    ("most_rows", "shuffles"), [(series.MAX_SERIES_ROWS, 1), (5, 2)]
)
def test_deduplication_adds_shuffle_only_for_skewed_locations(
    spark, monkeypatch, most_rows, shuffles
):
    monkeypatch.setattr(series, "MAX_SERIES_ROWS", most_rows)
    rows = [
        case_row(n, n % 10, n * n, province=(None, "", "North")[n % 3])
        for n in range(70)
    ]
    null_date_rows = [case_row(n, 0, n, "Undated", report_date=None) for n in (70, 71)]
    cases = create_df(spark, CONFORMED, rows + null_date_rows)
    actual = series.with_measures(series.deduplicate_by_location(cases))
    expected = series.with_measures(series.counted(cases))
    assert get_physical_plan(actual).count("- Exchange ") == shuffles
    assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_compare_facts_diffs_by_value_and_skips_join_when_none_recomputed(spark, store):
    append_rows(
        store,
        CONFORMED,
        [case_row(1, 0, 5), case_row(2, 1, 6), case_row(3, 1, 7, "Borvia")],
    )
    initial_snapshot = store.snapshot()
    gold.load_all(store)
    loaded_snapshot = store.snapshot()
    assert (
        collect_sorted_rows(
            gold.compare_facts(initial_snapshot, loaded_snapshot), "action"
        )
        == [("added",)] * 3
    )
    assert "Join" not in get_physical_plan(
        gold.compare_facts(loaded_snapshot, loaded_snapshot)
    )

    new_rows = [case_row(4, 1, 8), case_row(5, 1, 7, "Borvia"), case_row(6, 2, 9)]
    with store.transaction() as transaction:
        silver.mark_gold_stale(transaction)
        transaction.append(CONFORMED, create_df(spark, CONFORMED, new_rows))
    gold.catch_up(store)
    diff_df = gold.compare_facts(loaded_snapshot, store.snapshot())
    assert collect_sorted_rows(diff_df, "confirmed", "action") == [
        (5, "kept"),
        (7, "kept"),
        (8, "revised"),
        (9, "added"),
    ]
