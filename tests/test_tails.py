import pytest

from epistrata.operators import series
from epistrata.tables import CONFORMED
from tests.support import case_row, create_df, collect_sorted_rows
from tests.test_scaling import get_physical_plan


@pytest.mark.parametrize(
    ("most_rows", "shuffles"), [(series.MAX_SERIES_ROWS, 1), (5, 2)]
)
def test_series_tails_apply_limit_before_shuffle_and_exclude_duplicates(
    spark, monkeypatch, most_rows, shuffles
):
    monkeypatch.setattr(series, "MAX_SERIES_ROWS", most_rows)
    rows = [
        *(case_row(n, n % 10, n) for n in range(30)),
        case_row(30, 0, 1, province=""),
    ]
    tails_df = series.get_series_tails(create_df(spark, CONFORMED, rows))
    plan = get_physical_plan(tails_df)
    assert (
        plan.count("- Exchange ") == shuffles
        and ", Partial" in plan.partition("- Exchange ")[2]
    )
    assert collect_sorted_rows(tails_df) == collect_sorted_rows(
        create_df(spark, CONFORMED, rows[23:])
    )
