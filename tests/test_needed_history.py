from pyspark.sql import functions as F

from epistrata.operators import series
from epistrata.tables import CONFORMED
from tests.support import case_row, day, create_df, collect_sorted_rows
from tests.test_scaling import get_physical_plan


def test_changes_spanning_most_history_use_one_shuffle_and_no_join(spark):
    rows = [case_row(n, n % 200, n * 7 % 50, "AB"[n // 200 % 2]) for n in range(500)]
    is_changed = (F.col("report_date") == day(90)) | (F.col("id") == 203)
    cases = create_df(spark, CONFORMED, rows).withColumn("changed", is_changed)
    changes = series.Changes.of(cases)
    affected_df = series.get_affected_reports(
        series.get_required_history(cases, changes)
    )
    plan = get_physical_plan(affected_df)
    expected = series.get_affected_reports(series.counted(cases))
    assert plan.count("- Exchange ") == 1 and "Join" not in plan
    assert (
        collect_sorted_rows(affected_df) == collect_sorted_rows(expected)
        and affected_df.count() == 3 * 8
    )
