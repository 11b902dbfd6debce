"""Tests for reports against hand-computed results. All files, including malformed ones, are synthetic."""

from decimal import Decimal

from epistrata.operators import anomalies, backlog, repair
from epistrata.operators.star import Star
from epistrata.tables import CONFORMED, DIM_DATE, DIM_LOCATION, FACTS, MEASURES, RAW
from tests.support import (
    case_row,
    day,
    file_name_for_day,
    create_df,
    raw_row,
    collect_sorted_rows,
)


def test_count_is_discontinued_after_seven_trailing_zero_reports(spark):
    recovered = {
        "Stopped": [3, 0, 4] + [0] * 7,
        "Paused": [4] + [0] * 6,
        "Resumed": [4] + [0] * 8 + [5],
    }
    recovered["Never"] = [0] * 9
    rows = [
        case_row(n, n, 9, name, recovered=count)
        for name in recovered
        for n, count in enumerate(recovered[name])
    ]
    actual = collect_sorted_rows(
        anomalies.find_discontinued_counts(create_df(spark, CONFORMED, rows))
    )
    assert actual == [("Stopped", None, "recovered", day(2), 4, 7)]


def test_freshness_reports_lag_behind_most_recent_layer(spark):
    records = spark.createDataFrame(
        [
            (file_name_for_day(0),),
            (file_name_for_day(9),),
            (file_name_for_day(9),),
            ("notes.csv",),
        ],
        ["file_name"],
    )
    raw_df = create_df(
        spark,
        RAW,
        [
            raw_row(1, file_name_for_day(0)),
            raw_row(2, file_name_for_day(7)),
            raw_row(3, None),
        ],
    )
    dates = create_df(
        spark,
        DIM_DATE,
        [{"date_id": date_id, "full_date": day(date_id)} for date_id in (1, 2)],
    )
    facts = create_df(spark, FACTS, [{"date_id": date_id} for date_id in (1, 1, 99)])
    assert collect_sorted_rows(
        backlog.compute_freshness(
            records,
            raw_df,
            create_df(spark, CONFORMED, [case_row(1, 4, 5)]),
            dates,
            facts,
        )
    ) == [
        ("bronze", 2, 2, day(0), day(7), 2),
        ("gold", 2, 1, day(1), day(1), 8),
        ("landing", 3, 2, day(0), day(9), 0),
        ("silver", 1, 1, day(4), day(4), 5),
    ]


def test_measures_are_recomputed_in_date_order_not_id_order(spark):
    dates = [
        {"date_id": date_id, "full_date": day(offset)}
        for date_id, offset in ((3, 0), (1, 1), (2, 30), (4, 31))
    ]
    counts = {3: (10, 1), 1: (14, 3), 2: (12, 3), 4: (18, 4), 99: (50, 5)}
    facts = [
        {"date_id": n, "location_id": 7, "confirmed": confirmed, "deaths": deaths}
        for n, (confirmed, deaths) in counts.items()
    ]
    star = Star(
        create_df(spark, DIM_DATE, dates),
        create_df(spark, DIM_LOCATION, []),
        create_df(spark, FACTS, facts),
    )
    assert collect_sorted_rows(
        repair.with_recomputed_measures(star), "date_id", *MEASURES
    ) == [
        (1, 4, 2, 2),
        (2, 0, 0, Decimal("1.33")),
        (3, 0, 0, 0),
        (4, 6, 1, 2.5),
        (99, None, None, None),
    ]
