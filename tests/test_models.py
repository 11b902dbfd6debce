"""Tests for fits, forecasts, clustering and sketches against exact reference implementations and holdout data."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epistrata.operators import forecast, patterns, series, trends
from epistrata.plans import analysis, analysis_sql, auditing, auditing_sql
from epistrata.plans.common_sql import (
    DEDUPLICATED_CTES,
    LOCATION_KEY,
    SERIES_WINDOW,
    location_join_condition,
)
from epistrata.sources.data_folder import DataFolder
from epistrata.tables import CONFORMED, LOCATION
from tests.support import (
    arrow_table,
    assert_matches_sql,
    case_row,
    day,
    create_df,
    collect_sorted_rows,
    run_sql,
)


def compute_reference_isotonic_fit(values):
    """Compute isotonic regression with the max-min formula.

    The fit at index i is the maximum over start <= i of the minimum over end >= i of the segment mean.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=float)])
    fitted = np.full(len(values), -np.inf)
    for start in range(len(values)):
        means = (prefix_sums[start + 1 :] - prefix_sums[start]) / np.arange(
            1, len(values) - start + 1
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted


def test_monotone_fit_matches_reference_isotonic_regression(spark, data_dir):
    result = analysis.monotone_cumulative_fit(spark, data_dir)
    deduplicated_sql = f"WITH {DEDUPLICATED_CTES} SELECT {LOCATION_KEY}, report_date, confirmed FROM counted"
    assert_matches_sql(result.drop("fitted"), deduplicated_sql, data_dir)
    rows_by_location = defaultdict(list)
    for country, province, _, confirmed, fitted in collect_sorted_rows(result):
        rows_by_location[country, province].append((confirmed, fitted))
    for rows in rows_by_location.values():
        confirmed, fitted = zip(*rows, strict=True)
        np.testing.assert_allclose(
            fitted, compute_reference_isotonic_fit(confirmed), rtol=1e-12
        )


@pytest.mark.parametrize("weight", [0.25, 0.99])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, weight):
    rng = random.Random(2)
    counts = [rng.choice([0, 5, 2**31 - 1]) for _ in range(6500)]
    reports = create_df(
        spark,
        CONFORMED,
        (case_row(offset, offset, count) for offset, count in enumerate(counts)),
    )
    expected = [0.0]
    for new_cases in np.diff(counts).clip(min=0):
        expected.append(weight * new_cases + (1 - weight) * expected[-1])
    actual = collect_sorted_rows(
        trends.exponential_smoothing(reports, weight), "report_date", "smoothed"
    )
    np.testing.assert_allclose([value for _, value in actual], expected, rtol=1e-10)


def test_backtest_covers_all_holdout_examples_and_beats_naive_baseline(
    spark, sample_dir
):
    result = analysis.forecast_new_cases(spark, sample_dir)
    examples_sql = f"""
        WITH {DEDUPLICATED_CTES}, seasoned AS (SELECT * FROM facts QUALIFY row_number() OVER ({SERIES_WINDOW}) > 13)
        SELECT s.country_region, s.province_state, f.report_date AS target_date,
            s.moving_avg_7d AS current_avg, f.moving_avg_7d AS actual_avg
        FROM seasoned s JOIN facts f ON f.report_date = s.report_date + 7 AND {location_join_condition("f", "s")}
        WHERE s.report_date >= '2022-01-01'"""
    assert_matches_sql(result.drop("predicted_avg"), examples_sql, sample_dir)
    current, actual, predicted = np.log1p(
        np.array(collect_sorted_rows(result, *result.columns[3:]), dtype=float)
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.mean((predicted - actual) ** 2) < 0.9 * np.mean((current - actual) ** 2)


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    reports = series.counted(DataFolder(spark, sample_dir).read(CONFORMED))
    cutoff = analysis.BACKTEST_START
    perturbed_reports = reports.withColumn(
        "confirmed", F.expr(f"if(report_date > '{cutoff}', 7, confirmed)")
    )
    original_forecast, perturbed_forecast = (
        collect_sorted_rows(
            forecast.backtest(df, cutoff).filter(
                F.col("target_date") == cutoff + timedelta(7)
            ),
            "predicted_avg",
        )
        for df in (reports, perturbed_reports)
    )
    assert original_forecast
    np.testing.assert_allclose(original_forecast, perturbed_forecast, rtol=1e-9)


@pytest.mark.parametrize("days", [14, 21, 40])
def test_constant_series_has_constant_forecast_with_little_training_data(spark, days):
    rows = [case_row(offset, offset, 10 * offset) for offset in range(days)] + [
        case_row(99, 0, 1, "Newland")
    ]
    ((country, _, target_date, _, predicted),) = collect_sorted_rows(
        forecast.next_week(create_df(spark, CONFORMED, rows))
    )
    assert (country, target_date, predicted) == (
        "Aland",
        day(days + 6),
        pytest.approx(10),
    )


def test_next_week_forecast_extrapolates_growth_and_decline(spark, tmp_path):
    rates = {"Falling": 0.96, "Level": 1.0, "Rising": 1.03, "Soaring": 1.06}
    totals = {
        name: np.cumsum(5000 * rate ** np.arange(60)) for name, rate in rates.items()
    }
    rows = [
        case_row(n, n, int(total), name)
        for name in rates
        for n, total in enumerate(totals[name])
    ]
    pq.write_table(arrow_table(CONFORMED, rows), tmp_path / "case_reports.parquet")
    forecasts = collect_sorted_rows(
        analysis.forecast_next_week(spark, tmp_path),
        "country_region",
        "current_avg",
        "predicted_avg",
    )
    growth_factors = {
        name: predicted / float(current) for name, current, predicted in forecasts
    }
    assert growth_factors == pytest.approx(
        {name: rate**7 for name, rate in rates.items()}, rel=0.01
    )


def within_cluster_sum_of_squares(profiles, labels):
    return sum(
        np.var(profiles[labels == label], axis=0).sum() * np.sum(labels == label)
        for label in set(labels)
    )


def test_weekday_clusters_beat_weekend_share_quartile_baseline(spark, data_dir):
    result = analysis.cluster_reporting_patterns(spark, data_dir)
    shares_sql = f"""
        WITH {DEDUPLICATED_CTES},
        daily AS (SELECT * FROM facts QUALIFY report_date - lag(report_date) OVER ({SERIES_WINDOW}) = 1),
        means AS (
            SELECT {LOCATION_KEY}, isodow(report_date)::INTEGER - 1 AS pos, avg(new_confirmed) AS mean FROM daily GROUP BY ALL
        )
        SELECT {LOCATION_KEY}, pos, mean / nullif(sum(mean) OVER place, 0) AS col FROM means
        WINDOW place AS (PARTITION BY {LOCATION_KEY}) QUALIFY count(*) OVER place = 7 AND col IS NOT NULL"""
    assert_matches_sql(
        result.select(*LOCATION, F.posexplode("profile")), shares_sql, data_dir
    )

    profiles, labels = map(
        np.array, zip(*collect_sorted_rows(result, "profile", "cluster"), strict=True)
    )
    ranks = np.argsort(np.argsort(profiles[:, 5] + profiles[:, 6]))
    assert set(labels) == {0, 1, 2, 3}
    assert within_cluster_sum_of_squares(
        profiles, labels
    ) <= within_cluster_sum_of_squares(profiles, ranks * 4 // len(ranks))


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_each_distinct_profile_gets_one_cluster_despite_skew(spark, distinct):
    distinct_profiles = [
        [1 - share, 0, 0, 0, 0, 0, share] for share in (0.0, 1e-9, 2e-9, 0.9)
    ][:distinct]
    profiles = spark.createDataFrame(
        pa.table({"profile": distinct_profiles + distinct_profiles[:1] * 500})
    )
    assignments = {
        (tuple(profile), cluster)
        for profile, cluster in collect_sorted_rows(patterns.cluster_profiles(profiles))
    }
    assert sorted(cluster for _, cluster in assignments) == list(range(distinct))


@pytest.mark.parametrize(
    ("plan", "exact"),
    [
        pytest.param(
            auditing.approx_reporting_units,
            auditing_sql.EXACT_REPORTING_UNITS,
            id="units",
        ),
        pytest.param(
            auditing.approx_raw_profile, auditing_sql.EXACT_RAW_PROFILE, id="profile"
        ),
    ],
)
def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, plan, exact):
    actual = {row[:-1]: row[-1] for row in collect_sorted_rows(plan(spark, data_dir))}
    expected = [tuple(row.values()) for row in run_sql(exact, data_dir).to_pylist()]
    assert actual == pytest.approx({row[:-1]: row[-1] for row in expected}, rel=0.05)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    cases_by_month = dict(
        row.values()
        for row in run_sql(analysis_sql.NEW_CASES_BY_MONTH, data_dir).to_pylist()
    )
    actual = collect_sorted_rows(analysis.approx_new_case_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (month, len(values)) for month, values in cases_by_month.items()
    )
    for month, row_count, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            ranks = np.flatnonzero(np.array(cases_by_month[month]) == estimate) + 1
            assert np.abs(ranks - quantile * row_count).min() <= 0.002 * row_count + 1
