"""Tests for physical plan properties that matter on large and skewed tables."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from epistrata.operators import keys, series
from epistrata.plans import analysis, auditing, cleaning, modelling
from epistrata.sources.data_folder import DataFolder
from epistrata.sources.landing import LandingFiles
from epistrata.tables import CONFORMED, RAW
from tests.support import case_row, day, create_df, collect_sorted_rows, settings


def get_physical_plan(df):
    full_plan_conf = {
        "spark.sql.maxPlanStringLength": 10**7,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with settings(df.sparkSession, full_plan_conf):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (cleaning.resolve_report_dates, 0),
        (cleaning.published_figures_check, 0),
        (cleaning.report_revisions, 1),
        (analysis.case_spikes, 2),
        (analysis.calendar_moving_avg, 2),
        (analysis.growth_rate_fit, 2),
        (analysis.location_coordinate_history, 2),
        (analysis.location_summary, 2),
        (analysis.outbreak_waves, 2),
        (analysis.smoothed_case_trend, 2),
    ],
)
def test_shuffle_count(spark, sample_dir, plan, shuffles):
    """Time series analyses shuffle once to deduplicate and once by location, regardless of the number of windows."""
    assert get_physical_plan(plan(spark, sample_dir)).count("- Exchange ") == shuffles


@pytest.mark.parametrize(
    "plan",
    [
        auditing.layer_test_suite,
        auditing.orphan_facts,
        auditing.reconcile_silver_gold,
        cleaning.rollup_subregions,
        cleaning.suggest_country_aliases,
        modelling.fact_load_batch_window,
    ],
)
def test_all_joins_are_shuffled_equi_joins_when_broadcast_is_disabled(
    spark, sample_dir, plan, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not re.search(
            "Cartesian|Broadcast|EvalPython", get_physical_plan(plan(spark, sample_dir))
        )


def test_lookup_above_broadcast_limit_is_shuffled_with_same_result(
    spark, sample_dir, monkeypatch
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        broadcast_df = cleaning.country_spelling_audit(spark, sample_dir)
        monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 100)
        shuffled_df = cleaning.country_spelling_audit(spark, sample_dir)
        assert "Broadcast" in get_physical_plan(
            broadcast_df
        ) and "Broadcast" not in get_physical_plan(shuffled_df)
        assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(broadcast_df)


def test_scan_prunes_unused_columns(spark, sample_dir):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(analysis.reporting_gaps(spark, sample_dir)),
    )
    assert re.findall(r"(\w+)#", columns) == [
        "id",
        "report_date",
        "country_region",
        "province_state",
        "confirmed",
    ]


def test_rank_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(analysis.top_locations_daily(spark, sample_dir)),
    )


def test_short_value_list_is_pushed_down_and_long_list_uses_semi_join(
    spark, sample_dir
):
    raw_df = DataFolder(spark, sample_dir).read(RAW)
    for list_size, expected_pattern in (
        (3, r"PushedFilters: \[In\(row_id"),
        (keys.MAX_IN_LIST_SIZE + 1, "LeftSemi"),
    ):
        filtered_df = keys.filter_by_values(
            raw_df, "row_id", raw_df.select("row_id").orderBy("row_id").limit(list_size)
        )
        assert re.search(expected_pattern, get_physical_plan(filtered_df))
        assert filtered_df.count() == list_size


def test_split_file_is_read_without_shuffle_or_listing_other_files(spark, landing):
    for name in ("wanted.csv", "other.csv"):
        (landing / name).write_text("a,b\n" + '1,"x, y"\n\n' * 100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        records = LandingFiles(spark, landing, ["wanted.csv"]).records(["wanted.csv"])
        assert (
            records.rdd.getNumPartitions() > 3
            and "Exchange" not in get_physical_plan(records)
        )
        assert [path.rpartition("/")[2] for path in records.inputFiles()] == [
            "wanted.csv"
        ]


def test_old_history_is_required_only_for_locations_with_gaps_or_backdated_changes(
    spark,
):
    countries = ("Late", "A", "B", "C", "D")
    daily_rows = [
        case_row(1000 * index + n, n, n, country)
        for index, country in enumerate(countries)
        for n in range(301)
    ]
    sparse_rows = [
        case_row(9000 + offset, offset, offset, "Silent") for offset in (0, 1, 299, 300)
    ]
    cases = create_df(
        spark, CONFORMED, [*daily_rows, *sparse_rows, case_row(9999, 0, 0, "Gone")]
    )
    cases = cases.withColumn(
        "changed", (F.col("report_date") == day(300)) | (F.col("id") == 20)
    )
    changes = series.Changes.of(cases)
    assert changes == series.Changes([day(20), day(300)], since=day(300))
    row_counts = dict(
        collect_sorted_rows(
            series.get_required_history(cases, changes)
            .groupBy("country_region")
            .count()
        )
    )
    assert row_counts == dict.fromkeys("ABCD", series.RECENT_DAYS + 1) | {
        "Late": 301,
        "Silent": 4,
    }


@pytest.mark.parametrize(
    ("since", "broadcast"),
    [(-500, 2**20), (20, 2**20), (140, 0), (145, 2**20), (900, 2**20)],
)
def test_facts_are_independent_of_history_cutoff(
    spark, awkward_dir, monkeypatch, since, broadcast
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast)
    is_changed = (F.col("report_date") > day(147)) | (F.col("id") % 199 == 0)
    cases = (
        DataFolder(spark, awkward_dir).read(CONFORMED).withColumn("changed", is_changed)
    )
    expected = collect_sorted_rows(series.get_affected_reports(series.counted(cases)))
    changes = replace(series.Changes.of(cases), since=day(since))
    assert (
        collect_sorted_rows(
            series.get_affected_reports(series.get_required_history(cases, changes))
        )
        == expected
    )
