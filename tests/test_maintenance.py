"""Tests for side effects of repairs and store creation that are not visible in the returned rows."""

import pyarrow.parquet as pq

from epistrata.jobs import catalog, maintenance, silver
from epistrata.operators import quality
from epistrata.operators.star import Star
from epistrata.sources.data_folder import DataFolder
from epistrata.tables import (
    CONFORMED,
    DIM_DATE,
    DIM_LOCATION,
    FACTS,
    LOCATION,
    RAW,
    STAR_TABLES,
)
from tests.support import (
    case_row,
    day,
    append_rows,
    create_df,
    raw_row,
    collect_sorted_rows,
)


def test_location_merge_deduplicates_without_creating_orphans(spark, awkward_dir):
    data_folder = DataFolder(spark, awkward_dir)
    store = data_folder.scratch_store(*STAR_TABLES)
    maintenance.merge_duplicate_locations(store)
    assert collect_sorted_rows(
        store.read(DIM_LOCATION), *LOCATION
    ) == collect_sorted_rows(
        data_folder.read(DIM_LOCATION).select(*LOCATION).distinct()
    )
    before, after = (
        collect_sorted_rows(quality.find_orphan_facts(Star.of(tables)), "cases_id")
        for tables in (data_folder, store.snapshot())
    )
    assert after == before


def test_file_is_not_reprocessed_after_all_its_rows_are_excluded(store, rules):
    append_rows(store, RAW, [raw_row(1, country_region="Others")])
    append_rows(store, CONFORMED, [case_row(1, 0, 5, "Others")])
    assert maintenance.reapply_country_rules(store, rules) == 0
    assert silver.load_pending(store, rules) == silver.SilverReport()


def test_recreating_store_replaces_tables_and_registers_views(spark, store):
    append_rows(store, RAW, [raw_row(1)])
    dfs_by_table = {
        DIM_DATE: create_df(spark, DIM_DATE, [{"date_id": 4, "full_date": day(0)}]),
        FACTS: create_df(
            spark,
            FACTS,
            [case_row(0, 0, 5) | {"cases_id": 9, "date_id": 4, "location_id": 1}],
        ),
    }
    for _ in range(2):
        catalog.create_store(store, dfs_by_table)
        assert collect_sorted_rows(store.read(FACTS)) == collect_sorted_rows(
            dfs_by_table[FACTS]
        )
        assert collect_sorted_rows(spark.table("v_global_cumulative_metrics")) == [
            (day(0), 5, 0, 0)
        ]
    assert store.read(RAW).isEmpty()


def test_raw_table_check_fails_for_non_string_counts(spark):
    raw_df = create_df(spark, RAW, [raw_row(1, confirmed="1")]).selectExpr(
        "_source_file", "int(confirmed) as confirmed"
    )
    assert ("raw_text_type", 1, False) in collect_sorted_rows(
        quality.check_raw_table(raw_df)
    )


def test_compacts_small_files_and_lists_old_folders_as_unused(store):
    for offset in range(3):
        append_rows(store, DIM_DATE, [{"full_date": day(offset)}])
    rows = collect_sorted_rows(store.read(DIM_DATE))
    folders = store.snapshot().folders(DIM_DATE)
    maintenance.run_maintenance(store, max_folders=3)
    assert store.unused_folders() == []
    maintenance.run_maintenance(store, max_folders=2)
    assert (
        collect_sorted_rows(store.read(DIM_DATE)) == rows
        and len(store.read(DIM_DATE).inputFiles()) == 1
    )
    assert store.unused_folders() == sorted(map(store.root.child, folders))
