from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from epistrata.jobs import gold, maintenance
from epistrata.jobs.gold import GoldReport
from epistrata.operators import star
from epistrata.plans import modelling, modelling_sql
from epistrata.sources.data_folder import EXPORT_NAMES, DataFolder
from epistrata.tables import (
    CONFORMED,
    DIM_DATE,
    DIM_LOCATION,
    FACTS,
    LAYER_TABLES,
    LOCATION,
    STAR_TABLES,
)
from tests.support import (
    assert_matches_sql,
    case_row,
    compute_expected_facts,
    append_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    collect_star_facts,
)


def assert_unique_id_per_key(df, id_column, *key_columns, above=0):
    pairs = set(collect_sorted_rows(df, id_column, *key_columns))
    ids = {pair[0] for pair in pairs}
    assert len(pairs) == len(ids) == len({pair[1:] for pair in pairs})
    assert min(ids) > above


def get_max_value(column, table, data_dir):
    return run_sql(f"SELECT max({column}) FROM {table}", data_dir)[0][0].as_py()


def null_where(df, condition, column):
    return df.withColumn(column, F.when(~F.expr(condition), F.col(column)))


def test_full_load(spark, data_dir):
    result = modelling.gold_full_load(spark, data_dir)
    assert_matches_sql(
        result.drop("cases_id", *FACTS.key), modelling_sql.FULL_LOAD_FACTS, data_dir
    )
    assert_unique_id_per_key(result, "date_id", "full_date")
    assert_unique_id_per_key(result, "location_id", *LOCATION)
    assert_unique_id_per_key(result, "cases_id", "full_date", *LOCATION)


def test_incremental_load(spark, data_dir):
    result = modelling.gold_incremental_load(spark, data_dir)
    masked_df = null_where(result, "new_location", "location_id").drop("date_id")
    assert_matches_sql(masked_df, modelling_sql.INCREMENTAL_FACTS, data_dir)
    assert_unique_id_per_key(
        result,
        "date_id",
        "full_date",
        above=get_max_value("date_id", "loaded_dates", data_dir),
    )
    max_location_id = get_max_value("location_id", "loaded_locations", data_dir)
    assert_unique_id_per_key(
        result.filter("new_location"), "location_id", *LOCATION, above=max_location_id
    )


def validate_and_mask_new_ids(df, data_dir):
    """Assert that each date and location has a unique ID, then null out IDs above the stored maximum."""
    for table in (DIM_DATE, DIM_LOCATION):
        assert_unique_id_per_key(df, table.id, *table.key)
        df = null_where(
            df,
            f"{table.id} > {get_max_value(table.id, EXPORT_NAMES[table], data_dir)}",
            table.id,
        )
    return df


def test_catch_up_after_merge(spark, data_dir):
    result = validate_and_mask_new_ids(
        modelling.gold_catch_up(spark, data_dir), data_dir
    )
    assert_matches_sql(result, modelling_sql.CATCH_UP_FACTS, data_dir)


def test_aliases_propagate_to_star_schema(spark, data_dir):
    result = validate_and_mask_new_ids(
        modelling.propagate_country_aliases(spark, data_dir), data_dir
    )
    assert_matches_sql(
        null_where(result, "new_fact", "cases_id"),
        modelling_sql.ALIAS_MAPPED_FACTS,
        data_dir,
    )
    assert_unique_id_per_key(result, "cases_id", "full_date", *LOCATION)


def test_fact_upsert(spark, data_dir):
    result = modelling.fact_upsert(spark, data_dir)
    assert_matches_sql(
        null_where(result, "action = 'inserted'", "cases_id"),
        modelling_sql.UPSERTED_FACTS,
        data_dir,
    )
    assert_unique_id_per_key(result, "cases_id", *FACTS.key)


def test_date_dimension(spark, data_dir):
    result = modelling.load_dim_date(spark, data_dir)
    assert_matches_sql(
        null_where(result, "is_new", "date_id"), modelling_sql.DATE_DIMENSION, data_dir
    )
    max_date_id = get_max_value("date_id", "loaded_dates", data_dir)
    assert_unique_id_per_key(
        result.filter("is_new"), "date_id", "full_date", above=max_date_id
    )


def test_location_dimension(spark, data_dir):
    result = modelling.load_dim_location(spark, data_dir)
    assert_matches_sql(
        null_where(result, "is_new", "location_id"),
        modelling_sql.LOCATION_DIMENSION,
        data_dir,
    )
    max_location_id = get_max_value("location_id", "loaded_locations", data_dir)
    assert_unique_id_per_key(
        result.filter("is_new"), "location_id", *LOCATION, above=max_location_id
    )


@pytest.mark.parametrize(
    "job",
    [
        gold.load_new_dates,
        gold.refresh_affected,
        gold.load_dates,
        gold.load_locations,
        maintenance.drop_earlier_loads,
    ],
)
def test_rerun_commits_nothing(spark, awkward_dir, job):
    store = DataFolder(spark, awkward_dir).scratch_store(*LAYER_TABLES)
    job(store)
    job(store)
    assert store.snapshot().version == 2


def test_fact_upsert_is_idempotent(spark, awkward_dir):
    store = DataFolder(spark, awkward_dir).scratch_store(CONFORMED, *STAR_TABLES)
    gold.recompute_facts(store)
    first_run_rows = collect_sorted_rows(store.read(FACTS))
    gold.recompute_facts(store)
    assert collect_sorted_rows(store.read(FACTS)) == first_run_rows


def test_location_keeps_history_and_id_after_long_reporting_gap(store):
    old_rows = [case_row(offset + 1, offset, offset**2) for offset in range(10)]
    new_rows = [case_row(20, 900, 500), case_row(21, 900, 7, province="")]
    append_rows(store, CONFORMED, old_rows)
    gold.load_new_dates(store)
    append_rows(store, CONFORMED, new_rows)
    assert gold.load_new_dates(store) == GoldReport(
        dates_added=1, locations_added=1, facts_computed=2
    )
    assert collect_star_facts(store) == compute_expected_facts(old_rows + new_rows)


def test_dimensions_and_facts_commit_atomically(store, monkeypatch):
    append_rows(store, CONFORMED, [case_row(1, 0, 5)])
    gold.load_all(store)
    append_rows(store, CONFORMED, [case_row(2, 1, 5, "Borvia")])

    def raise_os_error(*args):
        raise OSError("stopped")

    monkeypatch.setattr(star, "with_dimension_ids", raise_os_error)
    with pytest.raises(OSError, match="stopped"):
        gold.load_new_dates(store)
    assert [store.read(table).count() for table in (DIM_DATE, DIM_LOCATION, FACTS)] == [
        1,
        1,
        1,
    ]


def test_mean_coordinate_avoids_double_rounding(spark):
    reports = spark.range(20_001).selectExpr(
        "'Aland' as country_region",
        "string(null) as province_state",
        "cast(if(id < 10000, 0.000001, 0) as decimal(9,6)) as lat",
        "cast(case id when 0 then -0.000001 when 1 then 0 end as decimal(9,6)) as long_",
    )
    locations = star.find_new_locations(reports, create_df(spark, DIM_LOCATION, []))
    assert collect_sorted_rows(locations, "lat", "long_") == [
        (Decimal(0), Decimal("-0.000001"))
    ]
