"""Tests for layer-qualified table names and constraint enforcement in migrated stores."""

import pytest

from epistrata.jobs import catalog, gold, migration
from epistrata.sources.store import MissingValueError, Store
from epistrata.tables import (
    CONFORMED,
    DIM_DATE,
    DIM_LOCATION,
    FACTS,
    LAYER_TABLES,
    RAW,
    REJECTED_ROWS,
)
from tests.support import (
    case_row,
    day,
    append_rows,
    create_df,
    raw_row,
    collect_sorted_rows,
)


def test_published_tables_and_views_reflect_later_loads(spark, tmp_path):
    store = Store(spark, tmp_path / "a `store`, here")
    catalog.publish_schemas(store)
    assert spark.sql("SELECT * FROM gold.v_moving_avg_7d").isEmpty()

    reopened_store = Store(spark, store.root.path)
    append_rows(reopened_store, CONFORMED, [case_row(1, 0, 5), case_row(2, 90, 8)])
    gold.catch_up(reopened_store)
    assert spark.sql("SELECT * FROM gold.v_global_daily_cases").collect() == [
        (day(0), 0),
        (day(90), 3),
    ]
    assert collect_sorted_rows(spark.table("gold.fact_cases")) == collect_sorted_rows(
        store.read(FACTS)
    )
    for name, view in catalog.define_views(store.snapshot()).items():
        published_df = spark.table(f"gold.{name}")
        assert (published_df.dtypes, collect_sorted_rows(published_df)) == (
            view.dtypes,
            collect_sorted_rows(view),
        )


def test_migration_loads_or_rejects_every_row_and_keeps_constraints_enforced(
    spark, store
):
    def fact_row(cases_id, location_id):
        return case_row(0, 0, 5) | {
            "cases_id": cases_id,
            "date_id": 1,
            "location_id": location_id,
        }

    rows_by_table = {
        RAW: [raw_row(1), raw_row(2, None)],
        CONFORMED: [case_row(1, 0, 5), case_row(2, 0, 6), case_row(3, 0, None)],
        DIM_DATE: [{"date_id": date_id, "full_date": day(0)} for date_id in (1, 2)],
        DIM_LOCATION: [
            {"location_id": location_id, "country_region": "Aland"}
            for location_id in (1, 2)
        ],
        FACTS: [fact_row(1, 1), fact_row(2, 1), fact_row(3, 2), fact_row(4, None)],
    }
    migration.migrate(
        store,
        {
            table: (table.id, create_df(spark, table, rows))
            for table, rows in rows_by_table.items()
        },
    )
    assert [
        collect_sorted_rows(store.read(table), table.id) for table in LAYER_TABLES
    ] == [[(n,)] for n in (1, 2, 1, 1, 2)]
    assert collect_sorted_rows(store.read(REJECTED_ROWS).drop("row_values")) == [
        ("cases_id", 1, "unique"),
        ("cases_id", 3, "foreign_key"),
        ("cases_id", 4, "not_null"),
        ("date_id", 2, "unique"),
        ("id", 1, "unique"),
        ("id", 3, "not_null"),
        ("location_id", 2, "unique"),
        ("row_id", 2, "not_null"),
    ]
    assert (
        '"confirmed":null'
        in store.read(REJECTED_ROWS)
        .filter("table_name = 'id' and refused_id = 3")
        .first()[-1]
    )
    with pytest.raises(MissingValueError, match="source_file"):
        append_rows(store, CONFORMED, [case_row(9, 1, 5, source_file=None)])
    assert store.snapshot().version == 1
