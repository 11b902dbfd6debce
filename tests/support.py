"""Helpers for building small tables and for comparing results."""

import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from epistrata.operators.star import FACT_COLUMNS, Star
from epistrata.tables import COUNTS

EXPORTS = (
    "landing_files",
    "landing_lines",
    "raw_reports",
    "case_reports",
    "loaded_dates",
    "loaded_locations",
    "loaded_facts",
    "country_aliases",
    "excluded_entities",
)
BASE_DATE = date(2021, 3, 1)


def day(offset):
    return BASE_DATE + timedelta(days=offset)


def file_name_for_day(offset):
    return f"{day(offset):%m-%d-%Y}.csv"


def raw_row(row_id, file="03-01-2021.csv", **columns):
    return {
        "row_id": row_id,
        "_source_file": file,
        "_ingested_at": datetime(2021, 3, 2, 5, tzinfo=UTC),
    } | columns


def case_row(
    row_id,
    offset,
    confirmed,
    country="Aland",
    province=None,
    point=(None, None),
    **columns,
):
    lat, long = (
        None if degrees is None else Decimal(f"{degrees:.6f}") for degrees in point
    )
    return {
        "id": row_id,
        "report_date": day(offset),
        "country_region": country,
        "province_state": province,
        "confirmed": confirmed,
        "deaths": 0,
        "recovered": 0,
        "active": 0,
        "lat": lat,
        "long_": long,
        "source_file": file_name_for_day(offset),
    } | columns


def arrow_table(table, rows):
    """Build an Arrow table from dict rows using the table's declared schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema.toNullable()))


def create_df(spark, table, rows):
    return spark.createDataFrame(arrow_table(table, rows))


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def append_rows(store, table, rows):
    """Append dict rows to a table in the store."""
    with store.transaction() as transaction:
        transaction.append(table, create_df(store.spark, table, rows))


def collect_star_facts(store):
    return collect_sorted_rows(Star.of(store.snapshot()).joined(), *FACT_COLUMNS)


def compute_expected_facts(cases):
    """Compute the expected fact rows from conformed dict rows, in the same order as ``collect_star_facts``."""
    reports_by_location = defaultdict(dict)
    for row in sorted(cases, key=lambda row: row["id"]):
        reports_by_location[row["country_region"], row["province_state"]][
            row["report_date"]
        ] = row
    facts = []
    for location, reports in reports_by_location.items():
        previous_row, recent_new_cases = None, []
        for report_date, row in sorted(reports.items()):
            new_cases, new_deaths = (
                max(row[name] - (previous_row or row)[name], 0)
                for name in ("confirmed", "deaths")
            )
            previous_row, recent_new_cases = row, [*recent_new_cases[-6:], new_cases]
            moving_avg = (
                Decimal(sum(recent_new_cases)) / len(recent_new_cases)
            ).quantize(Decimal("0.01"), ROUND_HALF_UP)
            facts.append(
                (
                    report_date,
                    *location,
                    *(row[name] for name in COUNTS),
                    new_cases,
                    new_deaths,
                    moving_avg,
                )
            )
    return sorted(facts, key=_nulls_first)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in EXPORTS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match the DuckDB result, comparing doubles with a tolerance."""
    expected = run_sql(sql, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sorted_rows(table):
    rows = zip(
        *(map(_to_naive_utc, column.to_pylist()) for column in table.columns),
        strict=True,
    )
    return sorted(rows, key=_nulls_first)


def _nulls_first(row):
    return [(value is not None, value) for value in row]


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
