"""Store creation, profiling, acceptance tests and SQL access."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.countries import CountryRules
from epistrata.operators import marts, quality
from epistrata.operators.shaping import union_by_name, total
from epistrata.operators.star import Star
from epistrata.schedule import Schedule
from epistrata.sources.schemas import LAYERS, REPORTING_VIEWS
from epistrata.sources.store import SCHEMAS_PUBLISHED, Snapshot, Store
from epistrata.tables import (
    ALL_TABLES,
    CONFORMED,
    DIM_DATE,
    FACTS,
    LAYER_TABLES,
    RAW,
    Table,
)

# Case count column for each table or view that has one.
_CASE_COLUMNS = {
    CONFORMED.name: "confirmed",
    FACTS.name: "confirmed",
    marts.DAILY_CASES_VIEW: "new_cases",
    marts.CUMULATIVE_VIEW: "cumulative_cases",
    marts.MOVING_AVERAGE_VIEW: "new_confirmed",
}


def create_store(
    store: Store, seed_data: Mapping[Table, DataFrame] | None = None
) -> None:
    """Create or reset the store, load any seed data and register the reporting views.

    Schema columns missing from the seed data are set to null. Existing tables are dropped from the store, but their
    files remain on disk.
    """
    with store.transaction() as transaction:
        for table in ALL_TABLES:
            transaction.clear(table)
        transaction.marks = {
            key: 1 for key in transaction.marks if key == SCHEMAS_PUBLISHED
        }
        for table, df in (seed_data or {}).items():
            transaction.append(table, df)
    define_views(store.snapshot())


def define_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Register the three reporting views on a snapshot of the star schema."""
    return marts.define_views(snapshot.read(FACTS), snapshot.read(DIM_DATE))


def publish_schemas(store: Store) -> None:
    """Make names such as ``gold.v_global_daily_cases`` resolve in Spark's catalog, now and after every later commit.

    A catalog shows one store at a time. With a shared metastore, other applications see the names too.
    """
    if SCHEMAS_PUBLISHED in store.snapshot().marks:
        store.define_schemas()
    with store.transaction() as transaction:
        transaction.marks[SCHEMAS_PUBLISHED] = 1


def describe_schemas(spark: SparkSession) -> DataFrame:
    """Return the row count and case total for each published table and view."""
    qualified_names = [(layer, table.name) for table, layer in LAYERS.items()]
    qualified_names += [(LAYERS[FACTS], view) for view in REPORTING_VIEWS]
    return union_by_name(
        spark.table(f"{layer}.{name}").agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("object_name"),
            F.count("*").alias("row_count"),
            (
                total(_CASE_COLUMNS[name])
                if name in _CASE_COLUMNS
                else F.lit(None).cast("bigint")
            ).alias("case_total"),
        )
        for layer, name in qualified_names
    )


def read_all_tables(snapshot: Snapshot) -> dict[Table, DataFrame]:
    """Read the five layer tables, plus any audit and summary tables that exist."""
    return {
        table: snapshot.read(table)
        for table in ALL_TABLES
        if table in LAYER_TABLES or snapshot.has(table)
    }


def run_sql(
    spark: SparkSession,
    tables: Mapping[Table, DataFrame],
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query on the given tables and the reporting views, registered under their unqualified names.

    ``:name`` placeholders are bound to values from ``parameters``, never interpolated. Lists are bound as arrays, e.g.
    ``array_contains(:files, source_file)``.
    """
    for table, df in tables.items():
        df.createOrReplaceTempView(table.name)
    marts.define_views(tables[FACTS], tables[DIM_DATE])
    return spark.sql(query, args=dict(parameters or {}))


def run_acceptance_tests(
    snapshot: Snapshot,
    rules: CountryRules,
    schedule: Schedule,
    min_raw_rows: int = quality.MIN_RAW_ROWS,
) -> DataFrame:
    """Run the eleven acceptance tests against the stored bronze, silver and gold layers."""
    star = Star.of(snapshot)
    return union_by_name(
        [
            quality.check_raw_table(snapshot.read(RAW), min_raw_rows),
            quality.check_conformed_table(
                snapshot.read(CONFORMED), rules.aliases, schedule
            ),
            quality.check_star_schema(
                star, marts.fact_averages(star.facts, star.dates), schedule
            ),
        ]
    )


def profile_tables(snapshot: Snapshot) -> DataFrame:
    """Return the data type, row count and null count per column of the five layer tables, scanning each table once."""
    return union_by_name(
        _profile_table(table.name, snapshot.read(table)) for table in LAYER_TABLES
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    stats_df = df.selectExpr(
        *(
            f"struct('{data_type}' as data_type, count(*) as row_count, count_if({column} is null) as null_count)"
            f" as {column}"
            for column, data_type in df.dtypes
        )
    )
    unpivoted_df = stats_df.unpivot([], df.columns, "column_name", "figures")
    return unpivoted_df.select(
        F.lit(table_name).alias("table_name"), "column_name", "figures.*"
    )
