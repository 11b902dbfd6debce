"""Register the bronze, silver and gold schemas in the Spark catalog, with a view over each table's data folders."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from epistrata.sources.files import literal_pattern
from epistrata.tables import CONFORMED, DIM_DATE, DIM_LOCATION, FACTS, RAW, Table

LAYERS = {
    RAW: "bronze",
    CONFORMED: "silver",
    DIM_DATE: "gold",
    DIM_LOCATION: "gold",
    FACTS: "gold",
}

_DATED_FACTS = f"gold.{FACTS.name} JOIN gold.{DIM_DATE.name} USING (date_id)"
REPORTING_VIEWS = {
    "v_global_daily_cases": f"""
        SELECT full_date, sum(new_confirmed) AS new_cases
        FROM {_DATED_FACTS} GROUP BY full_date ORDER BY full_date""",
    "v_global_cumulative_metrics": f"""
        SELECT full_date, sum(confirmed) AS cumulative_cases, sum(deaths) AS cumulative_deaths,
            sum(recovered) AS cumulative_recoveries
        FROM {_DATED_FACTS} GROUP BY full_date ORDER BY full_date""",
    "v_moving_avg_7d": f"SELECT full_date, new_confirmed, moving_avg_7d FROM {_DATED_FACTS}",
}


def define_schemas(spark: SparkSession, queries: Mapping[Table, str]) -> None:
    """Create or replace a view for each layer table from its query. Dimensions are registered before facts."""
    for layer in dict.fromkeys(LAYERS.values()):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    for table, layer in LAYERS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table.name} AS {queries[table]}")
    for name, query in REPORTING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW gold.{name} AS {query}")


def select_from_files(
    spark: SparkSession, table: Table, folder: str, names: Sequence[str]
) -> str:
    """Build SQL to read the Parquet paths ``names`` in ``folder`` with the table's schema. Missing columns are null."""
    pattern = f"{literal_pattern(folder)}/{{{','.join(map(literal_pattern, names))}}}"
    source = f"parquet.`{pattern.replace('`', '``')}`" if names else "range(0)"
    source_columns = spark.sql(f"SELECT * FROM {source}").columns
    dtypes = {column.name: column.dataType.simpleString() for column in table.schema}
    select_exprs = (
        f"CAST({name if name in source_columns else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in dtypes.items()
    )
    return f"SELECT {', '.join(select_exprs)} FROM {source}"


def references_layer(sql: str) -> bool:
    return (
        re.search(rf"\b({'|'.join(LAYERS.values())})`?\s*\.", sql, re.IGNORECASE)
        is not None
    )
