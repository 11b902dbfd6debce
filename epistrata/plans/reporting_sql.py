"""DuckDB SQL equivalents of the ``reporting`` plans."""

from epistrata.plans.common_sql import (
    DEDUPLICATED_CTES,
    KEY,
    LOCATION_KEY,
    moving_average_7d,
    to_utc,
)
from epistrata.tables import COUNTS, REPORT_COLUMNS

_COUNT_TYPES = dict.fromkeys(COUNTS, "int")
_LOCATION_TYPES = {
    "country_region": "string",
    "province_state": "string",
    "lat": "decimal(9,6)",
    "long_": "decimal(9,6)",
}
_CALENDAR_TYPES = dict.fromkeys(
    ("year", "month", "day", "quarter", "week_number"), "smallint"
)

# Table name -> (source export, columns copied from it, added columns that stay null).
_EXPORT_SCHEMAS = {
    "raw_daily_reports": (
        "raw_reports",
        {"row_id": "bigint", "_ingested_at": "timestamp"}
        | dict.fromkeys(("_source_file", *REPORT_COLUMNS), "string"),
        {},
    ),
    "conformed_cases": (
        "case_reports",
        {"id": "bigint", "report_date": "date", "source_file": "string"}
        | _LOCATION_TYPES
        | _COUNT_TYPES,
        {},
    ),
    "dim_date": (
        "loaded_dates",
        {"date_id": "bigint", "full_date": "date"},
        _CALENDAR_TYPES | {"month_name": "string", "day_of_week": "string"},
    ),
    "dim_location": (
        "loaded_locations",
        {"location_id": "bigint"} | _LOCATION_TYPES,
        {},
    ),
    "fact_cases": (
        "loaded_facts",
        dict.fromkeys(("cases_id", "date_id", "location_id"), "bigint") | _COUNT_TYPES,
        {"new_confirmed": "int", "new_deaths": "int", "moving_avg_7d": "decimal(12,2)"},
    ),
}

CATALOG = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,"
    f" count(*) - count({column if column in copied_columns else 'NULL'}) AS null_count FROM {export}"
    for table, (export, copied_columns, added_columns) in _EXPORT_SCHEMAS.items()
    for column, data_type in (copied_columns | added_columns).items()
)

_LOCATION_ID_WINDOW = "PARTITION BY location_id ORDER BY full_date"

LAYER_OVERVIEW = f"""
WITH rises AS (
    SELECT *, greatest(confirmed - lag(confirmed) OVER ({_LOCATION_ID_WINDOW}), 0) AS rise
    FROM loaded_facts JOIN loaded_dates USING (date_id)
),
sums (day, figure, value) AS (
    SELECT {to_utc("_ingested_at")}::DATE, 'raw_rows', 1 FROM raw_reports
    UNION ALL SELECT report_date, 'conformed_rows', 1 FROM case_reports
    UNION ALL SELECT full_date, if(province_state IS NULL, 'country_facts', 'province_facts'), 1
        FROM rises JOIN loaded_locations USING (location_id)
    UNION ALL SELECT full_date, 'new_cases', rise FROM rises
),
peaks (day, figure, value) AS (
    SELECT full_date, 'cumulative_cases', sum(confirmed)::BIGINT FROM rises GROUP BY full_date
    UNION ALL SELECT full_date, 'moving_avg_7d', {moving_average_7d("rise", _LOCATION_ID_WINDOW)} FROM rises
)
SELECT date_trunc('month', day)::DATE AS period_start, figure, sum(value)::DECIMAL(22, 2) AS value
FROM sums GROUP BY ALL
UNION ALL
SELECT date_trunc('month', day)::DATE, figure, max(value)::DECIMAL(22, 2) FROM peaks GROUP BY ALL
"""

DAILY_CASES = f"""
WITH {DEDUPLICATED_CTES}
SELECT report_date AS full_date, sum(new_confirmed)::BIGINT AS new_cases FROM facts GROUP BY ALL ORDER BY full_date
"""

CUMULATIVE_TOTALS = """
SELECT full_date, sum(confirmed)::BIGINT AS cumulative_cases, sum(deaths)::BIGINT AS cumulative_deaths,
    sum(recovered)::BIGINT AS cumulative_recoveries
FROM loaded_facts JOIN loaded_dates USING (date_id) GROUP BY ALL ORDER BY full_date
"""

FACT_AVERAGES = f"WITH {DEDUPLICATED_CTES} SELECT report_date AS full_date, new_confirmed, moving_avg_7d FROM facts"

WORLDWIDE_AVERAGE = f"""
SELECT *, {moving_average_7d("new_cases", "ORDER BY full_date", 22)} AS moving_avg_7d FROM ({DAILY_CASES})
"""

CHART_POINTS = f"""
WITH {DEDUPLICATED_CTES},
points (chart, series, full_date, value) AS (
    SELECT 'moving_average', 'moving_avg_7d', report_date, moving_avg_7d FROM facts
    UNION ALL SELECT 'daily', 'new_cases', report_date, sum(new_confirmed)::BIGINT FROM facts GROUP BY ALL
    UNION ALL SELECT 'cumulative', 'cumulative_cases', report_date, sum(confirmed)::BIGINT FROM facts GROUP BY ALL
    UNION ALL SELECT 'cumulative', 'cumulative_deaths', report_date, sum(deaths)::BIGINT FROM facts GROUP BY ALL
    UNION ALL SELECT 'cumulative', 'cumulative_recoveries', report_date, sum(recovered)::BIGINT FROM facts GROUP BY ALL
)
SELECT * REPLACE (value::DECIMAL(22, 2) AS value) FROM points
"""


def _select_with_violations(
    export: str, id_column: str, key: str, survivor_agg: str, check_expr: str = "NULL"
) -> str:
    return f"""
    SELECT '{export}' AS table_name, {id_column} AS refused_id,
        coalesce(fault, if({id_column} = {survivor_agg}({id_column}) OVER (PARTITION BY fault, {key}), NULL, 'unique'))
        AS violation
    FROM (SELECT *, ({check_expr})::VARCHAR AS fault FROM {export})"""


_ORPHAN_CHECK = """
    if(date_id IN (SELECT refused_id FROM dates WHERE violation IS NULL)
        AND location_id IN (SELECT refused_id FROM locations WHERE violation IS NULL), NULL, 'foreign_key')"""

REJECTED_ROWS = f"""
WITH dates AS ({_select_with_violations("loaded_dates", "date_id", "full_date", "min")}),
locations AS ({_select_with_violations("loaded_locations", "location_id", LOCATION_KEY, "min")}),
judged AS (
    FROM dates UNION ALL FROM locations
    UNION ALL {_select_with_violations("raw_reports", "row_id", "row_id", "max", "if(_source_file IS NULL, 'not_null', NULL)")}
    UNION ALL {_select_with_violations("case_reports", "id", KEY, "max", "if(source_file IS NULL, 'not_null', NULL)")}
    UNION ALL {_select_with_violations("loaded_facts", "cases_id", "date_id, location_id", "max", _ORPHAN_CHECK)}
)
FROM judged WHERE violation IS NOT NULL
"""

PUBLISHED_NAMES = f"""
WITH {DEDUPLICATED_CTES},
names (layer, object_name, row_count, case_total) AS (
    SELECT 'bronze', 'raw_daily_reports', count(*), NULL FROM raw_reports
    UNION ALL SELECT 'silver', 'conformed_cases', count(*), coalesce(sum(confirmed), 0) FROM case_reports
    UNION ALL SELECT 'gold', 'dim_date', count(DISTINCT report_date), NULL FROM facts
    UNION ALL SELECT 'gold', 'dim_location', count(DISTINCT ({LOCATION_KEY})), NULL FROM facts
    UNION ALL SELECT 'gold', 'fact_cases', count(*), coalesce(sum(confirmed), 0) FROM facts
    UNION ALL SELECT 'gold', 'v_moving_avg_7d', count(*), coalesce(sum(new_confirmed), 0) FROM facts
    UNION ALL SELECT 'gold', 'v_global_daily_cases', count(DISTINCT report_date), coalesce(sum(new_confirmed), 0)
        FROM facts
    UNION ALL SELECT 'gold', 'v_global_cumulative_metrics', count(DISTINCT report_date), coalesce(sum(confirmed), 0)
        FROM facts
)
SELECT * REPLACE (case_total::BIGINT AS case_total) FROM names
"""
