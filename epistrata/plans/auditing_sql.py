"""The results of ``auditing``, stated in DuckDB SQL. Where a run estimates, the statement gives the exact figure."""

from epistrata.plans.common_sql import (
    DEDUPLICATED_CTES,
    COUNT_COLUMNS,
    KEY,
    LOCATION_KEY,
    file_date,
    location_join_condition,
    strip,
)
from epistrata.tables import REPORT_COLUMNS

DUPLICATE_KEYS = f"""
SELECT {KEY}, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
    count(DISTINCT ({COUNT_COLUMNS})) > 1 AS conflicting
FROM case_reports GROUP BY {KEY} HAVING count(*) > 1
"""

ACCEPTANCE_TESTS = f"""
WITH {DEDUPLICATED_CTES},
tests (test_name, observed) AS (
    SELECT 'raw_volume', count(*) FROM raw_reports
    UNION ALL SELECT 'raw_lineage', count(*) - count(_source_file) FROM raw_reports
    UNION ALL SELECT 'raw_text_type', (typeof(max(confirmed)) != 'VARCHAR')::INTEGER FROM raw_reports
    UNION ALL SELECT 'negative_counts', count(*) FILTER (least(confirmed, deaths) < 0) FROM case_reports
    UNION ALL SELECT 'null_dates', count(*) - count(report_date) FROM case_reports
    UNION ALL SELECT 'alias_names', count(*) FROM case_reports JOIN country_aliases ON raw_name = country_region
    UNION ALL SELECT 'date_range', if(min(report_date) = '2020-01-22' AND max(report_date) = '2023-03-09', 0, 1)
        FROM case_reports
    UNION ALL SELECT 'duplicate_keys', count(*) FROM ({DUPLICATE_KEYS})
    UNION ALL SELECT 'orphan_dates', count(*) FROM loaded_facts ANTI JOIN loaded_dates USING (date_id)
    UNION ALL SELECT 'missing_average', count(*) - count(moving_avg_7d) FROM facts WHERE report_date > '2020-01-29'
    UNION ALL SELECT 'negative_new_cases', count(*) FILTER (new_confirmed < 0) FROM facts
)
SELECT *, if(test_name = 'raw_volume', observed > 1000000, observed = 0) AS passed FROM tests
"""

_VALIDATION_RULES = [
    *(
        (column, "null", f"{column} IS NULL")
        for column in ("report_date", "country_region", "province_state")
    ),
    *(
        (column, "null", f"{column} IS NULL")
        for column in ("confirmed", "deaths", "recovered", "source_file")
    ),
    *(
        (column, "negative", f"{column} < 0")
        for column in ("confirmed", "deaths", "recovered")
    ),
    ("country_region", "blank", f"{strip('country_region')} = ''"),
    (
        "country_region",
        "alias",
        "country_region IN (SELECT raw_name FROM country_aliases)",
    ),
]

VALIDATION_REPORT = "\nUNION ALL".join(f"""
    SELECT '{column}' AS column_name, '{rule}' AS rule, count(*) AS row_count,
        count(*) = 0 OR column_name = 'province_state' AS passed,
        coalesce(list_sort(list(DISTINCT country_region) FILTER ('{rule}' = 'alias')), []) AS names
    FROM case_reports WHERE {broken}""" for column, rule, broken in _VALIDATION_RULES)

# Each table with its id, its natural key and its other columns that must be filled.
_CONSTRAINTS = [
    ("case_reports", "id", KEY, f"report_date, country_region, {COUNT_COLUMNS}"),
    ("loaded_dates", "date_id", "full_date", "full_date"),
    ("loaded_locations", "location_id", LOCATION_KEY, "country_region"),
    (
        "loaded_facts",
        "cases_id",
        "date_id, location_id",
        f"date_id, location_id, {COUNT_COLUMNS}",
    ),
]


def _any_null(columns: str) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns.split(", "))


CONSTRAINT_VIOLATIONS = "\nUNION ALL".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) FILTER ({_any_null(f"{id_column}, {filled}")}) AS null_rows,
        (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {id_column} HAVING count(*) > 1)) AS repeated_ids,
        (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys,
        (SELECT count(*) FROM (SELECT 1 FROM {table} WHERE NOT ({_any_null(key)}) GROUP BY {key} HAVING count(*) > 1))
            AS repeated_keys_without_nulls
    FROM {table}""" for table, id_column, key, filled in _CONSTRAINTS)

ORPHAN_FACTS = """
SELECT cases_id, date_id, location_id,
    date_id NOT IN (SELECT date_id FROM loaded_dates) AS missing_date,
    location_id NOT IN (SELECT location_id FROM loaded_locations) AS missing_location
FROM loaded_facts WHERE date_id NOT IN (SELECT date_id FROM loaded_dates)
    OR location_id NOT IN (SELECT location_id FROM loaded_locations)
"""

STAR_DISCREPANCIES = f"""
WITH {DEDUPLICATED_CTES},
silver AS (SELECT *, [{COUNT_COLUMNS}] AS counts FROM counted WHERE report_date IN (SELECT full_date FROM loaded_dates)),
gold AS (
    SELECT full_date, {LOCATION_KEY}, count(*) AS facts, sum(confirmed) AS confirmed, max([{COUNT_COLUMNS}]) AS counts
    FROM loaded_facts JOIN loaded_dates USING (date_id) JOIN loaded_locations USING (location_id) GROUP BY ALL
)
SELECT coalesce(full_date, report_date) AS full_date,
    coalesce(s.country_region, g.country_region) AS country_region,
    coalesce(s.province_state, g.province_state) AS province_state,
    CASE
        WHEN g.facts IS NULL THEN 'missing'
        WHEN s.id IS NULL THEN 'surplus'
        WHEN g.facts > 1 THEN 'repeated'
        WHEN s.counts != g.counts THEN 'different'
    END AS problem,
    coalesce(g.facts, 0) AS fact_count, s.confirmed AS silver_confirmed, g.confirmed::BIGINT AS gold_confirmed
FROM silver s FULL JOIN gold g ON report_date = full_date AND {location_join_condition("s", "g")}
WHERE problem IS NOT NULL
"""

LAYER_FRESHNESS = f"""
WITH dated (layer, day) AS (
    SELECT 'landing', {file_date("file_name")} FROM landing_lines WHERE line_text != ''
    UNION ALL SELECT 'bronze', {file_date("_source_file")} FROM raw_reports
    UNION ALL SELECT 'silver', report_date FROM case_reports
    UNION ALL SELECT 'gold', full_date FROM loaded_facts JOIN loaded_dates USING (date_id)
)
SELECT layer, count(*) AS row_count, count(DISTINCT day) AS day_count, min(day) AS first_date, max(day) AS last_date,
    (max(max(day)) OVER () - max(day))::INTEGER AS days_behind
FROM dated WHERE day IS NOT NULL GROUP BY layer
"""

EXACT_REPORTING_UNITS = f"""
WITH units AS (
    SELECT {file_date("_source_file")} AS day,
        (coalesce(country_region, country_region_v1), coalesce(province_state, province_state_v1), admin2) AS unit
    FROM raw_reports WHERE day IS NOT NULL
)
SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, count(DISTINCT unit) AS unit_count
FROM units GROUP BY ROLLUP (year, month)
"""

EXACT_RAW_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{column}' AS column_name, count(*) - count({column}) AS null_count,"
    f" max(length({column}))::INTEGER AS max_length, count(DISTINCT {column}) AS distinct_count FROM raw_reports"
    for column in ("_source_file", *REPORT_COLUMNS)
)
