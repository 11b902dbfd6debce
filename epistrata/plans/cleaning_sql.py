"""DuckDB SQL equivalents of the ``cleaning`` plans."""

from epistrata.plans.common_sql import (
    CLEANED_CTE,
    CONFORMED_SELECT_LIST,
    DEDUPLICATED_CTES,
    COUNT_COLUMNS,
    KEY,
    LANDING_CTES,
    select_cleaned,
    conformed,
    count,
    file_date,
    parse_number,
    location_join_condition,
    to_utc,
)
from epistrata.tables import COUNTS

_IS_VALID_ROW = "_source_file IS NOT NULL AND report_date IS NOT NULL AND country_region IS NOT NULL AND NOT excluded"
_IS_INVALID_COUNTRY = (
    "(country_region = '' OR country_region IN (SELECT raw_name FROM country_aliases))"
)

_INCOMING_CTES = f"""
{CLEANED_CTE},
batch AS (SELECT * FROM cleaned ANTI JOIN case_reports ON source_file = _source_file WHERE {_IS_VALID_ROW}),
winners AS ({conformed("batch")}),
incoming AS (SELECT * FROM winners WHERE NOT EXISTS (SELECT 1 FROM winners WHERE {_IS_INVALID_COUNTRY}))"""

CONFORMED_TABLE = f"WITH {CLEANED_CTE} {conformed('cleaned WHERE fault IS NULL')}"

CONFORMED_BATCH = f"WITH {_INCOMING_CTES} SELECT * FROM incoming"

MERGED_TABLE = f"""
WITH {_INCOMING_CTES}, {DEDUPLICATED_CTES},
matches AS (
    SELECT i.*, s.id AS stored_id,
        coalesce({file_date("s.source_file")} > {file_date("i.source_file")}, false) AS ignored
    FROM incoming i LEFT JOIN counted s ON s.report_date = i.report_date AND {location_join_condition("s", "i")}
)
SELECT {CONFORMED_SELECT_LIST}, if(stored_id IS NULL, 'inserted', 'updated') AS action, stored_id
FROM matches WHERE NOT ignored
UNION ALL
SELECT {CONFORMED_SELECT_LIST}, if(ignored, 'ignored', 'kept'), id
FROM counted LEFT JOIN (SELECT stored_id, ignored FROM matches) ON stored_id = id
WHERE ignored IS DISTINCT FROM false
"""

ALIAS_MAPPED_TABLE = f"""
WITH mapped AS (
    SELECT c.* REPLACE (coalesce(canonical_name, country_region) AS country_region),
        coalesce(canonical_name != raw_name, false) AS renamed
    FROM case_reports c LEFT JOIN country_aliases ON raw_name = country_region
)
SELECT * FROM mapped
WHERE country_region NOT IN (SELECT entity_name FROM excluded_entities)
QUALIFY id = max(id) OVER (PARTITION BY {KEY})
"""

DROPPED_ROWS = f"""
WITH {CLEANED_CTE},
ranked AS (SELECT *, if(fault IS NULL, max(row_id) OVER (PARTITION BY fault, {KEY}), NULL) AS winner FROM cleaned)
SELECT row_id, _source_file AS source_file, coalesce(fault, 'superseded') AS reason, winner AS winner_row_id
FROM ranked WHERE winner IS DISTINCT FROM row_id
"""

UNPROCESSED_FILES = f"""
SELECT _source_file AS source_file, count(*) AS raw_rows, {to_utc("min(_ingested_at)")} AS first_ingested_at
FROM raw_reports ANTI JOIN case_reports ON case_reports.source_file = _source_file
WHERE _source_file IS NOT NULL
GROUP BY _source_file ORDER BY _source_file
"""

REPORT_DATES = f"""
WITH {CLEANED_CTE}
SELECT row_id, report_date,
    CASE WHEN updated IS NOT NULL THEN 'update' WHEN filed IS NOT NULL THEN 'file' ELSE 'none' END AS date_source,
    (filed - report_date)::INTEGER AS lag_days
FROM cleaned
"""

COUNTRY_SPELLINGS = f"""
WITH {CLEANED_CTE}
SELECT spelling, country_region AS clean_name,
    CASE
        WHEN spelling IS NULL THEN 'missing'
        WHEN country_region = '' THEN 'blank'
        WHEN excluded THEN 'excluded'
        WHEN raw_name IS NOT NULL THEN 'mapped'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count
FROM cleaned GROUP BY ALL
"""

COERCIONS = f"""
WITH cells AS (
    SELECT _source_file AS source_file, unnest({list(COUNTS)}) AS column_name, unnest([{COUNT_COLUMNS}]) AS text
    FROM raw_reports
),
valued AS (SELECT *, {parse_number("text")} AS value FROM cells)
SELECT source_file, column_name,
    count(*) FILTER (text IS NULL) AS missing,
    count(*) FILTER (text IS NOT NULL AND value IS NULL) AS unreadable,
    count(*) FILTER (value < 0) AS negative,
    count(*) FILTER (value >= 2147483648) AS too_large,
    count(*) FILTER (value >= 0 AND value < 2147483648 AND value != trunc(value)) AS fractional,
    count(*) FILTER (value >= 0 AND value < 2147483648 AND value = trunc(value)) AS whole
FROM valued GROUP BY ALL
"""

INCONSISTENT_METRICS = f"""
WITH figures AS (
    SELECT row_id, {", ".join(f"{parse_number(column)} AS {column}" for column in (*COUNTS, "case_fatality_ratio"))}
    FROM raw_reports
)
SELECT row_id, 'active' AS figure, active AS published, confirmed - deaths - recovered AS expected
FROM figures WHERE round(abs(published - expected), 12) > 0.5
UNION ALL
SELECT row_id, 'case_fatality_ratio', case_fatality_ratio, 100 * deaths / nullif(confirmed, 0) AS expected
FROM figures WHERE confirmed > 0 AND round(abs(case_fatality_ratio - expected), 12) > 0.01
"""

STAGE_COUNTS = f"""
WITH {CLEANED_CTE},
stages (stage_no, stage, rows_left) AS (
    SELECT 1, 'raw', count(*) FROM cleaned
    UNION ALL SELECT 2, 'read', count(_source_file) FROM cleaned
    UNION ALL SELECT 3, 'countries', count(_source_file) FROM cleaned WHERE NOT excluded
    UNION ALL SELECT 4, 'essentials', count(*) FROM cleaned WHERE {_IS_VALID_ROW}
    UNION ALL SELECT 5, 'deduplicated', count(*) FROM (SELECT DISTINCT {KEY} FROM cleaned WHERE {_IS_VALID_ROW})
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_removed FROM stages
"""

VALIDATION_BY_FILE = f"""
WITH {CLEANED_CTE},
files AS (
    SELECT _source_file AS source_file, count(*) AS raw_rows,
        count(DISTINCT ({KEY})) FILTER ({_IS_VALID_ROW}) AS clean_rows,
        count(DISTINCT ({KEY})) FILTER ({_IS_VALID_ROW} AND {_IS_INVALID_COUNTRY}) AS bad_rows
    FROM cleaned WHERE _source_file IS NOT NULL GROUP BY _source_file
)
SELECT *, CASE WHEN bad_rows > 0 THEN 'fail' WHEN clean_rows = 0 THEN 'empty' ELSE 'pass' END AS verdict FROM files
"""

PROVINCE_TOTALS = f"""
WITH {CLEANED_CTE},
units AS (SELECT * FROM cleaned WHERE fault IS NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY {KEY}, admin2))
SELECT {KEY}, count(*) AS unit_count,
    {", ".join(f"sum({count(column, 'BIGINT')})::BIGINT AS {column}" for column in COUNTS)}
FROM units GROUP BY {KEY}
"""

REVISIONS = f"""
WITH {CLEANED_CTE}
SELECT {KEY}, admin2,
    first({count("confirmed", "BIGINT")} ORDER BY row_id) AS first_confirmed,
    last({count("confirmed", "BIGINT")} ORDER BY row_id) AS final_confirmed,
    first(_source_file ORDER BY row_id) AS first_file,
    last(_source_file ORDER BY row_id) AS final_file,
    count(*) AS row_count
FROM cleaned WHERE fault IS NULL
GROUP BY {KEY}, admin2
HAVING first_confirmed != final_confirmed
"""

RELOAD_CHANGES = f"""
WITH {LANDING_CTES}, {CLEANED_CTE},
reloaded AS (
    SELECT * FROM raw_reports ANTI JOIN scheduled USING (_source_file)
    UNION ALL BY NAME SELECT * FROM scheduled SEMI JOIN raw_reports USING (_source_file)
),
recleaned AS ({select_cleaned("reloaded")}),
earlier AS ({conformed("cleaned WHERE fault IS NULL", "filed DESC NULLS LAST, row_id DESC")}),
later AS ({conformed("recleaned WHERE fault IS NULL", "filed DESC NULLS LAST, row_id DESC, line_no DESC")})
SELECT *, if(
    EXISTS (SELECT 1 FROM earlier e WHERE e.report_date = l.report_date AND {location_join_condition("e", "l")}),
    'updated', 'inserted'
) AS action
FROM (FROM later EXCEPT FROM earlier) l
UNION ALL
SELECT e.*, 'deleted' FROM earlier e ANTI JOIN later l ON e.report_date = l.report_date AND {location_join_condition("e", "l")}
"""

POINT_IN_TIME_TOTALS = f"""
WITH {CLEANED_CTE},
loads AS (SELECT *, {to_utc("_ingested_at")}::DATE AS loaded FROM cleaned WHERE fault IS NULL),
known AS (
    SELECT * FROM (SELECT DISTINCT report_date, loaded AS load_date FROM loads) JOIN loads USING (report_date)
    WHERE loaded <= load_date QUALIFY row_id = max(row_id) OVER (PARTITION BY load_date, {KEY})
),
totals AS (
    SELECT report_date, load_date, sum({count("confirmed")})::BIGINT AS cumulative_cases,
        sum({count("deaths")})::BIGINT AS cumulative_deaths, sum({count("recovered")})::BIGINT AS cumulative_recoveries,
        count(*) AS location_count
    FROM known GROUP BY ALL
)
SELECT *, cumulative_cases - lag(cumulative_cases) OVER (PARTITION BY report_date ORDER BY load_date) AS cases_change
FROM totals
"""
