"""DuckDB SQL equivalents of the ``ingestion`` plans."""

from epistrata.plans.common_sql import LANDING_CTES, SCHEDULE_CTE, file_date, to_utc

BACKFILLED_ROWS = f"WITH {LANDING_CTES} SELECT * FROM scheduled"

RESUMED_ROWS = f"""
WITH {LANDING_CTES}
SELECT * FROM scheduled
WHERE {file_date("_source_file")}
    > (SELECT coalesce(max({file_date("_source_file")}), DATE '2020-01-21') FROM raw_reports)
"""

CATCH_UP_ROWS = f"WITH {LANDING_CTES} SELECT * FROM scheduled ANTI JOIN raw_reports USING (_source_file)"

FILE_MANIFEST = f"""
WITH {LANDING_CTES}
SELECT file_date, file_name, coalesce(status, 'missing') AS status,
    (SELECT count(*) FROM records WHERE records.file_name = schedule.file_name) AS record_count,
    {to_utc("fetched_at")} AS fetched_at,
    EXISTS (SELECT 1 FROM raw_reports WHERE _source_file = schedule.file_name) AS already_loaded
FROM schedule LEFT JOIN verdicts USING (file_name) LEFT JOIN landing_files USING (file_name)
"""

HEADER_LAYOUTS = f"""
WITH {LANDING_CTES}
SELECT layout, len(names)::INTEGER AS field_count,
    list_filter(names, lambda name, place: targets[place] IS NULL) AS unknown_names,
    min({file_date("file_name")}) AS first_date, max({file_date("file_name")}) AS last_date,
    count(DISTINCT file_name) AS file_count, count(line_id) AS record_count
FROM headers LEFT JOIN records USING (file_name)
GROUP BY layout, names, targets
"""

RAGGED_LINES = f"""
WITH {LANDING_CTES}
SELECT line_id, file_name, line_text, len(fields)::INTEGER AS field_count, len(names)::INTEGER AS header_fields,
    if(len(fields) > len(names), 'long', 'short') AS kind
FROM records JOIN headers USING (file_name)
WHERE len(fields) != len(names)
"""

RESUME_CURSOR = f"""
WITH dated AS (SELECT _source_file, {file_date("_source_file")} AS day FROM raw_reports WHERE day IS NOT NULL),
cursors AS (
    SELECT coalesce(max(day) + 1, DATE '2020-01-22') AS resume_date,
        coalesce(arg_max(day, _source_file) + 1, DATE '2020-01-22') AS text_resume_date
    FROM dated
)
SELECT *, (SELECT count(*) FROM dated WHERE day >= text_resume_date) AS rows_at_risk FROM cursors
"""

MISSING_RANGES = f"""
WITH {SCHEDULE_CTE},
missing AS (
    SELECT file_date, file_date - row_number() OVER (ORDER BY file_date)::INTEGER AS run
    FROM schedule ANTI JOIN raw_reports ON _source_file = file_name
)
SELECT min(file_date) AS first_date, max(file_date) AS last_date, count(*)::INTEGER AS day_count
FROM missing GROUP BY run
"""

LATEST_LOAD_ROWS = f"""
SELECT * REPLACE ({to_utc("_ingested_at")} AS _ingested_at) FROM raw_reports
QUALIFY _source_file IS NULL OR rank() OVER (PARTITION BY _source_file ORDER BY _ingested_at DESC) = 1
"""

REVISED_FILES = f"""
WITH {LANDING_CTES},
delivered AS (SELECT * EXCLUDE (line_no) FROM landed),
loaded AS (SELECT * EXCLUDE (row_id, _ingested_at) FROM ({LATEST_LOAD_ROWS})),
tagged (file_name, tag) AS (
    SELECT _source_file, 'loaded' FROM loaded
    UNION ALL SELECT _source_file, 'delivered' FROM delivered
    UNION ALL SELECT _source_file, 'added' FROM (FROM delivered EXCEPT ALL FROM loaded)
    UNION ALL SELECT _source_file, 'withdrawn' FROM (FROM loaded EXCEPT ALL FROM delivered)
)
SELECT file_name, count(*) FILTER (tag = 'loaded') AS loaded_records,
    count(*) FILTER (tag = 'delivered') AS delivered_records, count(*) FILTER (tag = 'added') AS added,
    count(*) FILTER (tag = 'withdrawn') AS withdrawn, status
FROM tagged JOIN verdicts USING (file_name) WHERE status != 'missing'
GROUP BY file_name, status HAVING loaded_records > 0 AND added + withdrawn > 0
"""
