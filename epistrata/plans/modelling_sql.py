"""DuckDB SQL equivalents of the ``modelling`` plans. Surrogate keys generated by a load are omitted or null."""

from epistrata.plans.cleaning_sql import MERGED_TABLE, ALIAS_MAPPED_TABLE
from epistrata.plans.common_sql import (
    CONFORMED_SELECT_LIST,
    DEDUPLICATED_CTES,
    FACT_SELECT_LIST,
    COUNT_COLUMNS,
    KEY,
    LANDING_CTES,
    LOCATION_KEY,
    SERIES_WINDOW,
    moving_average_7d,
    select_cleaned,
    conformed,
    file_date,
    select_with_increases,
    mean_coordinate,
    select_with_measures,
    location_join_condition,
)

_IS_NEW = "report_date NOT IN (SELECT full_date FROM loaded_dates)"
_LOOKBACK_START = f"(SELECT min(report_date) - 7 FROM counted WHERE {_IS_NEW})"
_MEAN_COORDINATES = (
    f"{mean_coordinate('lat')} AS mean_lat, {mean_coordinate('long_')} AS mean_long"
)

_DIMENSION_LOOKUP_CTE = f"""
keyed AS (
    SELECT f.*,
        (SELECT min(date_id) FROM loaded_dates WHERE full_date = report_date) AS date_id,
        (SELECT min(location_id) FROM loaded_locations l WHERE {location_join_condition("l", "f")}) AS location_id
    FROM facts f
)"""

_KEYED_FACTS_CTES = f"{DEDUPLICATED_CTES}, {_DIMENSION_LOOKUP_CTE}"

_VALIDATED_CTE = """
passed AS (
    SELECT * FROM cleaned ANTI JOIN (SELECT _source_file FROM cleaned WHERE stripped = '') USING (_source_file)
    WHERE fault IS NULL
)"""

FACTS_FROM_FILES = f"""
WITH {LANDING_CTES},
cleaned AS ({select_cleaned("scheduled")}),
{_VALIDATED_CTE},
reports AS ({conformed("passed", "filed DESC, line_no DESC")})
SELECT {FACT_SELECT_LIST} FROM ({select_with_measures("reports")})
"""

FACTS_AFTER_RESTART = f"""
WITH {LANDING_CTES},
all_raw AS (
    SELECT * FROM raw_reports UNION ALL BY NAME SELECT * FROM scheduled ANTI JOIN raw_reports USING (_source_file)
),
pending AS (SELECT * FROM all_raw ANTI JOIN case_reports ON source_file = _source_file),
cleaned AS ({select_cleaned("pending")}),
{_VALIDATED_CTE},
incoming AS ({conformed("passed", "row_id DESC NULLS FIRST, filed DESC, line_no DESC")}),
reports AS (
    SELECT {CONFORMED_SELECT_LIST} FROM (SELECT * FROM case_reports UNION ALL BY NAME SELECT * FROM incoming)
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY id DESC NULLS FIRST) = 1
)
SELECT {FACT_SELECT_LIST} FROM ({select_with_measures("reports")}) WHERE {_IS_NEW}
"""

FACTS_AFTER_NEXT_DAY = f"""
WITH {LANDING_CTES}, {DEDUPLICATED_CTES},
due AS (
    SELECT * FROM landed WHERE {file_date("_source_file")}
        = (SELECT coalesce(max({file_date("source_file")}) + 1, DATE '2020-01-22') FROM case_reports)
),
cleaned AS ({select_cleaned("due")}),
{_VALIDATED_CTE},
reports AS (
    SELECT {CONFORMED_SELECT_LIST} FROM (FROM case_reports UNION ALL BY NAME ({conformed("passed", "line_no DESC")}))
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY id DESC NULLS FIRST) = 1
),
later AS (SELECT {FACT_SELECT_LIST} FROM ({select_with_measures("reports")})),
earlier AS (SELECT {FACT_SELECT_LIST} FROM facts)
SELECT l.*,
    CASE WHEN e.full_date IS NULL THEN 'added' WHEN l IS DISTINCT FROM e THEN 'revised' ELSE 'kept' END AS action
FROM later l LEFT JOIN earlier e ON l.full_date = e.full_date AND {location_join_condition("l", "e")}
"""

_RELEASED_VALUES = (
    f"{KEY}, {COUNT_COLUMNS}, lat, long_, new_confirmed, new_deaths, moving_avg_7d"
)

RELEASED_RECORDS = f"""
WITH {LANDING_CTES},
cleaned AS ({select_cleaned("scheduled")}),
flagged AS (SELECT *, count_if(stripped = '') OVER (PARTITION BY _source_file) > 0 AS held FROM cleaned),
outcomes AS (
    SELECT *,
        CASE
            WHEN stripped = '' THEN 'quarantined'
            WHEN fault IS NOT NULL THEN 'dropped'
            WHEN row_number() OVER (rivals ORDER BY filed DESC, line_no DESC) > 1 THEN 'superseded'
            WHEN bool_and(held) OVER rivals THEN 'inserted'
            ELSE 'updated'
        END AS outcome
    FROM flagged WINDOW rivals AS (PARTITION BY fault, {KEY}) QUALIFY held
),
reports AS ({conformed("cleaned WHERE fault IS NULL", "filed DESC, line_no DESC")})
SELECT _source_file AS source_file, line_no, outcome, f.*
FROM outcomes o LEFT JOIN (SELECT {_RELEASED_VALUES} FROM ({select_with_measures("reports")})) f
    ON if(outcome IN ('inserted', 'updated'), o.report_date, NULL) = f.report_date AND {location_join_condition("o", "f")}
"""

CATCH_UP_FACTS = f"""
WITH facts AS ({select_with_measures(f"({MERGED_TABLE})")}), {_DIMENSION_LOOKUP_CTE},
caused AS (
    SELECT *,
        CASE WHEN date_id IS NULL THEN 'new_date' WHEN action IN ('inserted', 'updated') THEN 'merged' END AS cause
    FROM keyed
)
SELECT {FACT_SELECT_LIST}, coalesce(cause, 'follows') AS reason, date_id, location_id FROM caused
QUALIFY count(cause) OVER ({SERIES_WINDOW} ROWS 7 PRECEDING) > 0
"""

ALIAS_MAPPED_FACTS = f"""
WITH facts AS ({select_with_measures(f"({ALIAS_MAPPED_TABLE})")}), {_DIMENSION_LOOKUP_CTE}
SELECT {FACT_SELECT_LIST}, cases_id IS NULL AS new_fact, cases_id, date_id, location_id
FROM keyed LEFT JOIN (SELECT cases_id, date_id, location_id FROM loaded_facts) USING (date_id, location_id)
"""

FULL_LOAD_FACTS = f"""
WITH {DEDUPLICATED_CTES}, places AS (SELECT {LOCATION_KEY}, {_MEAN_COORDINATES} FROM counted GROUP BY {LOCATION_KEY})
SELECT {FACT_SELECT_LIST}, mean_lat AS lat, mean_long AS long_
FROM (SELECT f.*, mean_lat, mean_long FROM facts f JOIN places p ON {location_join_condition("f", "p")})
"""

INCREMENTAL_FACTS = f"""
WITH {_KEYED_FACTS_CTES}
SELECT {FACT_SELECT_LIST}, location_id IS NULL AS new_location, location_id FROM keyed WHERE date_id IS NULL
"""

AFFECTED_FACTS = f"""
WITH {_KEYED_FACTS_CTES},
compared AS (
    SELECT keyed.*, cases_id IS NULL AS changed
    FROM keyed LEFT JOIN loaded_facts USING (date_id, location_id, {COUNT_COLUMNS})
)
SELECT {FACT_SELECT_LIST}, if(changed, 'changed', 'follows') AS reason FROM compared
QUALIFY bool_or(changed) OVER ({SERIES_WINDOW} ROWS 7 PRECEDING)
"""

UPSERTED_FACTS = f"""
WITH {_KEYED_FACTS_CTES}, incoming AS (SELECT * FROM keyed WHERE date_id IS NOT NULL AND location_id IS NOT NULL)
SELECT date_id, location_id, cases_id,
    coalesce(i.confirmed, s.confirmed) AS confirmed, coalesce(i.deaths, s.deaths) AS deaths,
    coalesce(i.recovered, s.recovered) AS recovered, coalesce(s.active, i.active) AS active,
    new_confirmed, new_deaths, moving_avg_7d,
    CASE WHEN i.id IS NULL THEN 'kept' WHEN cases_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM loaded_facts s FULL JOIN incoming i USING (date_id, location_id)
"""

DATE_DIMENSION = """
WITH dates AS (SELECT full_date FROM loaded_dates UNION SELECT report_date FROM case_reports)
SELECT full_date, date_id,
    year(full_date)::SMALLINT AS year, month(full_date)::SMALLINT AS month, day(full_date)::SMALLINT AS day,
    quarter(full_date)::SMALLINT AS quarter, rpad(monthname(full_date), 9, ' ') AS month_name,
    week(full_date)::SMALLINT AS week_number, rpad(dayname(full_date), 9, ' ') AS day_of_week,
    date_id IS NULL AS is_new
FROM dates LEFT JOIN loaded_dates USING (full_date)
"""

LOCATION_DIMENSION = f"""
WITH {DEDUPLICATED_CTES}
SELECT {LOCATION_KEY}, location_id, lat, long_, false AS is_new FROM loaded_locations
QUALIFY location_id = min(location_id) OVER (PARTITION BY {LOCATION_KEY})
UNION ALL
SELECT {LOCATION_KEY}, NULL, {_MEAN_COORDINATES}, true
FROM counted c ANTI JOIN loaded_locations l ON {location_join_condition("c", "l")}
WHERE {_IS_NEW} GROUP BY {LOCATION_KEY}
"""

MERGED_LOCATION_FACTS = f"""
WITH survivors AS (SELECT location_id, min(location_id) OVER (PARTITION BY {LOCATION_KEY}) AS survivor FROM loaded_locations),
moved AS (
    SELECT date_id, coalesce(survivor, location_id) AS location_id, cases_id, {COUNT_COLUMNS}
    FROM loaded_facts LEFT JOIN survivors USING (location_id)
)
SELECT *, count(*) OVER same AS merged_rows FROM moved
WINDOW same AS (PARTITION BY date_id, location_id)
QUALIFY cases_id = max(cases_id) OVER same
"""

_LOCATION_ID_WINDOW = "PARTITION BY location_id, full_date IS NULL ORDER BY full_date"

FACTS_WITH_DERIVED_MEASURES = f"""
WITH rises AS (
    SELECT *,
        if(full_date IS NULL, NULL, greatest(confirmed - lag(confirmed) OVER ({_LOCATION_ID_WINDOW}), 0)) AS new_confirmed,
        if(full_date IS NULL, NULL, greatest(deaths - lag(deaths) OVER ({_LOCATION_ID_WINDOW}), 0)) AS new_deaths
    FROM loaded_facts LEFT JOIN loaded_dates USING (date_id)
)
SELECT * EXCLUDE (full_date), {moving_average_7d("new_confirmed", _LOCATION_ID_WINDOW)} AS moving_avg_7d FROM rises
"""

PENDING_DATES = f"""
SELECT report_date, count(*) AS row_count, EXISTS (SELECT 1 FROM loaded_dates WHERE full_date > report_date) AS is_hole
FROM case_reports WHERE {_IS_NEW} GROUP BY report_date ORDER BY report_date
"""

BATCH_WINDOW_FACTS = f"""
WITH {DEDUPLICATED_CTES},
recent AS ({select_with_increases("counted")} WHERE report_date >= {_LOOKBACK_START}),
batch AS (SELECT *, {moving_average_7d("new_confirmed", SERIES_WINDOW)} AS moving_avg_7d FROM recent WHERE {_IS_NEW})
SELECT {FACT_SELECT_LIST} FROM batch
"""

LOOKBACK_ROWS = f"""
WITH {DEDUPLICATED_CTES},
earlier AS (
    SELECT * FROM counted c
    WHERE report_date < (SELECT min(report_date) FROM counted n WHERE {location_join_condition("c", "n")} AND {_IS_NEW})
)
SELECT {LOCATION_KEY}, report_date, confirmed, deaths, row_number() OVER ({SERIES_WINDOW} DESC)::INTEGER AS rows_back,
    report_date >= {_LOOKBACK_START} AS within_lookback
FROM earlier QUALIFY rows_back <= 7
"""
