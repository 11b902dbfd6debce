"""DuckDB SQL equivalents of the final ``streams`` outputs. See ``cleaning_sql`` for the conformed table."""

from epistrata.plans.common_sql import (
    DEDUPLICATED_CTES,
    FACT_SELECT_LIST,
    LANDING_CTES,
    LOCATION_KEY,
    file_date,
    to_utc,
)
from epistrata.tables import COUNTS

LANDED_ROWS = f"WITH {LANDING_CTES} SELECT * EXCLUDE (line_no) FROM landed"

ALL_FACTS = f"WITH {DEDUPLICATED_CTES} SELECT {FACT_SELECT_LIST} FROM facts"

COUNTRY_TOTALS = f"""
WITH current AS (
    SELECT * FROM case_reports QUALIFY row_number() OVER (PARTITION BY {LOCATION_KEY} ORDER BY report_date DESC, id DESC) = 1
)
SELECT country_region, {", ".join(f"sum({column})::BIGINT AS {column}" for column in COUNTS)},
    count(*) AS location_count, max(report_date) AS last_date
FROM current GROUP BY country_region
"""

LOADS_BY_DAY = f"""
WITH loads AS (SELECT *, {to_utc("_ingested_at")}::DATE AS load_date FROM raw_reports)
SELECT load_date, count(*) AS row_count, count(DISTINCT _source_file) AS file_count,
    count(*) FILTER (_source_file IS NULL) AS no_file_rows,
    count(*) FILTER (country_region IS NULL AND country_region_v1 IS NULL) AS no_country_rows,
    count(*) FILTER ({file_date("_source_file")} < load_date - 1) AS late_rows
FROM loads GROUP BY load_date
"""
