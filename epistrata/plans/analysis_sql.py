"""DuckDB SQL equivalents of the ``analysis`` plans that can be expressed in SQL."""

from epistrata.plans.common_sql import (
    DEDUPLICATED_CTES,
    LOCATION_KEY,
    SERIES_WINDOW,
    moving_average_7d,
    location_join_condition,
)

DOWNWARD_CORRECTIONS = f"WITH {DEDUPLICATED_CTES}" + "\nUNION ALL".join(
    f"""
    SELECT {LOCATION_KEY}, report_date, '{measure}' AS measure, lag(report_date) OVER ({SERIES_WINDOW}) AS previous_date,
        lag({measure}) OVER ({SERIES_WINDOW}) AS previous_value, {measure} AS value, previous_value::BIGINT - value AS fall
    FROM counted QUALIFY fall > 0""" for measure in ("confirmed", "deaths", "recovered")
)

DISCONTINUED_COUNTS = f"WITH {DEDUPLICATED_CTES}" + "\nUNION ALL".join(
    f"""
    SELECT {LOCATION_KEY}, '{measure}' AS measure, report_date AS last_given, {measure} AS last_value,
        count(*) OVER later AS reports_since
    FROM counted WINDOW later AS ({SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    QUALIFY {measure} > 0 AND max({measure}) OVER later <= 0 AND reports_since >= 7"""
    for measure in ("confirmed", "deaths", "recovered")
)

REPORTING_GAPS = f"""
WITH {DEDUPLICATED_CTES}
SELECT {LOCATION_KEY}, lag(report_date) OVER ({SERIES_WINDOW}) + 1 AS gap_start, report_date - 1 AS gap_end,
    (report_date - gap_start)::INTEGER AS missing_days, new_confirmed::BIGINT AS cases_after_gap
FROM facts QUALIFY missing_days > 0
"""

SPIKES = f"""
WITH {DEDUPLICATED_CTES}
SELECT {LOCATION_KEY}, report_date, new_confirmed, (median(new_confirmed) OVER earlier)::DECIMAL(12, 1) AS baseline
FROM facts WINDOW earlier AS ({SERIES_WINDOW} ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 14 AND new_confirmed >= 100 AND new_confirmed > 5 * baseline
"""

COORDINATE_VERSIONS = f"""
WITH {DEDUPLICATED_CTES},
moves AS (
    SELECT *, [lat, long_] IS DISTINCT FROM lag([lat, long_]) OVER ({SERIES_WINDOW}) AS moved
    FROM counted WHERE lat IS NOT NULL AND long_ IS NOT NULL
),
numbered AS (SELECT *, (sum(moved::INTEGER) OVER ({SERIES_WINDOW}))::INTEGER AS version_no FROM moves)
SELECT {LOCATION_KEY}, version_no, lat, long_, min(report_date) AS valid_from,
    lead(min(report_date)) OVER (PARTITION BY {LOCATION_KEY} ORDER BY version_no) AS valid_to, count(*) AS report_count
FROM numbered GROUP BY {LOCATION_KEY}, version_no, lat, long_
"""

WEEKLY_GROWTH = f"""
WITH {DEDUPLICATED_CTES},
weeks AS (
    SELECT country_region, date_trunc('week', report_date)::DATE AS week_start, sum(new_confirmed)::BIGINT AS new_cases,
        sum(new_deaths)::BIGINT AS new_deaths, count(DISTINCT ({LOCATION_KEY})) AS location_count
    FROM facts GROUP BY ALL
)
SELECT w.*, w.new_cases / nullif(b.new_cases, 0) AS growth
FROM weeks w LEFT JOIN weeks b ON b.country_region = w.country_region AND b.week_start = w.week_start - 7
"""

CALENDAR_ROLLUP = f"""
WITH {DEDUPLICATED_CTES}
SELECT country_region, year(report_date)::SMALLINT AS year, quarter(report_date)::SMALLINT AS quarter,
    month(report_date)::SMALLINT AS month, sum(new_confirmed)::BIGINT AS new_cases,
    sum(new_deaths)::BIGINT AS new_deaths, count(DISTINCT ({LOCATION_KEY})) AS location_count
FROM facts GROUP BY ROLLUP (country_region), ROLLUP (year, quarter, month) HAVING count(*) > 0
"""

TOP_LOCATIONS = f"""
WITH {DEDUPLICATED_CTES}
SELECT report_date,
    row_number() OVER (PARTITION BY report_date ORDER BY moving_avg_7d DESC, {LOCATION_KEY} NULLS FIRST)::INTEGER AS position,
    {LOCATION_KEY}, moving_avg_7d
FROM facts QUALIFY position <= 10
"""

LOCATION_SUMMARY = f"""
WITH {DEDUPLICATED_CTES},
places AS (
    SELECT {LOCATION_KEY}, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS report_count,
        last(confirmed ORDER BY report_date) AS confirmed, last(deaths ORDER BY report_date) AS deaths,
        max(moving_avg_7d) AS peak_avg, first(report_date ORDER BY moving_avg_7d DESC, report_date) AS peak_date
    FROM facts GROUP BY {LOCATION_KEY}
)
SELECT * EXCLUDE (peak_avg, peak_date), if(confirmed > 0, deaths / confirmed, NULL) AS fatality_ratio,
    peak_avg, peak_date
FROM places
"""

CARRIED_FORWARD_TOTALS = f"""
WITH {DEDUPLICATED_CTES},
spans AS (
    SELECT *, coalesce(lead(report_date) OVER ({SERIES_WINDOW}) - 1, max(report_date) OVER ()) AS last_day FROM counted
),
days AS (SELECT *, unnest(generate_series(report_date, last_day, INTERVAL 1 DAY))::DATE AS full_date FROM spans)
SELECT full_date, sum(confirmed)::BIGINT AS cumulative_cases, sum(deaths)::BIGINT AS cumulative_deaths,
    sum(recovered)::BIGINT AS cumulative_recoveries, count(*) AS known_locations,
    count(*) FILTER (full_date = report_date) AS reporting_locations
FROM days GROUP BY full_date
"""

NEW_CASES_BY_MONTH = f"""
WITH {DEDUPLICATED_CTES}
SELECT date_trunc('month', report_date)::DATE AS month_start, list_sort(list(new_confirmed)) AS new_cases
FROM facts GROUP BY ALL
"""

_DAILY_WINDOW = f"PARTITION BY {LOCATION_KEY} ORDER BY full_date"

CALENDAR_AVERAGE = f"""
WITH {DEDUPLICATED_CTES},
days AS (
    SELECT {LOCATION_KEY}, unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM counted GROUP BY {LOCATION_KEY}
),
matched AS (
    SELECT d.*, c.id IS NOT NULL AS reported, c.confirmed
    FROM days d LEFT JOIN counted c ON report_date = full_date AND {location_join_condition("c", "d")}
),
filled AS (SELECT * REPLACE (last_value(confirmed IGNORE NULLS) OVER ({_DAILY_WINDOW}) AS confirmed) FROM matched),
rises AS (SELECT *, greatest(confirmed - lag(confirmed) OVER ({_DAILY_WINDOW}), 0) AS new_confirmed FROM filled)
SELECT *, {moving_average_7d("new_confirmed", _DAILY_WINDOW)} AS calendar_avg_7d FROM rises
"""

WAVES = f"""
WITH {DEDUPLICATED_CTES},
levels AS (
    SELECT *, moving_avg_7d > 0 AND 2 * moving_avg_7d >= max(moving_avg_7d) OVER (PARTITION BY {LOCATION_KEY}) AS high,
        row_number() OVER ({SERIES_WINDOW}) AS place
    FROM facts
),
runs AS (SELECT *, place - row_number() OVER ({SERIES_WINDOW}) AS run FROM levels WHERE high)
SELECT {LOCATION_KEY}, min(report_date) AS start_date, max(report_date) AS end_date, count(*) AS report_count,
    sum(new_confirmed)::BIGINT AS new_cases, max(moving_avg_7d) AS peak_avg
FROM runs GROUP BY {LOCATION_KEY}, run HAVING count(*) >= 7
"""

SMOOTHED_CASES = f"""
WITH {DEDUPLICATED_CTES}
SELECT {LOCATION_KEY}, report_date, new_confirmed,
    list_reduce(list(new_confirmed::DOUBLE) OVER ({SERIES_WINDOW}), lambda level, cases: 0.75 * level + 0.25 * cases)
        AS smoothed
FROM facts
"""

GROWTH_RATES = f"""
WITH {DEDUPLICATED_CTES}
SELECT {LOCATION_KEY}, date_trunc('month', report_date)::DATE AS month_start, count(*) AS report_count,
    regr_slope(ln(1 + moving_avg_7d), day(report_date) - 1) AS growth_rate,
    regr_intercept(ln(1 + moving_avg_7d), day(report_date) - 1) AS intercept,
    if(growth_rate > 0.001, ln(2) / growth_rate, NULL) AS doubling_days
FROM facts GROUP BY {LOCATION_KEY}, month_start HAVING count(*) >= 7
"""

DEATH_LAGS = f"""
WITH {DEDUPLICATED_CTES},
days AS (
    SELECT country_region, report_date, sum(new_confirmed) AS cases, sum(new_deaths) AS deaths FROM facts GROUP BY ALL
)
SELECT d.country_region, (d.report_date - c.report_date)::INTEGER AS lag_days, count(*) AS pair_count,
    corr(c.cases, d.deaths) AS correlation, sum(c.cases * d.deaths) / sum(c.cases * c.cases) AS deaths_per_case
FROM days d JOIN days c ON c.country_region = d.country_region AND d.report_date - c.report_date BETWEEN 0 AND 28
GROUP BY d.country_region, lag_days
HAVING count(*) >= 30 AND count(DISTINCT c.cases) > 1 AND count(DISTINCT d.deaths) > 1
QUALIFY row_number() OVER (PARTITION BY d.country_region ORDER BY round(correlation, 9) DESC, lag_days) = 1
"""
