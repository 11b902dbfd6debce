"""SQL fragments shared by the DuckDB queries, written for readability rather than performance or scale."""

from epistrata.functions.csv_text import NULL_MARKERS
from epistrata.tables import COUNTS, HEADER_COLUMNS, REPORT_COLUMNS

LOCATION_KEY = "country_region, province_state"
KEY = f"report_date, {LOCATION_KEY}"
COUNT_COLUMNS = ", ".join(COUNTS)
CONFORMED_SELECT_LIST = f"{KEY}, {COUNT_COLUMNS}, lat, long_, source_file"
FACT_SELECT_LIST = f"report_date AS full_date, {LOCATION_KEY}, {COUNT_COLUMNS}, new_confirmed, new_deaths, moving_avg_7d"
SERIES_WINDOW = f"PARTITION BY {LOCATION_KEY} ORDER BY report_date"


def file_date(file_name: str) -> str:
    pattern = r"\d\d-\d\d-\d{4}\.csv"
    return f"CASE WHEN regexp_full_match({file_name}, '{pattern}') THEN try_strptime({file_name}, '%m-%d-%Y.csv')::DATE END"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def strip(expr: str) -> str:
    whitespace_pattern = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def parse_number(expr: str, data_type: str = "DOUBLE") -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN trim({expr})::{data_type} END"


def count(expr: str, data_type: str = "INTEGER") -> str:
    return f"trunc(greatest({parse_number(expr)}, 0))::{data_type}"


def location_join_condition(left_alias: str, right_alias: str) -> str:
    return (
        f"{left_alias}.country_region = {right_alias}.country_region"
        f" AND {left_alias}.province_state IS NOT DISTINCT FROM {right_alias}.province_state"
    )


def mean_coordinate(column: str) -> str:
    sum_microdegrees = f"sum({column} * 1000000)::HUGEINT"
    rounded_mean = f"sign({sum_microdegrees}) * ((2 * abs({sum_microdegrees}) + count({column})) // (2 * count({column})))"
    return f"(({rounded_mean})::BIGINT * 0.000001)::DECIMAL(9, 6)"


def moving_average_7d(column: str, window: str, precision: int = 12) -> str:
    return f"round(avg({column}) OVER ({window} ROWS 6 PRECEDING), 2)::DECIMAL({precision}, 2)"


def select_with_increases(relation: str) -> str:
    return f"""
    SELECT *,
        greatest(confirmed - lag(confirmed) OVER ({SERIES_WINDOW}), 0) AS new_confirmed,
        greatest(deaths - lag(deaths) OVER ({SERIES_WINDOW}), 0) AS new_deaths
    FROM {relation}"""


def select_with_measures(relation: str) -> str:
    return f"SELECT *, {moving_average_7d('new_confirmed', SERIES_WINDOW)} AS moving_avg_7d FROM ({select_with_increases(relation)})"


def select_cleaned(relation: str) -> str:
    """Build a query that coalesces legacy columns, resolves dates and countries, and adds any rejection reason."""
    return rf"""
    WITH folded AS (
        SELECT * REPLACE (
                coalesce(province_state, province_state_v1) AS province_state,
                coalesce(country_region, country_region_v1) AS country_region,
                coalesce(last_update, last_update_v1) AS last_update,
                coalesce(lat, latitude_v1) AS lat,
                coalesce(long_, longitude_v1) AS long_
            )
        FROM {relation}
    ),
    parsed AS (
        SELECT *,
            country_region AS spelling,
            {strip("country_region")} AS stripped,
            {file_date("_source_file")} AS filed,
            CASE
                WHEN regexp_full_match(last_update, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
                    THEN try_strptime(last_update, '%m/%d/%Y %H:%M')
                WHEN regexp_full_match(last_update, '\d\d?/\d\d?/\d\d \d\d?:\d\d')
                    THEN try_strptime(regexp_replace(last_update, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
                WHEN regexp_full_match(last_update, '\d\d?/\d\d?/\d{{4}}')
                    THEN try_strptime(last_update, '%m/%d/%Y')
                WHEN regexp_full_match(last_update, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
                    THEN try_strptime(replace(last_update, 'T', ' '), '%Y-%m-%d %H:%M:%S')
            END::DATE AS updated
        FROM folded
    ),
    named AS (
        SELECT * REPLACE (coalesce(canonical_name, stripped) AS country_region),
            coalesce(updated, filed) AS report_date,
            entity_name IS NOT NULL AS excluded
        FROM parsed
        LEFT JOIN country_aliases ON raw_name = stripped
        LEFT JOIN excluded_entities ON entity_name = coalesce(canonical_name, stripped)
    )
    SELECT *,
        CASE
            WHEN _source_file IS NULL THEN 'no_file'
            WHEN report_date IS NULL THEN 'no_date'
            WHEN country_region IS NULL THEN 'no_country'
            WHEN country_region = '' THEN 'blank_country'
            WHEN excluded THEN 'excluded'
        END AS fault
    FROM named"""


def conformed(relation: str, order_by: str = "row_id DESC") -> str:
    """Build a query that casts and deduplicates cleaned rows, keeping the first row per key according to ``order_by``."""
    return f"""
    SELECT {KEY}, {", ".join(f"{count(column)} AS {column}" for column in COUNTS)},
        {parse_number("lat", "DECIMAL(9, 6)")} AS lat, {parse_number("long_", "DECIMAL(9, 6)")} AS long_,
        _source_file AS source_file
    FROM {relation}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by}) = 1"""


def _split_csv_fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    )"""


DEDUPLICATED_CTES = f"""
counted AS (SELECT * FROM case_reports QUALIFY id = max(id) OVER (PARTITION BY {KEY})),
facts AS ({select_with_measures("counted")})"""

CLEANED_CTE = f"cleaned AS ({select_cleaned('raw_reports')})"

SCHEDULE_CTE = """
schedule AS (
    SELECT day::DATE AS file_date, strftime(day, '%m-%d-%Y.csv') AS file_name
    FROM generate_series(DATE '2020-01-22', DATE '2023-03-09', INTERVAL 1 DAY) AS days(day)
)"""

LANDING_CTES = rf"""
{SCHEDULE_CTE},
headers AS (
    SELECT file_name,
        regexp_replace(header_line, '^\x{{FEFF}}', '') AS layout,
        {_split_csv_fields("layout")} AS names,
        list_transform(names, lambda name: (MAP {HEADER_COLUMNS})[name]) AS targets
    FROM landing_files
    WHERE http_status = 200 AND header_line IS NOT NULL
),
records AS (
    SELECT *,
        row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
        list_transform({_split_csv_fields("line_text")}, lambda value: if(value IN {NULL_MARKERS}, NULL, value)) AS fields
    FROM landing_lines
    WHERE line_text != ''
),
verdicts AS (
    SELECT file_name,
        CASE
            WHEN any_value(http_status) != 200 THEN 'missing'
            WHEN count(header_line) = 0 OR count(line_id) = 0 THEN 'empty'
            WHEN bool_or(len(fields) > len(names)) THEN 'malformed'
            WHEN bool_or(list_unique(targets) != len(names)) THEN 'bad_header'
            ELSE 'ok'
        END AS status
    FROM landing_files LEFT JOIN headers USING (file_name) LEFT JOIN records USING (file_name)
    GROUP BY file_name
),
landed AS (
    SELECT file_name AS _source_file, line_no,
        {", ".join(f"fields[list_position(targets, '{column}')] AS {column}" for column in REPORT_COLUMNS)}
    FROM records JOIN headers USING (file_name) JOIN verdicts USING (file_name)
    WHERE status = 'ok'
),
scheduled AS (SELECT * FROM landed WHERE _source_file IN (SELECT file_name FROM schedule))"""
