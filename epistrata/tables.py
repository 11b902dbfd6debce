"""Table definitions for the bronze, silver and gold layers: schemas, keys and partitioning."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
COORDINATE = DecimalType(9, 6)
AVERAGE = DecimalType(12, 2)

LOCATION = ("country_region", "province_state")
REPORT_KEY = ("report_date", *LOCATION)
COUNTS = ("confirmed", "deaths", "recovered", "active")
COORDINATES = ("lat", "long_")
MEASURES = ("new_confirmed", "new_deaths", "moving_avg_7d")

# Maps every CSV header name that the publisher has used to its raw column.
HEADER_COLUMNS = {
    "Province/State": "province_state_v1",
    "Country/Region": "country_region_v1",
    "Last Update": "last_update_v1",
    "Latitude": "latitude_v1",
    "Longitude": "longitude_v1",
    "FIPS": "fips",
    "Admin2": "admin2",
    "Province_State": "province_state",
    "Country_Region": "country_region",
    "Last_Update": "last_update",
    "Lat": "lat",
    "Long_": "long_",
    "Active": "active",
    "Combined_Key": "combined_key",
    "Incident_Rate": "incident_rate",
    "Incidence_Rate": "incident_rate",
    "Case_Fatality_Ratio": "case_fatality_ratio",
    "Case-Fatality_Ratio": "case_fatality_ratio",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
    "Recovered": "recovered",
}
REPORT_COLUMNS = tuple(dict.fromkeys(HEADER_COLUMNS.values()))


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``key`` is the natural key and ``id`` the surrogate key. The jobs keep them unique and ``operators.quality``
    validates them; the store enforces the schema's NOT NULL constraints. ``day`` is the column that holds a row's
    date or an integer day number; if it is set, the table is partitioned by day range. ``lineage`` is the column
    that holds a row's source file name.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    id: str | None = None
    day: str | None = None
    lineage: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def required(self, with_lineage: bool = False) -> list[str]:
        """Return the columns that must not be null."""
        non_nullable = [field.name for field in self.schema if not field.nullable]
        return (
            [*non_nullable, self.lineage]
            if with_lineage and self.lineage
            else non_nullable
        )


def _required(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type, nullable=False) for name in names]


def _optional(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _schema(*field_groups: list[StructField]) -> StructType:
    return StructType([field for group in field_groups for field in group])


# Bronze: raw source records, stored as strings.

RAW = Table(
    "raw_daily_reports",
    _schema(
        _required(BIGINT, "row_id"),
        _optional(TEXT, "_source_file"),
        _required(TIMESTAMP, "_ingested_at"),
        _optional(TEXT, *REPORT_COLUMNS),
    ),
    id="row_id",
    lineage="_source_file",
)

INGEST_LOG = Table(
    "ingest_log",
    _schema(
        _required(TEXT, "file_name", "status"),
        _required(BIGINT, "record_count"),
        _optional(BIGINT, "first_row_id"),
        _required(TIMESTAMP, "logged_at"),
    ),
    key=("file_name", "status", "first_row_id"),
)

FILE_MANIFEST = Table(
    "file_manifest",
    _schema(
        _required(DATE, "file_date"),
        _required(TEXT, "file_name", "status"),
        _required(BIGINT, "record_count"),
        _optional(TIMESTAMP, "fetched_at"),
        _required(BOOLEAN, "already_loaded"),
    ),
    key=("file_date",),
)

# Silver: one typed row per date and location.

CONFORMED = Table(
    "conformed_cases",
    _schema(
        _required(BIGINT, "id"),
        _required(DATE, "report_date"),
        _required(TEXT, "country_region"),
        _optional(TEXT, "province_state"),
        _required(INT, *COUNTS),
        _optional(COORDINATE, *COORDINATES),
        _optional(TEXT, "source_file"),
    ),
    key=REPORT_KEY,
    id="id",
    day="report_date",
    lineage="source_file",
)

PROCESSED_FILES = Table(
    "processed_files",
    _schema(_required(TEXT, "source_file"), _required(BOOLEAN, "held_back")),
    key=("source_file",),
)

QUARANTINE = Table(
    "quarantined_rows",
    _schema(
        RAW.schema.fields, _required(TEXT, "reason"), _optional(BIGINT, "winner_row_id")
    ),
    key=("row_id",),
)

RELOAD_CHANGES = Table(
    "reload_changes",
    _schema(CONFORMED.schema.fields[1:], _required(TEXT, "action")),
    key=REPORT_KEY,
)

REJECTED_ROWS = Table(
    "refused_rows",
    _schema(
        _required(TEXT, "table_name"),
        _optional(BIGINT, "refused_id"),
        _required(TEXT, "violation", "row_values"),
    ),
    key=("table_name", "refused_id"),
)

# Gold: the star schema.

DIM_DATE = Table(
    "dim_date",
    _schema(
        _required(BIGINT, "date_id"),
        _required(DATE, "full_date"),
        _optional(SMALLINT, "year", "month", "day", "quarter"),
        _optional(TEXT, "month_name"),
        _optional(SMALLINT, "week_number"),
        _optional(TEXT, "day_of_week"),
    ),
    key=("full_date",),
    id="date_id",
)

DIM_LOCATION = Table(
    "dim_location",
    _schema(
        _required(BIGINT, "location_id"),
        _required(TEXT, "country_region"),
        _optional(TEXT, "province_state"),
        _optional(COORDINATE, *COORDINATES),
    ),
    key=LOCATION,
    id="location_id",
)

FACTS = Table(
    "fact_cases",
    _schema(
        _required(BIGINT, "cases_id", "date_id", "location_id"),
        _required(INT, *COUNTS),
        _optional(INT, "new_confirmed", "new_deaths"),
        _optional(AVERAGE, "moving_avg_7d"),
    ),
    key=("date_id", "location_id"),
    id="cases_id",
    day="date_id",
)

# The last conformed rows of each location's time series before the history cutoff; see ``jobs.history``.
SERIES_TAILS = Table("series_tails", CONFORMED.schema, key=REPORT_KEY)

# Dashboard tables maintained by the streaming jobs.

CURRENT_REPORTS = Table(
    "current_reports",
    _schema(
        [CONFORMED.schema[column] for column in ("id", *REPORT_KEY, *COUNTS)],
        _required(BIGINT, "bucket"),
    ),
    key=LOCATION,
    day="bucket",
)

COUNTRY_TOTALS = Table(
    "country_totals",
    _schema(
        _required(TEXT, "country_region"),
        _required(BIGINT, *COUNTS, "location_count"),
        _required(DATE, "last_date"),
    ),
    key=("country_region",),
)

LOAD_MONITOR = Table(
    "load_monitor",
    _schema(
        _required(DATE, "load_date"),
        _required(
            BIGINT,
            "row_count",
            "file_count",
            "no_file_rows",
            "no_country_rows",
            "late_rows",
        ),
    ),
    key=("load_date",),
)

STAR_TABLES = (DIM_DATE, DIM_LOCATION, FACTS)
LAYER_TABLES = (RAW, CONFORMED, *STAR_TABLES)
AUDIT_TABLES = (
    INGEST_LOG,
    FILE_MANIFEST,
    PROCESSED_FILES,
    QUARANTINE,
    RELOAD_CHANGES,
    REJECTED_ROWS,
)
DASHBOARD_TABLES = (CURRENT_REPORTS, COUNTRY_TOTALS, LOAD_MONITOR)
ALL_TABLES = (*LAYER_TABLES, SERIES_TAILS, *AUDIT_TABLES, *DASHBOARD_TABLES)
