"""Date parsing for file names and last-update strings.

Strings are matched against regular expressions and then cast, rather than passed to a timestamp parser, so the
result does not depend on other rows, the session time zone or the time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r" (?:[01]?\d|2[0-3]):[0-5]\d"

# MM-DD-YYYY.csv
_FILE_NAME_PATTERN = rf"\A\d\d-\d\d-{_YEAR_PATTERN}\.csv\z"
# yyyy-MM-ddTHH:mm:ss and yyyy-MM-dd HH:mm:ss
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)
# M/d/yyyy H:mm and M/d/yyyy
_LONG_YEAR_DATE_PATTERN = rf"\A(\d\d?)/(\d\d?)/({_YEAR_PATTERN})(?:{_TIME_PATTERN})?\z"
# M/d/yy H:mm
_SHORT_YEAR_DATE_PATTERN = rf"\A(\d\d?)/(\d\d?)/(\d\d){_TIME_PATTERN}\z"


def file_date(name: Column) -> Column:
    """Parse the date from a ``MM-DD-YYYY.csv`` file name. Return null if the format or date is invalid."""
    date_str = F.concat_ws("-", F.substring(name, 7, 4), F.substring(name, 1, 5))
    return F.when(name.rlike(_FILE_NAME_PATTERN), date_str).try_cast("date")


def update_date(text: Column) -> Column:
    """Parse the date from a last-update string. Return null for an unknown format or an invalid date or time."""
    date_str = (
        F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), F.substring(text, 1, 10))
        .when(
            text.rlike(_LONG_YEAR_DATE_PATTERN),
            F.regexp_replace(text, _LONG_YEAR_DATE_PATTERN, "$3-$1-$2"),
        )
        .when(
            text.rlike(_SHORT_YEAR_DATE_PATTERN),
            F.regexp_replace(text, _SHORT_YEAR_DATE_PATTERN, "20$3-$1-$2"),
        )
    )
    return date_str.try_cast("date")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Build the date dimension columns, with ISO week numbers and month and day names padded to nine characters."""
    return {
        "year": F.year(date_col).cast("smallint"),
        "month": F.month(date_col).cast("smallint"),
        "day": F.dayofmonth(date_col).cast("smallint"),
        "quarter": F.quarter(date_col).cast("smallint"),
        "month_name": F.rpad(F.date_format(date_col, "MMMM"), 9, " "),
        "week_number": F.weekofyear(date_col).cast("smallint"),
        "day_of_week": F.rpad(F.date_format(date_col, "EEEE"), 9, " "),
    }
