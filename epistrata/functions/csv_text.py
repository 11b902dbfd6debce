"""Column expressions for parsing the publisher's CSV dialect.

Fields are comma-separated. A field that starts with a double quote may contain commas, line breaks and escaped
(doubled) quotes; a quote anywhere else is a literal character. Spark's built-in CSV reader cannot distinguish an
empty trailing field from a missing one, and that difference determines whether a file is rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as null when they match the entire field.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PART_PATTERN = rf'"(?<![^,]")({_QUOTED_CONTENT_PATTERN})"'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+[^,]*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)


def field_count(record: Column) -> Column:
    """Count the fields in a record, including empty ones."""
    return F.array_size(
        F.split(F.regexp_replace(record, _QUOTED_PART_PATTERN, ""), ",")
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def field_value(written: Column) -> Column:
    """Unquote a field from ``split_raw_fields`` without trimming it. Return null if it is empty or a null marker."""
    # No null marker contains a comma. Passing Spark one literal is much faster than passing dozens per column.
    null_markers = F.lit(",".join(f'{marker},"{marker}"' for marker in NULL_MARKERS))
    return F.when(F.find_in_set(written, null_markers) == 0, _unquote(written))


def parse_header(header_line: Column) -> Column:
    """Parse a header line into an array of column names, preserving their order."""
    return F.transform(split_raw_fields(strip_bom(header_line)), _unquote)


def strip_bom(header_line: Column) -> Column:
    return F.regexp_replace(header_line, r"\A\x{FEFF}", "")


def opens_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def keeps_quote_open(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | F.concat(F.lit('"'), line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, _QUOTED_PART_PATTERN, "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
