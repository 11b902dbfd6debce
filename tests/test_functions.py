"""Tests for column functions on individual values. The malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epistrata.functions import csv_text, dates, text


def apply_column_function(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return {
        row.value: row.result
        for row in df.withColumn("result", function(F.col("value"))).collect()
    }


def check(spark, function, expected):
    assert apply_column_function(spark, function, list(expected)) == expected


def test_update_date_parses_mixed_formats(spark):
    valid_values = [
        "1/22/2020 17:00",
        "1/22/20 5:19",
        "01/22/2020",
        "2020-01-22T23:59:59",
        "2020-01-22 00:00:00",
    ]
    invalid_values = [
        "2/30/2020 1:00",
        "1/22/2020 24:00",
        "1/22/20",
        "2020-01-22",
        "2020-01-22 10:00:60",
        "1/1/0000",
        None,
    ]
    expected = (
        dict.fromkeys(valid_values, date(2020, 1, 22))
        | dict.fromkeys(invalid_values)
        | {"1/1/99 0:00": date(2099, 1, 1)}
    )
    check(spark, dates.update_date, expected)


def test_file_date_parses_only_valid_file_names(spark):
    invalid_names = [
        "02-29-2021.csv",
        "2-9-2020.csv",
        "02-29-2020.CSV",
        "02-29-2020xcsv",
        "02-29-2020.csv\n",
        "",
        None,
    ]
    check(
        spark,
        dates.file_date,
        {"02-29-2020.csv": date(2020, 2, 29)} | dict.fromkeys(invalid_names),
    )


def test_calendar_has_iso_weeks_and_padded_names(spark):
    check(
        spark,
        lambda value: F.struct(*dates.calendar_attributes(value.cast("date")).values()),
        {
            "2021-01-01": (2021, 1, 1, 1, "January  ", 53, "Friday   "),
            "2020-05-06": (2020, 5, 6, 2, "May      ", 19, "Wednesday"),
        },
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    check(
        spark,
        text.strip,
        {
            "\t\u00a0A  b\u3000\n": "A  b",
            "\u2003": "",
            "\u200bA": "\u200bA",
            None: None,
        },
    )


def field_values(record):
    return F.transform(csv_text.split_raw_fields(record), csv_text.field_value)


def test_null_markers_must_match_exactly(spark):
    check(
        spark,
        field_values,
        {'NA,"NA",na, NA,"",,#N/A N/A': [None, None, "na", " NA", None, None, None]},
    )


def test_parsed_fields_match_python_csv_module(spark):
    rng = random.Random(1)
    records = {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('ab ,"\n\\$é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        line = io.StringIO()
        csv.writer(
            line, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        records[line.getvalue().removesuffix("\r\n")] = fields
    records |= {
        line: next(csv.reader([line]))
        for line in ['5" pipe,3,6" pipe', '"a"b,c', 'a, "b,c"']
    }
    check(
        spark,
        csv_text.field_count,
        {line: len(fields) for line, fields in records.items()},
    )
    check(
        spark,
        field_values,
        {line: [field or None for field in fields] for line, fields in records.items()},
    )


def test_large_quoted_field_is_not_truncated(spark):
    check(spark, field_values, {'"' + 'a"",' * 200_000 + '",b': ['a",' * 200_000, "b"]})
