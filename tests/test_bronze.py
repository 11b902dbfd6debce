"""Tests for bronze file ingestion. All input files, including the malformed ones, are synthetic."""

import io
from datetime import UTC, date, datetime, timedelta
from urllib.error import HTTPError

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from epistrata.jobs import bronze
from epistrata.schedule import Schedule
from epistrata.sources.download import download
from epistrata.sources.files import Folder
from epistrata.sources.store import Transaction
from epistrata.tables import INGEST_LOG, RAW
from tests.support import (
    day,
    file_name_for_day,
    append_rows,
    raw_row,
    collect_sorted_rows,
    settings,
)

VALID_CSV = "Country_Region,Confirmed\nAland,1\n"


def test_each_file_is_fully_loaded_or_reported_with_failure_reason(store, landing):
    csv_by_status = {
        "ok": "Deaths,Country/Region,Confirmed\n1, Aland ,NA\n\n2\n",
        "empty": "",
        "malformed": VALID_CSV + "Aland,2,\n",
        "bad_header": "Country_Region,Tests\nAland,1\n",
    }
    for offset, text in enumerate(csv_by_status.values()):
        (landing / file_name_for_day(offset)).write_text(text)

    report = bronze.ingest_days(store, landing, Schedule(day(0), day(4)))

    status_by_file = {
        file_name_for_day(offset): status
        for offset, status in enumerate([*csv_by_status, "missing"])
    }
    assert collect_sorted_rows(store.read(INGEST_LOG), "file_name", "status") == list(
        status_by_file.items()
    )
    del status_by_file[file_name_for_day(0)]
    assert report == bronze.IngestReport(
        files_loaded=1, rows_loaded=2, not_loaded=status_by_file
    )
    raw_rows = collect_sorted_rows(
        store.read(RAW),
        "row_id",
        "_source_file",
        "country_region_v1",
        "confirmed",
        "deaths",
        "_ingested_at",
    )
    assert [row[:-1] for row in raw_rows] == [
        (1, file_name_for_day(0), " Aland ", None, "1"),
        (2, file_name_for_day(0), None, None, "2"),
    ]
    assert datetime.now(UTC) - raw_rows[0][-1].replace(tzinfo=UTC) < timedelta(
        minutes=10
    )


def test_split_file_loads_when_rejected_file_affects_split_boundaries(
    spark, store, landing
):
    (landing / file_name_for_day(0)).write_text(
        "Confirmed\n" + "".join(f"{number}\n" for number in range(1, 301))
    )
    (landing / file_name_for_day(1)).write_text("Confirmed\n" + "1,2\n" * 99)
    with settings(
        spark,
        {"spark.sql.files.openCostInBytes": 1, "spark.sql.files.minPartitionNum": 5},
    ):
        bronze.ingest_days(store, landing, Schedule(day(0), day(1)))
    assert collect_sorted_rows(store.read(RAW), "row_id", "confirmed") == [
        (number, str(number)) for number in range(1, 301)
    ]


def test_ingest_is_idempotent_and_loads_only_new_files(store, landing):
    schedule = Schedule(day(0), day(1))
    (landing / file_name_for_day(1)).write_text(VALID_CSV)
    bronze.ingest_days(store, landing, schedule)
    assert bronze.ingest_days(store, landing, schedule).files_skipped == 1
    assert store.snapshot().version == 1

    (landing / file_name_for_day(0)).write_text(VALID_CSV)
    (landing / file_name_for_day(1)).write_text(VALID_CSV + "Revised,2\n")
    bronze.ingest_days(store, landing, schedule)
    assert collect_sorted_rows(store.read(RAW), "row_id", "_source_file") == [
        (1, file_name_for_day(1)),
        (2, file_name_for_day(0)),
    ]


def test_backfill_resumes_and_assigns_row_ids_by_date_not_file_name(store, landing):
    append_rows(
        store, RAW, [raw_row(1, "12-31-2020.csv"), raw_row(2, "12-30-2021.csv")]
    )
    for name in ("01-01-2021.csv", "12-31-2021.csv", "01-01-2022.csv"):
        (landing / name).write_text(VALID_CSV)
    bronze.backfill(store, landing, Schedule(last=date(2022, 1, 1)))
    assert collect_sorted_rows(store.read(RAW), "row_id", "_source_file")[2:] == [
        (3, "12-31-2021.csv"),
        (4, "01-01-2022.csv"),
    ]


def test_unreadable_file_fails_daily_ingest_but_not_backfill(spark, store, landing):
    schedule = Schedule(day(0), day(1))
    (landing / file_name_for_day(1)).write_text(VALID_CSV)
    # Hadoop writes a checksum sidecar for each file, so modifying the file afterwards makes reads fail.
    Folder(spark, landing).publish(file_name_for_day(0), VALID_CSV.encode())
    (landing / file_name_for_day(0)).write_text(VALID_CSV.upper())

    with pytest.raises(Py4JJavaError, match="Checksum"):
        bronze.ingest_days(store, landing, schedule)
    assert store.snapshot().version == 0

    assert bronze.backfill(store, landing, schedule) == bronze.IngestReport(
        1, 1, not_loaded={file_name_for_day(0): "failed"}
    )
    assert collect_sorted_rows(store.read(INGEST_LOG), "status") == [
        ("failed",),
        ("ok",),
    ]


def test_backfill_continues_after_failed_append_but_aborts_on_consecutive_failures(
    store, landing, monkeypatch
):
    for offset in range(5):
        (landing / file_name_for_day(offset)).write_text(VALID_CSV)
    original_append = Transaction.append
    failing_files = [file_name_for_day(0), file_name_for_day(3), file_name_for_day(4)]

    def failing_append(transaction, table, rows):
        if (
            table is RAW
            and not rows.filter(rows["_source_file"].isin(failing_files)).isEmpty()
        ):
            raise OSError("disk full")
        return original_append(transaction, table, rows)

    monkeypatch.setattr(Transaction, "append", failing_append)
    report = bronze.backfill(
        store, landing, Schedule(day(0), day(2)), files_per_commit=2
    )
    assert report == bronze.IngestReport(
        2, 2, not_loaded={file_name_for_day(0): "failed"}
    )
    monkeypatch.setattr(bronze, "MAX_FAILURES_IN_A_ROW", 1)
    with pytest.raises(OSError, match="disk full"):
        bronze.backfill(store, landing, Schedule(day(0), day(4)))
    assert collect_sorted_rows(store.read(RAW), "_source_file") == [
        (file_name_for_day(1),),
        (file_name_for_day(2),),
    ]


def make_fake_urlopen(files, missing_bytes=0, errors=()):
    """Return a fake ``urlopen`` that raises the HTTP statuses in ``errors`` before serving ``files``.

    A nonzero ``missing_bytes`` simulates a response that is that many bytes short of its Content-Length.
    """
    errors = list(errors)

    def opener(url, timeout):
        name = url.removeprefix("https://publisher.invalid/daily/")
        if errors or name not in files:
            raise HTTPError(url, errors.pop() if errors else 404, "Refused", None, None)
        response = io.BytesIO(files[name].encode())
        response.length = missing_bytes
        return response

    return opener


def test_downloads_only_pending_files(spark, store):
    requested_files = []

    def download_files(names):
        requested_files.extend(names)
        return download(
            spark,
            "https://publisher.invalid/daily/",
            names,
            opener=make_fake_urlopen({file_name_for_day(1): VALID_CSV}),
        )

    append_rows(store, RAW, [raw_row(1, file_name_for_day(0))])
    report = bronze.ingest_days(store, download_files, Schedule(day(0), day(2)))
    assert requested_files == [file_name_for_day(1), file_name_for_day(2)]
    assert report == bronze.IngestReport(
        1, 1, files_skipped=1, not_loaded={file_name_for_day(2): "missing"}
    )


def test_truncated_download_raises(spark):
    with pytest.raises(PythonException, match="IncompleteRead"):
        download(
            spark,
            "https://publisher.invalid/daily",
            ["a.csv"],
            opener=make_fake_urlopen({"a.csv": VALID_CSV}, 10),
        )


def test_transient_http_errors_are_retried_and_not_treated_as_missing_files(spark):
    def fetch(*errors):
        opener = make_fake_urlopen({"a.csv": VALID_CSV}, errors=errors)
        return download(
            spark,
            "https://publisher.invalid/daily",
            ["a.csv"],
            opener=opener,
            pauses=(0, 0),
        )

    assert Folder(spark, fetch(429, 503)).read_text("a.csv") == VALID_CSV
    with pytest.raises(PythonException, match="503"):
        fetch(503, 503, 503)
