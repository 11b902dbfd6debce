"""Tests for reading and restoring landing folders. All files, including malformed ones, are synthetic."""

import csv
import io
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from epistrata.sources.archive import Archive
from epistrata.sources.csv_pieces import Cuts
from epistrata.sources.landing import LandingFiles
from tests.support import collect_sorted_rows, settings


def small_file_partitions(spark, max_bytes):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": max_bytes,
            "spark.sql.files.maxPartitionNum": 8,
        },
    )


def read_records(spark, folder, *file_names):
    return collect_sorted_rows(
        LandingFiles(spark, folder, file_names).records(file_names),
        "file_name",
        "line_no",
        "line_text",
    )


def generate_random_records(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            "".join(rng.choices('ab,"\n\n', k=rng.choice([0, 1, 3, 60])))
            for _ in range(3)
        )
        yield rng.choice(
            [buffer.getvalue().removesuffix("\r\n")] * 5 + ['5" pipe,plain,text']
        )


@pytest.mark.parametrize("piece_bytes", [17, 400, 2**27])
def test_records_are_independent_of_split_boundaries(spark, landing, piece_bytes):
    records = list(generate_random_records(3, 60))
    line_endings = {"lf.csv": "\n", "crlf.csv": "\r\n", "spaced.csv": "\n\n"}
    for name, line_ending in line_endings.items():
        (landing / name).write_bytes(
            line_ending.join(["\ufeffa,b,c", *records]).encode()
        )
    with small_file_partitions(spark, piece_bytes):
        actual = read_records(spark, landing, *line_endings)
    assert actual == [
        (name, line_no, text)
        for name in sorted(line_endings)
        for line_no, text in enumerate(records, 1)
    ]


@pytest.mark.parametrize(
    ("piece_bytes", "batch_lines"), [(9, 100), (150, 3), (2**27, 2)]
)
def test_unescaped_quotes_near_line_breaks_match_python_csv_parsing(
    spark, landing, piece_bytes, batch_lines
):
    random_text = "".join(random.Random(6).choices('ab,,""\n', k=1500))
    text = (
        f'a,b,c\n5" Town,"North\nSide",7\n"North\nSide",5" Town,7\n{random_text}end"\n'
    )
    (landing / "day.csv").write_text(text)
    expected = [fields for fields in csv.reader(io.StringIO(text)) if fields][1:]
    arrow_batch_settings = settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines}
    )
    with small_file_partitions(spark, piece_bytes), arrow_batch_settings:
        files = LandingFiles(spark, landing, ["day.csv"])
        records = collect_sorted_rows(
            files.records(["day.csv"]), "line_no", "line_text", "field_count"
        )
        file_stats = collect_sorted_rows(
            files.figures().filter("delivered is null").drop("delivered")
        )
    actual = [
        (line_no, *csv.reader(io.StringIO(record)), field_count)
        for line_no, record, field_count in records
    ]
    assert actual == [
        (line_no, fields, len(fields)) for line_no, fields in enumerate(expected, 1)
    ]
    assert file_stats == [
        ("day.csv", "a,b,c", len(expected), max(map(len, expected)), False)
    ]


@pytest.mark.parametrize("piece_bytes", [17, 2**27])
def test_unclosed_quote_yields_record_with_null_text(spark, landing, piece_bytes):
    (landing / "cut.csv").write_text('a,b\n1,2\n3,"open\n' + "5,6\n" * 50)
    with small_file_partitions(spark, piece_bytes):
        assert read_records(spark, landing, "cut.csv") == [
            ("cut.csv", 1, "1,2"),
            ("cut.csv", 2, None),
        ]


def test_small_files_skip_split_boundary_scan(spark, landing, monkeypatch):
    (landing / "day.csv").write_text('a\n"two\nlines"\n')
    monkeypatch.setattr(
        Cuts, "of", lambda lines: pytest.fail("The file was searched for cuts.")
    )
    assert read_records(spark, landing, "day.csv") == [("day.csv", 1, '"two\nlines"')]


def test_reads_part_files_as_one_file_and_ignores_other_entries(spark, tmp_path):
    folder = tmp_path / "in box é+1"
    for path, text in {
        "day.csv/1": 'a\n1\n"two\n',
        "day.csv/2": 'lines"\n3\n',
        "old/day.csv": "a\n9\n",
    }.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)
    assert [text for _, _, text in read_records(spark, folder, "day.csv")] == [
        "1",
        '"two\nlines"',
        "3",
    ]


def make_archive(spark, files):
    requests = [
        {"file_name": name, "http_status": 200, "header_line": "a,b,c"}
        for name in files
    ]
    lines = [
        {"line_id": index**3, "file_name": name, "line_text": text}
        for name, records in files.items()
        for index, text in enumerate(records)
    ]
    return Archive(
        *(
            spark.createDataFrame(pa.Table.from_pylist(rows))
            for rows in (requests, lines[::-1])
        )
    )


def test_restore_round_trips_archive_and_splits_large_file(spark, tmp_path):
    files = {
        "large.csv": list(generate_random_records(4, 600)),
        "small 1%.csv": list(generate_random_records(5, 20)),
    }
    folder = tmp_path / "restored files"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        make_archive(spark, files).restore(folder, single_file_lines=100)
    assert len(list((folder / "large.csv").iterdir())) > 3
    expected = [
        (name, line_no, text)
        for name, records in files.items()
        for line_no, text in enumerate(records, 1)
    ]
    assert read_records(spark, folder, *files) == expected


@pytest.mark.parametrize("single_file_lines", [10, 100])
def test_records_keep_leading_bom_in_single_and_multipart_files(
    spark, tmp_path, single_file_lines
):
    records = [f"\ufeff{index},b,c" for index in range(40)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        make_archive(spark, {"day.csv": records}).restore(
            tmp_path / "restored", single_file_lines
        )
    assert [
        text for _, _, text in read_records(spark, tmp_path / "restored", "day.csv")
    ] == records


def test_restore_rejects_existing_folder_and_path_traversal(spark, landing):
    with pytest.raises(FileExistsError):
        make_archive(spark, {"a.csv": ["1"]}).restore(landing)
    with pytest.raises(PySparkException, match="not a plain file name"):
        make_archive(spark, {"../a.csv": ["1"]}).restore(landing / "new")
    assert not (landing / "a.csv").exists()
