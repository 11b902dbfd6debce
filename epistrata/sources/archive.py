"""Source files archived as tables, which can be restored to a landing folder for reingestion."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.compute import binary_join, run_end_encode
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.functions.csv_text import field_count
from epistrata.operators.keys import filter_by_values
from epistrata.sources.files import Folder
from epistrata.sources.landing import ParsedFiles, create_file_names_df

SINGLE_FILE_LINES = 100_000

# Spark ignores file names that start with "_" or ".", and Hadoop paths cannot contain a colon.
_SAFE_FILE_NAME_PATTERN = r"\A[^_./:\x00][^/:\x00]*\z"


@dataclass(frozen=True)
class Archive:
    """HTTP requests to the publisher and the downloaded file contents.

    ``requests`` (file_name, http_status, header_line, fetched_at) has one row per daily file.
    ``lines`` (line_id, file_name, line_text) has one row per record or empty line after the header.
    """

    requests: DataFrame
    lines: DataFrame

    def delivery(self) -> ParsedFiles:
        headers = self.requests.filter("http_status = 200").select(
            "file_name", "header_line"
        )
        records = self.lines.filter("line_text != ''")
        return ParsedFiles(
            headers, records.withColumn("field_count", field_count(F.col("line_text")))
        )

    def only(self, names: Sequence[str]) -> "Archive":
        names_df = create_file_names_df(self.lines.sparkSession, names)
        return Archive(
            filter_by_values(self.requests, "file_name", names_df),
            filter_by_values(self.lines, "file_name", names_df),
        )

    def restore(self, folder: str, single_file_lines: int = SINGLE_FILE_LINES) -> None:
        """Write the downloaded files to a new landing folder. The writes run on the executors.

        A file with more than ``single_file_lines`` lines is split across tasks and written as a folder of part files.
        """
        target = Folder(self.lines.sparkSession, folder)
        target.create()
        multipart_flags = self.lines.groupBy("file_name").agg(
            (F.count("*") > single_file_lines).alias("in_parts")
        )
        files = self.delivery().headers.join(multipart_flags, "file_name", "left")
        # Safe to broadcast: one row per daily file, regardless of line count.
        files_with_header = F.broadcast(
            files.filter("header_line is not null").drop("header_line")
        )
        lines = self.lines.join(files_with_header, "file_name").unionByName(
            files.withColumnRenamed("header_line", "line_text"),
            allowMissingColumns=True,
        )

        name = F.col("file_name")
        is_multipart = F.col("in_parts")
        path = (
            F.when(
                ~name.rlike(_SAFE_FILE_NAME_PATTERN),
                F.raise_error(F.concat(F.lit("not a plain file name: "), name)),
            )
            .when(
                is_multipart,
                F.format_string("%s/part-%09d", name, F.spark_partition_id()),
            )
            .otherwise(name)
        )
        text = F.coalesce(F.concat("line_text", F.lit("\n")), F.lit(""))
        # The header has a null line_id, so it sorts first.
        sorted_lines = lines.repartitionByRange(
            name, F.when(is_multipart, F.col("line_id"))
        )
        sorted_lines = sorted_lines.sortWithinPartitions("file_name", "line_id")
        _write_files(
            sorted_lines.select(path.alias("path"), text.alias("text"), "line_id"),
            target,
        )


def _write_files(sorted_lines: DataFrame, target: Folder) -> None:
    """Stream (path, text, line_id) rows into files. The rows for each path must be contiguous within one partition.

    Part files without the header are prefixed with an empty line. Readers strip a leading U+FEFF (BOM) from
    any file, and it must be preserved when it belongs to a record.
    """
    write = target.writer_for_tasks()

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        last_path = None
        for batch in batches:
            path_runs = run_end_encode(batch["path"])
            offsets = [0, *path_runs.run_ends.to_pylist()]
            texts = binary_join(pa.ListArray.from_arrays(offsets, batch["text"]), "")
            for path, offset, text in zip(path_runs.values.to_pylist(), offsets, texts):
                if path != last_path and batch["line_id"][offset].is_valid:
                    yield path, b"\n"
                yield path, text.as_buffer()
                last_path = path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, chunks in groupby(iter_chunks(batches), key=itemgetter(0)):
            write(path, (text for _, text in chunks))
            yield pa.record_batch({"path": [path]})

    sorted_lines.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
