"""Read CSV records from a landing folder.

Each entry in the folder is one source file: either a plain file, or a folder of part files that are concatenated in
name order. Entries must appear atomically, so move them in only once they are fully written.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.session import setting
from epistrata.sources.csv_pieces import Cuts, parse_numbered_records
from epistrata.sources.files import Folder, literal_pattern

# A landing folder path, or a function that fetches the named files into a landing folder and returns its path.
Source = str | Callable[[Sequence[str]], str]

# Up to this many files are looked up individually. Above that, listing the whole folder is cheaper.
_FILE_COUNT_THRESHOLD = 32
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class ParsedFiles:
    """Source files parsed into headers and records.

    ``headers`` (file_name, header_line) has at least one row per file; header_line is null if there is no header.
    ``records`` (file_name, line_text, field_count, ...) holds the non-empty records after the header. line_text and
    field_count are null for a truncated record, where the file ends inside a quoted field.
    """

    headers: DataFrame
    records: DataFrame

    def figures(self) -> DataFrame:
        """Return statistics per file_name: header_line, record_count, most_fields and cut_off.

        A file's statistics may span several rows. ``delivered`` is true in at least one row of each received file.
        """
        stats_df = self.records.groupBy("file_name").agg(*_record_stats(F.lit(True)))
        return stats_df.unionByName(
            self.headers.withColumn("delivered", F.lit(True)), allowMissingColumns=True
        )


def create_file_names_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single ``file_name`` column from the given names."""
    return spark.createDataFrame(pa.table({"file_name": pa.array(names, pa.string())}))


class LandingFiles:
    """The requested files that exist in a landing folder. Other files are not opened.

    Spark's split boundaries depend on the total size of the scan, so every pass scans the same set of files.
    """

    def __init__(self, spark: SparkSession, folder: str, names: Sequence[str]):
        root = Folder(spark, folder)
        paths = (
            [root.child(name) for name in names if root.holds(name)]
            if len(names) <= _FILE_COUNT_THRESHOLD
            else [root.path]
        )
        if not paths and not root.holds("."):
            raise FileNotFoundError(root.path)
        text_df = spark.read.text(
            list(map(literal_pattern, paths)), lineSep="\n", recursiveFileLookup=True
        )
        prefix = _path_prefix(root)
        available_names = {
            unquote(path.rpartition(prefix)[2].partition("/")[0])
            for path in text_df.inputFiles()
        }
        self._names = sorted(available_names.intersection(names))

        rel_path = F.substring_index("_metadata.file_path", prefix, -1)
        self._lines = text_df.select(
            _decode_file_name(rel_path).alias("file_name"),
            F.concat_ws(
                " ", rel_path, F.lpad("_metadata.file_block_start", 15, "0")
            ).alias("piece"),
            (
                rel_path.contains("/")
                | F.expr("_metadata.file_block_length < _metadata.file_size")
            ).alias("is_split"),
            F.col("value").alias("line"),
        ).filter(_file_name_filter(self._names, available_names))
        # Spark pushes this filter down to the file listing, so small files are pruned without being opened.
        splittable_df = text_df.filter(
            rel_path.contains("/")
            | (F.col("_metadata.file_size") > _min_split_bytes(spark))
        )
        self._cuts = Cuts() if splittable_df.isEmpty() else Cuts.of(self._lines)

    def figures(self) -> DataFrame:
        """Return the same statistics as ``ParsedFiles.figures``, computed in a single pass over the files."""
        records_df = parse_numbered_records(
            self._lines, self._cuts, text_of=F.col("line_no") == 0
        )
        header = F.max("line_text").alias("header_line")
        stats_df = records_df.groupBy("file_name").agg(
            header, *_record_stats(F.expr("line_no > 0"))
        )
        delivered_df = create_file_names_df(
            records_df.sparkSession, self._names
        ).withColumn("delivered", F.lit(True))
        return stats_df.unionByName(delivered_df, allowMissingColumns=True)

    def records(self, names: Sequence[str]) -> DataFrame:
        """Return the named files' records, as in ``ParsedFiles.records``. ``line_no`` starts at 1 in each file."""
        is_requested = _file_name_filter(names, set(self._names))
        return (
            parse_numbered_records(self._lines, self._cuts, text_of=is_requested)
            .filter(is_requested)
            .filter("line_no > 0")
        )


@contextmanager
def open_folder(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> Iterator[LandingFiles]:
    """Yield ``LandingFiles`` whose split boundaries stay fixed within the block, even if the executor count changes."""
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    with setting(spark, _MIN_PARTITIONS_SETTING, min_partitions):
        yield LandingFiles(spark, folder, names)


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame with the ``file_name`` of each new non-empty file, one row per part file."""
    root = Folder(spark, folder)
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", True)
    reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rel_path = F.substring_index("_metadata.file_path", _path_prefix(root), -1)
    return reader.load(root.path).select(_decode_file_name(rel_path).alias("file_name"))


def _file_name_filter(names: Sequence[str], available_names: set[str]) -> Column:
    excluded = sorted(available_names.difference(names))
    return (
        F.col("file_name").isin(list(names))
        if len(names) < len(excluded)
        else ~F.col("file_name").isin(excluded)
    )


def _min_split_bytes(spark: SparkSession) -> int:
    """Return the size up to which Spark never splits a file, regardless of the total scan size."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())


def _record_stats(is_record: Column) -> list[Column]:
    return [
        F.count_if(is_record).alias("record_count"),
        F.max("field_count").alias("most_fields"),
        F.bool_or(F.isnull("field_count")).alias("cut_off"),
    ]


def _path_prefix(root: Folder) -> str:
    """Return the percent-encoded URI prefix that precedes a source file's name, without the scheme."""
    uri = urlsplit(root.uri())
    return f"{uri.netloc}{uri.path.rstrip('/')}/"


def _decode_file_name(rel_path: Column) -> Column:
    name = F.substring_index(rel_path, "/", 1)
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)
