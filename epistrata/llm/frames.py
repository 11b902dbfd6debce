"""Shared Spark helpers for the corpus operators: row keys, annotation joins and word tokenisation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.operators.keys import estimate_size_bytes
from epistrata.sources.code import ship_package
from epistrata.sources.scratch import materialize

ROW = "_row"
ROW_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size, unless the session already sets a limit."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores only if its few small input files would leave at least half of them idle.

    A Parquet row group is read by a single task, and a file that fits in one input split often has only one row group.
    """
    spark = df.sparkSession
    num_files = len(df.inputFiles())
    cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        df.repartition(cores)
        if 2 * num_files <= cores and estimate_size_bytes(df) <= num_files * split_bytes
        else df
    )


def row_key(*columns: str) -> Column:
    """Build a row key from doc_id and a hash of the text and ``columns``, so that ids may be null or duplicated."""
    content_hash = F.xxhash64("text", F.isnull("text"), *columns)
    return F.struct("doc_id", content_hash).cast(ROW_KEY_TYPE).alias(ROW)


def join_annotations(
    docs: DataFrame, annotations: DataFrame, *key_columns: str
) -> DataFrame:
    """Left-join ``docs`` with ``annotations``, which must have at most one row per ``row_key``.

    Annotation columns replace any columns of ``docs`` with the same name.
    """
    join_key = _unused_column_name(docs)
    keyed_docs = docs.withColumn(join_key, row_key(*key_columns)).drop(
        *(name for name in annotations.columns if name != ROW)
    )
    return keyed_docs.join(
        hint_shuffle_hash(annotations.withColumnRenamed(ROW, join_key)),
        join_key,
        "left",
    ).drop(join_key)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow DataFrame that will be joined with the texts.

    It grows with the corpus, so it cannot be broadcast, and a sort-merge join would sort the texts.
    """
    return df.hint("shuffle_hash")


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: str | list[str]
) -> DataFrame:
    """Materialize ``aggregate_df`` (one row per key) and join it to ``df``, whose keys may be skewed.

    Without materialization, a hot key would stay in one task: adaptive query execution splits a skewed partition
    only if both sides are shuffled solely for the join.
    """
    return df.join(materialize(aggregate_df, "summary"), key)


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns that ``derive_columns`` builds from ``value``, evaluating ``value`` only once."""
    temp_column = _unused_column_name(df)
    return (
        df.withColumn(temp_column, value)
        .withColumns(derive_columns(F.col(temp_column)))
        .drop(temp_column)
    )


def transform_preserving_columns(
    docs: DataFrame,
    input_columns: list[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``docs`` and return only the original columns.

    Columns outside ``input_columns`` are temporarily renamed so they cannot collide with any that ``transform`` adds.
    """
    aliases = {
        name: name if name in input_columns else f"_carried_{index}"
        for index, name in enumerate(docs.columns)
    }
    return (
        transform(docs.toDF(*aliases.values())).select(*aliases.values()).toDF(*aliases)
    )


def split_words(text: Column | str) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
