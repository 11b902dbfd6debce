"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables. All
stages except the last preserve their input columns, regardless of name, and keep ``n_chars`` up to date. Every stage
accepts nulls in any column, duplicate rows and texts of any length, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.llm.frames import transform_preserving_columns
from epistrata.llm.mixing import cyclic_weights, mix_sources, explode_mix
from epistrata.llm.near_duplicates import drop_near_duplicates
from epistrata.llm.packing import pack_documents
from epistrata.llm.queries import SOURCE_WEIGHTS, read_table, train_toxicity_model
from epistrata.llm.repeats import remove_repeats
from epistrata.llm.toxicity import drop_toxic
from epistrata.sources.scratch import scratch_folder, scratch_scope


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled set. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        train_toxicity_model(spark, read_table(spark, sf_dir, "documents"), sf_dir),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated spans of at least 400 bytes or more than 50 words, and drop documents that become blank."""

    def remove_duplicate_spans(df: DataFrame) -> DataFrame:
        return remove_repeats(df, words=51).filter(
            (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
        )

    deduplicated_df = transform_preserving_columns(
        docs, ["doc_id", "text"], remove_duplicate_spans
    )
    return (
        deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduplicated_df
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 5, 2, 1. Texts without words are dropped."""
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    return transform_preserving_columns(
        docs,
        ["doc_id", "text", "source"],
        lambda df: explode_mix(mix_sources(df, weights)),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the segments of 2,048-token sequences with their ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("minhash_near_dedup", deduplicate),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output in shared scratch storage until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(folder.child("rows"))
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(folder.child("rows"))
        previous_folder = folder
    return docs
