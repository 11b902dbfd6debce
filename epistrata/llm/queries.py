"""Predefined queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and ``embeddings``
(vec_id, embedding, label). Each query covers every input row and returns digests instead of texts and token IDs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.llm import quality
from epistrata.llm.embedding_duplicates import find_embedding_duplicates
from epistrata.llm.frames import spread
from epistrata.llm.licenses import scan_licenses
from epistrata.llm.mixing import cyclic_weights, mix_sources
from epistrata.llm.near_duplicates import cluster_near_duplicates
from epistrata.llm.ngram_scores import compute_backoff_scores
from epistrata.llm.packing import pack_documents
from epistrata.llm.repeats import remove_repeats
from epistrata.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels are reserved for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix, cycling source weights through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        F.size("positions").alias("uses"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(spread(docs), train_toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "class_size", "kept")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    license_matches = scan_licenses(spread(read_table(spark, data_dir, "documents")))
    return license_matches.select(
        "doc_id", "license", "dice", F.array_join("licenses", " ").alias("licenses")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token IDs."""
    pieces = pack_documents(read_table(spark, data_dir, "documents")).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate spans of at least 400 bytes, with a hash of the remainder.

    Repeated passages of over 50 words often fall below that threshold. Whether or not they are removed, n_passage_bytes
    counts their bytes and n_passages counts their maximal contiguous spans.
    """
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), words=51, cut_words=False
    )
    passage_bytes = F.aggregate(
        "word_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        F.size("word_spans").cast("bigint").alias("n_passages"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it fails any base rule, and whether it passes all rules."""
    results = quality.run_quality_cascade(
        spread(read_table(spark, data_dir, "documents")), keep_statistics=True
    )
    length_rule, repetition_rule = quality.base_rules(
        {name: F.col(name) for name in quality.STATISTIC_COLUMNS}
    )
    return results.select(
        "doc_id",
        *quality.STATISTIC_COLUMNS,
        (length_rule.fails | repetition_rule.fails).alias("base_failed"),
        "kept",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label neighbors (cosine similarity >= 0.98) and its connected component."""
    components = find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
    return components.select("vec_id", "n_links", "component_id", "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity using the trigram counts of all other documents."""
    return compute_backoff_scores(spread(read_table(spark, data_dir, "documents")))
