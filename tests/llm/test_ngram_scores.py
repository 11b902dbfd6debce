import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from epistrata.llm import queries
from epistrata.llm.ngram_scores import _Level, compute_backoff_scores
from epistrata.llm.queries_sql import TRIGRAM_SCORES_SQL
from tests.llm.corpus import (
    query_duckdb,
    conflicting_columns,
    create_documents_df,
    edge_case_rows,
    generate_text,
    values,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_backoffs", "log10_score")


def approx_rows(rows):
    return [(*row[:-1], pytest.approx(row[-1])) for row in sorted(rows, key=repr)]


def test_scores_against_trusted_subset_match_hand_computed_values(spark):
    docs = create_documents_df(
        spark,
        [(1, "a b c a b d", "trusted"), (2, "a b c", None), (3, "d b d x", "other")],
    )
    scores = compute_backoff_scores(docs, counted=F.col("source") == "trusted").filter(
        "doc_id > 1"
    )
    seen_score = 2 / 6 * 2 / 2 * 1 / 2
    unseen_score = 1 / 6 * (0.4 * 2 / 6) * (0.4 * 1 / 2) * (0.4**3 / 6)
    assert values(scores, *RESULT_COLUMNS) == approx_rows(
        [(2, 3, 0, math.log10(seen_score)), (3, 4, 5, math.log10(unseen_score))]
    )
    assert values(scores, "doc_id", "perplexity") == approx_rows(
        [(2, seen_score ** (-1 / 3)), (3, unseen_score ** (-1 / 4))]
    )


@pytest.mark.parametrize("fan_out", [2, 1024])
def test_handles_edge_case_rows_across_chunks_and_partitions(spark, fan_out):
    rows = edge_case_rows() + [
        (n, generate_text(n % 50, n % 70), "a") for n in range(20, 120)
    ]
    docs = create_documents_df(
        spark, rows, **conflicting_columns("counted", "chunk", "n_words")
    )
    expected = query_duckdb(
        TRIGRAM_SCORES_SQL,
        documents=create_documents_df(spark, [text for _, text, _ in rows]),
    )
    scores = compute_backoff_scores(
        docs, chunk_bytes=150, partition_words=5000, fan_out=fan_out
    )
    assert values(scores, *RESULT_COLUMNS) == approx_rows(
        (rows[index][0], *rest) for index, *rest in expected
    )
    assert values(scores.filter("perplexity is null and doc_id < 20"), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_large_corpus_avoids_small_blocks_and_hot_key_skew():
    level = _Level.first(partitions=20_000_000, fan_out=1024)
    ngram_hashes = np.unique(
        np.random.default_rng(0).integers(2**64, size=500_000, dtype=np.uint64)
    )
    assert len(level.blocks(0, ngram_hashes, np.ones(len(ngram_hashes)))) <= 1024
    assert level.above().above().teams == 1 and level.partitions >= 20_000_000

    blocks_per_partition = Counter(
        level.blocks(chunk << 33, ngram_hashes[:1], np.ones(1))["partition"][0].as_py()
        for chunk in range(2000)
    )
    assert max(blocks_per_partition.values()) < 5


def test_sample_data_scores_match_reference_sql(spark, sample_dir):
    expected = query_duckdb(
        TRIGRAM_SCORES_SQL, documents=queries.read_table(spark, sample_dir, "documents")
    )
    assert values(
        queries.language_model_scores(spark, sample_dir), *RESULT_COLUMNS
    ) == approx_rows(expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, texts):
    assert values(
        compute_backoff_scores(create_documents_df(spark, texts)), *RESULT_COLUMNS
    ) == [(n, 0, 0, 0) for n in range(len(texts))]
