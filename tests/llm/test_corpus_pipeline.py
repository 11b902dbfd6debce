import re
from collections import Counter

import pytest

import corpus_pipeline
from epistrata.sources import scratch
from epistrata.sources.scratch import materialize
from tests.llm.corpus import (
    conflicting_columns,
    create_documents_df,
    edge_case_rows,
    generate_text,
    token_ids,
    values,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_toxic_text
from tests.test_scaling import get_physical_plan

PASSAGE = generate_text(1, 90)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (
            n,
            (
                generate_toxic_text(n, generate_text(n, 1))
                if n % 5 == 0
                else generate_text(n, n)
            ),
            "abc"[n % 3],
        )
        for n in range(100, 300)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n, _, _ in rows], LABEL_SCHEMA
    )
    rows += [
        (301, f"{generate_text(101, 101)} more", "a"),
        *((n, f"{generate_text(n, 60)}{n}{PASSAGE}", "a") for n in (302, 303)),
    ]
    extra_columns = conflicting_columns(
        "n_chars", "score", "kept", "spans", "n_removed", "size", "position", "length"
    )
    create_documents_df(spark, rows + edge_case_rows(), **extra_columns).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir), name))
    *tables, pieces = results
    input_docs, non_toxic, deduplicated, trimmed, mixed = (
        Counter(values(table, "doc_id", "text")) for table in tables
    )

    assert all(table.columns == tables[0].columns for table in tables)
    assert set(
        values(tables[-1], "score", "kept", "spans", "n_removed", "size", "position")
    ) == {("extra",) * 6}
    assert sorted(doc_id for doc_id, _ in input_docs - non_toxic) == list(
        range(100, 300, 5)
    )
    assert sorted(doc_id for doc_id, _ in non_toxic - deduplicated) == [2, 3, 6, 7, 301]
    assert (
        set(trimmed - deduplicated)
        == {(n, f"{generate_text(n, 60)}{n}") for n in (302, 303)}
        and trimmed.total() == deduplicated.total()
    )
    assert tables[3].filter("n_chars != length(text)").isEmpty()
    assert set(mixed) < set(trimmed) and max(mixed.values()) == 3
    expected_token_counts = Counter(
        (doc_id, len(token_ids(text)) + 1) for doc_id, text in mixed.elements()
    )
    assert (
        Counter(values(pieces.filter("start = 0"), "doc_id", "doc_tokens"))
        == expected_token_counts
    )


def test_removes_repeated_spans_over_fifty_words_regardless_of_byte_length(spark):
    passages = [
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in (("word", 51), ("", 51), ("w", 50))
    ]
    assert all(len(passage) < 400 for passage in passages)
    texts = [f"before{n} {passage} after{n}" for n, passage in enumerate(passages * 2)]
    trimmed = corpus_pipeline.cut_repeats(spark, create_documents_df(spark, texts), "")
    expected = [
        (n, text if n % 3 == 2 else f"before{n}  after{n}")
        for n, text in enumerate(texts)
    ]
    assert values(trimmed, "doc_id", "text") == expected


def max_chained_python_operators(df):
    """Return the maximum number of Python operators in one task of the plan. Each needs its own worker process."""
    max_count, ancestors = 0, []
    for indent, name in re.findall(
        r"^([ :+-]*)(?:\*\(\d+\) )?(\w+)", get_physical_plan(df), re.MULTILINE
    ):
        ancestors = [
            (depth, count) for depth, count in ancestors if depth < len(indent)
        ]
        count = 0 if "Exchange" in name or not ancestors else ancestors[-1][1]
        ancestors.append((len(indent), count + bool(re.search("Python|Arrow", name))))
        max_count = max(max_count, ancestors[-1][1])
    return max_count


def test_repeated_span_removal_uses_one_python_worker_per_task(spark, monkeypatch):
    docs = materialize(
        create_documents_df(spark, [f"{n} {PASSAGE}" for n in range(2)]), "documents"
    )
    operator_counts = []
    original_write = scratch._write_and_read

    def count_and_write(df, path):
        operator_counts.append(max_chained_python_operators(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write_and_read", count_and_write)
    trimmed = corpus_pipeline.cut_repeats(spark, docs, "")
    assert (max(operator_counts), max_chained_python_operators(trimmed)) == (1, 1)


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
