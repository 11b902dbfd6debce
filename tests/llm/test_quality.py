from pyspark.sql import functions as F

from epistrata.llm import queries
from epistrata.llm.quality import (
    STATISTIC_COLUMNS,
    QualityRule,
    apply_rules,
    estimate_rules,
    run_quality_cascade,
    standard_rules,
)
from epistrata.llm.queries_sql import TEXT_STATISTICS_SQL
from tests.llm.corpus import (
    query_duckdb,
    conflicting_columns,
    create_documents_df,
    edge_case_rows,
    generate_text,
    values,
)

# Deliberately low-quality texts, keyed by the single rule each one fails. The None entry passes all rules.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_phrases": f"{generate_text(2, 8)} {generate_text(3, 37)} {generate_text(2, 8)}",
    "word_length": " ".join(generate_text(n, 9).replace(" ", "") for n in range(30)),
    "symbols": generate_text(4, 40).replace("a", "a#"),
    "repeated_lines": "menu\n" * 6 + generate_text(5, 40),
    "words_without_letters": f"{generate_text(6, 30)} 1 2 3 4 5 6 7 8 9",
    "capitals": generate_text(7, 40).upper(),
    None: f"{generate_text(2, 8)} {generate_text(3, 38)} {generate_text(2, 8)}",
}


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    docs = create_documents_df(spark, list(LOW_QUALITY_TEXTS.values()))
    expected = sorted(enumerate(LOW_QUALITY_TEXTS), key=repr)
    assert (
        values(apply_rules(docs, standard_rules()[::-1]), "doc_id", "rejected_by")
        == expected
    )
    assert values(run_quality_cascade(docs), "doc_id", "rejected_by") == expected


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        QualityRule("short", F.length("text") < 5),
        QualityRule("fatal", F.assert_true(F.length("text") >= 5).isNotNull()),
    ]
    assert values(
        apply_rules(create_documents_df(spark, ["abc", "abcdef"]), rules),
        "doc_id",
        "kept",
    ) == [(0, False), (1, True)]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    expensive_zero = (
        F.size(F.array_distinct(F.sequence(F.col("doc_id"), F.col("doc_id") + 200_000)))
        - 200_001
    )
    rules = [
        QualityRule("useless", F.col("doc_id") < 0),
        QualityRule("slow", F.col("doc_id") + expensive_zero < 60),
        QualityRule("quick", F.col("doc_id") < 50),
    ]
    estimates = estimate_rules(create_documents_df(spark, ["text"] * 100), rules)
    assert [(estimate.rule.name, estimate.rejection) for estimate in estimates] == [
        ("quick", 0.5),
        ("slow", 0.6),
        ("useless", 0),
    ]


def test_statistics_match_sql_for_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (20, "a " * 8, "a"),
        (21, "a " * 9, "a"),
        (22, "x\r\nx\n \n \nx\x0b<y>\nx", "a"),
    ]
    result_df = run_quality_cascade(
        create_documents_df(spark, rows, **conflicting_columns("n_words", "kept")),
        keep_statistics=True,
    )
    expected = query_duckdb(
        TEXT_STATISTICS_SQL,
        documents=create_documents_df(spark, [text for _, text, _ in rows]),
    )
    expected = [
        (rows[index][0], *counts, not failed) for index, *counts, failed in expected
    ]
    assert values(result_df, "doc_id", *STATISTIC_COLUMNS, "kept") == sorted(
        expected, key=repr
    )


def test_sample_verdicts_match_sql_and_keep_high_quality_documents(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    expected = query_duckdb(
        TEXT_STATISTICS_SQL,
        documents=queries.read_table(spark, sample_dir, "documents"),
    )
    assert values(verdicts_df.drop("kept"), "*") == expected
    labelled_df = verdicts_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.9 and pass_rates[0] < 0.35


def test_empty_input_returns_no_rows(spark):
    assert run_quality_cascade(create_documents_df(spark, [])).collect() == []
