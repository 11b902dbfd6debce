import numpy as np
import pytest
from pyspark.sql import functions as F

from epistrata.llm import queries, recurrent
from epistrata.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    conflicting_columns,
    create_documents_df,
    edge_case_rows,
    generate_text,
    values,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed, suffix):
    """Generate text containing a made-up word stem as a placeholder for an insult."""
    return f"{generate_text(seed, 20)} grumph{suffix} {generate_text(-seed, 15)} grumph{suffix}o."


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, generate_text(n, 1))
                if n % 5 == 0
                else generate_text(n, 30 + n)
            ),
            "a",
        )
        for n in range(100, 300)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _, _ in rows] + [
        (100, 0),
        (100, 1),
        (1, 1),
        (2, 0),
        (7, None),
        (None, 1),
    ]
    return fit_toxicity(
        create_documents_df(spark, rows + edge_case_rows(), toxic="extra"),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(np.zeros(9), 3, 4, rng)
    weights = {
        name: rng.normal(0, 0.5, array.shape) for name, array in initial_weights.items()
    }
    features = rng.integers(1, 9, (7, 3))
    windows = rng.integers(1, 7, (5, 4))
    labels = np.array([0, 1, 1, 0])
    windows[3:, 0] = 0

    def loss(name, delta):
        logits = recurrent.window_logits(
            weights | {name: weights[name] + delta}, features, windows, at_once=3
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in recurrent.compute_gradients(
        weights, features, windows, labels
    ).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (loss(name, delta) - loss(name, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_detects_unseen_form_of_toxic_stem_anywhere_in_long_text(spark, model):
    long_text = generate_text(1, 10_000)
    toxic_text = generate_toxic_text(2, "xyz").upper()
    texts = [
        f"{toxic_text} {long_text}",
        f"{long_text} {toxic_text} {long_text}",
        f"{long_text} {toxic_text}",
        toxic_text,
        long_text,
        generate_text(3, 10),
    ]
    assert values(
        score_toxicity(create_documents_df(spark, texts), model), "doc_id", "predicted"
    ) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0),
        (5, 0),
    ]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = create_documents_df(
        spark, edge_case_rows(), **conflicting_columns("score", "predicted")
    )
    scores = values(score_toxicity(docs, model), "doc_id", "score")
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score < 0.3 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score == 0] == [1, 2, 3]
    assert values(drop_toxic(docs, model), "*") == values(docs, "*")
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_fewer_than_two_classes_yield_constant_predictions(spark, labels, predicted):
    docs = create_documents_df(spark, [generate_text(1, 50), generate_text(2, 50)])
    constant_model = fit_toxicity(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), TrainingConfig(per_class=5)
    )
    assert (
        values(score_toxicity(docs, constant_model), "predicted") == [(predicted,)] * 2
    )


def test_held_out_f1_score_on_sample_tables(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    f1_score = (
        scored_df.filter("held_out")
        .agg(F.expr("2 * sum(toxic * predicted) / sum(toxic + predicted)"))
        .first()[0]
    )
    assert f1_score >= 0.7
