"""The toxic terms used here are synthetic nonsense words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import recurrent
from martwright.llm.queries import toxicity_scores
from martwright.llm.tables import read_training_labels
from martwright.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import get_data_dir, collect_sorted

LABEL_SCHEMA = "doc_id long, label int"
FAST_TRAINING = ToxicityTrainingConfig(steps=80)


def insert_insult(text, position, insult):
    words = text.split()
    return " ".join([*words[:position], insult, *words[position:]])


TEXTS = {n: generate_text(n, 90) for n in range(240)}
TEXTS |= {
    n: insert_insult(TEXTS[n], n % 90, "grumbix" + "aeiou"[n % 5])
    for n in range(0, 240, 3)
}
LABEL_ROWS = [(n, int(n % 3 == 0)) for n in TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        documents(spark, TEXTS), table(spark, LABEL_SCHEMA, LABEL_ROWS), FAST_TRAINING
    )


@pytest.fixture
def small_network():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    return weights, rng.normal(size=(5, 2, 3)), np.arange(5)[:, None] < [5, 3]


def test_gradients_match_finite_differences(small_network):
    weights, inputs, mask = small_network
    d_logits = np.array([1.0, -2.0])
    gradients, d_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs, mask, True), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    recurrent.forward(weights, inputs, mask).logits @ d_logits
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_padding_does_not_affect_window_logits(small_network):
    weights, inputs, mask = small_network
    unpadded = recurrent.forward(weights, inputs[:3, 1:], mask[:3, 1:])
    assert recurrent.forward(weights, inputs, mask).logits[1] == pytest.approx(
        unpadded.logits[0]
    )


def test_detects_unseen_insult_variant_at_any_position(model):
    clean_text = generate_text("unseen", 150)
    variants = [
        insert_insult(clean_text, position, "GRUMBIXES!") for position in range(151)
    ]
    assert model.scores(pa.array(variants)).min() > 0.5
    assert (
        model.scores(
            pa.array([generate_text(("clean", n), 150) for n in range(100)])
        ).max()
        < 0.5
    )


def test_scores_and_filters_edge_case_rows(spark, model):
    long_text = generate_text("long", 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        *[(4, long_text)] * 2,
        (5, f"{long_text} grumbixa"),
        (None, TEXTS[0]),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    scores = [
        score
        for _, score in collect_sorted(score_toxicity(docs_df, model), "doc_id score")
    ]
    assert scores[1:4] == [0, 0, 0]
    assert scores[4] == pytest.approx(scores[5]) and scores[5] < 0.5 < min(
        scores[0], scores[6]
    )
    clean_df = drop_toxic(docs_df, model)
    assert (clean_df.columns, collect_sorted(clean_df, "doc_id")) == (
        docs_df.columns,
        [(1,), (2,), (3,), (4,), (4,)],
    )
    assert_clashing_columns_survive(clean_df)
    assert score_toxicity(documents(spark, {}), model).collect() == []


def test_training_ignores_duplicates_invalid_examples_and_row_order(spark, model):
    duplicates = [(doc_id, TEXTS[0]) for doc_id in (0, *range(400, 520))]
    docs_df = documents(
        spark,
        [
            *reversed(TEXTS.items()),
            *duplicates,
            (300, None),
            (301, ""),
            (302, "unlabelled"),
        ],
    )
    invalid_labels = [(300, 1), (301, 1), (302, None), (None, 1), (999, 1)]
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [*LABEL_ROWS, *((doc_id, 1) for doc_id, _ in duplicates), *invalid_labels],
    )
    retrained = fit_toxicity(
        with_clashing_columns(docs_df), with_clashing_columns(labels_df), FAST_TRAINING
    )
    assert all(
        np.array_equal(retrained.weights[name], values)
        for name, values in model.weights.items()
    )


@pytest.mark.parametrize(
    ("texts", "grades", "training"),
    [
        ({}, LABEL_ROWS, FAST_TRAINING),
        (TEXTS, [], FAST_TRAINING),
        (TEXTS, [(0, 1)], FAST_TRAINING),
        (TEXTS, LABEL_ROWS, ToxicityTrainingConfig(max_bytes=10)),
    ],
    ids=["no documents", "no labels", "one kind", "no room"],
)
def test_scores_zero_when_training_data_is_insufficient(spark, texts, grades, training):
    model = fit_toxicity(
        documents(spark, texts), table(spark, LABEL_SCHEMA, grades), training
    )
    assert model.scores(pa.array([TEXTS[0]])).tolist() == [0]


def test_training_handles_examples_without_words_or_common_features(spark):
    model = fit_toxicity(
        documents(spark, {1: "?!", 2: "..."}),
        table(spark, LABEL_SCHEMA, [(1, 1), (2, 0)]),
        FAST_TRAINING,
    )
    assert 0 <= model.scores(pa.array(["anything"]))[0] <= 1


def test_held_out_documents_are_classified_accurately_and_excluded_from_training(spark):
    data_dir = get_data_dir("sf0.01")
    rows = (
        toxicity_scores(spark, data_dir)
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    training_ids = {
        row.doc_id for row in read_training_labels(spark, data_dir, "toxic").collect()
    }
    assert training_ids == {row.doc_id for row in rows if not row.held_out}
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.toxic == label
                ]
            )
            >= 0.8
        )
