import numpy as np
import pytest

from martwright.llm.quality import (
    QualityTrainingConfig,
    fit_ranker,
    preferences_from_labels,
    score_quality,
)
from martwright.llm.queries import quality_scores
from tests.llm.support import documents, generate_text, table, with_clashing_columns
from tests.support import get_data_dir, collect_sorted

LABEL_SCHEMA = "doc_id long, label int"
# Every fourth text is deliberately corrupted to make it low quality.
TEXTS = {
    n: generate_text(n, 40 + n).replace(" ", " ### " if n % 4 == 0 else " ")
    for n in range(80)
}
LABEL_ROWS = [(n, int(n % 4 > 0)) for n in range(40)]


def test_ranker_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(3)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(400, 3))
    left, right = rng.integers(0, 400, (2, 6000))
    left_wins = (
        rng.logistic(size=6000) < (features[left] - features[right]) @ true_weights
    )
    pairs = zip(
        np.where(left_wins, left, right).tolist(),
        np.where(left_wins, right, left).tolist(),
    )
    features_df = table(
        spark, "doc_id long, features array<float>", enumerate(features.tolist())
    )
    assert fit_ranker(
        features_df, table(spark, "winner long, loser long", pairs)
    ) == pytest.approx(true_weights, abs=0.15)


def test_preference_pairs_follow_label_order_and_are_bounded_in_number(spark):
    pairs = preferences_from_labels(
        table(spark, LABEL_SCHEMA, [(n, n % 3) for n in range(300)]), pairings=4
    ).collect()
    assert 150 < len(pairs) <= 300
    assert all(winner % 3 > loser % 3 for winner, loser in pairs)


def test_drops_lowest_scoring_fraction_of_all_documents(spark):
    docs_df = documents(spark, TEXTS)
    labels_df = table(spark, LABEL_SCHEMA, LABEL_ROWS)
    assert collect_sorted(
        score_quality(docs_df, labels_df).filter("NOT kept"), "doc_id"
    ) == [(n,) for n in range(0, 80, 4)]
    small_sample_config = QualityTrainingConfig(max_pairs=20, max_labels=30)
    ranked_rows = (
        score_quality(docs_df, labels_df, 0.5, small_sample_config)
        .orderBy("strength")
        .collect()
    )
    assert [row.kept for row in ranked_rows] == [False] * 40 + [True] * 40
    assert [row.score for row in ranked_rows] == sorted(
        row.score for row in ranked_rows
    )


def test_handles_edge_case_rows(spark):
    text_with_junk_suffix = generate_text("start", 5000) + " ###" * 50_000
    rows = [
        *TEXTS.items(),
        (100, None),
        (101, ""),
        (None, "no id"),
        (1, TEXTS[1]),
        (102, text_with_junk_suffix),
    ]
    labels_df = with_clashing_columns(
        table(
            spark, LABEL_SCHEMA, [*LABEL_ROWS, (1, 1), (41, None), (None, 0), (999, 0)]
        )
    )
    scored_rows = collect_sorted(
        score_quality(with_clashing_columns(documents(spark, rows)), labels_df),
        "doc_id score",
    )
    scores = dict(scored_rows)
    assert (len(scored_rows), len(set(scored_rows))) == (84, 83)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[100] == scores[101] == 0
    assert scores[102] < 0.3 < scores[1]


@pytest.mark.parametrize(
    "grades", [[], [(1, 1), (2, 1)]], ids=["no labels", "one kind"]
)
def test_keeps_all_documents_when_labels_are_empty_or_single_class(spark, grades):
    scored_df = score_quality(
        documents(spark, TEXTS), table(spark, LABEL_SCHEMA, grades), drop_share=0.2
    )
    assert collect_sorted(
        scored_df.selectExpr("strength", "score >= 0.5 AS likely", "kept").distinct(),
        "strength likely kept",
    ) == [(0, True, True)]


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            documents(spark, {}), table(spark, LABEL_SCHEMA, LABEL_ROWS)
        ).collect()
        == []
    )


def test_classifies_held_out_documents_accurately(spark):
    data_dir = get_data_dir("sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        quality_scores(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    class_accuracy_df = (
        held_out_df.selectExpr("quality", "int(predicted = quality) AS right")
        .groupBy("quality")
        .avg("right")
    )
    assert [accuracy >= 0.9 for _, accuracy in class_accuracy_df.collect()] == [
        True,
        True,
    ]
