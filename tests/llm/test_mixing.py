import math
from collections import Counter

import pytest

from martwright.llm.mixing import MixTarget, choose_exponent, mix_documents, plan_mix
from tests.llm.support import table, with_clashing_columns
from tests.support import collect_sorted

pytestmark = pytest.mark.usefixtures("without_python_workers")

SCHEMA = "doc_id long, source string, text string"
CORPUS = [
    (n, "web" if n < 500 else "books" if n < 580 else None, "word " * (5 + n % 11))
    for n in range(600)
]
SIZES = {9000: 1, 900: 1, 50: 2}


def weights(exponent):
    raw_weights = [size**exponent for size in Counter(SIZES).elements()]
    return [raw_weight / sum(raw_weights) for raw_weight in raw_weights]


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    unconstrained_exponent = choose_exponent(
        SIZES, MixTarget(entropy=0.8, max_epochs=100)
    )
    assert -sum(
        weight * math.log(weight, 4) for weight in weights(unconstrained_exponent)
    ) == pytest.approx(0.8)
    constrained_exponent = choose_exponent(SIZES, MixTarget(entropy=0.8, max_epochs=3))
    assert unconstrained_exponent < constrained_exponent < 1
    assert weights(constrained_exponent)[-1] * 10_000 / 50 == pytest.approx(3)


def test_balanced_mix_is_not_reweighted_and_infeasible_budget_raises():
    assert (
        choose_exponent({100: 3, 101: 2}, MixTarget())
        == choose_exponent({7: 1}, MixTarget())
        == 1
    )
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SIZES, MixTarget(budget=40_001))


@pytest.mark.usefixtures("like_a_cluster")
def test_each_source_fills_its_token_budget_in_epoch_order(spark):
    samples = plan_mix(table(spark, SCHEMA, CORPUS), MixTarget(budget=5000)).collect()
    token_counts = Counter(source for _, source, text in CORPUS for _ in text.split())
    raw_weights = {
        source: size ** samples[0].exponent for source, size in token_counts.items()
    }
    for source in token_counts:
        source_samples = sorted(
            (sample for sample in samples if sample.source == source),
            key=lambda sample: sample.position,
        )
        assert source_samples[0].weight == pytest.approx(
            raw_weights[source] / sum(raw_weights.values())
        )
        assert (
            0
            <= round(source_samples[0].weight * 5000)
            - sum(sample.n_tokens for sample in source_samples)
            < 15
        )
        assert [sample.epoch for sample in source_samples] == sorted(
            sample.epoch for sample in source_samples
        )
        samples_per_doc = Counter(sample.doc_id for sample in source_samples)
        counts = {
            samples_per_doc[doc_id]
            for doc_id, doc_source, _ in CORPUS
            if doc_source == source
        }
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4
    assert len({sample.doc_id for sample in samples if sample.source == "web"}) < 400
    assert max(sample.epoch for sample in samples if sample.source is None) == 3


def test_sampling_depends_on_seed_but_not_row_order(spark):
    def collect_samples(rows, seed):
        return collect_sorted(
            plan_mix(table(spark, SCHEMA, rows), MixTarget(seed=seed)),
            "doc_id epoch position",
        )

    assert (
        collect_samples(CORPUS, 1)
        == collect_samples(CORPUS[::-1], 1)
        != collect_samples(CORPUS, 2)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "b", " \n"),
        (None, "a", "no id"),
        (4, "a", "a copy"),
        (4, "a", "a copy"),
    ]
    rows += [(5, "a", "long " * 100_000)]
    mixed_df = mix_documents(with_clashing_columns(table(spark, SCHEMA, rows)))
    assert collect_sorted(mixed_df, "doc_id n_tokens epoch weight block") == [
        (4, 2, 0, 1, "mine"),
        (5, 100_000, 0, 1, "mine"),
    ]


def test_empty_input_returns_no_samples(spark):
    assert plan_mix(table(spark, SCHEMA, [])).collect() == []
