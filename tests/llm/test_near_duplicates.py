import random
from itertools import combinations

import pytest

from martwright.llm.near_duplicates import (
    LSHForestConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    expected_duplicate_clusters,
    jaccard,
    generate_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted


@pytest.mark.usefixtures("like_a_cluster")
def test_edges_and_clusters_match_brute_force(spark):
    rng = random.Random(1)
    # Include more near duplicates than fit in a single block, many of them close to the threshold.
    variants = [
        replace_words(
            generate_text("family", 90), *rng.sample(range(90), n % 3), mark=f"v{n}"
        )
        for n in range(260)
    ]
    chain = [
        replace_words(generate_text("chain", 100), *range(5, 5 + 10 * step, 10))
        for step in range(10)
    ]
    exactly_at_threshold = [
        generate_text("edge", 9),
        " ".join(generate_text("edge", 9).split()[:8]),
    ]
    other_texts = [generate_text(n, 40) for n in range(20)] + [
        generate_text(0, 40).upper(),
        "Two words",
        "two, words!",
        "two",
    ]
    texts = variants + chain + exactly_at_threshold + other_texts
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    edges = [
        (left, right)
        for left, right in combinations(texts, 2)
        if jaccard(texts[left], texts[right]) >= 0.8
    ]
    assert jaccard(*exactly_at_threshold) == 0.8
    assert_same_rows(
        cluster_by_jaccard(documents(spark, texts)).collect(),
        expected_duplicate_clusters(texts, edges),
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 60_000)
    same_prefix_text = long_text[: len(long_text) // 2] + generate_text(
        "other end", 30_000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, "?!"),
        (5, "a copy"),
        (5, "a copy"),
        (None, "a copy"),
    ]
    rows += [
        (6, long_text),
        (7, replace_words(long_text, 59_000)),
        (8, same_prefix_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    singletons = [(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4, 8)]
    duplicates = [(5, 1, 5, True), (5, 1, 5, True), (6, 1, 6, True), (7, 1, 6, False)]
    assert_same_rows(cluster_by_jaccard(docs_df).collect(), singletons + duplicates)

    deduped_df = drop_near_duplicates(docs_df)
    assert collect_sorted(deduped_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
        (8,),
    ]
    assert_clashing_columns_survive(deduped_df)


def test_allows_duplicate_id_with_similar_texts(spark):
    rows = [
        (1, generate_text(1, 90)),
        (1, replace_words(generate_text(1, 90), 0)),
        (2, replace_words(generate_text(1, 90), 89)),
        (3, generate_text(3, 90)),
    ]
    assert collect_sorted(
        cluster_by_jaccard(documents(spark, rows)), "doc_id component_id"
    ) == [(1, 1), (1, 1), (2, 1), (3, 3)]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, {})).collect() == []


def test_prefix_length_decreases_as_similarities_approach_threshold():
    config = LSHForestConfig()
    assert [
        config.prefix_digits(histogram)
        for histogram in ({0.95: 10_000}, {0.81: 100, 0.95: 10_000}, {})
    ] == [8, 7, 5]
    with pytest.raises(ValueError, match="recall"):
        LSHForestConfig(trees=1).prefix_digits({})
