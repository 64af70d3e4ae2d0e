from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.llm.embeddings import cluster_by_cosine, cosine_upper_bounds, quantise
from martwright.llm.queries import near_duplicate_vectors
from martwright.llm.statements import NEAR_DUPLICATE_VECTORS_SQL
from tests.llm.support import (
    assert_matches_duckdb,
    expected_duplicate_clusters,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(count):
    """Generate vectors around three centroids, with cosine similarities above and below 0.93 and some duplicates."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3, 16))[rng.integers(0, 3, count)] + rng.normal(
        0, 0.3, (count, 16)
    )
    vectors[-20:] = vectors[0]
    return vectors * rng.uniform(0.1, 10, (count, 1)).round()


@pytest.mark.parametrize("dimensions", [1, 3, 64, 1500])
def test_cosine_upper_bounds_are_valid_and_tight(dimensions):
    vectors = np.random.default_rng(dimensions).normal(size=(200, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = (
        cosine_upper_bounds(*quantise(unit_vectors), slice(None), slice(None))
        - unit_vectors @ unit_vectors.T
    )
    assert 0 <= slack.min() <= slack.max() < 0.04


@pytest.mark.usefixtures("like_a_cluster")
def test_clusters_match_brute_force_across_many_blocks(spark):
    vectors = make_clustered_vectors(300)
    labels = [int(vec_id % 5 == 1) for vec_id in range(300)]
    norms = np.linalg.norm(vectors, axis=1)
    edges = [
        (i, j)
        for i, j in combinations(np.flatnonzero(norms).tolist(), 2)
        if labels[i] == labels[j]
        and vectors[i] @ vectors[j] / (norms[i] * norms[j]) >= 0.93
    ]
    vectors_df = table(spark, SCHEMA, zip(range(300), vectors.tolist(), labels))
    assert_same_rows(
        cluster_by_cosine(vectors_df, block_components=16 * 30).collect(),
        expected_duplicate_clusters(range(300), edges),
    )


def test_threshold_is_precise_below_quantisation_step(spark):
    def make_unit_vector(cosine):
        return [cosine, (1 - cosine**2) ** 0.5]

    rows = [
        (1, [1, 0], 1),
        (2, make_unit_vector(0.93 + 1e-12), 1),
        (3, [1, 0], 2),
        (4, make_unit_vector(0.93 - 1e-12), 2),
    ]
    assert_same_rows(
        cluster_by_cosine(table(spark, SCHEMA, rows)).collect(),
        expected_duplicate_clusters([1, 2, 3, 4], [(1, 2)]),
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, "NaN"], [1, "Infinity"]] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1, 0], 1),
        (None, [1, 1], 1),
    ]
    rows += [
        (30, [1e-300, 1e-300], 1),
        (31, [1e300, 1e300], 1),
        (31, [1e300, 1e300], 1),
    ]
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 20, 21, 22)
    ]
    duplicates = [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert_same_rows(
        cluster_by_cosine(with_clashing_columns(table(spark, SCHEMA, rows))).collect(),
        singletons + duplicates,
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_cosine(table(spark, SCHEMA, [])).collect() == []


def test_job_matches_reference_sql(spark, tmp_path):
    embeddings = pa.array(
        [*make_clustered_vectors(120).tolist(), None], pa.list_(pa.float32())
    )
    labels = pa.array([None, *(i % 2 for i in range(120))], pa.int32())
    arrow_table = pa.table(
        {"vec_id": range(121), "embedding": embeddings, "label": labels}
    )
    pq.write_table(arrow_table, tmp_path / "embeddings.parquet")
    result_df = near_duplicate_vectors(spark, str(tmp_path))
    assert_matches_duckdb(
        result_df, str(tmp_path), "embeddings", NEAR_DUPLICATE_VECTORS_SQL
    )
