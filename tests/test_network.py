import random
from collections import Counter

import pytest

from martwright.definitions import with_dependencies
from martwright.network.queries import staffing_centrality, staffing_clusters
from martwright.operators.graph import connected_components, page_rank
from martwright.operators.rows import create_literal_df
from tests.support import collect_sorted, records, run_sql, write_exports

LINKS_SQL = """
-- uses: costed_time_log
SELECT 'consultant' || consultant_id, 'project' || project_id, CAST(sum(hours_worked) AS DOUBLE) AS weight
FROM costed_time_log
WHERE consultant_id IS NOT NULL AND project_id IS NOT NULL
GROUP BY ALL
HAVING weight > 0
"""


def reference_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


def reference_page_rank(edges, iterations):
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    weighted_degree = Counter()
    for node, _, weight in directed_edges:
        weighted_degree[node] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(iterations):
        contributions = Counter()
        for node, neighbour, weight in directed_edges:
            contributions[neighbour] += scores[node] * weight / weighted_degree[node]
        scores = {
            node: 0.15 / len(weighted_degree) + 0.85 * contributions[node]
            for node in weighted_degree
        }
    return scores


@pytest.mark.usefixtures("like_a_cluster")
def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(150), 150)
    edges = list(zip(shuffled_nodes, shuffled_nodes[1:]))
    edges += [(node, node + 1) for node in range(200, 300)]
    edges += [(450, node) for node in range(400, 450)]
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(120)]
    components_df = connected_components(
        create_literal_df(spark, "a int, b int", edges)
    )
    assert collect_sorted(components_df, "node component") == reference_components(
        edges
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_sharding_hub_node_does_not_change_page_rank_scores(spark):
    edges = [(0, node, node) for node in range(1, 40)] + [(1, 2, 100), (50, 51, 1)]
    scores_df = page_rank(
        create_literal_df(spark, "a int, b int, weight int", edges),
        iterations=7,
        links_per_shard=4,
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_page_rank(edges, 7), rel=1e-12
    )


def test_centrality_matches_reference_page_rank(spark, odd_dir):
    scores = {
        node_type + node_id: score
        for node_type, node_id, score in staffing_centrality(spark, odd_dir).collect()
    }
    _, edges = run_sql(odd_dir, with_dependencies(LINKS_SQL))
    assert scores == pytest.approx(reference_page_rank(edges, 20), rel=1e-12)
    assert sum(scores.values()) == pytest.approx(1)


def test_consultant_and_project_with_same_id_are_distinct_nodes(spark, tmp_path):
    source_dir = write_exports(
        tmp_path,
        deliverable=records(
            "deliverableid projectid", ("D1", "Y"), ("D2", "Y"), ("D3", "A")
        ),
        time_log=[
            {
                "consultantid": consultant_id,
                "deliverableid": deliverable_id,
                "hours_worked": hours,
                "work_date": "2024-01-01",
            }
            for consultant_id, deliverable_id, hours in [
                ("X", "D1", 200),
                ("X", "D2", 40),
                ("Y", "D3", 240),
                ("X", "D3", 239.99),
            ]
        ],
    )
    assert sorted(staffing_clusters(spark, source_dir).collect()) == [
        ("X", "X", 1, 1),
        ("Y", "Y", 1, 1),
    ]
