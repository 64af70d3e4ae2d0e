"""Connected components and PageRank on an undirected graph, given as an edge list with endpoints ``a`` and ``b``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import safe_divide
from martwright.operators.lineage import materialize
from martwright.operators.rows import join_dimension


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    both_directions = "inline(array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour)))"
    return edges.selectExpr(both_directions, *extra_cols)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by the component's minimum node ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every node is adjacent to that minimum node. Each iteration halves
    long paths, the edge count never grows, and adjacency lists are never collected.
    """
    edges = materialize(
        input_edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.selectExpr("a AS node", "b AS component")
    return members.union(edges.select("b", "b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint ``b`` with the minimum of ``b`` and its neighbours."""
    min_neighbours = (
        edges.groupBy("a").agg(F.min("b").alias("smallest")).withColumnRenamed("a", "b")
    )
    return (
        join_dimension(edges, min_neighbours, "b")
        .selectExpr("a", "coalesce(smallest, b) AS b")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    return (
        join_dimension(edges, min_neighbours, "a")
        .selectExpr("if(b = smallest, a, b) AS a", "smallest AS b")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
    )
    return nodes.filter("smallest < node AND degree > 1").isEmpty()


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    links_per_shard: int = 100_000,
    materialize_every: int = 5,
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after ``iterations``. Edges must have a positive ``weight``.

    Scores are initialized uniformly and always sum to 1. In each iteration, a node distributes the ``damping``
    fraction of its score to its neighbours by edge weight, and the remainder is spread uniformly over all nodes.

    To avoid skew, the edges of a high-degree node are salted into shards and its score is replicated to each
    shard. Iterations use integer IDs, which shuffle and join faster than strings.
    """
    directed_edges = _symmetrize_edges(materialize(edges), "weight")
    num_shards = F.ceil(F.count("*") / links_per_shard).cast("int").alias("shards")
    node_stats = directed_edges.groupBy("node").agg(
        F.sum("weight").alias("strength"), num_shards
    )
    nodes = materialize(node_stats.withColumn("id", F.monotonically_increasing_id()))
    transitions = materialize(
        directed_edges.join(nodes, "node")
        .join(
            nodes.selectExpr("node AS neighbour", "id AS to_id", "shards AS to_shards"),
            "neighbour",
        )
        .withColumn("share", safe_divide("weight", "strength"))
        .selectExpr(
            "id",
            "pmod(hash(neighbour), shards) AS shard",
            "to_id",
            "to_shards",
            "share",
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    new_score = (1 - damping) * uniform_score + damping * F.expr("sum(score * share)")
    scores = nodes.select("id", "shards", F.lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % materialize_every == 0:
            scores = materialize(scores)
        replicated_scores = scores.selectExpr(
            "id", "explode(sequence(0, shards - 1)) AS shard", "score"
        )
        contributions = replicated_scores.join(transitions, ["id", "shard"])
        scores = (
            contributions.groupBy("to_id", "to_shards")
            .agg(new_score)
            .toDF("id", "shards", "score")
        )
    return scores.join(nodes, "id").select("node", "score")
