"""Graph analytics on the consultant-project staffing network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.graph import connected_components, page_rank
from martwright.operators.rows import join_dimension
from martwright.sources.reader import Sources
from martwright.sources.staging import Staging

# A consultant counts as staffed on a project after booking 30 working days on it.
MIN_STAFFED_HOURS = 240

# Node ID prefixes by node type. Consultants sort first, so a cluster ID is always a consultant ID.
_CONSULTANT, _PROJECT = "c", "p"


def build_staffing_edges(staging: Staging) -> DataFrame:
    """Return edges from consultant ``a`` to project ``b``, with total hours booked as ``weight``."""
    hours_df = staging.time_log.groupBy("consultant_id", "deliverable_id").agg(
        F.sum("hours_worked").alias("hours")
    )
    return (
        hours_df.join(
            staging.deliverables.select("deliverable_id", "project_id"),
            "deliverable_id",
        )
        .dropna(subset=["consultant_id", "project_id"])
        .groupBy("consultant_id", "project_id")
        .agg(F.sum("hours").alias("weight"))
        .selectExpr(
            f"'{_CONSULTANT}' || consultant_id AS a",
            f"'{_PROJECT}' || project_id AS b",
            "weight",
        )
    )


def staffing_clusters(
    spark: SparkSession, source_dir: str, min_hours: int = MIN_STAFFED_HOURS
) -> DataFrame:
    """Return each consultant's cluster (connected component) and its size. Clusters can be planned independently."""
    edges = build_staffing_edges(Staging(Sources(spark, source_dir))).filter(
        F.col("weight") >= min_hours
    )
    nodes = connected_components(edges)
    is_consultant = F.col("node").startswith(_CONSULTANT)
    cluster_sizes = nodes.groupBy("component").agg(
        F.count_if(is_consultant).alias("cluster_consultants"),
        F.count_if(~is_consultant).alias("cluster_projects"),
    )
    return join_dimension(
        nodes.filter(is_consultant), cluster_sizes, "component"
    ).selectExpr(
        "substr(node, 2) AS consultant_id",
        "substr(component, 2) AS cluster_id",
        "cluster_consultants",
        "cluster_projects",
    )


def staffing_centrality(
    spark: SparkSession, source_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute PageRank centrality for each consultant and project to identify key-person risk."""
    edges = build_staffing_edges(Staging(Sources(spark, source_dir))).filter(
        "weight > 0"
    )
    return page_rank(edges, iterations).select(
        F.when(F.col("node").startswith(_CONSULTANT), "consultant")
        .otherwise("project")
        .alias("node_type"),
        F.expr("substr(node, 2) AS node_id"),
        "score",
    )
