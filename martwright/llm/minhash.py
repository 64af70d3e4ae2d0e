"""MinHash signatures of word shingles, and exact Jaccard verification of texts whose signatures collide."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import row_change_mask, odd_multipliers, segment_indices
from martwright.llm.steps import checkpoint_small_step
from martwright.llm.tiles import Pairs, Tile, link_in_tiles
from martwright.llm.words import TokenizedBatch

# A block of texts is full when it reaches either limit.
_BLOCK_TEXTS = 128
_BLOCK_BYTES = 400_000
_SHINGLES_PER_MATMUL = 4096


def minhash(
    shingles: np.ndarray, bounds: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute MinHash signatures with one row per segment of shingles. Segments must be non-empty."""
    hashes = shingles.astype(np.uint32)
    permuted = np.empty_like(hashes)
    signatures = np.empty((num_permutations, len(bounds) - 1), np.uint32)
    for multiplier, min_hashes in zip(odd_multipliers(num_permutations), signatures):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), bounds[:-1], out=min_hashes
        )
    return np.ascontiguousarray(signatures.T)


def collision_probability(
    similarity: float, rows_per_table: int, num_tables: int
) -> float:
    """Return the probability that two sets match on all MinHash values of at least one LSH table."""
    return 1 - (1 - similarity**rows_per_table) ** num_tables


def find_bucket_representatives(entries: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a bucket, with ``leaders``: a map from table to that bucket's smallest node.

    ``entries`` has a ``bucket`` for each ``node`` and ``table``. Two nodes collide if and only if they have the
    same representative in some table.
    """
    bucket_stats = entries.groupBy("table", "bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("nodes")
    )
    collisions = entries.join(
        checkpoint_small_step(bucket_stats.filter("nodes > 1").drop("nodes")),
        ["table", "bucket"],
    )
    collisions = (
        collisions.repartition("node")
        .groupBy("node", "table")
        .agg(F.min("leader").alias("leader"))
    )
    return collisions.groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("table", "leader"))).alias("leaders")
    )


def verify_collisions(
    candidates: DataFrame, num_tables: int, width: int, threshold: float
) -> DataFrame:
    """Link colliding nodes whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    ``candidates`` is the output of ``find_bucket_representatives`` with each node's ``text`` and, optionally,
    ``copies``. Returns the output of ``link_in_tiles``.

    Similar texts collide in most tables, but almost always under the same representative. Each text is therefore
    shuffled once per distinct representative rather than once per table, and a pair is counted only under the
    representative of its first collision.
    """
    candidates = checkpoint_small_step(
        candidates.withColumn("bytes", F.octet_length("text"))
    )
    table_ids = F.sequence(F.lit(0), F.lit(num_tables - 1))
    members = candidates.withColumn(
        "group", F.explode(F.array_distinct(F.map_values("leaders")))
    ).withColumns(
        {
            "leaders": F.transform(
                table_ids,
                lambda table: F.coalesce(F.try_element_at("leaders", table), "node"),
            ),
            "text": F.make_valid_utf8("text"),
        }
    )
    block_fraction = F.greatest(F.lit(1 / _BLOCK_TEXTS), F.col("bytes") / _BLOCK_BYTES)
    return link_in_tiles(
        members,
        partial(_find_jaccard_edges, width=width, threshold=threshold),
        block_fraction,
    )


def _find_jaccard_edges(tile: Tile, width: int, threshold: float) -> Iterator[Pairs]:
    words = TokenizedBatch(pa.array(tile["text"], pa.string()))
    is_similar = (
        _jaccard_matrix(*words.shingles(words.bounds[:-1], words.bounds[1:], width))
        >= threshold
    )
    representatives = np.stack(tile["leaders"])
    for left, right in tile.pairs(lambda left, right: is_similar[left, right]):
        collides = representatives[left] == representatives[right]
        is_first_collision = collides.any(axis=1) & (
            representatives[left, collides.argmax(axis=1)] == tile["group"][0]
        )
        yield left[is_first_collision], right[is_first_collision]


def _jaccard_matrix(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute pairwise Jaccard similarities between segments from dot products of their indicator vectors.

    Only the off-diagonal entries are valid.
    """
    num_segments = len(bounds) - 1
    encoded_shingles = np.unique(shingles, return_inverse=True)[1]
    flat_indices = np.sort(
        encoded_shingles * num_segments + segment_indices(np.diff(bounds))[0]
    )
    shingle_ids, segment_ids = np.divmod(
        flat_indices[row_change_mask(flat_indices)], num_segments
    )
    set_sizes = np.bincount(segment_ids, minlength=num_segments)

    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    shingle_ids = np.cumsum(row_change_mask(shingle_ids[is_shared])) - 1
    segment_ids = segment_ids[is_shared]
    intersections = np.zeros((num_segments, num_segments))
    split_points = np.flatnonzero(row_change_mask(shingle_ids // _SHINGLES_PER_MATMUL))[
        1:
    ]
    for columns, rows in zip(
        np.split(shingle_ids % _SHINGLES_PER_MATMUL, split_points),
        np.split(segment_ids, split_points),
    ):
        vectors = np.zeros((num_segments, columns.max(initial=0) + 1), np.float32)
        vectors[rows, columns] = 1
        intersections += vectors @ vectors.T
    return intersections / (set_sizes[:, None] + set_sizes - intersections)
