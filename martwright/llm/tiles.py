"""Tiled pairwise comparison within groups of any size, without materializing pairs as rows.

A group that is too large for one task is hash-partitioned into blocks, and each pair of blocks forms one tile. A task
compares the rows of a tile in memory and emits one row per linked node: its degree within the tile, and the smallest
node it is connected to. This is sufficient to compute link counts and connected components.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import row_change_mask
from martwright.llm.batches import limit_arrow_batch_size
from martwright.llm.steps import checkpoint_small_step, checkpoint_step
from martwright.operators.graph import connected_components

Pairs = tuple[np.ndarray, np.ndarray]

# Each row is replicated to one tile per block of its group. Once there are enough blocks for good parallelism,
# they grow up to the growth factor times their normal load before more are added.
_TARGET_BLOCK_COUNT = 24
_BLOCK_GROWTH_FACTOR = 8
_STRIP_ROWS = 256
_TILES_PER_BATCH = 256


@dataclass(frozen=True)
class Tile:
    """The rows of one block, or of two concatenated blocks, stored as one NumPy array per column."""

    columns: dict[str, np.ndarray]
    rows: slice

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name][self.rows]

    def __len__(self) -> int:
        return self.rows.stop - self.rows.start

    def pairs(self, predicate: Callable[[slice, slice], np.ndarray]) -> Iterator[Pairs]:
        """Yield the row indices of matching pairs, one strip of rows at a time. Each pair is yielded once.

        ``predicate(left, right)`` takes two row slices and returns a boolean matrix.
        """
        split = int(self["side"].searchsorted(1))
        is_single_block = self["side"][0] == 0
        for start in range(0, split, _STRIP_ROWS):
            candidates = slice(start if is_single_block else split, len(self))
            left, right = predicate(
                slice(start, min(start + _STRIP_ROWS, split)), candidates
            ).nonzero()
            upper_triangle = (left + (start - candidates.start) < right).nonzero()[0]
            if len(upper_triangle):
                yield left[upper_triangle] + start, right[
                    upper_triangle
                ] + candidates.start


def find_skewed_groups(members: DataFrame, load: Column) -> DataFrame:
    """Return each ``group`` that needs more than one block, with its number of ``blocks``."""
    max_blocks = F.greatest(
        F.ceil(F.sum(load) / _BLOCK_GROWTH_FACTOR), F.lit(_TARGET_BLOCK_COUNT)
    )
    num_blocks = F.least(F.ceil(F.sum(load)), max_blocks, F.count("*")).alias("blocks")
    return checkpoint_small_step(
        members.groupBy("group").agg(num_blocks).filter("blocks > 1")
    )


def link_in_tiles(
    members: DataFrame,
    find_edges: Callable[[Tile], Iterable[Pairs]],
    load: Column,
    prepare: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Run ``find_edges`` on every tile and return ``node``, ``root`` and ``links`` for each linked node per tile.

    ``members`` is scanned twice and needs the bigint columns ``group`` and ``node``, plus any ``find_edges`` reads.
    If it has a ``copies`` column, an edge to a node is weighted by that value. ``load`` is the fraction of a normal
    block that one member occupies. ``prepare`` may add columns to a sorted batch spanning many tiles, to vectorize
    work that would be too slow a few rows at a time.
    """
    return link_in_blocks(
        members, find_skewed_groups(members, load), find_edges, prepare=prepare
    )


def link_in_blocks(
    members: DataFrame,
    skewed_groups: DataFrame,
    find_edges: Callable[[Tile], Iterable[Pairs]],
    unpack: Callable[[Tile], Tile] | None = None,
    prepare: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Like ``link_in_tiles``, but take the result of ``find_skewed_groups`` so that ``members`` is scanned only once.

    If ``unpack`` is given, each row is a packed chunk of members, and it expands each tile before the search.
    """
    tiled = (
        members.join(skewed_groups, "group", "left")
        .fillna(1, "blocks")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn(
            "tile",
            F.least("block", "partner") * F.col("blocks")
            + F.greatest("block", "partner"),
        )
        .withColumn("side", F.signum(F.col("block") - F.col("partner")).cast("byte"))
        .drop("blocks", "block", "partner")
    )

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = map(prepare, batches) if prepare else batches
        tiles = (
            map(unpack, _iter_tiles(batches, least_rows=1))
            if unpack
            else _iter_tiles(batches)
        )
        summaries = (
            summary
            for tile in tiles
            if (summary := _summarize_tile_edges(tile, find_edges(tile)))
        )
        while summary_batch := list(islice(summaries, _TILES_PER_BATCH)):
            yield pa.record_batch(
                [np.concatenate(parts) for parts in zip(*summary_batch)],
                ["node", "root", "links"],
            )

    limit_arrow_batch_size(members.sparkSession)
    sorted_tiles = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "side"
    )
    return checkpoint_small_step(
        sorted_tiles.mapInArrow(link_batches, "node long, root long, links long")
    )


def batch_pairs(edges: Iterable[Pairs], min_pairs: int) -> Iterator[Pairs]:
    """Combine pairs into larger batches. Every batch except the last has at least ``min_pairs`` pairs."""
    buffer, count = [], 0
    for pairs in edges:
        buffer.append(pairs)
        count += len(pairs[0])
        if count >= min_pairs:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def resolve_components(linked_nodes: DataFrame) -> DataFrame:
    """Map each ``node`` from ``link_in_tiles`` to its connected ``component``, identified by its smallest node."""
    return connected_components(linked_nodes.selectExpr("node AS a", "root AS b"))


def assign_duplicate_clusters(
    df: DataFrame, nodes: DataFrame, linked_nodes: DataFrame, id_column: str
) -> DataFrame:
    """Return each row's ID, ``n_links``, ``component_id`` and a ``kept`` flag marking the component's representative.

    Rows with equal ``content`` are represented by one row of ``nodes``, where ``node`` is their minimum ID and
    ``copies`` is their count. Such rows count as linked to each other. A row without a node is a singleton cluster.
    """
    degrees = linked_nodes.groupBy("node").agg(F.sum("links").alias("links"))
    content_clusters = checkpoint_step(
        nodes.join(degrees, "node", "left")
        .join(resolve_components(linked_nodes), "node", "left")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, node) AS component",
        )
    )
    component_id = F.coalesce("component", id_column)
    return df.join(content_clusters, "content", "left").select(
        id_column,
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col(id_column)).alias("kept"),
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], least_rows: int = 2
) -> Iterator[Tile]:
    """Yield tiles of at least ``least_rows`` rows from sorted batches, buffering any that may span a batch boundary.

    Most groups have two or three rows, so a grouped map's per-group Arrow stream would cost more than the work itself.
    """
    pending: dict[str, np.ndarray] = {}
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        columns |= {
            name: np.concatenate([values, columns[name]])
            for name, values in pending.items()
        }
        starts = np.flatnonzero(
            row_change_mask(columns["group"], columns["tile"])
        ).tolist()
        yield from (
            Tile(columns, slice(start, end))
            for start, end in pairwise(starts)
            if end - start >= least_rows
        )
        pending = {name: values[starts[-1] :] for name, values in columns.items()}
    if pending and len(pending["node"]) >= least_rows:
        yield Tile(pending, slice(0, len(pending["node"])))


def _summarize_tile_edges(
    tile: Tile, edges: Iterable[Pairs]
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Return the tile's linked nodes, the smallest node each is connected to, and their degrees; None if no edges."""
    roots = np.arange(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    for left, right in edges:
        for src, dst in ((left, right), (right, left)):
            np.add.at(
                degrees, src, tile["copies"][dst] if "copies" in tile.columns else 1
            )
        roots = union_components(roots, left, right)
    linked_idx = degrees.nonzero()[0]
    if not len(linked_idx):
        return None
    min_nodes = tile["node"].copy()
    np.minimum.at(min_nodes, roots, tile["node"])
    return tile["node"][linked_idx], min_nodes[roots[linked_idx]], degrees[linked_idx]


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by each edge, using vectorized union-find with min-hooking and pointer jumping."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
