"""Corpus-wide deduplication of exact and near-duplicate lines.

Each line is normalized to its lowercase words separated by single spaces. Two normalized lines are linked if their
edit similarity reaches the threshold. Only the first line of each connected component is kept.

Candidate pairs come from two searches: 64-bit SimHashes find lines with nearly the same words, and character
n-grams (see ``seeds``) find short lines and lines with edits spread across many words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import row_change_mask, unique_per_segment, odd_multipliers
from martwright.llm.batches import map_texts
from martwright.llm.edits import (
    max_allowed_edits,
    are_similar,
    code_points,
    bounded_edit_distances,
    edit_distance_upper_bounds,
    prefilter_by_edit_distance,
)
from martwright.llm.seeds import link_by_seeds
from martwright.llm.steps import (
    apply_annotations,
    select_texts_with_id,
    join_texts,
    checkpoint_small_step,
    checkpoint_step,
)
from martwright.llm.tiles import (
    Pairs,
    Tile,
    resolve_components,
    link_in_tiles,
    batch_pairs,
    union_components,
)
from martwright.llm.words import WORD_PATTERN, TokenizedBatch

SIMHASH_BITS = 64
# Block size limits: fingerprints for the SimHash search, lines or characters for edit distance verification.
_BLOCK_FINGERPRINTS = 2048
_BLOCK_LINES = 128
_BLOCK_CHARACTERS = 500_000
_CHAR_BUCKETS = 128
_PAIRS_PER_BATCH = 250_000
_PAIRS_PER_COUNT_BATCH = 1024
_PAIRS_PER_TRIAL = 200
# With fewer pairs of similar length, or with longer lines, comparing pair by pair is faster than vectorizing.
_MIN_VECTORIZED_PAIRS = 64
_MAX_VECTORIZED_CHARACTERS = 4096


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for line deduplication.

    Lines whose SimHashes are within Hamming distance ``max_distance`` are always compared. ``min_similarity`` is the
    edit similarity required to link two lines.
    """

    max_distance: int = 3
    min_similarity: float = 0.85


def find_duplicate_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each ``doc_id`` that has duplicate lines to remove, with their zero-based line numbers in ``lines``.

    Links between lines shorter than 32 characters or within ``max_distance`` are always found; others are found with
    high probability. Each connected component keeps its first line by ``doc_id`` and line number, so duplicates
    within a single document are also removed.

    Lines without words, such as blank lines, are always kept, and lines are compared in full regardless of length.
    Duplicate input rows count once, and rows with a null id or text are not compared.
    """
    texts = select_texts_with_id(docs)
    schema = "doc_id long, line int, node long, simhash long"
    lines = checkpoint_small_step(map_texts(texts, _fingerprint_lines, schema))
    location = F.struct("doc_id", "line")
    distinct_lines = checkpoint_step(
        lines.groupBy("node").agg(
            F.min("simhash").alias("simhash"),
            F.min(location).alias("first"),
            F.count("*").alias("occurrences"),
        )
    )
    candidate_links = _link_by_simhash(distinct_lines, rule.max_distance).union(
        link_by_seeds(texts, rule.min_similarity)
    )
    candidates = _with_normalized_lines(
        _build_candidate_groups(candidate_links), distinct_lines, texts
    )
    verified_links = link_in_tiles(
        candidates.withColumn("group", F.explode("groups")).drop("groups"),
        partial(_find_edit_distance_edges, rule=rule),
        F.greatest(F.lit(1 / _BLOCK_LINES), F.col("characters") / _BLOCK_CHARACTERS),
        partial(_with_root_offsets, rule=rule),
    )
    duplicates = lines.join(
        _select_canonical_lines(distinct_lines, verified_links), "node"
    ).filter(location != F.col("keeper"))
    return checkpoint_step(
        duplicates.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("line")).alias("lines")
        )
    )


def dedupe_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from ``text`` and list their numbers in ``removed_lines``.

    All rows are returned. A null text stays null, and a text whose lines are all removed becomes empty.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        return {
            "text": _remove_lines(annotation),
            "removed_lines": F.coalesce(annotation["lines"], F.array()),
        }

    return apply_annotations(docs, find_duplicate_lines(docs, rule), build_columns)


def drop_duplicate_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines and drop rows whose remaining text is null or blank. No columns are added."""
    deduped = apply_annotations(
        docs,
        find_duplicate_lines(docs, rule),
        lambda annotation: {"text": _remove_lines(annotation)},
    )
    return deduped.filter(F.col("text").rlike(r"\S"))


def simhash(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a 64-bit SimHash of the distinct word hashes in each segment, one bit per random hyperplane.

    The hyperplane coordinates are heavy-tailed (Li et al., "Sign Cauchy Projections and Chi-Square Kernel", 2013).
    Changing a word then flips fewer than half as many bits as with +/-1 coordinates, while unrelated lines still
    differ in about half of their bits. Segments must be non-empty.
    """
    word_hashes, _, bounds = unique_per_segment(hashes, bounds)
    word_hashes |= np.uint32(1)
    sign_bits = np.empty((SIMHASH_BITS, len(bounds) - 1), bool)
    for bit, multiplier in enumerate(odd_multipliers(SIMHASH_BITS)):
        coordinates = (word_hashes * multiplier).view(np.int32).astype(np.float32)
        coordinates *= np.abs(coordinates)
        sign_bits[bit] = (
            np.add.reduceat(np.reciprocal(coordinates, out=coordinates), bounds[:-1])
            > 0
        )
    return np.packbits(sign_bits.T.ravel()).view(np.int64)


def pigeonhole_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that any two SimHashes within ``max_distance`` are equal under at least one mask.

    If the bits are split into ``max_distance + k`` blocks, at least ``k`` blocks match exactly (Manku et al.,
    "Detecting Near-Duplicates for Web Crawling", 2007). ``k`` grows with the number of fingerprints to limit
    random collisions. It affects only performance, not the result.
    """
    if not 0 <= max_distance < SIMHASH_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {SIMHASH_BITS // 2 - 1}")
    for num_matching in range(1, SIMHASH_BITS - max_distance + 1):
        num_blocks = max_distance + num_matching
        if (
            num_fingerprints / 2 ** (SIMHASH_BITS * num_matching / num_blocks)
            <= _BLOCK_FINGERPRINTS
        ):
            break
    boundaries = [
        1 << SIMHASH_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    masks = [
        sum(block_masks)
        for block_masks in combinations(
            [high - low for low, high in pairwise(boundaries)], num_matching
        )
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint_lines(ids: np.ndarray, texts: pa.Array) -> dict:
    words = TokenizedBatch(texts)
    text_indices, line_numbers, bounds = words.lines()
    has_words = bounds[:-1] < bounds[1:]
    bounds = np.unique(bounds)
    return {
        "doc_id": ids[text_indices[has_words]],
        "line": line_numbers[has_words],
        "node": words.run_hashes(bounds[:-1], bounds[1:]).view(np.int64),
        "simhash": simhash(words.hashes, bounds),
    }


def _link_by_simhash(distinct_lines: DataFrame, max_distance: int) -> DataFrame:
    masks = pigeonhole_masks(max_distance, distinct_lines.count())
    bucket_keys = F.array(
        *(F.xxhash64(F.lit(mask), F.col("simhash").bitwiseAND(mask)) for mask in masks)
    )
    buckets = distinct_lines.select(
        "node", "simhash", F.explode(bucket_keys).alias("group")
    )
    return link_in_tiles(
        buckets,
        partial(_find_hamming_pairs, max_distance=max_distance),
        F.lit(1 / _BLOCK_FINGERPRINTS),
    )


def _build_candidate_groups(candidate_links: DataFrame) -> DataFrame:
    """Assign ``groups`` to each candidate ``node`` so that any two nodes with the same root share a group.

    Near-duplicates appear together in many tiles under different roots. Each root is replaced by the smallest root of
    any of its nodes, so that they are compared in one group instead of once per root.
    """
    members = checkpoint_small_step(candidate_links.select("node", "root").distinct())
    min_roots = members.groupBy("node").agg(F.min("root").alias("group"))
    root_groups = checkpoint_small_step(
        members.join(min_roots, "node")
        .groupBy("root")
        .agg(F.min("group").alias("group"))
    )
    return (
        members.join(root_groups, "root")
        .groupBy("node")
        .agg(F.collect_set("group").alias("groups"))
    )


def _find_hamming_pairs(tile: Tile, max_distance: int) -> Iterator[Pairs]:
    fingerprints = tile["simhash"].view(np.uint64)
    return tile.pairs(
        lambda left, right: np.bitwise_count(
            fingerprints[left, None] ^ fingerprints[right]
        )
        <= max_distance
    )


def _with_normalized_lines(
    candidate_groups: DataFrame, distinct_lines: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch each candidate line from the document in which it first occurs, and normalize it."""
    candidates_by_doc = checkpoint_step(
        candidate_groups.join(distinct_lines, "node")
        .groupBy("first.doc_id")
        .agg(F.collect_list(F.struct("node", "groups", "first.line")).alias("wanted"))
    )
    # Splitting inside a one-element array makes Spark split each text once, not once per candidate line.
    extracted_lines = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.transform(
            "wanted", lambda entry: entry.withField("form", F.get(lines, entry["line"]))
        ),
    )
    normalized_line = F.concat_ws(
        " ", F.regexp_extract_all(F.lower("form"), F.lit(WORD_PATTERN), 0)
    )
    candidates = (
        join_texts(texts, candidates_by_doc, "doc_id")
        .select(F.inline(extracted_lines[0]))
        .withColumn("form", normalized_line)
    )
    return checkpoint_small_step(
        candidates.withColumn("characters", F.length("form")).drop("line")
    )


def _with_chained_flag(batch: pa.RecordBatch, rule: LineDedupConfig) -> pa.RecordBatch:
    """Add a ``chained`` flag for rows that are guaranteed to be similar to the previous row in their tile.

    This check alone fully resolves most tiles.
    """
    lines = batch["form"].to_numpy(zero_copy_only=False)
    lengths = batch["characters"].to_numpy()
    rows = np.flatnonzero(
        ~row_change_mask(batch["group"].to_numpy(), batch["tile"].to_numpy())
    )
    max_lengths = np.maximum(lengths[rows - 1], lengths[rows]).clip(1)
    chained = np.zeros(len(batch), bool)
    chained[rows] = (
        max_lengths - edit_distance_upper_bounds(lines[rows - 1], lines[rows])
    ) / max_lengths >= rule.min_similarity
    return batch.append_column("chained", pa.array(chained))


def _with_root_offsets(batch: pa.RecordBatch, rule: LineDedupConfig) -> pa.RecordBatch:
    """Compute components for many tiles at once, adding ``to_root``: the offset back to the component's first row.

    The first and last tiles may continue in another batch, so their rows get -1 and are handled by
    ``_find_edit_distance_edges``.
    """
    batch = _with_chained_flag(batch, rule)
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.column_names
    }
    chain_roots = _chain_roots(columns["chained"])
    tile_starts = np.flatnonzero(row_change_mask(columns["group"], columns["tile"]))[1:]
    tiles = (
        Tile(columns, slice(start, end))
        for start, end in pairwise(tile_starts.tolist())
        if chain_roots[end - 1] != start
    )
    pairs = (
        (left + tile.rows.start, right + tile.rows.start)
        for tile in tiles
        for left, right in _iter_candidate_pairs(tile, chain_roots[tile.rows], rule)
    )
    rows = np.arange(len(batch))
    to_root = np.full(len(batch), -1)
    if len(tile_starts):
        interior = slice(tile_starts[0], tile_starts[-1])
        to_root[interior] = (
            rows
            - _connect_components(
                columns["form"], columns["characters"], chain_roots.copy(), pairs, rule
            )
        )[interior]
    return batch.append_column("to_root", pa.array(to_root))


def _find_edit_distance_edges(tile: Tile, rule: LineDedupConfig) -> Iterator[Pairs]:
    """Yield edges that span each connected component in the tile. Pairs already connected are not compared."""
    rows = np.arange(len(tile))
    if "to_root" in tile.columns and tile["to_root"][0] == 0:
        roots = rows - tile["to_root"]
    else:
        chain_roots = (
            _chain_roots(tile["chained"]) if "chained" in tile.columns else rows
        )
        roots = _connect_components(
            tile["form"],
            tile["characters"],
            chain_roots.copy(),
            _iter_candidate_pairs(tile, chain_roots, rule),
            rule,
        )
    if len(non_root_rows := (roots != rows).nonzero()[0]):
        yield roots[non_root_rows], non_root_rows


def _chain_roots(chained: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(chained, 0, np.arange(len(chained))))


def _iter_candidate_pairs(
    tile: Tile, roots: np.ndarray, rule: LineDedupConfig
) -> Iterator[Pairs]:
    """Iterate over the pairs that have different roots and pass the length filter."""
    lengths = tile["characters"]
    min_lengths = lengths - max_allowed_edits(lengths, rule.min_similarity).astype(
        lengths.dtype
    )

    def is_candidate_pair(left: slice, right: slice) -> np.ndarray:
        similar_length = (lengths[left, None] >= min_lengths[right]) & (
            min_lengths[left, None] <= lengths[right]
        )
        return similar_length & (roots[left, None] != roots[right])

    return tile.pairs(is_candidate_pair)


def _connect_components(
    lines: np.ndarray,
    lengths: np.ndarray,
    roots: np.ndarray,
    pairs: Iterable[Pairs],
    rule: LineDedupConfig,
) -> np.ndarray:
    """Union all similar pairs and return each row's root.

    Among near-duplicates, a few edges connect almost all rows. Pairs are therefore verified in stages: two per
    component, then the top-ranked pair between any two components that are still separate, and finally the rest.
    """
    for left, right in batch_pairs(pairs, _PAIRS_PER_BATCH):
        left, right = _filter_unconnected_pairs(roots, left, right)
        # When a few components have many pairs, verifying an arbitrary pair from each is cheaper than ranking them all.
        pair_by_root = np.full(len(roots), -1)
        pair_by_root[roots[left]] = pair_by_root[roots[right]] = np.arange(len(left))
        if len(
            sampled := np.unique(pair_by_root[pair_by_root >= 0])
        ) * _PAIRS_PER_TRIAL < len(left):
            roots = _union_similar_pairs(
                lines,
                lengths,
                roots,
                (left[sampled], right[sampled]),
                rule.min_similarity,
            )
            left, right = _filter_unconnected_pairs(roots, left, right)

        # An edit removes at most one character, so the unmatched character count is a lower bound on edit distance.
        # Pairs with the lowest bound relative to their length are the most likely to match.
        max_lengths = np.maximum(lengths[left], lengths[right])
        min_edits = max_lengths - _count_shared_characters(lines, left, right)
        feasible = min_edits <= max_allowed_edits(max_lengths, rule.min_similarity)
        endpoints = np.column_stack([left[feasible], right[feasible]])
        ranked = np.argsort(min_edits[feasible] / max_lengths[feasible].clip(1))
        pending = np.ones(len(endpoints), bool)

        for pick_pairs in (
            _pick_two_pairs_per_component,
            _pick_one_pair_between_components,
            None,
        ):
            endpoint_roots = roots[endpoints]
            pending &= endpoint_roots[:, 0] != endpoint_roots[:, 1]
            ranked = ranked[pending[ranked]]
            selected = pick_pairs(endpoint_roots, ranked) if pick_pairs else ranked
            roots = _union_similar_pairs(
                lines, lengths, roots, tuple(endpoints[selected].T), rule.min_similarity
            )
            pending[selected] = False
    return roots


def _filter_unconnected_pairs(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Pairs:
    unconnected = roots[left] != roots[right]
    return left[unconnected], right[unconnected]


def _pick_two_pairs_per_component(
    sets: np.ndarray, likeliest: np.ndarray
) -> np.ndarray:
    """Pick each component's top-ranked pair and its first pair, whose other endpoint many components share."""
    orders = likeliest, np.sort(likeliest)
    return np.union1d(
        *(order[np.unique(sets[order], return_index=True)[1] // 2] for order in orders)
    )


def _pick_one_pair_between_components(
    sets: np.ndarray, likeliest: np.ndarray
) -> np.ndarray:
    left_roots, right_roots = sets[likeliest].T
    return likeliest[
        np.unique(
            np.minimum(left_roots, right_roots) << 32
            | np.maximum(left_roots, right_roots),
            return_index=True,
        )[1]
    ]


def _count_shared_characters(
    lines: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    char_counts = np.zeros((len(lines), _CHAR_BUCKETS), np.int32)
    shared_counts = np.empty(len(left), np.int32)
    for row in np.flatnonzero(np.bincount(np.concatenate([left, right]))).tolist():
        char_counts[row] = np.bincount(
            code_points(lines[row]) % _CHAR_BUCKETS, None, _CHAR_BUCKETS
        )
    for start in range(0, len(left), _PAIRS_PER_COUNT_BATCH):
        chunk = slice(start, start + _PAIRS_PER_COUNT_BATCH)
        shared_counts[chunk] = np.minimum(
            char_counts[left[chunk]], char_counts[right[chunk]]
        ).sum(axis=1, dtype=np.int32)
    return shared_counts


def _union_similar_pairs(
    lines: np.ndarray,
    lengths: np.ndarray,
    roots: np.ndarray,
    pairs: Pairs,
    similarity: float,
) -> np.ndarray:
    max_lengths = np.maximum(lengths[pairs[0]], lengths[pairs[1]]).clip(1)
    length_buckets = np.frexp(max_lengths)[1]
    for bucket in np.unique(length_buckets):
        left, right, pair_lengths = (
            values[length_buckets == bucket] for values in (*pairs, max_lengths)
        )
        max_edits = max_allowed_edits(pair_lengths, similarity)
        if (
            len(pair_lengths) >= _MIN_VECTORIZED_PAIRS
            and pair_lengths.max() < _MAX_VECTORIZED_CHARACTERS
        ):
            is_similar = (
                pair_lengths - bounded_edit_distances(lines, left, right, max_edits)
            ) / pair_lengths >= similarity
            roots = union_components(roots, left[is_similar], right[is_similar])
            continue
        order = np.argsort(left, kind="stable")
        for row_pairs in np.split(
            order, np.flatnonzero(row_change_mask(left[order]))[1:]
        ):
            row = left[row_pairs[0]]
            row_pairs = row_pairs[roots[right[row_pairs]] != roots[row]]
            for pair in (
                row_pairs[
                    prefilter_by_edit_distance(
                        lines[row], lines[right[row_pairs]], max_edits[row_pairs]
                    )
                ]
                if len(row_pairs) > 1
                else row_pairs
            ):
                if roots[row] != roots[right[pair]] and are_similar(
                    lines[row], lines[right[pair]], similarity
                ):
                    roots = union_components(roots, left[[pair]], right[[pair]])
    return roots


def _select_canonical_lines(
    distinct_lines: DataFrame, verified_links: DataFrame
) -> DataFrame:
    """Return the location of the line to keep for each ``node`` that has exact or near duplicates."""
    duplicated = checkpoint_step(
        distinct_lines.join(resolve_components(verified_links), "node", "left")
        .filter("occurrences > 1 OR component IS NOT NULL")
        .select("node", "first", F.coalesce("component", "node").alias("component"))
    )
    canonical = checkpoint_step(
        duplicated.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    return duplicated.join(canonical, "component").select("node", "keeper")


def _remove_lines(annotation: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), annotation["lines"]
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: F.get(lines, line_number)),
            "\n",
        )

    return F.when(annotation.isNull(), F.col("text")).otherwise(
        F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]
    )
