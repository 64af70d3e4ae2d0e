"""Candidate generation for edit-similarity matching of lines, based on character n-grams.

Edits leave parts of a line unchanged, so similar lines share n-grams. Lines are compared if they select the same
n-gram as a seed, and remain candidates if they pass filters on length, character counts and an n-gram bitmap.

The n-gram size depends on the similarity threshold and on a line's scale, the bit length of its character count.
A pair is compared at the scale of its longer line, so each line is sketched at every scale a longer match can have.
Short lines use all their n-grams as seeds, so there are no false negatives. Longer lines select seeds by MinHash.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    row_change_mask,
    unique_per_segment,
    splitmix64,
    segment_indices,
)
from martwright.llm.batches import map_texts
from martwright.llm.edits import max_allowed_edits
from martwright.llm.steps import checkpoint_step
from martwright.llm.tiles import (
    Pairs,
    Tile,
    find_skewed_groups,
    link_in_blocks,
    batch_pairs,
)
from martwright.llm.words import TokenizedBatch

_SHORT_SCALE = 5
_NUM_TABLES = 32
_NGRAM_BITMAP_BITS = 512
_LETTER_KINDS, _LETTER_LEVELS = 32, 4
# How far the correlation of two bitmaps may fall below the fraction of n-grams expected to survive random edits.
_CORRELATION_TOLERANCE = 0.16
_BLOCK_SEEDS = 131_072
_CHUNKS_PER_BLOCK = 16
_LINES_PER_BUNDLE = 64
_LINES_PER_PACKING_BATCH = 50_000
_LINES_PER_TASK = 250_000
_PAIRS_PER_BATCH = 16_384
# Hash tables are searched a few per pass to limit how much seed data is on disk at once.
_TABLES_PER_PASS = 3
_SEEDS_PER_PASS = 3_000_000
_SKETCH_WORDS = (_NGRAM_BITMAP_BITS + _LETTER_KINDS * _LETTER_LEVELS) // 64
# A raw-bytes dtype lets NumPy copy a sketch in one operation rather than word by word.
_SKETCH_DTYPE = np.dtype((np.void, 8 * _SKETCH_WORDS))
_SEED_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("seed", "i4"),
        ("length", "i4"),
        ("sketch", _SKETCH_DTYPE),
        ("scale", "i1"),
    ]
)
_RAW_SEED_DTYPE = np.dtype((np.void, _SEED_DTYPE.itemsize))
_SEED_REF_DTYPE = np.dtype([("seed", "i4"), ("line", "u1")])
_TABLE_COLUMNS = [f"table_{table}" for table in range(_NUM_TABLES)]


def link_by_seeds(texts: DataFrame, similarity: float) -> DataFrame:
    """Link lines that may meet the edit similarity threshold. The output has the same format as ``link_in_tiles``."""
    schema = "node long, scale int, length int, sketch binary, seeds binary"
    sketches = map_texts(texts, partial(_sketch_lines, similarity=similarity), schema)
    bundle_schema = ", ".join(
        ["size long", *(f"{name} binary" for name in ("lines", *_TABLE_COLUMNS))]
    )
    lines = sketches.repartition("node").dropDuplicates(["node", "scale"])
    bundles = checkpoint_step(lines.mapInArrow(_bundle_lines, bundle_schema))
    num_lines = bundles.agg(F.sum("size")).first()[0] or 1
    # Use fewer partitions: packing is cheap relative to Python task startup, and it is repeated on every pass.
    bundles = bundles.coalesce(
        max(
            num_lines // _LINES_PER_TASK,
            texts.sparkSession.sparkContext.defaultParallelism,
        )
    )
    tables_per_pass = min(
        max(_TABLES_PER_PASS, _SEEDS_PER_PASS // num_lines), _NUM_TABLES
    )
    # Most seeds are rare, so many are bucketed into one group and then separated by sorting.
    chunk_options = {
        "step": tables_per_pass,
        "groups": 4 * num_lines * tables_per_pass // _BLOCK_SEEDS + 1,
        "most": _BLOCK_SEEDS // _CHUNKS_PER_BLOCK,
    }
    chunk_sizes = bundles.select(_TABLE_COLUMNS).mapInArrow(
        partial(_compute_chunk_sizes, **chunk_options), "group long, size long"
    )
    skewed_groups = find_skewed_groups(chunk_sizes, F.col("size") / _BLOCK_SEEDS)
    find_edges = partial(_find_candidate_edges, similarity=similarity)

    def run_pass(first_table: int) -> DataFrame:
        pass_bundles = bundles.select(
            "lines", *_TABLE_COLUMNS[first_table : first_table + tables_per_pass]
        )
        chunks = pass_bundles.mapInArrow(
            partial(_pack_seed_chunks, **chunk_options),
            "group long, node long, seeds binary",
        )
        return link_in_blocks(chunks, skewed_groups, find_edges, _unpack_seed_chunks)

    return reduce(
        DataFrame.union, map(run_pass, range(0, _NUM_TABLES, tables_per_pass))
    )


def _bundle_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack many lines per row, with one column per hash table, so a pass reads few rows and only the seeds it needs."""
    for lines in _coalesce_batches(batches, _LINES_PER_PACKING_BATCH):
        packed = np.zeros(len(lines), _SEED_DTYPE)
        packed["sketch"] = _from_binary(lines["sketch"], _SKETCH_DTYPE)[0]
        for name in ("node", "length", "scale"):
            packed[name] = lines[name].to_numpy()
        offsets = np.append(np.arange(0, len(lines), _LINES_PER_BUNDLE), len(lines))
        columns = {"size": np.diff(offsets), "lines": _to_binary(packed, offsets)}

        seeds, counts = _from_binary(lines["seeds"], np.int32)
        table_ids = (seeds & _NUM_TABLES - 1).astype(np.uint8)
        seed_line_idx = np.repeat(np.arange(len(lines), dtype=np.int32), counts)
        indices_by_table = np.split(
            np.argsort(table_ids, kind="stable"),
            np.cumsum(np.bincount(table_ids, None, _NUM_TABLES)),
        )
        for name, seed_idx in zip(_TABLE_COLUMNS, indices_by_table):
            seed_refs = np.empty(len(seed_idx), _SEED_REF_DTYPE)
            line_idx = seed_line_idx[seed_idx]
            seed_refs["seed"], seed_refs["line"] = (
                seeds[seed_idx],
                line_idx % _LINES_PER_BUNDLE,
            )
            columns[name] = _to_binary(seed_refs, np.searchsorted(line_idx, offsets))
        yield pa.record_batch(columns)


def _assign_seed_groups(seeds: np.ndarray, step: int, groups: int) -> np.ndarray:
    """Return each seed's group ID. Every pass of ``step`` tables gets its own range of ``groups`` IDs."""
    return (seeds & _NUM_TABLES - 1).astype(
        np.int64
    ) // step * groups + seeds // _NUM_TABLES % groups


def _chunk_offsets(groups: np.ndarray, most: int) -> np.ndarray:
    """Return offsets that split sorted group IDs into single-group chunks of at most ``most`` seeds."""
    is_start = row_change_mask(groups)
    is_start[::most] = True
    return np.append(np.flatnonzero(is_start), len(groups))


def _compute_chunk_sizes(
    batches: Iterator[pa.RecordBatch], step: int, groups: int, most: int
) -> Iterator[pa.RecordBatch]:
    for bundles in _coalesce_batches(
        batches, _LINES_PER_PACKING_BATCH // _LINES_PER_BUNDLE
    ):
        seeds = np.concatenate(
            [
                _from_binary(table, _SEED_REF_DTYPE)[0]["seed"]
                for table in bundles.columns
            ]
        )
        group_ids = np.sort(_assign_seed_groups(seeds, step, groups))
        offsets = _chunk_offsets(group_ids, most)
        yield pa.record_batch(
            {"group": group_ids[offsets[:-1]], "size": np.diff(offsets)}
        )


def _pack_seed_chunks(
    batches: Iterator[pa.RecordBatch], step: int, groups: int, most: int
) -> Iterator[pa.RecordBatch]:
    """Pack the seeds of one pass and their lines' sketches into chunks, one row per single-group chunk.

    With one row per seed, Spark's shuffle and sort would cost more than the search itself.
    """
    for bundles in _coalesce_batches(
        batches,
        _LINES_PER_PACKING_BATCH * _TABLES_PER_PASS // step // _LINES_PER_BUNDLE,
    ):
        lines, bundle_sizes = _from_binary(bundles["lines"], _RAW_SEED_DTYPE)
        tables = [
            _from_binary(table, _SEED_REF_DTYPE)
            for table in bundles.drop_columns("lines").columns
        ]
        seeds = np.concatenate([seed_refs["seed"] for seed_refs, _ in tables])
        if not len(seeds):
            continue
        bundle_starts = lengths_to_offsets(bundle_sizes)[:-1]
        line_idx = np.concatenate(
            [
                np.repeat(bundle_starts, counts) + seed_refs["line"]
                for seed_refs, counts in tables
            ]
        )
        group_ids = _assign_seed_groups(seeds, step, groups)
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
        )
        packed = lines.take(line_idx[order]).view(_SEED_DTYPE)
        packed["seed"] = seeds[order]
        offsets = _chunk_offsets(group_ids[order], most)
        columns = [
            group_ids[order[offsets[:-1]]],
            packed["node"][offsets[:-1]],
            _to_binary(packed, offsets),
        ]
        yield pa.record_batch(columns, ["group", "node", "seeds"])


def _unpack_seed_chunks(parcels: Tile) -> Tile:
    packed = np.frombuffer(b"".join(parcels["seeds"]), _SEED_DTYPE)
    sides = np.repeat(
        parcels["side"],
        [len(chunk) // _SEED_DTYPE.itemsize for chunk in parcels["seeds"]],
    )
    return Tile(
        {name: packed[name] for name in _SEED_DTYPE.names} | {"side": sides},
        slice(0, len(packed)),
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment as one binary value, which Spark copies in bulk rather than element by element."""
    buffers = [(offsets * values.itemsize).astype(np.int32), values.view(np.uint8)]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _from_binary(
    column: pa.ChunkedArray, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of values and the length of each segment."""
    segments = column.cast(pa.binary()).combine_chunks()
    offsets = (
        np.frombuffer(
            segments.buffers()[1], np.int32, len(segments) + 1, 4 * segments.offset
        )
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(segments.buffers()[2], dtype, offsets[-1])[
        offsets[0] :
    ], np.diff(offsets)


def _ngram_sizes(scale: int, similarity: float) -> tuple[int, int]:
    """Return the n-gram sizes, in characters, for seeds and for the bitmap."""
    if scale <= _SHORT_SCALE:
        # Pigeonhole principle: k edits split a space-padded line into k + 1 pieces, one of at least average length.
        lengths = np.arange(1 << scale - 1, 1 << scale)
        guaranteed_size = int(
            ((lengths + 2) // (max_allowed_edits(lengths, similarity) + 1)).min()
        )
        return guaranteed_size, min(guaranteed_size, 3)
    # Longer lines share more n-grams by chance, but are also more likely to contain a long unedited substring.
    edit_spacing = 1 / max(1 - similarity, 0.1)
    seed_factor = min(0.15 * (scale + 1), 1.5)
    bitmap_factor = min(max(0.15 * (scale - 4), 0.45), 1.05)
    return max(round(seed_factor * edit_spacing), 1), max(
        round(bitmap_factor * edit_spacing), 1
    )


def _sketch_lines(_: np.ndarray, texts: pa.Array, similarity: float) -> dict:
    words = TokenizedBatch(texts)
    line_offsets = np.unique(words.lines()[2])
    characters, space_positions = words.spaced_characters()
    # Deduplicate within the slice to avoid skew: all copies of a frequent line would be shuffled to the same task.
    nodes, first_idx = np.unique(
        words.run_hashes(line_offsets[:-1], line_offsets[1:]).view(np.int64),
        return_index=True,
    )
    starts = space_positions[line_offsets[first_idx]]
    lengths = np.diff(space_positions[line_offsets])[first_idx] - 1
    base_scales = np.frexp(lengths)[1]
    max_match_lengths = np.minimum(
        lengths / max(similarity, 1e-9) + 1e-6, np.iinfo(np.int32).max
    )
    line_idx, scale_offsets = segment_indices(
        np.frexp(max_match_lengths)[1] - base_scales + 1
    )
    scales = base_scales[line_idx] + scale_offsets
    line_idx = line_idx[np.argsort(scales, kind="stable")]
    scales = np.sort(scales)

    sketches, seeds = [], [pa.array([], pa.binary())]
    for scale in np.unique(scales).tolist():
        selected = line_idx[scales == scale]
        padded_lengths = lengths[selected] + 2
        spans = zip(
            starts[selected].tolist(), (starts[selected] + padded_lengths).tolist()
        )
        char_codes = np.concatenate(
            [characters[start:stop] for start, stop in spans]
        ).astype(np.uint64)
        hash_cache = {1: char_codes}
        seed_ngrams, bitmap_ngrams = (
            _grams(hash_cache, padded_lengths, size)
            for size in _ngram_sizes(scale, similarity)
        )
        bits = np.hstack(
            [
                _ngram_bitmaps(*bitmap_ngrams, scale, similarity),
                _char_count_bitmaps(char_codes, padded_lengths),
            ]
        )
        sketches += map(bytes, np.packbits(bits, axis=1))
        seeds.append(
            _all_seeds(*seed_ngrams)
            if scale <= _SHORT_SCALE
            else _minhash_seeds(*seed_ngrams)
        )
    return {
        "node": nodes[line_idx],
        "scale": scales,
        "length": lengths[line_idx],
        "sketch": pa.array(sketches, pa.binary()),
        "seeds": pa.concat_arrays(seeds),
    }


def _rolling_hashes(cache: dict[int, np.ndarray], size: int) -> np.ndarray:
    """Hash the ``size`` characters at each position by combining two shorter hashes. ``cache`` memoizes by size."""
    if size not in cache:
        prefix_size = max(
            (cached_size for cached_size in cache if size - cached_size in cache),
            default=size // 2,
        )
        hashes = _rolling_hashes(cache, prefix_size) * np.uint64(
            pow(int(GOLDEN_RATIO), size - prefix_size, 2**64)
        )
        hashes[:-prefix_size] += _rolling_hashes(cache, size - prefix_size)[
            prefix_size:
        ]
        cache[size] = hashes
    return cache[size]


def _grams(
    cache: dict[int, np.ndarray], lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of ``size`` characters in each line, and the n-gram count per line."""
    hashes = _rolling_hashes(cache, size)
    counts = np.maximum(lengths - size + 1, 0)
    within_line = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([counts, lengths - counts]).ravel(),
    )
    return splitmix64(hashes[within_line]), counts


def _all_seeds(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    seeds, _, offsets = unique_per_segment(hashes, lengths_to_offsets(counts))
    return _to_binary(seeds, offsets)


def _minhash_seeds(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Return each line's minimum hash in every non-empty table (Li et al., "One Permutation Hashing", 2012)."""
    values = hashes.view(np.int64)
    sentinel = np.iinfo(np.int64).max
    min_hashes = np.full((len(counts), _NUM_TABLES), sentinel)
    flat_idx = np.repeat(np.arange(len(counts)) * _NUM_TABLES, counts) + (
        values & _NUM_TABLES - 1
    )
    np.minimum.at(min_hashes.ravel(), flat_idx, values)
    non_empty = min_hashes != sentinel
    return _to_binary(
        min_hashes[non_empty].astype(np.int32),
        lengths_to_offsets(non_empty.sum(axis=1)),
    )


def _ngram_bitmaps(
    hashes: np.ndarray, counts: np.ndarray, scale: int, similarity: float
) -> np.ndarray:
    """Build a bitmap of each line's n-gram hashes, wide enough to stay about half empty, and return its first bits.

    Unrelated lines share n-grams at arbitrary positions, while similar lines share them at nearly the same position.
    Hashes are therefore salted by section of the line, with sections long relative to the shift that edits can cause.
    """
    num_sections = max(
        int(min(scale - 4, 8) * 0.15 / max(1 - similarity, 0.15) + 1e-6), 1
    )
    section_sizes = np.diff(
        counts[:, None] * np.arange(num_sections + 1) // num_sections
    ).ravel()
    width = max(_NGRAM_BITMAP_BITS, 1 << scale)
    salts = (
        np.arange(len(counts))[:, None] * width
        | splitmix64(np.arange(num_sections)).view(np.int64) & width - 1
    )
    bitmaps = np.zeros((len(counts), width), bool)
    bitmaps.ravel()[
        (hashes.view(np.int64) & width - 1) ^ np.repeat(salts, section_sizes)
    ] = True
    return bitmaps[:, :_NGRAM_BITMAP_BITS]


def _char_count_bitmaps(char_codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each character bucket's capped count in unary. An edit sets at most one bit and clears at most one."""
    flat_idx = np.repeat(np.arange(len(lengths)) * _LETTER_KINDS, lengths)
    flat_idx += char_codes.view(np.int64) & _LETTER_KINDS - 1
    counts = np.bincount(flat_idx, None, len(lengths) * _LETTER_KINDS)
    unary_codes = np.arange(_LETTER_LEVELS + 1)[:, None] > np.arange(_LETTER_LEVELS)
    return unary_codes.take(counts, axis=0, mode="clip").reshape(len(lengths), -1)


def _find_candidate_edges(tile: Tile, similarity: float) -> Iterator[Pairs]:
    """Yield enough edges to connect every pair of lines that shares a seed and passes the length and sketch filters."""
    # Combine small batches, since each batch of edges costs a full pass over the tile.
    return batch_pairs(_iter_matching_pairs(tile, similarity), _PAIRS_PER_BATCH)


def _iter_matching_pairs(tile: Tile, similarity: float) -> Iterator[Pairs]:
    scales = tile["scale"].astype(np.int64)
    lengths = tile["length"].astype(np.int64)
    # A length fits in ``scale`` bits, so a single integer key sorts by seed, scale and length.
    sort_keys = tile["seed"].astype(np.int64) << 32 | 1 << scales | lengths
    order = np.argsort(sort_keys)
    # A line with no neighbour in its length range has no match in this tile, so skip loading its sketch.
    near_previous = np.diff(sort_keys[order]) <= max_allowed_edits(
        lengths[order[1:]], similarity
    )
    order = order[np.append(near_previous, False) | np.append(False, near_previous)]
    if not len(order):
        return
    sort_keys = sort_keys[order]
    sides = tile["side"][order]
    sketches = _Sketches(
        tile["sketch"][order], scales[order], lengths[order], similarity
    )
    window_starts = np.searchsorted(sort_keys, sort_keys - sketches.edits)
    rows = np.arange(len(order))

    # Adjacent matches form a connected chain whose other pairs need no check. This keeps near-duplicate groups cheap.
    rows_with_candidates = rows[window_starts < rows]
    longer, shorter = sketches.agreeing(rows_with_candidates, rows_with_candidates - 1)
    yield order[longer], order[shorter]
    chain_starts = rows.copy()
    chain_starts[longer] = 0
    window_stops = np.maximum(np.maximum.accumulate(chain_starts), window_starts)

    for side in np.unique(sides):
        probes, candidates, candidate_offsets = (
            rows[sides == side],
            rows[sides == -side],
            lengths_to_offsets(sides == -side),
        )
        starts = candidate_offsets[window_starts[probes]]
        counts = candidate_offsets[window_stops[probes]] - starts
        probes, starts, counts = (
            values[counts > 0] for values in (probes, starts, counts)
        )
        split_points = np.flatnonzero(
            row_change_mask(np.cumsum(counts) // _PAIRS_PER_BATCH)
        )
        for batch_probes, batch_starts, batch_counts in zip(
            *(np.split(values, split_points)[1:] for values in (probes, starts, counts))
        ):
            low = batch_starts.min()
            high = (batch_starts + batch_counts).max()
            if len(batch_probes) * (high - low) <= 2 * batch_counts.sum():
                # Lines with a frequent seed have nearly the same candidates, so a dense matrix beats a pair list.
                probe_idx, column_idx = sketches.correlated(
                    batch_probes[:, None], candidates[low:high]
                ).nonzero()
                window_idx = column_idx + low - batch_starts[probe_idx]
                in_window = (window_idx >= 0) & (window_idx < batch_counts[probe_idx])
                probe_idx = probe_idx[in_window]
                window_idx = window_idx[in_window]
            else:
                probe_idx, window_idx = segment_indices(batch_counts)
            longer, shorter = sketches.agreeing(
                batch_probes[probe_idx],
                candidates[batch_starts[probe_idx] + window_idx],
            )
            yield order[longer], order[shorter]


class _Sketches:
    """N-gram and character-count bitmaps for many lines, stored row-major so that each is a contiguous read."""

    def __init__(
        self,
        packed: np.ndarray,
        scales: np.ndarray,
        lengths: np.ndarray,
        similarity: float,
    ):
        bits = packed.view(np.uint64).reshape(-1, _SKETCH_WORDS)
        self.edits = max_allowed_edits(lengths, similarity)
        self._grams, self._letters = map(
            np.ascontiguousarray, np.hsplit(bits, [_NGRAM_BITMAP_BITS // 64])
        )
        self._gram_counts = _row_popcounts(self._grams).astype(np.float32)
        self._letter_counts = _row_popcounts(self._letters)
        ngram_sizes = np.array(
            [_ngram_sizes(scale, similarity)[1] for scale in range(1, scales.max() + 1)]
        )[scales - 1]
        self._most_lost = ngram_sizes * self.edits
        min_correlation = np.where(
            scales <= _SHORT_SCALE, -1, similarity**ngram_sizes - _CORRELATION_TOLERANCE
        )
        self._deviations = np.sqrt(
            self._gram_counts * (1 - self._gram_counts / _NGRAM_BITMAP_BITS)
        )
        self._needs = (min_correlation * self._deviations).astype(np.float32)

    def agreeing(self, longer: np.ndarray, shorter: np.ndarray) -> Pairs:
        """Return the pairs whose bitmaps are correlated and differ by no more than the allowed edits can explain."""
        passed = np.flatnonzero(self.correlated(longer, shorter))
        longer, shorter = longer[passed], shorter[passed]
        max_char_bits = np.maximum(
            self._letter_counts[longer], self._letter_counts[shorter]
        )
        passed = np.flatnonzero(
            max_char_bits - _count_shared_bits(self._letters, longer, shorter)
            <= self.edits[longer]
        )
        longer, shorter = longer[passed], shorter[passed]
        max_ngram_bits = np.maximum(
            self._gram_counts[longer], self._gram_counts[shorter]
        )
        passed = (
            max_ngram_bits - _count_shared_bits(self._grams, longer, shorter)
            <= self._most_lost[longer]
        )
        return longer[passed], shorter[passed]

    def correlated(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Return a mask of pairs whose n-gram bitmaps meet the correlation threshold. Row indices are broadcast."""
        expected_overlap = (
            self._gram_counts[longer] * self._gram_counts[shorter] / _NGRAM_BITMAP_BITS
        )
        return (
            _count_shared_bits(self._grams, longer, shorter) - expected_overlap
            >= self._needs[longer] * self._deviations[shorter]
        )


def _count_shared_bits(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the bits set in both bitmaps of each pair, or of all combinations if ``left`` is a column vector."""
    left_bitmaps = bitmaps.take(left.ravel(), axis=0)
    right_bitmaps = bitmaps.take(right, axis=0)
    if left.ndim == 1:
        return _row_popcounts(
            np.bitwise_and(left_bitmaps, right_bitmaps, out=left_bitmaps)
        )
    shared = np.zeros((len(left), len(right)), np.int16)
    for left_words, right_words in zip(left_bitmaps.T, right_bitmaps.T.copy()):
        shared += np.bitwise_count(left_words[:, None] & right_words)
    return shared


def _row_popcounts(bitmaps: np.ndarray) -> np.ndarray:
    """Count the set bits in each row. Adding whole columns is several times faster than summing such short rows."""
    paired_counts = np.bitwise_count(bitmaps).view(np.int16)
    return reduce(np.add, ((paired_counts & 0xFF) + (paired_counts >> 8)).T)
