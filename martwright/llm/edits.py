"""Levenshtein distance and edit similarity of strings.

The bit-parallel routines use the conventional notation: ``vp``/``vn`` and ``hp``/``hn`` are the positive and negative
vertical and horizontal deltas of the dynamic programming (DP) matrix, and ``d0`` marks zero diagonal deltas.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import lengths_to_offsets

_ANCHOR_CHARACTERS = 24
_BAND_WIDTH = 64
# Longer strings benefit little from batching.
_MAX_BATCHED_CHARACTERS = 2048
_COLUMNS_PER_BATCH = 2048
_STRIP_ROWS = 64
# Batches of pairs and cells are sized to fit in the CPU cache.
_PAIRS_PER_BATCH = 4096
_CELLS_PER_BATCH = 16_000
_CHAR_MASKS_PER_BATCH = 1 << 21
# Number of words to skip in each string to resynchronize after a mismatch, most likely first.
_RESYNC_OFFSETS = sorted(
    product(range(6), repeat=2), key=lambda skip: (max(skip), -min(skip))
)[1:]


def max_allowed_edits(lengths: np.ndarray, threshold: float) -> np.ndarray:
    """Return the maximum edit distance that meets the threshold, given the length of the longer string.

    A small epsilon prevents floating-point error from lowering the result.
    """
    return (lengths * (1 - threshold) + 1e-6).astype(np.int64)


def are_similar(first: str, second: str, threshold: float) -> bool:
    """Return whether 1 - Levenshtein distance / length of the longer string is at least the threshold.

    The exact distance takes quadratic time, so cheaper bounds are checked first. They never change the result.
    """
    max_length = max(len(first), len(second), 1)

    def meets_threshold(distance: int) -> bool:
        return (max_length - distance) / max_length >= threshold

    if not meets_threshold(abs(len(first) - len(second))):
        return False
    if meets_threshold(_anchored_upper_bound(first, second)):
        return True
    # Removing equal-length prefixes can't increase the distance, and a short suffix rules out unrelated strings.
    suffix_start = min(len(first), len(second)) * 3 // 4
    if not meets_threshold(edit_distance(first[suffix_start:], second[suffix_start:])):
        return False
    return all(
        map(meets_threshold, _iter_word_alignment_edits(first, second))
    ) or meets_threshold(edit_distance(first, second))


def prefilter_by_edit_distance(
    text: str, others: Sequence[str], max_edits: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``others`` that may be within their ``max_edits`` of ``text``, with no false negatives.

    Comparing suffixes rules out most strings. If several remain and the text is short enough, their full distances
    are computed in one batch.
    """
    suffix_start = len(text) * 2 // 3
    is_candidate = (
        edit_distances([other[suffix_start:] for other in others], text[suffix_start:])
        <= max_edits
    )
    if (
        len(remaining := np.flatnonzero(is_candidate)) > 1
        and len(text) <= _MAX_BATCHED_CHARACTERS
    ):
        is_candidate[remaining] = (
            edit_distances([others[row] for row in remaining], text)
            <= max_edits[remaining]
        )
    return is_candidate


def edit_distance_upper_bounds(firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """Return an upper bound on each pair's edit distance, at a fraction of the cost of computing them one by one.

    The bound is exact if the distance is below 62 and both strings have at most 2,048 characters.
    """
    first_lengths, second_lengths = (
        np.fromiter(map(len, texts), np.int64) for texts in (firsts, seconds)
    )
    bounds = np.maximum(first_lengths, second_lengths)
    eligible = np.flatnonzero(
        (np.abs(first_lengths - second_lengths) < _BAND_WIDTH - 1)
        & (bounds <= _MAX_BATCHED_CHARACTERS)
    )
    eligible = eligible[np.argsort(-second_lengths[eligible])]
    if len(eligible):
        bounds[eligible] = _banded_edit_distances(
            firsts[eligible],
            seconds[eligible],
            first_lengths[eligible],
            second_lengths[eligible],
        )
    return bounds


def bounded_edit_distances(
    texts: np.ndarray, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return the edit distance of each pair of texts, capped at ``max_edits + 1``.

    The computation is vectorized across pairs, so it works best with many pairs of similar length.
    """
    used_indices, inverse = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = np.split(inverse, 2)
    lengths = np.fromiter(map(len, texts[used_indices]), np.int64)
    codes = code_points("".join(texts[used_indices]) + "\0")
    in_alphabet = np.bincount(codes) > 0
    padding = _STRIP_ROWS + 2 * max_edits.max(initial=0)
    alphabet_size = int(in_alphabet.sum())
    starts = lengths_to_offsets(lengths) + padding
    char_ids = np.pad(
        (np.cumsum(in_alphabet) - 1).astype(np.min_scalar_type(alphabet_size))[codes],
        padding,
    )
    distances = np.abs(lengths[left] - lengths[right])
    candidates = np.flatnonzero(distances <= max_edits)
    candidates = candidates[np.argsort(max_edits[candidates])]
    num_batches = -(
        -len(candidates)
        // min(_PAIRS_PER_BATCH, _CHAR_MASKS_PER_BATCH // alphabet_size)
    )
    for batch in np.array_split(candidates, num_batches) if num_batches else ():
        i, j = left[batch], right[batch]
        distances[batch] = _blockwise_edit_distances(
            char_ids, starts[i], starts[j], lengths[i], lengths[j], max_edits[batch]
        )
    return np.minimum(distances, max_edits + 1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def edit_distance(first: str, second: str) -> int:
    """Return the Levenshtein distance between two strings."""
    return int(edit_distances([first], second)[0])


def edit_distances(others: Sequence[str], text: str) -> np.ndarray:
    """Return the Levenshtein distance from one or more strings to a text, using Myers' bit-vector algorithm (1999).

    Each DP column is stored as two bitsets, marking the rows with positive and negative deltas. The matrices of all
    strings are stacked, each followed by a separator row that stops carries, so the text is scanned only once.
    """

    def to_bitset(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")

    def count_bits_per_string(bitset: int) -> np.ndarray:
        flags = np.unpackbits(
            np.frombuffer(bitset.to_bytes(len(codes) // 8 + 1, "little"), np.uint8),
            bitorder="little",
        )
        return np.add.reduceat(flags, offsets[:-1], dtype=np.int64)

    codes = code_points("\0".join(others) + "\0")
    offsets = lengths_to_offsets([len(other) + 1 for other in others])
    is_separator = np.zeros(len(codes), bool)
    is_separator[offsets[1:] - 1] = True
    all_rows = to_bitset(~is_separator)
    first_rows = to_bitset(is_separator) << 1 | 1
    char_masks = {
        character: to_bitset(codes == ord(character)) & all_rows
        for character in set(text)
    }
    vp, vn = all_rows, 0
    for character in text:
        eq = char_masks[character] | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp = (vn | (all_rows ^ (d0 | vp))) << 1 | first_rows
        hn = (vp & d0) << 1
        vp = (hn | (all_rows ^ (d0 | hp))) & all_rows
        vn = hp & d0 & all_rows
    return len(text) + count_bits_per_string(vp) - count_bits_per_string(vn)


def _banded_edit_distances(
    firsts: np.ndarray, seconds: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the cost of each pair's best alignment within a band of 64 diagonals (Hyyrö, 2003).

    ``columns`` must be sorted in descending order. Each column's band fits in one integer, so the computation is
    vectorized across all pairs.
    """
    upper_diagonals = _BAND_WIDTH // 2 - 1 - (rows - columns) // 2
    widths = (columns + _BAND_WIDTH).tolist()
    padded = (
        ("\0" * left_pad + text).ljust(width, "\0")
        for text, left_pad, width in zip(firsts, upper_diagonals.tolist(), widths)
    )
    bands = sliding_window_view(code_points("".join(padded)), _BAND_WIDTH)
    codes = code_points(("\0" * _BAND_WIDTH).join(seconds) + "\0")
    batches = (
        slice(start, start + _COLUMNS_PER_BATCH)
        for start in range(0, len(codes), _COLUMNS_PER_BATCH)
    )
    matches = np.concatenate(
        [
            np.packbits(bands[batch] == codes[batch, None], bitorder="little")
            for batch in batches
        ]
    )
    matches = matches.view("<u8")
    starts = lengths_to_offsets(widths)

    vn = (1 << upper_diagonals.astype(np.uint64)) - 1
    vp = ~vn
    final_diagonal = 1 << (upper_diagonals + rows - columns).astype(np.uint64)
    distances = np.abs(rows - columns)
    for column, num_active in enumerate(
        np.searchsorted(-columns, -np.arange(columns[0])).tolist()
    ):
        vp, vn = vp[:num_active], vn[:num_active]
        eq = matches[starts[:num_active] + column] | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        distances[:num_active] += d0 & final_diagonal[:num_active] == 0
        hp, d0_shifted = vn | ~(d0 | vp), d0 >> 1
        vp = (vp & d0) | ~(d0_shifted | hp)
        vn = hp & d0_shifted
    return distances


def _blockwise_edit_distances(
    char_ids: np.ndarray,
    starts: np.ndarray,
    others: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Return the edit distances between the strings at offsets ``starts`` and ``others`` in ``char_ids``.

    Results are exact up to ``max_edits``. Each DP matrix is processed in strips of 64 rows, restricted to the
    diagonals reachable within that limit (Ukkonen, 1985). Values on the final diagonal never decrease, so a pair is
    pruned as soon as that diagonal exceeds its limit.
    """
    length_diffs = columns - rows
    alphabet_size = int(char_ids.max()) + 1
    min_diagonals = (
        np.minimum(length_diffs, 0) - (max_edits - np.abs(length_diffs)) // 2
    )
    positions = np.arange(_STRIP_ROWS + max_edits.max(), dtype=np.int32)[:, None]
    # The row above each strip is delta-encoded: its first value, then the horizontal deltas between columns.
    base_values = -min_diagonals
    steps = np.where(positions + min_diagonals < 0, np.int8(-1), np.int8(1))
    distances = np.empty(len(rows), np.int64)
    pairs = np.arange(len(rows))
    row_offset = 0
    while len(pairs):
        heights = np.minimum(rows[pairs] - row_offset, _STRIP_ROWS)
        strip_starts, strip_ids = np.unique(
            starts[pairs] + row_offset, return_inverse=True
        )
        char_masks = np.zeros(len(strip_starts) * alphabet_size, np.uint64)
        mask_offsets = np.arange(len(strip_starts)) * alphabet_size
        mask_indices = (
            sliding_window_view(char_ids, _STRIP_ROWS)[strip_starts]
            + mask_offsets[:, None]
        )
        np.add.at(
            char_masks,
            mask_indices.ravel(),
            np.tile(1 << np.arange(_STRIP_ROWS, dtype=np.uint64), len(strip_starts)),
        )
        bands = sliding_window_view(char_ids, len(positions))[
            others[pairs] + min_diagonals[pairs] + row_offset
        ]
        _advance_strip(steps, heights, char_masks, mask_offsets[strip_ids], bands.T)
        before_diagonal = positions < (
            heights + length_diffs[pairs] - min_diagonals[pairs]
        ).astype(np.int32)
        distances[pairs] = (
            base_values
            + heights
            + (steps * before_diagonal).sum(axis=0, dtype=np.int32)
        )

        row_offset += _STRIP_ROWS
        active = np.flatnonzero(
            (distances[pairs] <= max_edits[pairs]) & (rows[pairs] > row_offset)
        )
        consumed_steps, remaining_steps = np.split(
            steps.take(active, axis=1), [_STRIP_ROWS]
        )
        pairs = pairs[active]
        base_values = base_values[active] + _STRIP_ROWS + consumed_steps.sum(axis=0)
        steps = np.concatenate([remaining_steps, np.ones_like(consumed_steps)])
    return np.where(rows > 0, distances, columns)


def _advance_strip(
    steps: np.ndarray,
    heights: np.ndarray,
    char_masks: np.ndarray,
    mask_offsets: np.ndarray,
    bands: np.ndarray,
) -> None:
    """Update ``steps`` in place from the horizontal deltas above each pair's strip to those of its last row.

    ``char_masks[mask_offsets[pair] + char_id]`` is the bitset of the strip's rows that hold that character.
    """
    vn = np.zeros(len(heights), np.uint64)
    last_row = 1 << (heights.clip(1) - 1).astype(np.uint64)
    vp = ~vn
    batch_width = max(_CELLS_PER_BATCH // len(heights), 1)
    for start in range(0, len(steps), batch_width):
        batch = slice(start, start + batch_width)
        hp_carries = (steps[batch] > 0).astype(np.uint64)
        hn_carries = (steps[batch] < 0).astype(np.uint64)
        matches = char_masks.take(
            np.ascontiguousarray(bands[batch]) + mask_offsets, mode="clip"
        )
        for eq, hp_carry, hn_carry in zip(matches | hn_carries, hp_carries, hn_carries):
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp, hn = vn | ~(d0 | vp), vp & d0
            hp_shifted = (hp + hp) | hp_carry
            vp = (hn + hn) | hn_carry | ~(d0 | hp_shifted)
            vn = hp_shifted & d0
            np.bitwise_and(hp, last_row, out=hp_carry)
            np.bitwise_and(hn, last_row, out=hn_carry)
        steps[batch] = (hp_carries > 0).view(np.int8) - (hn_carries > 0).view(np.int8)


def _iter_word_alignment_edits(first: str, second: str) -> Iterator[int]:
    """Yield the cumulative edit cost of a greedy alignment that replaces words until two consecutive words match."""
    first_words = first.split(" ")
    second_words = second.split(" ")
    i = j = edits = 0
    while i < len(first_words) or j < len(second_words):
        step_i = step_j = 1
        if first_words[i : i + 1] != second_words[j : j + 1]:
            for skip_i, skip_j in _RESYNC_OFFSETS:
                if (
                    first_words[i + skip_i : i + skip_i + 2]
                    == second_words[j + skip_j : j + skip_j + 2]
                ):
                    step_i, step_j = skip_i, skip_j
                    break
            old = first_words[i : i + step_i]
            new = second_words[j : j + step_j]
            # A pure insertion or deletion costs one extra edit for the separating space.
            edits += max(len(" ".join(old)), len(" ".join(new))) + (not old or not new)
            yield edits
        i, j = i + step_i, j + step_j


def _anchored_upper_bound(first: str, second: str) -> int:
    """Bound the distance from above by trimming the common prefix and suffix, then recursively splitting at an anchor."""
    for _ in ("start", "end"):
        prefix_length = len(commonprefix([first, second]))
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    if min(len(first), len(second)) < 2 * _ANCHOR_CHARACTERS:
        return max(len(first), len(second))
    first_mid = len(first) // 2
    anchor_index = second.find(
        first[first_mid : first_mid + _ANCHOR_CHARACTERS], len(second) // 3
    )
    second_mid = anchor_index if anchor_index >= 0 else len(second) // 2
    return _anchored_upper_bound(
        first[:first_mid], second[:second_mid]
    ) + _anchored_upper_bound(first[first_mid:], second[second_mid:])
