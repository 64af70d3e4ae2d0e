"""Vectorized tokenization of a batch of texts into hashed words, without creating a Python object per word.

A word is a lowercased sequence of letters, marks and digits in any script. All other characters are separators.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    segment_sums,
    splitmix64,
    segment_indices,
)

# The same word definition as a Spark regular expression.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO), -1, 2**64))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each newline-terminated, and their offsets. Nulls count as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()), "", "\n", null_handling="replace"
    )
    offsets = np.frombuffer(
        terminated.buffers()[1], np.int32, len(terminated) + 1
    ).astype(np.int64)
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


class TokenizedBatch:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``starts`` and ``ends`` are byte offsets into ``data``, and ``bounds`` holds the word offsets of each text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self._text_bounds = utf8_bytes(pc.utf8_lower(texts))
        self._padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        word_mask = self._in_word()
        self._padded[: len(self.data)] *= word_mask
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self._text_bounds)
        self.hashes = self._hash_words()

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each line's text index, its zero-based line number in that text, and the lines' word offsets."""
        newlines = np.flatnonzero(self.data == ord("\n"))
        text_idx, line_idx = segment_indices(
            np.diff(np.searchsorted(newlines, self._text_bounds))
        )
        return (
            text_idx,
            line_idx,
            np.concatenate([[0], np.searchsorted(self.starts, newlines)]),
        )

    def run_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent rolling hash of each word range ``[start, stop)``."""
        powers = np.cumprod(np.full(len(self.hashes), GOLDEN_RATIO))
        inverse_powers = np.cumprod(
            np.full(len(self.hashes) + 1, _GOLDEN_RATIO_INVERSE)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]
        )
        return splitmix64(
            (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def shingles(
        self, starts: np.ndarray, stops: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``width``-word shingle hashes of each range, with offsets. A shorter range is one shingle."""
        counts = np.maximum(stops - starts - width + 1, stops > starts)
        range_idx, shingle_idx = segment_indices(counts)
        shingle_starts = starts[range_idx] + shingle_idx
        return self.run_hashes(
            shingle_starts, np.minimum(shingle_starts + width, stops[range_idx])
        ), lengths_to_offsets(counts)

    def character_grams(
        self, word_ids: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte n-gram hashes (``size`` <= 8) of the given words, and each one's index into ``word_ids``.

        Each word is padded with a zero byte on both sides, so its prefix and suffix get distinct n-grams.
        """
        word_idx, gram_idx = segment_indices(
            np.maximum(self.ends[word_ids] - self.starts[word_ids] + 3 - size, 0)
        )
        left_pad = (gram_idx == 0).astype(np.int64)
        ngrams = self._read(
            self.starts[word_ids][word_idx] + gram_idx - 1 + left_pad, size - left_pad
        )
        return (
            splitmix64(
                (ngrams << (8 * left_pad).astype(np.uint64))
                ^ splitmix64(np.array([size]))
            ),
            word_idx,
        )

    def spaced_characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of all words, delimited and enclosed by single zeros, and the zeros' positions."""
        keep_mask = self._padded != 0
        keep_mask[self.ends] = True
        delimited = "\0" + self._padded[keep_mask].tobytes().decode()
        code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4")
        return code_points, np.flatnonzero(code_points == 0)

    def character_spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based start and end character offsets of each word range within its text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self._text_bounds[
            np.searchsorted(self.bounds, starts, "right") - 1
        ]
        text_offsets, span_starts, span_ends = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
            for byte_offsets in (text_starts, self.starts[starts], self.ends[stops - 1])
        )
        return span_starts - text_offsets, span_ends - text_offsets

    def _read(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        return uint64_view[positions] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    def _in_word(self) -> np.ndarray:
        data = self.data
        word_mask = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0x80)
        )
        lead_positions = np.flatnonzero(data >= 0xC0)
        byte_lengths = (
            2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        )
        utf8_codes = self._read(lead_positions, byte_lengths)
        separators = [
            code
            for code in np.unique(utf8_codes).tolist()
            if not _is_word_character(code)
        ]
        if separators:
            is_separator = np.isin(utf8_codes, np.array(separators, np.uint64))
            char_idx, byte_idx = segment_indices(byte_lengths[is_separator])
            word_mask[lead_positions[is_separator][char_idx] + byte_idx] = False
        return word_mask

    def _hash_words(self) -> np.ndarray:
        chunk_counts = (self.ends - self.starts + 7) >> 3
        word_idx, chunk_idx = segment_indices(chunk_counts)
        positions = self.starts[word_idx] + 8 * chunk_idx
        chunks = self._read(positions, self.ends[word_idx] - positions)
        return segment_sums(
            splitmix64(chunks + chunk_idx.astype(np.uint64) * GOLDEN_RATIO),
            lengths_to_offsets(chunk_counts),
        )


def _is_word_character(utf8_code: int) -> bool:
    return unicodedata.category(utf8_code.to_bytes(4, "little").decode()[0])[0] in "LMN"
