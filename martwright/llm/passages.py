"""Passage-level deduplication: remove passages that already appear in an earlier document.

Paragraphs (a long line or several consecutive short lines) are matched with MinHash LSH and verified by exact
Jaccard similarity. That alone would miss a passage pasted into the middle of a paragraph, so word n-grams
selected by winnowing, which depends on content rather than position, are matched as well.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    row_change_mask,
    matrix_to_lists,
    splitmix64,
    segment_indices,
)
from martwright.llm.batches import map_texts
from martwright.llm.minhash import (
    find_bucket_representatives,
    collision_probability,
    minhash,
    verify_collisions,
)
from martwright.llm.steps import (
    apply_annotations,
    select_texts_with_id,
    join_texts,
    checkpoint_small_step,
    checkpoint_step,
)
from martwright.llm.tiles import resolve_components
from martwright.llm.words import TokenizedBatch


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds for detecting duplicate passages.

    Two paragraphs of at least ``min_words`` words are duplicates if the Jaccard similarity of their shingles is at
    least ``threshold``. Any exact match of ``min_words`` consecutive words is also a duplicate. Exact matches are
    detected with n-grams of ``stretch_words`` words, so a shorter match is never removed, and up to
    ``min_words - stretch_words`` words may remain at either end.
    """

    min_words: int = 50
    stretch_words: int = 40
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    max_permutations: int = 128

    def __post_init__(self):
        if not 0 < self.stretch_words <= self.min_words:
            raise ValueError("stretch_words must be from 1 to min_words")

    def banding(self) -> tuple[int, int]:
        """Return the LSH ``(bands, rows)`` with the most rows, then fewest bands, that meets the target recall."""
        for rows in range(self.max_permutations, 0, -1):
            for bands in range(1, self.max_permutations // rows + 1):
                if collision_probability(self.threshold, rows, bands) >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_permutations} permutations can't reach a recall of {self.recall}"
        )


def dedupe_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``removed_chars``.

    Each connected component of verified paragraph matches forms a cluster, as does each set of identical n-grams.
    All occurrences of a cluster are kept in the document with the smallest id and removed from the others. Spans are
    merged; ``start`` and ``end`` are zero-based, end-exclusive character offsets into the original text.
    ``shares_passages`` is true for every document that contains a duplicate passage, including the one that keeps it.

    Null, empty and short texts are unchanged, and long texts are not truncated. Duplicate rows get the same
    result, and rows with a null id are neither compared nor modified.
    """
    texts = select_texts_with_id(docs)
    schema = "doc_id long, start int, end int, node long"
    signatures = map_texts(
        texts,
        partial(_compute_paragraph_signatures, rule=rule),
        f"{schema}, bands array<long>",
    )
    paragraphs = checkpoint_small_step(signatures)
    clusters = checkpoint_step(
        resolve_components(_link_paragraphs(paragraphs, texts, rule))
    )
    clustered = paragraphs.join(clusters, "node", "left").withColumn(
        "node", F.coalesce("component", "node")
    )
    fingerprints = checkpoint_step(
        map_texts(texts, partial(_winnow_fingerprints, rule=rule), schema)
    )
    spans = _find_duplicate_spans(clustered).union(_find_duplicate_spans(fingerprints))
    return apply_annotations(docs, checkpoint_step(_merge_spans(spans)), _remove_spans)


def _compute_paragraph_signatures(
    ids: np.ndarray, texts: pa.Array, rule: PassageDedupConfig
) -> dict:
    words = TokenizedBatch(texts)
    doc_idx, word_starts, word_ends = _find_paragraphs(words, rule)
    banding = rule.banding()
    signatures = minhash(
        *words.shingles(word_starts, word_ends, rule.shingle_words), math.prod(banding)
    )
    start, end = words.character_spans(word_starts, word_ends)
    return {
        "doc_id": ids[doc_idx],
        "start": start,
        "end": end,
        "node": words.run_hashes(word_starts, word_ends).view(np.int64),
        "bands": matrix_to_lists(
            splitmix64(signatures).reshape(-1, *banding).sum(axis=2).view(np.int64)
        ),
    }


def _find_paragraphs(
    words: TokenizedBatch, rule: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index and the start and end (exclusive) word offsets of each paragraph.

    A paragraph is a minimal run of lines with at least ``min_words`` words: dropping its first or last line would
    make it too short. A long line is a paragraph by itself. Runs of short lines overlap, so a passage yields the same
    paragraphs regardless of what precedes it, and a heading that isn't needed to reach the minimum is not removed.
    """
    bounds = np.unique(words.lines()[2])
    doc_idx = np.searchsorted(words.bounds, bounds[:-1], "right") - 1
    line_idx = np.flatnonzero(bounds[:-1] + rule.min_words <= words.bounds[doc_idx + 1])
    word_ends = bounds[np.searchsorted(bounds, bounds[line_idx] + rule.min_words)]
    is_minimal = word_ends - bounds[line_idx + 1] < rule.min_words
    line_idx = line_idx[is_minimal]
    word_ends = word_ends[is_minimal]
    selected = _suppress_overlapping_ranges(
        bounds[line_idx], word_ends, words.hashes[bounds[line_idx]], rule.threshold**1.5
    )
    return doc_idx[line_idx[selected]], bounds[line_idx[selected]], word_ends[selected]


def _suppress_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray, max_overlap: float
) -> np.ndarray:
    """Return a mask of the sorted ranges to keep, dropping those that heavily overlap a kept range.

    Lower ranks take priority, so copies of a text select the same ranges. Without suppression, ranges that differ by
    one very short line would match transitively, removing an entire list when only part of it is duplicated.
    """
    neighbors = defaultdict(list)
    for offset in range(1, len(starts)):
        overlapping = np.flatnonzero(
            ends[:-offset] - starts[offset:]
            > max_overlap * (ends[offset:] - starts[:-offset])
        )
        if not len(overlapping):
            break
        for i in overlapping.tolist():
            neighbors[i].append(i + offset)
            neighbors[i + offset].append(i)
    selected = np.ones(len(starts), bool)
    for i in sorted(sorted(neighbors), key=ranks.item):
        if selected[i]:
            selected[neighbors[i]] = False
    return selected


def _link_paragraphs(
    paragraphs: DataFrame, texts: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return the verified edges between distinct paragraphs that share an LSH bucket."""
    first_occurrence = F.min(F.struct("doc_id", "start", "end", "bands")).alias("first")
    nodes = checkpoint_step(
        paragraphs.groupBy("node").agg(first_occurrence).select("node", "first.*")
    )
    collisions = find_bucket_representatives(
        nodes.select("node", F.posexplode("bands").alias("table", "bucket"))
    )
    candidate_spans = checkpoint_step(collisions.join(nodes.drop("bands"), "node"))
    paragraph_text = _text_between(F.col("start"), F.col("end")).alias("text")
    candidates = join_texts(texts, candidate_spans, "doc_id").select(
        "node", "leaders", paragraph_text
    )
    return verify_collisions(
        candidates, rule.banding()[0], rule.shingle_words, rule.threshold
    )


def _winnow_fingerprints(
    ids: np.ndarray, texts: pa.Array, rule: PassageDedupConfig
) -> dict:
    """Select the n-gram with the smallest hash in every window of ``min_words`` words.

    This is winnowing (Schleimer et al., 2003): texts that share a window select the same fingerprint.
    """
    words = TokenizedBatch(texts)
    word_counts = np.diff(words.bounds)
    doc_idx, offsets = segment_indices(
        np.where(word_counts >= rule.min_words, word_counts - rule.stretch_words + 1, 0)
    )
    word_starts = words.bounds[doc_idx] + offsets
    hashes = words.run_hashes(word_starts, word_starts + rule.stretch_words)
    selected = _window_minima(hashes, doc_idx, rule.min_words - rule.stretch_words + 1)
    doc_idx = doc_idx[selected]
    word_starts = word_starts[selected]
    hashes = hashes[selected]
    # Repetitive text selects the same fingerprint many times in a row; merge those into a single span.
    is_new_span = row_change_mask(doc_idx, hashes) | (
        np.diff(word_starts, prepend=0) > rule.stretch_words
    )
    start, end = words.character_spans(
        word_starts[is_new_span],
        word_starts[np.roll(is_new_span, -1)] + rule.stretch_words,
    )
    return {
        "doc_id": ids[doc_idx[is_new_span]],
        "start": start,
        "end": end,
        "node": hashes[is_new_span].view(np.int64),
    }


def _window_minima(
    values: np.ndarray, segment_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the values that are the minimum of some sliding window of size ``width`` within a segment."""
    num_windows = max(len(values) - width + 1, 0)
    shifts = [slice(shift, shift + num_windows) for shift in range(width)]
    minima = values[:num_windows].copy()
    for shift in shifts:
        np.minimum(minima, values[shift], out=minima)
    within_segment = segment_ids[shifts[0]] == segment_ids[shifts[-1]]
    is_minimum = np.zeros(len(values), bool)
    for shift in shifts:
        is_minimum[shift] |= within_segment & (values[shift] == minima)
    return is_minimum


def _find_duplicate_spans(passages: DataFrame) -> DataFrame:
    """Return the spans of passages whose ``node`` occurs in several documents, with null offsets in the first one."""
    doc_id_ranges = passages.groupBy("node").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    duplicate_nodes = checkpoint_small_step(
        doc_id_ranges.filter("keeper < last").drop("last")
    )
    span_cols = [
        F.when(F.col("doc_id") > F.col("keeper"), F.col(name)).alias(name)
        for name in ("start", "end")
    ]
    return passages.join(duplicate_nodes, "node").select("doc_id", *span_cols)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping spans and collect them into a sorted ``spans`` array."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn(
            "island", F.max(F.when(F.col("opens"), F.col("start"))).over(doc_window)
        )
        .groupBy("doc_id", F.col("island").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.isnotnull("start"), F.struct("start", "end")))
            ).alias("spans")
        )
    )


def _text_between(start: Column, end: Column) -> Column:
    return F.substring("text", start + 1, end - start)


def _remove_spans(findings: Column) -> dict[str, Column]:
    spans = findings["spans"]
    kept_parts = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length("text")),
        _text_between,
    )
    removed_chars = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return {
        "text": F.when(findings.isNull(), F.col("text")).otherwise(
            F.array_join(kept_parts, "")
        ),
        "removed_spans": F.coalesce(spans, F.array()),
        "removed_chars": F.coalesce(removed_chars, F.lit(0)),
        "shares_passages": findings.isNotNull(),
    }
