"""Rank documents by quality with a Bradley-Terry model.

A document's strength is a weighted sum of its text features. The probability that one document is preferred to
another is the sigmoid of the difference in their strengths, so the weights are fitted by logistic regression
on pairwise feature differences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    unique_per_segment,
    lists_to_matrix,
    matrix_to_lists,
    segment_sums,
    sigmoid,
)
from martwright.llm.batches import map_texts
from martwright.llm.steps import (
    select_texts_with_id,
    checkpoint_small_step,
    checkpoint_step,
)
from martwright.llm.words import TokenizedBatch, utf8_bytes

# Byte classes whose relative frequencies are used as features. Unlisted bytes form one additional class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"|/\\<>[]{}=_",
    b"#$%&*+@^`~",
)
_WORD_COUNT_BINS = (1, 4, 8, 16, 24, 32, 48, 64, 128, 256)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. ``max_pairs`` and ``max_labels`` cap the samples collected into driver memory."""

    max_pairs: int = 50_000
    max_labels: int = 50_000
    pairings: int = 8
    ridge: float = 0.1


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Return each document's ``doc_id``, Bradley-Terry ``strength``, ``score`` and ``kept`` flag.

    ``labels`` has ``doc_id`` and a ``label`` of 1 for high quality or 0 for low quality. The score increases with
    strength and estimates the probability of label 1. A document is kept if its strength is above the ``drop_share``
    quantile of all documents, which defaults to the fraction of negative labels. Documents tied at the cutoff are all
    dropped, unless that would leave none.

    Scoring uses only the text, without truncation. A null, empty or wordless text is not ranked: it has a null
    strength, scores 0 and is not kept. Duplicate rows get the same score, rows with a null id are excluded, and null
    labels are ignored. If either class is missing from the labels, all ranked documents have strength 0 and are kept.
    """
    features = checkpoint_small_step(extract_text_features(docs))
    labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(features.dropna(), "doc_id", "left_semi")
    )
    sampled_labels = checkpoint_step(
        _deterministic_sample(labels, config.max_labels, "doc_id", "label")
    )
    weights = fit_ranker(
        features, preferences_from_labels(sampled_labels, config.pairings), config
    )
    ranked = features.select(
        "doc_id", strength(F.col("features"), weights).alias("strength")
    )

    examples = (
        ranked.join(F.broadcast(sampled_labels), "doc_id")
        .dropDuplicates(["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    is_positive = examples["label"].to_numpy() > 0
    slope, intercept = _fit_platt_scaling(examples["strength"].to_numpy(), is_positive)
    if drop_share is None:
        drop_share = float((~is_positive).sum() / max(len(is_positive), 1))
    score = (1 + F.tanh((slope * F.col("strength") + intercept) / 2)) / 2
    scored = ranked.withColumns(
        {"score": score, "kept": _above_quantile(ranked, drop_share)}
    )
    return scored.fillna({"score": 0.0, "kept": False})


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its byte class, length and repetition ``features``, or null if it has no words."""
    return map_texts(
        select_texts_with_id(docs),
        _extract_batch_features,
        "doc_id long, features array<float>",
    )


def preferences_from_labels(labels: DataFrame, pairings: int) -> DataFrame:
    """Build preference pairs in which ``winner`` has a higher ``label`` than ``loser``. Labels may be any ordinal value.

    In each of ``pairings`` rounds, documents are hashed into buckets of about four, and the highest- and
    lowest-labelled documents in each bucket form a pair.
    """
    num_buckets = max(labels.count() // 4, 1)
    replicated = labels.withColumn(
        "pairing", F.explode(F.sequence(F.lit(1), F.lit(pairings)))
    )
    row_hash = F.xxhash64("doc_id", "pairing")
    sort_key = F.struct("label", row_hash.alias("lot"), "doc_id")
    by_bucket = replicated.groupBy("pairing", F.pmod(row_hash, num_buckets))
    extremes = by_bucket.agg(
        F.max(sort_key).alias("best"), F.min(sort_key).alias("worst")
    )
    return extremes.filter("best.label > worst.label").selectExpr(
        "best.doc_id AS winner", "worst.doc_id AS loser"
    )


def fit_ranker(
    features: DataFrame,
    preferences: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> list[float]:
    """Fit feature weights to pairs of ``winner`` and ``loser`` ids. Return an empty list if there are no usable pairs."""
    pairs = checkpoint_step(
        _deterministic_sample(
            preferences.select("winner", "loser"), config.max_pairs, "winner", "loser"
        )
    )
    pair_docs = pairs.selectExpr("*", "explode(array(winner, loser)) AS doc_id")
    pair_features = [
        F.max(F.when(F.col("doc_id") == F.col(side), F.col("features")))
        for side in ("winner", "loser")
    ]
    difference = F.zip_with(*pair_features, lambda winner, loser: winner - loser).alias(
        "difference"
    )
    pair_diffs = (
        features.join(F.broadcast(pair_docs), "doc_id")
        .groupBy("winner", "loser")
        .agg(difference)
        .dropna()
    )
    diff_column = pair_diffs.toArrow().sort_by(
        [("winner", "ascending"), ("loser", "ascending")]
    )["difference"]
    if not len(diff_column):
        return []
    differences = lists_to_matrix(diff_column, len(diff_column[0])).astype(np.float64)
    scales = np.sqrt((differences**2).mean(axis=0)) + 1e-3
    return (
        _fit_logistic_regression(
            differences / scales, np.ones(len(differences)), config.ridge
        )
        / scales
    ).tolist()


def strength(features: Column, weights: list[float]) -> Column:
    """Return the weighted sum of ``features``, or null if ``features`` is null."""
    return sum(
        (features[index] * weight for index, weight in enumerate(weights)),
        F.when(features.isNotNull(), 0.0),
    )


def _deterministic_sample(df: DataFrame, num_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to ``num_rows`` rows by key hash, so the result does not depend on partitioning."""
    return df.orderBy(F.xxhash64(*key_cols), *key_cols).limit(num_rows)


def _above_quantile(ranked: DataFrame, drop_share: float) -> Column:
    quantile = F.percentile_approx("strength", drop_share, 100_000)
    cutoff, max_strength = ranked.agg(quantile, F.max("strength")).first()
    if drop_share == 0 or cutoff is None:
        return F.isnotnull("strength")
    return (F.col("strength") > cutoff) | (F.col("strength") == max_strength)


def _fit_platt_scaling(strengths: np.ndarray, is_positive: np.ndarray) -> list[float]:
    """Fit the slope and intercept that map strength to log-odds. Platt's smoothed targets keep both finite."""
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return _fit_logistic_regression(
        np.column_stack([strengths, np.ones(len(is_positive))]), targets, 1e-6
    ).tolist()


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimise the L2-regularised logistic loss using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge * weights @ weights / 2

    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets) + ridge * weights)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _extract_batch_features(ids: np.ndarray, texts: pa.Array) -> dict:
    words = TokenizedBatch(texts)
    word_counts = np.diff(words.bounds)
    lengths = words.ends - words.starts

    def per_word(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(word_counts, 1)

    features = [
        *np.sqrt(_byte_class_fractions(texts)).T,
        np.log1p(word_counts),
        *(word_counts < edge for edge in _WORD_COUNT_BINS),
    ]
    features += [
        per_word(segment_sums(values, words.bounds))
        for values in (np.log(lengths), lengths <= 3, lengths > 20)
    ]
    for ngram_size in (1, 3, 8):
        _, occurrences, bounds = unique_per_segment(
            *words.shingles(words.bounds[:-1], words.bounds[1:], ngram_size)
        )
        repeats = segment_sums(occurrences - 1, bounds)
        concentration = segment_sums(occurrences * (occurrences - 1), bounds)
        features += [per_word(repeats), per_word(np.sqrt(concentration))]
    return {
        "doc_id": ids,
        "features": matrix_to_lists(
            np.column_stack(features).astype(np.float32), word_counts == 0
        ),
    }


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.int64)
    for class_id, members in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(members)] = class_id
    data, bounds = utf8_bytes(texts)
    flat_idx = (
        np.repeat(np.arange(len(texts)) * num_classes, np.diff(bounds))
        + byte_to_class[data]
    )
    return (
        np.bincount(flat_idx, minlength=len(texts) * num_classes).reshape(
            -1, num_classes
        )
        / np.diff(bounds)[:, None]
    )
