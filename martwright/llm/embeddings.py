"""Near-duplicate vector detection using error-bounded int8 dot products, verified in double precision."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.steps import checkpoint_step
from martwright.llm.tiles import Pairs, Tile, assign_duplicate_clusters, link_in_tiles

_MAX_INT8_CODE = 127
# Much larger than the double-precision rounding error in a bound, and much smaller than any quantization error.
_ROUNDING_TOLERANCE = 1e-9
_COMPONENTS_PER_CHECK = 1 << 20


def cluster_by_cosine(
    vectors: DataFrame, threshold: float = 0.93, block_components: int = 1 << 16
) -> DataFrame:
    """Cluster vectors by cosine similarity, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Two vectors with the same label and dimension are linked if
    their cosine similarity is at least the threshold, with no false negatives. ``component_id`` is the smallest id in
    the connected component, and that vector is marked ``kept``. Identical vectors are deduplicated before comparison,
    and each label's vectors are compared in blocks of about ``block_components`` values.

    A vector is never linked if it is null, empty or all zeros, contains a null or non-finite value, or has a null
    label. Duplicate rows are treated like any other duplicate vector and are repeated in the output. Rows with a null
    id are dropped, and other columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_comparable = (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    # Combine two differently seeded hashes into a 128-bit fingerprint.
    fingerprint = F.struct(
        *(
            F.xxhash64(F.lit(seed), "label", "embedding").alias(f"hash{seed}")
            for seed in (0, 1)
        )
    )
    hashed_vectors = vectors.filter(F.isnotnull("vec_id")).select(
        F.col("vec_id").cast("long"),
        "label",
        "embedding",
        F.when(is_comparable, fingerprint).alias("content"),
    )
    nodes = checkpoint_step(
        hashed_vectors.filter(F.isnotnull("content"))
        .groupBy(
            "content",
            F.xxhash64("label", F.size("embedding")).alias("group"),
            "embedding",
        )
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    block_fraction = F.size("embedding") / block_components
    links = link_in_tiles(
        nodes.drop("content"),
        partial(_find_cosine_edges, threshold=threshold),
        block_fraction,
    )
    return assign_duplicate_clusters(hashed_vectors, nodes, links, "vec_id")


def quantise(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quantize unit vectors to int8, returning each vector's codes, scale and quantization error (L2 norm)."""
    scales = np.abs(unit_vectors).max(axis=1) / _MAX_INT8_CODE
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)


def cosine_upper_bounds(
    codes: np.ndarray, scales: np.ndarray, errors: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return an upper bound on the cosine similarity of every pair from two slices of quantized vectors.

    If unit vectors u and v have quantization errors a and b, then u·v = (u - a)·(v - b) + a·v + u·b - a·b, and by
    Cauchy-Schwarz the last three terms sum to at most |a| + |b| + |a||b|.
    """
    # NumPy matrix multiplication is only fast for floats, so pick a dtype that represents these integer sums exactly.
    dtype = np.float32 if codes.shape[1] * _MAX_INT8_CODE**2 < 2**24 else np.float64
    bounds = (codes[left].astype(dtype) @ codes[right].astype(dtype).T) * scales[right]
    bounds *= scales[left, None]
    bounds += np.outer(1 + errors[left], 1 + errors[right])
    return bounds - (1 - _ROUNDING_TOLERANCE)


def _find_cosine_edges(tile: Tile, threshold: float) -> Iterator[Pairs]:
    vectors = np.stack(tile["embedding"]).astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    quantized = quantise(vectors / norms[:, None])
    for left_indices, right_indices in tile.pairs(
        lambda left, right: cosine_upper_bounds(*quantized, left, right) >= threshold
    ):
        num_batches = 1 + len(left_indices) * vectors.shape[1] // _COMPONENTS_PER_CHECK
        for left, right in zip(
            np.array_split(left_indices, num_batches),
            np.array_split(right_indices, num_batches),
        ):
            is_similar = (
                np.einsum("ij,ij->i", vectors[left], vectors[right])
                / (norms[left] * norms[right])
                >= threshold
            )
            yield left[is_similar], right[is_similar]
