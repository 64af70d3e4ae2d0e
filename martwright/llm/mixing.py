"""Temperature-based sampling of sources, using only DataFrame operations.

A source's weight is proportional to its token share raised to an exponent: 1 keeps the natural distribution, and 0
weights all sources equally. Each source then fills its quota of the token budget by iterating over its documents in
a seeded random order, for as many epochs as needed.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.steps import apply_annotations, checkpoint_step


@dataclass(frozen=True)
class MixTarget:
    """Constraints on the source mix.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights. ``max_epochs``
    caps how often a source is repeated, and takes precedence if the two conflict. ``budget`` is in tokens and defaults
    to the size of the corpus.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 0


def choose_exponent(sources_by_size: Mapping[int, int], target: MixTarget) -> float:
    """Return the exponent closest to 1 that meets the target, given a map from token count to number of sources."""
    if not sources_by_size:
        return 1.0
    budget = _token_budget(sources_by_size, target)
    min_size = min(sources_by_size)
    if budget > target.max_epochs * _power_sum(sources_by_size, 1):
        raise ValueError(
            f"A budget of {budget} tokens needs more than {target.max_epochs} epochs of the corpus"
        )

    def is_below_target_entropy(exponent: float) -> bool:
        total = _power_sum(sources_by_size, exponent)
        weights = [
            (size**exponent / total, count) for size, count in sources_by_size.items()
        ]
        entropy = -sum(count * weight * math.log(weight) for weight, count in weights)
        return entropy < target.entropy * math.log(sum(sources_by_size.values()))

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            budget * min_size**exponent / _power_sum(sources_by_size, exponent)
            <= target.max_epochs * min_size
        )

    return max(_bisect(is_below_target_entropy), _bisect(is_within_max_epochs))


def plan_mix(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Build a sampling plan with one row for each time a document is sampled.

    The columns are ``doc_id``, ``source``, ``n_tokens``, the zero-based ``epoch``, the source's ``weight``, the
    ``exponent`` and ``position``. Positions range from 0 to 1 within each source, so sorting by them interleaves the
    sources evenly. ``tokens`` is a document's token count and defaults to counting whitespace-separated tokens. A
    source never exceeds its quota, and falls short of it by less than one document.

    A source's n documents are hashed into sqrt(n) blocks. Each epoch permutes the blocks and the documents within
    each block, so no running total spans more than about sqrt(n) rows, however large the source is.

    A null source is treated as a separate source. Documents with no tokens or a null id are never sampled, duplicate
    rows count once, and an empty corpus returns no rows.
    """
    tokens = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    doc_sizes = docs.select(
        "doc_id",
        F.struct("source").alias("origin"),
        tokens.cast("long").alias("n_tokens"),
    )
    doc_sizes = checkpoint_step(doc_sizes.distinct()).filter(
        "doc_id IS NOT NULL AND n_tokens > 0"
    )
    num_blocks = F.ceil(F.sqrt(F.count("*"))).alias("blocks")
    sources = checkpoint_step(
        doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("size"), num_blocks)
    )

    # Safe to collect: distinct sizes sum to at most the total token count, so there are fewer than sqrt(2 * tokens).
    sources_by_size = dict(sorted(sources.groupBy("size").count().collect()))
    exponent = choose_exponent(sources_by_size, target)
    weight = F.pow("size", exponent) / _power_sum(sources_by_size, exponent)
    quota = F.round(weight * _token_budget(sources_by_size, target)).cast("long")

    block = F.pmod(F.xxhash64("doc_id", F.lit(target.seed)), "blocks")
    doc_blocks = doc_sizes.join(sources, "origin").withColumn("block", block)
    block_offsets = (
        doc_blocks.groupBy("origin", "size", "block")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.floor(quota / F.col("size"))))
        )
        .withColumn(
            "start",
            F.col("epoch") * F.col("size")
            + _preceding_token_count("block", ["origin"], target.seed),
        )
        .filter(F.col("start") < quota)
        .select("origin", "block", "epoch", "start")
    )
    offset = F.col("start") + _preceding_token_count(
        "doc_id", ["origin", "block"], target.seed
    )
    samples = doc_blocks.join(block_offsets, ["origin", "block"]).withColumn(
        "offset", offset
    )
    return samples.filter(F.col("offset") + F.col("n_tokens") <= quota).select(
        "doc_id",
        "origin.source",
        "n_tokens",
        F.col("epoch").cast("int"),
        weight.alias("weight"),
        F.lit(exponent).alias("exponent"),
        (F.col("offset") / quota).alias("position"),
    )


def mix_documents(docs: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Return one row per sample in ``plan_mix``, with all of the document's columns plus the sampling columns."""
    plan_columns = ["n_tokens", "epoch", "weight", "exponent", "position"]
    samples = checkpoint_step(plan_mix(docs, target))
    unique_docs = docs.dropDuplicates(["doc_id"])
    return apply_annotations(
        unique_docs,
        samples,
        lambda sample: {name: sample[name] for name in plan_columns},
        "inner",
    )


def _preceding_token_count(id_col: str, partition_cols: list[str], seed: int) -> Column:
    """Return the total tokens of the rows that precede the current row in this epoch's permutation."""
    window = Window.partitionBy(*partition_cols, "epoch").orderBy(
        F.xxhash64(id_col, "origin", "epoch", F.lit(seed)), id_col
    )
    return F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("n_tokens")


def _power_sum(sources_by_size: Mapping[int, int], exponent: float) -> float:
    return sum(count * size**exponent for size, count in sources_by_size.items())


def _token_budget(sources_by_size: Mapping[int, int], target: MixTarget) -> float:
    return _power_sum(sources_by_size, 1) if target.budget is None else target.budget


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent in [0, 1] that satisfies a monotonic predicate, or return 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
