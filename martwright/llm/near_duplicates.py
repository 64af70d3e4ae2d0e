"""Near-duplicate detection by Jaccard similarity of word n-grams, using a MinHash LSH forest.

In each tree of the forest (Bawa et al., "LSH Forest", 2005), a text has a label of eight one-byte MinHash digits.
A tree is represented by its sorted labels, so leaves that share a prefix are contiguous. The more similar two
texts are, the longer the prefix they tend to share in some tree.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import matrix_to_lists, segment_sums, splitmix64
from martwright.llm.batches import map_texts
from martwright.llm.minhash import (
    find_bucket_representatives,
    collision_probability,
    minhash,
    verify_collisions,
)
from martwright.llm.steps import (
    select_texts_with_id,
    join_texts,
    checkpoint_small_step,
    checkpoint_step,
)
from martwright.llm.tiles import assign_duplicate_clusters
from martwright.llm.words import TokenizedBatch

SIGNATURE_LENGTH = 8


@dataclass(frozen=True)
class LSHForestConfig:
    """Match criteria (``shingle_words``, ``threshold``) and the target fraction of links to find (``recall``)."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32

    def prefix_digits(self, similarity_counts: Mapping[float, int]) -> int:
        """Return the longest prefix length that meets the target recall, given a histogram of link similarities.

        One link exactly at the threshold is always assumed, so an empty histogram gives the shortest prefix that
        any corpus can need.
        """
        histogram = [*similarity_counts.items(), (self.threshold, 1)]
        for prefix_length in range(SIGNATURE_LENGTH, 0, -1):
            expected_links = sum(
                count * collision_probability(similarity, prefix_length, self.trees)
                for similarity, count in histogram
            )
            if expected_links >= self.recall * sum(count for _, count in histogram):
                return prefix_length
        raise ValueError(
            f"{self.trees} trees can't reach a recall of {self.recall} at {self.threshold}"
        )


def cluster_by_jaccard(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    ``n_links`` counts the other documents that meet the similarity threshold; every link is verified on the full
    texts. ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.

    Texts with identical words are collapsed into one node before the search. Adjacent leaves are used to estimate the
    distribution of link similarities, and prefixes are shortened only as far as it requires, so a corpus of very
    close duplicates produces few false positive candidates.

    A text shorter than a shingle is treated as one shingle. Null, empty and wordless texts are never linked. Duplicate
    input rows are treated like any other duplicates and are repeated in the result. Rows with a null id are dropped.
    """
    texts = select_texts_with_id(docs)
    schema = (
        "doc_id long, content struct<words: long, shingles: long>, labels array<long>"
    )
    signatures = checkpoint_small_step(
        map_texts(texts, partial(_compute_signatures, forest=forest), schema)
    )
    by_content = signatures.filter(F.isnotnull("labels")).groupBy("content", "labels")
    nodes = checkpoint_step(
        by_content.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )

    leaves = checkpoint_small_step(
        _find_colliding_leaves(nodes, forest.prefix_digits({}))
    )
    prefix_length = forest.prefix_digits(
        _neighbour_similarity_histogram(leaves, nodes, forest)
    )
    buckets = leaves.select(
        "node",
        "table",
        F.shiftright("label", 8 * (SIGNATURE_LENGTH - prefix_length)).alias("bucket"),
    )

    colliding_nodes = find_bucket_representatives(buckets).join(
        nodes.select("node", "copies"), "node"
    )
    candidates = join_texts(
        texts.withColumnRenamed("doc_id", "node"), colliding_nodes, "node"
    ).dropDuplicates(["node"])
    verified_links = verify_collisions(
        candidates, forest.trees, forest.shingle_words, forest.threshold
    )
    return assign_duplicate_clusters(signatures, nodes, verified_links, "doc_id")


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep only the document with the smallest id in each ``cluster_by_jaccard`` cluster, with all its columns."""
    canonical_docs = cluster_by_jaccard(docs, forest).filter("kept")
    return join_texts(docs, canonical_docs, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )


def _compute_signatures(
    ids: np.ndarray, texts: pa.Array, forest: LSHForestConfig
) -> dict:
    words = TokenizedBatch(texts)
    starts, ends = words.bounds[:-1], words.bounds[1:]
    shingles, bounds = words.shingles(starts, ends, forest.shingle_words)
    digits = np.zeros((len(ids), forest.trees * SIGNATURE_LENGTH), np.uint8)
    digits[ends > starts] = splitmix64(
        minhash(shingles, np.unique(bounds), digits.shape[1])
    ).astype(np.uint8)
    content_hashes = [
        words.run_hashes(starts, ends).view(np.int64),
        segment_sums(shingles, bounds).view(np.int64),
    ]
    return {
        "doc_id": ids,
        "content": pa.StructArray.from_arrays(content_hashes, ["words", "shingles"]),
        "labels": matrix_to_lists(digits.view(np.int64), nulls=ends == starts),
    }


def _find_colliding_leaves(nodes: DataFrame, prefix_length: int) -> DataFrame:
    """Sort each tree and keep the leaves that share a prefix of ``prefix_length`` digits with an adjacent leaf.

    ``previous`` is the preceding leaf's node if its prefix matches, and null otherwise. The first and last leaves of
    a batch are always kept, because they may match a neighbour in another batch.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch["label"].to_numpy() >> 8 * (
                SIGNATURE_LENGTH - prefix_length
            )
            matches = prefixes[1:] == prefixes[:-1]
            previous = pa.array(
                np.roll(batch["node"].to_numpy(), 1), mask=~np.r_[False, matches]
            )
            yield batch.append_column("previous", previous).filter(
                np.r_[True, matches] | np.r_[matches, True]
            )

    sort_cols = ["table", "label", "node"]
    leaves = nodes.select("node", F.posexplode("labels").alias("table", "label"))
    sorted_leaves = leaves.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_leaves.mapInArrow(
        filter_batches, "node long, table int, label long, previous long"
    )


def _neighbour_similarity_histogram(
    leaves: DataFrame, nodes: DataFrame, forest: LSHForestConfig
) -> dict[float, int]:
    """Count adjacent leaf pairs by estimated similarity (fraction of matching digits), at or above the threshold."""
    neighbours = (
        leaves.filter(F.isnotnull("previous"))
        .select("node", "previous")
        .distinct()
        .join(nodes.select("node", "labels"), "node")
        .join(
            nodes.selectExpr("node AS previous", "labels AS previous_labels"),
            "previous",
        )
    )
    label_diffs = F.zip_with(
        "labels", "previous_labels", lambda left, right: left.bitwiseXOR(right)
    )
    matching_digits = F.aggregate(
        label_diffs,
        F.lit(0),
        lambda acc, diff: sum(
            (
                (F.shiftright(diff, 8 * digit).bitwiseAND(0xFF) == 0).cast("int")
                for digit in range(SIGNATURE_LENGTH)
            ),
            acc,
        ),
    )
    # Safe to collect: there is at most one row per possible number of matching digits, regardless of corpus size.
    counts = (
        neighbours.groupBy(matching_digits / (forest.trees * SIGNATURE_LENGTH))
        .count()
        .collect()
    )
    return {
        similarity: count
        for similarity, count in counts
        if similarity >= forest.threshold
    }
