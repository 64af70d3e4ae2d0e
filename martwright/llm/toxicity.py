"""Scoring toxicity with a bidirectional GRU over words and their characters.

A word enters the network as its own vector beside the sum of the vectors of its character n-grams, so unseen
forms and spellings of a word still count. A text is read in overlapping windows, and is as toxic as its worst
window: a few insults are not diluted by a long text. Labels are given for whole documents, so training adjusts the
window that scores highest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import recurrent
from martwright.llm.arrays import row_change_mask, sigmoid, segment_indices
from martwright.llm.batches import (
    limit_arrow_batch_size,
    map_texts,
    slice_texts_by_bytes,
)
from martwright.llm.steps import select_texts_with_id, checkpoint_step
from martwright.llm.words import TokenizedBatch

WINDOW_WORDS = 64
WINDOW_STRIDE = 48
_NGRAM_SIZES = (3, 4, 5, 6, 7)
_MIN_FEATURE_COUNT = 5
_EMBEDDING_DIM = 8
_HIDDEN_UNITS = 16
# Most windows are clean, even in a toxic document, so one that gives no evidence starts out as clean.
_PRIOR_LOGIT = -3.0
_WINDOWS_PER_BATCH = 256
_SLICE_BYTES = 2 << 20
_LONG_EXAMPLE_BYTES = 16 << 10


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """How the network is trained.

    It learns from a sample of at most ``max_documents`` labelled documents with at most ``max_bytes`` of text, half of
    either for each label. Each of the ``steps`` reads ``batch_documents`` of them, as many toxic as clean ones.
    """

    max_documents: int = 8000
    max_bytes: int = 32 << 20
    vocabulary_size: int = 20_000
    steps: int = 300
    batch_documents: int = 32
    learning_rate: float = 0.02
    weight_decay: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network. Its weight ``vectors`` has a row for each hashed word or n-gram of the vocabulary."""

    vocabulary: np.ndarray
    weights: recurrent.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic; 0 for a text without words, and for all if nothing was learned."""
        scores = np.zeros(len(texts))
        for rows in slice_texts_by_bytes(texts, _SLICE_BYTES) if self.weights else []:
            windows = _Windows(texts[rows], self.vocabulary)
            logits = windows.logits(
                self.weights, windows.word_vectors(self.weights["vectors"])
            )
            np.maximum.at(
                scores[rows], windows.text, sigmoid(logits.astype(np.float64))
            )
        return scores


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the documents that have a ``label`` in ``labels``: 1 for toxic, 0 for clean.

    Null labels, and labels of missing or empty documents, are ignored, and copies of a text count once. Without
    examples of both kinds nothing is learned. The same rows give the same model, however they are partitioned.
    """
    sample = _sample_training_data(docs, labels, training)
    if sample.select("label").distinct().count() < 2:
        return ToxicityModel(np.zeros(0, np.uint64), {})
    vocabulary, evidence = _build_vocabulary(sample, training.vocabulary_size)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _train(
            pa.Table.from_batches(batches).sort_by("doc_id"),
            vocabulary,
            evidence,
            training,
        )
        for name, values in weights.items():
            yield pa.record_batch(
                {"name": [name], "shape": [values.shape], "values": [values.tobytes()]}
            )

    # Gradient steps follow one another, so the bounded sample goes to one task, and only the weights come back.
    trained = (
        sample.coalesce(1)
        .mapInArrow(train, "name string, shape array<long>, values binary")
        .collect()
    )
    weights = {
        name: np.frombuffer(values, np.float32).reshape(shape)
        for name, shape, values in trained
    }
    return ToxicityModel(vocabulary, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row with the ``score`` of its whole text, from 0 to 1. Null, empty and wordless texts score 0."""
    return docs.withColumn("score", _toxicity_score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows that score below the threshold, with just their own columns."""
    return docs.filter(_toxicity_score_column(docs, model) < threshold)


def _toxicity_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    limit_arrow_batch_size(docs.sparkSession)
    return toxicity(F.make_valid_utf8("text"))


class _SubwordFeatures:
    """The different words of a batch of texts, and the features of each: its own hash and those of its n-grams.

    Feature ``i`` adds to ``slots[i]``, which is twice the word's number, plus 1 for an n-gram.
    """

    def __init__(self, texts: pa.Array):
        words = TokenizedBatch(texts)
        encoded = pc.dictionary_encode(words.hashes)
        self.bounds = words.bounds
        self.numbers = encoded.indices.to_numpy()
        self.count = len(encoded.dictionary)
        examples = np.empty(self.count, np.int64)
        examples[self.numbers] = np.arange(len(self.numbers))
        grams, owners = zip(
            *(words.character_grams(examples, size) for size in _NGRAM_SIZES)
        )
        self.features = np.concatenate([words.hashes[examples], *grams])
        self.slots = np.concatenate(
            [2 * np.arange(self.count), 2 * np.concatenate(owners) + 1]
        )


class _Windows:
    """All windows of a batch of texts: the ``text`` of each, and ``words`` and ``present`` shaped (step, window)."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        spellings = _SubwordFeatures(texts)
        rows = (
            pc.index_in(spellings.features, pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        self._rows = rows[rows >= 0]
        self._slots = spellings.slots[rows >= 0]
        self._count = spellings.count

        lengths = np.diff(spellings.bounds)
        further = np.maximum(-((WINDOW_WORDS - lengths) // WINDOW_STRIDE), 0)
        self.text, number = segment_indices((lengths > 0) + further)
        positions = (
            spellings.bounds[self.text]
            + number * WINDOW_STRIDE
            + np.arange(WINDOW_WORDS)[:, None]
        )
        self.present = positions < spellings.bounds[self.text + 1]
        self.words = spellings.numbers[positions * self.present]

    def word_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """The network's input for each different word."""
        return _scatter_add_rows(
            vectors, self._rows, self._slots, 2 * self._count
        ).reshape(self._count, 2 * _EMBEDDING_DIM)

    def logits(
        self, weights: recurrent.Weights, word_vectors: np.ndarray
    ) -> np.ndarray:
        logits = np.empty(len(self.text), np.float32)
        for first in range(0, len(logits), _WINDOWS_PER_BATCH):
            some = slice(first, first + _WINDOWS_PER_BATCH)
            inputs = word_vectors.take(self.words[:, some], axis=0)
            logits[some] = recurrent.forward(
                weights, inputs, self.present[:, some]
            ).logits
        return logits

    def gradients(
        self, weights: recurrent.Weights, toxic: np.ndarray
    ) -> recurrent.Weights:
        """Of the mean logistic loss of each text's highest-scoring window."""
        word_vectors = self.word_vectors(weights["vectors"])
        ranked = np.lexsort((-self.logits(weights, word_vectors), self.text))
        worst = ranked[row_change_mask(self.text)]
        words = self.words[:, worst]
        reading = recurrent.forward(
            weights, word_vectors[words], self.present[:, worst], keep_gates=True
        )
        d_logits = (sigmoid(reading.logits) - toxic[self.text[worst]]) / len(toxic)
        gradients, d_inputs = recurrent.backward(weights, reading, d_logits)
        d_words = _scatter_add_rows(
            d_inputs.reshape(-1, 2 * _EMBEDDING_DIM),
            np.arange(words.size),
            words.ravel(),
            self._count,
        )
        d_vectors = _scatter_add_rows(
            d_words.reshape(-1, _EMBEDDING_DIM),
            self._slots,
            self._rows,
            len(weights["vectors"]),
        )
        return gradients | {"vectors": d_vectors}


def _scatter_add_rows(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, count: int
) -> np.ndarray:
    """``count`` rows, to each of whose ``targets`` the row of ``values`` at its source has been added."""
    columns = [
        np.bincount(targets, column.take(sources), count)
        for column in values.T.astype(np.float64, order="C")
    ]
    return np.stack(columns, axis=1, dtype=np.float32)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, training: ToxicityTrainingConfig
) -> DataFrame:
    """For each ``label``, the different texts with the smallest ``lot`` that fit into its half of the bounds."""
    texts = select_texts_with_id(docs).filter("text <> ''")
    lots = texts.select("doc_id", F.xxhash64("text", F.lit(training.seed)).alias("lot"))
    labelled = lots.join(
        labels.filter("label IN (0, 1)").select("doc_id", "label"), "doc_id"
    )
    known = labelled.groupBy("lot").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").cast("long").alias("label")
    )
    known = checkpoint_step(known)
    half = training.max_documents // 2
    clean, toxic = (
        known.filter(F.col("label") == label).orderBy("lot").limit(half)
        for label in (0, 1)
    )
    drawn = texts.join(F.broadcast(clean.union(toxic)), "doc_id").dropDuplicates(
        ["doc_id"]
    )
    drawn = checkpoint_step(drawn.withColumn("bytes", F.octet_length("text")))

    room = [training.max_bytes // 2] * 2
    too_large = []
    for _, doc_id, label, size in sorted(
        drawn.select("lot", "doc_id", "label", "bytes").collect()
    ):
        if size <= room[label]:
            room[label] -= size
        else:
            too_large.append(doc_id)
    return drawn.filter(~F.col("doc_id").isin(too_large)).withColumn(
        "text", F.make_valid_utf8("text")
    )


def _build_vocabulary(sample: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words and n-grams that get a vector, and the evidence for toxicity that each starts from.

    Evidence is the log ratio of a feature's rates in toxic and clean documents, shrunk to 0 unless a G-test shows
    the excess to be more than luck. Without that, the network would know its examples by their rare words. Features
    with evidence come first, then the commonest ones.
    """
    counted = map_texts(
        sample, _count_features, "feature long, toxic int, clean int", key="label"
    )
    counts = checkpoint_step(
        counted.groupBy("feature").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    all_toxic, all_clean = (
        total or 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    share = all_toxic / (all_toxic + all_clean)

    toxic = F.col("toxic")
    clean = F.col("clean")
    both = F.col("toxic") + F.col("clean")
    common = counts.filter(both >= _MIN_FEATURE_COUNT)
    cells = [(toxic, both * share), (clean, both * (1 - share))]
    surprise = 2 * sum(
        F.coalesce(seen * F.log(seen / expected), F.lit(0)) for seen, expected in cells
    )
    by_luck = 2 * math.log(common.count() + 2)
    log_ratio = F.log((toxic / share + 1) / (clean / (1 - share) + 1))
    evidence = F.when(
        (surprise > by_luck) & (log_ratio > 0), log_ratio * (1 - by_luck / surprise)
    ).otherwise(0)
    ranked = common.withColumn("evidence", evidence).orderBy(
        F.desc("evidence"), both.desc(), "feature"
    )
    chosen = ranked.limit(size).toArrow()
    return chosen["feature"].to_numpy().view(np.uint64), chosen["evidence"].to_numpy()


def _count_features(labels: np.ndarray, texts: pa.Array) -> dict:
    """How often each feature occurs under each label, counting a word once in a document."""
    spellings = _SubwordFeatures(texts)
    uses = np.sort(
        segment_indices(np.diff(spellings.bounds))[0] << 32 | spellings.numbers
    )
    text, word = np.divmod(uses[row_change_mask(uses)], 1 << 32)
    features = pc.dictionary_encode(spellings.features.view(np.int64))
    clean, toxic = (
        np.bincount(
            features.indices,
            np.bincount(word, labels[text] == label)[spellings.slots >> 1],
        ).astype(np.int32)
        for label in (0, 1)
    )
    return {"feature": features.dictionary, "toxic": toxic, "clean": clean}


def _train(
    examples: pa.Table,
    vocabulary: np.ndarray,
    evidence: np.ndarray,
    training: ToxicityTrainingConfig,
) -> recurrent.Weights:
    texts = examples["text"].combine_chunks()
    toxic = examples["label"].to_numpy() == 1
    random = np.random.default_rng(training.seed)
    vectors = random.normal(0, 0.01, (len(vocabulary), _EMBEDDING_DIM)).astype(
        np.float32
    )
    vectors[:, 0] = evidence
    weights = recurrent.init_weights(2 * _EMBEDDING_DIM, _HIDDEN_UNITS, random) | {
        "vectors": vectors
    }
    weights["output_bias"] += _PRIOR_LOGIT
    optimiser = recurrent.Adam(weights)

    # A very long example is read whole but less often, or it would take up most of the training.
    frequency = 1 / np.maximum(pc.binary_length(texts).to_numpy(), _LONG_EXAMPLE_BYTES)
    chances = [frequency * kind / frequency[kind].sum() for kind in (toxic, ~toxic)]
    of_each = min(training.batch_documents // 2, toxic.sum(), (~toxic).sum())
    for step in range(training.steps):
        batch = np.concatenate(
            [
                random.choice(len(texts), of_each, replace=False, p=chance)
                for chance in chances
            ]
        )
        rate = training.learning_rate * (1 - step / training.steps)
        # The vectors start out informed, and are by far the most numerous weights, so they move slowly.
        rates = dict.fromkeys(weights, rate) | {"vectors": rate / 50}
        optimiser.step(
            _Windows(texts.take(batch), vocabulary).gradients(weights, toxic[batch]),
            rates,
        )
        for name in ("from_input", "from_state"):
            weights[name] *= 1 - rate * training.weight_decay
    return weights
