"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

Training rows are partitioned into shards of bounded size. Each task runs FTRL-proximal on one
shard, and Spark averages the weights (McDonald, Hall and Mann, 2010). The L1 penalty makes the
weights sparse, and only the nonzero ones are collected and broadcast; there are at most
``2 ** hash_bits``. Scoring takes a single pass with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, octet_length, pmod, xxhash64

from gangway.llm.characters import combine_hashes, normalized_words, row_hashes
from gangway.llm.ftrl import Example, FtrlOptimizer, sigmoid
from gangway.llm.ragged import Ragged
from gangway.llm.workers import (
    prepare_workers,
    slice_batches,
    sliced_udf,
    sanitize_text,
)
from gangway.operators.lookup import Lookup
from gangway.runtime import materialize_with_metrics
from gangway.sources.files import HadoopDirectory

_BIAS_INDEX = 0
_BIAS_VALUE = 0.2
# Smoothing term added to each text's word count, so words in very short texts aren't overweighted.
_PRIOR_WORDS = 100
_MODEL_FILE = "toxicity.json"


@dataclass(frozen=True)
class NgramFeatures:
    """Hashed n-gram features. ``shapes`` lists each n-gram's word offsets: (0, 2) skips one word.

    Each word also emits its stems: a prefix for every length in ``stems`` that does not exceed the
    word's own. An inflection unseen in training therefore retains much of the base word's weight.

    A feature's value is the square root of its term frequency, which puts long and short texts on
    the same scale. Multi-word n-grams are mostly rare and prone to overfitting, so their values
    are halved, and they use odd indices to avoid colliding with unigrams. Index 0 is the bias.
    """

    shapes: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    hash_bits: int = 24
    stems: tuple[int, ...] = (3, 5, 7)

    def __post_init__(self) -> None:
        if not 2 <= self.hash_bits <= 24:
            raise ValueError(
                "hash_bits must be from 2 to 24, which bounds the broadcast weights"
            )

    def _coordinates(self, hashes: np.ndarray, n_words: int = 1) -> np.ndarray:
        return 2 * (hashes >> 65 - self.hash_bits).view(np.int64).clip(min=1) + (
            n_words > 1
        )

    def _grams(self, words: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text ids and feature indices of all n-grams, one shape at a time."""
        text_ids = words.row_numbers()
        for shape_id, shape in enumerate(self.shapes, 1):
            count = max(0, len(text_ids) - shape[-1])
            hashes = np.full(count, shape_id, np.uint64)
            for offset in shape:
                hashes = combine_hashes(hashes, words.values[offset : offset + count])
            same_text = text_ids[:count] == text_ids[shape[-1] :]
            yield text_ids[:count][same_text], self._coordinates(
                hashes[same_text], len(shape)
            )

    def _stems(
        self, chars: Ragged, text_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text ids and feature indices of all stems, one stem length at a time."""
        hashes = np.zeros(len(chars), np.uint64)
        word_lengths = chars.lengths() - 1
        for length in range(1, max(self.stems, default=0) + 1):
            last_chars = chars.values.take(chars.offsets[:-1] + length - 1, mode="clip")
            hashes = combine_hashes(hashes, last_chars)
            if length in self.stems:
                long_enough = np.flatnonzero(word_lengths >= length)
                yield text_ids[long_enough], self._coordinates(hashes[long_enough])

    def vectors(
        self, texts: pa.Array, mask: np.ndarray | None = None
    ) -> tuple[Ragged, Ragged]:
        """Return each text's distinct feature indices and values, filtered by ``mask`` if given."""
        chars, text_offsets = normalized_words(texts)
        words = Ragged(row_hashes(chars), text_offsets)
        occurrences = chain(self._grams(words), self._stems(chars, words.row_numbers()))
        base_keys = np.arange(len(texts) + 1) << self.hash_bits
        packed_keys = [base_keys[:-1] + _BIAS_INDEX]
        for text_ids, indices in occurrences:
            selected = slice(None) if mask is None else mask.take(indices)
            packed_keys.append(text_ids[selected] << self.hash_bits | indices[selected])
        unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        text_ids, indices = np.divmod(unique_keys, 1 << self.hash_bits)
        offsets = np.searchsorted(unique_keys, base_keys)
        values = np.sqrt(counts / (words.lengths()[text_ids] + _PRIOR_WORDS)) / (
            1 + indices % 2
        )
        values[offsets[:-1]] = _BIAS_VALUE
        return Ragged(indices.astype("i4"), offsets), Ragged(
            values.astype("f4"), offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Nonzero weights keyed by feature index. A model with no weights scores every text 0."""

    features: NgramFeatures
    weights: dict[int, float]

    @cached_property
    def _arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted feature indices, their weights, and a mask of the indices with a weight."""
        active_indices, weights = map(np.array, zip(*sorted(self.weights.items())))
        mask = np.zeros(1 << self.features.hash_bits, bool)
        mask[active_indices] = True
        return active_indices, weights, mask

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not self.weights:
            return np.zeros(len(texts))
        active_indices, weights, mask = self._arrays
        indices, values = self.features.vectors(texts, mask)
        terms = weights[np.searchsorted(active_indices, indices.values)] * values.values
        return sigmoid(Ragged(terms, values.offsets).sums())

    def save(self, spark: SparkSession, directory: str) -> None:
        HadoopDirectory(spark, directory).write_json(_MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "ToxicityModel":
        saved = HadoopDirectory(spark, directory).read_json(_MODEL_FILE)
        features = saved["features"]
        shapes = tuple(map(tuple, features["shapes"]))
        stems = tuple(features.get("stems", ()))
        weights = {int(index): weight for index, weight in saved["weights"].items()}
        return cls(NgramFeatures(shapes, features["hash_bits"], stems), weights)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. ``max_examples`` caps the number of labelled ids, sampled by seeded hash.

    ``shard_bytes`` is the approximate text size per task; its features take six times that.
    """

    max_examples: int = 20_000
    shard_bytes: int = 12 << 20
    features: NgramFeatures = NgramFeatures()
    optimizer: FtrlOptimizer = FtrlOptimizer()
    seed: int = 42

    def _examples(self, shard: pa.Table) -> Iterator[Example]:
        sorted_shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        for batch in slice_batches(sorted_shard.to_batches(), "text"):
            indices, values = self.features.vectors(batch["text"])
            for i, label in enumerate(batch["label"].to_pylist()):
                yield indices.row(i), values.row(i), label

    def fit_shard(self, shard: pa.Table) -> pa.Table:
        """Train on one shard and return the bias and the nonzero weights."""
        examples = list(self._examples(shard))
        # A shard uses only a small part of the hash space, so remap its indices to a dense range.
        is_active = np.zeros(1 << self.features.hash_bits, bool)
        for indices, _, _ in examples:
            is_active[indices] = True
        active_indices = np.flatnonzero(is_active)
        for indices, _, _ in examples:
            indices[:] = np.searchsorted(active_indices, indices)
        weights = self.optimizer.fit(examples, len(active_indices), self.seed)
        mask = (weights != 0) | (active_indices == _BIAS_INDEX)
        return pa.table(
            {"coordinate": active_indices[mask], "weight": weights[mask].astype(float)}
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full text of the documents labelled 0 or 1 in ``labels``.

    Other label values, null ids and labels with no matching document are ignored. Conflicting
    labels for an id resolve to 1, and rows are deduplicated by id and text. Null text is treated
    as empty. With no training examples, the model scores everything 0. The result does not depend
    on the order or partitioning of the input.
    """
    prepare_workers(documents.sparkSession)
    label_df = labels.select(
        col(doc_id).alias("doc_id"), col(label).cast("int").alias("label")
    )
    sample = (
        label_df.where(isnotnull("doc_id") & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id")
        .limit(config.max_examples)
    )
    texts = documents.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    labelled = Lookup(sample, ["doc_id"]).join(texts, ["text"], "inner")
    row_hash = xxhash64("doc_id", "text").alias("draw")
    examples, metrics = materialize_with_metrics(
        labelled.select(
            row_hash, "label", sanitize_text("text").alias("text")
        ).distinct(),
        size=F.sum(octet_length("text") + 1),
    )
    if not metrics["size"]:
        return ToxicityModel(config.features, {})
    num_shards = math.ceil(metrics["size"] / config.shard_bytes)
    sums = (
        examples.withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: config.fit_shard(shard), "coordinate bigint, weight double"
        )
        .groupBy("coordinate")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("shards"))
        .toArrow()
    )
    # Every non-empty shard emits a bias, so the maximum count is the number of non-empty shards.
    means = (sums["weight"].to_numpy() / sums["shards"].to_numpy().max()).astype(
        np.float32
    )
    weights = dict(zip(sums["coordinate"].to_pylist(), means.tolist()))
    return ToxicityModel(config.features, weights)


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add a ``score`` column in [0, 1]. Null or empty text is scored using only the bias."""
    return df.withColumn("score", _toxicity_score(df.sparkSession, model, text))


def drop_toxic(
    df: DataFrame, model: ToxicityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving the schema unchanged."""
    return df.where(_toxicity_score(df.sparkSession, model, text) < threshold)


def _toxicity_score(spark: SparkSession, model: ToxicityModel, text: str) -> Column:
    model_bc = spark.sparkContext.broadcast(
        ToxicityModel(model.features, model.weights)
    )
    score_udf = sliced_udf(
        spark, lambda texts: pa.array(model_bc.value.scores(texts)), "double"
    )
    return score_udf(sanitize_text(text))
