"""A toxicity classifier: FTRL-Proximal logistic regression over hashed word n-grams and skip-grams.

A few words can make a text of any length toxic, so features are binary rather than length-normalized. Each is scaled
by a lower confidence bound on its absolute log-count ratio (after Wang and Manning, "Baselines and bigrams", ACL
2012), so that thousands of uninformative word pairs don't outweigh the predictive features. Shards are trained in
parallel and their parameters are averaged after each sweep (McDonald et al., NAACL 2010). L1 regularization leaves a
few hundred nonzero weights, which are broadcast for scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    KEY_SCHEMA,
    select_keyed_texts,
    text_bytes,
    anti_join_by_document_key,
)
from tillhouse.llm.ftrl import Ftrl, sigmoid
from tillhouse.llm.presence import bitmap_filtered_join
from tillhouse.llm.scratch import ScratchDirectory, persist_to_scratch
from tillhouse.llm.tasks import Rows, map_rows
from tillhouse.llm.words import combine, split_normalized_words, word_hashes

DEFAULT_THRESHOLD = 0.7

# Words, stems and word pairs hash into separate slot ranges. The bias uses the slot after the last range.
_RANGE_BITS = 20
BIAS_SLOT = 3 << _RANGE_BITS
_STEM_BYTES = (4, 5, 6, 7, 8)
_PAIR_DISTANCES = (1, 2, 3)

# The pseudo-count that smooths a feature's log-count ratio, and the number of standard errors subtracted from it.
_PRIOR_TEXTS, _STANDARD_ERRORS = 2, 2
_ROWS_PER_SHARD, _EPOCHS_PER_SWEEP = 2500, 3


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding the nonzero ``weights`` and their hash ``slots``, at most ``BIAS_SLOT + 1`` of each."""

    slots: np.ndarray
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        rows = zip(self.slots.tolist(), self.weights.tolist())
        spark.createDataFrame(list(rows), "slot long, weight double").write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        table = spark.read.parquet(path).toArrow()
        return cls(table["slot"].to_numpy(), table["weight"].to_numpy())


def feature_slots(text: bytes) -> np.ndarray:
    """Return the distinct hash slots of a text's words, stems, bigrams and skip-grams, plus the bias slot."""
    words = split_normalized_words(text)
    hashes = word_hashes(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    prefixes = np.array(words, "S8").view("<u8")
    stems = [
        combine(prefixes[lengths > size] & (256**size - 1), size)
        for size in _STEM_BYTES
    ]
    pairs = [
        combine(hashes[:-distance] + distance, hashes[distance:])
        for distance in _PAIR_DISTANCES
    ]
    feature_groups = (hashes, np.concatenate(stems), np.concatenate(pairs))
    group_slots = [
        (group >> (64 - _RANGE_BITS)) + (i << _RANGE_BITS)
        for i, group in enumerate(feature_groups)
    ]
    slots = np.append(
        np.sort(np.concatenate(group_slots).astype(np.int32)), np.int32(BIAS_SLOT)
    )
    return slots[np.append(slots[:-1] != slots[1:], True)]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    sweeps: int = 3,
    optimizer: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on the texts of up to ``max_rows`` ids sampled by hash from ``labels`` (``doc_id``, ``toxic``).

    Labels with a null id, a null value or no matching document are ignored, and conflicting labels are averaged.
    Texts are deduplicated, and null text is treated as empty. With no labels, the model has no weights and always
    scores 0.5.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("double")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))

    with ScratchDirectory(documents.sparkSession, "toxicity") as scratch:
        sampled_labels = scratch.step(sampled_labels)
        num_shards = max(-(-sampled_labels.count() // _ROWS_PER_SHARD), 1)
        train_df = (
            bitmap_filtered_join(texts, sampled_labels, ["doc_id"])
            .groupBy("text")
            .agg(F.avg("label").alias("label"))
        )
        train_df = train_df.select(
            F.pmod(F.hash("text"), F.lit(num_shards)).alias("shard"), "text", "label"
        )
        train_df = scratch.step(train_df)
        slots, scales = _feature_scales(train_df)
        examples = scratch.step(_build_training_examples(train_df, slots))
        state = np.zeros((2, len(slots)))
        for _ in range(sweeps):
            state = _sweep(examples, state, scales, optimizer)
    weights = optimizer.weights(state) * scales
    return ToxicityModel(slots[weights != 0], weights[weights != 0])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's key and a toxicity ``score`` from 0 to 1, computed solely from its full text.

    Null and empty texts get the bias-only score. Rows with null ids and duplicate rows are scored normally.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.slots, model.weights)
    )

    def score_partition(rows: Rows) -> Rows:
        weights = np.bincount(*model_bc.value, minlength=BIAS_SLOT + 1)
        return (
            (doc_id, text_hash, sigmoid(weights[feature_slots(text)].sum()))
            for doc_id, text_hash, text in rows
        )

    return map_rows(
        select_keyed_texts(documents), score_partition, f"{KEY_SCHEMA}, score double"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return anti_join_by_document_key(
        documents,
        persist_to_scratch(
            score_toxicity(documents, model).filter(F.col("score") >= threshold),
            "toxic",
        ),
    )


def _feature_scales(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted slots with a nonzero scale, and their scales. The bias comes last, with scale 1."""

    def count_features(rows: Rows) -> Rows:
        text_counts = np.zeros(BIAS_SLOT + 1, np.int32)
        toxic_counts = np.zeros(BIAS_SLOT + 1, np.float32)
        for text, label in rows:
            slots = feature_slots(text)
            text_counts[slots] += 1
            toxic_counts[slots] += label
        for slot_chunk in np.array_split(np.flatnonzero(text_counts[:BIAS_SLOT]), 32):
            yield slot_chunk, text_counts[slot_chunk], toxic_counts[slot_chunk]

    total_texts, total_toxic = train_df.agg(F.count("*"), F.sum("label")).first()
    if not total_texts or not 0 < total_toxic < total_texts:
        return np.array([BIAS_SLOT]), np.ones(1)

    partial_counts = map_rows(
        train_df.select("text", "label"),
        count_features,
        "slot array<long>, texts array<int>, toxic array<float>",
    )
    counts = partial_counts.select(
        F.inline(F.arrays_zip(*partial_counts.columns))
    ).groupBy("slot")
    counts = counts.agg(
        F.sum("toxic").alias("toxic"), (F.sum("texts") - F.sum("toxic")).alias("clean")
    )
    prior = _PRIOR_TEXTS / total_texts
    ratio = (F.col("toxic") / total_toxic + prior) / (
        F.col("clean") / (total_texts - total_toxic) + prior
    )
    std_error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    scales = counts.select(
        "slot", (F.abs(F.log(ratio)) - _STANDARD_ERRORS * std_error).alias("scale")
    )
    table = scales.filter(F.col("scale") > 0).toArrow().sort_by("slot")
    return np.append(table["slot"].to_numpy(), BIAS_SLOT), np.append(
        table["scale"].to_numpy(), 1
    )


def _build_training_examples(train_df: DataFrame, slots: np.ndarray) -> DataFrame:
    """Encode each text as ``coordinates``, the indices of its features in ``slots``."""
    slots_bc = train_df.sparkSession.sparkContext.broadcast(slots)

    def encode_partition(rows: Rows) -> Rows:
        slot_to_coordinate = np.full(BIAS_SLOT + 1, -1, np.int32)
        slot_to_coordinate[slots_bc.value] = np.arange(len(slots_bc.value))
        for shard, text, label, sort_key in rows:
            coordinates = slot_to_coordinate[feature_slots(text)]
            yield shard, sort_key, coordinates[coordinates >= 0].tobytes(), label

    schema = "shard int, turn long, coordinates binary, label double"
    return map_rows(
        train_df.withColumn("turn", F.xxhash64("text")), encode_partition, schema
    )


def _sweep(
    examples: DataFrame, state: np.ndarray, scales: np.ndarray, optimizer: Ftrl
) -> np.ndarray:
    """Train each shard starting from ``state`` and return the average of the resulting optimizer states."""
    params_bc = examples.sparkSession.sparkContext.broadcast((state, scales))

    def train_partition(rows: Rows) -> Rows:
        for _, shard_rows in groupby(rows, key=lambda row: row[0]):
            shard_state, values = params_bc.value[0].copy(), params_bc.value[1]
            shard_examples = [
                (np.frombuffer(coordinates, np.int32), label)
                for _, _, coordinates, label in shard_rows
            ]
            optimizer.learn(
                shard_state,
                (
                    (indices, values[indices], label)
                    for indices, label in shard_examples * _EPOCHS_PER_SWEEP
                ),
            )
            yield np.arange(len(values)), *shard_state

    sharded_df = examples.repartition("shard").sortWithinPartitions("shard", "turn")
    states = map_rows(
        sharded_df,
        train_partition,
        "coordinate array<long>, pull array<double>, squares array<double>",
    )
    means = (
        states.select(F.inline(F.arrays_zip(*states.columns)))
        .groupBy("coordinate")
        .avg("pull", "squares")
    )
    table = means.toArrow().sort_by("coordinate")
    params_bc.destroy()
    return (
        np.array([column.to_numpy() for column in table.columns[1:]])
        if len(table)
        else state
    )
