"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features are the distinct words, word pairs and pairs with one word left out of a
text, hashed to a fixed number of weights. FTRL-proximal learns each weight at
its own rate and keeps those without steady evidence at exactly zero, so the
fitted model is a short list of weights that every task can hold.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.words import words_of


@dataclass(frozen=True)
class Settings:
    """How the model is fitted.

    sample_rows bounds the labelled rows it learns from; rate and smoothing set
    the step size of a weight as rate / (smoothing + root of its squared
    gradients); l1 and l2 are the penalties.
    """

    hash_bits: int = 20
    sample_rows: int = 12_000
    passes: int = 3
    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 8.0
    l2: float = 1.0


def text_features(texts: list[str], hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every word, word pair and skipping pair, repeats included."""
    words, sizes = [], []
    for text in texts:
        found = words_of(text)
        sizes.append(len(found))
        words += found
    word = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    rows, features = [owner], [word * np.uint64(0x9E3779B97F4A7C15)]
    for step, factor in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        same = owner[:-step] == owner[step:]
        rows.append(owner[:-step][same])
        features.append(((word[:-step] * np.uint64(factor) ^ word[step:]) * np.uint64(0x9E3779B97F4A7C15))[same])
    return np.concatenate(rows), (np.concatenate(features) >> np.uint64(64 - hash_bits)).astype(np.int64)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, settings: Settings) -> np.ndarray:
    """The weight of every feature after the given passes; feature 0 is the intercept."""
    z, n = np.zeros(1 << settings.hash_bits), np.zeros(1 << settings.hash_bits)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0)
        return -shrunk / ((settings.smoothing + np.sqrt(n[at])) / settings.rate + settings.l2)

    for _ in range(settings.passes):
        for at, label in zip(examples, labels):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / settings.rate * w
            n[at] = grown
    return weights(slice(None))


def distinct_features(texts: list[str], hash_bits: int) -> list[np.ndarray]:
    """The distinct features of each text, the intercept 0 included."""
    row, feature = text_features(texts, hash_bits)
    keys = np.unique(np.concatenate([row << hash_bits | feature, np.arange(len(texts)) << hash_bits]))
    return np.split(keys & ((1 << hash_bits) - 1), np.searchsorted(keys >> hash_bits, np.arange(1, len(texts))))


def score_texts(texts: list[str], weights: np.ndarray, hash_bits: int) -> np.ndarray:
    """Probability of label 1 for each text."""
    row, feature = text_features(texts, hash_bits)
    telling = (weights[feature] != 0) & (feature != 0)
    keys = np.unique(row[telling] << hash_bits | feature[telling])
    total = weights[0] + np.bincount(keys >> hash_bits, weights[keys & ((1 << hash_bits) - 1)], len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


@dataclass(frozen=True)
class Model:
    """The features with a weight, and their weights."""

    hash_bits: int
    features: list[int]
    weights: list[float]

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null counts as the empty text."""
        table = np.zeros(1 << self.hash_bits)
        table[self.features] = self.weights
        bits = self.hash_bits

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            parts = [score_texts(list(texts[i : i + 500]), table, bits) for i in range(0, len(texts), 500)]
            return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

        return toxicity(F.coalesce(text, F.lit("")))


def fit_model(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) names.

    At most ``settings.sample_rows`` labelled rows are used, those whose ids hash
    lowest, so the choice is the same on any partitioning. Null labels and ids
    are left out. Without any labelled text the model calls nothing toxic.
    """
    bits = settings.hash_bits
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.sample_rows)

    def featurise(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                found = distinct_features(list(part["text"].fillna("")), bits)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "toxic": part["toxic"].to_numpy(), "features": [f.astype(np.int32).tobytes() for f in found]})

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "doc_id", "features"])
        weights = fit_ftrl([np.frombuffer(f, np.int32) for f in rows["features"]], rows["toxic"].to_numpy(float), settings)
        kept = np.flatnonzero(weights)
        return pd.DataFrame({"feature": kept, "weight": weights[kept]})

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = texts.mapInPandas(featurise, "doc_id long, toxic int, features binary").withColumn("order", F.xxhash64("doc_id"))
    fitted = examples.groupBy(F.lit(0).alias("model")).applyInPandas(learn, "feature long, weight double").collect()
    if not fitted:
        return Model(bits, [0], [-35.0])
    return Model(bits, [r["feature"] for r in fitted], [r["weight"] for r in fitted])


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out fifth.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5) for
    each row of ``docs``, repeated rows included.
    """
    model = fit_model(docs, labels.filter(~held_out(F.col("doc_id"))), settings)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more; all columns stay."""
    model = fit_model(docs, labels.filter(~held_out(F.col("doc_id"))), settings)
    return docs.filter(model.score(F.col("text")) < 0.5)
