"""Draws the documents that look most like a target collection, by hashed word n-grams.

Every run of one to three words falls into one of 10,000 buckets. A bucket's
gain tells how much more common it is in the target than in the corpus, and a
document's weight is the sum of the gains of its features. Random noise with a
Gumbel distribution turns "the highest scores" into a draw without replacement
in proportion to the documents' likeness to the target.

Weights are summed bit by bit: a document's bucket counts become planes of one
bit per bucket, and so do the gains. The population count of two planes' common
bits, times a power of two, is one part of the exact integer sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.words import words_of
from wellspark.operators.learn import with_row_ids
from wellspark.session import cut_lineage

BUCKETS = 10_000
LONGEST_RUN = 3
#: Documents whose planes are held at once.
CHUNK = 64


def feature_buckets(words: list[bytes], longest: int = LONGEST_RUN) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` words, repeats included."""
    spaced = [b" " + w for w in words]
    runs, found = list(map(crc32, words)), []
    for n in range(1, longest + 1):
        found.append(np.array(runs, np.int64))
        runs = list(map(crc32, spaced[n:], runs))  # a checksum goes on where the shorter run's ended
    return np.concatenate(found) % BUCKETS


def bit_planes(values: np.ndarray, width: int) -> np.ndarray:
    """Planes of the lowest ``width`` bits of each row of ``values``: (width, rows, 64-bit words)."""
    bits = np.packbits(np.stack([(values >> k & 1).astype(np.uint8) for k in range(width)]), axis=-1)
    return np.pad(bits, [(0, 0), (0, 0), (0, -bits.shape[-1] % 8)]).view(np.uint64)


class GainPlanes:
    """Signed integer gains as bit planes in two's complement."""

    def __init__(self, gains: np.ndarray):
        width = int(np.abs(gains).max(initial=0)).bit_length() + 1
        self.planes = bit_planes(gains[None, :], width)
        self.values = [1 << k for k in range(width - 1)] + [-(1 << width - 1)]

    def weights(self, counts: np.ndarray) -> np.ndarray:
        """Sum of count times gain for each row of bucket counts."""
        total = np.zeros(len(counts), np.int64)
        for j, plane in enumerate(bit_planes(counts, int(counts.max(initial=0)).bit_length() or 1)):
            for gain, value in zip(self.planes, self.values):
                total += np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) * (value << j)
        return total


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """How many features of the whole column ``text`` fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(words_of(text)), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    whole, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    planes = GainPlanes(gains)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.iloc[start : start + CHUNK]
                words = [words_of(text) for text in part["text"]]
                found = [feature_buckets(w) for w in words]
                counts = np.stack([np.bincount(f, minlength=BUCKETS) for f in found])
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_words": list(map(len, words)), "n_features": list(map(len, found)), "weight": planes.weights(counts)})

    return docs.select("doc_id", "text").mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id, seed: int):
    """Thousandths of a Gumbel-distributed number that depends on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(F.log(-F.log(uniform)) * -1000)


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): its likeness to the texts of ``target`` and whether it is drawn.

    Returns doc_id, n_features, weight, score and rank. Of the documents with at
    least ``min_words`` words, ``percent`` in a hundred are drawn: those with the
    highest scores, ranked from 1, equal scores by smaller doc_id. The others have no
    rank. Null and empty texts have no features and weight 0, repeated rows count
    and rank each on their own, and a row without a doc_id has no score and is
    never drawn. An empty ``target`` is smoothed like any other. Other columns are ignored.

    Only the bucket totals, 10,000 numbers, pass through the driver.
    """
    gains = bucket_gains(bucket_totals(docs), bucket_totals(target))
    # written once, as ordering by ranges reads its input twice
    weighed = cut_lineage(weigh_documents(docs, gains), "weights").withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    placed = with_row_ids(weighed.withColumns({"unfit": (~eligible).cast("int"), "below": -F.col("score")}), ["unfit", "below", "doc_id"], "place")
    drawn = placed.filter("unfit = 0").count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
