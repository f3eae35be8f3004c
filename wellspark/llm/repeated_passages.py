"""Removes passages that already stand in an earlier document, byte for byte.

Two equal passages of a given length hold the same smallest hash of their short
byte strings. Each text is cut into segments of neighbouring passages with the
same smallest hash, and only hashes that the corpus holds twice can mean a
repeat. Their distinct segments are dealt into buckets by that hash.

In a bucket each shard of segments is sorted once and kept as its
Burrows-Wheeler transform. The transforms are then merged: starting from the
first bytes, each round refines the interleave of the shards to twice the
depth by stepping backwards through the transforms. No suffix is compared or
sorted again, and intervals that are still open at the full length are the
repeated passages. The first of each interval stays, all others are removed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.session import cut_lineage

#: Bytes of the short strings whose smallest hash stands for a passage.
GRAM = 24
#: Passages hashed at once, and so the most that one segment holds.
BLOCK = 1 << 15
#: Segments dealt into one bucket on average, and shards of a bucket.
BUCKET_SEGMENTS, SHARDS = 10_000, 4
#: With more distinct segments than this, a hash's passages are compared one by one.
CROWD = 5_000
#: Ends a segment; no UTF-8 text holds this byte.
END = 0xFF

BYTE_HASHES = np.random.default_rng(24).integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ODD = [np.uint64(v) for v in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (smallest or largest) of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[: len(values) - width + size], values[width - size :]) if size < width else values


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed hash of each string of ``GRAM`` bytes."""
    h, size, factor = BYTE_HASHES[data], 1, ODD[0]
    while size < 8:
        h, size, factor = h[:-size] * factor + h[size:], 2 * size, np.multiply(factor, ODD[1], dtype=np.uint64)
    h = h[:-16] * ODD[0] + h[8:-8] * ODD[1] + h[16:] * ODD[2]
    h ^= h >> np.uint64(31)
    h *= ODD[1]
    return h ^ (h >> np.uint64(29))


class Texts:
    """Several texts read as one, with the hashes of the passages that lie within a text."""

    def __init__(self, texts: list[bytes], span: int):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts])
        self.starts = self.ends - [len(t) for t in texts]
        self.span = span

    def owner(self, places: np.ndarray) -> np.ndarray:
        """The text that each place lies in."""
        return np.searchsorted(self.ends, places, side="right")

    def blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first place, hashes of short strings, smallest hash of each passage), block by block.

        Passages that would cross the end of a text have the hash 0.
        """
        with np.errstate(over="ignore"):
            for at in range(0, len(self.data) - self.span + 1, BLOCK):
                grams = gram_hashes(self.data[at : at + BLOCK + self.span - 1])
                smallest = sliding(np.minimum, grams, self.span - GRAM + 1)
                for end in self.ends[np.searchsorted(self.ends, at, side="right") : np.searchsorted(self.ends, at + len(smallest) + self.span)]:
                    smallest[max(0, end - self.span + 1 - at) : max(0, end - at)] = 0
                yield at, grams, smallest

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) for each place where a passage's smallest hash stands; of a longer series only the first two."""
        places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for at, grams, smallest in self.blocks():
            reach = sliding(np.maximum, np.pad(smallest, self.span - GRAM), self.span - GRAM + 1)
            found = np.flatnonzero(grams == reach)
            places.append(found + at)
            hashes.append(grams[found])
        places, first = np.unique(np.concatenate(places), return_index=True)  # neighbouring blocks share places
        hashes, owner = np.concatenate(hashes)[first].view(np.int64), self.owner(places)
        again = (np.diff(hashes) == 0) & (np.diff(owner) == 0)
        keep = ~np.concatenate([[False] * min(2, len(hashes)), again[1:] & again[:-1]])
        return owner[keep], hashes[keep]

    def segments(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of passages with the same smallest hash out of ``wanted``: (text, first passage in it, passages, hash)."""
        parts = [(np.empty(0, np.int64),) * 3]
        for at, _, smallest in self.blocks():
            edge = np.concatenate([[0], np.flatnonzero(np.diff(smallest)) + 1])
            parts.append((edge + at, np.diff(edge, append=len(smallest)), smallest[edge].view(np.int64)))
        start, count, hashes = map(np.concatenate, zip(*parts))
        keep = np.isin(hashes, wanted)
        start, count, hashes = start[keep], count[keep], hashes[keep]
        owner = self.owner(start)
        return owner, start - self.starts[owner], count, hashes


def wanted_hashes(lists: pd.Series) -> np.ndarray:
    """All hashes of the lists; null lists have none."""
    return np.unique(np.concatenate([np.empty(0, np.int64), *lists.dropna()]))


def rotation_order(data: np.ndarray) -> np.ndarray:
    """The places of ``data`` in the order of what follows them, going round at the end."""
    n = len(data)
    bits, places = n.bit_length(), np.arange(n)
    packed = np.zeros(n, np.uint64)
    for step in range(8):
        packed = packed << np.uint64(8) | np.roll(data, -step)
    rank, depth = np.unique(packed, return_inverse=True)[1].astype(np.int64), 8
    order = np.argsort(rank, kind="stable")
    while rank.max() < n - 1 and depth < n:
        after = np.roll(rank, -depth)
        if 3 * bits < 64:
            packed = np.sort((rank << bits | after) << bits | places)
            order, apart = packed & ((1 << bits) - 1), np.diff(packed >> bits) != 0
        else:
            order = np.lexsort((after, rank))
            apart = (np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0)
        rank[order] = np.concatenate([[0], np.cumsum(apart)])
        depth *= 2
    return order


def transform(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of distinct ``pieces``, and where in it each piece ends."""
    data = np.frombuffer(b"".join(p + bytes([END]) for p in pieces), np.uint8)
    order = rotation_order(data)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    return data[order - 1], rank[np.cumsum([len(p) + 1 for p in pieces]) - 1]


def backward_steps(transforms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of all shards its first byte and the suffix one byte longer."""
    first, back, at = [], [], 0
    for bwt in transforms:
        order = np.argsort(bwt, kind="stable")
        step = np.empty(len(bwt), np.int64)
        step[order] = np.arange(at, at + len(bwt))
        first.append(bwt[order])
        back.append(step)
        at += len(bwt)
    return np.concatenate(first), np.concatenate(back)


def merged_intervals(first: np.ndarray, back: np.ndarray, span: int) -> np.ndarray:
    """A number for each suffix, equal where the first ``span`` bytes are."""
    n = len(first)
    bits, slots = n.bit_length(), np.arange(n)
    merged, rank, depth, steps = np.argsort(first, kind="stable"), first.astype(np.int64), 1, [back]
    while 2 * depth <= span:
        longer = steps[-1][merged]
        # shards interleave by the bytes stepped over; behind those the order so far holds
        ahead = rank[longer]
        slot = np.sort(ahead << bits | slots) & ((1 << bits) - 1)
        behind = rank[merged[slot]]
        apart = (np.diff(ahead[slot]) != 0) | (np.diff(behind) != 0)
        merged = longer[slot]
        rank = np.empty(n, np.int64)
        rank[merged] = np.concatenate([[0], np.cumsum(apart)])
        steps.append(steps[-1][steps[-1]])
        depth *= 2
    start = np.arange(n)
    for power, step in enumerate(steps):
        if span - depth >> power & 1:
            start = step[start]
    interval = np.empty(n, np.int64)
    interval[start] = rank[start] * n + rank  # two overlapping stretches make up the whole span
    return interval


def suffix_places(back: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix its piece and place in it, found by stepping backwards from all ends at once."""
    piece, place = np.full(len(back), -1), np.zeros(len(back), np.int64)
    order = np.argsort(-lengths, kind="stable")
    at, left = ends[order], lengths[order]
    for gone in range(1, int(left[0]) + 1):
        at = back[at[: np.searchsorted(-left, -gone, side="right")]]
        piece[at], place[at] = order[: len(at)], left[: len(at)] - gone
    return piece, place


def ranges(starts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive ``starts`` with one ``owner``."""
    cut = np.flatnonzero((np.diff(starts) != 1) | (np.diff(owner) != 0))
    return np.concatenate([[0], cut + 1]), np.concatenate([cut, [len(starts) - 1]])


def repeats_itself(piece: bytes, count: int, span: int) -> bool:
    """Whether a segment of ``count`` passages may hold one of them twice.

    If it does, the bytes that all its passages share stand again behind.
    """
    shared = span - GRAM
    return count > shared + 1 or piece.find(piece[shared:span], shared + 1) >= 0


def removed_bytes(length: int, span: int, repeats: Iterator[tuple[int, int]], fresh: list) -> np.ndarray:
    """Which bytes of a text lie in passages of the runs ``repeats`` (first, number) that aren't ``fresh`` (first, end)."""
    late = np.zeros(max(0, length - span + 1), bool)
    for start, count in repeats:
        late[start : start + count] = True
    for start, stop in fresh:
        late[start:stop] = False
    edges = np.zeros(length + 1, np.int32)
    starts = np.flatnonzero(late)
    edges[starts] += 1
    edges[starts + span] -= 1
    return np.cumsum(edges[:-1]) > 0


def rows_of(*names: str | Column) -> Column:
    return F.collect_list(F.struct(*names))


def suspicious_hashes(texts: DataFrame, span: int) -> DataFrame:
    """(key, hashes): the hashes of each text that stand at more than one place of the corpus."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner, hashes = Texts(batch["text"].tolist(), span).anchors()
            yield pd.DataFrame({"hash": hashes, "key": batch["key"].to_numpy()[owner]})

    found = texts.select("key", "text").mapInPandas(read, "hash long, key long")
    repeated = found.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    return found.join(repeated, "hash").groupBy("key").agg(F.collect_set("hash").alias("hashes"))


def distinct_segments(texts: DataFrame, span: int) -> DataFrame:
    """(hash, key, tag, start, count, inner, kinds): the first occurrence of each distinct segment.

    ``kinds`` is the number of distinct segments with its hash, and ``inner``
    tells whether the segment may repeat a passage of its own.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["hashes"].notna()]
            texts = batch["text"].tolist()
            owner, start, count, hashes = Texts(texts, span).segments(wanted_hashes(batch["hashes"]))
            pieces = [texts[o][s:e] for o, s, e in zip(owner.tolist(), start.tolist(), (start + count + span - 1).tolist())]
            digests = [hashlib.blake2b(piece, digest_size=16).digest() for piece in pieces]
            inner = [repeats_itself(piece, n, span) for piece, n in zip(pieces, count.tolist())]
            yield pd.DataFrame({"digest": digests, "key": batch["key"].to_numpy()[owner], "tag": batch["tag"].to_numpy()[owner], "start": start, "count": count, "hash": hashes, "inner": inner})

    found = texts.mapInPandas(read, "digest binary, key long, tag long, start int, count int, hash long, inner boolean")
    first = found.groupBy("digest").agg(F.min(F.struct("key", "tag", "start", "count", "hash", "inner")).alias("at")).select("at.*")
    return first.join(first.groupBy("hash").agg(F.count("*").alias("kinds")), "hash")


def fresh_in_buckets(pieces: DataFrame, span: int, buckets: int) -> DataFrame:
    """(key, tag, start, stop): runs of passages that no earlier one of their bucket repeats."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (p["hash"] % buckets, tag % SHARDS, key, tag, p["start"], p["count"], text[p["start"] : p["start"] + p["count"] + span - 1])
                for _, key, tag, text, found in batch.dropna(subset="pieces").itertuples(index=False)
                for p in found
                if p["tag"] == tag and not p["crowded"]
            ]
            yield pd.DataFrame(rows, columns=["bucket", "shard", "key", "tag", "start", "count", "piece"])

    def sort_shard(shard: pd.DataFrame) -> pd.DataFrame:
        bwt, ends = transform(shard["piece"].tolist())
        places = {name: [shard[name].to_numpy(np.int64).tobytes()] for name in ("key", "tag", "start", "count")}
        return pd.DataFrame({"bucket": shard["bucket"].iloc[:1].to_numpy(), "bwt": [zlib.compress(bwt.tobytes(), 1)], "ends": [ends.tobytes()], **places})

    def merge(shards: pd.DataFrame) -> pd.DataFrame:
        transforms = [np.frombuffer(zlib.decompress(b), np.uint8) for b in shards["bwt"]]
        at = np.cumsum([0] + [len(b) for b in transforms])
        ends = np.concatenate([np.frombuffer(e, np.int32) + a for e, a in zip(shards["ends"], at)])
        key, tag, start, count = (np.frombuffer(b"".join(shards[name]), np.int64) for name in ("key", "tag", "start", "count"))
        first, back = backward_steps(transforms)
        interval = merged_intervals(first, back, span)
        piece, place = suffix_places(back, ends, count + span - 1)
        whole = np.flatnonzero((piece >= 0) & (place < count[piece]))
        piece, passage = piece[whole], start[piece[whole]] + place[whole]
        text = np.empty(len(key), np.int64)
        order = np.lexsort((tag, key))
        text[order] = np.cumsum(np.concatenate([[0], (np.diff(key[order]) != 0) | (np.diff(tag[order]) != 0)]))
        order = np.lexsort((passage, text[piece], interval[whole]))
        earliest = order[np.concatenate([[True], np.diff(interval[whole][order]) != 0])]
        earliest = earliest[np.lexsort((passage[earliest], piece[earliest]))]
        piece, passage = piece[earliest], passage[earliest]
        a, b = ranges(passage, piece)
        return pd.DataFrame({"key": key[piece[a]], "tag": tag[piece[a]], "start": passage[a], "stop": passage[b] + 1})

    # zipped, as transforms of texts shrink well
    dealt = pieces.mapInPandas(cut, "bucket long, shard long, key long, tag long, start long, count long, piece binary")
    shards = dealt.groupBy("bucket", "shard").applyInPandas(sort_shard, "bucket long, bwt binary, ends binary, key binary, tag binary, start binary, count binary")
    return shards.groupBy("bucket").applyInPandas(merge, "key long, tag long, start long, stop long")


def fresh_in_crowds(pieces: DataFrame, span: int) -> DataFrame:
    """The same for hashes with too many segments for one bucket: their passages meet by digest."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (hashlib.blake2b(text[s : s + span], digest_size=16).digest(), key, tag, s)
                for _, key, tag, text, found in batch.dropna(subset="pieces").itertuples(index=False)
                for p in found
                if p["tag"] == tag and p["crowded"]
                for s in range(p["start"], p["start"] + p["count"])
            ]
            yield pd.DataFrame(rows, columns=["digest", "key", "tag", "start"])

    found = pieces.mapInPandas(cut, "digest binary, key long, tag long, start long")
    first = found.groupBy("digest").agg(F.min(F.struct("key", "tag", "start")).alias("at")).select("at.*")
    return first.withColumn("stop", F.col("start") + 1)


def remove_repeats(docs: DataFrame, span: int = 100, crowd: int = CROWD) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) without the bytes that ``span`` equal earlier ones cover.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and
    kept, the remaining bytes. Earlier means a smaller doc_id, or an earlier
    start in the same document; overlaps count, and what is removed elsewhere still
    counts as text. Null texts are empty, and texts shorter than ``span`` stay
    whole. Rows equal in doc_id and text are one document and fare alike; among
    different texts under one doc_id a hash decides which is earlier, and texts
    without a doc_id come last. An empty table gives no rows.

    Whole texts are shuffled once; all later steps join to that shuffle.
    """
    if span < 2 * GRAM:
        raise ValueError(f"repeats must be at least {2 * GRAM} bytes long")
    text = F.coalesce("text", F.lit(""))
    nameless = F.shiftrightunsigned(F.xxhash64(text), 2) + (1 << 62)
    texts = docs.select("doc_id", F.coalesce("doc_id", nameless).alias("key"), F.xxhash64(text, F.lit(1)).alias("tag"), text.cast("binary").alias("text"))
    hashes = cut_lineage(suspicious_hashes(texts, span), "repeated-hashes")
    buckets = 1 + (hashes.agg(F.sum(F.size("hashes"))).first()[0] or 0) // BUCKET_SEGMENTS
    # every use joins in the same way and takes all columns, so that one shuffle of the texts serves them all
    whole, texts = texts, texts.join(hashes.hint("merge"), "key", "left").select("doc_id", "key", "tag", "text", "hashes")
    found = distinct_segments(texts, span)
    alone = (F.col("kinds") == 1) & ~F.col("inner")  # nothing to compare with: all its copies are folded
    open_ones = found.filter(~alone).groupBy("key").agg(rows_of("tag", "start", "count", "hash", (F.col("kinds") > crowd).alias("crowded")).alias("pieces"))
    pieces = whole.join(open_ones.hint("merge"), "key", "left").select("doc_id", "key", "tag", "text", "pieces")
    fresh = found.filter(alone).select("key", "tag", "start", (F.col("start") + F.col("count")).alias("stop"))
    fresh = fresh.union(fresh_in_buckets(pieces, span, buckets)).union(fresh_in_crowds(pieces, span))
    fresh = fresh.groupBy("key").agg(rows_of("tag", "start", "stop").alias("fresh"))

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, texts = [], batch["text"].tolist()
            owner, start, count, _ = Texts(texts, span).segments(wanted_hashes(batch["hashes"]))
            runs = list(zip(start.tolist(), count.tolist()))
            edge = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
            for n, (text, tag, fresh) in enumerate(zip(texts, batch["tag"], batch["fresh"])):
                known = [(f["start"], f["stop"]) for f in (() if fresh is None else fresh) if f["tag"] == tag]
                gone = removed_bytes(len(text), span, runs[edge[n] : edge[n + 1]], known)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text
                rows.append((len(text), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).assign(doc_id=batch["doc_id"].array)

    return texts.join(fresh, "key", "left").mapInPandas(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
