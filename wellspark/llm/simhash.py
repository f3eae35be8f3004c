"""SimHash near-duplicates, found with vantage-point trees over Hamming distance.

A document's fingerprint has a bit set where more than half of the hashes of its
word shingles have it. Documents whose fingerprints differ in few bits are
linked, and links are followed to groups.

The search tree is spread over the cluster. Each inner node has a vantage point
and splits fingerprints into those within ``MEDIAN`` bits of it and those
beyond. Vantage points are drawn from the node's number, so every task knows the
whole tree without a sample or a broadcast, and any fingerprint lies near the
median distance from them. The triangle inequality tells which shards can hold a
partner of a fingerprint: it lives in one of them and visits the others only if
it is as close to a boundary as the search radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.components import connected_components
from wellspark.session import cut_lineage

HASH_SEED = 42
MEDIAN = 32
HASHES_AT_ONCE = 1 << 16


def simhash64(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one UTF-8 text.

    A-Z are lowered and words end at ASCII white space. With fewer words than a
    shingle has, the whole sequence is the one shingle; without words the
    fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, zip(*(words[i:] for i in range(size))))),
        np.uint64,
        len(words) - size + 1,
    )
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a long; null counts as the empty text."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash64(t.encode("utf-8", "surrogatepass"), shingle_words) for t in texts], dtype="int64")

    return simhash(F.coalesce(text, F.lit("")))


def vantage_points(nodes: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit point for each node number (the splitmix64 finaliser)."""
    x = nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shards_of(points: np.ndarray, depth: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each fingerprint lives and visits: (row, shard, visits?) arrays.

    Any two points within ``radius`` bits meet in a shard where at least one of
    them lives. Where a boundary parts two such points, only the outer one
    crosses it; below that it goes wherever a partner may be.
    """
    row = np.arange(len(points))
    node = np.ones(len(points), np.int64)
    guest = np.zeros(len(points), bool)
    for _ in range(depth):
        away = np.bitwise_count(points[row] ^ vantage_points(node)).astype(np.int16)
        inner = away <= MEDIAN + radius
        outer = away > np.where(guest, MEDIAN - radius, MEDIAN)
        row = np.concatenate([row[inner], row[outer]])
        guest = np.concatenate([guest[inner] | (away[inner] > MEDIAN), guest[outer]])
        node = np.concatenate([2 * node[inner], 2 * node[outer] + 1])
    return row, node, guest


def links_within(points: np.ndarray, ids: np.ndarray, guest: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links (id, root id) of the groups that points within ``radius`` bits form.

    A group is gathered from one resident outwards and leaves the pool at once,
    so a dense group costs no list of its pairs.
    """
    found, roots = [], []
    order = np.argsort(guest, kind="stable")
    points, ids, guest = points[order], ids[order], guest[order]
    while len(points) and not guest[0]:
        root, reach = ids[0], points[:1]
        points, ids, guest = points[1:], ids[1:], guest[1:]
        while len(reach) and len(points):
            near = np.bitwise_count(points ^ reach[0]) <= radius
            reach = reach[1:]
            if near.any():
                reach = np.concatenate([reach, points[near]])
                found.append(ids[near])
                roots.append(np.full(near.sum(), root))
                points, ids, guest = points[~near], ids[~near], guest[~near]
    empty = np.empty(0, np.int64)
    return (np.concatenate(found), np.concatenate(roots)) if found else (empty, empty)


def near_links(points: DataFrame, radius: int, shard_points: int = 4096) -> DataFrame:
    """Links (id, root) between the rows of ``points`` (point, id) at most ``radius`` bits apart.

    Following the links gives exactly the groups that all such pairs give.
    ``points`` should hold each fingerprint once.
    """
    depth = max(0, math.ceil(math.log2(max(1, points.count()) / shard_points)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, ids = batch["point"].to_numpy(np.int64), batch["id"].to_numpy(np.int64)
            row, shard, guest = shards_of(values.view(np.uint64), depth, radius)
            yield pd.DataFrame({"shard": shard, "point": values[row], "id": ids[row], "guest": guest})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        found, roots = links_within(shard["point"].to_numpy(np.int64).view(np.uint64), shard["id"].to_numpy(), shard["guest"].to_numpy(), radius)
        return pd.DataFrame({"id": found, "root": roots})

    dealt = points.select("point", "id").mapInPandas(deal, "shard long, point long, id long, guest boolean")
    return dealt.groupBy("shard").applyInPandas(search, "id long, root long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): its fingerprint and group.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that links of at most ``max_bits`` differing bits reach. Null and
    empty texts share the fingerprint zero, repeated rows stay repeated, and a
    null doc_id never names a group. Other columns are ignored.

    Texts are read once and never shuffled. Equal fingerprints are folded to one
    point before the search, so thousands of copies cost what one text costs.
    """
    marked = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("point")), "fingerprints")
    points = cut_lineage(marked.groupBy("point").agg(F.min("doc_id").alias("id")), "points")
    groups = connected_components(near_links(points.filter("id IS NOT NULL"), max_bits))
    placed = points.join(groups, points["id"] == groups["node"], "left").select("point", F.coalesce("component", "id").alias("component_id"))
    return marked.join(placed, "point").select("doc_id", F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: of each group only the document with the smallest doc_id stays.

    Rows that share a doc_id are one document and stay or go together; rows
    without a doc_id stay.
    """
    copies = near_duplicates(docs, shingle_words, max_bits).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
