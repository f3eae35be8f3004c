"""Benchmark leaks: find benchmark items in training texts, also after small edits.

By the q-gram lemma, two strings with at most k edits between them share at
least ``length - q + 1 - k * q`` of their q-grams, and the positions of a shared
q-gram then differ by nearly the same amount each time. Shared q-grams are
counted in overlapping bands of such diagonals. Only bands that reach the count
are aligned, within the band.

Texts are compared in lower case with each run of white space as one space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 10
EDIT_RATE = 0.08
BLOCK_CHARS = 2_000_000
CHARS_AT_ONCE = 1_000_000
SIEVE_BITS = 22
MATCHES = "array<struct<item_id:long,edits:int,passage_end:long>>"


def normalise(text: str | None) -> str:
    """Lower case and single spaces; the character 0 counts as white space."""
    return " ".join((text or "").replace("\x00", " ").lower().split())


def char_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of the GRAM characters from each position on, joined from those of 1, 2, 4 and 8."""
    if len(text) < GRAM:
        return np.empty(0, np.uint64)
    base = 0x100000001B3
    power = lambda n: np.uint64(pow(base, n, 1 << 64))
    one = char_codes(text).astype(np.uint64)
    two = one[:-1] * power(1) + one[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    return eight[:-2] * power(2) + two[8:]


def sieve_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SIEVE_BITS)


def aligned_edits(item: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int] | None:
    """Fewest edits between ``item`` and any part of ``region``, and where that part ends; None above ``most``.

    Only alignments that start within the region's surplus over the item's length are followed.
    """
    width = len(region) - len(item) + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, code in enumerate(item):
        changed = row + (region[i : i + width] != code)
        changed[:-1] = np.minimum(changed[:-1], row[1:] + 1)
        row = np.minimum.accumulate(changed - steps) + steps
        if row.min() > most:
            return None
    best = int(row.argmin())
    return int(row[best]), best + len(item)


class PassageIndex:
    """The q-grams of a block of benchmark items, sorted by hash.

    An item may have EDIT_RATE times its length of edits, or as many as leave
    one shared q-gram certain. Items shorter than GRAM characters name no
    passage and match nothing.
    """

    def __init__(self, items: list[tuple[int, str]]):
        kept = [(i, t) for i, t in ((i, normalise(t)) for i, t in items) if len(t) >= GRAM]
        self.ids = [i for i, _ in kept]
        self.texts = [t for _, t in kept]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.most = np.minimum((self.sizes * EDIT_RATE).astype(np.int64), (self.sizes - GRAM) // GRAM)
        self.needed = self.sizes - GRAM + 1 - self.most * GRAM
        hashes = [gram_hashes(t) for t in self.texts]
        joined = np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.argsort(joined, kind="stable")
        self.grams = joined[order]
        self.item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(h)) for h in hashes)])[order]
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[sieve_slot(self.grams)] = True

    def _bands(self, joined: str, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, first diagonal) of the bands with enough shared q-grams."""
        hashes = gram_hashes(joined)
        at = np.flatnonzero(self.sieve[sieve_slot(hashes)])
        first, last = (np.searchsorted(self.grams, hashes[at], side) for side in ("left", "right"))
        count = last - first
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, at = self.item[entry], np.repeat(at, count)
        text = np.searchsorted(starts, at, "right") - 1
        shift = self.sizes.max()
        step = self.most[item] + 1
        band = (at - self.place[entry] + shift) // step + 1
        bands = len(joined) + shift + 2
        key = (text * len(self.ids) + item) * bands + band
        keys, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        pair, band = keys // bands, keys % bands
        item = pair % len(self.ids)
        enough = shared >= self.needed[item]
        for p, i, b in zip(pair[enough], item[enough], band[enough]):
            yield int(p) // len(self.ids), int(i), int((b - 1) * (self.most[i] + 1) - shift)

    def find(self, texts: list[str | None]) -> list[list[dict]]:
        """The items in each text, each once, with its edits and the end of its first passage."""
        found: list[list[dict]] = [[] for _ in texts]
        if not self.ids:
            return found
        texts = [normalise(t) for t in texts]
        sizes = np.array([len(t) + 1 for t in texts])
        parts = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(np.cumsum(sizes) // CHARS_AT_ONCE)) + 1)
        for part in parts:
            starts = np.cumsum(sizes[part]) - sizes[part]
            seen = set()
            for text, item, diagonal in self._bands("\x00".join(texts[k] for k in part), starts):
                if (text, item) in seen:
                    continue
                most, size = int(self.most[item]), int(self.sizes[item])
                begin = diagonal - int(starts[text]) - most
                match = self._align(texts[part[text]], item, begin, size + 4 * most + 2)
                if match:
                    seen.add((text, item))
                    found[part[text]].append({"item_id": self.ids[item], "edits": match[0], "passage_end": match[1]})
        return found

    def _align(self, text: str, item: int, begin: int, length: int) -> tuple[int, int] | None:
        region = text[max(0, begin) : max(0, begin + length)]
        exact = region.find(self.texts[item])
        if exact >= 0:
            return 0, max(0, begin) + exact + len(self.texts[item])
        padded = "\x00" * max(0, -begin) + region
        match = aligned_edits(char_codes(self.texts[item]), char_codes(padded.ljust(length, "\x00")), int(self.most[item]))
        return match and (match[0], begin + match[1])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark items in blocks of bounded length, so that any number of them can be searched for."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").dropna().toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def _matches(index: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf(MATCHES)
    def passages(texts: pd.Series) -> pd.Series:
        return pd.Series(index.value.find(list(texts)), dtype=object)

    return passages


def _searches(benchmark: DataFrame) -> list[Callable[[Column], Column]]:
    """For each block of items a function from a text column to its matches."""
    share = benchmark.sparkSession.sparkContext.broadcast
    return [_matches(share(PassageIndex(block))) for block in _blocks(benchmark)]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item in each document that holds it.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id,
    item_id, edits and passage_end (in the normalised text). Documents without a
    passage, null and empty texts give no row; repeated rows give repeated
    results. Texts are read where they lie: no shuffle, one pass over the
    documents for each BLOCK_CHARS of benchmark text.
    """
    each = [docs.select("doc_id", F.explode(search(F.col("text"))).alias("match")) for search in _searches(benchmark)]
    return reduce(DataFrame.union, each).select("doc_id", "match.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    for search in _searches(benchmark):
        docs = docs.filter(F.size(search(F.coalesce(F.col("text"), F.lit("")))) == 0)
    return docs
