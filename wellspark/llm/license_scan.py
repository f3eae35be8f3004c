"""Licence scans by patience alignment of texts with licence templates.

Words that occur once in the text and once in the template anchor the alignment:
their longest subsequence that rises in both is kept, and the gaps between are
aligned the same way, where more words have become unique. The share of template
words that find a partner is the coverage. Notices are so short that neighbouring
licences differ in a word or two, so there the licence's name and version must
agree as well. Where longer templates find the same passage, the one that
explains it best decides.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.license_texts import NAMING_WORDS, TEMPLATES
from wellspark.llm.words import words_of

FOUND = "array<struct<license:string,coverage:double,passages:long,first_word:long,last_word:long>>"


#: (aligned words, first word, last word)
Passage = tuple[int, int, int]
#: Templates of at most so many words are notices, which are told apart by name and version.
NOTICE_WORDS = 20


def is_naming(word: bytes) -> bool:
    return word in NAMING_WORDS or len(word) == 1 and word.isdigit()


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by their first numbers, in which the second ones rise too."""
    ends: list[int] = []
    tops: list[int] = []
    before: list[int] = []
    for at, (_, second) in enumerate(pairs):
        k = bisect_left(ends, second)
        before.append(tops[k - 1] if k else -1)
        ends[k : k + 1] = [second]
        tops[k : k + 1] = [at]
    chain, at = [], tops[-1] if tops else -1
    while at >= 0:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def patience_pairs(template: list[bytes], text: list[bytes]) -> list[tuple[int, int]]:
    """Aligned positions (in the template, in the text) of equal words, rising in both."""
    pairs, gaps = [], [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and template[a] == text[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        once = {w for w, n in Counter(template[a:b]).items() if n == 1}
        there = Counter(text[c:d])
        place = {w: i for i, w in enumerate(text[c:d], c) if there[w] == 1}
        anchors = rising([(i, place[w]) for i, w in enumerate(template[a:b], a) if w in place and w in once])
        for i, j in anchors:
            pairs.append((i, j))
            gaps.append((a, i, c, j))
            a, c = i + 1, j + 1
        if anchors:
            gaps.append((a, b, c, d))
    return sorted(pairs)


class Template:
    """A licence text that is looked for in other texts."""

    def __init__(self, name: str, text: str, least: float):
        self.name, self.words, self.least = name, words_of(text), least
        self.counts = Counter(self.words)
        self.needed = int(np.ceil(least * len(self.words) - 1e-9))
        self.naming = [i for i, w in enumerate(self.words) if is_naming(w)] if len(self.words) <= NOTICE_WORDS else []
        self.names = frozenset(self.words[i] for i in self.naming)
        # another licence can be named within a notice: "under the BSD License and the MIT License"
        self.window = 2 * len(self.words) if self.naming else int(np.ceil(len(self.words) / least))

    def named_by(self, pairs: list[tuple[int, int]], text: list[bytes]) -> bool:
        """Whether the aligned words hold the licence's whole name and version, and none of another licence lies between.

        A name next to "or" or "and" is an alternative and does not count as part of this one.
        """
        if not self.naming:
            return True
        partners = dict(pairs)
        if any(i not in partners for i in self.naming):
            return False
        aligned = set(partners.values())
        others = (j for j in range(partners[self.naming[0]], pairs[-1][1]) if j not in aligned and is_naming(text[j]))
        return all({text[j - 1], text[j + 1]} & {b"or", b"and"} for j in others)

    def gain(self, passage: Passage) -> int:
        """How well the template explains a passage: aligned words, less those of either side without a partner."""
        aligned, first, last = passage
        return 3 * aligned - len(self.words) - (last - first + 1)

    def passages(self, text: list[bytes], vocabulary: set[bytes]) -> list[Passage]:
        """The passages of ``text`` that cover enough of the template.

        Two bounds spare most alignments and lose none that could reach the
        coverage: enough of the template's words must be in the text, and enough
        words of one window must be template words.
        """
        if len(text) < self.needed or not self.names <= vocabulary:
            return []
        if sum(n for w, n in self.counts.items() if w in vocabulary) < self.needed:
            return []
        ours = np.fromiter((w in self.counts for w in text), bool, len(text))
        total = np.concatenate([[0], np.cumsum(ours)])
        starts = np.flatnonzero(ours)
        starts = starts[total[np.minimum(starts + self.window, len(text))] - total[starts] >= self.needed]
        found, over = [], 0
        for start in starts.tolist():
            if start < over:
                continue
            window = text[start : start + self.window]
            pairs = patience_pairs(self.words, window)
            if len(pairs) < self.needed:
                # a window gains at most one aligned word with each step; half of that allows for alignments short of the longest
                over = start + max(1, (self.needed - len(pairs)) // 2) if not self.naming else 0
                continue
            if not self.named_by(pairs, window):
                continue
            while not self.naming and pairs[0][1]:  # words before the passage took room at the window's end
                further = patience_pairs(self.words, text[start + pairs[0][1] : start + pairs[0][1] + self.window])
                if len(further) < len(pairs):
                    break
                start, pairs = start + pairs[0][1], further
            found.append((len(pairs), start + pairs[0][1], start + pairs[-1][1]))
            over = found[-1][2] + 1
        return found


def licenses_in(text: str | None, templates: list[Template]) -> list[tuple[Template, list[Passage]]]:
    """The templates found in a text with their passages, in the order of the text.

    Of templates that find the same passage, the one with the highest gain keeps
    it. Notices side by side ("the MIT or BSD License") don't compete.
    """
    words = words_of(text)
    vocabulary = set(words)
    found = [(t.gain(p), t, p) for t in templates if t.words for p in t.passages(words, vocabulary)]
    kept: dict[str, tuple[Template, list[Passage]]] = {}
    winners: list[tuple[Template, Passage]] = []
    for _, template, (aligned, first, last) in sorted(found, key=lambda f: -f[0]):
        shared = (2 * (min(last, p[2]) - max(first, p[1]) + 1) > min(last - first, p[2] - p[1]) + 1 for t, p in winners if not (t.naming and template.naming))
        if not any(shared):
            winners.append((template, (aligned, first, last)))
            kept.setdefault(template.name, (template, []))[1].append((aligned, first, last))
    return [(t, sorted(passages, key=lambda p: p[1])) for t, passages in kept.values()]


def scan(text: Column, templates: dict[str, str], least: float) -> Column:
    """The licences in a text: best coverage, number of passages, and where the first passage lies (in words)."""
    prepared = [Template(name, body, least) for name, body in templates.items()]

    @F.pandas_udf(FOUND)
    def licenses(texts: pd.Series) -> pd.Series:
        rows = [
            [
                {"license": t.name, "coverage": max(p[0] for p in spans) / len(t.words), "passages": len(spans), "first_word": spans[0][1], "last_word": spans[0][2]}
                for t, spans in licenses_in(text, prepared)
            ]
            for text in texts
        ]
        return pd.Series(rows, dtype=object)

    return licenses(text)


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least_coverage: float = 0.8) -> DataFrame:
    """One row for each licence that a document of ``docs`` (doc_id, text) names or quotes.

    Returns doc_id, license, coverage, passages, first_word and last_word.
    Documents without a licence, null and empty texts give no row; repeated rows
    give repeated results. Case and punctuation don't matter. Texts are read
    where they lie, without a shuffle.
    """
    return docs.select("doc_id", F.explode(scan(F.col("text"), templates, least_coverage)).alias("found")).select("doc_id", "found.*")
