"""Draws towards a target collection against a plain version. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from wellspark.llm import target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10000 for r in runs)


def plain_draw(docs, target):
    found = {i: plain_features(t) for i, t in docs}
    s, t = sum((c for _, c in found.values()), Counter()), sum((plain_features(x)[1] for x in target), Counter())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in range(10000)]
    rows = {}
    for i, (words, c) in found.items():
        weight = sum(n * gain[b] for b, n in c.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [i, c.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((r for r in rows.values() if found[r[0]][0] >= 20), key=lambda r: (-r[3], r[0]))
    for n, r in enumerate(fit[: 5 * len(fit) // 100]):
        r[4] = n + 1
    return sorted(map(tuple, rows.values()))


def test_draw_matches_plain_sums(spark):
    rng = random.Random(3)
    words = ["Alpha", "beta9", "Ärger", "日本", "x", "the", "the", "of"]
    docs = [(i, "-".join(rng.choices(words[: 3 + i % 6], k=i % 90))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "the\0of_the" * 9000), (1003, "   I")]
    target = ["alpha beta9 alpha", None, "x", "alpha beta9 alpha"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS weight", "'a' AS score")
    got = target_sampling.resample_to_target(frame.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_draw(docs, target)


def test_repeated_and_nameless_rows(spark):
    text = "one two three " * 10
    frame = spark.createDataFrame([(1, text)] * 30 + [(None, text)] * 30, "doc_id long, text string")
    got = target_sampling.resample_to_target(frame, frame, percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 16)) and all(r["doc_id"] == 1 for r in got if r["rank"])
    assert len(got) == 60 and {r["score"] for r in got if r["doc_id"] is None} == {None}


@pytest.mark.parametrize("empty", ["doc_id > 5"])
def test_empty_table(spark, empty):
    frame = spark.createDataFrame([(1, "a")], "doc_id long, text string").filter(empty)
    assert target_sampling.resample_to_target(frame, frame).count() == 0
