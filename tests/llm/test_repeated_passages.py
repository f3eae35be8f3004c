"""Removal of repeated passages against plain string search. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from wellspark.llm import repeated_passages

SPAN = 60


def plain_removal(docs, span):
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - span + 1):
            if data[i : i + span] in seen:
                gone[i : i + span] = [True] * span
            seen.add(data[i : i + span])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), sum(gone), sum(g and not p for g, p in zip(gone, [False] + gone)), hashlib.sha256(kept).hexdigest()))
    return out


def made_documents():
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choices("während the quick αβγ fox jumps over lazy dogs and 日本 runs home".split(), k=n))
    shared = [prose(40) for _ in range(5)]
    docs = [(i, prose(rng.randrange(60)) + rng.choice(shared)[rng.randrange(90) :] + prose(20)) for i in range(120)]
    docs += [(200 + i, docs[7][1]) for i in range(6)] + [(300, "a" * 500), (301, "a" * 59), (302, "a" * 60), (303, "ab" * 300), (304, None), (305, ""), (306, prose(3000) + docs[5][1])]
    return docs + [(400 + i, shared[0][:70] + prose(12)) for i in range(40)]


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 3])
def test_removal_matches_plain_search(spark, crowd):
    docs = made_documents()
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'a' AS kept", "1 AS key")
    got = repeated_passages.remove_repeats(frame.repartition(4), SPAN, crowd).drop("kept").collect()
    assert sorted(map(tuple, got)) == plain_removal(docs, SPAN)


def test_repeated_and_nameless_rows(spark):
    text = "one two three four five six seven " * 2
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 9, r["n_removed"]) for r in repeated_passages.remove_repeats(rows, SPAN).collect())
    assert got == [(1, 0), (1, 0), (2, len(text)), (9, len(text))]
    assert repeated_passages.remove_repeats(rows.filter("doc_id = 9")).count() == 0


def test_blocks_of_long_texts_overlap(monkeypatch):
    texts = [np.random.default_rng(n).integers(97, 100, 40 * n, dtype=np.uint8).tobytes() for n in range(20)]
    whole = next(repeated_passages.Texts(texts, SPAN).blocks())[2]
    monkeypatch.setattr(repeated_passages, "BLOCK", 100)
    assert (np.concatenate([b[2] for b in repeated_passages.Texts(texts, SPAN).blocks()]) == whole).all()
    assert np.count_nonzero(whole) == sum(max(0, len(t) - SPAN + 1) for t in texts)


def test_merged_transforms_find_equal_starts():
    rng = random.Random(2)
    shards = [[bytes(rng.choices(b"ab", k=rng.randrange(12, 40))) for _ in range(9)] for _ in range(3)]
    made = [repeated_passages.transform(s) for s in shards]
    first, back = repeated_passages.backward_steps([m[0] for m in made])
    at = np.cumsum([0] + [len(m[0]) for m in made])
    pieces = sum(shards, [])
    piece, place = repeated_passages.suffix_places(back, np.concatenate([m[1] + a for m, a in zip(made, at)]), np.array(list(map(len, pieces))))
    interval = repeated_passages.merged_intervals(first, back, 11)
    found = {}
    for i, (p, o) in enumerate(zip(piece, place)):
        if p >= 0 and o + 11 <= len(pieces[p]):
            found.setdefault(pieces[p][o : o + 11], set()).add(interval[i])
    assert all(len(v) == 1 for v in found.values()) and len(set.union(*found.values())) == len(found)
