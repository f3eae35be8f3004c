"""Vector codes against plain k-means in whole numbers. All vectors are made up."""

import hashlib
import math
import random

import pytest

from wellspark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    kept = sorted((r for r in rows if r[1] is not None and all(v is not None and math.isfinite(v) for v in r[1])), key=lambda r: r[0])
    whole = [[math.floor(4096 * v) for v in r[1]] for r in kept]
    width = len(whole[0]) // parts
    cut = [[w[p * width : p * width + width] for w in whole] for p in range(parts)]
    books = [[c[i] for i in range(min(entries, len(c)))] for c in cut]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, book: min(range(len(book)), key=lambda j: (apart(x, book[j]), j))
    for _ in range(rounds):
        for p in range(parts):
            owners = [nearest(x, books[p]) for x in cut[p]]
            for j in range(len(books[p])):
                mine = [x for x, o in zip(cut[p], owners) if o == j]
                if mine:
                    books[p][j] = [sum(c) // len(mine) for c in zip(*mine)]
    codes = [[nearest(cut[p][i], books[p]) for p in range(parts)] for i in range(len(kept))]
    errors = [sum(apart(cut[p][i], books[p][codes[i][p]]) for p in range(parts)) for i in range(len(kept))]
    digest = hashlib.sha256(",".join(str(v) for b in books for e in b for v in e).encode()).hexdigest()
    loss = {r[2]: sum(e for e, s in zip(errors, kept) if s[2] == r[2]) for r in kept}
    return sorted((r[0], bytes(c).hex(), e, loss[r[2]], digest) for r, c, e in zip(kept, codes, errors))


def made_vectors(n, seed, width=16):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(width)] for _ in range(9)]
    rows = [(i * 3, [round((c + rng.gauss(0, 0.1)) * 64) / 64 for c in rng.choice(centres)], rng.choice([None, 1, 2])) for i in range(n)]
    return rows + [(r[0] + 1, r[1], r[2]) for r in rows[: n // 4]]


@pytest.mark.parametrize("n", [600, 5])
def test_codes_match_plain_kmeans(spark, n):
    rows = made_vectors(n, n)
    bad = [(10_001, None, 1), (-1, [None] + [0.0] * 15, 1), (-2, [float("nan")] * 16, 1), (-3, [0.0] * 15 + [float("inf")], None)]
    frame = spark.createDataFrame(rows + bad, SCHEMA).selectExpr("*", "'a' AS code", "1 AS near")
    got = vector_codes.compress_vectors(frame.repartition(3))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == plain_codes(rows)


def test_equal_vectors_and_no_vectors(spark):
    rows = [(i, [0.5] * 8, None) for i in range(40)]
    assert {(r["code"], r["error"]) for r in vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == {("00" * 8, 0)}
    assert vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).filter("vec_id < 0")).count() == 0


def test_unequal_lengths_are_an_error(spark):
    with pytest.raises(Exception, match="multiple of 8"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 7, None)], SCHEMA)).collect()
