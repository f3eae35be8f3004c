"""Learning operators against brute-force NumPy versions on small made-up point sets."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellspark.operators import learn, sample

FEATS = ["a", "b", "c"]


def points(spark, n=60, seed=3, dup=True):
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.normal(0, 1, (n // 2, 3)), rng.normal(4, 1, (n - n // 2, 3))])
    if dup:
        x[5] = x[4]  # a repeated point, equal distances
    rows = [(i, *map(float, v)) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "row_id long, a double, b double, c double"), x


def test_standardize_population_deviation(spark):
    df, x = points(spark)
    std = learn.standardize(df, FEATS, keep=["row_id"]).orderBy("row_id").toPandas()[FEATS].to_numpy()
    assert np.allclose(std, (x - x.mean(0)) / x.std(0))
    const = spark.createDataFrame([(1.0,), (1.0,)], "a double")
    assert [r.a for r in learn.standardize(const, ["a"]).collect()] == [0.0, 0.0]


def test_pca_matches_numpy(spark):
    df, x = points(spark)
    n, mean, vals, axes = learn.pca_fit(df, FEATS, 2)
    cov = np.cov(x.T, bias=True)
    w, v = np.linalg.eigh(cov)
    assert np.allclose(vals[:2], w[::-1][:2])
    for k in range(2):
        assert abs(abs(axes[k] @ v[:, ::-1][:, k]) - 1) < 1e-9
        assert axes[k][np.argmax(np.abs(axes[k]))] > 0


def naive_ward(x, k):
    clusters = [[i] for i in range(len(x))]
    while len(clusters) > k:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                a, b = x[clusters[i]], x[clusters[j]]
                cost = len(a) * len(b) / (len(a) + len(b)) * ((a.mean(0) - b.mean(0)) ** 2).sum()
                if best is None or cost < best[0]:
                    best = (cost, i, j)
        _, i, j = best
        clusters[i] += clusters[j]
        del clusters[j]
    return sorted(sorted(c) for c in clusters)


def test_kmeans_is_a_fixed_point(spark):
    df, x = points(spark, dup=False)
    model, cost = learn.kmeans_fit(df, FEATS, 2, 42, restarts=2)
    centers, assigned = learn.lloyd_refine(df, FEATS, np.array(model.clusterCenters()))
    lab = assigned.orderBy("row_id").toPandas().cluster.to_numpy()
    d = ((x[:, None, :] - centers[None]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), lab] <= d.min(1) + 1e-9).all()
    for c in range(2):
        assert np.allclose(centers[c], x[lab == c].mean(0))


def test_kmeans_steps_leave_settled_rows_out(spark, monkeypatch):
    x = np.random.default_rng(9).normal(size=(3000, 3))  # without clusters the centres settle slowly
    df = spark.createDataFrame([tuple(map(float, v)) for v in x], ", ".join(f"{f} double" for f in FEATS))
    centers = x[:3]
    for turn in range(500):
        start = centers if turn == 54 else None if turn < 54 else start
        nearest = ((x[:, None] - centers[None]) ** 2).sum(-1).argmin(1)
        centers = np.array([x[nearest == c].mean(0) for c in range(3)])
    seen, sums = [], learn.cluster_sums
    monkeypatch.setattr(learn, "cluster_sums", lambda rows, *rest: seen.append(rows.count()) or sums(rows, *rest))
    found, _ = learn.lloyd_refine(df, FEATS, start)
    assert np.allclose(found, centers, rtol=0, atol=1e-9)
    assert sum(seen) < len(seen) * len(x) / 2


def test_exact_sample_is_stable_and_sized(spark):
    df = spark.range(5000).select((F.col("id") % 700).alias("v"), F.lit("x").alias("s"))
    a = sorted(tuple(r) for r in sample.exact_sample(df, 1234, 42).collect())
    b = sorted(tuple(r) for r in sample.exact_sample(df.repartition(7), 1234, 42).collect())
    assert len(a) == 1234 and a == b
