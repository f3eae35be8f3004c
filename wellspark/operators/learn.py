"""Learning rows, standardisation, PCA and k-means as distributed jobs.

Only model parameters reach the driver (feature means, a d x d covariance,
k centres); rows stay in the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wellspark.functions.names import col, q
from wellspark.operators.filters import drop_missing
from wellspark.operators.joins import bounded_broadcast
from wellspark.operators.sample import exact_sample
from wellspark.session import cut_lineage

LEARNING_KEYS = ("donor_id", "well_id", "condition")
MAX_POINTS = 8000
DEFAULT_SEED = 42
#: How far centres may go, in lengths of their last step, before all rows are looked at again.
REACH = 32


def learning_rows(wells: DataFrame, features: Sequence[str], max_points: int | None = MAX_POINTS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Well-level rows with a known donor and condition and usable values in all
    ``features``; above ``max_points`` an exact seeded sample of that size."""
    rows = wells.select(*[col(k) for k in LEARNING_KEYS], *[col(f).cast("double").alias(f) for f in features])
    rows = rows.filter(F.col("donor_id").isNotNull() & F.col("condition").isNotNull())
    rows = drop_missing(rows, features)
    if max_points is not None:
        rows = exact_sample(rows, max_points, seed, LEARNING_KEYS)
    return rows


def with_row_ids(df: DataFrame, order: Sequence[str], name: str = "row_id") -> DataFrame:
    """Add consecutive 0-based ids in ``order`` without funnelling rows through one task.

    Rows are range-partitioned and written once with their partition's number;
    counts and positions both come from that table, as a second range
    partitioning would draw other bounds. A tiny count table gives the offsets.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(parts, *[F.col(q(c)).asc_nulls_first() for c in order]).withColumn("_pid", F.spark_partition_id())
    sorted_df = cut_lineage(ranged, "ranges")
    w = Window.partitionBy("_pid").orderBy(*[F.col(q(c)).asc_nulls_first() for c in order])
    local = sorted_df.withColumn("_local", F.row_number().over(w) - 1)
    counts = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn("_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
    return out.drop("_pid", "_local", "_off")


def moments(df: DataFrame, features: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and population standard deviations in one aggregate."""
    exprs = [F.count("*").alias("_n")]
    for f in features:
        exprs += [F.avg(col(f)).alias(f"m{len(exprs)}"), F.stddev_pop(col(f)).alias(f"s{len(exprs)}")]
    r = df.agg(*exprs).collect()[0]
    vals = list(r)[1:]
    return int(r["_n"]), np.array(vals[0::2], dtype=float), np.array(vals[1::2], dtype=float)


def standardize(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Each feature minus its mean, divided by its population deviation (zero deviation -> 1)."""
    n, mean, sd = moments(df, features)
    if n == 0:
        return df.select(*[col(k) for k in keep], *[col(f) for f in features])
    sd = np.where((sd == 0) | np.isnan(sd), 1.0, sd)
    cols = [((col(f) - F.lit(float(m))) / F.lit(float(s))).alias(f) for f, m, s in zip(features, mean, sd)]
    return df.select(*[col(k) for k in keep], *cols)


def covariance(df: DataFrame, features: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, mean vector and covariance (divisor n) from one pass of sums and cross sums."""
    d = len(features)
    exprs = [F.count("*").alias("n")] + [F.sum(col(f)).alias(f"s{i}") for i, f in enumerate(features)]
    for i in range(d):
        for j in range(i, d):
            exprs.append(F.sum(col(features[i]) * col(features[j])).alias(f"c{i}_{j}"))
    r = df.agg(*exprs).collect()[0].asDict()
    n = int(r["n"])
    s = np.array([r[f"s{i}"] or 0.0 for i in range(d)])
    cross = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cross[i, j] = cross[j, i] = r[f"c{i}_{j}"] or 0.0
    mean = s / max(n, 1)
    cov = cross / max(n, 1) - np.outer(mean, mean)
    return n, mean, cov


def principal_axes(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit axes as rows, each signed so its largest-magnitude entry is positive."""
    vals, vecs = np.linalg.eigh(cov)
    idx = np.argsort(vals)[::-1]
    vals, axes = vals[idx], vecs[:, idx].T.copy()
    for a in axes:
        if a[np.argmax(np.abs(a))] < 0:
            a *= -1
    return np.clip(vals, 0.0, None), axes


def pca_fit(df: DataFrame, features: Sequence[str], components: int = 2):
    """Fit PCA on ``df``; returns (n, mean, eigenvalues, axes)."""
    if len(features) < 2:
        raise ValueError("PCA needs at least two features")
    n, mean, cov = covariance(df, features)
    if n < 2:
        raise ValueError("PCA needs at least two rows")
    vals, axes = principal_axes(cov)
    return n, mean, vals, axes[:components]


def pca_project(df: DataFrame, features: Sequence[str], mean: np.ndarray, axes: np.ndarray, keep: Sequence[str] = (), prefix: str = "pca_") -> DataFrame:
    """Dot products of the centred rows with each axis, as plain column arithmetic."""
    outs = []
    for k, a in enumerate(axes):
        e = F.lit(0.0)
        for f, m, w in zip(features, mean, a):
            e = e + (col(f) - F.lit(float(m))) * F.lit(float(w))
        outs.append(e.alias(f"{prefix}{k + 1}"))
    return df.select(*[col(c) for c in keep], *outs)


def pca_components_table(spark: SparkSession, features: Sequence[str], n: int, vals: np.ndarray, axes: np.ndarray) -> DataFrame:
    """Loadings and explained variance (divisor n-1) and ratio per component and feature."""
    total = float(vals.sum()) if vals.sum() > 0 else 1.0
    rows = []
    for k, a in enumerate(axes):
        ev = float(vals[k]) * n / (n - 1) if n > 1 else float("nan")
        for f, w in zip(features, a):
            rows.append((k + 1, f, float(w), ev, float(vals[k]) / total))
    return spark.createDataFrame(rows, "component int, feature string, loading double, explained_variance double, explained_variance_ratio double")


def kmeans_fit(df: DataFrame, features: Sequence[str], k: int = 4, seed: int = DEFAULT_SEED, restarts: int = 3, max_iter: int = 300, tol: float = 0.0):
    """MLlib k-means (k-means|| start) from a few seeds, each until no centre moves by more
    than ``tol``; the lowest within-cluster sum of squares wins. Returns (model, cost)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df).select("_features")
    vec = vec.persist()
    best, best_cost = None, None
    try:
        for r in range(restarts):
            model = KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=tol, featuresCol="_features").fit(vec)
            cost = model.summary.trainingCost
            if best_cost is None or cost < best_cost:
                best, best_cost = model, cost
    finally:
        vec.unpersist()
    return best, best_cost


def _squares(features: Sequence[str], centers: np.ndarray) -> list[Column]:
    """Squared distance of a row to each centre."""
    dists = []
    for c in centers:
        e = F.lit(0.0)
        for f, v in zip(features, c):
            e = e + F.pow(col(f) - F.lit(float(v)), 2)
        dists.append(e)
    return dists


def assign_nearest(df: DataFrame, features: Sequence[str], centers: np.ndarray, name: str = "cluster") -> DataFrame:
    """Index of the nearest centre per row (ties to the lower index), as column arithmetic."""
    dists = _squares(features, centers)
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        better = dists[i] < best_d
        best = F.when(better, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, dists[i])
    return df.withColumn(name, best)


def _apart(xs: np.ndarray, centers: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre, and whether it stays so while no centre moves by more than ``reach``."""
    away = np.stack([np.sqrt(np.square(xs - c).sum(axis=1)) for c in centers])
    nearest = away.argmin(axis=0)
    first = away.min(axis=0)
    away[nearest, np.arange(len(xs))] = np.inf
    return nearest, away.min(axis=0) - first > 2 * reach + 1e-9 * (1 + first)


def cluster_sums(df: DataFrame, features: Sequence[str], centers: np.ndarray, reach: float | None = None) -> np.ndarray:
    """Per centre the number of its nearest rows and the sum of each of their features;
    with ``reach`` only of rows that stay with it while no centre moves by more."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(centers), 1 + len(features)))
        for batch in batches:
            xs = batch.to_numpy(np.float64)
            nearest, apart = _apart(xs, centers, reach or 0.0)
            for c in range(len(centers)):
                own = xs[(nearest == c) & (apart | (reach is None))]
                sums[c] += [len(own), *own.sum(axis=0)]
        yield pd.DataFrame({"sums": [sums.ravel()]})

    parts = df.select(*[col(f).cast("double") for f in features]).mapInPandas(add, "sums array<double>").collect()  # one row per task
    return np.sum([r["sums"] for r in parts] or np.zeros((1, len(centers) * (1 + len(features)))), axis=0).reshape(len(centers), -1)


def lloyd_refine(df: DataFrame, features: Sequence[str], centers: np.ndarray, max_rounds: int = 1000) -> tuple[np.ndarray, DataFrame]:
    """Lloyd steps until no centre moves by more than rounding, so every row is
    nearest to its own cluster mean. Raises if ``max_rounds`` steps are not enough.

    A row whose second nearest centre is farther than the nearest by over twice some
    reach keeps its cluster while no centre moves beyond that reach. Such rows
    are summed up once, and the steps in between only look at the others.
    """
    size = np.abs(centers).max()
    rest = lambda new, old: np.allclose(new, old, rtol=0, atol=1e-12 * size)
    means = lambda sums, old: np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), old)
    moved = lambda new, old: np.linalg.norm(new - old, axis=1).max()
    rows = df.select(*[col(f).cast("double").alias(f) for f in features])
    rounds = 0
    while rounds < max_rounds:
        start, rounds = means(cluster_sums(rows, features, centers), centers), rounds + 1
        if rest(start, centers):
            return centers, assign_nearest(df, features, centers)
        step = moved(start, centers)
        reach, centers = REACH * step, start

        def undecided(batches: Iterator[pd.DataFrame], start: np.ndarray = start, reach: float = reach) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[~_apart(batch.to_numpy(np.float64), start, reach)[1]]

        settled = cluster_sums(rows, features, start, reach)
        others = cut_lineage(rows.mapInPandas(undecided, rows.schema), "undecided")
        # Once steps are much shorter, a shorter reach leaves fewer rows undecided.
        last = step
        while rounds < max_rounds and moved(centers, start) <= reach and last > step / REACH:
            new, rounds = means(settled + cluster_sums(others, features, centers), centers), rounds + 1
            if rest(new, centers):
                return centers, assign_nearest(df, features, centers)
            last, centers = moved(new, centers), new
    raise RuntimeError(f"the cluster centres still move after {max_rounds} steps")


def kmeans(df: DataFrame, features: Sequence[str], k: int = 4, seed: int = DEFAULT_SEED, restarts: int = 3) -> tuple[np.ndarray, DataFrame]:
    """Centres and assigned rows of the best of a few k-means runs, each brought to its end by :func:`lloyd_refine`."""
    best, best_cost = None, None
    for r in range(restarts):
        model, _ = kmeans_fit(df, features, k, seed + r, restarts=1, tol=1e-3)
        centers, assigned = lloyd_refine(df, features, np.array(model.clusterCenters()))
        cost = df.agg(F.sum(F.array_min(F.array(*_squares(features, centers))))).first()[0]
        # Runs that end in the same clusters differ by rounding only; the first of them stays.
        if best is None or cost < best_cost * (1 - 1e-9):
            best, best_cost = (centers, assigned), cost
    return best
