"""Seeded down-sampling: exact size by hash order, or independent Bernoulli draws."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.names import col

# Number of hash buckets used to locate the sampling threshold.
HASH_BUCKETS_BITS = 16
# Plotting defaults of the exploration job.
SINGLE_CELL_MAX_ROWS = 120_000
SINGLE_CELL_FRACTION = 0.25
DEFAULT_SEED = 42


def row_hashes(df: DataFrame, seed: int, by: Sequence[str] | None = None) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the columns ``by``, by default of the full row (null positions included).

    They order rows independently of partitioning; equal rows get equal hashes,
    which is harmless because equal rows are interchangeable.
    """
    cols = [col(c) for c in by or df.columns]
    nulls = F.array(*[c.isNull() for c in cols])
    return F.xxhash64(F.lit(seed), nulls, *cols), F.xxhash64(F.lit(seed + 1_000_003), nulls, *cols)


def exact_sample(df: DataFrame, n: int, seed: int = DEFAULT_SEED, by: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, len(df))`` rows without replacement, the same on every rerun.

    Rows are ranked by a seeded hash of their content, or of the columns ``by``:
    name the keys where other columns hold averages, whose last digits depend on
    the order of summing. Rows per hash bucket are counted (a tiny aggregate),
    buckets below the threshold stay whole, and the threshold bucket gives the
    remainder by hash order.
    """
    h1, h2 = row_hashes(df, seed, by)
    ranked = df.withColumn("_h1", h1).withColumn("_h2", h2)
    cols = [col(c) for c in df.columns]
    bucket = F.shiftright(F.col("_h1"), 64 - HASH_BUCKETS_BITS)
    ranked = ranked.withColumn("_b", bucket)
    counts = ranked.groupBy("_b").count().orderBy("_b").collect()
    below, cut = 0, None
    for r in counts:
        if below + r["count"] >= n:
            cut = r["_b"]
            break
        below += r["count"]
    if cut is None:
        return df
    whole = ranked.filter(F.col("_b") < cut)
    rest = ranked.filter(F.col("_b") == cut).orderBy("_h1", "_h2").limit(n - below)
    return whole.select(*cols).unionByName(rest.select(*cols))


def sample_single_cell(df: DataFrame, max_rows: int = SINGLE_CELL_MAX_ROWS, fraction: float = SINGLE_CELL_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Above ``max_rows`` rows keep exactly ``floor(fraction * N)`` seeded rows, else all."""
    total = df.count()
    if total <= max_rows:
        return df
    import math

    return exact_sample(df, int(math.floor(fraction * total)), seed)


def sample_fraction(df: DataFrame, max_rows: int = SINGLE_CELL_MAX_ROWS, fraction: float = SINGLE_CELL_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Above ``max_rows`` rows keep each row (each copy) independently with ``fraction``."""
    if df.count() <= max_rows:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
