"""Connected components of an edge table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.session import cut_lineage


def _fold_large(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest one."""
    both = edges.union(edges.select("small", "large")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    linked = both.filter("other > node").join(least, "node")
    return linked.select(F.col("other").alias("large"), F.least("node", "least").alias("small")).distinct()


def _fold_small(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("large").agg(F.min("small").alias("least"))
    moved = edges.join(least, "large").filter("small > least").select(F.col("small").alias("large"), F.col("least").alias("small"))
    return moved.union(least.toDF("large", "small")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` that isn't the smallest of its component.

    ``edges`` has two id columns, in either order; the component is named by its
    smallest id. Loops and nulls count for nothing. Each round is written to the
    shared checkpoint folder. Rounds end when the edges no longer change, which
    takes about as many as the logarithm of the longest chain.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    now = cut_lineage(edges.filter(a != b).select(F.greatest(a, b).alias("large"), F.least(a, b).alias("small")).distinct(), "links")
    state = _state(now)
    while state[0]:
        now = cut_lineage(_fold_small(_fold_large(now)), "links")
        before, state = state, _state(now)
        if state == before:
            break
    return now.toDF("node", "component")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("large", "small")), F.sum(F.xxhash64("small", "large").cast("decimal(38,0)"))).first())
