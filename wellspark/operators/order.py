"""Orders of treatment labels for legends: per group by plate layout, and global."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def condition_order_by_group(cells: DataFrame) -> DataFrame:
    """Per non-null group_number, its non-null conditions ordered by their first
    well in text order (a null well sorts first), ties by condition text.

    One aggregate over the distinct (group, well, condition) triples replaces a
    scan per group; the window then runs on one small row per (group, label).
    """
    triples = cells.select(F.col("group_number").cast("string").alias("group_number"), "well_id", "condition").filter(
        F.col("group_number").isNotNull() & F.col("condition").isNotNull()
    )
    first = triples.groupBy("group_number", "condition").agg(
        F.max(F.col("well_id").isNull().cast("int")).alias("null_well"), F.min("well_id").alias("first_well")
    )
    w = Window.partitionBy("group_number").orderBy(F.desc("null_well"), F.asc("first_well"), F.asc("condition"))
    return first.select("group_number", "condition", F.row_number().over(w).cast("int").alias("position"))


def hue_order_group(order: DataFrame, present: DataFrame, group: str) -> DataFrame:
    """Ordered labels of one group that are present, renumbered from 1; unknown group = no rows."""
    sel = order.filter(F.col("group_number") == F.lit(group)).join(present, "condition", "left_semi")
    w = Window.orderBy("position")
    return sel.select("condition", F.row_number().over(w).cast("int").alias("position"))


def hue_order_global(order: DataFrame, present: DataFrame) -> DataFrame:
    """Groups in text order, each group's order, first occurrence wins; then unmapped
    present labels in code-point order.

    Works on one row per distinct label, a set far smaller than the data.
    """
    first = (
        order.join(present, "condition", "left_semi")
        .groupBy("condition")
        .agg(F.min(F.struct("group_number", "position")).alias("first"))
    )
    labels = present.select("condition").distinct().join(first, "condition", "left")
    w = Window.orderBy(F.col("first").isNull(), F.col("first.group_number"), F.col("first.position"), "condition")
    return labels.select("condition", F.row_number().over(w).cast("int").alias("position"))
