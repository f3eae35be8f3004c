"""Row filters of the exploration and learning jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.names import col

ALL_GROUPS = "None"


def drop_background(cells: DataFrame) -> DataFrame:
    """Keep cells inside an organoid (organoid != 0); null organoid is dropped too.

    The predicate reaches the parquet scan as a pushed filter.
    """
    return cells.filter(F.col("organoid") != 0)


def filter_donors(cells: DataFrame, donors: Sequence[str] | None) -> DataFrame:
    """Keep rows whose donor_id as text is one of ``donors``; empty = all rows, null donor included."""
    if not donors:
        return cells
    return cells.filter(F.col("donor_id").cast("string").isin(list(donors)))


def filter_group(cells: DataFrame, group: str | None) -> DataFrame:
    """Keep rows whose group_number as text equals ``group``; None or 'None' = all rows."""
    if group is None or group == ALL_GROUPS:
        return cells
    return cells.filter(F.col("group_number").cast("string") == F.lit(group))


def filter_donors_group(cells: DataFrame, donors: Sequence[str] | None, group: str | None) -> DataFrame:
    return filter_group(filter_donors(cells, donors), group)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns``."""
    cond = F.lit(True)
    for c in columns:
        v = col(c)
        cond = cond & v.isNotNull() & ~F.isnan(v.cast("double"))
    return df.filter(cond)
