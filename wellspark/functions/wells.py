"""Expressions on well names and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLATE_ROWS = "ABCDEFGH"
PLATE_COLS = tuple(range(1, 13))
# Strictly formed well names A01..H12.
WELL_NAME_PATTERN = r"^[A-H](0[1-9]|1[0-2])$"


def plate_row(well: Column) -> Column:
    """First character if it is an upper-case row letter A-H, else null."""
    return F.when(well.rlike("^[A-H]"), F.substring(well, 1, 1))


def plate_col(well: Column) -> Column:
    """Column number when the whole name is a row letter and one or two digits."""
    return F.when(well.rlike("^[A-H][0-9]{1,2}$"), F.substring(well, 2, 2).cast("int"))


def unique_organoid_id(multiposition: Column, organoid: Column) -> Column:
    """``<multiposition>_<organoid>``; null when either part is null."""
    return F.concat(multiposition.cast("string"), F.lit("_"), organoid.cast("string"))


def count_distinct_with_null(c: Column) -> Column:
    """Distinct values where a null, if present, counts as one more value."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))
