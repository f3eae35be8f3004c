"""Column roles of the merged cell table and name helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType, StructType

# Columns that identify a cell or its treatment; never treated as features.
METADATA_COLUMNS = ("well_id", "condition", "group_number", "donor_id", "organoid", "multiposition_id", "label")

# Columns that are keys of the object hierarchy and are never averaged.
HIERARCHY_COLUMNS = ("multiposition_id", "organoid", "label")

# Plate-map columns joined onto the measurements.
PLATE_MAP_COLUMNS = ("condition", "group_number", "donor_id", "comment")

# Default number of features used by the learning job.
DEFAULT_LEARNING_FEATURES = 12


def q(name: str) -> str:
    """Back-tick a column name so dots and dashes are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """``F.col`` for a name that may contain dots."""
    return F.col(q(name))


def is_numeric(field) -> bool:
    return isinstance(field.dataType, NumericType)


def is_floating(field) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_boolean(field) -> bool:
    return isinstance(field.dataType, BooleanType)


def averaged_columns(schema: StructType, keys: tuple[str, ...] | list[str], extra_excluded=()) -> list[str]:
    """Columns averaged by the level aggregates: numeric and boolean columns in
    schema order, without the object-hierarchy ids, the grouping keys and any
    extra exclusions."""
    skip = set(HIERARCHY_COLUMNS) | set(keys) | set(extra_excluded)
    return [f.name for f in schema.fields if (is_numeric(f) or is_boolean(f)) and f.name not in skip]


def mean_expr(schema: StructType, name: str) -> Column:
    """Mean over non-null values; booleans count as 1/0; NaN propagates."""
    field = schema[name]
    c = col(name)
    if is_boolean(field):
        c = c.cast("int")
    return F.avg(c.cast("double")).alias(name)


def numeric_feature_columns(schema: StructType) -> list[str]:
    """Numeric (not boolean) columns that are not metadata, in schema order."""
    return [f.name for f in schema.fields if is_numeric(f) and f.name not in METADATA_COLUMNS]


# Name keywords that mark a plotted feature, and keywords that rule one out.
FEATURE_KEYWORDS = ("area", "solidity", "mean_int", "sum_int", "max_mean")
EXCLUDED_KEYWORDS = ("bbox", "convex", "filled", "equivalent")


def select_by_words(names: Iterable[str], wanted: Sequence[str], unwanted: Sequence[str] = ()) -> list[str]:
    """The names that hold a wanted word and none of the unwanted ones, in their order."""
    return [name for name in names if any(word in name for word in wanted) and not any(word in name for word in unwanted)]
