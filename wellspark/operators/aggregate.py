"""Averages per level (cell, organoid, well), counts and column profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, IntegerType, LongType, ShortType, ByteType

from wellspark.functions.names import averaged_columns, col, is_boolean, is_numeric, mean_expr, q
from wellspark.functions.wells import count_distinct_with_null, unique_organoid_id

WELL_KEYS = ("donor_id", "well_id", "condition")
ORGANOID_KEYS = ("well_id", "unique_organoid_id", "condition", "donor_id")
LEVELS = ("single_cell", "organoid", "well")


def mean_by(df: DataFrame, keys: Sequence[str], extra_excluded: Sequence[str] = ()) -> DataFrame:
    """One row per distinct key (null is a value of its own); every numeric and
    boolean column averaged over its non-null values under its own name.

    Spark plans a partial aggregate before the shuffle, so a dense well or a
    hot experiment is reduced map-side and never lands whole in one task.
    """
    feats = averaged_columns(df.schema, tuple(keys), extra_excluded)
    return df.groupBy(*[q(k) for k in keys]).agg(*[mean_expr(df.schema, c) for c in feats])


def with_organoid_id(df: DataFrame) -> DataFrame:
    return df.withColumn("unique_organoid_id", unique_organoid_id(F.col("multiposition_id"), F.col("organoid")))


def well_means(cells: DataFrame, by_experiment: bool = False) -> DataFrame:
    """Well level: mean per (donor_id, well_id, condition); experiments merged unless ``by_experiment``."""
    keys = (("experiment_id",) if by_experiment else ()) + WELL_KEYS
    return mean_by(cells, keys)


def organoid_means(cells: DataFrame) -> DataFrame:
    """Organoid level: mean per (well_id, multiposition_organoid, condition, donor_id)."""
    return mean_by(with_organoid_id(cells), ORGANOID_KEYS)


def aggregate_level(cells: DataFrame, level: str = "well") -> DataFrame:
    """Dispatch to single-cell rows (unchanged), organoid means or well means."""
    if level == "single_cell":
        return cells
    if level == "organoid":
        return organoid_means(cells)
    if level == "well":
        return well_means(cells)
    raise ValueError(f"unknown level {level!r}; expected one of {LEVELS}")


def counts_per_well(cells: DataFrame) -> DataFrame:
    """Cells and distinct organoids per well name (null organoid key counts once)."""
    org = unique_organoid_id(F.col("multiposition_id"), F.col("organoid"))
    return cells.groupBy("well_id").agg(
        F.count("*").alias("total_cell_nr"), count_distinct_with_null(org).cast("bigint").alias("organoid_count")
    )


def approx_counts_per_well(cells: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Like :func:`counts_per_well` with a HyperLogLog++ organoid count (bounded memory per well)."""
    org = unique_organoid_id(F.col("multiposition_id"), F.col("organoid"))
    has_null = F.max(F.when(org.isNull(), 1).otherwise(0))
    return cells.groupBy("well_id").agg(
        F.count("*").alias("total_cell_nr"),
        (F.approx_count_distinct(org, rsd) + has_null).cast("bigint").alias("organoid_count"),
    )


def well_profile(cells: DataFrame) -> DataFrame:
    """Per (experiment, well, condition, donor): cell and organoid counts plus all feature means."""
    keys = ("experiment_id", "well_id", "condition", "donor_id")
    feats = averaged_columns(cells.schema, keys)
    pair_known = F.col("multiposition_id").isNotNull() & F.col("organoid").isNotNull()
    organoid = F.when(pair_known, F.struct("multiposition_id", "organoid"))
    return cells.groupBy(*keys).agg(
        F.count("*").alias("cells"),
        F.count_distinct(organoid).cast("bigint").alias("organoids"),
        *[mean_expr(cells.schema, c) for c in feats],
    )


def plate_qc_report(cells: DataFrame) -> DataFrame:
    """Per (experiment, well): rows, background, null organoid, NaN rows, rows without treatment."""
    doubles = [f.name for f in cells.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    any_nan = F.lit(False)
    for c in doubles:
        any_nan = any_nan | F.coalesce(F.isnan(col(c)), F.lit(False))
    return cells.groupBy("experiment_id", "well_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("organoid") == 0).alias("background_rows"),
        F.count_if(F.col("organoid").isNull()).alias("null_organoid_rows"),
        F.count_if(any_nan).alias("nan_rows"),
        F.count_if(F.col("condition").isNull()).alias("unmapped_rows"),
    )


def donor_condition_summary(cells: DataFrame) -> DataFrame:
    """Per (donor, condition): cells, wells, organoids and experiments."""
    well = F.when(F.col("well_id").isNotNull(), F.struct("experiment_id", "well_id"))
    known = F.col("multiposition_id").isNotNull() & F.col("organoid").isNotNull()
    organoid = F.when(known, F.struct("experiment_id", "multiposition_id", "organoid"))
    return cells.groupBy("donor_id", "condition").agg(
        F.count("*").alias("cells"),
        F.count_distinct(well).cast("bigint").alias("wells"),
        F.count_distinct(organoid).cast("bigint").alias("organoids"),
        F.count_distinct("experiment_id").cast("bigint").alias("experiments"),
    )


def column_profile(cells: DataFrame) -> DataFrame:
    """Per numeric or boolean column: rows, nulls, NaN values and distinct values.

    All columns are stacked into (column, value) pairs once (one pass over the
    table), doubles and integers in separate stacks so no value changes type.
    Distinct values then come from a (column, value) aggregate that is combined
    map-side before the shuffle; null and NaN each count as one value.
    """
    fields = [f for f in cells.schema.fields if is_numeric(f) or is_boolean(f)]
    floats = [f.name for f in fields if isinstance(f.dataType, (DoubleType, FloatType))]
    ints = [f.name for f in fields if f.name not in floats]
    parts = []
    for names, kind in ((floats, "double"), (ints, "bigint")):
        if not names:
            continue
        args = ", ".join(f"'{n}', CAST({q(n)} AS {kind})" for n in names)
        parts.append(cells.selectExpr(f"stack({len(names)}, {args}) AS (column_name, value)").groupBy(
            "column_name", "value"
        ).agg(F.count("*").alias("n")).withColumn("value", F.col("value").cast("double")))
    names = cells.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
    if not parts:
        return names.selectExpr("column_name", *(f"0L AS {c}" for c in ("rows", "null_count", "nan_count", "distinct_count")))
    v = F.col("value")
    prof = reduce(DataFrame.unionByName, parts).groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(F.isnan(v), F.col("n"))).alias("nan_count"),
        F.count("*").alias("distinct_count"),
    )
    # A table without rows still has its columns.
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "null_count", "nan_count", "distinct_count")]
    return names.join(prof, "column_name", "left").select("column_name", *counts)


def unique_values(cells: DataFrame, columns: Sequence[str] = ("donor_id", "group_number")) -> DataFrame:
    """Selectable values: distinct non-null values as text, numbered in code-point order."""
    from pyspark.sql.window import Window

    parts = [
        cells.select(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")).filter(F.col("value").isNotNull()).distinct()
        for c in columns
    ]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    # Strings compare by UTF-8 bytes, i.e. by code point, so '10' sorts before '2'.
    # The value sets (donors, treatment groups) are small, one window per column.
    w = Window.partitionBy("column_name").orderBy("value")
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def present_conditions(df: DataFrame) -> DataFrame:
    """Distinct non-null treatment labels."""
    return df.select("condition").filter(F.col("condition").isNotNull()).distinct()
