"""Input checks before a merge: headers, plate maps, repeated rows and late files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.names import col
from wellspark.functions.wells import PLATE_COLS, PLATE_ROWS, WELL_NAME_PATTERN
from wellspark.operators.merge import input_files, input_rows

# Columns that the listing adds to each measurement row; they are not in a CSV header.
LISTING_COLUMNS = ("experiment_id", "file_path")


def standard_header(measurements: DataFrame) -> str:
    """The measurement column names without experiment_id and file_path, comma-joined."""
    return ",".join(c for c in measurements.columns if c not in LISTING_COLUMNS)


def csv_header_validation(csv_files: DataFrame, experiments: DataFrame, header: str) -> DataFrame:
    """Input files whose header text differs from ``header``; same_columns when only the order differs.

    Reading such a file by position would put values in the wrong columns.
    """
    std = sorted(set(header.split(",")))
    files = input_files(csv_files, experiments).filter(~F.col("header").eqNullSafe(F.lit(header)))
    same = F.array_sort(F.array_distinct(F.split(F.col("header"), ","))) == F.array(*[F.lit(c) for c in std])
    return files.select("file_path", "experiment_id", F.coalesce(same, F.lit(False)).alias("same_columns"))


def plate_map_validation(plate_maps: DataFrame) -> DataFrame:
    """One row per (experiment, well, problem): duplicate, invalid_name, missing, null_condition."""
    per_well = plate_maps.groupBy("experiment_id", "well_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("condition").isNull()).alias("null_cond")
    )
    w = F.col("well_id")
    problems = per_well.select(
        "experiment_id",
        "well_id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("n") > 1, F.lit("duplicate")),
                    F.when(w.isNull() | ~w.rlike(WELL_NAME_PATTERN), F.lit("invalid_name")),
                    F.when(F.col("null_cond") > 0, F.lit("null_condition")),
                )
            )
        ).alias("problem"),
    )
    all_wells = F.array(*[F.lit(f"{r}{c:02d}") for r in PLATE_ROWS for c in PLATE_COLS])
    expected = plate_maps.select("experiment_id").distinct().select("experiment_id", F.explode(all_wells).alias("well_id"))
    missing = expected.join(plate_maps.select("experiment_id", "well_id"), ["experiment_id", "well_id"], "left_anti")
    return problems.unionByName(missing.select("experiment_id", "well_id", F.lit("missing").alias("problem")))


def duplicate_rows_report(measurements: DataFrame, csv_files: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per experiment with copies: rows beyond the first of each identical row,
    comparing all columns but file_path (copied files) and including it (repeats within a file).

    Grouping treats nulls as equal and NaN as equal to NaN.
    """
    rows = input_rows(measurements, input_files(csv_files, experiments))
    content = [c for c in measurements.columns if c != "file_path"]
    with_file = rows.groupBy(*[col(c) for c in content], "file_path").agg(F.count("*").alias("n"))
    across = with_file.groupBy(*[col(c) for c in content]).agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("same_file"))
    per_exp = across.groupBy("experiment_id").agg(
        F.sum(F.col("n") - 1).alias("copy_rows"), F.sum("same_file").alias("same_file_copy_rows")
    )
    return per_exp.filter(F.col("copy_rows") > 0).select(
        "experiment_id", F.col("copy_rows").cast("bigint"), F.col("same_file_copy_rows").cast("bigint")
    )


def late_file_report(csv_files: DataFrame, experiments: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Input files that arrived more than ``max_delay_hours`` after their experiment's imaging start."""
    files = input_files(csv_files, experiments).join(experiments.select("experiment_id", "imaged_at"), "experiment_id")
    delay = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("imaged_at"))) / F.lit(3600.0 * 1e6)
    return files.select("file_path", "experiment_id", "arrived_at", delay.alias("delay_hours")).filter(
        F.col("delay_hours") > F.lit(max_delay_hours)
    )
