"""Merge of measurement rows with plate maps (the "cells" table) and its reports.

An experiment is eligible for the merge when it has a plate map. Its input
files are the ``*.csv`` entries directly inside ``<root>/<experiment_id>/``;
sub-folders (old exports) and other files are ignored. Each measurement row of
an input file is left-joined to the experiment's plate map on the exact
``well_id`` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.names import PLATE_MAP_COLUMNS, q
from wellspark.functions.wells import count_distinct_with_null
from wellspark.operators.joins import bounded_broadcast

DEFAULT_ROOT = "raw_data"


def is_direct_csv(file_path, experiment_id, root: str = DEFAULT_ROOT):
    """``<root>/<experiment_id>/<name>.csv`` with no further folder level."""
    prefix = F.concat(F.lit(root.rstrip("/") + "/"), experiment_id, F.lit("/"))
    rest = F.substring(file_path, F.length(prefix) + 1, F.length(file_path))
    return (
        (F.substring(file_path, F.lit(1), F.length(prefix)) == prefix)
        & ~rest.contains("/")
        & rest.endswith(".csv")
        & (F.length(rest) > 4)
    )


def eligible_experiments(experiments: DataFrame) -> DataFrame:
    """Experiments that have a plate map (conditions file)."""
    return experiments.filter(F.col("conditions_file").isNotNull()).select("experiment_id")


def input_files(csv_files: DataFrame, experiments: DataFrame | None = None, root: str = DEFAULT_ROOT) -> DataFrame:
    """Listing rows that are merge inputs; restricted to eligible experiments when given."""
    files = csv_files.filter(is_direct_csv(F.col("file_path"), F.col("experiment_id"), root))
    if experiments is not None:
        files = files.join(F.broadcast(eligible_experiments(experiments)), "experiment_id", "left_semi")
    return files


def discover_experiments(experiments: DataFrame, csv_files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every experiment folder with plate-map presence, input-file count and merge status."""
    counts = input_files(csv_files, None, root).groupBy("experiment_id").agg(F.count("*").alias("csv_files_count"))
    out = experiments.select("experiment_id", F.col("conditions_file").isNotNull().alias("has_conditions")).join(
        counts, "experiment_id", "left"
    )
    n = F.coalesce(F.col("csv_files_count"), F.lit(0)).cast("bigint")
    return out.select(
        "experiment_id",
        "has_conditions",
        n.alias("csv_files_count"),
        F.when(~F.col("has_conditions"), "no_conditions").when(n == 0, "no_csv").otherwise("ok").alias("status"),
    )


def input_rows(measurements: DataFrame, files: DataFrame) -> DataFrame:
    """Measurement rows that were read from one of ``files`` (a listing: file paths are unique)."""
    keys = bounded_broadcast(files.select("experiment_id", "file_path"))
    return measurements.join(keys, ["experiment_id", "file_path"], "left_semi")


def plate_map_side(plate_maps: DataFrame, measurement_columns: list[str]) -> DataFrame:
    """Plate-map columns to join; names clashing with measurement columns get ``_right``."""
    taken = set(measurement_columns)
    cols = [F.col("experiment_id"), F.col("well_id")]
    for c in plate_maps.columns:
        if c in ("experiment_id", "well_id"):
            continue
        cols.append(F.col(q(c)).alias(c + "_right" if c in taken else c))
    return plate_maps.select(*cols)


def join_plate_maps(rows: DataFrame, plate_maps: DataFrame) -> DataFrame:
    """Left join on (experiment_id, exact well_id); a well listed twice gives two rows.

    Plate maps hold about 96 rows per experiment, so the side is broadcast when
    its size is within bounds; a hot experiment or dense well then costs no
    shuffle. Beyond the bound the join shuffles and AQE splits skewed keys.
    """
    pm = plate_map_side(plate_maps, rows.columns)
    joined = rows.join(bounded_broadcast(pm), ["experiment_id", "well_id"], "left")
    extra = [c for c in pm.columns if c not in ("experiment_id", "well_id")]
    return joined.select(*[q(c) for c in rows.columns], *[q(c) for c in extra])


def merge_cells(
    measurements: DataFrame,
    plate_maps: DataFrame,
    experiments: DataFrame,
    csv_files: DataFrame,
    root: str = DEFAULT_ROOT,
) -> DataFrame:
    """The cells table: input rows of eligible experiments joined with their plate maps."""
    files = input_files(csv_files, experiments, root)
    return join_plate_maps(input_rows(measurements, files), plate_maps)


def merge_audit(
    measurements: DataFrame,
    plate_maps: DataFrame,
    experiments: DataFrame,
    csv_files: DataFrame,
    root: str = DEFAULT_ROOT,
) -> DataFrame:
    """Per merged experiment: rows in and out, rows without condition, distinct wells.

    The input is first reduced to one row per (experiment, well) and only that
    small table meets the plate map, so the audit costs one partial aggregate
    over the measurements instead of a second join.
    """
    files = input_files(csv_files, experiments, root)
    per_well = input_rows(measurements, files).groupBy("experiment_id", "well_id").agg(F.count("*").alias("n"))
    listings = plate_maps.groupBy("experiment_id", "well_id").agg(
        F.count("*").alias("listed"), F.count_if(F.col("condition").isNull()).alias("listed_null")
    )
    w = per_well.join(listings, ["experiment_id", "well_id"], "left")
    listed = F.coalesce(F.col("listed"), F.lit(0))
    out_rows = F.col("n") * F.greatest(listed, F.lit(1))
    no_cond = F.when(listed == 0, F.col("n")).otherwise(F.col("n") * F.col("listed_null"))
    stats = w.groupBy("experiment_id").agg(
        F.sum("n").alias("input_rows"),
        F.sum(out_rows).alias("merged_rows"),
        F.sum(no_cond).alias("rows_without_condition"),
        count_distinct_with_null(F.col("well_id")).alias("wells_before"),
    )
    base = files.select("experiment_id").distinct()
    out = base.join(stats, "experiment_id", "left")

    def zero_if_null(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    # A left join keeps every input row, so the merged rows hold the same well values.
    return out.select(
        "experiment_id",
        zero_if_null("input_rows").alias("input_rows"),
        zero_if_null("merged_rows").alias("merged_rows"),
        zero_if_null("rows_without_condition").alias("rows_without_condition"),
        zero_if_null("wells_before").alias("wells_before"),
        zero_if_null("wells_before").alias("wells_after"),
    )
