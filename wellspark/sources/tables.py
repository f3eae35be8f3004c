"""Read the assay tables of a folder (one parquet dataset per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("measurements", "plate_maps", "experiments", "csv_files", "feature_groups")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class AssayTables:
    """The raw inputs of the merge.

    measurements  one row per segmented cell as read from a CSV file (with its file_path)
    plate_maps    one row per listed well of an experiment's plate map
    experiments   one row per experiment folder (conditions_file null = no plate map)
    csv_files     the listing of the experiment folders, one row per file
    """

    measurements: DataFrame
    plate_maps: DataFrame
    experiments: DataFrame
    csv_files: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AssayTables":
        return cls(
            measurements=read_table(spark, folder, "measurements"),
            plate_maps=read_table(spark, folder, "plate_maps"),
            experiments=read_table(spark, folder, "experiments"),
            csv_files=read_table(spark, folder, "csv_files"),
        )
