"""The merge job: raw measurements + plate maps -> stored cells, and its variants.

* :func:`ingest_experiments` merges every eligible experiment that is not yet
  stored; rerunning it after an interruption finishes only the rest.
* :func:`reingest_experiments` rewrites the experiments whose plate map changed.
* :func:`append_new_files` adds files that arrived after the last merge.

All of them return a per-experiment report; the merged rows are read back with
:func:`wellspark.plans.store.read_store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.operators.merge import discover_experiments, input_files, join_plate_maps, input_rows, merge_audit
from wellspark.plans.store import PARTITION_COLUMN, append_rows, committed_experiments, interrupted_experiments, read_store, write_experiments
from wellspark.sources.tables import AssayTables

#: Table of run reports inside a store; readers of the cells pass over it.
REPORTS = "_reports"


def _ids(df: DataFrame) -> list[str]:
    return sorted(r[0] for r in df.collect())


def ingest_experiments(spark: SparkSession, tables: AssayTables, store: str) -> DataFrame:
    """Merge and store every eligible experiment without committed output.

    Experiments without a plate map are reported as ``skipped``; eligible ones
    without input files as ``error`` (the others still complete); stored ones
    as ``already_stored`` and are neither read nor rewritten; the rest are
    written in one job and reported as ``written`` with their merge audit.
    Partial output of an interrupted earlier run is replaced.
    """
    plan = discover_experiments(tables.experiments, tables.csv_files)
    done = set(committed_experiments(spark, store)) - set(interrupted_experiments(spark, store))
    todo = _ids(plan.filter(F.col("status") == "ok").select("experiment_id"))
    pending = [e for e in todo if e not in done]
    if pending:
        files = input_files(tables.csv_files, tables.experiments).filter(F.col("experiment_id").isin(pending))
        cells = join_plate_maps(input_rows(tables.measurements, files), tables.plate_maps)
        write_experiments(cells, store, pending)
    return _report(spark, tables, plan, done, pending)


def _report(spark: SparkSession, tables: AssayTables, plan: DataFrame, done: set[str], written: list[str]) -> DataFrame:
    audit = merge_audit(tables.measurements, tables.plate_maps, tables.experiments, tables.csv_files).filter(
        F.col("experiment_id").isin(written) if written else F.lit(False)
    )
    status = (
        F.when(F.col("status") == "no_conditions", "skipped")
        .when(F.col("status") == "no_csv", "error")
        .when(F.col("experiment_id").isin(sorted(done)) if done else F.lit(False), "already_stored")
        .otherwise("written")
    )
    return plan.select("experiment_id", status.alias("result")).join(audit, "experiment_id", "left")


def reingest_experiments(spark: SparkSession, tables: AssayTables, store: str, experiment_ids: list[str]) -> DataFrame:
    """Rewrite exactly ``experiment_ids`` from the current inputs (for example a corrected plate map).

    Only those partitions are replaced; every other partition stays untouched.
    """
    files = input_files(tables.csv_files, tables.experiments).filter(F.col("experiment_id").isin(experiment_ids))
    cells = join_plate_maps(input_rows(tables.measurements.filter(F.col("experiment_id").isin(experiment_ids)), files), tables.plate_maps)
    targets = _ids(files.select("experiment_id").distinct())
    write_experiments(cells, store, targets)
    return spark.createDataFrame([(e, "rewritten") for e in targets], "experiment_id string, result string")


def stored_files(spark: SparkSession, store: str, schema, experiment_ids: list[str]) -> DataFrame:
    """Distinct file paths already in the store for the given experiments (partition-pruned scan of one column)."""
    stored = read_store(spark, store, schema, committed_only=False)
    return stored.filter(F.col(PARTITION_COLUMN).isin(experiment_ids)).select(PARTITION_COLUMN, "file_path").distinct()


def append_new_files(spark: SparkSession, tables: AssayTables, store: str, schema) -> DataFrame:
    """Append the merged rows of input files that are not in the store yet.

    Which files are stored is read from the store itself (file_path of the
    affected partitions only), so a rerun never appends a file twice. Experiments
    that an earlier run left with part of their rows are written anew, with all
    their files.
    """
    files = input_files(tables.csv_files, tables.experiments)
    candidates = _ids(files.select("experiment_id").distinct())
    partial = [e for e in interrupted_experiments(spark, store) if e in set(candidates)]
    present = stored_files(spark, store, schema, [e for e in candidates if e not in partial])
    new_files = files.join(present, ["experiment_id", "file_path"], "left_anti")
    cells = join_plate_maps(input_rows(tables.measurements, new_files), tables.plate_maps)
    write_experiments(cells, store, partial)
    touched = partial + append_rows(cells.filter(~F.col(PARTITION_COLUMN).isin(partial)), store)
    return new_files.select("experiment_id", "file_path", "arrived_at").withColumn("appended", F.col("experiment_id").isin(touched))


def merged_cells_schema(tables: AssayTables):
    """Schema of the merged cells (no data is read)."""
    return join_plate_maps(tables.measurements, tables.plate_maps).schema


def run_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the tables of ``folder`` into ``store`` (a fresh folder under the
    checkpoint folder when not given) and return the stored cells.

    The report of the run, with its merge audit, is added to the table
    ``_reports`` in the store."""
    from wellspark.session import scratch_path

    tables = AssayTables.load(spark, folder)
    store = store or scratch_path(spark, "cells-store")
    ingest_experiments(spark, tables, store).write.mode("append").parquet(f"{store.rstrip('/')}/{REPORTS}")
    return read_store(spark, store, merged_cells_schema(tables))


def run_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per merged experiment: input and merged rows, rows without condition, distinct wells."""
    t = AssayTables.load(spark, folder)
    return merge_audit(t.measurements, t.plate_maps, t.experiments, t.csv_files)


def run_discover_experiments(spark: SparkSession, folder: str) -> DataFrame:
    t = AssayTables.load(spark, folder)
    return discover_experiments(t.experiments, t.csv_files)


def run_csv_header_validation(spark: SparkSession, folder: str) -> DataFrame:
    from wellspark.operators.validate import csv_header_validation, standard_header

    t = AssayTables.load(spark, folder)
    return csv_header_validation(t.csv_files, t.experiments, standard_header(t.measurements))


def run_plate_map_validation(spark: SparkSession, folder: str) -> DataFrame:
    from wellspark.operators.validate import plate_map_validation

    return plate_map_validation(AssayTables.load(spark, folder).plate_maps)


def run_duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    from wellspark.operators.validate import duplicate_rows_report

    t = AssayTables.load(spark, folder)
    return duplicate_rows_report(t.measurements, t.csv_files, t.experiments)


def run_late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    from wellspark.operators.validate import late_file_report

    t = AssayTables.load(spark, folder)
    return late_file_report(t.csv_files, t.experiments)
