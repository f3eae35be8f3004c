"""Continuous merge: each arriving input file is merged exactly once.

Arrivals are a stream of file-listing rows (file_path, experiment_id,
size_bytes, arrived_at, header), for example parquet files dropped into a
landing folder by the instrument's uploader. Each micro-batch reads the rows of
its new files, joins them with the plate maps and appends them to the stored
cells table. The stream's checkpoint records which arrivals were processed; a
replayed micro-batch skips files already present in the store and writes
experiments anew whose append had stopped half-way, so a restart neither loses
nor repeats a file. Late files are merged like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wellspark.operators.merge import input_files, input_rows, join_plate_maps
from wellspark.plans.store import PARTITION_COLUMN, append_rows, interrupted_experiments, read_store, write_experiments
from wellspark.session import cut_lineage

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
    ]
)


def file_arrivals(spark: SparkSession, landing: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Stream of listing rows from parquet files in ``landing``, oldest file first.

    With ``files_per_trigger`` None a micro-batch takes all that wait. A job whose
    micro-batches each scan a whole table then scans it once for a backlog of any length.
    Files count however old their time is, so a late upload that kept its time isn't skipped.
    """
    stream = spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFileAge", "36500d")
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(landing)


def rows_from_table(measurements: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Row source for already-parsed measurements: the rows of the given files."""

    def rows(files: DataFrame) -> DataFrame:
        return input_rows(measurements, files)

    return rows


def stream_merge(
    arrivals: DataFrame,
    rows_for: Callable[[DataFrame], DataFrame],
    plate_maps: DataFrame,
    experiments: DataFrame,
    store: str,
    checkpoint: str,
    cells_schema: T.StructType,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous merge into ``store``; ``rows_for(files)`` gives the files' measurement rows
    (for raw folders: :func:`wellspark.sources.csv_folder.read_measurement_csvs`)."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = input_files(batch, experiments).select("experiment_id", "file_path").distinct()
        exps = [r[0] for r in files.select("experiment_id").distinct().collect()]
        if not exps:
            return
        stored = read_store(spark, store, cells_schema, committed_only=False).filter(F.col(PARTITION_COLUMN).isin(exps))
        partial = [e for e in interrupted_experiments(spark, store) if e in exps]
        in_partial = F.col(PARTITION_COLUMN).isin(partial)
        present = stored.filter(~in_partial).select("experiment_id", "file_path").distinct()
        pending = files.join(present, ["experiment_id", "file_path"], "left_anti")
        # Fixing the listing before the append keeps the store read from seeing the rows being written.
        new = cut_lineage(pending, "new-files")
        if new.isEmpty():
            return
        cells = join_plate_maps(rows_for(new), plate_maps)
        if partial:
            # Only files of the stopped batch, which is this one, can be incomplete.
            whole = cut_lineage(stored.filter(in_partial).join(new, ["experiment_id", "file_path"], "left_anti"), "whole-files")
            write_experiments(cells.unionByName(whole), store, partial)
        append_rows(cells.filter(~in_partial), store)

    writer = arrivals.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
