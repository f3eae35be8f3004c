"""Cells imaged per experiment in fixed acquisition windows, streamed by file arrival.

Rows acquired before the watermark are late and only counted as such. The
watermark of a file is the latest acquisition time in all files that arrived
before it minus the allowed lateness. Spark keeps that of earlier micro-batches in
the checkpoint, in whole milliseconds. Inside a micro-batch the arrival times
tell, so a backlog of any length is one batch and one scan of the measurements.
Files with equal arrival times belong in one micro-batch.

Each micro-batch appends its own counts under its number. A stopped stream goes on
from its checkpoint and runs its last batch again, which gives the same counts;
readers take those of a batch once. Spark's file sink would skip such a batch, and
the watermark would miss its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.window import Window

from wellspark.operators.merge import is_direct_csv
from wellspark.session import cut_lineage

COUNTS = "experiment_id string, window_start timestamp, window_end timestamp, cells long, late_cells long"


TIMED = "experiment_id string, arrived_at timestamp, acquired_us long, watermark_us long"


def _with_watermark(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one experiment and arrival time with the watermark of earlier micro-batches, all the state it takes."""
    experiment, arrived = key
    for batch in batches:
        yield pd.DataFrame({"experiment_id": experiment, "arrived_at": arrived, "acquired_us": batch["acquired_us"], "watermark_us": 1000 * state.getCurrentWatermarkMs()})


def stream_windows(
    arrivals: DataFrame,
    measurements: DataFrame,
    result: str,
    checkpoint: str,
    lateness: str = "1 hour",
    width: str = "10 minutes",
) -> StreamingQuery:
    """Append the counts of newly arrived files to the table ``result``; :func:`window_counts` adds them up.

    ``arrivals`` lists files, as :func:`wellspark.streaming.ingest.file_arrivals` does. A micro-batch's
    listing is small beside the measurements, so it goes to them. Rows without acquisition time count nowhere.
    """
    files = arrivals.filter(is_direct_csv(F.col("file_path"), F.col("experiment_id"))).select("experiment_id", "file_path", "arrived_at")
    rows = measurements.select("experiment_id", "file_path", "acquired_at").filter("acquired_at IS NOT NULL")
    timed = rows.join(F.broadcast(files), ["experiment_id", "file_path"]).withWatermark("acquired_at", lateness)
    timed = timed.select("experiment_id", "arrived_at", "acquired_at", F.unix_micros("acquired_at").alias("acquired_us"))
    judged = timed.groupBy("experiment_id", "arrived_at").applyInPandasWithState(_with_watermark, TIMED, "nothing int", "append", GroupStateTimeout.NoTimeout)
    micros = lambda interval: F.expr(f"CAST(INTERVAL {interval} AS INTERVAL SECOND)").cast("decimal(18, 6)") * 1_000_000
    late_by, step = micros(lateness).cast("long"), micros(width).cast("long")

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(batch, "arrived")
        # One row per arrival time.
        latest = rows.groupBy("arrived_at").agg(F.max("acquired_us").alias("latest"))
        before = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
        limits = latest.select("arrived_at", (F.max("latest").over(before) - late_by).alias("limit_us"))
        late = F.col("acquired_us") < F.greatest("watermark_us", "limit_us")
        start = F.col("acquired_us") - F.pmod("acquired_us", step)
        windows = rows.join(F.broadcast(limits), "arrived_at").groupBy(
            "experiment_id", F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + step).alias("window_end")
        )
        counts = windows.agg(F.count_if(~late).alias("cells"), F.count_if(late).alias("late_cells"))
        counts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(result)

    return judged.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _counts(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.schema(f"{COUNTS}, batch_id long").parquet(result).dropDuplicates(["batch_id", "experiment_id", "window_start"])


def window_counts(spark: SparkSession, result: str) -> DataFrame:
    """Kept cells per experiment and window, one row per window that has any."""
    return _counts(spark, result).groupBy("experiment_id", "window_start", "window_end").agg(F.sum("cells").alias("cells")).filter("cells > 0")


def late_cells(spark: SparkSession, result: str) -> DataFrame:
    """Late cells per experiment, which are in no window's count."""
    return _counts(spark, result).groupBy("experiment_id").agg(F.sum("late_cells").alias("late_cells")).filter("late_cells > 0")
