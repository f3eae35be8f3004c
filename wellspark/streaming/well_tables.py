"""Well tables kept current while merged rows stream in.

Both jobs read the stored cells table as a file stream and use Spark's
stateful streaming aggregation (state in the checkpoint, restored on
restart). In complete mode each trigger emits the whole aggregate, which
``foreachBatch`` writes over the result table, so a replayed trigger only
rewrites the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wellspark.functions.names import averaged_columns, q

WELL_KEYS = ("experiment_id", "donor_id", "well_id", "condition")


def cell_stream(spark: SparkSession, store: str, cells_schema: T.StructType) -> DataFrame:
    """Background-filtered cells as they are appended to the store."""
    return spark.readStream.schema(cells_schema).parquet(store).filter(F.col("organoid") != 0)


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start(agg: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("complete").foreachBatch(_overwrite(path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_organoid_counts(cells: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running counts per (experiment, well, multiposition, organoid); the
    per-well cells and organoid counts are derived from this small state by
    :func:`well_counts_from_state`, because distinct counts are not a
    streaming aggregate."""
    agg = cells.groupBy("experiment_id", "well_id", "multiposition_id", "organoid").agg(F.count("*").alias("n"))
    return _start(agg, result, checkpoint, available_now)


def well_counts_from_state(state: DataFrame) -> DataFrame:
    known = F.col("multiposition_id").isNotNull() & F.col("organoid").isNotNull()
    return state.groupBy("experiment_id", "well_id").agg(
        F.sum("n").cast("bigint").alias("cells"), F.count_if(known).cast("bigint").alias("organoids")
    )


def stream_well_means(cells: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running feature means per (experiment, donor, well, condition)."""
    feats = averaged_columns(cells.schema, WELL_KEYS)
    exprs = []
    for c in feats:
        v = F.col(q(c))
        if isinstance(cells.schema[c].dataType, T.BooleanType):
            v = v.cast("int")
        exprs.append(F.avg(v.cast("double")).alias(c))
    agg = cells.groupBy(*WELL_KEYS).agg(*exprs)
    return _start(agg, result, checkpoint, available_now)
