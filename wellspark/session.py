"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "wellspark") -> SparkSession:
    """Create (or reuse) a session with AQE on, UTC time and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.host", "127.0.0.1")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage and is always set.
    Only when it is unset (a local session, a test) a fresh local folder is made
    and registered, so ``DataFrame.checkpoint()`` works there too.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="wellspark-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a parquet table in the shared checkpoint folder and read it back.

    The written table survives the loss of an executor (unlike cached or
    locally checkpointed blocks), and reading it back resets both the lineage
    and the size estimate, which otherwise compounds over the rounds of an
    iterative job.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_and_observe(df: DataFrame, name: str, *values: Column) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`cut_lineage`, and aggregates over the rows that come from the job that writes them.

    A retried task may count rows again, so ask for what repeats don't change, such as a largest value.
    """
    seen = Observation()
    return cut_lineage(df.observe(seen, *values), name), seen.get


def side_by_side(spark: SparkSession, jobs: Sequence[Callable[[], DataFrame]]) -> list[DataFrame]:
    """The results of jobs that don't need each other, run at once so that small ones share the cluster."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"
