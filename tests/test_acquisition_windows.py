"""Streamed acquisition windows against a plain count, with a stop in mid-batch."""

import os
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from wellspark.streaming.acquisition import late_cells, stream_windows, window_counts
from wellspark.streaming.ingest import ARRIVAL_SCHEMA, file_arrivals

DAY = datetime(2024, 5, 1, tzinfo=timezone.utc)


def _plain(files, rows):
    """Kept cells per experiment and window start, and the number of late cells."""
    kept, late, latest = {}, 0, None
    for arrived in sorted({at for _, _, at in files}):
        now = {(e, p) for e, p, at in files if at == arrived and p.count("/") == 2}
        times = [(e, t) for e, p, t in rows if (e, p) in now and t]
        for experiment, t in times:
            if latest and t < latest - timedelta(hours=1):
                late += 1
            else:
                key = experiment, t - (t - DAY) % timedelta(minutes=10)
                kept[key] = kept.get(key, 0) + 1
        latest = max([t for _, t in times] + [latest or DAY])
    return kept, late


def test_a_backlog_in_one_batch_judges_each_file_by_earlier_ones(spark, tmp_path):
    """Files and times are made up."""
    pick = random.Random(5)
    files = [(e, f"raw_data/{e}/{n}.csv", DAY + timedelta(minutes=n // 2)) for n in range(10) for e in ("a", "b")]
    rows = [(e, p, DAY + timedelta(hours=n, microseconds=pick.randrange(-9_000_000_000, 3_000_000_000))) for n, (e, p, _) in enumerate(files) for _ in range(30)]
    measurements = spark.createDataFrame(rows, "experiment_id string, file_path string, acquired_at timestamp")
    landing, result, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "result", "checkpoint"))
    for part in (files[:12], files[12:]):
        spark.createDataFrame([(p, e, 1, at, None) for e, p, at in part], ARRIVAL_SCHEMA).repartition(5).write.mode("append").parquet(landing)
        query = stream_windows(file_arrivals(spark, landing, None), measurements, result, checkpoint)
        query.awaitTermination()
        assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    kept, late = _plain(files, rows)
    got = window_counts(spark, result).select("experiment_id", F.unix_seconds("window_start"), "cells").collect()
    assert {(e, s): n for e, s, n in got} == {(e, int(s.timestamp())): n for (e, s), n in kept.items()}
    assert sum(r["late_cells"] for r in late_cells(spark, result).collect()) == late > 0


def test_windows_drop_late_rows_and_survive_a_stop(spark, tmp_path):
    pick = random.Random(3)
    files = [(e, f"raw_data/{e}/{n}.csv", DAY + timedelta(minutes=n // 2)) for n in range(6) for e in ("a", "b")]
    files.append(("a", "raw_data/a/old/1.csv", DAY))
    moment = lambda n: DAY + timedelta(hours=6 + n, milliseconds=pick.randrange(-9_000_000, 3_000_000))
    rows = [(e, p, None if pick.random() < 0.1 else moment(n)) for n, (e, p, _) in enumerate(files) for _ in range(40)]
    spark.createDataFrame(rows, "experiment_id string, file_path string, acquired_at timestamp").write.parquet(f"{tmp_path}/rows")
    measurements = spark.read.parquet(f"{tmp_path}/rows")
    landing, result, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "result", "checkpoint"))

    def land(times):
        for at in times:
            listed = [(p, e, 1, t, None) for e, p, t in files if t == at]
            before = set(os.listdir(landing)) if os.path.exists(landing) else set()
            spark.createDataFrame(listed, ARRIVAL_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            for name in set(os.listdir(landing)) - before:
                os.utime(f"{landing}/{name}", (at.timestamp(), at.timestamp()))

    times = sorted({at for _, _, at in files})
    land(times[:2])
    stream_windows(file_arrivals(spark, landing), measurements, result, checkpoint).awaitTermination()
    # A batch whose end isn't in the checkpoint has stopped on its way and runs again.
    for name in ("1", ".1.crc"):
        os.rename(f"{checkpoint}/commits/{name}", f"{tmp_path}/{name}")
    land(times[2:])
    stream_windows(file_arrivals(spark, landing), measurements, result, checkpoint).awaitTermination()

    kept, late = _plain(files, rows)
    got = window_counts(spark, result).select("experiment_id", F.unix_seconds("window_start"), "cells").collect()
    assert {(e, s): n for e, s, n in got} == {(e, int(s.timestamp())): n for (e, s), n in kept.items()}
    assert sum(r["late_cells"] for r in late_cells(spark, result).collect()) == late > 0
