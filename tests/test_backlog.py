"""A backlog of arrived files is merged in one micro-batch. All files and rows are made up."""

from datetime import datetime, timedelta, timezone

from wellspark.operators.merge import merge_cells
from wellspark.plans.store import read_store
from wellspark.streaming.ingest import ARRIVAL_SCHEMA, file_arrivals, rows_from_table, stream_merge

DAY = datetime(2024, 5, 1, tzinfo=timezone.utc)


def test_a_backlog_is_one_batch_and_a_restart_repeats_nothing(spark, tmp_path):
    files = [(f"raw_data/{e}/{n}.csv", e, 1, DAY + timedelta(days=n), None) for n in range(12) for e in ("a", "b", "bare")]
    measurements = spark.createDataFrame([(e, p, f"A{n % 3}", n) for p, e, *_ in files for n in range(4)], "experiment_id string, file_path string, well_id string, organoid long")
    plate_maps = spark.createDataFrame([("a", "A1", "x"), ("a", "A1", "y"), ("b", "A2", None)], "experiment_id string, well_id string, condition string")
    experiments = spark.createDataFrame([("a", "a.csv"), ("b", "b.csv"), ("bare", None)], "experiment_id string, conditions_file string")
    whole = merge_cells(measurements, plate_maps, experiments, spark.createDataFrame(files, ARRIVAL_SCHEMA))
    landing, store, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "store", "checkpoint"))

    def merge(arrived):
        spark.createDataFrame(arrived, ARRIVAL_SCHEMA).repartition(9).write.mode("append").parquet(landing)
        arrivals = file_arrivals(spark, landing, None)
        query = stream_merge(arrivals, rows_from_table(measurements), plate_maps, experiments, store, checkpoint, whole.schema)
        query.awaitTermination()
        return [p["batchId"] for p in query.recentProgress if p["numInputRows"]]

    assert merge(files[:20]) == [0]
    assert merge(files[10:]) == [1]
    got = read_store(spark, store, whole.schema).collect()
    assert sorted(map(str, got)) == sorted(map(str, whole.collect()))
