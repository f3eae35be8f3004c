"""The store of merged cells after stopped runs, and the reports of its runs."""

import os

import pytest
from pyspark.sql import functions as F

from wellspark.operators.merge import input_files, input_rows, join_plate_maps
from wellspark.plans import ingest, store
from wellspark.sources.tables import AssayTables
from wellspark.streaming.ingest import rows_from_table, stream_merge


@pytest.fixture(scope="module")
def tables(spark):
    return AssayTables.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def counts(cells):
    return {tuple(r) for r in cells.groupBy("experiment_id", "file_path").count().collect()}


@pytest.fixture
def stopped_append(spark, tables, tmp_path, monkeypatch):
    """A store of all files but one per experiment; half the rows of those came before their append stopped."""
    folder = str(tmp_path / "store")
    files = input_files(tables.csv_files, tables.experiments)
    late = files.groupBy("experiment_id").agg(F.max("file_path").alias("file_path"))
    early = tables.csv_files.join(late, ["experiment_id", "file_path"], "left_anti").select(*tables.csv_files.columns)
    ingest.ingest_experiments(spark, AssayTables(tables.measurements, tables.plate_maps, tables.experiments, early), folder)
    rows = join_plate_maps(input_rows(tables.measurements, late), tables.plate_maps).filter("label % 2 = 0")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(store, "mark_committed", stop)
        with pytest.raises(InterruptedError):
            store.append_rows(rows, folder)
    return folder


def test_append_after_a_stopped_append(spark, tables, stopped_append):
    schema = ingest.merged_cells_schema(tables)
    whole = counts(join_plate_maps(input_rows(tables.measurements, input_files(tables.csv_files, tables.experiments)), tables.plate_maps))
    assert counts(store.read_store(spark, stopped_append, schema, committed_only=False)) != whole
    for _ in range(2):
        ingest.append_new_files(spark, tables, stopped_append, schema)
        assert counts(store.read_store(spark, stopped_append, schema)) == whole
        assert store.interrupted_experiments(spark, stopped_append) == []


def test_stream_after_a_stopped_append(spark, tables, stopped_append, tmp_path):
    schema = ingest.merged_cells_schema(tables)
    landing = str(tmp_path / "landing")
    tables.csv_files.coalesce(1).write.parquet(landing)
    arrivals = spark.readStream.schema(tables.csv_files.schema).parquet(landing)
    stream_merge(arrivals, rows_from_table(tables.measurements), tables.plate_maps, tables.experiments, stopped_append, str(tmp_path / "offsets"), schema).awaitTermination()
    whole = counts(join_plate_maps(input_rows(tables.measurements, input_files(tables.csv_files, tables.experiments)), tables.plate_maps))
    assert counts(store.read_store(spark, stopped_append, schema)) == whole


def test_ingest_keeps_its_report(spark, tables, tmp_path):
    folder = str(tmp_path / "store")
    cells = ingest.run_ingest(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), folder)
    report = {r["experiment_id"]: r for r in spark.read.parquet(f"{folder}/{ingest.REPORTS}").collect()}
    merged = {r[0]: r[1] for r in cells.groupBy("experiment_id").count().collect()}
    expected = {"no_conditions": "skipped", "no_csv": "error", "ok": "written"}
    plan = ingest.discover_experiments(tables.experiments, tables.csv_files).collect()
    assert {e: r["result"] for e, r in report.items()} == {r["experiment_id"]: expected[r["status"]] for r in plan}
    assert merged and all(report[e]["merged_rows"] == n for e, n in merged.items())


def test_markers_of_many_experiments_take_few_calls(spark, tmp_path, monkeypatch):
    names = [f"made up: {n}" for n in range(40)]
    spark.createDataFrame([(e, 1.5) for e in names], "experiment_id string, area double").write.partitionBy("experiment_id").parquet(f"{tmp_path}/store")
    client = spark.sparkContext._gateway._gateway_client
    calls, send = [], client.send_command
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(1) or send(*a, **k))
    store.mark_committed(spark, f"{tmp_path}/store", [*names, "not stored"])
    assert len(calls) < 15 * len(names)
    assert store.committed_experiments(spark, f"{tmp_path}/store") == sorted(names)


def test_experiments_committed_before_keep_their_markers(spark, tmp_path):
    folder = str(tmp_path / "store")
    rows = lambda *names: spark.createDataFrame([(e, 1.5) for e in names], "experiment_id string, area double")
    store.append_rows(rows("a", "b"), folder)
    markers = [tmp_path / "store" / f"experiment_id={e}" / store.COMMIT_MARKER for e in "ab"]
    for m in markers:
        os.utime(m, (1, 1))
    store.append_rows(rows("a", "b", "c"), folder)
    assert [m.stat().st_mtime for m in markers] == [1, 1]
    assert store.committed_experiments(spark, folder) == ["a", "b", "c"]
    assert store.interrupted_experiments(spark, folder) == []
