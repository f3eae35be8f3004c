"""Rows keep their identity and number at sizes where one task no longer holds them."""

from pyspark.sql import functions as F

from wellspark.operators.learn import with_row_ids
from wellspark.operators.merge import merge_cells
from wellspark.operators.sample import exact_sample
from wellspark.sources.csv_folder import list_raw_folder, read_measurement_csvs, read_plate_maps


def test_row_ids_are_consecutive_in_key_order(spark):
    rows = spark.range(100_000, numPartitions=16).select(F.xxhash64("id").alias("key"), "id")
    got = with_row_ids(rows, ["key"]).select("row_id", "key").orderBy("key").collect()
    assert [r["row_id"] for r in got] == list(range(100_000))


def test_sample_by_keys_ignores_partitioning_and_averages(spark):
    rows = lambda noise, parts: spark.range(20_000, numPartitions=parts).select("id", (F.rand(noise) * 1e-9).alias("mean"))
    ids = [{r["id"] for r in exact_sample(rows(seed, parts), 8_000, by=["id"]).collect()} for seed, parts in ((1, 3), (2, 16))]
    assert len(ids[0]) == 8_000 and ids[0] == ids[1]


def test_copied_files_and_reordered_plate_maps(spark, tmp_path):
    # file names and contents are made up for this test
    for name, header, line in (("E1", "well_id,condition", "B01,drug"), ("E2", "condition,well_id", "salt,B01")):
        (tmp_path / name).mkdir()
        (tmp_path / f"{name}_conditions.csv").write_text(f"{header}\n{line}\n")
        for n, file in enumerate(("a.csv", "a (1).csv", "a+b.csv")):
            (tmp_path / name / file).write_text(f"well_id,organoid,label\nB01,1,{n}\n")
    experiments, files = list_raw_folder(spark, str(tmp_path))
    cells = merge_cells(read_measurement_csvs(spark, files, str(tmp_path)), read_plate_maps(spark, str(tmp_path), experiments), experiments, files)
    got = sorted((r["experiment_id"], r["condition"], r["label"]) for r in cells.collect())
    assert got == [("E1", "drug", n) for n in range(3)] + [("E2", "salt", n) for n in range(3)]
