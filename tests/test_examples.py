"""Small hand-built inputs for the ordering, histogram, plate and merge operators."""

import os

import pytest

from wellspark.operators import aggregate, order
from wellspark.operators.merge import merge_cells
from wellspark.sources.csv_folder import list_raw_folder, read_measurement_csvs, read_plate_maps, union_relaxed


def test_unique_values_sorted_as_text(spark):
    df = spark.createDataFrame([(2, "10"), (1, "2"), (2, None), (None, "1")], "donor_id bigint, group_number string")
    got = [(r.column_name, r.value, r.position) for r in aggregate.unique_values(df).orderBy("column_name", "position").collect()]
    assert got == [("donor_id", "1", 1), ("donor_id", "2", 2), ("group_number", "1", 1), ("group_number", "10", 2), ("group_number", "2", 3)]


def test_condition_order_by_first_well(spark):
    df = spark.createDataFrame(
        [("1", "A02", "cond_b"), ("1", "A01", "cond_a"), ("1", "A02", "cond_b"), ("2", "B02", "cond_d"), ("2", "B01", "cond_c"), (None, "A03", "x"), ("2", None, None)],
        "group_number string, well_id string, condition string",
    )
    got = [(r.group_number, r.condition, r.position) for r in order.condition_order_by_group(df).orderBy("group_number", "position").collect()]
    assert got == [("1", "cond_a", 1), ("1", "cond_b", 2), ("2", "cond_c", 1), ("2", "cond_d", 2)]


def test_legend_orders(spark):
    o = spark.createDataFrame([("1", "a", 1), ("1", "b", 2), ("2", "c", 1), ("2", "d", 2)], "group_number string, condition string, position int")
    present = spark.createDataFrame([("a",), ("x",)], "condition string")
    assert [r.condition for r in order.hue_order_group(o, present, "1").orderBy("position").collect()] == ["a"]
    assert order.hue_order_group(o, present, "9").count() == 0
    present2 = spark.createDataFrame([("d",), ("a",), ("zz",), ("b ",)], "condition string")
    got = [r.condition for r in order.hue_order_global(o, present2).orderBy("position").collect()]
    assert got == ["a", "d", "b ", "zz"]


def test_merge_of_a_raw_folder(spark, tmp_path):
    root = tmp_path / "raw_data"
    exp = root / "8040_CLDN1.OCLN.ECAD"
    exp.mkdir(parents=True)
    (exp / "part1.csv").write_text("well_id,value\nA01,1\nA02,2\n")
    (exp / "part2.csv").write_text("value,well_id\n3,B01\n")  # same columns, other order
    (root / "8040_CLDN1.OCLN.ECAD_conditions.csv").write_text("well_id,condition,group_number\nA01,ctrl,1\nA02,treated,1\n")
    (root / "9000_EMPTY").mkdir()
    experiments, files = list_raw_folder(spark, str(root))
    assert {r.experiment_id: r.conditions_file is not None for r in experiments.collect()} == {"8040_CLDN1.OCLN.ECAD": True, "9000_EMPTY": False}
    rows = read_measurement_csvs(spark, files, str(root))
    plate_maps = read_plate_maps(spark, str(root), experiments)
    cells = merge_cells(rows, plate_maps, experiments, files)
    got = sorted((r.well_id, r.value, r.condition) for r in cells.collect())
    assert got == [("A01", 1, "ctrl"), ("A02", 2, "treated"), ("B01", 3, None)]


def test_union_widens_int_and_text(spark):
    a = spark.createDataFrame([(1, 1.5)], "x bigint, y double")
    b = spark.createDataFrame([("p2", 2)], "x string, y int")
    out = union_relaxed([a, b])
    assert dict(out.dtypes) == {"x": "string", "y": "double"}
    assert sorted(r.x for r in out.collect()) == ["1", "p2"]


def test_counts_null_organoid_key_counts_once(spark):
    df = spark.createDataFrame([("A01", 1, 2), ("A01", None, 2), ("A01", 1, None), ("A01", 1, 2)], "well_id string, multiposition_id bigint, organoid bigint")
    r = aggregate.counts_per_well(df).collect()[0]
    assert (r.total_cell_nr, r.organoid_count) == (4, 2)


def test_means_keep_nan_and_null_groups(spark):
    df = spark.createDataFrame(
        [(None, "A01", "c", 1.0, True), (None, "A01", "c", float("nan"), False), (1, "A01", None, None, True)],
        "donor_id bigint, well_id string, condition string, f double, is_border_cell boolean",
    )
    got = {(r.donor_id, r.condition): r for r in aggregate.well_means(df).collect()}
    assert str(got[(None, "c")].f) == "nan" and got[(None, "c")].is_border_cell == 0.5
    assert got[(1, None)].f is None and got[(1, None)].is_border_cell == 1.0
