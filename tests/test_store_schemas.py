"""Stored experiments with different columns, read as one table. The rows are made up."""

import pytest

from wellspark.plans import store


@pytest.fixture
def mixed(spark, tmp_path):
    path = str(tmp_path / "store")
    store.write_experiments(spark.createDataFrame([("b.2", 1, 0.5)], "experiment_id string, label long, zo1 double"), path, ["b.2"])
    store.write_experiments(spark.createDataFrame([("a.1", 2, 0.25), ("a.1", 2, 0.25)], "experiment_id string, label long, cldn4 double"), path, ["a.1"])
    return path


def test_union_keeps_every_column(spark, mixed):
    got = store.read_experiments(spark, mixed)
    assert got.columns == ["experiment_id", "label", "cldn4", "zo1"]
    assert sorted(map(tuple, got.collect()), key=str) == [("a.1", 2, 0.25, None), ("a.1", 2, 0.25, None), ("b.2", 1, None, 0.5)]
    lacking = store.missing_columns(spark, store.stored_schemas(spark, mixed), got.schema)
    assert sorted((r["experiment_id"], r["column_name"]) for r in lacking.collect()) == [("a.1", "zo1"), ("b.2", "cldn4")]


def test_strict_names_what_is_missing(spark, mixed):
    with pytest.raises(store.SchemaMismatch, match="a.1: zo1; b.2: cldn4"):
        store.read_experiments(spark, mixed, strict=True)


def test_other_types_are_an_error(spark, mixed):
    store.write_experiments(spark.createDataFrame([("c", "7")], "experiment_id string, label string"), mixed, ["c"])
    with pytest.raises(store.SchemaMismatch, match=r"c: label \(string\)"):
        store.read_experiments(spark, mixed)
