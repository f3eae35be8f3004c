"""Checks, counts, samples and curves against plain Python over rows that the tests build."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import types as T

from wellspark.functions.names import EXCLUDED_KEYWORDS, FEATURE_KEYWORDS, numeric_feature_columns, select_by_words
from wellspark.operators import aggregate, sample, validate

EXPERIMENTS = [("e1", "map.csv"), ("e2", None), ("e3", "map.csv")]


@pytest.fixture(scope="module")
def experiments(spark):
    return spark.createDataFrame(EXPERIMENTS, "experiment_id string, conditions_file string")


def test_headers_that_differ_are_reported_with_their_kind(spark, experiments):
    files = [("e1", "a", "x,y,z"), ("e1", "b", "z,y,x"), ("e1", "c", "x,y"), ("e3", "d", None), ("e2", "e", "x"), ("e3", "old/f", "x")]
    listing = spark.createDataFrame([(e, f"raw_data/{e}/{n}.csv", h) for e, n, h in files], "experiment_id string, file_path string, header string")
    got = {(r["file_path"][-5], r["same_columns"]) for r in validate.csv_header_validation(listing, experiments, "x,y,z").collect()}
    assert got == {("b", True), ("c", False), ("d", False)}


def test_copied_rows_count_across_and_within_files(spark, experiments):
    pick = random.Random(5)
    path = lambda e: f"raw_data/{e}/{pick.choice('ab')}.csv"
    rows = [(e, path(e), pick.choice((1, 2, None)), pick.choice((0.5, math.nan, None))) for e in pick.choices(("e1", "e2", "e3"), k=60)] + [("e3", "raw_data/e3/c.csv", 9, 9.0)]
    listing = spark.createDataFrame(sorted({r[:2] for r in rows}), "experiment_id string, file_path string")
    table = spark.createDataFrame(rows, "experiment_id string, file_path string, label long, area double")
    got = {tuple(r) for r in validate.duplicate_rows_report(table, listing, experiments).collect()}
    excess = lambda keys: len(keys) - len(set(keys))
    plain = set()
    for e in ("e1", "e3"):
        own = [tuple(map(str, r)) for r in rows if r[0] == e]
        plain.add((e, excess([(r[0], *r[2:]) for r in own]), excess(own)))
    assert got == plain


def test_column_profile_equals_plain_counts(spark):
    schema = "name string, a double, b long, c boolean"
    pick = random.Random(1)
    rows = [(pick.choice("xy"), pick.choice((1.0, 2.0, math.nan, None)), pick.choice((2**60, 2**60 + 1, None)), pick.choice((True, None))) for _ in range(50)]
    got = {r["column_name"]: tuple(r)[1:] for r in aggregate.column_profile(spark.createDataFrame(rows, schema)).collect()}
    columns = {n: [str(r[i]) for r in rows] for i, n in ((1, "a"), (2, "b"), (3, "c"))}
    assert got == {n: (50, v.count("None"), v.count("nan"), len(set(v))) for n, v in columns.items()}
    empty = aggregate.column_profile(spark.createDataFrame([], schema)).collect()
    assert sorted(map(tuple, empty)) == [(n, 0, 0, 0, 0) for n in "abc"]
    assert aggregate.column_profile(spark.createDataFrame([("x",)], "name string")).collect() == []


def test_approximate_organoid_counts_stay_near_exact_ones(spark):
    cells = spark.range(60_000).selectExpr("concat('A', id % 3) AS well_id", "id % 7 AS multiposition_id", "if(id % 50 = 0, null, id % 4001) AS organoid")
    exact = {r["well_id"]: r for r in aggregate.counts_per_well(cells).collect()}
    got = aggregate.approx_counts_per_well(cells).collect()
    assert len(got) == 3
    for r in got:
        assert r["total_cell_nr"] == exact[r["well_id"]]["total_cell_nr"]
        assert r["organoid_count"] == pytest.approx(exact[r["well_id"]]["organoid_count"], rel=0.08)


def test_feature_columns_by_type_and_by_words():
    fields = [("label", T.LongType()), ("cell_area", T.DoubleType()), ("well_id", T.StringType()), ("is_border_cell", T.BooleanType()), ("count", T.LongType())]
    assert numeric_feature_columns(T.StructType([T.StructField(*f) for f in fields])) == ["cell_area", "count"]
    names = ["cell_area", "cell_area_filled", "cell_perimeter", "x_mean_int", "nuclei_area_bbox"]
    assert select_by_words(names, FEATURE_KEYWORDS, EXCLUDED_KEYWORDS) == ["cell_area", "x_mean_int"]


def test_single_cell_samples_take_a_quarter_above_the_limit(spark):
    cells = spark.range(4003).selectExpr("id % 2500 AS label", "'w' AS well_id")
    taken = Counter(r["label"] for r in sample.sample_single_cell(cells, max_rows=4000).collect())
    assert sum(taken.values()) == 1000 and not taken - Counter(i % 2500 for i in range(4003))
    assert sample.sample_single_cell(cells, max_rows=4003).count() == 4003
    assert 850 < sample.sample_fraction(cells, max_rows=4000).count() < 1150
    assert sample.sample_fraction(cells, max_rows=4003).count() == 4003
