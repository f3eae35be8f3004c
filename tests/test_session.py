"""Jobs that share a cluster, and values seen while a table is written. All rows are made up."""

from threading import Barrier

from pyspark.sql import functions as F
from wellspark.session import cut_and_observe, side_by_side


def test_jobs_run_at_once_and_keep_their_order(spark):
    both = Barrier(2, timeout=60)

    def job(n):
        both.wait()  # breaks unless the other job runs too
        return spark.range(n)

    assert [df.count() for df in side_by_side(spark, [lambda: job(3), lambda: job(5)])] == [3, 5]


def test_values_are_seen_while_writing(spark):
    rows, seen = cut_and_observe(spark.range(2, 9), "numbers", F.min("id").alias("low"), F.max("id").alias("high"))
    assert (rows.count(), seen) == (7, {"low": 2, "high": 8})
    none, seen = cut_and_observe(spark.range(9).filter("id > 9"), "numbers", F.max("id").alias("high"))
    assert (none.count(), seen) == (0, {"high": None})
