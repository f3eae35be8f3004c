"""Well tables kept from a stream of cells, over a restart, against plain counts and means. All rows are made up."""

import pytest

from wellspark.streaming import well_tables

CELLS = "well_id string, multiposition_id long, organoid long, area double, donor_id long, condition string, experiment_id string"
ROWS = [(f"A{n % 3}" if n % 7 else None, n % 2 if n % 5 else None, n % 4 if n % 11 else None, n / 4, n % 2, "x", f"e{n % 2}") for n in range(200)]


@pytest.fixture()
def streamed(spark, tmp_path):
    def run(job):
        store, result, checkpoint = (f"{tmp_path}/{name}" for name in ("store", "result", "checkpoint"))
        for part in (ROWS[:120], ROWS[120:]):
            spark.createDataFrame(part, CELLS).write.mode("append").partitionBy("experiment_id").parquet(store)
            job(well_tables.cell_stream(spark, store, spark.createDataFrame([], CELLS).schema), result, checkpoint).awaitTermination()
        return spark.read.parquet(result)

    return run


def _groups(key):
    found = {}
    for row in ROWS:
        if row[2]:
            found.setdefault(key(row), []).append(row)
    return found


def test_counts_go_on_after_a_restart(streamed):
    got = well_tables.well_counts_from_state(streamed(well_tables.stream_organoid_counts)).collect()
    wanted = {k: (len(rows), len({r[1:3] for r in rows if r[1] is not None})) for k, rows in _groups(lambda r: (r[6], r[0])).items()}
    assert {(r["experiment_id"], r["well_id"]): (r["cells"], r["organoids"]) for r in got} == wanted


def test_means_go_on_after_a_restart(streamed):
    got = streamed(well_tables.stream_well_means).collect()
    wanted = {k: sum(r[3] for r in rows) / len(rows) for k, rows in _groups(lambda r: (r[6], r[4], r[0], r[5])).items()}
    assert {(r["experiment_id"], r["donor_id"], r["well_id"], r["condition"]): r["area"] for r in got} == pytest.approx(wanted)
