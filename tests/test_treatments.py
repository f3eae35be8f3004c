"""Clean cells and what is computed from them, against plain pandas versions over the same tables."""

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from compare import data_dir
from wellspark.plans import explore

FOLDERS = ["sf0.001", "odd"]


def plain_clean(folder):
    read = lambda name: pd.read_parquet(os.path.join(folder, name + ".parquet"), dtype_backend="pyarrow")
    measured, maps, experiments, files = map(read, ("measurements", "plate_maps", "experiments", "csv_files"))
    eligible = set(experiments[experiments.conditions_file.notna()].experiment_id)
    inputs = {(e, f) for e, f in zip(files.experiment_id, files.file_path) if e in eligible and re.fullmatch(re.escape(f"raw_data/{e}/") + r"[^/]+\.csv", f)}

    def well(name):
        name = "" if name is pd.NA or name is None else name.strip(" ").upper()
        return re.sub(r"^([A-Z])([0-9])$", r"\g<1>0\2", name)

    none = lambda v: None if v is pd.NA or v is None else v
    labels = [c.strip(" ") for c in maps.condition if none(c) is not None]
    spelling = {}
    for label in sorted(set(labels)):
        best = spelling.setdefault(label.lower(), label)
        if labels.count(label) > labels.count(best):
            spelling[label.lower()] = label
    entries = {}
    for e, w, c, g, d in zip(maps.experiment_id, maps.well_id, maps.condition, maps.group_number, maps.donor_id):
        c = none(c)
        entries.setdefault((e, well(w)), set()).add((c and spelling[c.strip(" ").lower()], none(g), none(d)))
    kept, columns = {}, [c for c in measured.columns if c != "file_path"]
    for file, row in zip(measured.file_path, measured[columns].itertuples(index=False, name=None)):
        row = dict(zip(columns, map(none, row)))
        row["well_id"] = well(row["well_id"])
        found = entries.get((row["experiment_id"], row["well_id"]), {(None, None, None)})
        if (row["experiment_id"], file) in inputs and re.fullmatch("[A-H](0[1-9]|1[0-2])", row["well_id"]) and len(found) == 1:
            whole = (*row.values(), *next(iter(found)))
            kept[tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in whole)] = whole
    return columns + ["condition", "group_number", "donor_id"], list(kept.values())


def frame_rows(frame):
    return [tuple(None if v is pd.NA or v is pd.NaT else v for v in r) for r in frame.itertuples(index=False, name=None)]


def plain_wells(frame, features):
    inside = frame[frame.organoid.notna() & (frame.organoid != 0)]
    return inside.groupby(["experiment_id", "well_id", "condition"], dropna=False)[features].mean().reset_index()


def test_plot_feature_options(spark, monkeypatch):
    folder = data_dir("sf0.001")
    got = [tuple(r) for r in explore.plot_feature_options(spark, folder).collect()]
    named = {r["feature_name"] for r in explore.feature_catalogue_select(spark, folder).collect()}
    assert got == [(n, i + 1) for i, n in enumerate(sorted(named))]
    monkeypatch.setattr(explore, "feature_catalogue_select", lambda s, f: spark.createDataFrame([], "feature_name string"))
    rest = [c for c in explore.cells(spark, folder).columns if c not in ("well_id", "condition")]
    assert [tuple(r) for r in explore.plot_feature_options(spark, folder).collect()] == [(n, i + 1) for i, n in enumerate(rest)]
