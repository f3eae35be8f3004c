"""Helpers that run reference SQL in DuckDB over the assay tables and compare
it with a Spark result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("measurements", "plate_maps", "experiments", "csv_files", "feature_groups")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, (int, float)) and not isinstance(v, bool) else (1, str(v)) for v in row)


def same_rows(got: list[tuple], exp: list[tuple], cols: list[str], rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Equal multisets of rows; floats equal within ``rel``/``abs_tol``; NaN equals NaN."""
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in exp), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), f"{c}: {x} != {y} in {ra} vs {rb}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} vs {rb}"


def assert_matches_sql(spark_df, folder: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    cols, exp = duck_rows(folder, sql)
    assert cols == spark_df.columns, f"columns differ: {cols} != {spark_df.columns}"
    same_rows([tuple(r) for r in spark_df.collect()], exp, cols, rel, abs_tol)
