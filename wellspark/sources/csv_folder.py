"""Read an assay's raw folder: experiment sub-folders of measurement CSV files and
one ``<experiment_id>_conditions.csv`` plate map per experiment.

    <root>/<experiment_id>/*.csv          per-cell measurements
    <root>/<experiment_id>_conditions.csv plate map (well_id, condition, group_number, ...)

Files are listed once through the Hadoop file system of the session, so the
same code runs on local disks, HDFS or object stores. Measurement files are
read by header *name*: files are grouped by their header line and each group
is one multi-file CSV scan, so a file with reordered columns is never read by
position.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspark.functions.names import q

CONDITIONS_SUFFIX = "_conditions.csv"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _first_line(spark: SparkSession, fs, path) -> str | None:
    jio = spark.sparkContext._jvm.java.io
    reader = jio.BufferedReader(jio.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        line = reader.readLine()
        return line.rstrip("\r") if line else None
    finally:
        reader.close()


def list_raw_folder(spark: SparkSession, root: str, prefix: str = "raw_data") -> tuple[DataFrame, DataFrame]:
    """List experiment folders and their files.

    Returns ``(experiments, csv_files)`` shaped like the assay's manifest tables;
    paths are written relative as ``<prefix>/<experiment_id>/<file>``. The header
    of each ``.csv`` file (its first line) is read so files can be grouped by
    header before the scan.
    """
    fs, rootp = _fs(spark, root)
    exps, files = [], []
    names = {s.getPath().getName(): s for s in fs.listStatus(rootp)}
    for name, status in sorted(names.items()):
        if not status.isDirectory():
            continue
        cond = name + CONDITIONS_SUFFIX
        mtime = datetime.fromtimestamp(status.getModificationTime() / 1000, tz=timezone.utc)
        exps.append((name, f"{prefix}/{name}", f"{prefix}/{cond}" if cond in names else None, None, mtime, mtime))
        for f in fs.listStatus(status.getPath()):
            fname = f.getPath().getName()
            header = _first_line(spark, fs, f.getPath()) if (f.isFile() and fname.endswith(".csv")) else None
            arrived = datetime.fromtimestamp(f.getModificationTime() / 1000, tz=timezone.utc)
            rel = f"{prefix}/{name}/{fname}" + ("/" if f.isDirectory() else "")
            files.append((rel, name, int(f.getLen()), arrived, header))
    experiments = spark.createDataFrame(
        exps,
        "experiment_id string, folder string, conditions_file string, plate_barcode string, imaged_at timestamp, registered_at timestamp",
    )
    csv_files = spark.createDataFrame(files, "file_path string, experiment_id string, size_bytes bigint, arrived_at timestamp, header string")
    return experiments, csv_files


def widen(a: T.DataType, b: T.DataType) -> T.DataType:
    """Common type of two CSV column types: numbers widen to bigint or double, anything with text to string."""
    if a == b:
        return a
    nums = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    if isinstance(a, nums) and isinstance(b, nums):
        return T.LongType()
    if isinstance(a, (*nums, T.DoubleType, T.FloatType, T.DecimalType)) and isinstance(b, (*nums, T.DoubleType, T.FloatType, T.DecimalType)):
        return T.DoubleType()
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    return T.StringType()


def union_relaxed(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name after casting every column to the widened type of all frames.

    Spark's own union would widen int and string to bigint and then fail on the
    text values; widening to string keeps every value.
    """
    types: dict[str, T.DataType] = {}
    order: list[str] = []
    for df in frames:
        for f in df.schema.fields:
            if f.name not in types:
                order.append(f.name)
                types[f.name] = f.dataType
            else:
                types[f.name] = widen(types[f.name], f.dataType)
    out = None
    for df in frames:
        cols = [
            (F.col(q(c)).cast(types[c]) if c in df.columns else F.lit(None).cast(types[c])).alias(c) for c in order
        ]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def read_measurement_csvs(
    spark: SparkSession,
    files: DataFrame,
    root: str,
    prefix: str = "raw_data",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Rows of the listed CSV files with ``experiment_id`` and relative ``file_path``.

    ``files`` needs file_path, experiment_id and header. Files are grouped by
    header; each group is one scan whose schema follows that header's order
    (types from ``schema`` when given, else inferred per group and widened).
    ``enforceSchema=False`` makes Spark check every header against the schema.
    """
    groups = files.groupBy("header").agg(F.collect_list("file_path").alias("paths")).collect()
    base = root.rstrip("/")
    parts = []
    for g in groups:
        header, rel_paths = g["header"], g["paths"]
        if header is None:
            continue
        paths = [base + "/" + p[len(prefix) + 1:] for p in rel_paths]
        names = header.split(",")
        reader = spark.read.option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
        if schema is not None:
            by_name = {f.name: f.dataType for f in schema.fields}
            reader = reader.schema(T.StructType([T.StructField(n, by_name.get(n, T.StringType())) for n in names]))
        else:
            reader = reader.option("inferSchema", True)
        df = reader.csv(paths)
        # Reconstruct the relative path from the file name and its experiment folder.
        place = F.split(decoded_path(F.col("_metadata.file_path")), "/")
        exp, fname = F.element_at(place, -2), F.element_at(place, -1)
        df = df.select(
            exp.alias("experiment_id"),
            F.concat(F.lit(prefix + "/"), exp, F.lit("/"), fname).alias("file_path"),
            *[F.col(q(n)) for n in names],
        )
        parts.append(df)
    if not parts:
        raise ValueError("no CSV files to read")
    return union_relaxed(parts)


def decoded_path(path: Column) -> Column:
    """A file path as the file system spells it; Spark's metadata writes spaces and the like as %20."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_plate_maps(spark: SparkSession, root: str, experiments: DataFrame) -> DataFrame:
    """All plate maps of experiments that have one, with ``experiment_id`` added.

    Columns go by each file's own header, whatever its order. All are text but donor_id.
    """
    ids = [r["experiment_id"] for r in experiments.filter(F.col("conditions_file").isNotNull()).select("experiment_id").collect()]
    if not ids:
        return spark.createDataFrame([], "experiment_id string, well_id string")
    base = root.rstrip("/")
    maps = spark.read.text([f"{base}/{i}{CONDITIONS_SUFFIX}" for i in ids], wholetext=True)
    maps = maps.select(decoded_path(F.col("_metadata.file_path")).alias("path"), "value")
    headers = maps.select(F.regexp_extract("value", r"^\ufeff?([^\r\n]*)", 1).alias("header")).distinct().collect()
    names = list(dict.fromkeys(n for h in sorted(r["header"] for r in headers) for n in next(csv.reader([h]), [])))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, text in zip(batch["path"], batch["value"]):
                rows = pd.read_csv(io.StringIO(text.lstrip("\ufeff")), dtype=str, keep_default_na=False, na_values=[""]).reindex(columns=names)
                rows.insert(0, "experiment_id", path.rsplit("/", 1)[-1].removesuffix(CONDITIONS_SUFFIX))
                yield rows

    fields = ["experiment_id", *names]
    out = maps.mapInPandas(parse, T.StructType([T.StructField(n, T.StringType()) for n in fields]))
    return out.withColumn("donor_id", F.col("donor_id").try_cast("bigint")) if "donor_id" in names else out


def read_csv_files_relaxed(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files whose column types may differ (integer in one, text in another).

    Types are inferred per file, then widened across files (numbers to bigint or
    double, anything mixed with text to string) and the files are unioned by
    column name, with ``file_path`` kept.
    """
    frames = [
        spark.read.option("header", True).option("inferSchema", True).csv(p).withColumn("file_path", F.col("_metadata.file_path"))
        for p in paths
    ]
    return union_relaxed(frames)
