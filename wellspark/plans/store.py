"""The stored cells table: parquet partitioned by experiment_id.

Commit rule: an experiment counts as stored only when its partition folder
holds a ``_committed`` marker. Partitions are written with dynamic partition
overwrite, so a job replaces exactly the partitions it writes and leaves all
others byte-for-byte; markers are written after the job commit. A run that
stops half-way leaves at most unmarked partitions, which the next run treats
as not stored and replaces. An append puts an ``_appending-`` marker beside the
rows it adds to and takes it away when all of them have landed; one that is left
tells the next run to write that experiment anew. Names starting with ``_`` are
ignored by readers.

Experiments may be stained differently and so hold different columns. Each
partition therefore keeps a record of its columns and types, and
:func:`read_experiments` compares these records before any row is read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspark.functions.names import q

PARTITION_COLUMN = "experiment_id"
COMMIT_MARKER = "_committed"
APPEND_MARKER = "_appending-"
SCHEMA_RECORD = "_schema"
#: Small files written at once; each one mostly waits for the file system.
WRITERS = 16


class SchemaMismatch(ValueError):
    """Stored experiments don't hold the columns that are asked for."""


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    p = _jvm(spark).org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def partition_path(spark: SparkSession, store: str, experiment_id: str) -> str:
    utils = _jvm(spark).org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{store.rstrip('/')}/{PARTITION_COLUMN}={utils.escapePathName(experiment_id)}"


def _files_of(spark: SparkSession, store: str, experiment_ids: Iterable[str], name: str):
    """The store's file system and, per experiment, its partition's folder and the file ``name`` in it.

    Java classes are looked up once, not per experiment: each lookup is several calls to the JVM.
    """
    fs, root = _fs(spark, store)
    path, escape = _jvm(spark).org.apache.hadoop.fs.Path, _jvm(spark).org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    folders = [path(root, f"{PARTITION_COLUMN}={escape(e)}") for e in experiment_ids]
    return fs, [(folder, path(folder, name)) for folder in folders]


def _at_once(write: Callable, files: Iterable[tuple]) -> None:
    """``write(folder, file)`` for many small files, several at a time."""
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(lambda f: write(*f), files))


def committed_experiments(spark: SparkSession, store: str) -> list[str]:
    """Experiments whose partition carries the commit marker (one listing of the store)."""
    jvm = _jvm(spark)
    fs, root = _fs(spark, store)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    markers = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, f"{PARTITION_COLUMN}=*/{COMMIT_MARKER}")) or []
    return sorted(unescape(m.getPath().getParent().getName()[len(PARTITION_COLUMN) + 1 :]) for m in markers)


def interrupted_experiments(spark: SparkSession, store: str) -> list[str]:
    """Experiments that a stopped merge or append left with part of their rows."""
    jvm = _jvm(spark)
    fs, root = _fs(spark, store)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    named = lambda path: unescape(path.getName()[len(PARTITION_COLUMN) + 1 :])
    folders = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, f"{PARTITION_COLUMN}=*")) or []
    markers = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, f"{PARTITION_COLUMN}=*/{APPEND_MARKER}*")) or []
    uncommitted = {named(f.getPath()) for f in folders} - set(committed_experiments(spark, store))
    return sorted(uncommitted | {named(m.getPath().getParent()) for m in markers})


def mark_committed(spark: SparkSession, store: str, experiment_ids: Iterable[str]) -> None:
    fs, markers = _files_of(spark, store, experiment_ids, COMMIT_MARKER)

    def mark(folder, marker) -> None:
        if fs.exists(folder) and not fs.exists(marker):
            fs.create(marker, True).close()

    _at_once(mark, markers)


def record_schema(spark: SparkSession, store: str, experiment_ids: Iterable[str], schema: T.StructType) -> None:
    """Keep the columns and types that the experiments are stored with beside their rows."""
    content = T.StructType([f for f in schema.fields if f.name != PARTITION_COLUMN]).json().encode()
    fs, records = _files_of(spark, store, experiment_ids, SCHEMA_RECORD)

    def keep(folder, path) -> None:
        if fs.exists(folder):
            record = fs.create(path, True)
            record.write(bytearray(content))
            record.close()

    _at_once(keep, records)


def stored_schemas(spark: SparkSession, store: str) -> dict[str, T.StructType]:
    """The recorded columns of every committed experiment; where no record is left, those of its files."""
    jvm, found = _jvm(spark), {}
    for e in committed_experiments(spark, store):
        folder = partition_path(spark, store, e)
        fs, p = _fs(spark, f"{folder}/{SCHEMA_RECORD}")
        if fs.exists(p):
            stream = fs.open(p)
            found[e] = T.StructType.fromJson(json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
            stream.close()
        else:
            found[e] = spark.read.parquet(folder).schema
    return found


def merged_schema(schemas: dict[str, T.StructType]) -> T.StructType:
    """All columns of the experiments, in the order of the one with most columns, others by name behind."""
    widest = sorted(schemas, key=lambda e: (-len(schemas[e]), e))
    columns = {f.name: f for f in schemas[widest[0]].fields} if widest else {}
    others = {f.name: f for e in widest for f in schemas[e].fields if f.name not in columns}
    return T.StructType([T.StructField(PARTITION_COLUMN, T.StringType()), *columns.values(), *[others[n] for n in sorted(others)]])


def missing_columns(spark: SparkSession, schemas: dict[str, T.StructType], wanted: T.StructType) -> DataFrame:
    """(experiment_id, column_name, wanted_type, stored_type) for each column that an experiment lacks or holds with another type."""
    rows = []
    for e, schema in schemas.items():
        held = {f.name: f.dataType.simpleString() for f in schema.fields}
        for f in wanted.fields:
            if f.name != PARTITION_COLUMN and held.get(f.name) != f.dataType.simpleString():
                rows.append((e, f.name, f.dataType.simpleString(), held.get(f.name)))
    return spark.createDataFrame(rows, "experiment_id string, column_name string, wanted_type string, stored_type string")


def read_experiments(spark: SparkSession, store: str, wanted: T.StructType | None = None, strict: bool = False) -> DataFrame:
    """All committed experiments as one table with the columns of ``wanted``, or of all experiments together.

    Columns are matched by name; one that an experiment doesn't hold is null there.
    With ``strict`` such a column is an error, and so is a column stored with
    another type in any case. Both are raised before any row is read.
    """
    schemas = stored_schemas(spark, store)
    wanted = wanted or merged_schema(schemas)
    faults = [r for r in missing_columns(spark, schemas, wanted).collect() if strict or r["stored_type"] is not None]
    if faults:
        by_experiment: dict[str, list[str]] = {}
        for r in faults:
            by_experiment.setdefault(r["experiment_id"], []).append(r["column_name"] + (f" ({r['stored_type']})" if r["stored_type"] else ""))
        raise SchemaMismatch("stored columns differ: " + "; ".join(f"{e}: {', '.join(c)}" for e, c in sorted(by_experiment.items())))
    return read_store(spark, store, wanted)


def _plain_numbers(schema: T.StructType) -> dict[str, str]:
    """Write options that keep fractions out of dictionaries: measured values hardly repeat, so looking them up only takes time."""
    return {f"parquet.enable.dictionary#{f.name}": "false" for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}


def write_experiments(cells: DataFrame, store: str, experiment_ids: list[str]) -> None:
    """Write (or replace) the partitions of ``experiment_ids`` and mark them committed.

    Rows are clustered by experiment before the write so each task writes few
    partitions. The rebalance hint lets AQE split a hot experiment over several
    tasks and merge small ones, so no experiment is written by a single task.
    """
    if not experiment_ids:
        return
    spark = cells.sparkSession
    rows = cells.filter(F.col(PARTITION_COLUMN).isin(experiment_ids))
    (
        rows.hint("rebalance", PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 1_000_000)
        .options(**_plain_numbers(cells.schema))
        .partitionBy(PARTITION_COLUMN)
        .parquet(store)
    )
    record_schema(spark, store, experiment_ids, cells.schema)
    mark_committed(spark, store, experiment_ids)


def append_rows(cells: DataFrame, store: str) -> list[str]:
    """Append rows to their experiments' partitions; returns the experiments touched.

    If the append stops half-way, :func:`interrupted_experiments` names them.
    """
    spark = cells.sparkSession
    touched = [r[0] for r in cells.select(PARTITION_COLUMN).distinct().collect()]
    if not touched:
        return []
    fs, markers = _files_of(spark, store, touched, APPEND_MARKER + uuid.uuid4().hex)
    _at_once(lambda _, marker: fs.create(marker, False).close(), markers)
    cells.hint("rebalance", PARTITION_COLUMN).write.mode("append").options(**_plain_numbers(cells.schema)).partitionBy(PARTITION_COLUMN).parquet(store)
    mark_committed(spark, store, touched)
    _at_once(lambda _, marker: fs.delete(marker, False), markers)
    return touched


def read_store(spark: SparkSession, store: str, schema: T.StructType, committed_only: bool = True) -> DataFrame:
    """Stored cells with ``schema``'s column order; only committed experiments by default.

    The experiment filter prunes partitions, so uncommitted folders are never read.
    """
    file_schema = T.StructType([f for f in schema.fields if f.name != PARTITION_COLUMN] + [T.StructField(PARTITION_COLUMN, T.StringType())])
    fs, root = _fs(spark, store)
    if not fs.exists(root):
        return spark.createDataFrame([], file_schema).select(*[F.col(q(f.name)) for f in schema.fields])
    df = spark.read.schema(file_schema).parquet(store)
    if committed_only:
        ids = committed_experiments(spark, store)
        df = df.filter(F.col(PARTITION_COLUMN).isin(ids)) if ids else df.limit(0)
    return df.select(*[F.col(q(f.name)) for f in schema.fields])
