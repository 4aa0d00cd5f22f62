"""Generic table reads and writes with declared schemas, and replacements that survive a stop."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelab.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table by path with an explicit schema, columns in schema order.

    A year-partitioned folder puts the partition column last on read; selecting
    by name restores the declared order. A replacement of the table that a stop
    interrupted is finished first.
    """
    finish_replacement(spark, path)
    df = spark.read.format(fmt).schema(schema).load(path)
    return df.select(*schema.fieldNames())


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` with a save mode and optional partition columns."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table in a folder of tables stored as ``name.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known stored tables from a folder with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """:func:`read_table`, with no rows where nothing is stored at ``path``."""
    finish_replacement(spark, path)
    return read_table(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _located(spark: SparkSession, path: str):
    """The file system of ``path`` and the path on it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, jpath = _located(spark, path)
    return fs.exists(jpath)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _located(spark, source)
    dst = _located(spark, target)[1]
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"cannot move {source} to {target}")


def replace_table(df: DataFrame, path: str) -> str:
    """Store ``df`` at ``path`` once it is completely written.

    The new copy is written beside the old one. Then the moves that put it in place
    are noted in ``<path>.moves`` and made. A job that fails before the note leaves
    the old table whole; after it, the next read or write finishes the moves. The
    replaced copy is kept in the returned folder, ``<path>.old-<id>``, for its owner
    to delete. One job at a time may replace a table.
    """
    return _replace(df, path, [""], [])


def replace_partitions(df: DataFrame, path: str, column: str, values: Sequence, also: Sequence[tuple[str, str]] = ()) -> str:
    """Like :func:`replace_table`, for the partitions of ``path`` with these values of ``column`` only.

    ``also`` names complete folders and where to move them in the same step.
    """
    folders = [f"/{column}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values]
    return _replace(df, path, folders, [column], also)


def _replace(df: DataFrame, path: str, folders: Sequence[str], partition_by: Sequence[str], also: Sequence[tuple[str, str]] = ()) -> str:
    spark, path, mark = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    new, old, draft = f"{path}.new-{mark}", f"{path}.old-{mark}", f"{path}.draft-{mark}"
    write_table(df, new, partition_by=partition_by)
    moves = list(also)
    for folder in folders:
        moves += [(a + folder, b + folder) for a, b in ((path, old), (new, path)) if path_exists(spark, a + folder)]
    fs, jpath = _located(spark, draft)
    out = fs.create(jpath)
    out.write(bytearray(json.dumps({"moves": moves, "done": f"{old}/_moves"}).encode()))
    out.close()
    _move(spark, draft, f"{path}.moves/{mark}")
    finish_replacement(spark, path)
    return old


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Make the moves noted for ``path`` that are still due: those whose target is missing."""
    fs, notes = _located(spark, f"{path.rstrip('/')}.moves")
    if not fs.exists(notes):
        return
    for note in [status.getPath().toString() for status in fs.listStatus(notes)]:
        plan = json.loads(spark.read.text(note, wholetext=True).first()[0])
        for source, target in plan["moves"]:
            if not path_exists(spark, target):
                _move(spark, source, target)
        _move(spark, note, plan["done"])
