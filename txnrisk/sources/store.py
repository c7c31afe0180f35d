"""Keyed tables that grow by upsert, kept as immutable Parquet folders.

An upsert writes the new rows alone, as the next ``part``, so it costs what it brings.
Reading resolves the newest ``snapshot`` and all later parts to the preferred row per key.
Once the parts outweigh the snapshot, the next upsert writes all rows as a new one. Each row
is thus rewritten only when the table has doubled, and reading never costs more than about twice the table.

A folder counts once Spark has written its ``_SUCCESS`` marker. Readers never see a half-written
table, a failed run changes nothing, and running an upsert again with the same rows gives the same
table. A store has one writer at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FOLDER = re.compile(r"(snapshot|part)=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _folders(spark: SparkSession, root: str) -> list[tuple[int, str, str, bool]]:
    """Number, kind and path of the folders under ``root``, ascending, and whether they are complete."""
    fs, p, jvm = _fs(spark, root)
    found = []
    for status in fs.listStatus(p) if fs.exists(p) else []:
        m = _FOLDER.search(status.getPath().getName())
        if m:
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(m.group(2)), m.group(1), f"{root}/{m.group(0)}", done))
    return sorted(found)


def _current(spark: SparkSession, root: str) -> list[str]:
    """Paths of the newest complete snapshot, if any, and of the complete parts after it."""
    done = [(kind, path) for _, kind, path, complete in _folders(spark, root) if complete]
    last = max((i for i, (kind, _) in enumerate(done) if kind == "snapshot"), default=0)
    return [path for _, path in done[last:]]


def _bytes(spark: SparkSession, path: str) -> int:
    fs, p, _ = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def read_current(spark: SparkSession, root: str, key: list[str], prefer: list[str]) -> DataFrame | None:
    """The table as of now, one row per key, or None for an empty store."""
    paths = _current(spark, root)
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    return rows if len(paths) == 1 else latest(rows, key, prefer)


def latest(rows: DataFrame, key: list[str], prefer: list[str]) -> DataFrame:
    """Per key the row greatest in ``prefer``.

    One partial aggregation (``max`` of a struct led by the ``prefer`` columns), so a
    key repeated many times is combined map-side.
    """
    others = [c for c in rows.columns if c not in key and c not in prefer]
    best = rows.groupBy(*key).agg(F.max(F.struct(*prefer, *others)).alias("_b"))
    return best.select(*[F.col(c) if c in key else F.col(f"_b.{c}").alias(c) for c in rows.columns])


def upsert(spark: SparkSession, root: str, rows: DataFrame, key: list[str], prefer: list[str]) -> DataFrame:
    """Add ``rows`` to the store, which keeps per key the row greatest in ``prefer``; returns the table as of now."""
    paths = _current(spark, root)
    # a killed run may have left an incomplete folder: its number is not used again
    number = 1 + max((n for n, *_ in _folders(spark, root)), default=0)
    merge = not paths or sum(_bytes(spark, path) for path in paths[1:]) > _bytes(spark, paths[0])
    if merge and paths:
        rows = spark.read.parquet(*paths).select(*rows.columns).unionByName(rows)
    latest(rows, key, prefer).write.parquet(f"{root}/{'snapshot' if merge else 'part'}={number:010d}")
    return read_current(spark, root, key, prefer)
