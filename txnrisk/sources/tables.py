"""Typed readers for the input tables.

Every reader is lazy: it declares the scan and the casts, so Catalyst prunes
unused columns and pushes filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.schema import TRANSACTION_FIELDS
from txnrisk.sources.drops import NUMBER_TEXT
from txnrisk.sources.outputs import CSV_OPTIONS
from txnrisk.sources.store import exists


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<name>.parquet``, or the headed text file or folder ``<name>.csv`` where there is no such table."""
    path, csv = table_path(tables_dir, name), f"{tables_dir.rstrip('/')}/{name}.csv"
    if not exists(spark, path) and exists(spark, csv):
        return spark.read.options(**CSV_OPTIONS).csv(csv)
    return spark.read.parquet(path)


def read_any_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV table of any columns. Empty fields and ``NA`` are missing; a column
    is numeric when all its other fields are numbers, else text."""
    rows = spark.read.options(**CSV_OPTIONS).csv(path)
    rows = rows.select(*[F.when(~F.col(f"`{c}`").isin("", "NA"), F.col(f"`{c}`")).alias(c) for c in rows.columns])

    def is_number(c: str) -> Column:
        return F.col(f"`{c}`").rlike(NUMBER_TEXT) & (F.abs(F.col(f"`{c}`").try_cast("double")) < float("inf"))

    other = rows.agg(*[F.count_if(~is_number(c)).alias(c) for c in rows.columns]).first()
    return rows.select(*[F.col(f"`{c}`").cast("string" if n else "double").alias(c) for c, n in zip(rows.columns, other)])


def fingerprint(rows: DataFrame) -> str:
    """A short key of what ``rows`` holds, whatever their order."""
    hashed = F.xxhash64(*rows.columns).cast("decimal(20,0)")
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hashed), F.lit(0)).alias("total")).first()
    return f"{found['n']}:{found['total']}"


def conform_transactions(df: DataFrame) -> DataFrame:
    """Cast a frame to the 16-column transaction schema, in table order.

    Doubles have NaN turned into NULL so aggregates skip them the way missing
    values are skipped; timestamps become instants (``timestamp``).
    """
    cols = []
    for name, dtype in TRANSACTION_FIELDS:
        c = F.col(name).cast(dtype)
        if isinstance(dtype, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(name))
    return df.select(*cols)


def read_transactions(spark: SparkSession, tables_dir: str, name: str = "transactions") -> DataFrame:
    """The transaction table, typed."""
    return conform_transactions(read_table(spark, tables_dir, name))


def read_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests as received: ``request_id``, ``received_at``, ``body``."""
    df = read_table(spark, tables_dir, "score_requests")
    return df.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        F.col("body").cast("string").alias("body"),
    )


def read_scorer_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fitted risk scorer exported as one row per coefficient."""
    df = read_table(spark, tables_dir, "scorer_weights")
    return df.select(
        F.col("model_name").cast("string"),
        F.col("model_version").cast("string"),
        F.col("feature").cast("string"),
        F.col("level").cast("string"),
        F.col("weight").cast("double"),
        F.col("center").cast("double"),
        F.col("scale").cast("double"),
        F.col("fill").cast("double"),
    )


def read_txn_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of dropped CSV files: ``file_name``, ``line_no``, ``line``."""
    df = read_table(spark, tables_dir, "txn_drops")
    return df.select(
        F.col("file_name").cast("string"),
        F.col("line_no").cast("int"),
        F.col("line").cast("string"),
    )
