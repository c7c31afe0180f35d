"""Exact duplicates by a tree merge of digest runs.

Every input partition is reduced to a run of distinct digests, each with its
smallest document id and its number of rows. Runs then merge in rounds: in each
round the runs of ``FAN_IN`` neighbours become one, which covers several
doublings of a binomial merge tree at once. Every level keeps one row for a
digest, so a text that fills a third of the table is down to one row per run
before any of it moves, and the work of a level is dealt by digest.

Texts are equal when they are identical after every stretch of ASCII white
space is replaced by one space. Null counts as empty. A 256-bit digest is backed
by a second, unrelated hash, and both must agree at every level. Of equal texts the
smallest ``doc_id`` stays; a null id only where all are null. If its row is
repeated, one of the repeats stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN_IN = 64
RUNS = FAN_IN * FAN_IN
"""Input partitions share this many runs; two rounds merge them into one."""


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digests(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", normalised(F.col("text")).alias("normalised"))
    return texts.select("doc_id", F.sha2("normalised", 256).alias("text_sha256"), F.xxhash64("normalised").alias("second_hash"))


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per digest: ``keep_id`` and ``group_size``."""
    key = ["run", "text_sha256", "second_hash"]
    runs = digests.withColumn("run", F.spark_partition_id() % RUNS)
    runs = runs.groupBy(key).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    width = RUNS
    while width > 1:
        width //= FAN_IN
        runs = runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
        runs = runs.groupBy(key).agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return runs.drop("run")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row."""
    digests = _digests(docs)
    repeats = Window.partitionBy("text_sha256", "doc_id").orderBy("second_hash")
    numbered = digests.withColumn("repeat", F.row_number().over(repeats))
    return numbered.join(merge_runs(digests), ["text_sha256", "second_hash"]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, whatever their names."""
    keep = merge_runs(_digests(docs)).select(F.col("text_sha256").alias("keep_digest"), "keep_id")
    marked = docs.select(F.struct("*").alias("row"), "doc_id", F.sha2(normalised(F.col("text")), 256).alias("digest"))
    kept = marked.join(keep, (F.col("digest") == F.col("keep_digest")) & F.col("doc_id").eqNullSafe(F.col("keep_id")), "left_semi")
    repeats = Window.partitionBy("digest", "doc_id").orderBy("digest")
    return kept.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").select("row.*")
