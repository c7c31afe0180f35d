"""Ingest jobs for dropped CSV transaction files: batch ingest and file quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import ensure_checkpoint_dir, input_key, run_id, use_utc, workspace_path
from txnrisk.sources import drops, store
from txnrisk.sources.tables import read_txn_drops

STORE_KEY = ["TransactionId"]
STORE_PREFER = ["source_file", "source_line"]


def ingest_lines(spark: SparkSession, lines: DataFrame, store_dir: str, quarantine_dir: str) -> DataFrame:
    """Judge lines, quarantine rejects and bad headers, upsert the latest accepted copies.

    Returns the accepted transactions of these lines (one per TransactionId).
    Re-running on the same lines leaves the store's content unchanged.
    ``quarantine_dir`` must be a new folder.
    """
    judged = drops.judge_lines(lines)
    drops.rejected_lines(judged).union(drops.bad_headers(lines)).write.parquet(quarantine_dir)
    ensure_checkpoint_dir(spark)
    accepted = drops.accepted_transactions(judged).checkpoint()  # read twice below
    merged = store.upsert(spark, store_dir, accepted, STORE_KEY, STORE_PREFER)
    return merged.join(accepted.select("TransactionId"), "TransactionId", "left_semi")


def ingest_transaction_files(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parse dropped files into typed transactions and merge them into the store.

    Each input has one lasting store unless ``store_dir`` names another.
    """
    use_utc(spark)
    root = store_dir or workspace_path(spark, "ingest", input_key(tables_dir), "transaction_store")
    quarantine = workspace_path(spark, "ingest", input_key(tables_dir), "quarantine", run_id())
    return ingest_lines(spark, read_txn_drops(spark, tables_dir), root, quarantine)


def drop_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dropped file: lines accepted and rejected for each reason, and header check."""
    use_utc(spark)
    return drops.file_quality(read_txn_drops(spark, tables_dir))
