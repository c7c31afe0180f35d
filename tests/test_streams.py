"""Streaming jobs give the batch jobs' results on the same input."""

import os

from tests.frames import same_rows, spark_to_pandas
from txnrisk.plans import ingest, profile
from txnrisk.streaming import jobs as streams


def test_file_stream_equals_batch_ingest(spark, sf0001):
    batch = spark_to_pandas(ingest.ingest_transaction_files(spark, sf0001))
    ok, why = same_rows(streams.transaction_file_stream(spark, sf0001), batch)
    assert ok, why


def test_rerunning_ingest_on_the_same_store_changes_nothing(spark, sf0001, tmp_path):
    store_dir = os.path.join(str(tmp_path), "store")
    first = spark_to_pandas(ingest.ingest_transaction_files(spark, sf0001, store_dir=store_dir))
    ok, why = same_rows(ingest.ingest_transaction_files(spark, sf0001, store_dir=store_dir), first)
    assert ok, why


def test_streams_of_many_files_equal_one_batch(spark, sf0001, tmp_path):
    for table in ("txn_drops", "transactions"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(4).write.parquet(str(tmp_path / f"{table}.parquet"))
    batch = spark_to_pandas(ingest.ingest_transaction_files(spark, sf0001))
    ok, why = same_rows(streams.transaction_file_stream(spark, str(tmp_path), max_files=1), batch)
    assert ok, why
    work = str(tmp_path / "work")
    days = streams.daily_activity_stream(spark, str(tmp_path), work_dir=work, max_files=1)
    ok, why = same_rows(days.select("day", "rows"), spark_to_pandas(
        profile.daily_counts(spark, sf0001).toDF("day", "rows").where("rows > 0 AND day IS NOT NULL")))
    assert ok, why
    updates = spark.read.parquet(f"{work}/updates")  # the last update of a day is its final state
    final = updates.groupBy("day").agg({"batch_id": "max"}).toDF("day", "batch_id").join(updates, ["day", "batch_id"])
    ok, why = same_rows(final.select("day", "rows", "amount", "customers"), spark_to_pandas(days))
    assert ok, why
