"""Customer measures kept up to date from run to run, and segments over time."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import same_rows, spark_to_pandas
from txnrisk.operators.customers import rfm_features
from txnrisk.plans.ingest import ingest_transaction_files
from txnrisk.plans.refresh import refresh_customer_rfm
from txnrisk.schema import RFM_MEASURES
from txnrisk.sources.tables import read_transactions

MEASURES = ["CustomerId", *RFM_MEASURES]


def some_files(spark, tables, folder, files):
    """The tables in ``tables`` with only ``files`` of the dropped ones."""
    os.makedirs(folder)
    os.symlink(f"{tables}/transactions.parquet", f"{folder}/transactions.parquet")
    drops = spark.read.parquet(f"{tables}/txn_drops.parquet")
    drops.where(F.col("file_name").isin(files)).write.parquet(f"{folder}/txn_drops.parquet")
    return str(folder)


def test_refreshing_equals_starting_anew(spark, sf0001, tmp_path):
    history = read_transactions(spark, sf0001)
    new = ingest_transaction_files(spark, sf0001, str(tmp_path / "store")).select(*history.columns).cache()
    # 20 dropped transactions correct one of the history, under another customer's name
    moved = new.orderBy("TransactionId").limit(20).withColumns({"CustomerId": F.lit("CUS_moved"), "Amount": F.lit(1e6)}).cache()
    os.makedirs(tmp_path / "all")
    history.unionByName(moved).write.parquet(str(tmp_path / "all" / "transactions.parquet"))
    os.symlink(f"{sf0001}/txn_drops.parquet", tmp_path / "all" / "txn_drops.parquet")
    tables = str(tmp_path / "all")
    history = read_transactions(spark, tables)
    expected = spark_to_pandas(rfm_features(history.join(new, "TransactionId", "left_anti").unionByName(new)))

    once = refresh_customer_rfm(spark, tables, str(tmp_path / "state")).cache()
    assert once.where("CustomerId = 'CUS_moved'").collect()[0][1:7] == (0, 0, 0, 0, 0, 0)
    ok, why = same_rows(once.where("CustomerId != 'CUS_moved'").select(*MEASURES), expected)
    assert ok, why
    before = {r.CustomerId: (r.Frequency, r.Monetary) for r in rfm_features(history).collect()}
    counts = {r.CustomerId: r["count"] for r in new.groupBy("CustomerId").count().collect()}
    for r in once.collect():
        assert (r.Frequency_before, pytest.approx(r.Monetary_before)) == before.get(r.CustomerId, (0, 0.0))
        assert r.new_transactions == counts.get(r.CustomerId, 0)

    again = refresh_customer_rfm(spark, tables, str(tmp_path / "state"))
    ok, why = same_rows(again, spark_to_pandas(once))
    assert ok, why
    names = [r.file_name for r in spark.read.parquet(f"{sf0001}/txn_drops.parquet").select("file_name").distinct().orderBy("file_name").collect()]
    for turn, part in enumerate((names[1::2], names[::2])):  # the older of two copies of a transaction may come last
        found = refresh_customer_rfm(spark, some_files(spark, tables, tmp_path / f"part{turn}", part), str(tmp_path / "parts"))
    ok, why = same_rows(found.select(*MEASURES), spark_to_pandas(once))
    assert ok, why
