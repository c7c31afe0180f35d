"""Results that must not depend on the driver's time zone, file order, earlier crashes or table size."""

import json
import time

import pytest
from pyspark.sql import SparkSession

from txnrisk.operators.customers import rfm_features, rfm_month_end_history
from txnrisk.plans.ingest import ingest_lines
from txnrisk.schema import TRANSACTION_FIELDS
from txnrisk.sources import store
from txnrisk.streaming.jobs import score_request_stream


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_snapshots_do_not_follow_the_driver_clock(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    rows = spark.sql("""SELECT * FROM VALUES ('a', timestamp'2025-11-01 12:00:00Z', 5.0D), ('b', timestamp'2025-10-31 13:00:00Z', 1.0D),
                        ('b', timestamp'2025-09-30 23:30:00Z', 3.0D) AS t(CustomerId, TransactionStartTime, Amount)""")
    try:
        assert {r.CustomerId: (r.Recency, r.Monetary) for r in rfm_features(rows).collect()} == {"a": (1, 5.0), "b": (1, 4.0)}
        history = rfm_month_end_history(rows).selectExpr("unix_seconds(snapshot) AS at", "CustomerId", "Frequency").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    months = [1759276800, 1761955200, 1764547200]  # 2025-10-01, 11-01 and 12-01 in UTC
    assert sorted(map(tuple, history)) == [(months[0], "b", 1), (months[1], "b", 2), (months[2], "a", 1), (months[2], "b", 2)]


def request(number, pricing=2):
    """A scoring request made up for the tests."""
    features = {"ProductCategory": "bills", "ChannelId": "CHN-1", "Amount": 10 * number, "Value": 10 * number, "PricingStrategy": pricing}
    return json.dumps({"customer_id": f"CUS_{number}", "features": features})


def scorer(spark, folder):
    """Stored weights under which a request's amount alone decides."""
    spark.sql("""SELECT * FROM VALUES ('txn_risk', '1', '_intercept', null, 0.1D, null, null, null), ('txn_risk', '1', 'Amount', null, 0.01D, 0.0D, 1.0D, 0.0D)
                 AS t(model_name, model_version, feature, level, weight, center, scale, fill)""").write.parquet(f"{folder}/scorer_weights.parquet")


def versions(spark, *rows):
    return spark.createDataFrame(rows, "id int, version int, value string").coalesce(1)


def test_store_goes_on_after_a_killed_write(spark, tmp_path):
    root, how = str(tmp_path / "store"), (["id"], ["version"])
    store.upsert(spark, root, versions(spark, (1, 1, "a")), *how)
    (tmp_path / "store" / "snapshot=0000000002").mkdir()
    (tmp_path / "store" / "part=0000000003").mkdir()
    store.upsert(spark, root, versions(spark, (1, 1, "b")), *how)
    assert [r.value for r in store.read_current(spark, root, *how).collect()] == ["b"]


def test_a_small_upsert_writes_its_own_rows_only(spark, tmp_path):
    root, how = tmp_path / "store", (["id"], ["version"])
    assert store.read_current(spark, str(root), *how) is None
    expected = {i: (1, f"first {i}") for i in range(5000)}
    store.upsert(spark, str(root), versions(spark, *[(i, *row) for i, row in expected.items()]), *how)
    for turn in range(2, 40):  # later, earlier and repeated versions of some rows, and new ones
        batch = {i: (turn if i % 2 else 0, f"turn {turn}") for i in [*range(turn, 5000, 1000), 6000 + turn]}
        found = store.upsert(spark, str(root), versions(spark, *[(i, *row) for i, row in batch.items()]), *how)
        if turn == 2:
            part, = root.glob("part=*/*.parquet")
            assert spark.read.parquet(str(part)).count() == len(batch)
        expected |= {i: max(row, expected.get(i, row)) for i, row in batch.items()}
    assert {r.id: (r.version, r.value) for r in found.collect()} == expected
    assert len(list(root.glob("snapshot=*"))) <= 2


def test_bad_headers_are_quarantined(spark, tmp_path):
    data = "T{0},B,A,S,C,KES,404,P,P,x,CHN-1,5,5,2025-10-02T14:03:22Z,2,0"
    names = ",".join(n for n, _ in TRANSACTION_FIELDS)
    rows = [("a", 1, "\ufeff" + names + "\r"), ("a", 2, data.format(1)), ("b", 1, names.lower()), ("b", 2, data.format(2)), ("b", 3, "x,y")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    kept = ingest_lines(spark, lines, str(tmp_path / "store"), str(tmp_path / "quarantine"))
    assert sorted(r.TransactionId for r in kept.collect()) == ["T1", "T2"]
    bad = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted((r.file_name, r.line_no, r.reason) for r in bad) == [("b", 1, "header"), ("b", 3, "field_count")]


def labelled_input(tmp_path, name, amount):
    # twelve busy recent customers and four that went quiet
    rows = SparkSession.getActiveSession().range(100).selectExpr(
        "*", "if(id < 4, id, 4 + id % 12) AS who", f"{amount}D AS Amount",
        "timestamp'2025-09-01' - make_interval(0, 0, 0, if(id < 4, 80, id % 3)) AS TransactionStartTime")
    known = {"CustomerId": "concat('CUS_', who)", "TransactionId": "concat('T', id)", "Amount": "Amount", "TransactionStartTime": "TransactionStartTime"}
    rows.selectExpr(*[f"CAST({known.get(n, 'NULL')} AS {t.simpleString()}) AS {n}" for n, t in TRANSACTION_FIELDS]).write.parquet(
        str(tmp_path / name / "transactions.parquet"))
    return str(tmp_path / name)
