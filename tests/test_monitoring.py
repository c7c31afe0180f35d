"""Drift, backtests, scorecards and score reasons against plain computations."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators.calibration import calibrate
from txnrisk.operators.drift import drift_by_period
from txnrisk.operators.scoring import exact_auc, gains_table
from txnrisk.operators.velocity import look_back
from txnrisk.plans import monitoring
from txnrisk.sources.tables import read_transactions


def psi(now, before):
    """Population stability of two lists of bins."""
    shares = [Counter(now), Counter(before)]
    total = 0.0
    for b in set(now) | set(before):
        a, e = (max(s[b] / s.total(), 0.0001) for s in shares)
        total += (a - e) * math.log(a / e)
    return total


def test_drift_of_a_small_table(spark):
    rng = np.random.default_rng(1)
    # period (None: in no period), known, amount, kind; later periods bring new kinds, nulls and larger amounts
    rows = [(None if i % 50 == 0 else i % 3, bool(i % 4), None if i % 17 == 0 else float(round(rng.lognormal(i % 3))), f"kind {i % (5 + i % 3)}" if i % 11 else None)
            for i in range(2000)]
    rows += [(7, False, None, None)] * 3
    df = spark.createDataFrame([(*r, None) for r in rows], "p int, known boolean, amount double, kind string, empty double")
    found = {(r.period, r.feature): (r.rows, r.psi) for r in drift_by_period(df, F.col("p"), F.col("known"), ["amount", "empty"], ["kind"]).collect()}
    known = [r for r in rows if r[1]]
    edges = np.quantile([r[2] for r in known if r[2] is not None], np.arange(1, 10) / 10)
    bins = {"amount": lambda r: None if r[2] is None else int((edges < r[2]).sum()), "kind": lambda r: r[3], "empty": lambda r: None}
    assert set(found) == {(p, f) for p in (0, 1, 2, 7) for f in bins}
    for (period, feature), (n, value) in found.items():
        now = [r for r in rows if r[0] == period]
        assert n == len(now)
        assert value == pytest.approx(psi([bins[feature](r) for r in now], [bins[feature](r) for r in known]), abs=1e-12)


def transactions(spark, folder, n, months):
    """Made-up transactions of ``months`` months, in which PRV_1 has most of the fraud."""
    spark.range(n).selectExpr(
        "concat('T', id) AS TransactionId", "'B' AS BatchId", "'A' AS AccountId", "'S' AS SubscriptionId", "concat('CUS_', id % 60) AS CustomerId",
        "'KES' AS CurrencyCode", "404 AS CountryCode", "concat('PRV_', id % 5) AS ProviderId", "'PRD_1' AS ProductId",
        "if(id % 7 = 0, null, 'bills') AS ProductCategory", "concat('CHN-', id % 2) AS ChannelId", "id % 13 * 10.0D AS Amount", "id % 13 * 10.0D AS Value",
        "timestamp'2025-06-05 12:00:00' + make_interval(0, cast(floor(id / 300) AS int)) AS TransactionStartTime", "2 AS PricingStrategy",
        "cast(id % 300 >= 20 AND (id % 5 = 1 AND id % 3 = 0 OR id % 97 = 0) AS int) AS FraudResult").where(
            f"id < {300 * months}").write.parquet(f"{folder}/transactions.parquet")
    return str(folder)


def test_a_backtest_never_looks_ahead(spark, tmp_path):
    long = transactions(spark, tmp_path / "long", 1200, 4)
    found = sorted(monitoring.out_of_time_backtest(spark, long).collect())
    assert [(str(r.month), r.train_rows, r.test_rows) for r in found] == [("2025-07-01", 300, 300), ("2025-08-01", 600, 300), ("2025-09-01", 900, 300)]
    rows = read_transactions(spark, long).collect()
    for r in found:
        assert r.frauds == sum(t.FraudResult for t in rows if t.TransactionStartTime.month == r.month.month)
        assert r.roc_auc > 0.7 and r.expected_frauds == pytest.approx(r.frauds, rel=0.3)
    short = monitoring.out_of_time_backtest(spark, transactions(spark, tmp_path / "short", 900, 3)).collect()
    for a, b in zip(sorted(short), found):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-6)
    assert monitoring.out_of_time_backtest(spark, transactions(spark, tmp_path / "one", 300, 1)).count() == 0


def test_calibration_never_falls(spark):
    rng = np.random.default_rng(4)
    rows = [(v, float(s), int(rng.random() < s / 90)) for v in ("a", "b") for s in rng.integers(0, 60, 400)] + [("c", 1.0, 0)] * 3
    found = defaultdict(list)
    for r in calibrate(spark.createDataFrame(rows, "v string, s double, y int").repartition(3), "v", "s", "y").orderBy("v", "step").collect():
        found[r.v].append(r)
    for v, steps in found.items():
        assert [r.step for r in steps] == list(range(1, len(steps) + 1))
        assert all(a.calibrated < b.calibrated and a.score_to < b.score_from for a, b in zip(steps, steps[1:]))
        mine = [r for r in rows if r[0] == v]
        assert sum(r.rows for r in steps) == len(mine) and sum(r.hits for r in steps) == sum(r[2] for r in mine)
        scores = sorted({r[1] for r in mine})
        sums = {s: (sum(r[1] == s for r in mine), sum(r[2] for r in mine if r[1] == s)) for s in scores}
        for i, s in enumerate(scores):  # the least of the means up to any higher score, at the best start below
            share = lambda a, b: sum(sums[x][1] for x in scores[a:b]) / sum(sums[x][0] for x in scores[a:b])
            expected = max(min(share(a, b) for b in range(i + 1, len(scores) + 1)) for a in range(i + 1))
            step, = (r for r in steps if r.score_from <= s <= r.score_to)
            assert step.calibrated == pytest.approx(expected)


def test_who_stops_buying(spark, sf0001):
    found = monitoring.inactivity_forecast(spark, sf0001).collect()
    rows = [r for r in read_transactions(spark, sf0001).collect() if r.TransactionStartTime]
    now = max(r.TransactionStartTime for r in rows) + dt.timedelta(days=1)
    rows = [r for r in rows if r.CustomerId is not None]
    test = now - dt.timedelta(days=28)
    before, after = ({r.CustomerId for r in rows if (r.TransactionStartTime < test) == early} for early in (True, False))
    expected = {(test, c, int(c not in after)) for c in before} | {(now, c, None) for c in before | after}
    assert {(r.snapshot, r.CustomerId, r.went_quiet) for r in found} == expected and len(found) == len(expected)
    known = [r for r in found if r.went_quiet is not None]
    pairs = [(a.quiet_probability > b.quiet_probability) + (a.quiet_probability == b.quiet_probability) / 2
             for a in known if a.went_quiet for b in known if not b.went_quiet]
    assert all(0 <= r.quiet_probability <= 1 for r in found) and sum(pairs) > 0.6 * len(pairs)


def test_equal_scores_share_a_decile(spark):
    df = spark.createDataFrame([(0.9, 1)] * 15 + [(0.5, 0)] * 5 + [(0.4, 1)] * 60 + [(0.1, 0)] * 20, "p double, y int").withColumn("v", F.lit("a"))
    found = gains_table(df, "y", "p", ["v"]).orderBy("decile").collect()
    assert [(r.decile, r.rows, r.frauds) for r in found] == [(1, 15, 15), (2, 5, 0), (3, 60, 60), (9, 20, 0)]
    assert [r.fraud_capture for r in found] == [0.2, 0.2, 1, 1] and [r.separation for r in found] == pytest.approx([0.2, 0, 0.8, 0])
    only = gains_table(df.where("y = 0"), "y", "p", ["v"]).collect()
    assert {(r.fraud_capture, r.separation) for r in only} == {(None, None)}


@pytest.mark.parametrize("most_rows", [0, 100, 3_000])  # all customers, one and none are worked on by slots
def test_look_back_of_a_customer_with_a_third_of_all_rows(spark, most_rows):
    rng = np.random.default_rng(2)
    hour = 3_600_000_000
    times = rng.integers(0, 40 * hour, 1500) // 1000 * 1000
    times[::7] = times[::7] // hour * hour  # on the edge of a slot
    rows = [(i, "hot" if i % 3 == 0 else f"c{i % 200}", int(t), None if i % 31 == 0 else float(i % 9 - 3)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows + [(9000, None, 5, 1.0), (9001, "hot", None, 1.0)], "id int, c string, us long, amount double").selectExpr(
        "id", "c", "timestamp_micros(us) AS at", "amount")
    spans = {"1h": hour, "6h": 6 * hour}
    found = {r.id: r for r in look_back(df, "c", "at", "amount", spans, ["id"], most_rows=most_rows).collect()}
    assert len(found) == 1502 and set(found[9000][1:]) == set(found[9001][1:]) == {None}
    of = defaultdict(list)
    for row in rows:
        of[row[1]].append(row)
    for i, c, t, _ in rows:
        for name, span in spans.items():
            near = [r for r in of[c] if t - span <= r[2] < t]
            assert (found[i][f"count_{name}"], found[i][f"amount_{name}"]) == (len(near), sum(r[3] or 0 for r in near))
        last = max((r[2] for r in of[c] if r[2] < t), default=None)
        assert found[i].seconds_since_previous == (None if last is None else pytest.approx((t - last) / 1e6))
    with pytest.raises(ValueError, match="multiples"):
        look_back(df, "c", "at", "amount", {"x": 5}, ["id"])


def test_rows_of_ordinary_customers_move_once(spark):
    df = spark.range(600).selectExpr("id", "concat('c', id % 50) AS c", "timestamp_seconds(id * 900) AS at", "double(id) AS amount")
    found = look_back(df, "c", "at", "amount", {"24h": 86_400_000_000}, ["id"])
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("most_rows", [0, 3_000])
def test_look_back_keeps_repeated_rows_and_rows_without_customer_or_time(spark, most_rows):
    rows = [(1, "a", 10, 5.0), (1, "a", 10, 5.0), (2, "a", 20, None), (3, "a", None, 7.0), (3, "a", None, 7.0), (4, None, 15, 1.0), (4, None, 15, 1.0), (5, None, None, None)]
    df = spark.createDataFrame(rows, "id int, c string, s long, amount double").selectExpr("id", "c", "timestamp_seconds(s) AS at", "amount")
    found = look_back(df, "c", "at", "amount", {"1h": 3_600_000_000}, ["id"], most_rows=most_rows).collect()
    none = (None, None, None)
    assert sorted(tuple(r) for r in found if r.id < 3) == [(1, 0, 0.0, None), (1, 0, 0.0, None), (2, 2, 10.0, 10.0)]
    assert sorted(tuple(r) for r in found if r.id > 2) == [(3, *none), (3, *none), (4, *none), (4, *none), (5, *none)]
    assert look_back(df.limit(0), "c", "at", "amount", {"1h": 3_600_000_000}, ["id"], most_rows=most_rows).collect() == []
