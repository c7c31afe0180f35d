"""Jobs on a few made-up rows with known answers."""

import json

import numpy as np
import pytest
from txnrisk.plans import features, profile
from txnrisk.sources.tables import read_transactions


def requests(spark, folder, rows):
    spark.createDataFrame(rows, "request_id long, at string, body string").selectExpr(
        "request_id", "cast(at AS timestamp) AS received_at", "body").write.parquet(f"{folder}/score_requests.parquet")
    return str(folder)


def test_customer_features_with_label_codes(spark, sf0001):
    table = read_transactions(spark, sf0001).where("CustomerId IS NOT NULL").toPandas()
    by_customer = table.groupby("CustomerId")
    times = table.TransactionStartTime.dt
    commonest = lambda values: values.groupby(table.CustomerId).agg(lambda v: v.mode().min() if v.notna().any() else None)
    expected = {"Total_Amount": by_customer.Amount.sum(), "Transaction_Hour": commonest(times.hour), "Transaction_Day": commonest(times.day),
                "Transaction_Month": commonest(times.month)}
    for c in ("ProductCategory", "ChannelId"):
        names = commonest(table[c])
        codes = {name: i for i, name in enumerate(sorted(names.dropna().unique()))}
        expected[c] = names.map(lambda name: codes.get(name, len(codes)))
    wide = features.customer_features_label_encoded(spark, sf0001).toPandas().set_index("CustomerId")
    assert len(wide) == table.CustomerId.nunique() and len(wide.columns) == 10
    long = features.customer_feature_table(spark, sf0001).toPandas().pivot(index="CustomerId", columns="feature", values="value")
    for name, values in expected.items():
        values = values.astype(float)
        values = values.fillna(values.median())
        scaled = (values - values.mean()) / values.std(ddof=0)
        assert np.allclose(wide[name], scaled.reindex(wide.index), atol=1e-9), name
        if name in long:
            assert np.allclose(long[name], scaled.reindex(long.index), atol=1e-9), name
    slots = [c for c in long if c.startswith("ChannelId_")]
    assert slots and ((long[slots] > 0).sum(axis=1) <= 1).all()


def test_estimated_fences_lie_near_the_exact_ones(spark, sf0001):
    exact = {r.column_name: r for r in profile.outlier_summary(spark, sf0001).collect()}
    for r in profile.outlier_summary_approx(spark, sf0001).collect():
        assert r.outliers == pytest.approx(exact[r.column_name].outliers, rel=0.1, abs=5)


def test_the_full_profile_holds_every_report(spark, sf0001):
    found = profile.profile_transactions(spark, sf0001).collect()
    numbers = {(r.report, r.key, r.metric): r.value for r in found}
    assert len({r.report for r in found}) == 17
    for name, report, key in (("numeric_describe", profile.numeric_describe, "column_name"), ("outlier_summary", profile.outlier_summary, "column_name"),
                              ("business_rule_checks", profile.business_rule_checks, "rule"), ("weekday_counts", profile.weekday_counts, "weekday")):
        for r in report(spark, sf0001).collect():
            for metric, value in r.asDict().items():
                if isinstance(value, (int, float)) and metric != key:
                    assert numbers[name, str(r[key]), metric] == pytest.approx(value)
