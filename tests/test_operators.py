"""Operators on small hand-built tables with known answers, odd rows included."""

import datetime as dt
import math
from functools import partial

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from txnrisk.operators import customers as cust
from txnrisk.operators import encoders as enc
from txnrisk.operators import profile as prof
from txnrisk.operators import scoring as sc
from txnrisk.operators.ranking import exact_quantiles, quantiles_wide, rank_within, value_counts

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_exact_quantiles_match_numpy_with_a_hot_key(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", float(v)) for v in rng.integers(0, 500, 3000)]
    rows += [(f"k{i % 40}", float(v)) for i, v in enumerate(rng.normal(0, 100, 800).round(1))]
    rows += [("hot", None), ("solo", 5.0), (None, 1.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    expected = {(k, q, p): float(np.quantile(vals, p)) for k, vals in groups.items() for q, p in enumerate(probs)}
    for most_values in (100, 1000):  # one group has more than 100 distinct values
        got = {(r.k, r.q, r.p): r.quantile for r in exact_quantiles(df, ["k"], "v", probs, 6, most_values).collect()}
        assert got == pytest.approx(expected, rel=1e-12, abs=1e-9)


def test_median_and_quartiles_of_1_2_3_10(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = quantiles_wide(df.withColumn("g", F.lit(1)), ["g"], "x", {"q1": 0.25, "med": 0.5, "q3": 0.75}).first()
    assert (r.q1, r.med, r.q3) == (1.75, 2.5, 4.75)


def test_rank_within_counts_rows_before(spark):
    df = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 3)], "k string, v int")
    r = {(x.k, x.v): (x._before, x._total) for x in rank_within(df, ["k"], ["v"], num_partitions=5).collect()}
    assert r[("a", 0)] == (0, 50) and r[("a", 49)] == (49, 50) and r[("b", 3)] == (0, 1)


def x1(spark):
    return spark.createDataFrame([
        ("a", ts(2024, 3, 1, 23), 10.0),
        ("a", ts(2024, 3, 1, 8), -4.0),
        ("b", ts(2024, 3, 2, 0, 30), None),
        ("c", None, 7.0),
        (None, ts(2024, 3, 3, 1), 99.0),
    ], "CustomerId string, TransactionStartTime timestamp, Amount double")


def test_rfm_uses_elapsed_days_and_null_rules(spark):
    got = {r.CustomerId: r for r in cust.rfm_features(x1(spark)).collect()}
    assert set(got) == {"a", "b", "c"}
    a, b, c = got["a"], got["b"], got["c"]
    assert (a.Recency, a.Frequency, a.Monetary, a.MedianAmt, a.AvgAmt) == (2, 2, 6.0, 3.0, 3.0)
    assert math.isclose(a.StdAmt, 9.899495, rel_tol=1e-6)
    assert (b.Recency, b.Frequency, b.Monetary, b.MedianAmt, b.AvgAmt, b.StdAmt) == (2, 1, 0.0, 0.0, 0.0, 0.0)
    assert (c.Recency, c.Frequency, c.Monetary, c.StdAmt) == (0, 1, 7.0, 0.0)


def test_rfm_at_snapshot_can_be_negative(spark):
    got = {r.CustomerId: r.Recency for r in cust.rfm_at_snapshot(x1(spark), ts(2024, 3, 1, 11)).collect()}
    assert got["a"] == -1


def test_customer_amounts_count_non_null_amounts(spark):
    got = {r.CustomerId: r for r in cust.customer_amounts(x1(spark)).collect()}
    assert got["a"].Transaction_Count == 2 and got["b"].Transaction_Count == 0 and got["b"].Total_Amount == 0.0


def test_stats_fixture(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0), (10.0, 1.0), (None, 1.0)], "x double, k double")
    d = {r.column_name: r for r in prof.numeric_describe(df, ["x", "k"]).collect()}
    assert (d["x"]["count"], d["x"].mean, d["x"].q25, d["x"].q50, d["x"].q75) == (4, 4.0, 1.75, 2.5, 4.75)
    assert math.isclose(d["x"].std, 4.082483, rel_tol=1e-6)
    s = {r.column_name: r for r in prof.shape_stats(df, ["x", "k"]).collect()}
    assert math.isclose(s["x"].skewness, 1.018234, rel_tol=1e-5)
    assert math.isclose(s["x"].kurtosis, -0.7696, rel_tol=1e-3)
    assert s["k"].skewness is None
    o = {r.column_name: r for r in prof.outlier_summary(df, ["x", "k"]).collect()}
    assert (o["x"].lower, o["x"].upper, o["x"].outliers, o["x"].outlier_pct) == (-2.75, 9.25, 1, 20.0)
    b = {r.column_name: r for r in prof.box_stats(df, ["x"]).collect()}
    assert (b["x"].whisker_low, b["x"].whisker_high, b["x"].fliers) == (1.0, 4.75, 1)
    h = prof.histogram(df, ["k"]).where(F.col("count") > 0).collect()
    assert [(r.bin, r["count"]) for r in h] == [(25, 5)]
    c = {(r.col_a, r.col_b): r.r for r in prof.correlation_matrix(df, ["x", "k"]).collect()}
    assert c[("x", "k")] is None and c[("x", "x")] == 1.0


def x3(spark):
    rows = [("a", 1)] * 3 + [("a", 0)] + [("b", 1)] + [("b", 0)] * 3 + [("c", 0)] * 2
    return spark.createDataFrame(rows, "level string, target int")


def test_woe_and_information_value(spark):
    t = enc.woe_table(x3(spark), ["level"], "target")
    w = {r.level: r.woe for r in t.collect()}
    assert math.isclose(w["a"], 1.504077, rel_tol=1e-6) and math.isclose(w["b"], -0.693147, rel_tol=1e-6)
    assert w["c"] == 0.0
    iv = enc.information_value(t).first().iv
    assert math.isclose(iv, 1.050665, rel_tol=1e-6)
    model = enc.WoeEncoder(inputCols=["level"], labelCol="target").fit(x3(spark))
    unseen = spark.createDataFrame([("z", 0)], "level string, target int")
    assert model.transform(unseen).first().level_woe == 0.0


def test_one_hot_label_codes_and_mode(spark):
    df = x3(spark)
    oh = enc.OneHotLevels(inputCols=["level"]).fit(df)
    probe = spark.createDataFrame([("a",), ("c",), ("z",), (None,)], "level string")
    assert [r.level_onehot for r in oh.transform(probe).collect()] == [
        [1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]
    li = enc.LevelIndexer(inputCols=["level"]).fit(df)
    assert [r.level_code for r in li.transform(probe.limit(2)).collect()] == [0, 2]
    with pytest.raises(Exception):
        li.transform(spark.createDataFrame([("z",)], "level string")).collect()
    nulls = enc.LevelIndexer(inputCols=["level"]).fit(df.union(spark.createDataFrame([(None, 0)], df.schema)))
    assert [r.level_code for r in nulls.transform(probe.where("level IS NULL")).collect()] == [3]
    mode = enc.fit_modes(df, ["level"]).first()
    assert (mode.mode, mode.mode_count) == ("a", 4)


def test_encoders_take_any_number_of_levels_and_reload(spark, tmp_path):
    df = spark.range(30_000).selectExpr("printf('v%05d', id) AS level", "cast(id % 2 AS int) AS target")
    encoders = Pipeline(stages=[enc.LevelIndexer(inputCols=["level"]), enc.WoeEncoder(inputCols=["level"], labelCol="target"),
                                enc.OneHotLevels(inputCols=["level"])])
    encoders.fit(df).save(str(tmp_path / "encoders"))
    loaded = PipelineModel.load(str(tmp_path / "encoders"))
    got = loaded.transform(df.where("level = 'v12345'")).first()
    assert (got.level_code, got.level_woe, len(got.level_onehot), got.level_onehot.index(1.0)) == (12345, 0.0, 30_000, 12345)


def test_median_imputer_and_scaler(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    filled = enc.MedianImputer(inputCols=["x"]).fit(df).transform(df)
    assert sorted(r.x for r in filled.collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]
    const = spark.createDataFrame([(4.0,), (4.0,)], "k double")
    assert [r.k for r in enc.PopulationScaler(inputCols=["k"]).fit(const).transform(const).collect()] == [0.0, 0.0]


def test_metrics_thresholds_and_credit_score(spark):
    df = spark.createDataFrame([(0, 0.25), (0, 0.5), (1, 0.5), (0, 0.7), (1, 0.9)], "label int, p double")
    p = F.col("p")
    scored = df.select("label", "p", sc.predicted_class(p).alias("c"), sc.risk_category(p).alias("cat"),
                       sc.credit_score(p).alias("score"))
    rows = scored.orderBy("p", "label").collect()
    assert [(r.c, r.cat, r.score) for r in rows] == [
        (0, "low", 713), (0, "high", 575), (0, "high", 575), (1, "high", 465), (1, "high", 355)]
    m = sc.confusion_metrics(scored, "label", "c").first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (0.6, 0.5, 0.5, 0.5)
    assert sc.exact_auc(df, "label", "p").first().auc == 0.75


def test_value_counts_deal_ids_to_more_tasks_and_send_common_values_once(spark):
    rows = spark.range(0, 20_000, 1, 2).select(F.concat(F.lit("T"), "id").alias("id"), F.when(F.col("id") % 10 > 0, "KES").alias("currency"))
    counts = value_counts(rows, ["id", "currency"], pairs_per_task=1_000)
    assert counts.where("column_name = 'currency'").collect() == [("currency", 1, "KES", 18_000)]
    assert counts.where("column_name = 'id' AND count = 1 AND position = 0").count() == 20_000
    sizes = [r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 40 and max(sizes) < 1_000


def test_modes_are_the_same_from_many_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(enc, "value_counts", partial(value_counts, pairs_per_task=1))
    rows = spark.createDataFrame([("b", None), ("a", "x"), ("b", "x"), ("a", None), (None, "y")], "k string, v string")
    assert sorted(enc.fit_modes(rows, ["k", "v"]).collect()) == [("k", "a", 2, 1), ("v", "x", 2, 2)]


def test_full_rows_are_counted_in_tasks_of_bounded_size(spark):
    df = spark.range(6_000).selectExpr("if(id < 2000, 'copy', concat('T', id)) AS id", "if(id < 2000, null, 0.5D * id) AS amount", "timestamp_seconds(if(id < 2000, 1, id)) AS at")
    counts = prof.row_occurrences(df, rows_per_task=100)
    assert counts.dtypes == [*df.dtypes, ("occurrences", "bigint")]
    assert counts.where("occurrences > 1").collect() == [("copy", None, dt.datetime.fromtimestamp(1), 2_000)]
    sizes = [r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4_001 and len(sizes) == 60 and max(sizes) < 200
    zeros = spark.createDataFrame([(0.0,), (-0.0,), (None,), (None,)], "x double")
    assert sorted(r.occurrences for r in prof.row_occurrences(zeros).collect()) == [2, 2]


def test_commonest_values_of_a_key_move_once(spark):
    rows = [("a", 9, "x"), ("a", 10, "x"), ("a", 9, None), ("a", 10, "Y"), ("a", None, "Y"), ("b", None, None), ("b", None, None), (None, 3, "z")]
    df = spark.createDataFrame(rows, "k string, n int, t string").repartition(3)
    found = cust.commonest_of(df, "k", {"number": F.col("n")}, {"text": F.col("t")})
    assert found.dtypes == [("k", "string"), ("number", "int"), ("text", "string")]
    assert {tuple(r) for r in found.collect()} == {("a", 9, "Y"), ("b", None, None), (None, 3, "z")}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1


def test_repeated_ids_are_found_without_moving_whole_rows(spark, monkeypatch):
    rows = [("a", "x", None, 0.0), ("a", None, "x", 0.0), ("a", "x", None, -0.0), ("b", "x", "y", 1.0), ("b", "x", "y", 1.0), ("c", "x", "y", 1.0),
            (None, None, None, None), (None, None, None, None), (None, None, None, 2.0), ("d", None, None, 1.0), ("D", None, None, 1.0)]
    df = spark.createDataFrame(rows, "id string, s string, t string, amount double")
    moved = []

    def seen(frame, *args, **options):
        moved.extend(frame.dtypes)
        return count_rows(frame, *args, **options)

    count_rows = prof.row_occurrences
    monkeypatch.setattr(prof, "row_occurrences", seen)
    assert {tuple(r) for r in prof.repeated_ids(df, "id").collect()} == {("a", 3, 2), ("b", 2, 1), (None, 3, 2)}
    assert [kind for _, kind in moved] == ["string", "bigint", "int"]
    assert prof.repeated_ids(df.limit(0), "id").collect() == []
