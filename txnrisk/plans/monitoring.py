"""Jobs that watch the inputs and the quality of models over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import timeparts as tp
from txnrisk.operators import models as mdl
from txnrisk.operators.calibration import calibrate
from txnrisk.operators.customers import rfm_measures
from txnrisk.operators.drift import drift_by_period
from txnrisk.operators.scoring import exact_auc
from txnrisk.plans.features import feature_matrix_pipeline
from txnrisk.plans.ingest import ingest_transaction_files
from txnrisk.plans.models import RISK_CATEGORICAL, RISK_NUMERIC, with_time_inputs
from txnrisk.plans.scoring import scored_by_every_version
from txnrisk.schema import CUSTOMER_ID, MATRIX_CATEGORICAL, MATRIX_NUMERIC, RFM_MEASURES, TARGET, TIME, TRANSACTION_COLUMNS
from txnrisk.session import ensure_checkpoint_dir, new_output, use_utc
from txnrisk.sources.tables import read_transactions


QUIET_DAYS = 28
FORECAST_SCHEMA = "snapshot timestamp, CustomerId string, went_quiet int, quiet_probability double"


def feature_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability of every input of the risk model, per week and against the training table.

    Watched are the transactions and what the dropped files bring.
    """
    use_utc(spark)
    trained = read_transactions(spark, tables_dir).withColumn("known", F.lit(True))
    arrived = ingest_transaction_files(spark, tables_dir).select(*TRANSACTION_COLUMNS).withColumn("known", F.lit(False))
    rows = with_time_inputs(trained.unionByName(arrived).where(F.col(CUSTOMER_ID).isNotNull()))
    drift = drift_by_period(rows, tp.week_start(TIME), F.col("known"), RISK_NUMERIC, RISK_CATEGORICAL)
    return drift.withColumnRenamed("period", "week_start")


def scorer_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud rate that each range of a stored scorer's probability stands for, per version; saved for look-ups."""
    use_utc(spark)
    scored = scored_by_every_version(spark, tables_dir).select(
        "model_version", F.round("risk_probability", 9).alias("score"), F.coalesce((F.col(TARGET) == 1).cast("int"), F.lit(0)).alias("fraud"))
    path = new_output(spark, tables_dir, "scoring", "calibration")
    calibrate(scored, "model_version", "score", "fraud").withColumnsRenamed({"hits": "frauds", "calibrated": "calibrated_probability"}).write.parquet(path)
    return spark.read.parquet(path)


def inactivity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that a customer buys nothing for ``QUIET_DAYS``, learnt from how earlier behaviour went on.

    The model is fitted on the customers of a snapshot two such spans back, and applied to those of one span back,
    whose outcome is known, and of now. It is saved with its preprocessing.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    txn = read_transactions(spark, tables_dir).where(F.col(TIME).isNotNull() & F.col(CUSTOMER_ID).isNotNull())
    latest = read_transactions(spark, tables_dir).agg(F.unix_micros(F.max(TIME)).alias("t")).first()["t"]
    if latest is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    span = QUIET_DAYS * tp.MICROS_PER_DAY

    def customers_at(back: int) -> DataFrame:
        now = latest + tp.MICROS_PER_DAY - back * span
        at = F.timestamp_micros(F.lit(now))
        bought = txn.where((F.col(TIME) >= at) & (F.col(TIME) < F.timestamp_micros(F.lit(now + span)))).select(F.col(CUSTOMER_ID).alias("_buyer")).distinct()
        known = rfm_measures(txn.where(F.col(TIME) < at), at).join(bought, F.col(CUSTOMER_ID) == F.col("_buyer"), "left")
        quiet = F.col("_buyer").isNull().cast("int") if back else F.lit(None).cast("int")
        return known.withColumns({"snapshot": at, "went_quiet": quiet}).drop("_buyer")

    train = customers_at(2).checkpoint()
    classes = [r["went_quiet"] for r in train.select("went_quiet").distinct().collect()]
    rows = customers_at(1).unionByName(customers_at(0))
    if len(classes) < 2:  # nothing to tell apart
        return rows.select("snapshot", CUSTOMER_ID, "went_quiet", F.lit(classes[0] if classes else None).cast("double").alias("quiet_probability"))
    learner = mdl.logistic("went_quiet", 1.0, "l2", train.count())
    model = mdl.fit_pipeline(feature_matrix_pipeline(RFM_MEASURES, []), learner, train)
    model.save(new_output(spark, tables_dir, "models", "inactivity"))
    return mdl.class1_probability(model.transform(rows), "quiet_probability").select("snapshot", CUSTOMER_ID, "went_quiet", "quiet_probability")


BACKTEST_SCHEMA = "month date, train_rows bigint, test_rows bigint, frauds bigint, expected_frauds double, roc_auc double"


def out_of_time_backtest(spark: SparkSession, tables_dir: str, c: float = 1.0, penalty: str = "l2") -> DataFrame:
    """How well a fraud model that knows only earlier transactions does in every month.

    Preprocessing and model are fitted anew for each month, on all rows before its start. A month
    is left out while those lack fraud or honest rows. The scored rows are written, by month, to a new folder.
    """
    use_utc(spark)
    txn = read_transactions(spark, tables_dir).where(F.col(TIME).isNotNull())
    months = txn.groupBy(F.trunc(tp.utc_date(TIME), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(TARGET) == 1).alias("frauds"), F.count_if(F.col(TARGET) == 0).alias("honest"))
    path, earlier, tested = new_output(spark, tables_dir, "backtests"), [], []
    months = months.orderBy("month").collect()
    txn = mdl.deal(txn.select("TransactionId", TIME, *MATRIX_NUMERIC, *MATRIX_CATEGORICAL, TARGET), sum(m["rows"] for m in months))
    for m in months:
        if sum(e["frauds"] for e in earlier) and sum(e["honest"] for e in earlier):
            start = F.lit(m["month"]).cast("timestamp")
            train = txn.where(F.col(TIME) < start)
            test = txn.where((F.col(TIME) >= start) & (F.col(TIME) < F.add_months(F.lit(m["month"]), 1).cast("timestamp")))
            n = sum(e["rows"] for e in earlier)
            _score_month(train, test, mdl.logistic(TARGET, c, penalty, n)).write.parquet(f"{path}/month={m['month']}")
            tested.append((m["month"], n))
        earlier.append(m)
    if not tested:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    scored = spark.read.parquet(path)
    found = scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col(TARGET) == 1).alias("frauds"), F.sum("probability").alias("expected_frauds"))
    ranked = exact_auc(scored, TARGET, "probability", ["month"]).select("month", F.col("auc").alias("roc_auc"))
    sizes = spark.createDataFrame(tested, "month date, train_rows bigint")
    return sizes.join(found, "month").join(ranked, "month").select("month", "train_rows", "test_rows", "frauds", "expected_frauds", "roc_auc")


def _score_month(train: DataFrame, test: DataFrame, learner) -> DataFrame:
    """Scored ``test`` rows. Inputs that have no value in any train row yet are left out."""
    seen = train.agg(*[F.count(c).alias(c) for c in [*MATRIX_NUMERIC, *MATRIX_CATEGORICAL]]).first()
    inputs = feature_matrix_pipeline([c for c in MATRIX_NUMERIC if seen[c]], [c for c in MATRIX_CATEGORICAL if seen[c]])
    return mdl.fit_and_score(train, test, inputs, learner, TARGET, ["TransactionId", TIME, TARGET])[1]
