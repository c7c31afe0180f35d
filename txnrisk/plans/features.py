"""Feature jobs: calendar parts, encoders, imputers, clipping, bands and matrices."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import timeparts as tp
from txnrisk.operators import encoders as enc
from txnrisk.operators.customers import commonest_of, customer_amounts
from txnrisk.operators.ranking import exact_quantiles, quantiles_wide
from txnrisk.schema import (
    AMOUNT, CUSTOMER_ID, MATRIX_CATEGORICAL, MATRIX_NUMERIC, NUMERIC_COLUMNS, TARGET,
    TEXT_COLUMNS, TIME, WOE_FEATURES,
)
from txnrisk.session import ensure_checkpoint_dir, new_output, use_utc
from txnrisk.sources.outputs import write_parquet
from txnrisk.sources.tables import read_transactions

# Reference SQL (DuckDB, tables as views named after them) stating what the
# jobs below return; the tests compare each job with its statement.
_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(epoch_us(TransactionStartTime) / 86400000000) AS INTEGER))"
_UTC_HOUR = "CAST(floor((epoch_us(TransactionStartTime) % 86400000000) / 3600000000) AS INTEGER)"
_UTC_WEEKDAY = "CAST((floor(epoch_us(TransactionStartTime) / 86400000000) + 3) % 7 AS INTEGER)"

DATE_FEATURES_SQL = f"""
SELECT TransactionId, TransactionStartTime,
       {_UTC_HOUR} AS Transaction_Hour,
       CAST(day({_UTC_DATE}) AS INTEGER) AS Transaction_Day,
       CAST(month({_UTC_DATE}) AS INTEGER) AS Transaction_Month,
       CAST(year({_UTC_DATE}) AS INTEGER) AS Transaction_Year
FROM transactions
"""

CALENDAR_PARTS_SQL = f"""
SELECT TransactionId, TransactionStartTime,
       CAST(year({_UTC_DATE}) AS INTEGER) AS Year,
       CAST(month({_UTC_DATE}) AS INTEGER) AS Month,
       CAST(day({_UTC_DATE}) AS INTEGER) AS Day,
       {_UTC_WEEKDAY} AS DayOfWeek,
       {_UTC_HOUR} AS Hour
FROM transactions
"""

IMPUTE_MEDIAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median, "
    f"count(*) - count({c}) AS nulls_filled FROM transactions"
    for c in NUMERIC_COLUMNS
)

_TEXT_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM transactions" for c in TEXT_COLUMNS
)

IMPUTE_MODE_SQL = f"""
WITH long AS ({_TEXT_LONG}),
counts AS (
  SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY column_name, value
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM counts
), nulls AS (
  SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS nulls_filled FROM long GROUP BY column_name
)
SELECT nulls.column_name, ranked.value AS mode, ranked.n AS mode_count, nulls.nulls_filled
FROM nulls LEFT JOIN ranked ON ranked.column_name = nulls.column_name AND ranked.rk = 1
"""

_WOE_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, FraudResult AS t FROM transactions"
    for c in WOE_FEATURES
)

_WOE_TABLE = f"""
long AS ({_WOE_LONG}),
counts AS (
  SELECT feature, level, count(*) FILTER (WHERE t = 1) AS events, count(*) FILTER (WHERE t = 0) AS non_events
  FROM long GROUP BY feature, level
), totals AS (
  SELECT feature, sum(events) AS te, sum(non_events) AS tn FROM counts GROUP BY feature
), woe AS (
  SELECT counts.*, te, tn,
         CASE WHEN events > 0 AND non_events > 0 THEN ln((events / te) / (non_events / tn)) ELSE 0 END AS woe
  FROM counts JOIN totals USING (feature)
)"""

WOE_ENCODE_SQL = f"""
WITH {_WOE_TABLE}
SELECT feature, level, events, non_events, woe FROM woe
"""

INFORMATION_VALUE_SQL = f"""
WITH {_WOE_TABLE}
SELECT feature,
       sum((CASE WHEN te > 0 THEN events / te ELSE 0 END - CASE WHEN tn > 0 THEN non_events / tn ELSE 0 END) * woe) AS iv,
       count(*) AS levels
FROM woe GROUP BY feature
"""

WINSORIZE_AMOUNT_SQL = """
WITH q AS (SELECT quantile_cont(Amount, 0.01) AS lo, quantile_cont(Amount, 0.99) AS hi FROM transactions)
SELECT TransactionId, Amount,
       CASE WHEN Amount < lo THEN lo WHEN Amount > hi THEN hi ELSE Amount END AS Amount_w
FROM transactions, q
"""

AMOUNT_QUANTILE_BANDS_SQL = """
WITH q AS (
  SELECT quantile_cont(Amount, 0.2) AS e1, quantile_cont(Amount, 0.4) AS e2,
         quantile_cont(Amount, 0.6) AS e3, quantile_cont(Amount, 0.8) AS e4
  FROM transactions
)
SELECT TransactionId, Amount,
       CASE WHEN Amount IS NOT NULL THEN CAST((Amount > e1) AS INTEGER) + CAST((Amount > e2) AS INTEGER)
            + CAST((Amount > e3) AS INTEGER) + CAST((Amount > e4) AS INTEGER) END AS band
FROM transactions, q
"""


def date_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with hour, day of month, month and year of its UTC start time."""
    use_utc(spark)
    txn = read_transactions(spark, tables_dir)
    ts = F.col(TIME)
    return txn.select(
        "TransactionId", TIME,
        tp.utc_hour(ts).alias("Transaction_Hour"),
        tp.utc_day_of_month(ts).alias("Transaction_Day"),
        tp.utc_month(ts).alias("Transaction_Month"),
        tp.utc_year(ts).alias("Transaction_Year"),
    )


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with year, month, day, weekday (Monday 0) and hour in UTC."""
    use_utc(spark)
    txn = read_transactions(spark, tables_dir)
    ts = F.col(TIME)
    return txn.select(
        "TransactionId", TIME,
        tp.utc_year(ts).alias("Year"),
        tp.utc_month(ts).alias("Month"),
        tp.utc_day_of_month(ts).alias("Day"),
        tp.utc_weekday(ts).alias("DayOfWeek"),
        tp.utc_hour(ts).alias("Hour"),
    )


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product category and channel one-hot encoded against the table's levels.

    The fitted encoder (its level lists) is saved so other data encodes alike.
    """
    use_utc(spark)
    txn = read_transactions(spark, tables_dir)
    cols = ["ProductCategory", "ChannelId"]
    model = enc.OneHotLevels(inputCols=cols).fit(txn)
    model.save(new_output(spark, tables_dir, "encoders", "one_hot"))
    return model.transform(txn).select("TransactionId", *[f"{c}_onehot" for c in cols])


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product category and channel replaced by their 0-based sorted level rank."""
    use_utc(spark)
    txn = read_transactions(spark, tables_dir)
    cols = ["ProductCategory", "ChannelId"]
    model = enc.LevelIndexer(inputCols=cols).fit(txn)
    model.save(new_output(spark, tables_dir, "encoders", "label_encode"))
    return model.transform(txn).select("TransactionId", *[f"{c}_code" for c in cols])


def woe_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of evidence of every level of the categorical columns against fraud."""
    use_utc(spark)
    txn = read_transactions(spark, tables_dir)
    table = enc.woe_table(txn, WOE_FEATURES, TARGET).select("feature", "level", "events", "non_events", "woe")
    path = new_output(spark, tables_dir, "encoders", "woe")
    write_parquet(table, path)
    return spark.read.parquet(path)


def information_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Information value of each categorical column as a fraud predictor."""
    use_utc(spark)
    txn = read_transactions(spark, tables_dir)
    return enc.information_value(enc.woe_table(txn, WOE_FEATURES, TARGET))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each numeric column and how many nulls it fills."""
    use_utc(spark)
    txn = read_transactions(spark, tables_dir)
    out = enc.fit_medians(txn, NUMERIC_COLUMNS)
    empty = [r["column_name"] for r in out.where(F.col("median").isNull()).collect()]
    if empty:
        raise ValueError(f"no non-null value to take a median of in {', '.join(empty)}")
    return out


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commonest value of each text column, its count, and the nulls it fills."""
    use_utc(spark)
    txn = read_transactions(spark, tables_dir)
    out = enc.fit_modes(txn, TEXT_COLUMNS)
    empty = [r["column_name"] for r in out.where(F.col("mode").isNull()).collect()]
    if empty:
        raise ValueError(f"no non-null value to take a mode of in {', '.join(empty)}")
    return out


def feature_matrix_pipeline(numeric: list[str] = MATRIX_NUMERIC,
                            categorical: list[str] = MATRIX_CATEGORICAL,
                            output_col: str = "features", bins: int | None = None) -> Pipeline:
    """Median-impute and standardize numerics, mode-impute and one-hot categoricals.

    With ``bins``, numerics are then replaced by the number of their bin, for trees.
    """
    slots = [f"{c}_onehot" for c in categorical]
    levels = [enc.ModeImputer(inputCols=categorical), enc.OneHotLevels(inputCols=categorical)] if categorical else []
    return Pipeline(stages=[
        enc.MedianImputer(inputCols=numeric),
        enc.PopulationScaler(inputCols=numeric),
        *([enc.ValueBins(inputCols=numeric, mostBins=bins)] if bins else []),
        *levels,
        enc.FeatureAssembler(inputCols=numeric + slots, arrayCols=slots, outputCol=output_col),
    ])


def transaction_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready feature array per transaction; the fitted preprocessing is saved."""
    use_utc(spark)
    txn = read_transactions(spark, tables_dir)
    model = feature_matrix_pipeline().fit(txn)
    model.save(new_output(spark, tables_dir, "models", "feature_matrix"))
    return model.transform(txn).select("TransactionId", F.col(TARGET).cast("int"), "features")


def winsorize_amount(spark: SparkSession, tables_dir: str, lower: float = 0.01,
                     upper: float = 0.99) -> DataFrame:
    """Amounts clipped to their exact 1st and 99th percentiles."""
    use_utc(spark)
    txn = read_transactions(spark, tables_dir)
    q = quantiles_wide(txn.select(F.lit(1).alias("_all"), AMOUNT), ["_all"], AMOUNT,
                       {"lo": lower, "hi": upper}).first()
    amt = F.col(AMOUNT)
    if q is None:
        clipped = amt
    else:
        clipped = F.when(amt < q["lo"], F.lit(q["lo"])).when(amt > q["hi"], F.lit(q["hi"])).otherwise(amt)
    return txn.select("TransactionId", amt, clipped.cast("double").alias("Amount_w"))


def amount_quantile_bands(spark: SparkSession, tables_dir: str, bands: int = 5) -> DataFrame:
    """Amounts placed in size bands cut at the exact quantiles (quintiles by default)."""
    use_utc(spark)
    txn = read_transactions(spark, tables_dir)
    probs = [i / bands for i in range(1, bands)]
    rows = exact_quantiles(txn.select(F.lit(1).alias("_all"), AMOUNT), ["_all"], AMOUNT, probs).collect()
    edges = [r["quantile"] for r in sorted(rows, key=lambda r: r["q"])]
    amt = F.col(AMOUNT)
    band = sum((amt > F.lit(e)).cast("int") for e in edges) if edges else F.lit(0)
    return txn.select("TransactionId", amt, F.when(amt.isNotNull(), band).cast("int").alias("band"))


def customer_feature_table(spark: SparkSession, tables_dir: str, encoding: str = "one_hot") -> DataFrame:
    """Model-ready customer features in long form: ``CustomerId, feature, value``.

    Raw features are the amount aggregates, the commonest hour, day, month and
    year, and the commonest product category and channel, encoded ``one_hot`` or,
    with ``label``, as the rank of the level. Each feature is median-imputed and
    standardized over customers. The long form keeps every step a grouped aggregate
    by feature. The fitted medians, means, deviations and levels are saved.
    """
    if encoding not in ("one_hot", "label"):
        raise ValueError(f"unknown encoding {encoding!r}; use 'one_hot' or 'label'")
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    txn = read_transactions(spark, tables_dir)
    ts = F.col(TIME)
    habits = commonest_of(
        txn.where(F.col(CUSTOMER_ID).isNotNull()),
        CUSTOMER_ID,
        {
            "Transaction_Hour": F.when(ts.isNotNull(), tp.utc_hour(ts)),
            "Transaction_Day": tp.utc_day_of_month(ts),
            "Transaction_Month": tp.utc_month(ts),
            "Transaction_Year": tp.utc_year(ts),
        },
        {"ProductCategory": F.col("ProductCategory"), "ChannelId": F.col("ChannelId")},
    )
    # one row per customer, read by every step below
    wide = customer_amounts(txn).join(habits, CUSTOMER_ID, "left").checkpoint()
    categories = ["ProductCategory", "ChannelId"]
    encoder = (enc.OneHotLevels if encoding == "one_hot" else enc.LevelIndexer)(inputCols=categories).fit(wide)
    fitted = new_output(spark, tables_dir, "models", "customer_features")
    encoder.save(f"{fitted}/levels")
    encoded = encoder.transform(wide)

    measures = {c: c for c in ("Total_Amount", "Avg_Amount", "Transaction_Count", "Std_Amount",
                               "Transaction_Hour", "Transaction_Day", "Transaction_Month", "Transaction_Year")}
    if encoding == "label":
        measures |= {c: f"{c}_code" for c in categories}
    entries = [F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(-1).alias("code"), F.col(c).cast("double").alias("value"))
                         for name, c in measures.items()])]
    if encoding == "one_hot":
        entries += [_slots(c) for c in categories]
    raw = encoded.select(CUSTOMER_ID, F.explode(F.concat(*entries)).alias("_f")).select(CUSTOMER_ID, "_f.*")

    # One row per feature. Every customer's row above held as many entries, so the table fits in memory.
    feature = ["column_name", "code"]
    medians = exact_quantiles(raw, feature, "value", [0.5]).select(*feature, F.col("quantile").alias("median"))
    filled = raw.join(F.broadcast(medians), feature, "left").withColumn("value", F.coalesce("value", "median"))
    stats = filled.groupBy(*feature).agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.max("median").alias("median"))
    names = stats.join(encoder.table(), feature, "left").withColumn("feature", F.concat_ws("_", "column_name", "level"))
    write_parquet(names, f"{fitted}/fitted_stats")
    stats = spark.read.parquet(f"{fitted}/fitted_stats")
    value = F.coalesce("value", "median")
    return raw.join(F.broadcast(stats), feature).select(
        CUSTOMER_ID, "feature",
        F.when((F.col("std") > 0) & value.isNotNull(), (value - F.col("mean")) / F.col("std"))
        .when(value.isNotNull(), F.lit(0.0)).alias("value"),
    )


def customer_features_label_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready customer features, a column each, with category and channel as standardized label codes."""
    names = ["Total_Amount", "Avg_Amount", "Transaction_Count", "Std_Amount", "Transaction_Hour", "Transaction_Day",
             "Transaction_Month", "Transaction_Year", "ProductCategory", "ChannelId"]
    long = customer_feature_table(spark, tables_dir, encoding="label")
    return long.groupBy(CUSTOMER_ID).pivot("feature", names).agg(F.first("value"))


def _slots(column: str) -> Column:
    """The entries of a one-hot column, each with its level's number."""
    return F.transform(f"{column}_onehot", lambda value, code: F.struct(
        F.lit(column).alias("column_name"), code.alias("code"), value.alias("value")))
