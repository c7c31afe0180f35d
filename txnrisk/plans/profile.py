"""Profiling jobs over the transaction table, and the full profile report set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import profile as prof
from txnrisk.operators import sketches
from txnrisk.schema import AMOUNT, NUMERIC_COLUMNS, TEXT_COLUMNS, TIME
from txnrisk.session import new_output, use_utc
from txnrisk.sources.tables import read_transactions

# Reference SQL (DuckDB, tables as views named after them) stating what the
# jobs below return; the tests compare each job with its statement.
_ALL = [c for c in TEXT_COLUMNS + NUMERIC_COLUMNS + [TIME]]
_SPARK_TYPES = {"CountryCode": "int", "Amount": "double", "Value": "double", "TransactionStartTime": "timestamp",
                "PricingStrategy": "int", "FraudResult": "int"}
_ORDERED = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode", "CountryCode",
            "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "Value", "TransactionStartTime",
            "PricingStrategy", "FraudResult"]
_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(epoch_us(TransactionStartTime) / 86400000000) AS INTEGER))"

DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS rows, 16 AS columns, 5 AS numeric_columns, 10 AS categorical_columns,
       {" + ".join(f"(count(*) - count({c}))" for c in _ORDERED)} AS missing_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS duplicate_rows
FROM transactions
"""

DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS occurrences FROM transactions GROUP BY ALL HAVING count(*) > 1
"""

REPEATED_TRANSACTION_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM transactions GROUP BY ALL)
SELECT TransactionId, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM v GROUP BY TransactionId HAVING sum(n) > 1
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_SPARK_TYPES.get(c, 'string')}' AS data_type, "
    f"count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    f"round_even(100.0 * (count(*) - count({c})) / count(*), 2) AS null_pct FROM transactions"
    for i, c in enumerate(_ORDERED)
)

NUMERIC_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM transactions"
    for c in NUMERIC_COLUMNS
)

CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM transactions" for c in TEXT_COLUMNS
)

_TEXT_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM transactions" for c in TEXT_COLUMNS
)

TOP_VALUES_SQL = f"""
WITH long AS ({_TEXT_LONG}),
counts AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY column_name, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM counts)
SELECT column_name, CAST(rk AS INTEGER) AS rank, value, n AS count,
       100.0 * n / (SELECT count(*) FROM transactions) AS pct
FROM ranked WHERE rk <= 10
"""

BUSINESS_RULE_CHECKS_SQL = """
WITH t AS (SELECT count(*) AS n FROM transactions),
r AS (
  SELECT 'value_mismatch' AS rule, count(*) FILTER (WHERE Amount IS NOT NULL AND Value IS NOT NULL AND Value <> abs(Amount)) AS violations FROM transactions
  UNION ALL SELECT 'negative_value', count(*) FILTER (WHERE Value < 0) FROM transactions
  UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE Amount IS NULL) FROM transactions
  UNION ALL SELECT 'null_customer', count(*) FILTER (WHERE CustomerId IS NULL) FROM transactions
  UNION ALL SELECT 'null_time', count(*) FILTER (WHERE TransactionStartTime IS NULL) FROM transactions
  UNION ALL SELECT 'fraud_not_binary', count(*) FILTER (WHERE FraudResult IS NULL OR FraudResult NOT IN (0, 1)) FROM transactions
  UNION ALL SELECT 'currency_variant', count(*) FILTER (WHERE CurrencyCode IS NOT NULL AND CurrencyCode <> upper(trim(CurrencyCode))) FROM transactions
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions))
)
SELECT rule, violations, 100.0 * violations / n AS pct FROM r, t
"""

_FENCES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3 FROM transactions"
    for c in NUMERIC_COLUMNS
)
_NUM_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM transactions" for c in NUMERIC_COLUMNS
)

OUTLIER_SUMMARY_SQL = f"""
WITH q AS ({_FENCES}),
f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
long AS ({_NUM_LONG})
SELECT f.column_name, any_value(q1) AS q1, any_value(q3) AS q3, any_value(lower) AS lower, any_value(upper) AS upper,
       count(*) FILTER (WHERE value < lower OR value > upper) AS outliers,
       100.0 * count(*) FILTER (WHERE value < lower OR value > upper) / (SELECT count(*) FROM transactions) AS outlier_pct
FROM long JOIN f USING (column_name)
GROUP BY f.column_name
"""

OUTLIER_ROWS_SQL = """
WITH q AS (SELECT quantile_cont(Amount, 0.25) AS q1, quantile_cont(Amount, 0.75) AS q3 FROM transactions),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT TransactionId, Amount, lower, upper FROM transactions, f WHERE Amount < lower OR Amount > upper
"""

TIME_SPAN_SQL = """
SELECT min(TransactionStartTime) AS first_time, max(TransactionStartTime) AS last_time,
       CAST(floor((epoch_us(max(TransactionStartTime)) - epoch_us(min(TransactionStartTime))) / 86400000000) AS INTEGER) AS span_days
FROM transactions
"""

DAILY_COUNTS_SQL = f"""
SELECT {_UTC_DATE} AS day, count(*) AS rows FROM transactions WHERE TransactionStartTime IS NOT NULL GROUP BY day
"""

DAILY_COUNT_STATS_SQL = f"""
WITH d AS ({DAILY_COUNTS_SQL})
SELECT count(*) AS days, avg(rows) AS mean, median(rows) AS median, stddev_samp(rows) AS std,
       min(rows) AS min, max(rows) AS max
FROM d
"""

DAILY_AMOUNT_SQL = f"""
SELECT {_UTC_DATE} AS day, coalesce(sum(Amount), 0) AS amount
FROM transactions WHERE TransactionStartTime IS NOT NULL GROUP BY day
"""

WEEKDAY_COUNTS_SQL = """
WITH names(weekday, name) AS (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                                     (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')),
c AS (
  SELECT CAST((floor(epoch_us(TransactionStartTime) / 86400000000) + 3) % 7 AS INTEGER) AS weekday, count(*) AS rows
  FROM transactions WHERE TransactionStartTime IS NOT NULL GROUP BY weekday
)
SELECT names.weekday, name, coalesce(rows, 0) AS rows FROM names LEFT JOIN c USING (weekday)
"""

DAILY_ACTIVITY_SQL = f"""
SELECT {_UTC_DATE} AS day, count(*) AS rows, coalesce(sum(Amount), 0) AS amount,
       count(DISTINCT CustomerId) AS customers
FROM transactions WHERE TransactionStartTime IS NOT NULL GROUP BY day
"""


def _txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_transactions(spark, tables_dir)


MISSING_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY nulls DESC, position) AS INTEGER) AS rank, column_name, nulls, null_pct
FROM ({COLUMN_PROFILE_SQL}) WHERE nulls > 0
"""

CATEGORY_SHARES_SQL = f"""
WITH c AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM transactions WHERE {c} IS NOT NULL GROUP BY {c}" for c in TEXT_COLUMNS)})
SELECT column_name, value, count, 100.0 * count / sum(count) OVER one AS share
FROM c WINDOW one AS (PARTITION BY column_name) QUALIFY count(*) OVER one BETWEEN 2 AND 10
"""

_PAIRS = [(i, j) for i in range(len(NUMERIC_COLUMNS)) for j in range(i + 1, len(NUMERIC_COLUMNS))]
HIGH_CORRELATIONS_SQL = f"""
WITH p AS ({" UNION ALL ".join(
    f"SELECT {i} AS a, {j} AS b, '{NUMERIC_COLUMNS[i]}' AS col_a, '{NUMERIC_COLUMNS[j]}' AS col_b, "
    f"corr({NUMERIC_COLUMNS[i]}, {NUMERIC_COLUMNS[j]}) AS r FROM transactions" for i, j in _PAIRS)})
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, a, b) AS INTEGER) AS rank, col_a, col_b, r FROM p WHERE NOT isnan(r) AND abs(r) > 0.7
"""

TOP_OUTLIER_COLUMNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY outlier_pct DESC, list_position({NUMERIC_COLUMNS}, column_name)) AS INTEGER) AS rank, column_name, outlier_pct
FROM ({OUTLIER_SUMMARY_SQL}) QUALIFY rank <= 6
"""

DENSITY_PROFILE_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM transactions WHERE {c} IS NOT NULL" for c in NUMERIC_COLUMNS)}),
s AS (
  SELECT column_name, count(*) AS n, avg(value) AS mean, median(value) AS median, min(value) AS low, max(value) AS high,
         stddev_samp(value) * pow(count(*), -0.2) AS h
  FROM v GROUP BY column_name HAVING min(value) < max(value)
), w AS (SELECT column_name, value, count(*) AS k FROM v GROUP BY column_name, value),
x AS (SELECT *, low + point * (high - low) / 99 AS x FROM s, (SELECT CAST(unnest(range(100)) AS INTEGER) AS point))
SELECT column_name, point, x, sum(k * exp(-pow((x - value) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density, mean, median
FROM x JOIN w USING (column_name) GROUP BY column_name, point, x, n, h, mean, median
"""

AMOUNT_DRIFT_BY_WEEK_SQL = """
WITH e AS (SELECT quantile_cont(Amount, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM transactions),
b AS (
  SELECT CAST(floor(epoch_us(TransactionStartTime) / 86400000000) AS INTEGER) AS day, len([x FOR x IN edges IF x < Amount]) AS bin
  FROM transactions, e WHERE Amount IS NOT NULL
), w AS (SELECT DATE '1970-01-01' + (day - (day + 3) % 7) AS week_start, bin FROM b WHERE day IS NOT NULL),
shares AS (
  SELECT week_start, count(*) AS values, bins.bin,
         greatest(count_if(w.bin = bins.bin) / count(*), 0.0001) AS now,
         greatest((SELECT count_if(b.bin = bins.bin) / count(*) FROM b), 0.0001) AS usual
  FROM w, (SELECT unnest(range(10)) AS bin) AS bins GROUP BY week_start, bins.bin
)
SELECT week_start, values, sum((now - usual) * ln(now / usual)) AS psi FROM shares GROUP BY week_start, values
"""


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rows, columns by kind, missing cells and duplicate rows."""
    return prof.dataset_summary(_txn(spark, tables_dir), NUMERIC_COLUMNS, TEXT_COLUMNS)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every full row that occurs more than once, with its occurrence count."""
    return prof.duplicate_rows(_txn(spark, tables_dir))


def repeated_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids in more than one row, with row and version counts."""
    return prof.repeated_ids(_txn(spark, tables_dir), "TransactionId")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: position, name, type, non-null, null count and null percent."""
    return prof.column_profile(_txn(spark, tables_dir))


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns with missing values, ranked by how many."""
    return prof.missing_report(prof.column_profile(_txn(spark, tables_dir)))


def numeric_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each numeric column."""
    return prof.numeric_describe(_txn(spark, tables_dir), NUMERIC_COLUMNS)


def shape_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness, excess kurtosis, range and IQR of each numeric column."""
    return prof.shape_stats(_txn(spark, tables_dir), NUMERIC_COLUMNS)


def cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values of each text column."""
    return prof.cardinality(_txn(spark, tables_dir), TEXT_COLUMNS)


def top_values(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k commonest values of each text column with counts and percent of rows."""
    return prof.top_values(_txn(spark, tables_dir), TEXT_COLUMNS, k)


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level shares of the text columns that have 2 to 10 levels."""
    return prof.category_shares(_txn(spark, tables_dir), TEXT_COLUMNS)


def business_rule_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each basic business rule."""
    return prof.business_rule_checks(_txn(spark, tables_dir))


CLEAN_TRANSACTIONS_SQL = """
SELECT DISTINCT ON (TransactionId) * REPLACE (lower(trim(ProductCategory)) AS ProductCategory, upper(trim(ChannelId)) AS ChannelId,
                                              upper(trim(CurrencyCode)) AS CurrencyCode),
       [x FOR x IN [CASE WHEN Value <> abs(Amount) THEN 'value_mismatch' END, CASE WHEN Value < 0 THEN 'negative_value' END,
                    CASE WHEN Amount IS NULL THEN 'null_amount' END, CASE WHEN CustomerId IS NULL THEN 'null_customer' END,
                    CASE WHEN TransactionStartTime IS NULL THEN 'null_time' END,
                    CASE WHEN coalesce(FraudResult NOT IN (0, 1), true) THEN 'fraud_not_binary' END] IF x IS NOT NULL] AS issues
FROM transactions
"""


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions without copies, spelled alike, each with its broken rules; written for other jobs to read."""
    path = new_output(spark, tables_dir, "clean_transactions")
    prof.clean_transactions(_txn(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


PREVIEW_SQL = "SELECT * FROM transactions ORDER BY TransactionId LIMIT 5"


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` transactions by id, compared as text."""
    return _txn(spark, tables_dir).orderBy("TransactionId").limit(n)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return prof.correlation_matrix(_txn(spark, tables_dir), NUMERIC_COLUMNS)


def high_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric column pairs with absolute correlation above 0.7, strongest first."""
    return prof.high_correlations(_txn(spark, tables_dir), NUMERIC_COLUMNS)


def outlier_rows(spark: SparkSession, tables_dir: str, column: str = AMOUNT) -> DataFrame:
    """Transactions whose value lies outside the interquartile fences."""
    return prof.outlier_rows(_txn(spark, tables_dir), column)


def outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences, outlier counts and percent of rows per numeric column."""
    return prof.outlier_summary(_txn(spark, tables_dir), NUMERIC_COLUMNS)


def top_outlier_columns(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """The numeric columns with the highest outlier percent, ranked."""
    summary = prof.outlier_summary(_txn(spark, tables_dir), NUMERIC_COLUMNS)
    return prof.top_outlier_columns(summary, NUMERIC_COLUMNS, k)


def histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width bin counts of each numeric column, empty bins kept."""
    return prof.histogram(_txn(spark, tables_dir), NUMERIC_COLUMNS, bins)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of each numeric column."""
    return prof.box_stats(_txn(spark, tables_dir), NUMERIC_COLUMNS)


def density_profile(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Kernel density curves of the top outlier columns that are not constant."""
    txn = _txn(spark, tables_dir)
    top = prof.top_outlier_columns(prof.outlier_summary(txn, NUMERIC_COLUMNS), NUMERIC_COLUMNS, k)
    cols = [r["column_name"] for r in top.orderBy("rank").collect()]
    return prof.density_profile(txn, cols)


def amount_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly population stability index of amounts against the whole table."""
    return prof.amount_drift_by_week(_txn(spark, tables_dir), TIME, AMOUNT)


def time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last transaction time and whole days between them."""
    return prof.time_span(_txn(spark, tables_dir), TIME)


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per UTC calendar day."""
    return prof.daily_counts(_txn(spark, tables_dir), TIME)


def daily_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, deviation, min and max of the daily counts."""
    return prof.daily_count_stats(prof.daily_counts(_txn(spark, tables_dir), TIME))


def daily_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed sum of amounts per UTC calendar day."""
    return prof.daily_amount(_txn(spark, tables_dir), TIME, AMOUNT)


def weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per weekday, Monday to Sunday, zero-filled."""
    return prof.weekday_counts(_txn(spark, tables_dir), TIME)


def cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values per text column, exact for small columns."""
    return sketches.approx_cardinality(_txn(spark, tables_dir), TEXT_COLUMNS)


def outlier_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier fences from approximate quartiles, with exact outlier counts."""
    txn = _txn(spark, tables_dir)
    return prof.outlier_summary(txn, NUMERIC_COLUMNS, bounds=sketches.approx_fences(txn, NUMERIC_COLUMNS))


def top_values_approx(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Approximate k commonest values per text column, in bounded memory."""
    return sketches.approx_top_values(_txn(spark, tables_dir), TEXT_COLUMNS, k)


def _melt(report: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
    """A report table as ``report, key, metric, value, text`` rows."""
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]) if key_cols else F.lit("")
    metrics = [c for c in df.columns if c not in key_cols]
    entries = []
    for m in metrics:
        dtype = dict(df.dtypes)[m]
        is_num = dtype in ("int", "bigint", "double", "float", "smallint", "tinyint") or dtype.startswith("decimal")
        entries.append(F.struct(
            F.lit(m).alias("metric"),
            (F.col(m).cast("double") if is_num else F.lit(None).cast("double")).alias("value"),
            (F.lit(None).cast("string") if is_num else F.col(m).cast("string")).alias("text"),
        ))
    return df.select(key.alias("key"), F.explode(F.array(*entries)).alias("_e")).select(
        F.lit(report).alias("report"), "key", "_e.metric", "_e.value", "_e.text"
    )


def profile_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full profile as one long table of ``report, key, metric, value, text``.

    Holds the dataset summary, column profile, numeric statistics, shapes,
    cardinalities, top values, correlations, outliers, box figures,
    histograms, business rules and the time series (span, daily counts and
    their statistics, daily amounts, weekday counts, weekly drift).
    """
    txn = _txn(spark, tables_dir)
    reports = [
        _melt("dataset_summary", prof.dataset_summary(txn, NUMERIC_COLUMNS, TEXT_COLUMNS), []),
        _melt("column_profile", prof.column_profile(txn), ["column_name"]),
        _melt("numeric_describe", prof.numeric_describe(txn, NUMERIC_COLUMNS), ["column_name"]),
        _melt("shape_stats", prof.shape_stats(txn, NUMERIC_COLUMNS), ["column_name"]),
        _melt("cardinality", prof.cardinality(txn, TEXT_COLUMNS), ["column_name"]),
        _melt("top_values", prof.top_values(txn, TEXT_COLUMNS, 10), ["column_name", "rank"]),
        _melt("correlation_matrix", prof.correlation_matrix(txn, NUMERIC_COLUMNS), ["col_a", "col_b"]),
        _melt("outlier_summary", prof.outlier_summary(txn, NUMERIC_COLUMNS), ["column_name"]),
        _melt("box_stats", prof.box_stats(txn, NUMERIC_COLUMNS), ["column_name"]),
        _melt("histogram", prof.histogram(txn, NUMERIC_COLUMNS), ["column_name", "bin"]),
        _melt("business_rule_checks", prof.business_rule_checks(txn), ["rule"]),
        _melt("time_span", prof.time_span(txn, TIME), []),
        _melt("daily_counts", prof.daily_counts(txn, TIME), ["day"]),
        _melt("daily_count_stats", prof.daily_count_stats(prof.daily_counts(txn, TIME)), []),
        _melt("daily_amount", prof.daily_amount(txn, TIME, AMOUNT), ["day"]),
        _melt("weekday_counts", prof.weekday_counts(txn, TIME), ["weekday"]),
        _melt("amount_drift_by_week", prof.amount_drift_by_week(txn, TIME, AMOUNT), ["week_start"]),
    ]
    return reduce(DataFrame.unionByName, reports)


