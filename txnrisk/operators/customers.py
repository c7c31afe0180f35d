"""Per-customer aggregations: RFM measures, amount aggregates and behaviour.

All of them are ``groupBy(customer).agg(...)`` over built-in aggregates, which
Spark combines map-side before the shuffle, so a customer holding a large share
of the rows costs one partial buffer per input partition, not one hot task.
Exact medians go through :mod:`txnrisk.operators.ranking`, which splits hot
customers over range partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import timeparts as tp
from txnrisk.operators.ranking import exact_median, medians_by_weight
from txnrisk.schema import AMOUNT, CUSTOMER_ID, TIME


DAY_MICROS = 24 * 60 * 60 * 1_000_000


def default_snapshot(df: DataFrame, time_col: str = TIME) -> Column | None:
    """Latest time of the whole table plus 24 hours, not truncated to midnight.

    The time travels as microseconds since the epoch, so neither the driver's time
    zone nor a clock change moves it.

    Rows with a null customer count here: the snapshot is a property of the
    table, taken before null customers are left out.
    """
    latest = df.agg(F.unix_micros(F.max(time_col)).alias("t")).first()["t"]
    return None if latest is None else F.timestamp_micros(F.lit(latest + DAY_MICROS))


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def rfm_measures(
    df: DataFrame,
    snapshot: dt.datetime | Column | None,
    customer_col: str = CUSTOMER_ID,
    time_col: str = TIME,
    amount_col: str = AMOUNT,
) -> DataFrame:
    """Recency, Frequency, Monetary, MedianAmt, AvgAmt and StdAmt per customer.

    Recency is the number of whole 24-hour periods from the customer's latest
    time to the instant ``snapshot`` (negative when the latest time is after it,
    0 with no time). Frequency counts rows; the amount measures use non-null
    amounts and are 0 where undefined.
    """
    rows = df.where(F.col(customer_col).isNotNull())
    snap = snapshot if isinstance(snapshot, Column) else F.lit(snapshot).cast("timestamp")
    base = rows.groupBy(customer_col).agg(
        F.max(time_col).alias("_last"),
        F.count(F.lit(1)).alias("Frequency"),
        F.sum(amount_col).alias("_sum"),
        F.avg(amount_col).alias("_avg"),
        F.stddev_samp(amount_col).alias("_std"),
    )
    medians = exact_median(rows, [customer_col], amount_col, name="_median")
    recency = F.coalesce(tp.elapsed_days(snap, F.col("_last")), F.lit(0))
    return base.join(medians, customer_col, "left").select(
        customer_col,
        recency.cast("int").alias("Recency"),
        F.col("Frequency").cast("long"),
        _zero_if_null(F.col("_sum")).alias("Monetary"),
        _zero_if_null(F.col("_median")).alias("MedianAmt"),
        _zero_if_null(F.col("_avg")).alias("AvgAmt"),
        _zero_if_null(F.col("_std")).alias("StdAmt"),
    )


def rfm_features(df: DataFrame, customer_col: str = CUSTOMER_ID, time_col: str = TIME,
                 amount_col: str = AMOUNT) -> DataFrame:
    """RFM measures relative to the latest time of the table plus one day."""
    snapshot = default_snapshot(df, time_col)
    return rfm_measures(df, snapshot, customer_col=customer_col, time_col=time_col,
                        amount_col=amount_col)


def rfm_at_snapshot(df: DataFrame, snapshot: dt.datetime, customer_col: str = CUSTOMER_ID,
                    time_col: str = TIME, amount_col: str = AMOUNT) -> DataFrame:
    """RFM measures relative to a given instant; later rows still count."""
    return rfm_measures(df, snapshot, customer_col=customer_col, time_col=time_col,
                        amount_col=amount_col)


def customer_amounts(df: DataFrame, customer_col: str = CUSTOMER_ID,
                     amount_col: str = AMOUNT) -> DataFrame:
    """Total, mean, count and sample deviation of each customer's non-null amounts."""
    agg = df.where(F.col(customer_col).isNotNull()).groupBy(customer_col).agg(
        F.sum(amount_col).alias("Total_Amount"),
        F.avg(amount_col).alias("Avg_Amount"),
        F.count(amount_col).alias("Transaction_Count"),
        F.stddev_samp(amount_col).alias("Std_Amount"),
    )
    return agg.select(
        customer_col,
        _zero_if_null(F.col("Total_Amount")).alias("Total_Amount"),
        _zero_if_null(F.col("Avg_Amount")).alias("Avg_Amount"),
        F.col("Transaction_Count").cast("long"),
        _zero_if_null(F.col("Std_Amount")).alias("Std_Amount"),
    )


def commonest_of(df: DataFrame, key: str, numeric_parts: dict[str, Column],
                 text_parts: dict[str, Column]) -> DataFrame:
    """Commonest value of several derived columns per key, smallest winning ties.

    Every input partition sends a key once, with the counts of its values of all parts, so a key
    with many rows is no larger than its different values. Numbers compare as numbers and text by
    code point. Returns ``key`` and one column per part (numeric parts as int), null where the key
    has no non-null value of that part.
    """
    return df.groupBy(key).agg(
        *[F.mode(c, deterministic=True).cast("int").alias(n) for n, c in numeric_parts.items()],
        *[F.mode(c.cast("string"), deterministic=True).alias(n) for n, c in text_parts.items()],
    )


def customer_activity_profile(df: DataFrame, customer_col: str = CUSTOMER_ID,
                              time_col: str = TIME, amount_col: str = AMOUNT) -> DataFrame:
    """Behaviour per customer: activity span, velocity, habits, debit/credit mix, fraud."""
    rows = df.where(F.col(customer_col).isNotNull())
    ts = F.col(time_col)
    base = rows.groupBy(customer_col).agg(
        F.min(ts).alias("first_time"),
        F.max(ts).alias("last_time"),
        F.count_distinct(tp.utc_date(ts)).alias("active_days"),
        F.count(ts).alias("_timed"),
        F.count_if(F.col(amount_col) > 0).alias("debit_count"),
        F.count_if(F.col(amount_col) < 0).alias("credit_count"),
        F.sum("FraudResult").alias("fraud_count"),
        F.count_distinct("ProductCategory").alias("distinct_categories"),
    )
    habits = commonest_of(
        rows.where(ts.isNotNull()),
        customer_col,
        {"preferred_hour": tp.utc_hour(ts), "preferred_weekday": tp.utc_weekday(ts)},
        {},
    )
    joined = base.join(habits, customer_col, "left")
    active = F.when(F.col("active_days") > 0, F.col("active_days"))
    mix = F.col("debit_count") + F.col("credit_count")
    return joined.select(
        customer_col,
        "first_time",
        "last_time",
        active.cast("long").alias("active_days"),
        (F.col("_timed") / active).cast("double").alias("txn_per_active_day"),
        F.col("preferred_hour").cast("int"),
        F.col("preferred_weekday").cast("int"),
        F.col("debit_count").cast("long"),
        F.col("credit_count").cast("long"),
        F.when(mix > 0, F.col("credit_count") / mix).cast("double").alias("credit_share"),
        F.coalesce(F.col("fraud_count"), F.lit(0)).cast("long").alias("fraud_count"),
        F.col("distinct_categories").cast("long"),
    )


def customer_category_shares(df: DataFrame, customer_col: str = CUSTOMER_ID,
                             category_col: str = "ProductCategory",
                             amount_col: str = AMOUNT) -> DataFrame:
    """Rows, share of the customer's categorized rows and signed amount per category."""
    pairs = (
        df.where(F.col(customer_col).isNotNull() & F.col(category_col).isNotNull())
        .groupBy(customer_col, category_col)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(amount_col).alias("amount_sum"))
    )
    # After aggregation a customer has one row per category, so this window
    # holds at most the number of categories per customer.
    per_customer = Window.partitionBy(customer_col)
    return pairs.select(
        customer_col,
        category_col,
        F.col("rows").cast("long"),
        (F.col("rows") / F.sum("rows").over(per_customer)).cast("double").alias("share"),
        F.coalesce(F.col("amount_sum"), F.lit(0.0)).alias("amount_sum"),
    )


def customer_activity_trend(df: DataFrame, customer_col: str = CUSTOMER_ID,
                            time_col: str = TIME) -> DataFrame:
    """Least-squares slope of weekly row counts against the week number.

    With weeks ``w = 0 .. W-1`` and zero counts for quiet weeks, the slope is
    ``sum_w (w - mean_w) * c_w / sum_w (w - mean_w)^2``; weeks without rows add
    nothing to the numerator, so it is one sum over the customer's rows, and
    the denominator is ``W (W^2 - 1) / 12``.
    """
    timed = df.where(F.col(time_col).isNotNull())
    bounds = timed.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    rows = timed.where(F.col(customer_col).isNotNull())
    if bounds["lo"] is None:
        return rows.select(customer_col, F.lit(0).cast("long").alias("active_weeks"),
                           F.lit(None).cast("double").alias("slope")).limit(0)
    first_week = F.floor(
        (tp.unix_day(F.lit(bounds["lo"])) - tp.utc_weekday(F.lit(bounds["lo"]))) / F.lit(7)
    )
    last_week = F.floor(
        (tp.unix_day(F.lit(bounds["hi"])) - tp.utc_weekday(F.lit(bounds["hi"]))) / F.lit(7)
    )
    n_weeks = (last_week - first_week + 1).cast("double")
    w = (_week_no(F.col(time_col)) - first_week).cast("double")
    centred = w - (n_weeks - 1) / 2
    sxx = n_weeks * (n_weeks * n_weeks - 1) / 12
    agg = rows.groupBy(customer_col).agg(
        F.count_distinct(w).alias("active_weeks"),
        F.sum(centred).alias("_sxy"),
    )
    return agg.select(
        customer_col,
        F.col("active_weeks").cast("long"),
        F.when(n_weeks >= 2, F.col("_sxy") / sxx).cast("double").alias("slope"),
    )


def _week_no(c: Column) -> Column:
    """Weeks (starting Monday) since the epoch's week."""
    return F.floor((tp.unix_day(c) - tp.utc_weekday(c)) / F.lit(7))


def month_starts(df: DataFrame, time_col: str = TIME) -> list[dt.datetime]:
    """First instants of the months after the earliest through after the latest time."""
    b = df.agg(F.unix_micros(F.min(time_col)).alias("lo"), F.unix_micros(F.max(time_col)).alias("hi")).first()
    if b["lo"] is None:
        return []
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    lo, hi = (epoch + dt.timedelta(microseconds=b[k]) for k in ("lo", "hi"))

    def next_month(t: dt.datetime) -> dt.datetime:
        y, m = (t.year + 1, 1) if t.month == 12 else (t.year, t.month + 1)
        return dt.datetime(y, m, 1, tzinfo=dt.timezone.utc)

    out = [next_month(lo)]
    last = next_month(hi)
    while out[-1] < last:
        out.append(next_month(out[-1]))
    return out


def rfm_month_end_history(df: DataFrame, customer_col: str = CUSTOMER_ID,
                          time_col: str = TIME, amount_col: str = AMOUNT) -> DataFrame:
    """Point-in-time RFM at the start of every month, from earlier rows only.

    Rows are aggregated once, by customer and month. A customer's months, at most as many as the
    table has, then add up from one snapshot to the next. Medians take one ranking of each
    customer's distinct amounts, which carry how often they had occurred by every snapshot.
    """
    starts = month_starts(df, time_col)
    timed = df.where(F.col(time_col).isNotNull() & F.col(customer_col).isNotNull())
    snaps = [F.timestamp_seconds(F.lit(int(s.timestamp()))) for s in starts]
    # the number of the first snapshot after a row
    first = sum(((s <= F.col(time_col)).cast("int") for s in snaps), F.lit(0))
    timed = timed.select(F.col(customer_col), F.col(time_col), F.col(amount_col).cast("double").alias("_amount"), first.alias("_first"))

    months = timed.groupBy(customer_col, "_first").agg(
        F.max(time_col).alias("last"), F.count(F.lit(1)).alias("rows"), F.count("_amount").alias("n"),
        F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("total"), F.coalesce(F.var_pop("_amount") * F.count("_amount"), F.lit(0.0)).alias("squares"))
    parts = ["last", "rows", "n", "total", "squares"]
    series = months.groupBy(customer_col).agg(F.sort_array(F.collect_list(F.struct("_first", *parts))).alias("_months"))
    at = F.explode(F.sequence(F.col("_months")[0]["_first"], F.lit(len(starts) - 1)))
    at_snapshot = series.where(F.size("_months") > 0).select(customer_col, "_months", at.alias("_at")).select(
        customer_col, "_at", F.aggregate(
            F.filter("_months", lambda m: m["_first"] <= F.col("_at")),
            F.struct(F.lit(None).cast("timestamp").alias("last"), *[F.lit(0).cast("long").alias(c) for c in ("rows", "n")],
                     *[F.lit(0.0).alias(c) for c in ("total", "squares")]), _add_month).alias("_s"))

    counts = timed.where(F.col("_amount").isNotNull()).groupBy(customer_col, "_amount").agg(
        *[F.count_if(F.col("_first") <= i).alias(f"_n{i}") for i in range(len(starts))])
    names = [f"_n{i}" for i in range(len(starts))]
    medians = medians_by_weight(counts, [customer_col], "_amount", names).select(
        F.col(customer_col).alias("_customer"), F.array(*[F.col(n) for n in names]).cast("array<double>").alias("_medians"))
    joined = at_snapshot.join(medians, F.col(customer_col) == F.col("_customer"), "left")
    n, total = F.col("_s.n"), F.col("_s.total")
    snapshot = F.get(F.array(*snaps).cast("array<timestamp>"), F.col("_at"))
    return joined.select(
        snapshot.alias("snapshot"), customer_col, tp.elapsed_days(snapshot, F.col("_s.last")).cast("int").alias("Recency"),
        F.col("_s.rows").alias("Frequency"), total.alias("Monetary"), _zero_if_null(F.get("_medians", F.col("_at"))).alias("MedianAmt"),
        F.when(n > 0, total / n).otherwise(0.0).alias("AvgAmt"), F.when(n > 1, F.sqrt(F.col("_s.squares") / (n - 1))).otherwise(0.0).alias("StdAmt"))


def _add_month(so_far: Column, month: Column) -> Column:
    """Totals of two sets of rows; ``squares`` are summed squares about the mean, which never cancel."""
    apart = F.try_divide(month["total"], month["n"]) - F.try_divide(so_far["total"], so_far["n"])
    between = F.when((so_far["n"] > 0) & (month["n"] > 0), apart * apart * so_far["n"] * month["n"] / (so_far["n"] + month["n"])).otherwise(0.0)
    return F.struct(F.greatest(so_far["last"], month["last"]).alias("last"),
                    *[(so_far[c] + month[c]).alias(c) for c in ("rows", "n", "total")],
                    (so_far["squares"] + month["squares"] + between).alias("squares"))
