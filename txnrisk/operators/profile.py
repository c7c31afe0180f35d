"""Profiling reports of a table: types, nulls, statistics, correlation, outliers.

Columns are stacked into ``(column_name, value)`` rows so each report is one
grouped aggregation over all columns, never a job per column. Reports return
small tables; only scalars that steer a later step (fences, bin ranges,
decile edges) reach the driver, and those are bounded by the column count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import timeparts as tp
from txnrisk.operators.ranking import exact_quantiles, quantiles_wide, value_counts
from txnrisk.session import shuffle_partitions

SQRT_2PI = math.sqrt(2 * math.pi)


def stack(df: DataFrame, cols: list[str], cast: str) -> DataFrame:
    """``(column_name, position, value)`` rows, one per input cell."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                 F.col(c).cast(cast).alias("value"))
        for i, c in enumerate(cols)
    ]
    return df.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def column_list(df: DataFrame, cols: list[str]) -> DataFrame:
    """A frame of ``(column_name, position)`` for ``cols``, derived from ``df``'s session."""
    return df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(cols)], "column_name string, position int"
    )


# --------------------------------------------------------------- structure

ROWS_PER_TASK = 250_000
"""Rows that a task of :func:`row_occurrences` gets at most, if all of them differ."""


def row_occurrences(df: DataFrame, rows_per_task: int = ROWS_PER_TASK, row_hash: str | None = None) -> DataFrame:
    """Each distinct full row with ``occurrences``; nulls compare equal.

    Nearly all rows differ, so tasks must grow in number with the table, not in size. Each batch of rows is counted
    where it is read, so copies of one row are not sent one by one. Rows are dealt by a hash, which is ``row_hash`` if
    they have such a column.
    """
    names = [f"_{i}" for i in range(len(df.columns))]
    rows = df.toDF(*names).withColumn("occurrences", F.lit(1).cast("long"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = pa.Table.from_batches([batch]).group_by(names, use_threads=False).aggregate([("occurrences", "sum")])
            yield from counted.select([*names, "occurrences_sum"]).rename_columns(batch.schema.names).to_batches()

    tasks = max(shuffle_partitions(df.sparkSession), -(-df.count() // rows_per_task))
    counted = rows.mapInArrow(count, rows.schema)
    if row_hash:
        dealt, keys = counted.repartition(tasks, names[df.columns.index(row_hash)]), names
    else:
        dealt, keys = counted.withColumn("_row", F.xxhash64(*names)).repartition(tasks, "_row"), ["_row", *names]
    return dealt.groupBy(*keys).agg(F.sum("occurrences").alias("occurrences")).drop("_row").toDF(*df.columns, "occurrences")


def dataset_summary(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Rows, column counts by kind, missing cells and duplicate rows, in one row.

    One grouping by the full row gives both the distinct-row count and, via
    each group's null count times its size, the missing cells.
    """
    nulls_in_row = sum(F.col(c).isNull().cast("long") for c in df.columns)
    groups = row_occurrences(df).withColumnRenamed("occurrences", "_n")
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.lit(len(df.columns)).alias("columns"),
        F.lit(len(numeric)).alias("numeric_columns"),
        F.lit(len(categorical)).alias("categorical_columns"),
        F.coalesce(F.sum(nulls_in_row * F.col("_n")), F.lit(0)).cast("long").alias("missing_cells"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct full rows occurring at least twice, with their occurrence count."""
    occ = row_occurrences(df)
    return occ.where(F.col("occurrences") > 1).select(*df.columns, F.col("occurrences").cast("long"))


def repeated_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Ids in more than one row, with their row count and distinct full-row versions.

    Rows of one id are told apart by two unrelated hashes of all their columns, 96 bits together, so no other
    column has to move.
    """
    # a hash skips nulls, so it also gets their places
    row = [F.array(*[F.col(c).isNull() for c in df.columns]), *df.columns]
    versions = row_occurrences(df.select(id_col, F.xxhash64(*row).alias("_hash"), F.hash(*row).alias("_second_hash")), row_hash="_hash")
    per_id = versions.groupBy(id_col).agg(
        F.sum("occurrences").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("rows") > 1).select(
        id_col, F.col("rows").cast("long"), F.col("versions").cast("long")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, type, non-null and null counts and null percent of every column."""
    n = F.count(F.lit(1))
    agg = df.agg(n.alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    long = agg.select("_rows", F.explode(F.array(*entries)).alias("_e")).select("_rows", "_e.*")
    nulls = F.col("_rows") - F.col("non_null")
    pct = F.when(F.col("_rows") > 0, F.bround(F.lit(100.0) * nulls / F.col("_rows"), 2))
    return long.select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.col("non_null").cast("long"), nulls.cast("long").alias("nulls"), pct.cast("double").alias("null_pct"),
    )


def missing_report(profile: DataFrame) -> DataFrame:
    """Columns with nulls, ranked by null count (earlier column first on ties)."""
    # The profile has one row per column, so a global window is tiny.
    order = Window.orderBy(F.desc("nulls"), F.asc("position"))
    return profile.where(F.col("nulls") > 0).select(
        F.row_number().over(order).cast("int").alias("rank"), "column_name", "nulls", "null_pct"
    )


# --------------------------------------------------------------- numerics

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def numeric_describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    long = stack(df, cols, "double")
    basic = long.groupBy("column_name", "position").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = quantiles_wide(long, ["column_name"], "value", QUARTILES)
    return basic.join(q, "column_name", "left").orderBy("position").select(
        "column_name", F.col("count").cast("long"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def shape_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Population skewness, excess kurtosis, min, max, range and IQR per column."""
    long = stack(df, cols, "double")
    basic = long.groupBy("column_name", "position").agg(
        F.skewness("value").alias("skewness"),
        F.kurtosis("value").alias("kurtosis"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = quantiles_wide(long, ["column_name"], "value", {"q25": 0.25, "q75": 0.75})
    return basic.join(q, "column_name", "left").orderBy("position").select(
        "column_name", "skewness", "kurtosis", "min", "max",
        (F.col("max") - F.col("min")).alias("range"), (F.col("q75") - F.col("q25")).alias("iqr"),
    )


def fences(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact quartiles and the 1.5 IQR fences per column (one row per column)."""
    long = stack(df, cols, "double")
    q = quantiles_wide(long, ["column_name"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column_name", "q1", "median", "q3",
        (F.col("q1") - F.lit(1.5) * iqr).alias("lower"), (F.col("q3") + F.lit(1.5) * iqr).alias("upper"),
    )


def _outlier_counts(long: DataFrame, bounds: DataFrame, cols: list[str], rows: Column) -> DataFrame:
    # The bounds table has one row per column, a size fixed by the schema, so
    # broadcasting it is safe at any data volume.
    joined = long.join(F.broadcast(bounds), "column_name", "left")
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    return joined.groupBy("column_name", "position").agg(F.count_if(outside).alias("outliers"))


def outlier_summary(df: DataFrame, cols: list[str], bounds: DataFrame | None = None) -> DataFrame:
    """Fences, outliers strictly outside them, and their percent of all rows."""
    bounds = bounds if bounds is not None else fences(df, cols)
    long = stack(df, cols, "double")
    counts = _outlier_counts(long, bounds.select("column_name", "lower", "upper"), cols, F.lit(1))
    rows = df.count()
    out = counts.join(bounds, "column_name", "left")
    pct = F.lit(100.0) * F.col("outliers") / F.lit(rows) if rows else F.lit(None).cast("double")
    return out.orderBy("position").select(
        "column_name", "q1", "q3", "lower", "upper", F.col("outliers").cast("long"), pct.alias("outlier_pct"),
    )


def top_outlier_columns(summary: DataFrame, cols: list[str], k: int = 6) -> DataFrame:
    """The k columns with the highest outlier percent; earlier column wins ties."""
    pos = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    # One row per column: a global window over the summary is tiny.
    order = Window.orderBy(F.desc("outlier_pct"), pos)
    ranked = summary.select("column_name", "outlier_pct", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(F.col("rank").cast("int"), "column_name", "outlier_pct")


def outlier_rows(df: DataFrame, column: str, id_col: str = "TransactionId") -> DataFrame:
    """Rows whose value lies strictly outside the exact 1.5 IQR fences."""
    b = fences(df, [column]).first()
    if b is None:
        return df.select(id_col, column, F.lit(None).cast("double").alias("lower"),
                         F.lit(None).cast("double").alias("upper")).limit(0)
    v = F.col(column)
    return df.where((v < F.lit(b["lower"])) | (v > F.lit(b["upper"]))).select(
        id_col, v, F.lit(b["lower"]).alias("lower"), F.lit(b["upper"]).alias("upper")
    )


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, whiskers (never inside the box) and fliers per column."""
    bounds = fences(df, cols)
    long = stack(df, cols, "double").join(F.broadcast(bounds), "column_name", "left")
    v = F.col("value")
    inner = long.groupBy("column_name", "position").agg(
        F.min(F.when(v >= F.col("lower"), v)).alias("_lo_in"),
        F.max(F.when(v <= F.col("upper"), v)).alias("_hi_in"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
    ).where(F.col("q1").isNotNull())
    whiskers = inner.select(
        "column_name", "position", "q1", "median", "q3",
        F.least(F.col("q1"), F.col("_lo_in")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_hi_in")).alias("whisker_high"),
    )
    flier = stack(df, cols, "double").join(F.broadcast(whiskers.select("column_name", "whisker_low", "whisker_high")),
                                           "column_name")
    fl = flier.groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high"))).alias("fliers")
    )
    return whiskers.join(fl, "column_name", "left").orderBy("position").select(
        "column_name", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.coalesce(F.col("fliers"), F.lit(0)).cast("long").alias("fliers"),
    )


def histogram(df: DataFrame, cols: list[str], bins: int = 50) -> DataFrame:
    """Equal-width bin counts from min to max, empty bins kept.

    Bin ``i`` holds ``lo + i*w <= v < lo + (i+1)*w``, and the last bin also the
    maximum; a constant column spans ``v - 0.5`` to ``v + 0.5``.
    """
    long = stack(df, cols, "double").where(F.col("value").isNotNull())
    rng = long.groupBy("column_name", "position").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    rng = rng.select(
        "column_name", "position",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # One row per column: safe to broadcast.
    joined = long.join(F.broadcast(rng), "column_name")
    raw = F.floor((F.col("value") - F.col("lo")) / F.col("w"))
    fixed = (
        F.when(F.col("value") < F.col("lo") + raw * F.col("w"), raw - 1)
        .when(F.col("value") >= F.col("lo") + (raw + 1) * F.col("w"), raw + 1)
        .otherwise(raw)
    )
    binned = joined.select("column_name", F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("column_name", "position", "lo", "w",
                      F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").orderBy("position", "bin").select(
        "column_name", F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def density_profile(df: DataFrame, cols: list[str], points: int = 100) -> DataFrame:
    """Mean, median and a Gaussian kernel density at evenly spaced points.

    Bandwidth is ``sample std * n^(-1/5)``. Repeated values are counted once
    with a weight, then every distinct value adds its kernel to each point, so
    the work is distinct values times points, aggregated map-side.
    """
    long = stack(df, cols, "double").where(F.col("value").isNotNull())
    stats = long.groupBy("column_name", "position").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("mn"), F.max("value").alias("mx"),
    ).where((F.col("mx") > F.col("mn")) & (F.col("sd") > 0))
    med = quantiles_wide(long, ["column_name"], "value", {"median": 0.5})
    stats = stats.join(med, "column_name", "left").withColumn(
        "h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    weights = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    # One row per column: safe to broadcast.
    small = F.broadcast(stats.select("column_name", "n", "h", "mn", "mx"))
    contrib = weights.join(small, "column_name").select(
        "column_name", "value", "cnt", "n", "h", "mn", "mx",
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i", "point"),
    )
    x = F.col("mn") + F.col("point") * (F.col("mx") - F.col("mn")) / F.lit(points - 1)
    u = (x - F.col("value")) / F.col("h")
    kern = F.col("cnt") * F.exp(-(u * u) / 2)
    dens = contrib.groupBy("column_name", "point").agg(
        F.sum(kern).alias("_k"), F.first(x).alias("x"), F.first("n").alias("n"), F.first("h").alias("h")
    )
    return dens.join(stats.select("column_name", "position", "mean", "median"), "column_name").orderBy(
        "position", "point"
    ).select(
        "column_name", F.col("point").cast("int"), "x",
        (F.col("_k") / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))).alias("density"),
        "mean", "median",
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every ordered pair on rows where both are present.

    Uses ``regr_sxy / sqrt(regr_sxx * regr_syy)``, which skips rows with a
    null in either column and gives null (not an error) for a constant column.
    """
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(len(cols)) if i <= j]
    for i, j in pairs:
        a, b = cols[i], cols[j]
        aggs += [
            F.regr_count(F.col(b), F.col(a)).alias(f"n_{i}_{j}"),
            F.regr_sxy(F.col(b), F.col(a)).alias(f"sxy_{i}_{j}"),
            F.regr_sxx(F.col(b), F.col(a)).alias(f"sxx_{i}_{j}"),
            F.regr_syy(F.col(b), F.col(a)).alias(f"syy_{i}_{j}"),
        ]
    agg = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        n, sxy, sxx, syy = (F.col(f"{p}_{i}_{j}") for p in ("n", "sxy", "sxx", "syy"))
        ok = (n >= 2) & (sxx > 0) & (syy > 0)
        r = F.lit(1.0) if i == j else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy)))
        val = F.when(ok, r)
        entries.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                                F.lit(i).alias("pa"), F.lit(j).alias("pb"), val.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b"),
                                    F.lit(j).alias("pa"), F.lit(i).alias("pb"), val.alias("r")))
    return agg.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*").orderBy("pa", "pb").select(
        "col_a", "col_b", F.col("r").cast("double")
    )


def high_correlations(df: DataFrame, cols: list[str], threshold: float = 0.7) -> DataFrame:
    """Pairs (earlier, later) with ``abs(r) > threshold``, strongest first."""
    m = correlation_matrix(df, cols)
    pa = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("col_a"))
    pb = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("col_b"))
    upper = m.where((pa < pb) & (F.abs("r") > threshold)).select("col_a", "col_b", "r", pa.alias("pa"), pb.alias("pb"))
    order = Window.orderBy(F.desc(F.abs("r")), "pa", "pb")
    return upper.select(F.row_number().over(order).cast("int").alias("rank"), "col_a", "col_b", "r")


# ------------------------------------------------------------------ text

def cardinality(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact distinct non-null values per column (0 for an all-null column)."""
    counts = value_counts(df, cols).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return column_list(df, cols).join(counts, "column_name", "left").orderBy("position").select(
        "column_name", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values")
    )


def top_values(df: DataFrame, cols: list[str], k: int = 10) -> DataFrame:
    """The k commonest values per column (ties by value), with percent of all rows.

    Spark plans the per-column limit as a partial top-k before the shuffle, so
    an id column with a distinct value per row sends only k rows per partition.
    """
    counts = value_counts(df, cols)
    order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    rows = df.count()
    return ranked.orderBy("position", "rank").select(
        "column_name", F.col("rank").cast("int"), "value", F.col("count").cast("long"),
        (F.lit(100.0) * F.col("count") / F.lit(max(rows, 1))).alias("pct"),
    )


def category_shares(df: DataFrame, cols: list[str], min_levels: int = 2, max_levels: int = 10) -> DataFrame:
    """Each level's percent of the column's non-null rows, for columns with few levels."""
    counts = value_counts(df, cols)
    per_col = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("levels"), F.sum("count").alias("non_null")
    ).where(F.col("levels").between(min_levels, max_levels))
    # At most one row per column: safe to broadcast.
    return counts.join(F.broadcast(per_col), "column_name").orderBy("position", "value").select(
        "column_name", "value", F.col("count").cast("long"),
        (F.lit(100.0) * F.col("count") / F.col("non_null")).alias("share"),
    )


# ------------------------------------------------------------------- rules

def row_rules() -> dict[str, Column]:
    """The business rules that a single row can break, each true where it does."""
    amt, val = F.col("Amount"), F.col("Value")
    return {
        "value_mismatch": F.coalesce(val != F.abs(amt), F.lit(False)),
        "negative_value": F.coalesce(val < 0, F.lit(False)),
        "null_amount": amt.isNull(),
        "null_customer": F.col("CustomerId").isNull(),
        "null_time": F.col("TransactionStartTime").isNull(),
        "fraud_not_binary": ~F.coalesce(F.col("FraudResult").isin(0, 1), F.lit(False)),
    }


def clean_transactions(df: DataFrame) -> DataFrame:
    """One row per TransactionId, spelled alike, with the business rules that it breaks in ``issues``.

    Category, channel and currency lose outer spaces and get one case. All else stays as it
    is, so cleaning a clean table changes nothing. Rows that share an id are copies, and one of them stays.
    """
    spelled = {"ProductCategory": F.lower, "ChannelId": F.upper, "CurrencyCode": F.upper}
    one = df.withColumns({c: case(F.trim(c)) for c, case in spelled.items()}).dropDuplicates(["TransactionId"])
    issues = F.array(*[F.when(broken, F.lit(name)) for name, broken in row_rules().items()])
    return one.select(*df.columns, F.array_compact(issues).alias("issues"))


def business_rule_checks(df: DataFrame) -> DataFrame:
    """Rows breaking each basic business rule, all rules always listed."""
    cur = F.col("CurrencyCode")
    rules = row_rules() | {"currency_variant": cur.isNotNull() & (cur != F.upper(F.trim(cur)))}
    groups = row_occurrences(df).withColumnRenamed("occurrences", "_n")
    agg = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).alias("repeated_row"),
        *[F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).alias(name) for name, cond in rules.items()],
    )
    names = list(rules) + ["repeated_row"]
    entries = [F.struct(F.lit(i).alias("_i"), F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations"))
               for i, n in enumerate(names)]
    return agg.select("_rows", F.explode(F.array(*entries)).alias("_e")).select("_rows", "_e.*").orderBy("_i").select(
        "rule", "violations",
        F.when(F.col("_rows") > 0, F.lit(100.0) * F.col("violations") / F.col("_rows")).alias("pct"),
    )


# -------------------------------------------------------------------- time

def time_span(df: DataFrame, time_col: str) -> DataFrame:
    """First and last time and the whole 24-hour periods between them."""
    agg = df.agg(F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time"))
    return agg.select("first_time", "last_time",
                      tp.elapsed_days(F.col("last_time"), F.col("first_time")).alias("span_days"))


def daily_counts(df: DataFrame, time_col: str) -> DataFrame:
    timed = df.where(F.col(time_col).isNotNull())
    return timed.groupBy(tp.utc_date(F.col(time_col)).alias("day")).agg(
        F.count(F.lit(1)).alias("rows")).orderBy("day")


def daily_count_stats(daily: DataFrame) -> DataFrame:
    """Days, mean, exact median, sample deviation, min and max of daily counts."""
    # One row per calendar day: the exact median's buffer is bounded by the span.
    return daily.agg(
        F.count(F.lit(1)).cast("long").alias("days"), F.avg("rows").alias("mean"),
        F.median(F.col("rows").cast("double")).alias("median"), F.stddev_samp("rows").alias("std"),
        F.min("rows").cast("long").alias("min"), F.max("rows").cast("long").alias("max"),
    )


def daily_amount(df: DataFrame, time_col: str, amount_col: str) -> DataFrame:
    timed = df.where(F.col(time_col).isNotNull())
    return timed.groupBy(tp.utc_date(F.col(time_col)).alias("day")).agg(
        F.coalesce(F.sum(amount_col), F.lit(0.0)).alias("amount")).orderBy("day")


def weekday_counts(df: DataFrame, time_col: str) -> DataFrame:
    """Rows per weekday, Monday 0 to Sunday 6, zero-filled to seven rows."""
    counts = df.where(F.col(time_col).isNotNull()).groupBy(tp.utc_weekday(F.col(time_col)).alias("weekday")).agg(
        F.count(F.lit(1)).alias("rows"))
    days = df.sparkSession.createDataFrame(list(enumerate(tp.WEEKDAY_NAMES)), "weekday int, name string")
    return days.join(counts, "weekday", "left").orderBy("weekday").select(
        F.col("weekday").cast("int"), "name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def amount_drift_by_week(df: DataFrame, time_col: str, amount_col: str, bins: int = 10,
                         floor_share: float = 0.0001) -> DataFrame:
    """Population stability index of each week's amount distribution against the table.

    Bins are cut at the exact deciles of all amounts; a value's bin is the
    number of edges strictly below it. Shares below ``floor_share`` are raised
    to it so the logarithm stays finite.
    """
    amounts = df.where(F.col(amount_col).isNotNull())
    probs = [i / bins for i in range(1, bins)]
    rows = exact_quantiles(amounts.select(F.lit(1).alias("_all"), amount_col), ["_all"], amount_col, probs).collect()
    edges = [r["quantile"] for r in sorted(rows, key=lambda r: r["q"])]
    amt = F.col(amount_col)
    bin_of = sum((amt > F.lit(e)).cast("int") for e in edges) if edges else F.lit(0)
    table_counts = amounts.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("c")).collect()
    total = sum(r["c"] for r in table_counts)
    if total == 0:
        return amounts.select(tp.week_start(F.col(time_col)).alias("week_start"),
                              F.lit(0).cast("long").alias("values"), F.lit(0.0).alias("psi")).limit(0)
    t_share = {b: 0 for b in range(bins)}
    for r in table_counts:
        t_share[r["bin"]] = r["c"] / total
    t_share = {b: max(s, floor_share) for b, s in t_share.items()}
    weekly = amounts.where(F.col(time_col).isNotNull()).groupBy(
        tp.week_start(F.col(time_col)).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("values"),
          *[F.count_if(bin_of == b).alias(f"b{b}") for b in range(bins)])
    terms = []
    for b in range(bins):
        w = F.greatest(F.col(f"b{b}") / F.col("values"), F.lit(floor_share))
        t = F.lit(t_share[b])
        terms.append((w - t) * F.ln(w / t))
    return weekly.select("week_start", F.col("values").cast("long"), sum(terms).alias("psi")).orderBy("week_start")

