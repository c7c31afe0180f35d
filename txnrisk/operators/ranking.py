"""Exact ranks, quantiles and modes that stay distributed under skew.

A plain ``Window.partitionBy(key).orderBy(v)`` puts a whole key group in one
task, and Spark's ``percentile`` merges a group's distinct values in one
buffer. Both break when one customer holds a third of the rows, or when the
"group" is a whole column of a 100 TB table. The operators here avoid that:

1. pre-aggregate repeated ``(key, value)`` pairs into weights (map-side
   combine, so repeats never cross the network one by one);
2. range-partition by ``(key, order)``, which splits a hot key over many
   partitions, each of bounded size;
3. take running sums inside each partition and add the sums of the earlier
   partitions of the same key (a table of at most one row per partition and
   key, tiny next to the data). The partition-tagged rows are checkpointed so
   both uses see one and the same range partitioning.

That yields, for every row, the weight of the rows before it in its key group,
which exact quantiles, ranked splits and stratified folds are built from.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import ensure_checkpoint_dir, shuffle_partitions

BEFORE = "_before"
TOTAL = "_total"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    weight: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_before`` and ``_total`` to every row.

    ``_before`` is the summed weight (1 per row unless ``weight`` names a
    column) of the rows that come before this one within its ``keys`` group,
    in ``order``; ``_total`` is the group's summed weight. Rows that tie on
    ``order`` are ranked in an arbitrary order among themselves, so callers
    make ``order`` total wherever ties could be told apart.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    summed = running_totals(df.withColumn("_w", w), keys, order, ["_w"], num_partitions)
    return summed.select(*df.columns, F.col("_w_before").alias(BEFORE), F.col("_w_total").alias(TOTAL))


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], weights: Sequence[str],
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total`` to every row, for each of the whole-number columns ``weights``."""
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    keys = list(keys)
    order_cols = _cols(order)

    ranged = (
        df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols)
        .withColumn("_pid", F.spark_partition_id())
    )
    local = Window.partitionBy("_pid", *keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The partition ids must be the same in both branches below (the rows and
    # the per-partition totals). Range bounds are sampled per evaluation, so
    # the tagged rows are written once to the shared checkpoint folder; a
    # reliable checkpoint also survives executor loss.
    ensure_checkpoint_dir(spark)
    tagged = ranged.select("*", *[F.sum(w).over(local).alias(f"_local_{w}") for w in weights]).checkpoint(eager=True)

    blocks = tagged.groupBy("_pid", *keys).agg(*[F.sum(w).alias(f"_block_{w}") for w in weights])
    by_key = Window.partitionBy(*keys)
    earlier = by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("_pid").alias("_bpid"),
        *[F.col(k).alias(f"_b_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_block_{w}").over(earlier), F.lit(0)).alias(f"_offset_{w}") for w in weights],
        *[F.sum(f"_block_{w}").over(by_key).alias(f"{w}_total") for w in weights],
    )
    cond = tagged["_pid"] == blocks["_bpid"]
    for k in keys:
        cond = cond & tagged[k].eqNullSafe(blocks[f"_b_{k}"])
    joined = tagged.join(blocks, cond, "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_offset_{w}") + F.col(f"_local_{w}") - F.col(w)).alias(f"{w}_before") for w in weights],
        *[F.col(f"{w}_total") for w in weights],
    )


MOST_VALUES = 1_000_000
"""Distinct values of a group that one task may hold to find its quantiles."""


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    num_partitions: int | None = None,
    most_values: int = MOST_VALUES,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per ``keys`` group.

    For ``n`` non-null values sorted ascending, quantile ``p`` sits at 0-based
    position ``p * (n - 1)`` and is interpolated between its two neighbours
    (so 1, 2, 3, 10 have median 2.5 and quartiles 1.75 and 4.75). Nulls are
    skipped; a group with no value has no output row.

    Distinct values are counted first. If no group has more than ``most_values`` of them, each
    is finished by one task; otherwise the values of all groups are ranked over ranges.

    Returns ``keys..., q (index into probs), p, quantile``.
    """
    keys = list(keys)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    largest = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("n")).first()["n"] or 0
    if largest <= most_values:
        places = F.array(*[F.struct(F.lit(i).alias("q"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
        found = counts.groupBy(*keys).agg(F.percentile(F.col(value).cast("double"), [float(p) for p in probs], F.col("_cnt")).alias("_found"))
        return found.select(*keys, F.posexplode("_found").alias("_at", "quantile"), places.alias("_places")).select(
            *keys, F.get("_places", F.col("_at"))["q"].alias("q"), F.get("_places", F.col("_at"))["p"].alias("p"), "quantile")
    ranked = rank_within(counts, keys, [value], weight="_cnt", num_partitions=num_partitions)
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    exploded = ranked.select(
        *keys, value, BEFORE, TOTAL, "_cnt", F.posexplode(probs_arr).alias("q", "p")
    )
    pos = F.col("p") * (F.col(TOTAL) - 1)
    lo = F.floor(pos)
    hi = F.ceil(pos)
    start = F.col(BEFORE)
    end = F.col(BEFORE) + F.col("_cnt")
    covers_lo = (start <= lo) & (lo < end)
    covers_hi = (start <= hi) & (hi < end)
    picked = exploded.where(covers_lo | covers_hi).select(
        *keys,
        "q",
        "p",
        pos.alias("_pos"),
        lo.alias("_lo"),
        F.when(covers_lo, F.col(value)).alias("_vlo"),
        F.when(covers_hi, F.col(value)).alias("_vhi"),
    )
    agg = picked.groupBy(*keys, "q", "p").agg(
        F.max("_pos").alias("_pos"),
        F.max("_lo").alias("_lo"),
        F.max("_vlo").alias("_vlo"),
        F.max("_vhi").alias("_vhi"),
    )
    frac = F.col("_pos") - F.col("_lo")
    quantile = F.when(frac == 0, F.col("_vlo")).otherwise(
        F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac
    )
    return agg.select(*keys, "q", "p", quantile.cast("double").alias("quantile"))


def quantiles_wide(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    named_probs: dict[str, float],
    num_partitions: int | None = None,
) -> DataFrame:
    """``exact_quantiles`` pivoted to one column per name: ``keys..., <name>...``."""
    names = list(named_probs)
    long = exact_quantiles(df, keys, value, [named_probs[n] for n in names], num_partitions)
    aggs = [F.max(F.when(F.col("q") == i, F.col("quantile"))).alias(n) for i, n in enumerate(names)]
    if keys:
        return long.groupBy(*keys).agg(*aggs)
    return long.agg(*aggs)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median per group (mean of the middle pair for an even count)."""
    return quantiles_wide(df, keys, value, {name: 0.5})


def medians_by_weight(df: DataFrame, keys: Sequence[str], value: str, weights: Sequence[str]) -> DataFrame:
    """Exact medians of ``value`` per group, one for each way of counting its rows.

    Every column of ``weights`` says how often a row counts. All medians come from one ranking; each is named after its
    column, and null where nothing counts.
    """
    ranked = running_totals(df.where(F.col(value).isNotNull()), keys, [value], weights)
    picks = []
    for w in weights:
        start, end, total = F.col(f"{w}_before"), F.col(f"{w}_before") + F.col(w), F.col(f"{w}_total")
        for side, place in (("lo", F.floor((total - 1) / 2)), ("hi", F.floor(total / 2))):
            picks.append(F.max(F.when((start <= place) & (place < end), F.col(value))).alias(f"_{side}_{w}"))
    found = ranked.groupBy(*keys).agg(*picks)
    return found.select(*keys, *[(F.col(f"_lo_{w}") + (F.col(f"_hi_{w}") - F.col(f"_lo_{w}")) / 2).alias(w) for w in weights])


PAIRS_PER_TASK = 1_000_000
"""Values that a task of :func:`value_counts` gets at most, if all of them differ."""


def value_counts(df: DataFrame, cols: Sequence[str], pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """``column_name, position, value, count`` of the non-null values, as text, of each column.

    An id column has about as many values as rows, so tasks must grow in number with the table, not in size. Each
    batch of rows is counted where it is read, so a value that most rows share is not sent row by row.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, column in enumerate(batch.columns):
                values, counts = column.drop_null().value_counts().flatten()
                yield pa.RecordBatch.from_pydict({"position": pa.repeat(pa.scalar(i, pa.int32()), len(values)), "value": values, "count": counts})

    tasks = max(shuffle_partitions(df.sparkSession), -(-df.count() * len(cols) // pairs_per_task))
    texts = df.select(*[F.col(c).cast("string").alias(f"_{i}") for i, c in enumerate(cols)])
    counted = texts.mapInArrow(count, "position int, value string, count bigint").repartition(tasks, "position", "value")
    names = F.array(*map(F.lit, cols))
    return counted.groupBy("position", "value").agg(F.sum("count").alias("count")).select(
        F.get(names, F.col("position")).alias("column_name"), "position", "value", "count")


def commonest(counts: DataFrame, keys: Sequence[str], value: str, count: str, name: str = "mode") -> DataFrame:
    """Commonest ``value`` per group of counted values; ties go to the smallest value.

    Returns ``keys..., <name>, <name>_count``.
    """
    best = F.min(F.struct((-F.col(count)).alias("neg"), F.col(value).alias("v")))
    grouped = counts.groupBy(*keys) if keys else counts
    out = grouped.agg(best.alias("_best"))
    return out.select(
        *keys,
        F.col("_best.v").alias(name),
        (-F.col("_best.neg")).cast("long").alias(f"{name}_count"),
    )
