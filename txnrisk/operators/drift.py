"""How far the values of a table's columns have moved from a stored or earlier distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.profile import stack
from txnrisk.operators.ranking import exact_quantiles
from txnrisk.session import ensure_checkpoint_dir

LEAST_SHARE = 0.0001


def decile_edges(rows: DataFrame, columns: list[str], bins: int = 10) -> dict[str, list[float]]:
    """Inner edges of equally filled bins, per numeric column; none for a column without values."""
    quantiles = exact_quantiles(stack(rows, columns, "double"), ["column_name"], "value", [i / bins for i in range(1, bins)])
    edges: dict[str, list[float]] = {c: [] for c in columns}
    for r in quantiles.orderBy("q").collect():
        edges[r["column_name"]].append(r["quantile"])
    return edges


def bin_number(column: str, edges: list[float]) -> Column:
    """The number of edges below a value; null for null."""
    value = F.col(column).cast("double")
    return F.when(value.isNotNull(), sum(((value > e).cast("int") for e in edges), F.lit(0)))


def _gap(share: Column, other: Column) -> Column:
    return (share - other) * F.ln(share / other)


def drift_by_period(rows: DataFrame, period: Column, known: Column, numeric: list[str], categorical: list[str],
                    least_share: float = LEAST_SHARE) -> DataFrame:
    """``period, feature, rows, psi``: the population stability of every column, per period.

    The rows where ``known`` holds are what each period is compared with, whatever their own period. All rows
    with a non-null ``period`` are compared. Numeric columns are cut at the deciles of the known
    rows; categorical ones count by value. Null is a bin of its own. Shares below ``least_share`` are raised to it.

    One pass counts all columns. A period lacks many of the bins of a column with many values; what
    those add is summed once for all periods, less the part of the bins that the period does have.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    edges = decile_edges(rows.where(known), numeric)
    bins = {c: bin_number(c, edges[c]).cast("string") for c in numeric} | {c: F.col(c).cast("string") for c in categorical}
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), b.alias("bin")) for c, b in bins.items()]))
    counts = rows.select(period.alias("period"), known.alias("known"), entries.alias("_e")).groupBy(
        "period", "known", "_e.feature", "_e.bin").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def shares(found: DataFrame, keys: list[str]) -> DataFrame:
        """Share of each bin among the rows of its ``keys``, and their number."""
        all_rows = found.groupBy(*keys).agg(F.sum("n").alias("rows"))
        per_bin = found.groupBy(*keys, "bin").agg(F.sum("n").alias("n")).join(all_rows, keys)
        return per_bin.withColumn("share", F.greatest(F.col("n") / F.col("rows"), F.lit(least_share)))

    before = shares(counts.where("known"), ["feature"]).select(
        F.col("feature").alias("_feature"), F.col("bin").alias("_bin"), F.col("share").alias("_share"))
    missing = _gap(F.lit(least_share), F.col("_share"))
    if_absent = before.groupBy(F.col("_feature").alias("feature")).agg(F.sum(missing).alias("_if_absent"))
    now = shares(counts.where(F.col("period").isNotNull()), ["period", "feature"])
    both = now.join(before, (F.col("feature") == F.col("_feature")) & F.col("bin").eqNullSafe(F.col("_bin")), "left")
    present = _gap(F.col("share"), F.coalesce("_share", F.lit(least_share))) - F.coalesce(missing, F.lit(0.0))
    found = both.groupBy("period", "feature").agg(F.max("rows").alias("rows"), F.sum(present).alias("_present")).join(if_absent, "feature", "left")
    psi = F.greatest(F.col("_present") + F.coalesce("_if_absent", F.lit(0.0)), F.lit(0.0))
    return found.select("period", "feature", "rows", psi.alias("psi"))
