"""Keeping the customer RFM table up to date with newly dropped transaction files.

Two keyed stores carry the state from run to run: the narrow columns that RFM needs, one row per
transaction, and the measures per customer. A new or corrected transaction replaces
its earlier copy in the first. A median cannot be corrected from its old value, so the customers
that gained or lost a row are aggregated again, from their own rows; all others keep their measures.
The customer measures are written before the transactions, so a run that is killed in between
leaves nothing undone that the next one does not do again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import timeparts as tp
from txnrisk.operators.customers import DAY_MICROS, rfm_measures
from txnrisk.plans.ingest import STORE_KEY, STORE_PREFER
from txnrisk.schema import AMOUNT, CUSTOMER_ID, TIME
from txnrisk.session import ensure_checkpoint_dir, input_key, new_output, run_id, use_utc, workspace_path
from txnrisk.sources import drops, store
from txnrisk.sources.tables import fingerprint, read_transactions, read_txn_drops

NARROW = ["TransactionId", CUSTOMER_ID, TIME, AMOUNT]
AMOUNT_MEASURES = ["Monetary", "MedianAmt", "AvgAmt", "StdAmt"]
CUSTOMER_STORE = ([CUSTOMER_ID], ["refreshed"])


def refresh_customer_rfm(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """RFM of every customer over all transactions and the dropped files so far, with what the files at hand changed.

    Each transaction table has one lasting state unless ``state_dir`` names another. Files may arrive over
    any number of runs, and again. Rejected lines are quarantined and the table is written to a new folder.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    history = read_transactions(spark, tables_dir).select(*NARROW)
    lines = read_txn_drops(spark, tables_dir)
    judged = drops.judge_lines(lines)
    drops.rejected_lines(judged).union(drops.bad_headers(lines)).write.parquet(new_output(spark, tables_dir, "customer_rfm", "quarantine"))
    new = drops.accepted_transactions(judged).select(*NARROW, *STORE_PREFER).checkpoint()

    root = state_dir or workspace_path(spark, "customer_rfm", "state", input_key(tables_dir), fingerprint(history).replace(":", "-"))
    update_state(history, new, root)
    measures = store.read_current(spark, f"{root}/customers", *CUSTOMER_STORE)
    latest = store.read_current(spark, f"{root}/transactions", STORE_KEY, STORE_PREFER).agg(F.unix_micros(F.max(TIME)).alias("t")).first()["t"]
    snapshot = F.timestamp_micros(F.lit(None if latest is None else latest + DAY_MICROS).cast("long"))

    def per_customer(rows: DataFrame, **columns: Column) -> DataFrame:
        return rows.groupBy(F.col(CUSTOMER_ID).alias("_customer")).agg(*[c.alias(name) for name, c in columns.items()])

    before = per_customer(history, Frequency_before=F.count(F.lit(1)), Monetary_before=F.sum(AMOUNT))
    counts = per_customer(new, new_transactions=F.count(F.lit(1)))
    table = measures
    for other in (counts, before):
        table = table.join(other, F.col(CUSTOMER_ID) == F.col("_customer"), "left").drop("_customer")
    path = new_output(spark, tables_dir, "customer_rfm", "table")
    table.select(
        CUSTOMER_ID, F.coalesce(tp.elapsed_days(snapshot, F.col("last_time")), F.lit(0)).alias("Recency"), "Frequency", *AMOUNT_MEASURES,
        *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (
            ("new_transactions", "long"), ("Frequency_before", "long"), ("Monetary_before", "double"))],
    ).write.parquet(path)
    return spark.read.parquet(path)


def update_state(history: DataFrame, new: DataFrame, root: str) -> None:
    """Bring both stores below ``root`` up to date with ``new`` transactions; ``history`` fills them the first time."""
    spark = history.sparkSession
    known = store.read_current(spark, f"{root}/transactions", STORE_KEY, STORE_PREFER)
    if known is None:
        copies = history.groupBy("TransactionId").agg(
            F.first(F.struct(*NARROW[1:])).alias("_t"), F.count(F.lit(1)).cast("int").alias("copies"))
        arrived = copies.select("TransactionId", "_t.*", "copies", F.lit("").alias("source_file"), F.lit(0).alias("source_line")).unionByName(
            new.withColumn("copies", F.lit(1)))
        rows, changed = arrived, arrived.select(CUSTOMER_ID).distinct()
    else:
        arrived = new.withColumn("copies", F.lit(1))
        replaced = known.join(new.select("TransactionId"), "TransactionId", "left_semi")
        changed = replaced.select(CUSTOMER_ID).union(new.select(CUSTOMER_ID)).distinct().checkpoint()
        rows = known.join(changed, CUSTOMER_ID, "left_semi").unionByName(arrived)
    rows = store.latest(rows, STORE_KEY, STORE_PREFER).checkpoint()
    each = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))  # repeats in the history count
    measured = rfm_measures(each, F.lit(None).cast("timestamp")).drop("Recency").join(
        rows.groupBy(CUSTOMER_ID).agg(F.max(TIME).alias("last_time")), CUSTOMER_ID)
    measured = changed.where(F.col(CUSTOMER_ID).isNotNull()).join(measured, CUSTOMER_ID, "left").fillna(0, ["Frequency", *AMOUNT_MEASURES])
    store.upsert(spark, f"{root}/customers", measured.withColumn("refreshed", F.lit(run_id())), *CUSTOMER_STORE)
    store.upsert(spark, f"{root}/transactions", arrived, STORE_KEY, STORE_PREFER)
