"""Structured Streaming jobs.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch's output to a folder named by the batch id, replacing it when a
batch is replayed after a failure. A restart from the checkpoint therefore
neither loses nor double-counts rows. The job functions run the stream until
the input available now is consumed (``trigger(availableNow=True)``) and
return the resulting table; pass ``work_dir`` to resume an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import timeparts as tp
from txnrisk.operators import requests as req
from txnrisk.plans.ingest import STORE_KEY, STORE_PREFER
from txnrisk.plans.scoring import load_scorer, score_valid_requests
from txnrisk.schema import AMOUNT, CUSTOMER_ID, TIME, TRANSACTION_FIELDS
from txnrisk.session import run_id, use_utc, workspace_path
from txnrisk.sources import drops, store
from txnrisk.sources.tables import conform_transactions, table_path


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table in ``path``, or an empty one if no batch has written it."""
    if not store.is_directory(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    """The stream's folder: a new one, or that of the earlier run that ``work_dir`` names.

    A replayed batch replaces its own folder there, so a folder of anything else is refused.
    """
    if work_dir and store.exists(spark, work_dir) and not store.exists(spark, f"{work_dir}/checkpoint"):
        raise ValueError(f"{work_dir} exists but holds no stream to resume; name a new folder")
    return work_dir or workspace_path(spark, "streams", name, run_id())


def _source(spark: SparkSession, tables_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a table stored as a folder of Parquet files, or as one file.

    A single-file table is streamed from its folder with a name filter, since
    the file source watches folders. A batch takes all files that are there, or
    ``max_files`` of them.
    """
    path = table_path(tables_dir, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if store.is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


def transaction_file_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Ingest dropped transaction files as they arrive.

    New files are read once each (the file source records them in the
    checkpoint). Every batch is judged like the batch ingest; its rejected lines
    and its accepted copies go to the batch's own folders, so a batch costs what it
    brings, however large the store is. Returns the store as of the available
    files: of each transaction the copy with the greatest (file, line).
    """
    use_utc(spark)
    work = _work(spark, "transaction_file_stream", work_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_name", "line_no", "line")
        judged = drops.judge_lines(lines).persist()
        drops.rejected_lines(judged).union(drops.bad_headers(lines)).write.mode("overwrite").parquet(_batch_dir(f"{work}/quarantine", batch_id))
        drops.accepted_transactions(judged).write.mode("overwrite").parquet(_batch_dir(f"{work}/transactions", batch_id))
        judged.unpersist()

    _run(_source(spark, tables_dir, "txn_drops", max_files).writeStream.foreachBatch(per_batch), f"{work}/checkpoint")
    fields = ", ".join(f"{name} {kind.simpleString()}" for name, kind in TRANSACTION_FIELDS)
    copies = _written(spark, f"{work}/transactions", f"{fields}, source_file string, source_line int")
    return store.latest(copies.drop("batch_id"), STORE_KEY, STORE_PREFER)


def score_request_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         model_uri: str = "models:/txn_risk/1", max_files: int | None = None) -> DataFrame:
    """Score requests continuously: one response per request id, rejects kept.

    The scorer is loaded once when the stream starts. Every id is answered however
    late it arrives, on the earliest of the deliveries that its first batch holds. So the
    ids seen are kept for good, with that delivery; they live in RocksDB, on the executors'
    disks, not in memory. Responses and rejects of each batch land in that batch's folder.
    """
    use_utc(spark)
    work = _work(spark, "score_request_stream", work_dir)
    scorer = load_scorer(spark, tables_dir, model_uri)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = _source(spark, tables_dir, "score_requests", max_files).select(
        F.col("request_id").cast("bigint"), F.col("received_at").cast("timestamp"), F.col("body").cast("string"))
    # The current time is one and the same within a batch: an id with two such times had been answered before.
    seen = stream.withColumn("batch_time", F.current_timestamp()).groupBy("request_id").agg(
        F.min(F.struct("received_at", "body")).alias("delivery"), F.min("batch_time").alias("since"), F.max("batch_time").alias("until"))
    first = seen.where("since = until").select("request_id", "delivery.*")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        judged = req.validate(batch).persist()
        judged.where(~F.col("valid")).select("request_id", "received_at", "body", "reject_reason").write.mode(
            "overwrite").parquet(_batch_dir(f"{work}/rejects", batch_id))
        score_valid_requests(judged, scorer).write.mode("overwrite").parquet(
            _batch_dir(f"{work}/responses", batch_id))
        judged.unpersist()

    _run(first.writeStream.outputMode("update").foreachBatch(per_batch), f"{work}/checkpoint")
    schema = "request_id bigint, customer_id string, risk_probability double, risk_category string, " \
             "model_name string, model_version string"
    return _written(spark, f"{work}/responses", schema).select(
        "request_id", "customer_id", "risk_probability", "risk_category", "model_name", "model_version")


def daily_activity_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Per-day rows, signed amount and distinct customers, kept up to date.

    Each batch adds pre-aggregated (day, customer) increments; distinct
    customers are exact because the increments keep the customer key. They are
    stored by day: after each batch the days it touched, and no others, are read
    and written as that batch's update. Late rows simply add to their day.
    Returns the day table over all increments.
    """
    use_utc(spark)
    work = _work(spark, "daily_activity_stream", work_dir)
    inc_root = f"{work}/increments"
    schema = f"{CUSTOMER_ID} string, rows bigint, amount double, batch_id bigint, day date"
    stream = conform_transactions(_source(spark, tables_dir, "transactions", max_files))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        inc = batch.where(F.col(TIME).isNotNull()).groupBy(
            tp.utc_date(F.col(TIME)).alias("day"), F.col(CUSTOMER_ID)).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(AMOUNT).alias("amount"))
        inc.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(_batch_dir(inc_root, batch_id))
        increments = _written(spark, inc_root, schema)
        touched = [r["day"] for r in increments.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        updated = _day_table(increments.where(F.col("day").isin(touched)))
        updated.write.mode("overwrite").parquet(_batch_dir(f"{work}/updates", batch_id))

    _run(stream.writeStream.foreachBatch(per_batch), f"{work}/checkpoint")
    return _day_table(_written(spark, inc_root, schema))


def _day_table(increments: DataFrame) -> DataFrame:
    return increments.groupBy("day").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        F.count_distinct(CUSTOMER_ID).cast("long").alias("customers"),
    )


def customer_rfm_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each customer's last time, row count and signed total, kept up to date.

    A streaming aggregation in update mode: the state store holds one small
    record per customer and is checkpointed. Each batch's updated customers
    are written to that batch's folder; the current table is the latest
    update per customer.
    """
    use_utc(spark)
    work = _work(spark, "customer_rfm_stream", work_dir)
    stream = conform_transactions(_source(spark, tables_dir, "transactions"))
    agg = stream.where(F.col(CUSTOMER_ID).isNotNull()).groupBy(CUSTOMER_ID).agg(
        F.max(TIME).alias("last_time"), F.count(F.lit(1)).alias("Frequency"), F.sum(AMOUNT).alias("_sum"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(CUSTOMER_ID, "last_time", F.col("Frequency").cast("long"),
                     F.coalesce(F.col("_sum"), F.lit(0.0)).alias("Monetary"),
                     F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite").parquet(
            _batch_dir(f"{work}/updates", batch_id))

    _run(agg.writeStream.outputMode("update").foreachBatch(per_batch), f"{work}/checkpoint")
    schema = "CustomerId string, last_time timestamp, Frequency bigint, Monetary double, batch_id bigint"
    updates = _written(spark, f"{work}/updates", schema)
    latest = updates.groupBy(CUSTOMER_ID).agg(
        F.max(F.struct("batch_id", "last_time", "Frequency", "Monetary")).alias("_b"))
    return latest.select(CUSTOMER_ID, F.col("_b.last_time").alias("last_time"),
                         F.col("_b.Frequency").alias("Frequency"), F.col("_b.Monetary").alias("Monetary"))
