"""Session helpers shared by all jobs.

Jobs never create their own session: a caller (a scheduler, a notebook, a test)
owns it. Jobs write their durable outputs (models, stores, reject tables,
streaming checkpoints) below the shared folder that the cluster names in
``spark.checkpoint.dir``; that setting is read from the session.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "txnrisk"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone every calendar rule uses."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises a clear error when the session names none: on a cluster that folder
    must be shared storage, so the library never invents a local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder where "
            "jobs keep models, stores and checkpoints"
        )
    return root.rstrip("/")


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<spark.checkpoint.dir>/txnrisk``."""
    return "/".join([checkpoint_root(spark), APP_FOLDER, *parts])


def input_key(tables_dir: str) -> str:
    """A short stable key of an input location, so outputs of different inputs do not mix."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``sc.checkpoint`` the configured folder so ``df.checkpoint()`` works."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(workspace_path(spark, "lineage"))


def run_id() -> str:
    """A unique id for one run of a job; later runs sort after earlier ones."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"


def new_output(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A path that no run has written yet, for what a job makes from one input.

    Jobs never replace what is there: the last folder by name is the newest output.
    """
    return workspace_path(spark, *parts, input_key(tables_dir), run_id())


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used for range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
