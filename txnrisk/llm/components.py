"""Intermediate tables in the shared folder, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import run_id, workspace_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below the shared folder in ``spark.checkpoint.dir`` and read it back.

    This ends its lineage: a lost executor costs no more than the tasks at hand.
    """
    path = workspace_path(frame.sparkSession, "corpus", run_id(), name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to clash with no column of ``frame``."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of ``links``.

    ``links`` has columns ``a`` and ``b``. In every round a node takes the smallest
    component among its neighbours and then the component of that component, so
    the rounds grow with the logarithm of the longest path, not with its length.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    state = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(state, both["b"] == state["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        joined = state.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        up = state.select(F.col("node").alias("next"), F.col("component").alias("above"))
        moved = stored(joined.join(up, "next").select("node", F.least("next", "above").alias("component"), "old"), "components")
        state = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return state
