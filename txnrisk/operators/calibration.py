"""Isotonic calibration: the never-falling function of a score that lies nearest to 0/1 outcomes.

Scores are counted first, then dealt in ranges. Every range pools neighbouring scores as long as
a lower one has at least as many hits per row as the next (pool adjacent violators), and the pools of
all ranges are pooled again, one task a group. Pools have rising shares of hits, and n rows
allow no more than about n to the power of two thirds of different shares in a row, so those
tasks stay small, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import shuffle_partitions

POOL = ["score_from", "score_to", "rows", "hits"]


def pool(steps: Iterable[tuple[float, float, int, int]]) -> list[tuple[float, float, int, int]]:
    """Steps by rising score, each as first and last score, rows and hits, joined until their shares of hits rise."""
    out: list[tuple[float, float, int, int]] = []
    for first, last, rows, hits in steps:
        while out and out[-1][3] * rows >= hits * out[-1][2]:
            before = out.pop()
            first, rows, hits = before[0], rows + before[2], hits + before[3]
        out.append((first, last, rows, hits))
    return out


def calibrate(scored: DataFrame, group: str, score: str, outcome: str) -> DataFrame:
    """``group, step`` (from 1)``, score_from, score_to, rows, hits`` and ``calibrated``, the share of hits of every step.

    ``outcome`` is 0 or 1, and neither it nor ``score`` is null.
    """
    counts = scored.groupBy(group, F.col(score).alias("score_from")).agg(F.count(F.lit(1)).alias("rows"), F.sum(outcome).cast("long").alias("hits"))
    ranges = counts.repartitionByRange(shuffle_partitions(scored.sparkSession), group, "score_from").sortWithinPartitions(group, "score_from")
    ranges = ranges.select(group, "score_from", F.col("score_from").alias("score_to"), "rows", "hits")

    def pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, steps = None, []
        for batch in batches:
            for name, part in batch.groupby(group, sort=False):
                if name != now and steps:
                    yield pd.DataFrame(steps, columns=POOL).assign(**{group: now})[[group, *POOL]]
                    steps = []
                now, steps = name, pool([*steps, *part[POOL].itertuples(index=False, name=None)])
        if steps:
            yield pd.DataFrame(steps, columns=POOL).assign(**{group: now})[[group, *POOL]]

    def pool_group(part: pd.DataFrame) -> pd.DataFrame:
        steps = pool(part.sort_values("score_from")[POOL].itertuples(index=False, name=None))
        return pd.DataFrame(steps, columns=POOL).assign(**{group: part[group].iloc[0]})[[group, *POOL]]

    pooled = ranges.mapInPandas(pool_range, ranges.schema).groupBy(group).applyInPandas(pool_group, ranges.schema)
    number = F.row_number().over(Window.partitionBy(group).orderBy("score_from"))
    return pooled.select(group, number.alias("step"), *POOL, (F.col("hits") / F.col("rows")).alias("calibrated"))
