"""Mixing sources to target weights by entropy balancing.

How many words the mix takes of every source is given; how often it takes each document is
not. Of all rates that meet the targets, entropy balancing picks those nearest to what the
documents were worth before (``prior``, 1 for all by default) in relative entropy. They are
``prior * exp(tilt)``, at most ``most``, with one tilt for a source, and the tilts
solve a convex dual problem. Newton's method finds all of them at once: a step sums the words
taken at the present tilts and their slope, over the documents of every source. Documents
of one source and prior count as one there, so they are read once and not in every step.

Rates are then rounded into copies. Every document gets the whole part of its rate. The words still
missing come from further copies, given out in the order of a hash that favours documents with a
larger fraction, until the source has its target to the word; so one document a source may end
with part of a copy. Running sums over ranges of that order do this without gathering a
source in one task. Everything is DataFrame code.

A null text has no words, a null source is a source of its own, and repeated rows are
documents of their own. A source without words takes none. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.components import stored
from txnrisk.operators.ranking import BEFORE, rank_within

WHITE = " \t\n\x0b\f\r"
MOST = 3
STEPS = 100
CLOSE = 1e-9


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    marks = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w"), WHITE, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def share_out(sources: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = MOST) -> DataFrame:
    """Add ``target``: all words shared among ``sources`` (``source``, ``source_size``) by weight.

    Weights go round the sources by code point, null last. A target stops at ``most`` times the source's
    size; the excess goes to the others by weight. All targets are thus one ``level`` times the weight, or
    the limit where that is less. The level rises until everything is shared out.
    """
    ordered = rank_within(sources.withColumn("_all", F.lit(1)), ["_all"], [F.col("source").isNull(), "source"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col(BEFORE) % len(weights) + 1).cast("int"))
    weighed = stored(ordered.select("source", "source_size", weight.alias("weight")), "weights")
    full = F.col("source_size") * F.lit(float(most))
    level, before = 0.0, -1.0
    while level > before:
        free = full > F.col("weight") * level
        sums = weighed.agg(F.sum("source_size").alias("all"), F.sum(F.when(~free, full)).alias("full"),
                           F.sum(F.when(free, F.col("weight"))).alias("weight")).first()
        if not sums["weight"]:
            break
        before, level = level, (sums["all"] - (sums["full"] or 0)) / sums["weight"]
    return weighed.select("source", "source_size", F.least(full, F.col("weight") * level).alias("target"))


def find_tilts(documents: DataFrame, targets: DataFrame, most: int = MOST) -> DataFrame:
    """``source`` and ``tilt`` from ``documents`` (``source``, ``prior``, ``size``) and ``targets`` (``source``, ``target``).

    Solves ``sum(size * min(most, prior * exp(tilt))) = target`` for every source.
    """
    alike = stored(documents.groupBy("source", "prior").agg(F.sum("size").alias("size")).where("size > 0 AND prior > 0"), "alike")
    goals = targets.select(F.col("source").alias("_source"), "target")
    tilts = stored(targets.where("source_size > 0 AND target > 0").select("source", F.lit(0.0).alias("tilt"), F.lit(1.0).alias("off")), "tilts")
    for _ in range(STEPS):
        now = tilts.select(F.col("source").alias("_at"), "tilt")
        rate = F.col("prior") * F.exp("tilt")
        taken = alike.join(now, F.col("source").eqNullSafe(F.col("_at"))).groupBy("source", "tilt").agg(
            F.sum(F.col("size") * F.least(rate, F.lit(float(most)))).alias("taken"),
            F.sum(F.when(rate < most, F.col("size") * rate).otherwise(0.0)).alias("slope"))
        missing = F.col("target") - F.col("taken")
        step = F.when(F.col("slope") > 0, missing / F.col("slope")).otherwise(F.signum(missing))
        tilts = stored(taken.join(goals, F.col("source").eqNullSafe(F.col("_source"))).select(
            "source", (F.col("tilt") + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), step))).alias("tilt"),
            (F.abs(missing) / F.col("target")).alias("off")), "tilts")
        if tilts.where(F.col("off") > CLOSE).isEmpty():
            break
    return tilts.select("source", "tilt")


def mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = MOST, prior: str | None = None, seed: int = 42) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``rate``, ``copies`` (whole ones) and ``taken`` of every document.

    ``prior`` names a column of ``docs`` with what a document is worth; null counts as 0.
    """
    worth = F.coalesce(F.col(prior).cast("double"), F.lit(0.0)) if prior else F.lit(1.0)
    sized = stored(docs.select("doc_id", "source", worth.alias("prior"), count_words(F.col("text")).alias("size")), "sizes")
    targets = stored(share_out(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets")
    tilts = find_tilts(sized, targets, most).select(F.col("source").alias("_tilted"), "tilt")
    goals = stored(targets.join(tilts, F.col("source").eqNullSafe(F.col("_tilted")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "tilt"), "goals")

    rated = sized.join(goals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "rate", F.coalesce(F.least(F.col("prior") * F.exp("tilt"), F.lit(float(most))), F.lit(0.0)))
    rate = F.round("rate", 9)  # the last digits of a solved tilt must not cost a whole copy
    chance = (F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(2**52 - 1) + 1) / F.lit(2.0**52)
    rated = rated.withColumns({"whole": F.floor(rate), "turn": F.when(rate > F.floor(rate), chance / (rate - F.floor(rate))).otherwise(F.lit(float("inf")))})
    whole = rated.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("given"))
    whole = stored(whole, "given").select(F.col("source").alias("_source"), "given")
    ranked = rank_within(rated, ["source"], ["turn", "doc_id", "size"], weight="size")
    left = F.round("target").cast("long") - F.col("given") - F.col(BEFORE)
    room = F.when(F.col("whole") < most, F.col("size")).otherwise(F.lit(0))
    taken = F.col("whole") * F.col("size") + F.greatest(F.lit(0), F.least(left, room))
    return ranked.join(whole, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", "rate", F.when(F.col("size") > 0, F.floor(taken / F.col("size"))).otherwise(0).alias("copies"),
        taken.cast("long").alias("taken"))
