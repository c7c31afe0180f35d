"""What a customer did in the hours before each transaction, however many transactions it has.

Most customers have few transactions. One window over a customer's rows in order of time then finds everything,
and each row moves to its customer once.

Such a window breaks when one customer holds a large share of the table. For customers with very many rows time is
cut into slots, and a span is a whole number of slots. The rows in the span
before a time in slot ``s`` are then those of ``s`` before it, all rows of the whole slots between, and rows of
the slot one span back that lie as far into their slot as that time or further. So a row only meets
rows of its own slot and of one earlier slot per span; the slots between count by their totals.
No task has to hold more of such a customer than that.

Sums add up parts and never subtract running totals, so small amounts after large ones keep
their digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import timeparts as tp

SLOT = tp.MICROS_PER_HOUR
MOST_ROWS = 3_000
"""Rows of a key that one window may hold. Its work for a row grows with the rows in the span before it; if many more lie there, slots take less."""
KEY_GROUPS = 65_536
"""Keys are told apart by a hash of so many values, so the list of those with many rows stays short at any table size."""


def look_back(rows: DataFrame, key: str, time: str, amount: str, spans: dict[str, int], keep: list[str],
              slot: int = SLOT, most_rows: int = MOST_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """``keep``, then ``count_<name>`` and ``amount_<name>`` of every span, and ``seconds_since_previous``.

    ``spans`` maps names to microseconds, multiples of ``slot``. A span reaches from its length before a
    row's time up to that time, which is left out, so rows at the same instant do not count each
    other. All results are null where ``key`` or ``time`` is, and such rows count for no other.

    Keys with over ``most_rows`` rows are worked on slot by slot. ``counted`` may name a table that has at least the
    rows of ``rows`` and is cheaper to read, to count them in.
    """
    if any(span % slot or span <= 0 for span in spans.values()):
        raise ValueError(f"spans must be multiples of {slot} microseconds: {spans}")
    large = _large_groups(rows if counted is None else counted, key, most_rows)
    if not large:
        return _by_key(rows, key, time, amount, spans, keep)
    is_large = _group(key).isin(large) & F.col(key).isNotNull() & F.col(time).isNotNull()
    return _by_slot(rows.where(is_large), key, time, amount, spans, keep, slot).unionByName(
        _by_key(rows.where(~is_large), key, time, amount, spans, keep))


def _group(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))


def _large_groups(rows: DataFrame, key: str, most_rows: int) -> list[int]:
    """The groups of keys in which one has over ``most_rows`` rows."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") > most_rows).select(F.pmod("_hash", F.lit(KEY_GROUPS))).distinct().collect()]


def _by_key(rows: DataFrame, key: str, time: str, amount: str, spans: dict[str, int], keep: list[str]) -> DataFrame:
    """All results from one window over the rows of each key."""
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    # rows without key or time would all meet in one task; each goes its own way
    apart = F.when(~usable, F.xxhash64(*keep))
    timed = rows.select(*dict.fromkeys([*keep, key]), F.col(amount).cast("double").alias("_amount"), tp.micros(time).alias("_at"), apart.alias("_apart"))
    by_time = Window.partitionBy(key, "_apart").orderBy("_at")
    found = {}
    for name, span in spans.items():
        before = by_time.rangeBetween(-span, -1)
        found[f"count_{name}"] = F.count(F.lit(1)).over(before)
        found[f"amount_{name}"] = F.coalesce(F.sum("_amount").over(before), F.lit(0.0))
    previous = F.max("_at").over(by_time.rangeBetween(Window.unboundedPreceding, -1))
    found["seconds_since_previous"] = (F.col("_at") - previous) / 1e6
    return timed.select(*keep, *[F.when(F.col("_apart").isNull(), value).alias(name) for name, value in found.items()])


def _by_slot(rows: DataFrame, key: str, time: str, amount: str, spans: dict[str, int], keep: list[str], slot: int) -> DataFrame:
    """The same for rows that have a key and a time, of which no task gets more than those of a few slots of a key."""
    steps = {name: span // slot for name, span in spans.items()}
    into = F.pmod(tp.micros(time), F.lit(slot))
    timed = rows.select(
        F.struct(*keep).alias("_row"), F.col(key).alias("_key"), ((tp.micros(time) - into) / F.lit(slot)).cast("long").alias("_slot"),
        into.alias("_into"), F.col(amount).cast("double").alias("_amount"))

    # every row goes to its own slot, and to the slots from which a span reaches back into its own
    places = F.array(*[F.struct(F.lit(kind).alias("_kind"), F.lit(step).alias("_step")) for kind, step in {"own": 0, **steps}.items()])
    met = timed.select("*", F.inline(places)).select(
        F.when(F.col("_kind") == "own", F.col("_row")).alias("_row"), "_key", (F.col("_slot") + F.col("_step")).alias("_slot"), "_into", "_amount", "_kind")
    met = met.unionByName(_earlier_slots(timed, steps, slot).withColumn("_kind", F.lit("earlier")), allowMissingColumns=True)

    own = F.col("_kind") == "own"
    group = Window.partitionBy("_key", "_slot")
    before = group.orderBy("_into").rangeBetween(Window.unboundedPreceding, -1)
    from_there_on = group.orderBy(F.desc("_into")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # windows of one order are asked for together and share a sort
    found = {"_n": F.count(F.when(own, 1)).over(before), "_sum": F.sum(F.when(own, F.col("_amount"))).over(before),
             "_last": F.max(F.when(own, F.col("_into"))).over(before), "_last_earlier": F.max("_last_before").over(group)}
    for name in spans:
        late = F.col("_kind") == name
        found |= {f"_between_n_{name}": F.max(f"_n_{name}").over(group), f"_late_n_{name}": F.count(F.when(late, 1)).over(from_there_on),
                  f"_between_sum_{name}": F.max(f"_sum_{name}").over(group), f"_late_sum_{name}": F.sum(F.when(late, F.col("_amount"))).over(from_there_on)}
    start = F.col("_slot") * slot
    last = F.coalesce(start + F.col("_last"), F.col("_last_earlier"))
    results = {}
    for name in spans:
        results[f"count_{name}"] = _sum("_n", f"_between_n_{name}", f"_late_n_{name}").cast("long")
        results[f"amount_{name}"] = _sum("_sum", f"_between_sum_{name}", f"_late_sum_{name}").cast("double")
    results["seconds_since_previous"] = (start + F.col("_into") - last) / 1e6
    return met.withColumns(found).where(own).select("_row.*", *[value.alias(name) for name, value in results.items()])


def _sum(*parts: str) -> Column:
    return sum((F.coalesce(p, F.lit(0)) for p in parts), F.lit(0))


def _earlier_slots(timed: DataFrame, steps: dict[str, int], slot: int) -> DataFrame:
    """Per customer and slot with rows: totals of the whole slots between it and the start of each span, and the last time before it.

    A customer has at most as many slots as the table's time has, whatever its number of rows.
    """
    slots = timed.groupBy("_key", "_slot").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_amount").alias("_sum"), (F.col("_slot") * slot + F.max("_into")).alias("_latest"))
    by_time = Window.partitionBy("_key").orderBy("_slot")
    between = {name: by_time.rangeBetween(1 - step, -1) for name, step in steps.items() if step > 1}
    none = {name: F.lit(None) for name in steps}
    return slots.select(
        "_key", "_slot", F.max("_latest").over(by_time.rangeBetween(Window.unboundedPreceding, -1)).alias("_last_before"),
        *[(F.sum("_n").over(between[n]) if n in between else none[n]).cast("long").alias(f"_n_{n}") for n in steps],
        *[(F.sum("_sum").over(between[n]) if n in between else none[n]).cast("double").alias(f"_sum_{n}") for n in steps])
