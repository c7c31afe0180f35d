"""Placement of rows in shards through a permutation-filled look-up table.

Every shard has a preference order over the slots of a table of prime size: a
start and a step, both hashed from its name. Shards take turns claiming the
first slot of their order that is still free. The slots come out almost equally
shared, and adding or removing a shard moves few rows besides its own.

The table's size is a parameter (65,537 slots by default), whatever the data
holds, so it can be broadcast; a row's shard is then one look-up. Rows are
placed by the hash of their key; where the key is null, by that of their text,
so that rows without a key spread as well. Repeated rows share a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that holds each slot."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if not _is_prime(slots):
        raise ValueError("the number of slots must be prime, or steps would miss some of them")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "little") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "little") % (slots - 1) + 1 for d in digests]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
            if not free:
                return table


def assign_shards(rows: DataFrame, shards: Sequence[str], key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """``key``, ``slot``, ``shard`` and ``n_bytes`` of every row."""
    names = rows.sparkSession.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(fill_table(shards, slots))], "slot int, shard string"
    )
    hashed = F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key))
    placed = rows.select(
        key,
        F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"),
        F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("n_bytes"),
    )
    return placed.join(F.broadcast(names), "slot").select(key, "slot", "shard", "n_bytes")
