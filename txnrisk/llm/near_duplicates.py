"""Exact Jaccard join of word-shingle sets by partitions of the shingle universe.

Two sets with a similarity of at least 0.8 differ in at most a ninth of their
summed sizes. Hash the universe of shingles into more segments than that: then
some segments of the two sets are equal. So each document is indexed under
hashes of its segments, and only documents that share one are compared.

- Sizes fall into bands, and each band has its own number of segments. A
  document takes part in its own band and, where smaller partners lie there, in
  the band below.
- Costs decide which segments are indexed. With ``d`` differences allowed, one of
  the ``d + 1`` rarest segments must be shared, and segments with more shingles
  are rarer. So each document spends its ``d + 1`` entries on its fullest
  segments, and empty ones, which match by chance, cost nothing.
- Small sets have few shingles to tell segments apart. There, half as many
  segments do, each indexed whole and with every single shingle left out.

Candidates are compared on their full shingle sets, so results are exact.
Large groups never turn into all their pairs: copies join through their smallest
id, and members of an index entry are first compared with its smallest id only.
What is then still apart is compared across components, after a lower bound on
the difference has been taken from 1024-bit parity sketches.

Null, empty and blank texts have no shingles and link with nothing. Rows that share
a ``doc_id`` count as one document that is similar to whatever any of them is; rows
without an id are in no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import binary_rows, bound_batches, row_blocks, utf8_view
from txnrisk.llm.components import connected_components, stored
from txnrisk.llm.shingles import BLOCK_BYTES, mix, shingle_sets

SPARE = 1.3
"""Segments for each difference allowed."""
FEW = 3
"""Up to so many differences, segments are indexed with single shingles left out."""
SKETCH_BITS = 1024
GROUP_BLOCK = 2048
SEEN = 500_000


def _band_starts() -> list[int]:
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(int(starts[-1] * 2.5) + 1)
    return starts


BANDS = np.array(_band_starts())


def index_entries(shingles: np.ndarray) -> np.ndarray:
    """Hashes under which a set is found by every set that is similar to it."""
    n = len(shingles)
    if not n:
        return np.zeros(0, np.uint64)
    own = int(np.searchsorted(BANDS, n, side="right")) - 1
    schemes = [(own, n // 4)]  # the partner has up to n / 0.8 shingles
    if own and 5 * (BANDS[own] - 1) >= 4 * n:
        schemes.append((own - 1, (n + int(BANDS[own]) - 1) // 9))
    values, out = mix(shingles + np.uint64(1)), []
    for band, differences in schemes:
        most = (int(BANDS[band + 1]) - 1) // 4
        segments = most // 2 + 1 if most <= FEW else int(SPARE * (most + 1)) + 1
        place = ((shingles >> np.uint64(20)) % np.uint64(segments)).astype(np.int64)
        sums = np.zeros(segments, np.uint64)
        np.add.at(sums, place, values)
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
        if most <= FEW:
            out += [mix(sums + salt), mix(sums[place] - values + salt[place])]
            continue
        entries, filled = mix(sums + salt), np.bincount(place, minlength=segments)
        out.append(entries[np.lexsort((entries, -filled))[:differences + 1]])
    return np.unique(np.concatenate(out))


def _describe(docs: DataFrame) -> DataFrame:
    """Size, set hash and index entries of every document.

    A task gives entries only to the first document with a given set, so that a
    set which many documents share reaches each entry once per task. Rows without
    an id link with nothing and get none.
    """
    source = docs.select("doc_id", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            data, offsets = utf8_view(batch.column(1))
            for a, b in row_blocks(offsets, BLOCK_BYTES):
                hashes, sizes, entries = [], [], []
                for shingles, known in zip(shingle_sets(data, offsets[a:b + 1]), batch.column(0)[a:b].is_valid().to_pylist()):
                    whole = int(mix(shingles).sum(dtype=np.uint64))
                    entries.append(index_entries(shingles) if known and whole not in seen else np.zeros(0, np.uint64))
                    if known:
                        seen.add(whole)
                    hashes.append(whole)
                    sizes.append(len(shingles))
                if len(seen) > SEEN:
                    seen.clear()
                ends = np.cumsum([0, *map(len, entries)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b], pa.array(sizes, pa.int64()), pa.array(np.array(hashes, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(entries).view(np.int64))),
                ], names=["doc_id", "n_shingles", "set_hash", "entries"])

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_shingles long, set_hash long, entries array<long>")


def _shared_entries(described: DataFrame) -> DataFrame:
    """``entry``, ``doc_id`` and the entry's smallest id ``first``, of entries with several documents.

    Rows arrive in the order of their entries and pass by in batches, so the size of an
    entry does not matter.
    """
    rows = described.where("doc_id is not null").select(F.explode("entries").alias("entry"), "doc_id")
    rows = rows.repartition("entry").sortWithinPartitions("entry", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry = doc = np.zeros(0, np.int64)
        told = 0  # rows at the front that were given out with the batch before
        for batch in batches:
            entry = np.concatenate((entry, batch.column(0).to_numpy()))
            doc = np.concatenate((doc, batch.column(1).to_numpy()))
            starts = np.flatnonzero(np.concatenate(([True], entry[1:] != entry[:-1])))
            sizes = np.diff(np.append(starts, len(entry)))
            out = np.repeat(sizes > 1, sizes)
            out[:told] = False
            yield pa.RecordBatch.from_arrays(
                [pa.array(entry[out]), pa.array(doc[out]), pa.array(np.repeat(doc[starts], sizes)[out])], names=["entry", "doc_id", "first"])
            told = int(sizes[-1] > 1)
            entry, doc = entry[starts[-1]:][:1], doc[starts[-1]:][:1]

    return rows.mapInArrow(run, "entry long, doc_id long, first long")


def _full_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Shingle set and parity sketch of the documents in ``chosen``."""
    source = docs.select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_view(batch.column(1))
            for a, b in row_blocks(offsets, BLOCK_BYTES):
                sets = shingle_sets(data, offsets[a:b + 1])
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                sketches = [np.packbits(np.bincount((s % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64))), binary_rows(sketches),
                ], names=["doc_id", "shingles", "sketch"])

    return source.mapInArrow(run, "doc_id long, shingles array<long>, sketch binary")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets have a similarity of at least 0.8."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    counted = both.select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return counted.where("100 * shared >= 80 * (total - shared)").select("a", "b")


def _pairs_apart(members: DataFrame) -> DataFrame:
    """Pairs of one entry that lie in two components and may be similar.

    An entry with many members is cut into blocks, and each two blocks are compared
    in a group of their own, so a task holds two blocks at most beside a batch.
    """
    sizes = members.groupBy("entry").agg(
        F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high").select("entry", F.ceil(F.col("size") / GROUP_BLOCK).cast("int").alias("blocks"))
    rows = members.join(sizes, "entry").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})

    columns = ["entry", "x", "y", "own", "doc_id", "component", "n_shingles", "sketch"]
    rows = rows.select(columns).repartition("entry", "x", "y").sortWithinPartitions("entry", "x", "y")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []  # of the group that the next batch may go on with
        for batch in batches:
            table = pa.Table.from_batches([*rest, batch]).combine_chunks()
            group = _group_numbers(table)
            cut = int(np.searchsorted(group, group[-1])) if len(group) else 0
            yield _compare_groups(table.slice(0, cut), group[:cut])
            rest = table.slice(cut).to_batches()
        if rest:
            table = pa.Table.from_batches(rest)
            yield _compare_groups(table, _group_numbers(table))

    return rows.mapInArrow(run, "a long, b long").distinct()


def _group_numbers(table: pa.Table) -> np.ndarray:
    entry, x, y = (table[c].to_numpy() for c in ("entry", "x", "y"))
    new = (entry[1:] != entry[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
    return np.concatenate((np.zeros(min(1, len(entry)), np.int64), np.cumsum(new)))


def _compare_groups(table: pa.Table, group: np.ndarray) -> pa.RecordBatch:
    """Pairs of one group that may be similar; all groups at once, by the distance of their rows."""
    x, y, own, doc, component, size = (table[c].to_numpy() for c in ("x", "y", "own", "doc_id", "component", "n_shingles"))
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(doc), SKETCH_BITS // 64)
    found, left, step = [np.zeros((2, 0), np.int64)], np.arange(len(doc)), 0
    while len(left):
        step += 1
        left = left[left + step < len(doc)]
        left = left[group[left] == group[left + step]]
        a, b = left, left + step
        near = (component[a] != component[b]) & ((own[a] != own[b]) | (x[a] == y[a]))
        near &= 5 * np.minimum(size[a], size[b]) >= 4 * np.maximum(size[a], size[b])
        a, b = a[near], b[near]
        near = 9 * np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64) <= size[a] + size[b]
        found.append(np.sort(np.stack((doc[a[near]], doc[b[near]])), axis=0))
    a, b = np.unique(np.concatenate(found, axis=1), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable through similar documents."""
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = stored(_describe(docs), "described")
    known = described.where("n_shingles > 0 and doc_id is not null").select("doc_id", "n_shingles", "set_hash")
    classes = known.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("copy_of"))
    copies = stored(known.join(classes, ["n_shingles", "set_hash"]).where("doc_id != copy_of").select("doc_id", "copy_of").distinct(), "copies")
    # an id with several texts stands for itself: its copy has only one of them
    several = known.groupBy("doc_id").agg(F.min("set_hash").alias("low"), F.max("set_hash").alias("high")).where("low < high")
    several = stored(several.select("doc_id"), "several")
    original = copies.groupBy("doc_id").agg(F.min("copy_of").alias("copy_of")).join(several, "doc_id", "left_anti")

    shared = stored(_shared_entries(described), "shared")
    pairs = shared.where("doc_id != first").select("first", "doc_id").distinct()
    for column, name in (("first", "a"), ("doc_id", "b")):
        pairs = pairs.join(original.select(F.col("doc_id").alias(column), F.col("copy_of").alias(f"{name}_of")), column, "left")
    pairs = pairs.select(F.coalesce("a_of", "first").alias("x"), F.coalesce("b_of", "doc_id").alias("y")).where("x != y")
    pairs = stored(pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "pairs")

    members = shared.join(original, "doc_id", "left").select("entry", F.coalesce("copy_of", "doc_id").alias("doc_id"))
    chosen = stored(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id"), "chosen")
    sets = stored(_full_sets(docs, chosen), "sets")
    links = stored(_similar(pairs, sets), "similar")
    components = connected_components(links)

    sizes = sets.select("doc_id", "sketch", F.size("shingles").cast("long").alias("n_shingles"))
    placed = sizes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    apart = _pairs_apart(members.distinct().join(placed, "doc_id")).join(pairs, ["a", "b"], "left_anti")
    late = _similar(stored(apart, "apart"), sets)
    everything = copies.select(F.col("copy_of").alias("a"), F.col("doc_id").alias("b")).union(links).union(late)
    components = connected_components(everything).withColumnRenamed("node", "doc_id")
    return described.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
