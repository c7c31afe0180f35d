"""Removal of byte strings that occurred before, anywhere in the collection.

Every byte that lies in a string of ``LENGTH`` bytes which also starts earlier, in a
document with a smaller id or further up in the same one, is removed. Strings
are judged on the input, whole texts, and never reach across documents.

1. Each string of ``LENGTH`` bytes contains an anchor: the one of its ``GRAM``-byte
   substrings with the smallest hash. Strings in a row mostly share theirs, so a text
   falls into segments, about one for every 35 bytes, and equal strings lie in
   segments of equal anchors. Only hashes of segments are shuffled.
2. A segment whose anchor occurs nowhere else has no repeats. One that was seen
   before as a whole is removed as a whole. What is left are the segments in which
   copied passages begin or end.
3. Those are compared column by column, all documents at once: aligned on their
   anchor, every document inserts one symbol each round, and the order of the
   prefixes so far and the symbol give the order of the longer ones. After each
   round, documents that share a rank share all bytes up to that column.

A task keeps one row for a segment that repeats within a batch, so text that a
third of all documents share is shuffled once per batch. Before step 3, segments are
dealt by a core of two thirds of a string, not by the anchor alone, which splits the
groups of short common lines by what surrounds them. A core that still has more than
``GROUP_ROWS`` rows is not compared in one task: the hashes of the strings around it are
counted instead, so neither memory nor the comparison depends on how common a line is.

Null and empty texts have nothing to remove. Rows without a ``doc_id`` are left as they
are; other ids are whole numbers. Repeated rows with one id and text count as one document and get equal
results. Several texts with one id count as parts of one document, in the order of a hash. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import binary_rows, bound_batches, utf8_view
from txnrisk.llm.components import stored
from txnrisk.llm.shingles import BASE, mix

LENGTH, GRAM = 100, 32
GRAMS = LENGTH - GRAM + 1
FLANK = (LENGTH - GRAM) // 2
CORE = LENGTH - FLANK
"""Strings that start up to FLANK bytes before a core of this length contain it."""
GROUP_ROWS = 1 << 16
"""Rows of one core that a task holds to compare them."""
BLOCK = 1 << 20
PART_BITS, START_BITS = 31, 32
"""A place in a document is the hash of its text and the byte where it starts, in one number."""
PLACE = np.uint64((1 << 21) - 1)
REPEAT, SEGMENT = 0, 1


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(BLOCK + 2 * LENGTH, base, np.uint64))))


class RunningHash:
    """Hashes of any substrings of a block, from running sums."""

    number = mix(np.arange(1, 257, dtype=np.uint64))
    power = _powers(BASE)
    inverse = _powers(pow(BASE, -1, 1 << 64))

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.number[data] * self.power[:len(data)])))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def segments(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For blocks of the texts: anchor hash, content hash, start in ``data``, number of
    strings and distance to the anchor of every segment."""
    ends = offsets[1:]
    for first in range(int(offsets[0]), int(offsets[-1]) - LENGTH + 1, BLOCK):
        block = data[first:min(first + BLOCK + LENGTH - 1, int(offsets[-1]))]
        hashes = RunningHash(block)
        grams = hashes.all(GRAM)
        least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        for step in (1, 2, 4, 8, 16, 32, GRAMS - 64):
            least = np.minimum(least[:-step], least[step:])
        anchor = (least & PLACE).astype(np.int64)
        n = len(anchor)
        across = np.zeros(n + LENGTH + 1, np.int32)  # strings that reach over the end of a text
        cut = ends[np.searchsorted(ends, first, side="right"):np.searchsorted(ends, first + n + LENGTH, side="left")] - first
        np.add.at(across, np.maximum(cut - LENGTH + 1, 0), 1)
        np.add.at(across, np.minimum(cut, n), -1)
        whole = np.cumsum(across[:n]) == 0
        change = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]))))
        count = np.diff(np.append(change, n))
        start, count = change[whole[change]], count[whole[change]]
        lead = anchor[start] - start
        content = mix(hashes(start, start + count + LENGTH - 1) + lead.astype(np.uint64))
        yield grams[anchor[start]], content, start + first, count, lead


def _union(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and adjoining intervals of one document made one; ``doc`` holds small numbers."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    shift = doc * (int(end.max()) + 2)  # documents side by side, apart from each other
    reach = np.maximum.accumulate(end + shift)
    new = np.concatenate(([True], (start + shift)[1:] > reach[:-1]))
    at = np.flatnonzero(new)
    return doc[at], start[at], (reach - shift)[np.append(at[1:], len(doc)) - 1]


SEGMENT_SCHEMA = "anchor long, content long, doc_id long, start long, size long, lead int, kind int"


def _table(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"long": np.int64, "int": np.int32}
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(kinds[f.split()[1]])) for c, f in zip(columns, schema.split(", "))]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _find_segments(docs: DataFrame) -> DataFrame:
    """Segments that are the first of their content in a batch, and removed stretches of the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_view(batch.column(1))
            ids, part = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            found = list(segments(data, offsets))
            if not found:
                continue
            anchor, content, place, count, lead = map(np.concatenate, zip(*found))
            row = np.searchsorted(offsets, place, side="right") - 1
            start, doc = place - offsets[row] + part[row], ids[row]
            both = anchor ^ (content << np.uint64(1))
            order = np.lexsort((start, doc, both))
            same = both[order][1:] == both[order][:-1]
            moved = (doc[order][1:] != doc[order][:-1]) | (start[order][1:] != start[order][:-1])
            later = np.zeros(len(order), bool)
            later[order[1:]] = same & moved
            # a repeated row's segments equal their first ones in place too: they repeat nothing
            first = np.flatnonzero(np.concatenate(([True], ~same)))
            origin = order[np.repeat(first, np.diff(np.append(first, len(order))))]
            later[order] &= (doc[order] != doc[origin]) | (start[order] != start[origin])
            keep = np.zeros(len(order), bool)
            keep[order[first]] = True
            yield _table(SEGMENT_SCHEMA, anchor[keep], content[keep], doc[keep], start[keep], count[keep], lead[keep], np.full(keep.sum(), SEGMENT))
            r, a, b = _union(row[later], (place - offsets[row])[later], (place - offsets[row] + count + LENGTH - 1)[later])
            a, b = a + part[r], b + part[r]
            spread = mix(mix(ids[r].view(np.uint64)) + a.astype(np.uint64))
            yield _table(SEGMENT_SCHEMA, spread, spread, ids[r], a, b - a, np.zeros(len(r)), np.full(len(r), REPEAT))

    return docs.mapInArrow(run, SEGMENT_SCHEMA)


def _sort_out(found: DataFrame) -> DataFrame:
    """Drop segments with unique anchors; turn repeats of whole segments into removed stretches.

    Rows arrive sorted and pass by in batches. Of an anchor that goes on in the next
    batch, its first row and the last content's first row are carried over.
    """
    rows = found.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried, told = None, np.zeros(0, bool)
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            if carried is not None:
                columns = [np.concatenate(pair) for pair in zip(carried, columns)]
            anchor, content, doc, start, size, _, kind = columns
            old = np.zeros(len(anchor), bool)
            old[:len(told)] = True
            done = old.copy()
            done[:len(told)] = told
            new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))
            new_content = new_anchor | np.concatenate(([True], content[1:] != content[:-1]))
            group = np.cumsum(new_anchor) - 1
            several = np.bincount(group, weights=new_content)[group] > 1
            head = np.maximum.accumulate(np.where(new_content, np.arange(len(anchor)), 0))
            is_repeat = kind == REPEAT
            repeat = ~new_content & ~is_repeat & ((doc != doc[head]) | (start != start[head]))
            open_ = new_content & several & ~done & ~is_repeat
            out = open_ | (~old & (repeat | is_repeat))
            given = [c[out].copy() for c in columns]
            given[4] = np.where(repeat[out], given[4] + LENGTH - 1, given[4])
            given[6] = np.where(open_[out], SEGMENT, REPEAT)
            yield _table(SEGMENT_SCHEMA, *given)
            a = np.flatnonzero(new_anchor)[-1]
            keep = np.unique([a, head[-1]])
            carried, told = [c[keep] for c in columns], (done | open_)[keep]

    return rows.mapInArrow(run, SEGMENT_SCHEMA)


CORE_SCHEMA = "core long, doc_id long, start long, low int, high int, flanks binary"


def _by_text(places: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``part`` and ``places``: the ``columns`` of all rows of a text, their starts counted from its own."""
    start = F.col("start").bitwiseAND((1 << START_BITS) - 1)
    return places.groupBy("doc_id", (F.col("start") - start).alias("part")).agg(
        F.collect_set(F.struct(start.alias("start"), *columns[1:])).alias("places"))


def _documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``part``, what places in this text start from."""
    part = F.shiftleft(F.xxhash64("text").bitwiseAND((1 << PART_BITS) - 1), START_BITS)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("part", part)


def _cut_cores(docs: DataFrame, open_segments: DataFrame) -> DataFrame:
    """The surroundings of the segments to compare, dealt by their cores.

    A string that starts ``r`` bytes before its anchor contains the core that starts at
    the anchor (``r`` up to FLANK) or FLANK bytes before it.
    """
    wanted = _by_text(open_segments, "start", "size", "lead")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_view(batch.column(1))
            lists = batch.column(2)
            parts = lists.flatten()
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            start, size, lead = (parts.field(i).to_numpy().astype(np.int64) for i in range(3))
            ids, edge, text = batch.column(0).to_numpy(), np.diff(offsets), batch.column(3).to_numpy()
            padded = np.concatenate((np.zeros(LENGTH, np.uint8), data[offsets[0]:offsets[-1]], np.zeros(LENGTH, np.uint8)))
            for shift in (0, FLANK):
                core = start + lead - shift  # strings start up to FLANK bytes before
                low = np.maximum(core - (start + size - 1), 1 if shift else 0)
                high = np.minimum(core - start, FLANK)
                use = np.flatnonzero((low <= high) & (core >= 0) & (core + CORE <= edge[row]))
                if not len(use):
                    continue
                at = core[use] + offsets[row[use]] - offsets[0] + LENGTH
                middle = padded[at[:, None] + np.arange(CORE)]
                hashed = mix((RunningHash.number[middle] * RunningHash.power[:CORE]).sum(axis=1, dtype=np.uint64) + np.uint64(shift))
                flanks = np.concatenate((padded[at[:, None] - 1 - np.arange(FLANK)], padded[at[:, None] + CORE + np.arange(FLANK)]), axis=1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashed.view(np.int64)), pa.array(ids[row[use]]), pa.array(core[use] + text[row[use]]), pa.array(low[use].astype(np.int32)),
                    pa.array(high[use].astype(np.int32)), binary_rows([f.tobytes() for f in flanks]),
                ], names=["core", "doc_id", "start", "low", "high", "flanks"])

    return docs.join(wanted, ["doc_id", "part"]).select("doc_id", "text", "places", "part").mapInArrow(run, CORE_SCHEMA)


def insert_columns(group: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Ranks of all prefixes, one symbol of every document a round.

    Column ``t`` of the result is equal for rows of one group that share their first ``t`` symbols.
    """
    ranks = np.empty((len(group), symbols.shape[1] + 1), np.int64)
    ranks[:, 0] = group
    for t in range(symbols.shape[1]):
        ranks[:, t + 1] = np.unique(ranks[:, t] * 256 + symbols[:, t], return_inverse=True)[1]
    return ranks


def _compare(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Row, first and last start of the repeated strings around each core."""
    core, doc, start, low, high = (table[c].to_numpy().astype(np.int64) for c in ("core", "doc_id", "start", "low", "high"))
    flanks = np.frombuffer(b"".join(table["flanks"].to_pylist()), np.uint8).reshape(len(core), 2 * FLANK)
    _, group = np.unique(core, return_inverse=True)
    left, right = insert_columns(group, flanks[:, :FLANK]), insert_columns(group, flanks[:, FLANK:])
    turn = np.empty(len(core), np.int64)
    order = np.lexsort((start, doc))
    fresh = np.concatenate(([True], (doc[order][1:] != doc[order][:-1]) | (start[order][1:] != start[order][:-1])))
    turn[order] = np.cumsum(fresh)
    first, last = np.full(len(core), np.iinfo(np.int64).max), np.full(len(core), -1)
    for r in range(FLANK + 1):
        use = np.flatnonzero((low <= r) & (r <= high))
        if not len(use):
            continue
        _, string = np.unique(left[use, r] * len(core) * 2 + right[use, FLANK - r], return_inverse=True)
        earliest = np.full(string.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(earliest, string, turn[use])
        again = use[turn[use] > earliest[string]]
        first[again] = np.minimum(first[again], start[again] - r)
        last[again] = np.maximum(last[again], start[again] - r)
    found = np.flatnonzero(last >= 0)
    return doc[found], first[found], last[found] + LENGTH - first[found]


def _list_strings(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Hash, document and start of all strings around the cores."""
    core, doc, start, low, high = (rows[c].to_numpy() for c in ("core", "doc_id", "start", "low", "high"))
    flanks = np.frombuffer(b"".join(rows["flanks"].to_pylist()), np.uint8).reshape(len(core), 2 * FLANK)
    numbers = RunningHash.number[flanks] * RunningHash.power[1:2 * FLANK + 1]
    left, right = np.zeros((2, len(core), FLANK + 1), np.uint64)
    np.cumsum(numbers[:, :FLANK], axis=1, out=left[:, 1:])
    np.cumsum(numbers[:, FLANK:], axis=1, out=right[:, 1:])
    r = np.arange(FLANK + 1)
    row, r = np.nonzero((low[:, None] <= r) & (r <= high[:, None]))
    return mix(core.view(np.uint64)[row] + left[row, r] + right[row, FLANK - r]), doc[row], start[row] - r


FOUND_SCHEMA = "string long, doc_id long, start long, size long"


def judge_cores(batches: Iterator[pa.RecordBatch], group_rows: int) -> Iterator[pa.RecordBatch]:
    """Removed stretches, from rows in the order of their cores.

    Of a core with more than ``group_rows`` rows, all strings are given out, with size 0.
    """
    rest: list[pa.RecordBatch] = []  # of the core that the next batch may go on with
    large = None

    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        doc, start, size = _compare(pa.Table.from_batches(rows))
        return _table(FOUND_SCHEMA, np.zeros(len(doc)), doc, start, size)

    def spell(rows: pa.RecordBatch) -> pa.RecordBatch:
        string, doc, start = _list_strings(rows)
        return _table(FOUND_SCHEMA, string, doc, start, np.zeros(len(doc)))

    for batch in batches:
        core = batch.column(0).to_numpy()
        if large is not None:
            more = int(np.searchsorted(core, large, side="right"))
            if more:
                yield spell(batch.slice(0, more))
            batch, core = batch.slice(more), core[more:]
        if not len(core):
            continue
        cut = int(np.searchsorted(core, core[-1]))
        if cut or rest and rest[-1].column(0)[-1].as_py() != core[0]:
            yield compare([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
        if sum(map(len, rest)) > group_rows:
            yield from map(spell, rest)
            rest, large = [], core[-1]
    if rest:
        yield compare(rest)


def _compare_cores(cores: DataFrame, group_rows: int) -> DataFrame:
    """Removed stretches, from all cores that occur more than once."""
    rows = cores.repartition("core").sortWithinPartitions("core")
    found = stored(rows.mapInArrow(lambda batches: judge_cores(batches, group_rows), FOUND_SCHEMA), "compared")
    strings, place = found.where("size = 0").select("string", "doc_id", "start"), F.struct("doc_id", "start")
    earliest = strings.groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    earliest = stored(earliest.where("first < last").select("string", "first"), "earliest")
    later = strings.join(earliest, "string").where(place > F.col("first"))
    return found.where("size > 0").select("doc_id", "start", "size").union(
        later.select("doc_id", "start", F.lit(LENGTH).cast("long").alias("size")))


def find_repeated_spans(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id``, ``start`` (a place) and ``size`` in bytes of stretches to remove; they may overlap."""
    bound_batches(docs.sparkSession)
    docs = _documents(docs).where("doc_id is not null and text is not null")
    sorted_out = stored(_sort_out(_find_segments(docs)), "segments")
    compared = _compare_cores(_cut_cores(docs, sorted_out.where(f"kind = {SEGMENT}")), group_rows)
    return sorted_out.where(f"kind = {REPEAT}").select("doc_id", "start", "size").union(compared)


def remove_repeated_spans(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes."""
    spans = _by_text(find_repeated_spans(docs, group_rows), "start", "size")
    rows = _documents(docs).join(spans, ["doc_id", "part"], "left").select("doc_id", "text", "places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_view(batch.column(1))
            lists = batch.column(2)
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            parts = lists.flatten()
            start, size = parts.field(0).to_numpy(), parts.field(1).to_numpy()
            row, a, b = _union(row, start, start + size)
            removed = np.bincount(row, weights=b - a, minlength=len(lists)).astype(np.int64)
            edge = np.searchsorted(row, np.arange(len(lists) + 1))
            kept = []
            for i in range(len(lists)):
                text = data[offsets[i]:offsets[i + 1]].tobytes()
                cuts = [0, *np.stack((a, b), axis=1)[edge[i]:edge[i + 1]].ravel().tolist(), len(text)]
                kept.append(b"".join(text[x:y] for x, y in zip(cuts[::2], cuts[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed), pa.array(np.diff(edge)), binary_rows(kept)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
