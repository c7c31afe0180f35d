"""Byte-level BPE encoding and decoding without a regular expression.

Texts are cut into pieces by arrays: every character gets a class, and a scan
over transition functions settles where contractions such as ``'ll`` begin and
end. A transition function maps four states to four states, so it fits in one
byte; composing two of them is a look-up in a 256 x 256 table, and composition
is associative, so the scan works on pairs of halves instead of one character
after the other. The pieces then go through a cache of merged pairs.

The pieces are those of the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Null and empty texts have no tokens. Every row is encoded by itself, so
repeated rows give repeated results. Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from txnrisk.llm.arrays import binary_rows, bound_batches

LETTER, NUMBER, OTHER, SPACE, BLANK, SHORT, LONG, EDGE = range(8)
"""Character classes: BLANK is U+0020 and SPACE other white space; SHORT and LONG
are apostrophes before one or two letters of a contraction; EDGE parts texts."""

OPEN, CLOSED, ONE_LEFT, TWO_LEFT = range(4)
"""States after a character: a contraction may begin; it may not; one or two of
its letters are still to come."""

TRANSITIONS = {
    LETTER: (OPEN, OPEN, OPEN, ONE_LEFT),
    NUMBER: (OPEN, OPEN, OPEN, OPEN),
    OTHER: (CLOSED, CLOSED, CLOSED, CLOSED),
    SPACE: (OPEN, OPEN, OPEN, OPEN),
    BLANK: (CLOSED, CLOSED, CLOSED, CLOSED),
    SHORT: (ONE_LEFT, CLOSED, CLOSED, CLOSED),
    LONG: (TWO_LEFT, CLOSED, CLOSED, CLOSED),
    EDGE: (OPEN, OPEN, OPEN, OPEN),
}

BLOCK_CHARS = 1 << 20
CACHE_PIECES = 200_000
SHORT_PIECE = 40
NEVER = 1 << 40


def _pack(states: tuple[int, ...]) -> int:
    return sum(s << (2 * i) for i, s in enumerate(states))


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of every code point; function of every class; composition table.

    The classes come from the Unicode tables that the tokenizer library
    carries, so that both cut alike whatever Unicode version Python has.
    """
    points = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    classes = np.full(0x110000, OTHER, np.uint8)
    single = {bytes([i]): i for i in range(256)}
    for pattern, name in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        finder = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        found = bytes(finder.encode_ordinary(points)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = name
    classes[0x20] = BLANK
    functions = np.array([_pack(TRANSITIONS[c]) for c in range(8)], np.uint8)
    first, then = np.arange(256)[:, None], np.arange(256)[None, :]
    both = sum(((then >> (2 * ((first >> (2 * s)) & 3))) & 3) << (2 * s) for s in range(4))
    return classes, functions, both.astype(np.uint8)


def _scan(functions: np.ndarray, both: np.ndarray) -> np.ndarray:
    """Composition of all functions up to and with each position."""
    if len(functions) == 1:
        return functions
    out = np.empty_like(functions)
    even = len(functions) // 2 * 2
    pairs = _scan(both[functions[0:even:2], functions[1:even:2]], both)
    out[0] = functions[0]
    out[1::2] = pairs
    out[2::2] = both[pairs[:(len(functions) - 1) // 2], functions[2::2]]
    return out


def piece_starts(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Positions where a piece starts; ``edges`` are separators between texts.

    A separator is a piece of its own.
    """
    if not len(points):
        return np.zeros(0, np.int64)
    classes, functions, both = _tables()
    kind = classes[points]
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        after = np.zeros((2, len(quotes)), np.uint32)
        for i in (0, 1):
            inside = quotes + i + 1 < len(points)
            after[i, inside] = points[quotes[inside] + i + 1]
        a, b = after
        kind[quotes[np.isin(a, [ord(x) for x in "stmd"])]] = SHORT
        kind[quotes[((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))]] = LONG
    kind[edges] = EDGE
    state = _scan(functions[kind], both) & 3  # from OPEN, the state before the first character
    before = np.concatenate(([OPEN], state[:-1]))
    group = np.array([LETTER, NUMBER, OTHER, SPACE, SPACE, OTHER, OTHER, EDGE], np.uint8)[kind]
    last = np.concatenate(([EDGE], group[:-1]))
    following = np.concatenate((group[1:], [EDGE]))
    joined = np.concatenate(([False], kind[:-1] == BLANK))
    white = group == SPACE
    start = np.where(white, (last != SPACE) | ((following != SPACE) & (following != EDGE)), (group != last) & ~joined)
    start &= before < ONE_LEFT
    start[1:] |= before[:-1] == ONE_LEFT  # the contraction ended one character ago
    start |= group == EDGE
    start |= last == EDGE
    return np.flatnonzero(start)


class Merger:
    """Merges the pairs of many pieces at once and caches the results.

    ``cache`` maps a piece to its packed token ids. It is emptied when full, so
    its size is bounded.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.cache: dict[str, bytes] = {}
        pairs = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.keys, self.merged = np.array(pairs, np.int64).T.copy()
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each two neighbours joined; NEVER where they do not join."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.merged[at], NEVER)

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """In each round every piece joins its lowest-ranked pair, the leftmost of equal ones."""
        sizes = np.array([len(p) for p in pieces])
        width = int(sizes.max()) + 1
        columns = np.arange(width)
        inside = columns < sizes[:, None]
        tokens = np.full((len(pieces), width), -1, np.int64)
        tokens[inside] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        pairs = np.full_like(tokens, NEVER)
        pairs[:, :-1] = self._pair_ranks(tokens[:, :-1], tokens[:, 1:])
        result, left = tokens.copy(), np.arange(len(pieces))
        while len(left):
            at = pairs.argmin(axis=1)
            rank = pairs[np.arange(len(left)), at]
            going = rank < NEVER
            if not going.all():
                result[left[~going]] = tokens[~going]
                left, tokens, pairs, at, rank = left[going], tokens[going], pairs[going], at[going], rank[going]
            rows, later = np.arange(len(left)), columns[:-1] > at[:, None]
            tokens[:, :-1] = np.where(later, tokens[:, 1:], tokens[:, :-1])
            pairs[:, :-1] = np.where(later, pairs[:, 1:], pairs[:, :-1])
            tokens[rows, at] = rank
            pairs[rows, at] = self._pair_ranks(rank, tokens[rows, at + 1])
            inner = np.flatnonzero(at)
            pairs[inner, at[inner] - 1] = self._pair_ranks(tokens[inner, at[inner] - 1], rank[inner])
        kept = result >= 0
        packed, ends = result[kept].astype("<u4").tobytes(), (4 * kept.sum(axis=1).cumsum()).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, piece: bytes) -> bytes:
        """A heap of pairs keeps long pieces from taking quadratic time."""
        n, ranks = len(piece), self.ranks
        ends, prior = list(range(1, n + 1)), list(range(-1, n - 1))  # a part is known by where it starts
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = ends[i]
            if middle <= i or middle >= n or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[i], ends[middle] = end, -1
            if end < n:
                prior[end] = i
                if (r := ranks.get(piece[i:ends[end]])) is not None:
                    heapq.heappush(heap, (r, i, ends[end]))
            if i and (r := ranks.get(piece[prior[i]:end])) is not None:
                heapq.heappush(heap, (r, prior[i], end))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:ends[i]]])
            i = ends[i]
        return struct.pack(f"<{len(out)}I", *out)

    def encode(self, pieces: list[str]) -> dict[str, bytes]:
        """A mapping that holds the packed ids of all ``pieces``."""
        cache = self.cache
        missing = {p for p in pieces if p not in cache}
        if len(cache) + len(missing) > CACHE_PIECES:
            cache.clear()
            missing = set(pieces)
        short = []
        for piece in missing:
            data = piece.encode()
            if (rank := self.ranks.get(data)) is not None:
                cache[piece] = struct.pack("<I", rank)
            elif len(data) <= SHORT_PIECE:
                short.append((piece, data))
            else:
                cache[piece] = self._merge_long(data)
        for first in range(0, len(short), 10_000):
            some = short[first:first + 10_000]
            cache.update(zip([p for p, _ in some], self._merge_short([d for _, d in some])))
        return cache


def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}


@lru_cache(2)
def _merger(vocabulary: bytes) -> Merger:
    return Merger(_ranks(vocabulary))


@lru_cache(2)
def _tokens(vocabulary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes by id, end to end, and their offsets."""
    ranks = _ranks(vocabulary)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in tokens])))


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default ``byte_bpe_50k.tiktoken`` in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_texts(texts: list[str | None], vocabulary: bytes) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers."""
    merger = _merger(vocabulary)
    out: list[bytes] = []
    block: list[str] = []
    size = 0

    def flush() -> None:
        if not block:
            return
        joined = "\0".join(block)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in block]) - 1  # the separator after each text
        starts = piece_starts(points, ends[:-1])
        cuts = [*starts.tolist(), len(joined)]
        pieces = [joined[a:b] for a, b in zip(cuts, cuts[1:])]
        first, ids = 0, merger.encode(pieces)
        for last in np.searchsorted(starts, ends).tolist():
            out.append(b"".join(map(ids.__getitem__, pieces[first:last])))
            first = last + 1

    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            flush()
            block, size = [], 0
    flush()
    return out


def token_lengths(ids: bytes, vocabulary: bytes) -> np.ndarray:
    """Number of bytes of each token."""
    offsets = _tokens(vocabulary)[1]
    ids = np.frombuffer(ids, "<u4")
    return offsets[ids + 1] - offsets[ids]


def decode_ids(ids: bytes, vocabulary: bytes) -> bytes:
    """The bytes that the tokens stand for."""
    data, offsets = _tokens(vocabulary)
    ids = np.frombuffer(ids, "<u4")
    first, size = offsets[ids], offsets[ids + 1] - offsets[ids]
    moved = first - (np.cumsum(size) - size)
    return data[np.repeat(moved, size) + np.arange(size.sum())].tobytes()


def encode(docs: DataFrame, ranks: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``token_ids`` (packed, 4 bytes each) of every row's whole text."""
    return add_token_ids(docs.select(key, docs[text].cast("string")), ranks, text).drop(text)


def add_token_ids(docs: DataFrame, ranks: bytes, text: str = "text", column: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids in ``column``; a column of that name is replaced."""
    bound_batches(docs.sparkSession)
    source = docs.drop(column)
    at, names = source.columns.index(text), [*source.columns, column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = binary_rows(encode_texts(batch.column(at).to_pylist(), ranks))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=names)

    return source.mapInArrow(run, T.StructType([*source.schema.fields, T.StructField(column, T.BinaryType())]))


def decode(encoded: DataFrame, ranks: bytes, key: str = "doc_id") -> DataFrame:
    """``key``, ``token_ids`` and ``decoded``, the bytes of the text again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(ids or b"", ranks) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, binary_rows(texts)], names=[key, "token_ids", "decoded"])

    source = encoded.select(key, "token_ids")
    return source.mapInArrow(run, f"`{key}` {source.schema[0].dataType.simpleString()}, token_ids binary, decoded binary")
