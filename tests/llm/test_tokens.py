"""Tokenization against the tokenizer library, token attribution and sharding."""

import base64
import random
from collections import Counter

import numpy as np
import tiktoken

from txnrisk.llm.byte_bpe import decode, encode, encode_texts, read_ranks
from txnrisk.llm.sharding import assign_shards, fill_table
from txnrisk.llm.token_counts import attribute, count_by_line

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", "don't  we'll\n\n 's's'street", "x" * 30_000, "'" * 50, " \t\n ", "漢字 ½ é\u0301 \u2003\x85 \x1c", "ab\0cd", "🙂🙂 1234'd"]


def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_those_of_the_library():
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("ab's'' ' \t\n re ll ve d m 12é漢  !?.\0") for _ in range(rng.randrange(40))) for _ in range(3000)]
    expected = reference()
    for text, ids in zip(texts, encode_texts(texts, read_ranks())):
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(text or ""), text


def test_round_trip(spark):
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, token_ids int")
    found = decode(encode(rows, read_ranks()), read_ranks()).collect()
    assert len(found) == 2 * len(TEXTS)
    assert all(bytes(r.decoded) == (TEXTS[r.doc_id] or "").encode() for r in found)
    assert decode(encode(rows.limit(0), read_ranks()), read_ranks()).count() == 0


def test_tokens_over_section_ends():
    tokens, sections = np.array([3, 7, 8]), np.array([4, 4, 8])
    assert attribute(tokens, sections).tolist() == [1, 0, 2]  # bytes 3 to 7 lie mostly in the last section
    assert attribute(tokens, sections, "start").tolist() == [2, 0, 1]
    assert attribute(np.array([4]), np.array([2, 4])).tolist() == [1, 0]  # a tie goes to the first


def test_line_counts_add_up(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, "a\n\n\nb\n"])], "doc_id long, text string")
    counts, sizes = Counter(), Counter()
    for r in count_by_line(rows, read_ranks()).collect():
        counts[r.doc_id] += r.n_tokens
        sizes[r.doc_id] += r.n_bytes
    for i, text in enumerate([*TEXTS, "a\n\n\nb\n"]):
        assert counts[i] == len(reference().encode_ordinary(text or "")) and sizes[i] == len((text or "").encode())


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table = fill_table(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    less = fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, less) if a != 9)
    assert moved < 0.2 * 1009
    rows = spark.createDataFrame([(i, f"t{i}", "x") for i in range(50)] + [(None, f"t{i}", "x") for i in range(50)] + [(None, None, "x")],
                                 "doc_id long, text string, slot string")
    found = assign_shards(rows, names, slots=1009).collect()
    assert len(found) == 101 and all(names[table[r.slot]] == r.shard for r in found)
    assert len({r.shard for r in found if r.doc_id is None}) > 3
