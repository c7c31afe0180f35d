"""Duplicate operators against brute force on small texts made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from txnrisk.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from txnrisk.llm.near_duplicates import find_near_duplicates
from txnrisk.llm.repeated_spans import judge_cores, remove_repeated_spans

DOCS = "doc_id long, text string, kept string, entries int"  # two names that results use too


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).repartition(3)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def near_groups(rows):
    sets = {}
    for doc, text in rows:
        words = words_of(text)
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "Only three words"), (904, "only THREE words"), (905, "é É x y z")]
    for base in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([4, 5, 6, 9, 12, 20, 40, 90, 300]))]
        for copy in range(5):
            other = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 25) if copy else 0):
                at = rng.randrange(len(other))
                other[at:at + 1] = rng.choice([[], ["new"], [other[at], "more"]])
            rows.append((base * 10 + copy, " ".join(other)))
    found = {r[0]: (r[1], r[2]) for r in find_near_duplicates(frame(spark, rows)).collect()}
    assert found == near_groups(rows)


def test_near_duplicates_of_many_versions_and_without_rows(spark):
    shared = " ".join(f"word{i}" for i in range(200))
    rows = [(i, f"{shared} end{i}") for i in range(60)] + [(100 + i, " ".join(f"word{j}" for j in range(100)) + "".join(f" other{i}-{j}" for j in range(100))) for i in range(5)]
    found = {r.doc_id: r.component_id for r in find_near_duplicates(frame(spark, rows)).collect()}
    assert {found[i] for i in range(60)} == {0} and [found[100 + i] for i in range(5)] == [100 + i for i in range(5)]
    assert find_near_duplicates(frame(spark, rows).limit(0)).count() == 0


def test_rows_without_an_id_hide_no_near_duplicates(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = spark.createDataFrame([(None, text), (2, text), (1, text + " end")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in find_near_duplicates(rows).collect()} == {None: None, 1: 1, 2: 1}


def test_near_duplicates_of_an_id_with_two_texts(spark):
    one, other = (" ".join(f"{name}{i}" for i in range(100)) for name in ("one", "other"))
    rows = spark.createDataFrame([(1, one), (5, one), (5, other), (7, other + " end")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in find_near_duplicates(rows).collect()} == {1: 1, 5: 1, 7: 1}


def test_long_words_that_running_sums_confuse(spark):
    word, other = "a", "b"
    while len(word) < 2048:  # a Thue-Morse word and its inverse, whose power sums agree modulo 2**64
        word, other = word + other, other + word
    rows = [(1, f"{word} one two three four"), (2, f"{other} one two three four"), (3, f"{word.upper()} one two three four")]
    assert {r.doc_id: r.component_id for r in find_near_duplicates(frame(spark, rows)).collect()} == {1: 1, 2: 2, 3: 1}


def test_exact_duplicates(spark):
    rows = [(5, "a  b\n"), (3, "a b "), (9, "a\tb "), (4, "A b "), (7, None), (8, ""), (2, "x" * 200_000), (2, "x" * 200_000), (None, "z")]
    found = sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in find_exact_duplicates(frame(spark, rows)).collect())
    assert found == [(-1, -1, 1, True), (2, 2, 2, False), (2, 2, 2, True), (3, 3, 3, True), (4, 4, 1, True), (5, 3, 3, False),
                     (7, 7, 2, True), (8, 7, 2, False), (9, 3, 3, False)]
    digests = {r.doc_id: r.text_sha256 for r in find_exact_duplicates(frame(spark, rows)).collect()}
    assert digests[5] == hashlib.sha256(b"a b ").hexdigest()
    left = drop_exact_duplicates(frame(spark, rows))
    assert left.columns == ["doc_id", "text", "kept", "entries"]
    assert sorted(r.doc_id or -1 for r in left.collect()) == [-1, 2, 3, 4, 7]
    assert find_exact_duplicates(frame(spark, rows).limit(0)).count() == 0


def without_repeats(rows):
    seen, out = set(), {}
    for doc, text in sorted(set(rows)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g))
    return out


def test_repeated_spans_equal_brute_force(spark):
    rng = random.Random(3)
    sources = ["".join(rng.choice("abcde fgh\né") for _ in range(2000)) for _ in range(3)]
    cut = lambda: (lambda s, a, n: s[a:a + n])(rng.choice(sources), rng.randrange(1900), rng.choice([5, 60, 99, 100, 101, 300]))
    rows = [(3 * i, "".join(cut() for _ in range(rng.randrange(8)))) for i in range(80)]
    rows += [(1000, None), (1001, ""), (1002, "é" * 80), (1003, "a" * 500), (1004, "ab" * 300), (1005, "a" * 99), (0, rows[0][1])]
    found = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_spans(frame(spark, rows)).collect()}
    assert found == without_repeats(rows)
    assert remove_repeated_spans(frame(spark, rows).limit(0)).count() == 0


def test_repeated_spans_of_an_id_with_two_texts(spark):
    rng = random.Random(6)
    one, other = ("".join(rng.choice("abcdefgh ") for _ in range(400)) for _ in range(2))
    found = {(r.doc_id, r.n_bytes): bytes(r.kept).decode() for r in remove_repeated_spans(
        frame(spark, [(1, one), (2, one), (2, other + "!"), (3, "x" * 50 + other[100:300])])).collect()}
    assert found == {(1, 400): one, (2, 400): "", (2, 401): other + "!", (3, 250): "x" * 50}


def test_repeated_spans_of_common_lines(spark):
    rng = random.Random(4)
    line = "All rights reserved. " * 3 + "".join(rng.choice("abcdefgh ") for _ in range(50))
    around = lambda: "".join(rng.choice("xyz") for _ in range(rng.randrange(3))) + rng.choice(["", "same words before or after the line"])
    rows = [(i, f"{i} {around()}{line}{around()} {i}") for i in range(200)]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        found = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_spans(frame(spark, rows), group_rows=10).collect()}
    finally:
        spark.conf.set(name, before)
    assert found == without_repeats(rows)


def test_rows_of_a_common_core_are_not_held():
    held = 0

    def batches():
        nonlocal held
        for i in range(50):
            held += 1
            yield pa.RecordBatch.from_pydict({
                "core": np.full(10, 5), "doc_id": np.arange(10) + 10 * i, "start": np.full(10, 40), "low": np.zeros(10, np.int32),
                "high": np.full(10, 34, np.int32), "flanks": [b"x" * 68] * 10})

    for _ in judge_cores(batches(), 30):
        assert held <= 4
        held = 0
