"""The corpus jobs on whole tables against plain versions of what they return."""

import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.test_duplicates import without_repeats, words_of
from tests.llm.test_pages_and_quality import arc, split
from txnrisk.llm import queries
from txnrisk.llm.archives import link_revisits, read_warc, write_warc


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_quality_scores(spark, sf0001, texts):
    found = {r.doc_id: r for r in queries.quality_scores(spark, sf0001).collect()}
    assert found.keys() == texts.keys()
    for doc, r in found.items():
        assert r.held_out == (zlib.crc32(str(doc).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1
    # labels of held-out documents are not read
    hidden = spark.read.parquet(f"{sf0001}/labels.parquet").where(queries.held_out())
    assert hidden.count() and {zlib.crc32(str(r.doc_id).encode()) % 3 for r in hidden.collect()} == {1}


def test_repeated_text_removal(spark, sf0001, texts):
    expected = {doc: (n, gone, spans, sha(kept)) for doc, (n, gone, spans, kept) in without_repeats(list(texts.items())).items()}
    assert {r[0]: tuple(r[1:]) for r in queries.repeated_text_removal(spark, sf0001).collect()} == expected


def test_benchmark_overlap(spark, sf0001, texts):
    windows = {}
    for item in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect():
        words = split(item.text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item.item_id))
    sizes = {len(w) for w in windows}
    found = {r.doc_id: r for r in queries.benchmark_overlap(spark, sf0001).collect()}
    assert found.keys() == texts.keys() and any(r.contaminated for r in found.values())
    for doc, text in texts.items():
        words, hit, items = split(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    items |= owners
        r = found[doc]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(words), len(hit), len(items), sha(",".join(sorted(items))))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_duplicate_groups(spark, sf0001, texts):
    plain = {doc: re.sub(r"[\x20\x09-\x0D]+", " ", text) for doc, text in texts.items()}
    groups = {}
    for doc, text in plain.items():
        groups.setdefault(text, []).append(doc)
    expected = {doc: (min(groups[t]), len(groups[t]), doc == min(groups[t]), sha(t)) for doc, t in plain.items()}
    assert {r[0]: tuple(r[1:]) for r in queries.exact_duplicate_groups(spark, sf0001).collect()} == expected

    sets = {}
    for doc, text in texts.items():
        words = words_of(text)
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_groups(spark, sf0001).collect()}
    assert found == {doc: (len(sets[doc]), group[doc]) for doc in texts}


def test_line_tokens_add_up_to_the_text(spark, sf0001, texts):
    lines = queries.line_token_counts(spark, sf0001)
    total = {r.doc_id: r.n for r in lines.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    whole = {r.doc_id: r.n_tokens for r in queries.token_ids(spark, sf0001).collect()}
    assert {doc: total.get(doc, 0) for doc in texts} == whole


def test_revisits_refer_to_the_chosen_response(spark, tmp_path):
    """Payloads and headers are made up; the number of a page travels in a header."""
    head = lambda page: b"HTTP/1.1 200 OK\r\nX-Page: %d\r\n\r\n" % page
    pages = {1: b"a" * 1000, 2: b"a" * 1000, 7: b"a" * 1000, 3: b"b" * 999, 4: b"b" * 999, 5: b"", 6: b"", 8: "é".encode() * 700, 9: b"c" * 5000}
    (tmp_path / "arc").mkdir()
    record = lambda page: (b"http://x/%d" % page, b"20200101000000", head(page) + pages[page])
    (tmp_path / "arc/one.arc").write_bytes(arc(1, map(record, [1, 7, 3, 5, 9])))
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(arc(2, map(record, [2, 4, 6, 8]))))
    (tmp_path / "arc/none.arc").write_bytes(arc(1, []))
    page = F.expr("cast(regexp_extract(cast(head AS string), 'X-Page: ([0-9]+)', 1) AS long)")
    write_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), rank=page)
    found = link_revisits(read_warc(spark, str(tmp_path / "warc")).withColumn("page", page), "page").collect()
    assert {r.page: (r.record_type, r.original, r.payload_bytes, r.payload_digest) for r in found} == {
        p: ("revisit" if p in (1, 2) else "response", 7 if p in (1, 2) else None, len(data), hashlib.sha1(data).hexdigest()) for p, data in pages.items()}
