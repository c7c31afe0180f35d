"""URL rules, archive conversion, decontamination and quality scores on small made-up input."""

import gzip
import hashlib
import re

import numpy as np
import pytest

import corpus_pipeline
from txnrisk.llm import quality
from txnrisk.llm.archives import read_warc, write_warc
from txnrisk.llm.decontamination import build_index, find_contamination, find_phrases
from txnrisk.llm.url_filter import judge_urls

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]


def test_url_rules(spark):
    urls = {0: "http://A.Example.NET/en/1?x", 1: "https://example.net/de/1", 2: "http://b.example.com/de/9#t", 3: "http://notexample.com/de/9",
            4: None, 5: "no url", 6: "http://x.net", 7: "http://x.net/a://b/c", 8: "http://É.org/É?"}
    rows = spark.createDataFrame([(i, u, "x") for i, u in urls.items()] + [(0, urls[0], "x")], "page_id long, url string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows, RULES).collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/de/1", "net/", "block"),
        2: ("b.example.com", "/de/9", "example.com/de/", "block"), 3: ("notexample.com", "/de/9", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("x.net", "", None, "allow"),
        7: ("x.net", "/a://b/c", "net/", "block"), 8: ("É.org", "/É", None, "allow")}
    assert judge_urls(rows, RULES).count() == 10 and judge_urls(rows.limit(0), RULES).count() == 0


def test_templates_of_blocked_pages_are_rejected(spark):
    rows = [(i, f"http://h.org/ads/{i}/x") for i in range(60)] + [(100 + i, f"http://h.org/news/{i}/x") for i in range(60)]
    rules = [("block", f"h.org/ads/{i}/") for i in range(50)] + [("allow", f"h.org/news/{i}/") for i in range(50)]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert found == {i: "block" if i < 100 else "allow" for i, _ in rows}


def verdicts(spark, paths, rules):
    rows = spark.createDataFrame([(path, f"http://h.org{path}") for path in paths], "page_id string, url string")
    return {r.page_id: r.verdict for r in judge_urls(rows, rules).collect()}


def test_small_sections_keep_their_own_verdict(spark):
    pages = lambda section, n: [f"/{section}/{i}" for i in range(n)]
    found = verdicts(spark, pages("en", 10_000) + pages("de", 150) + pages("it", 150), [("block", "h.org/de/")])
    assert {path for path, verdict in found.items() if verdict == "block"} == set(pages("de", 150))
    for sections in (20, 100):
        paths = [path for s in range(sections) for path in pages(f"s{s}", 50)]
        found = verdicts(spark, paths, [("block", f"h.org/s0/{i}") for i in range(5, 50)])
        assert {path for path, verdict in found.items() if verdict == "block"} == set(pages("s0", 50))
    found = verdicts(spark, [f"/{i}" for i in range(500)], [("block", "h.org/499")])
    assert [path for path, verdict in found.items() if verdict == "block"] == ["/499"]


def test_sections_differ_at_any_depth(spark):
    paths = [f"/a/b/c/d/{section}/{i}/" for section in ("ads", "news") for i in range(100)]
    rules = [(verdict, f"h.org/a/b/c/d/{section}/{i}/") for verdict, section in (("block", "ads"), ("allow", "news")) for i in range(10, 100)]
    assert verdicts(spark, paths, rules) == {path: "block" if "/ads/" in path else "allow" for path in paths}


def arc(version, records):
    about = f"{version} 0 test\n".encode()
    out = [f"filedesc://x 0.0.0.0 20200101000000 text/plain {len(about)}\n".encode() + about]
    more = b"200 - - 0 x " if version == 2 else b""
    out += [b"%s 1.2.3.4 %s text/html %s%d\n%s" % (url, date, more, len(content), content) for url, date, content in records]
    return b"\n".join(out) + b"\n"


def test_archives_convert(spark, tmp_path):
    big = b"\xff\r\n\r\nWARC/1.1\r\n" + b"http://fake 1.1.1.1 20200101000000 text/html 5\n" * 30  # looks like headers, is not text
    head = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(arc(1, [(b"http://a/1", b"20200101000000", head + big), (b"http://a/ 2", b"20210203040506", head)]))
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(arc(2, [(b"http://b/1", b"20220101000000", head + big), (b"dns:b", b"20220101000000", b"text")])))
    write_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    found = {r.url: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: r.record_type for u, r in found.items()} == {"http://a/1": "revisit", "http://a/ 2": "response", "http://b/1": "response", "dns:b": "resource"}
    assert found["http://a/1"].refers_to == found["http://b/1"].record_id
    assert found["http://a/1"].payload_digest == hashlib.sha1(big).hexdigest() and found["http://a/1"].payload_bytes == len(big)
    assert found["http://a/ 2"].date == "2021-02-03T04:05:06Z" and found["http://a/ 2"].payload_bytes == 0
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut/x.arc").write_bytes(arc(1, [(b"http://a/1", b"20200101000000", head + big)])[:-50])
    with pytest.raises(Exception, match="ends within a record"):
        write_warc(spark, str(tmp_path / "cut"), str(tmp_path / "no"))


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_contamination(spark):
    items = [(1, "The quick brown fox jumps over the lazy dog and then it sleeps for a day"), (10, "tiny item"), (2, "!!"), (3, None), (9, "Tiny-ITEM")]
    docs = [(0, "x " * 40 + items[0][1].upper() + " y"), (1, "a tiny, item; tiny item tiny"), (2, None), (3, ""), (4, "quick brown fox"), (4, "quick brown fox"),
            (5, "the " * 3000 + "É é"), (None, "tiny item")]
    benchmark = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, words int")
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, items int").repartition(3)
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    expected = []
    for doc, text in docs:
        w, hit, names = split(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        expected.append((-1 if doc is None else doc, len(w), len(hit), sorted(names)))
    found = [(-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_contamination(table, benchmark).collect()]
    assert sorted(found) == sorted(expected)
    assert find_contamination(table.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in find_contamination(table, benchmark.limit(0)).collect()} == {0}


def test_contaminated_rows_that_are_repeated(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    rows = spark.createDataFrame([(1, f"a b {passage}")] * 3 + [(2, passage), (3, "none")], "doc_id long, text string")
    found = find_contamination(rows, spark.createDataFrame([("item", passage)], "item_id string, text string"))
    assert sorted((r.doc_id, r.n_hit) for r in found.collect()) == [(1, 13)] * 3 + [(2, 13), (3, 0)]


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red the green blue"), (2, "red one two three four green blue"), (3, "red green blue")], "doc_id long, text string")
    phrase = spark.sql(
        "SELECT array('red', 'green', 'blue') phrase, array('1') items, 2 lists, posexplode(array('red', 'green')) AS (place, term)")
    index = build_index(docs, phrase.select("term").distinct())
    assert {r.doc_id for r in find_phrases(index, phrase).collect()} == {3}
    assert {r.doc_id for r in find_phrases(index, phrase, slack=1).collect()} == {1, 3}
    passage = [f"w{i}" for i in range(13)]
    items = spark.createDataFrame([("item", " ".join(passage))], "item_id string, text string")
    inserted = [(at, " ".join(["a", *passage[:at], "new", *passage[at:], "z"])) for at in range(1, 13)]  # on either side of the looked-up terms
    docs = spark.createDataFrame([*inserted, (20, " ".join(passage)), (30, " ".join(passage[::2]))], "doc_id long, text string")
    assert {r.doc_id for r in find_contamination(docs, items, slack=1).where("n_hit > 0").collect()} == {*range(1, 13), 20}
    assert {r.doc_id: r.n_hit for r in find_contamination(docs, items).where("n_hit > 0").collect()} == {20: 13}


def test_quality_of_held_out_texts(spark):
    good = lambda i: f"Plain sentence number {i} goes on quietly, as prose does, with words and a stop. " * (1 + i % 40)
    bad = lambda i: good(i)[:400] + f"BUY!! NOW!! {i} $$$ ### " * (5 + i % 30)
    docs = spark.createDataFrame([(i, bad(i) if i % 3 == 0 else good(i), "x") for i in range(600)] + [(900, None, "x"), (901, "", "x")],
                                 "doc_id long, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    scored = quality.score(docs, quality.train(docs, labels)).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if 300 <= r.doc_id < 600]
    assert len(right) == 300 and sum(right) > 290
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in quality.score(docs, quality.train(docs, labels.limit(0))).collect()} == {0.5}


def test_a_passage_counts_alone_at_any_length(spark):
    good = "Plain sentences go on quietly, as prose does, with words and stops. " * 16_000
    bad = ("BUY!! NOW!! $$$ ### " * 50).encode()
    text = good.encode()[:700_000] + bad + good.encode()[:800_500]
    data, offsets = np.frombuffer(b"short" + text + b"end", np.uint8), np.array([0, 5, 5 + len(text), 8 + len(text), 8 + len(text)])
    blocks = list(quality.passage_blocks(data, offsets))
    features, owner, number = (np.concatenate(part) for part in zip(*blocks))
    assert [len(b[0]) <= 1001 for b in blocks] == [True] * len(blocks) and np.bincount(owner).tolist() == [1, 1502, 1, 1]
    assert number[owner == 1].tolist() == list(range(1502))
    alone = quality.encode_passages(np.frombuffer(bad, np.uint8), np.array([0, len(bad)]))[0][0]
    assert (features[owner == 1][700] == alone).all() and (features[owner == 1][699] != alone).any()
    docs = spark.createDataFrame([(i, good[:900 + i] if i % 2 else bad.decode()[i:]) for i in range(80)] + [(100, text.decode()), (101, good)], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([(i, i % 2) for i in range(80)] + [(101, 1)], "doc_id long, quality int"), passages=4)
    scores = {r.doc_id: r.score for r in quality.score(docs, model).where("doc_id >= 100").collect()}
    assert scores[101] > 0.5 and scores[100] < scores[101]


def test_pipeline_keeps_columns_of_any_name(spark, sf0001):
    rows = [(i, "A plain sentence goes on, as prose does. " * 9 + str(i % 5), i) for i in range(20)] + [(None, None, 7), (None, None, 8), (30, "", 9)]
    docs = spark.createDataFrame([(*r, r[2], r[2], "x", "y") for r in rows], "doc_id long, text string, quality int, _digest int, _repeat int, row string, keep_id string")
    for _, stage in corpus_pipeline.STAGES[:4]:
        for table in (docs, docs.limit(0)):
            left = stage(spark, table, sf0001)
            assert left.columns == docs.columns
            assert all(r.quality == r["_digest"] == r["_repeat"] and (r.row, r.keep_id) == ("x", "y") for r in left.collect())
    unique = corpus_pipeline.drop_copies(spark, docs, sf0001).collect()
    assert sorted(r.doc_id for r in unique) == [0, 1, 2, 3, 4, 30]


def test_pipeline(spark, sf0001):
    result = corpus_pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert result.columns == [*docs.columns, "token_ids"]
    assert 0 < result.count() == result.select("doc_id").distinct().count() < docs.count()
