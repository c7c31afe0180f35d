"""Fill-in-the-middle cuts, source mixes and whitening against plain versions, on small made-up input."""

import hashlib
import math
import re

import numpy as np
import pytest

from txnrisk.llm import fill_in_middle as fim
from txnrisk.llm import mixing, queries, whitening


def cut(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark):
    texts = [None, "", " ", "word", "a<b P> $1 \\2 <", "has <S> in it", "é\U0001f600\r\n x" * 9, "a1" * 1000, "1" * 1000, "b " * 60_001, "z" * 300_000]
    rows = [(i, text) for i, text in enumerate(texts * 6)] + [(None, "no id here"), (3, "word"), (3, "word")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, n string, form string").repartition(3)
    made = fim.restore(fim.fill_in_middle(docs)).collect()
    found = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made), key=str)
    assert found == sorted(((i, *cut(i, text)) for i, text in rows), key=str)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert sorted(r.restored for r in made) == sorted(text or "" for _, text in rows)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, f" {'w ' * (i % 50 + 1)}", source) for i, source in enumerate(["b"] * 900 + ["a"] * 30 + [None] * 200 + ["é"] * 100)]
    rows += [(5000, "one two", "b"), (5000, "one two", "b"), (5001, None, "a"), (5002, "", "empty"), (None, "x\x0by z", "a")]
    docs = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, source string, target double").repartition(5)
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    weights = dict(zip(sorted(filter(None, sizes)) + [None], [1, 2, 3, 1, 2]))
    goals, free, left = {}, dict(weights), sum(sizes.values())
    while free:  # give the limit to those above it, and share the rest among the others
        over = [s for s, w in free.items() if left * w / sum(free.values()) > 3 * sizes[s]]
        goals |= {s: 3 * sizes[s] for s in over} or {s: left * w / sum(free.values()) for s, w in free.items()}
        left = sum(sizes.values()) - sum(goals.values())
        free = {s: w for s, w in free.items() if s not in goals}
    assert 3 * sizes["a"] == goals["a"] and goals["b"] < sizes["b"]
    source_of = {i: source for i, _, source in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(goals[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert taken == {s: round(goal) for s, goal in goals.items()}
    again = mixing.mix(docs.repartition(2)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_rates_tilt_the_prior(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "a" if i < 600 else "b", [0.5, 1.0, 8.0, None][i % 4]) for i in range(1000)],
                                 "doc_id long, text string, source string, worth double")
    found = mixing.mix(docs, prior="worth").collect()
    for source, target in (("a", 10_000 / 3), ("b", 20_000 / 3)):
        some = [r for r in found if (r.doc_id < 600) == (source == "a")]
        rates = {r.doc_id % 4: r.rate for r in some}
        assert rates[1] == pytest.approx(min(3, 2 * rates[0])) and rates[2] == pytest.approx(min(3, 16 * rates[0])) and rates[3] == 0
        assert sum(r.rate * r.size for r in some) == pytest.approx(target) and sum(r.taken for r in some) == round(target)


def test_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    basis, _ = np.linalg.qr(basis.astype(float))
    for values in (np.linspace(100, 1, 40), np.r_[5, 5 - 1e-7, 5 - 2e-7, 4, 4, 4, np.linspace(3, 1e-3, 34)], np.ones(40), np.r_[1e9, np.zeros(39)]):
        matrix = (basis * values) @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.eigenvectors(matrix)
        scale = np.abs(values).max()
        assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * scale
        assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * scale


def test_whitened_covariance_is_the_identity(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(500, 6)) * [9, 5, 5, 1, 1, 0.5] + 1000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [math.nan] * 6), (904, [math.inf] + [0.0] * 5), (905, [1.0] * 7), (906, [1e300] * 6)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:1]], "vec_id long, embedding array<double>, whitened string").repartition(4)
    model = whitening.fit(docs, components=4)
    found = sorted(whitening.transform(docs, model).collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in found] == [0, *range(500)]
    grid = np.floor(np.vstack([vectors[:1], vectors]) * 64).astype(int) + 1_000_000
    assert [r.deviation for r in found] == [int(d) for d in ((501 * grid - grid.sum(axis=0)) ** 2).sum(axis=1)]
    white = np.array([r.whitened for r in found])
    assert white.shape == (501, 4) and np.abs(white.T @ white / 501 - np.eye(4)).max() < 1e-12
    assert model.identity_error < 1e-12
    values = np.sort(np.linalg.eigvalsh(np.cov(grid.T.astype(float), bias=True)))[::-1]
    assert model.explained == pytest.approx(list(values[:4] / values.sum()))
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whitening.transform(equal, whitening.fit(equal)).collect()] == [[], []]
    assert whitening.transform(equal.limit(0), whitening.fit(equal.limit(0))).count() == 0


def test_queries_on_the_tables(spark, sf0001):
    white = queries.whitened_embeddings(spark, sf0001)
    n = spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
    assert white.count() == 32 * n and white.where("identity_error > 1e-9 OR n != component * 0 + %d" % n).isEmpty()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    found = queries.fill_in_middle_texts(spark, sf0001).collect()
    assert {r.doc_id: (r.output_sha256, r.restored_sha256) for r in found} == {i: (digest(cut(i, t)[-1]), digest(t)) for i, t in texts.items()}
    assert queries.source_mix(spark, sf0001).count() == len(texts)
