"""Benchmark decontamination through a positional inverted index.

The index holds postings of training-text terms: where in which document a term
stands, and the words around it. A phrase is looked up by its rarest terms. Their
posting lists, each moved back by the term's place in the phrase, are intersected;
what remains are the places where the phrase can start, and the words around decide.

Which terms are rare is counted over all documents. Only terms that some phrase is
looked up by are indexed, and one more posting per document holds its length. Terms and
look-ups are broadcast in parts of ``ROWS_AT_ONCE``, so the size of a broadcast does not depend on
the size of the benchmark, and no term, however common, gathers its postings in one task.

Words are stretches of ASCII digits, ASCII letters and non-ASCII characters, with
A-Z lower-cased. A phrase is ``PHRASE`` words in a row of a benchmark item; an item
of fewer words is one phrase, one without words has none. Null texts have no words.
Repeated rows give repeated results; empty tables give empty ones.

All work is done by DataFrame operations.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.components import stored

PHRASE = 13
LISTS = 2
"""Posting lists that are intersected for a phrase."""
ROWS_AT_ONCE = 200_000
DOCUMENT = ["doc_id", "text_hash"]


def words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _phrases(benchmark: DataFrame) -> DataFrame:
    """``phrase`` (an array of words) and ``items``, the benchmark items that hold it."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - PHRASE + 1, F.lit(1))
    starts = items.select("item_id", "words", F.explode(F.sequence(F.lit(1), last)).alias("start"))
    phrases = starts.select("item_id", F.slice("words", F.col("start"), F.lit(PHRASE)).alias("phrase"))
    return phrases.groupBy("phrase").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def _rarest_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``term``, ``place`` (from 0), ``lists`` and phrase, for the rarest terms of every phrase."""
    terms = stored(phrases.select(F.explode("phrase").alias("term")).distinct(), "terms")
    placed = phrases.select("phrase", "items", F.posexplode("phrase").alias("place", "term"))
    counted = []
    for part in _parts(terms, "term"):
        found = docs.select(F.explode(words(F.col("text"))).alias("term")).join(F.broadcast(part), "term")
        counts = part.join(found.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term", "left").fillna(0, ["n"])
        counted.append(placed.join(F.broadcast(counts), "term"))
    ranked = F.array_sort(F.collect_list(F.struct("n", "term", "place")))
    rarest = reduce(DataFrame.union, counted).groupBy("phrase", "items").agg(F.slice(ranked, 1, LISTS).alias("rarest"))
    rarest = rarest.where("rarest[0].n > 0").select("phrase", "items", F.size("rarest").alias("lists"), F.explode("rarest").alias("one"))
    return rarest.select("phrase", "items", "lists", "one.term", "one.place")


def _parts(rows: DataFrame, *key: str) -> list[DataFrame]:
    """``rows`` by a hash of their ``key``, in parts that are small enough to broadcast."""
    number = max(1, -(-rows.count() // ROWS_AT_ONCE))
    return [rows.where(F.pmod(F.xxhash64(*key), F.lit(number)) == i) for i in range(number)]


def build_index(docs: DataFrame, terms: DataFrame, slack: int = 0) -> DataFrame:
    """Postings of ``terms``: document, ``term``, ``position`` (from 0), the words ``around`` it and ``before`` of them in front.

    They serve phrase matches with up to ``slack``.

    The empty term marks the end of a document; its position is the number of words.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    postings = texts.select(*DOCUMENT, "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("position", "term"))
    reach = PHRASE - 1 + slack
    around = F.slice("words", F.greatest(F.col("position") - reach, F.lit(0)) + 1, F.lit(2 * reach + 1))
    index = None
    for i, part in enumerate(_parts(terms, "term")):
        part = part.union(terms.sparkSession.sql("SELECT '' AS term")) if i == 0 else part
        found = postings.join(F.broadcast(part), "term").select(
            *DOCUMENT, "term", "position", F.when(F.col("term") != "", around).alias("around"),
            F.least("position", F.lit(reach)).alias("before"))
        index = found if index is None else index.union(found)
    return stored(index, "postings")


def find_phrases(index: DataFrame, rarest: DataFrame, slack: int = 0) -> DataFrame:
    """Document, ``phrase``, ``items``, ``start`` and ``length`` of every match.

    With ``slack`` 0 the phrase stands there word by word. With more, its looked-up
    terms are up to so many words off their places and all its words are near.
    """
    looked_up = [index.where("term != ''").join(F.broadcast(part), "term") for part in _parts(rarest, "term", "phrase")]
    hits = reduce(DataFrame.union, looked_up).withColumn("start", F.col("position") - F.col("place"))
    if slack == 0:
        at = F.col("before") - F.col("place") + 1
        seen = hits.withColumn("exact", (at >= 1) & (F.slice("around", F.greatest(at, F.lit(1)), F.size("phrase")) == F.col("phrase")))
        # repeated rows repeat their postings, so places are counted, one bit each
        places = F.bit_count(F.bit_or(F.expr("shiftleft(1, place)")))
        lists = seen.groupBy(*DOCUMENT, "phrase", "items", "lists", "start").agg(places.alias("n"), F.min("exact").alias("exact"))
        found = lists.where("n = lists and exact")
    else:
        seen = hits.where(F.size(F.array_except("phrase", "around")) == 0)
        near = seen.withColumn("start", F.explode(F.sequence(F.greatest(F.col("start") - slack, F.lit(0)), F.greatest(F.col("start") + slack, F.lit(0)))))
        lists = near.groupBy(*DOCUMENT, "phrase", "items", "lists", "start").agg(F.count_distinct("place").alias("n"))
        found = lists.where("n = lists").groupBy(*DOCUMENT, "phrase", "items").agg(F.min("start").alias("start"))
    return found.select(*DOCUMENT, "phrase", "items", "start", F.size("phrase").alias("length"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, slack: int = 0) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside a match), and the ``items`` matched, sorted.

    With ``slack``, passages with up to so many words put in, left out or moved match too; each counts once per document, with its own length.
    """
    phrases = stored(_phrases(benchmark), "phrases")
    rarest = stored(_rarest_terms(docs, phrases), "rarest")
    index = build_index(docs, rarest.select("term").distinct(), slack)
    matches = stored(find_phrases(index, rarest, slack), "matches")

    order = Window.partitionBy(*DOCUMENT).orderBy("start", "end")
    spans = matches.select(*DOCUMENT, "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    reached = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    new = F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0))
    hits = spans.select(*DOCUMENT, new.alias("new"), F.lit(None).cast("string").alias("item"))
    items = matches.select(*DOCUMENT, F.lit(0).alias("new"), F.explode("items").alias("item"))
    found = hits.union(items).groupBy(*DOCUMENT).agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    found = found.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    lengths = index.where("term = ''").select(*DOCUMENT, F.col("position").cast("long").alias("n_words"))
    same = lengths["doc_id"].eqNullSafe(found["_doc_id"]) & (lengths["text_hash"] == found["_text_hash"])
    return lengths.join(found, same, "left").select(
        *DOCUMENT, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
