"""URL filtering by rules and by a tree of path templates.

Rules name a host and a path, such as ``example.net/en/``. A rule fits a URL on that
host or a subdomain whose path starts with the rule's; the longest fitting rule wins.

URLs that no rule fits are judged by what the rules say about similar ones. The paths
of every host form a tree. On each level, branches whose pages were blocked, allowed and
left out by the rules in shares like those of their parent become one wildcard, since
they tell nothing apart; how many pages a branch has matters only for how sure that is.
A template, the branch so obtained, is rejected if the share of blocked pages among its
labelled ones, smoothed towards the share of the whole table, reaches ``PURITY``, and if
most of its pages are blocked: a few rules do not speak for many pages that they leave out.
A template grows level by level, to any depth, until no split is possible any more or none
could change a verdict, since it lacks blocked pages or pages that no rule fits.

Everything is counted on distinct (host, path) pairs, so a host with a third of all
pages is dealt by path like any other. Null URLs and those without ``://`` have an empty
host and path, and no rule fits them. Repeated rows get equal verdicts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.components import stored

DOUBT = 0.05
"""Chance, at most, that any branch of a parent is told apart though it is like the others."""
PRIOR_PAGES = 5.0
PURITY = 0.8
KINDS = ["blocked", "allowed", "unruled"]


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return _part(url, 2)


def apply_rules(places: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``places`` (``host``, ``path``) with ``rule`` and ``ruling`` of the longest rule that fits, or null.

    ``rules`` are pairs of a verdict, ``block`` or ``allow``, and a rule. Domains are
    matched once per host.
    """
    table = [(rule.partition("/")[0], "/" + rule.partition("/")[2], rule, verdict) for verdict, rule in rules]
    table = places.sparkSession.createDataFrame(table, "domain string, start string, rule string, ruling string")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = places.select("host").distinct().withColumn("domain", F.explode(domains)).join(table, "domain")
    hosts = hosts.groupBy("host").agg(F.collect_list(F.struct(F.length("rule").alias("size"), "rule", "ruling", "start")).alias("rules"))
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    best = places.join(hosts, "host", "left").withColumn("best", F.array_max(fitting))
    return best.select(*places.columns, "best.rule", "best.ruling")


def _like_parent() -> Column:
    """Whether a branch's pages may be a random draw from its parent's.

    The likelihood ratio bounds the chance of such a draw, and is that chance where all
    pages are of one kind, so the test also holds for branches of a single page.
    """
    surprise = F.lit(0.0)
    for kind in KINDS:
        ratio = F.col(kind) / F.col("pages") * F.col("all_pages") / F.col(f"all_{kind}")
        surprise += F.when(F.col(kind) > 0, F.col(kind) * F.log(ratio)).otherwise(0.0)
    return surprise <= F.log(F.col("branches") / DOUBT)


def _may_split() -> Column:
    """Whether a branch on this level or below can be unlike its parent, and a verdict depend on it.

    Only paths that go on can part from the others. The bounds are those of the surprise
    in ``_like_parent``: of any branch of such paths, and of all the paths but those.
    """
    surprise = sum(F.when(F.col(f"all_{k}") > 0, F.col(f"deeper_{k}") * F.log(F.col("all_pages") / F.col(f"all_{k}"))).otherwise(0.0) for k in KINDS)
    most = F.greatest(surprise, F.col("deeper_pages"))
    return (F.col("all_blocked") > 0) & (F.col("all_unruled") > 0) & (most > F.log(F.lit(2 / DOUBT)))


def _literal(segment: str) -> Column:
    """``segment``, encoded where it looks like the wildcard."""
    return F.when(F.col(segment) == "*", "%2A").otherwise(F.col(segment))


def grow_templates(places: DataFrame) -> DataFrame:
    """``places`` (``host``, ``path``, ``pages`` and their number of each of ``KINDS``) with the ``template`` of every path."""
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    tree = places.withColumns({"segments": segments, "template": F.lit("")})
    counts = [F.sum(c).alias(c) for c in ("pages", *KINDS)]
    grown, level = None, 0
    while True:
        tree = stored(tree.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit(""))), f"level-{level}")
        deeper = [F.sum(F.when(F.size("segments") > level, F.col(c)).otherwise(0)).alias(f"deeper_{c}") for c in ("pages", *KINDS)]
        branches = tree.groupBy("host", "template", "segment").agg(*counts, *deeper)
        parents = branches.groupBy("host", "template").agg(
            F.count(F.lit(1)).alias("branches"), *[F.sum(c).alias(f"all_{c}") for c in ("pages", *KINDS)],
            *[F.sum(f"deeper_{c}").alias(f"deeper_{c}") for c in ("pages", *KINDS)])
        growing = stored(parents.where(_may_split()).drop(*[f"deeper_{c}" for c in ("pages", *KINDS)]), f"growing-{level}")
        done = tree.join(growing, ["host", "template"], "left_anti").select(*places.columns, "template")
        grown = done if grown is None else grown.union(done)
        if growing.isEmpty():
            return grown
        branches = branches.join(growing, ["host", "template"])
        names = branches.select("host", "template", "segment", F.when(_like_parent(), "*").otherwise(_literal("segment")).alias("branch"))
        tree = tree.join(names, ["host", "template", "segment"]).withColumn("template", F.concat("template", F.lit("/"), "branch"))
        tree = tree.drop("segment", "branch")
        level += 1


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``template`` of every row."""
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    places = apply_rules(parsed.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages")), rules)
    ruled = lambda verdict: F.when(F.col("ruling").eqNullSafe(F.lit(verdict)), F.col("pages")).otherwise(0)
    places = places.withColumns({"blocked": ruled("block"), "allowed": ruled("allow"), "unruled": ruled(None)})
    tree = stored(grow_templates(places), "tree")
    total = tree.agg(F.sum("blocked").alias("b"), F.sum("allowed").alias("a")).first()
    prior = (total["b"] or 0) / max(1, (total["b"] or 0) + (total["a"] or 0))
    labelled = F.sum("blocked") + F.sum("allowed")
    purity = (F.sum("blocked") + PRIOR_PAGES * prior) / (labelled + PRIOR_PAGES)
    most = 2 * F.sum("blocked") > F.sum("pages")
    templates = tree.groupBy("host", "template").agg((most & (purity >= PURITY)).alias("rejected"))
    judged = tree.join(templates, ["host", "template"]).select(
        "host", "path", "template", "rule",
        F.coalesce("ruling", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"))
    return parsed.join(judged, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict", "template")
