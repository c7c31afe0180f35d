"""A stored linear risk scorer applied as column expressions, and its metrics.

The scorer is a small coefficient table (intercept, centred and scaled numeric
inputs with a fill for nulls, and one weight per categorical level). It is
read once per job and compiled into a single expression, so scoring is a
narrow projection inside whole-stage codegen, for tables and streams alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.encoders import MedianImputerModel, ModeImputerModel
from txnrisk.operators.ranking import rank_within
from txnrisk.session import shuffle_partitions

DEFAULT_MODEL_URI = "models:/txn_risk/1"


@dataclass
class Scorer:
    name: str | None
    version: str | None
    intercept: float = 0.0
    numeric: dict[str, tuple[float, float, float, float]] = field(default_factory=dict)  # weight, center, scale, fill
    levels: dict[str, dict[str, float]] = field(default_factory=dict)

    def terms(self) -> dict[str, Column]:
        """What each input adds to the logit."""
        found = {}
        for col, (w, center, scale, fill) in self.numeric.items():
            x = F.coalesce(F.col(col).cast("double"), F.lit(fill))
            found[col] = F.lit(w) * (x - F.lit(center)) / F.lit(scale)
        for col, weights in self.levels.items():
            lookup = F.create_map(*[x for lv, w in weights.items() for x in (F.lit(lv), F.lit(w))])
            found[col] = F.coalesce(F.try_element_at(lookup, F.col(col).cast("string")), F.lit(0.0))
        return found

    def logit(self) -> Column:
        return sum(self.terms().values(), F.lit(self.intercept))

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit()))

    def score(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("risk_probability", self.probability())


@dataclass
class PipelineScorer:
    """A saved training pipeline. Inputs that the rows lack count as missing, so the pipeline imputes them."""

    model: PipelineModel
    name: str | None = None
    version: str | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        kinds = {MedianImputerModel: "double", ModeImputerModel: "string"}
        inputs = {c: kinds[type(s)] for s in self.model.stages if type(s) in kinds for c in s.getInputCols()}
        rows = rows.withColumns({c: F.lit(None).cast(t) for c, t in inputs.items() if c not in rows.columns})
        return self.model.transform(rows).withColumn("risk_probability", vector_to_array("probability")[1])


def parse_model_uri(uri: str) -> tuple[str | None, str | None]:
    """``models:/<name>/<version>`` gives name and version; a plain path gives neither."""
    if uri.startswith("models:/"):
        parts = uri[len("models:/"):].strip("/").split("/")
        if len(parts) == 2 and all(parts):
            return parts[0], parts[1]
        raise ValueError(f"model URI must look like models:/<name>/<version>: {uri}")
    return None, None


def load_scorer(weights: DataFrame, name: str | None, version: str | None) -> Scorer:
    """Read one model's coefficient rows (a fixed, small table) into a scorer."""
    rows = weights
    if name is not None:
        rows = rows.where((F.col("model_name") == name) & (F.col("model_version") == version))
    rows = rows.collect()
    if not rows:
        raise ValueError(f"no scorer rows for model {name} version {version}")
    s = Scorer(name, version)
    for r in rows:
        if r["feature"] == "_intercept":
            s.intercept += r["weight"]
        elif r["level"] is None:
            s.numeric[r["feature"]] = (r["weight"], r["center"], r["scale"], r["fill"])
        else:
            s.levels.setdefault(r["feature"], {})[r["level"]] = r["weight"]
    return s


def risk_category(p: Column) -> Column:
    """``high`` when the probability is at least 0.5, else ``low``."""
    return F.when(p >= 0.5, F.lit("high")).when(p < 0.5, F.lit("low"))


def predicted_class(p: Column) -> Column:
    """1 when the probability exceeds 0.5 (exactly 0.5 is class 0)."""
    return F.when(p.isNotNull(), (p > 0.5).cast("int"))


def credit_score(p: Column, scale_min: int = 300, scale_max: int = 850) -> Column:
    """``floor(max - p * (max - min) + 0.5)``: linear, higher is safer; null outside [0, 1]."""
    ok = p.isNotNull() & (p >= 0) & (p <= 1)
    return F.when(ok, F.floor(F.lit(float(scale_max)) - p * F.lit(float(scale_max - scale_min)) + F.lit(0.5))).cast("int")


def add_points(df: DataFrame, card: DataFrame, features: list[str]) -> DataFrame:
    """Add ``score``, the sum of what ``card`` (``feature, level, points``) gives for a row's levels; unknown ones add 0."""
    score = F.lit(0.0)
    for i, feature in enumerate(features):
        levels = card.where(F.col("feature") == feature).select(F.col("level").alias(f"_level{i}"), F.col("points").alias(f"_points{i}"))
        df = df.join(levels, F.col(feature).cast("string").eqNullSafe(F.col(f"_level{i}")), "left").drop(f"_level{i}")
        score = score + F.coalesce(F.col(f"_points{i}"), F.lit(0.0))
    return df.withColumn("score", score).drop(*[f"_points{i}" for i in range(len(features))])


def gains_table(df: DataFrame, label: str, score: str, keys: list[str], parts: int = 10) -> DataFrame:
    """Per group and part of its rows, from the highest scores down: what share of class 1 it holds.

    A row's part follows from the number of rows with a higher score, so equal scores share one.
    Scores are counted first and ranked over range partitions; the sums over parts run over ``parts`` rows a group.
    """
    hit = F.col(label) == 1
    counts = df.groupBy(*keys, score).agg(F.count(F.lit(1)).alias("_rows"), F.count_if(hit).alias("_hits"))
    ranked = rank_within(counts, keys, [F.desc(score)], weight="_rows")
    part = (1 + F.floor(F.col("_before") * parts / F.col("_total"))).cast("int")
    table = ranked.groupBy(*keys, part.alias("decile")).agg(
        F.sum("_rows").alias("rows"), F.sum("_hits").alias("frauds"), (F.sum(F.col(score) * F.col("_rows")) / F.sum("_rows")).alias("mean_probability"))
    group = Window.partitionBy(*keys)
    so_far = group.orderBy("decile")
    others = F.col("rows") - F.col("frauds")

    def share(count: Column) -> Column:
        return F.when(F.sum("frauds").over(group) * F.sum(others).over(group) > 0, F.sum(count).over(so_far) / F.sum(count).over(group))

    return table.select(*keys, "decile", "rows", "frauds", "mean_probability", (F.col("frauds") / F.col("rows")).alias("fraud_rate"),
                        share(F.col("frauds")).alias("fraud_capture"), (share(F.col("frauds")) - share(others)).alias("separation"))


def confusion_metrics(df: DataFrame, label: str, prediction: str, keys: list[str] | None = None) -> DataFrame:
    """tp, fp, tn, fn, accuracy and class-1 precision, recall and F1 (0 for 0/0)."""
    keys = keys or []
    y, p = F.col(label), F.col(prediction)
    grouped = df.groupBy(*keys) if keys else df
    agg = grouped.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count(F.lit(1)).alias("_rows"),
    )

    def div(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    precision = div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = div(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        *keys, *[F.col(c).cast("long") for c in ("tp", "fp", "tn", "fn")],
        div(F.col("tp") + F.col("tn"), F.col("_rows")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        div(2 * precision * recall, precision + recall).alias("f1"),
    )


def exact_auc(df: DataFrame, label: str, score: str, keys: list[str] | None = None, count: str | None = None) -> DataFrame:
    """Exact ROC AUC (ties count half) per group, with the class counts. A row stands for ``count`` rows, by default one.

    ``auc = sum_s pos(s) * (neg_below(s) + neg(s)/2) / (P N)``. Scores are first counted per (group, score) by class and
    dealt by ranges, so no group is sorted in one task. Each range adds up its own part and tells how many of either class
    it holds; what lies in lower ranges is added from these few totals.
    """
    keys = keys or []
    n = F.col(count).cast("long") if count else F.lit(1)
    counts = df.where(F.col(score).isNotNull()).groupBy(*keys, score).agg(
        *[F.sum(F.when(F.col(label) == y, n).otherwise(0)).alias(name) for y, name in ((1, "_pos"), (0, "_neg"))])
    ranges = counts.repartitionByRange(shuffle_partitions(df.sparkSession), *keys, score).withColumn("_range", F.spark_partition_id())
    up_to = Window.partitionBy("_range", *keys).orderBy(score).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pairs = F.col("_pos") * (F.sum("_neg").over(up_to) - F.col("_neg") / 2.0)
    parts = ranges.withColumn("_pairs", pairs).groupBy("_range", *keys).agg(*[F.sum(c).alias(c) for c in ("_pairs", "_pos", "_neg")])
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_pairs", F.col("_pairs") + F.col("_pos") * F.coalesce(F.sum("_neg").over(lower), F.lit(0)))
    grouped = parts.groupBy(*keys) if keys else parts
    agg = grouped.agg(F.sum("_pairs").alias("_u"), F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(
        *keys, F.when(both, F.col("_u") / (F.col("positives") * F.col("negatives"))).cast("double").alias("auc"),
        F.col("positives").cast("long"), F.col("negatives").cast("long"),
    )
