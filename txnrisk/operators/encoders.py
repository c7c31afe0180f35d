"""Feature preparation as MLlib stages.

Each learner is an ``Estimator`` whose ``fit`` runs distributed aggregates and
brings back one value per column (medians, modes, means). What is fitted per level
of a categorical column stays a table that ``transform`` joins, so a column may have
any number of levels. ``transform`` runs no action and works on streams. All stages
save and load with their pipeline.

Why not MLlib's own stages: ``Imputer`` uses approximate quantiles (the median
of 1, 2, 3, 10 comes out 2, not 2.5), ``StandardScaler`` uses the sample
deviation, and ``StringIndexer`` sorts levels in UTF-16 order rather than by
code point.
"""

from __future__ import annotations

import json
import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.operators.ranking import BEFORE, commonest, exact_quantiles, rank_within, value_counts
from txnrisk.session import run_id, workspace_path


class _Fitted(Params):
    """A JSON document of fitted state, saved with the stage."""

    fitted = Param(Params._dummy(), "fitted", "fitted state as JSON", typeConverter=TypeConverters.toString)

    def state(self) -> dict:
        return json.loads(self.getOrDefault(self.fitted))


def _long(df: DataFrame, cols: list[str], cast: str) -> DataFrame:
    """Stack ``cols`` into ``(column_name, value)`` rows, one pass over the data."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value")) for c in cols]
    return df.select(F.explode(F.array(*structs)).alias("_s")).select("_s.column_name", "_s.value")


def _require(values: dict, cols: list[str], what: str) -> None:
    missing = [c for c in cols if values.get(c) is None]
    if missing:
        raise ValueError(f"cannot fit {what}: column(s) {', '.join(missing)} have no non-null value")


# ----------------------------------------------------------------- imputers

def fit_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, median, nulls_filled`` for numeric columns (exact medians)."""
    long = _long(df, cols, "double")
    med = exact_quantiles(long, ["column_name"], "value", [0.5]).select(
        "column_name", F.col("quantile").alias("median")
    )
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    nulls_long = nulls.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls_filled"))
                            for c in cols])).alias("_s")
    ).select("_s.*")
    return nulls_long.join(med, "column_name", "left").select(
        "column_name", "median", F.col("nulls_filled").cast("long")
    )


def fit_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, mode, mode_count, nulls_filled`` for text columns."""
    modes = commonest(value_counts(df, cols), ["column_name"], "value", "count", name="mode")
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    nulls_long = nulls.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls_filled"))
                            for c in cols])).alias("_s")
    ).select("_s.*")
    return nulls_long.join(modes, "column_name", "left").select(
        "column_name", "mode", F.col("mode_count").cast("long"), F.col("nulls_filled").cast("long")
    )


class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills numeric nulls with the exact training median of each column."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        cols = self.getInputCols()
        rows = fit_medians(df, cols).collect()
        medians = {r["column_name"]: r["median"] for r in rows}
        _require(medians, cols, "median imputer")
        return MedianImputerModel(inputCols=cols, fitted=json.dumps({"fills": medians}))


class MedianImputerModel(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, fitted=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.state()["fills"]
        return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(fills[c])))
                               for c in self.getInputCols()})


class ModeImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills text nulls with the commonest training value (smallest on ties)."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        cols = self.getInputCols()
        rows = fit_modes(df, cols).collect()
        modes = {r["column_name"]: r["mode"] for r in rows}
        _require(modes, cols, "mode imputer")
        return ModeImputerModel(inputCols=cols, fitted=json.dumps({"fills": modes}))


class ModeImputerModel(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, fitted=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.state()["fills"]
        return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(fills[c]))
                               for c in self.getInputCols()})


# ------------------------------------------------------------------- scaler

def fit_mean_std(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def scaled(col: str, mean: float | None, sd: float | None) -> Column:
    """``(x - mean) / sd`` with the population deviation; a constant column gives 0."""
    if mean is None or sd is None or sd == 0 or math.isnan(sd):
        return F.when(F.col(col).isNotNull(), F.lit(0.0))
    return (F.col(col).cast("double") - F.lit(mean)) / F.lit(sd)


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Centres and scales by the population standard deviation (divisor n)."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PopulationScalerModel":
        stats = fit_mean_std(df, self.getInputCols())
        return PopulationScalerModel(inputCols=self.getInputCols(), fitted=json.dumps({"stats": stats}))


class PopulationScalerModel(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, fitted=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        stats = self.state()["stats"]
        return df.withColumns({c: scaled(c, *stats[c]) for c in self.getInputCols()})


# -------------------------------------------------------------------- bins

def fit_bins(df: DataFrame, cols: list[str], most: int) -> dict[str, list[float]]:
    """The edges between at most ``most`` bins of each column; a value lies in the bin of the first edge not below it.

    With so few different values each has its own bin, however rare it is. Otherwise bins have about as many rows each.
    """
    long = _long(df, cols, "double").where(F.col("value").isNotNull())
    sizes = {r["column_name"]: r["n"] for r in long.groupBy("column_name").agg(F.count_distinct("value").alias("n")).collect()}
    few = [c for c in cols if sizes.get(c, 0) <= most]
    edges = {c: [] for c in cols} | {r["column_name"]: sorted(r["found"])[:-1] for r in long.where(F.col("column_name").isin(few)).groupBy(
        "column_name").agg(F.collect_set("value").alias("found")).collect()}
    if len(few) < len(cols):
        cuts = exact_quantiles(long.where(~F.col("column_name").isin(few)), ["column_name"], "value", [i / most for i in range(1, most)])
        edges |= {r["column_name"]: sorted(r["found"]) for r in cuts.groupBy("column_name").agg(F.collect_set("quantile").alias("found")).collect()}
    return edges


class ValueBins(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces numbers by the 0-based bin they lie in, which is all that a tree with so many bins tells apart."""

    mostBins = Param(Params._dummy(), "mostBins", "bins of a column", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, mostBins=32):
        super().__init__()
        self._setDefault(mostBins=32)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ValueBinsModel":
        cols = self.getInputCols()
        return ValueBinsModel(inputCols=cols, fitted=json.dumps({"edges": fit_bins(df, cols, self.getOrDefault(self.mostBins))}))


class ValueBinsModel(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, fitted=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        edges = self.state()["edges"]
        return df.withColumns({c: sum(((F.col(c) > e).cast("double") for e in edges[c]), F.lit(0.0)) for c in self.getInputCols()})


# ------------------------------------------------------------------ levels

class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table().write.parquet(f"{path}/levels")


class _TableReader(DefaultParamsReader):
    def load(self, path: str):
        stage = super().load(path)
        stage.set(stage.tablePath, f"{path}/levels")
        return stage


class _LevelModel(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    """A model with a table of fitted values, one row per column and level.

    The table lies in the shared folder; saving the model copies it beside the parameters.
    """

    tablePath = Param(Params._dummy(), "tablePath", "folder of the level table", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, fitted=None, tablePath=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def write(self):
        return _TableWriter(self)

    @classmethod
    def read(cls):
        return _TableReader(cls)

    def table(self, spark: SparkSession | None = None) -> DataFrame:
        return (spark or SparkSession.active()).read.parquet(self.getOrDefault(self.tablePath))

    def _looked_up(self, df: DataFrame, value: str, suffix: str) -> DataFrame:
        """Add ``<col><suffix>``, the table's ``value`` for each input's level; null if unknown."""
        table = self.table(df.sparkSession)  # a thread that fits one fold has no active session
        for c in self.getInputCols():
            known = table.where(F.col("column_name") == c).select(F.col("level").alias("_level"), F.col(value).alias(f"{c}{suffix}"))
            df = df.join(known, F.col(c).cast("string").eqNullSafe(F.col("_level")), "left").drop("_level")
        return df


def _keep(table: DataFrame) -> str:
    path = workspace_path(table.sparkSession, "encoders", "levels", run_id())
    table.write.parquet(path)
    return path


def _fit_levels(df: DataFrame, cols: list[str]) -> dict:
    """Parameters of a level model: each column's distinct non-null values, numbered by code point."""
    long = _long(df, cols, "string").where(F.col("value").isNotNull()).distinct()
    ranked = rank_within(long, ["column_name"], ["value"])
    path = _keep(ranked.select("column_name", F.col("value").alias("level"), F.col(BEFORE).cast("int").alias("code")))
    counts = df.sparkSession.read.parquet(path).groupBy("column_name").count().collect()
    sizes = dict.fromkeys(cols, 0) | {r["column_name"]: r["count"] for r in counts}
    return {"inputCols": cols, "tablePath": path, "sizes": sizes}


class OneHotLevels(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """One array column ``<col>_onehot`` per input, one entry per fitted level.

    1.0 stands at the value's level and 0.0 elsewhere; null or unseen gives zeros.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "OneHotLevelsModel":
        fitted = _fit_levels(df, self.getInputCols())
        return OneHotLevelsModel(fitted=json.dumps({"sizes": fitted.pop("sizes")}), **fitted)


class OneHotLevelsModel(_LevelModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        zero = F.lit(0.0)
        out = {}
        for c, n in self.state()["sizes"].items():
            code = F.col(f"{c}_onehot")
            out[f"{c}_onehot"] = F.when(code.isNull(), F.array_repeat(zero, n)).otherwise(
                F.concat(F.array_repeat(zero, code), F.array(F.lit(1.0)), F.array_repeat(zero, F.lit(n - 1) - code)))
        return self._looked_up(df, "code", "_onehot").withColumns(out)


class LevelIndexer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """0-based rank of each value among the sorted levels; null ranks last.

    A value not seen at fit time raises an error when transformed.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "LevelIndexerModel":
        cols = self.getInputCols()
        fitted = _fit_levels(df, cols)
        nulls = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in cols]).first()
        codes = {c: fitted["sizes"][c] if nulls[c] else None for c in cols}
        fitted.pop("sizes")
        return LevelIndexerModel(fitted=json.dumps({"null_codes": codes}), **fitted)


class LevelIndexerModel(_LevelModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, null_code in self.state()["null_codes"].items():
            unseen = F.raise_error(F.concat(F.lit(f"unseen level in {c}: "), F.coalesce(F.col(c).cast("string"), F.lit("null"))))
            code = F.coalesce(F.col(f"{c}_code"), unseen.cast("int"))
            out[f"{c}_code"] = code if null_code is None else F.when(F.col(c).isNull(), F.lit(null_code)).otherwise(code)
        return self._looked_up(df, "code", "_code").withColumns(out)


# ------------------------------------------------------- weight of evidence

def woe_table(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """``feature, level, events, non_events, woe`` for every level (null is a level).

    ``woe = ln((events / all events) / (non_events / all non-events))``, 0 when
    either count is 0. Two aggregations; the per-feature totals come from a
    window over the level table, whose size is the number of levels.
    """
    long = df.select(
        F.col(target).alias("_t"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level"))
                            for f in features])).alias("_s"),
    ).select("_s.feature", "_s.level", "_t")
    counts = long.groupBy("feature", "level").agg(
        F.count_if(F.col("_t") == 1).alias("events"),
        F.count_if(F.col("_t") == 0).alias("non_events"),
    )
    per_feature = counts.select(
        "*",
        F.sum("events").over(_by_feature()).alias("_ev_total"),
        F.sum("non_events").over(_by_feature()).alias("_nev_total"),
    )
    woe = F.when(
        (F.col("events") > 0) & (F.col("non_events") > 0),
        F.ln((F.col("events") / F.col("_ev_total")) / (F.col("non_events") / F.col("_nev_total"))),
    ).otherwise(F.lit(0.0))
    return per_feature.select(
        "feature", "level", F.col("events").cast("long"), F.col("non_events").cast("long"),
        woe.alias("woe"), F.col("_ev_total").alias("total_events"),
        F.col("_nev_total").alias("total_non_events"),
    )


def _by_feature():
    return Window.partitionBy("feature")


def information_value(table: DataFrame) -> DataFrame:
    """``feature, iv, levels`` from a weight-of-evidence table."""
    ev_share = F.when(F.col("total_events") > 0, F.col("events") / F.col("total_events")).otherwise(0.0)
    nev_share = F.when(F.col("total_non_events") > 0,
                       F.col("non_events") / F.col("total_non_events")).otherwise(0.0)
    return table.groupBy("feature").agg(
        F.sum((ev_share - nev_share) * F.col("woe")).alias("iv"),
        F.count(F.lit(1)).alias("levels"),
    ).select("feature", F.col("iv").cast("double"), F.col("levels").cast("long"))


class WoeEncoder(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each categorical input by its weight of evidence against a 0/1 label."""

    labelCol = Param(Params._dummy(), "labelCol", "binary target", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol="FraudResult"):
        super().__init__()
        self._setDefault(labelCol="FraudResult")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "WoeEncoderModel":
        cols = self.getInputCols()
        table = woe_table(df, cols, self.getOrDefault(self.labelCol))
        return WoeEncoderModel(inputCols=cols, tablePath=_keep(table.select(F.col("feature").alias("column_name"), "level", "woe")))


class WoeEncoderModel(_LevelModel):
    """Adds ``<col>_woe``; levels not seen at fit time weigh 0."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._looked_up(df, "woe", "_woe").fillna(0.0, [f"{c}_woe" for c in self.getInputCols()])


# ---------------------------------------------------------------- assembly

class FeatureAssembler(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Concatenates numeric columns and array columns into one feature array.

    ``inputCols`` lists numeric columns and array columns in output order.
    Writes ``<outputCol>`` (array<double>) and ``<outputCol>_vec`` (a dense
    vector for MLlib learners).
    """

    arrayCols = Param(Params._dummy(), "arrayCols", "inputs that are arrays",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None, arrayCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(arrayCols=[], outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        arrays = set(self.getOrDefault(self.arrayCols))
        parts = [F.col(c).cast("array<double>") if c in arrays else F.array(F.col(c).cast("double"))
                 for c in self.getInputCols()]
        out = self.getOutputCol()
        feats = F.concat(*parts) if len(parts) > 1 else parts[0]
        return df.withColumn(out, feats).withColumn(f"{out}_vec", array_to_vector(F.col(out)))
