"""Comparison of result tables, as multisets of rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (pd.Timestamp, np.datetime64, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.strftime("%Y-%m-%dT%H:%M:%S.%f")
    if isinstance(v, dt.date):
        return pd.Timestamp(v).strftime("%Y-%m-%dT%H:%M:%S.%f")
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        v = float(v)
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int = 9) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_to_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    pdf = pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
    for c in pdf.columns:
        pdf[c] = pdf[c].map(lambda v: pd.Timestamp(v) if hasattr(v, "hour") and not isinstance(v, pd.Timestamp) else v)
    return pdf


def same_rows(spark_df, expected: pd.DataFrame, digits: int = 9) -> tuple[bool, str]:
    got = spark_to_pandas(spark_df)
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    a, b = rows_of(got, cols, digits), rows_of(expected, cols, digits)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: {x} != {y}"
    return True, ""
