"""Comparing a Spark result with a reference result as multisets of rows, with a float tolerance."""

from __future__ import annotations

import decimal
import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(x, digits) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, digits: int = 10) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=_key)


def same_rows(spark_rows, reference_rows, digits: int = 10) -> bool:
    a = sorted((tuple(_norm(x, digits) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in reference_rows), key=_key)
    return a == b


def assert_same(spark_df, reference_rows, digits: int = 10):
    got = spark_df.collect()
    if not same_rows(got, reference_rows, digits):
        a = {tuple(_norm(x, digits) for x in r) for r in got}
        b = {tuple(_norm(x, digits) for x in r) for r in reference_rows}
        raise AssertionError(f"{len(got)} vs {len(reference_rows)} rows; only in Spark: {list(a - b)[:3]}; "
                             f"only in reference: {list(b - a)[:3]}")
