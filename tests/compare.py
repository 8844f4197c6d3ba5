"""Compare a Spark result with a reference SQL result as multisets of rows."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)]
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Rows of a Spark DataFrame; timestamps travel as epoch microseconds so
    the session time zone plays no part."""
    from pyspark.sql import functions as F

    cols = df.columns
    stamps = [f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"]
    pdf = df.select(*[F.unix_micros(F.col(c)).alias(c) if c in stamps else F.col(c) for c in cols]).toPandas()
    for c in stamps:
        pdf[c] = pd.to_datetime(pdf[c].astype("Int64"), unit="us", utc=True)
    return cols, rows_of(pdf, cols)


def sql_rows(con, sql: str, columns) -> list[tuple]:
    pdf = con.execute(sql).df()
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime64"):
            pdf[c] = pd.to_datetime(pdf[c], utc=True)
    return rows_of(pdf, columns)


def assert_same(df, con, sql: str, float_tol: float = 1e-9) -> int:
    cols, got = spark_rows(df)
    want = sql_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
    return len(got)
