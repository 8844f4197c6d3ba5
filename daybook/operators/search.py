"""Search operators: match, order, page and select fields.

Ordering and paging use ``orderBy(...).limit(n)``, which Spark plans as a
top-k (each task keeps its best ``n`` rows), so no step sorts every match in
one task. Positions are numbered only on the ``n`` rows that remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.text import has_any_token


def match(df: DataFrame, text_col: str, q: str) -> DataFrame:
    return df.where(has_any_token(F.col(text_col), q))


def sort_keys(score_col: str, tie_col: str, descending: bool = True) -> list[F.Column]:
    score = F.col(score_col).desc_nulls_last() if descending else F.col(score_col).asc_nulls_last()
    return [score, F.col(tie_col).asc()]


def page(df: DataFrame, order: Sequence[F.Column], start: int, size: int, number_col: str | None = None) -> DataFrame:
    """Rows ``start+1`` to ``start+size`` of ``df`` in ``order``, numbered from 1."""
    top = df.orderBy(*order).limit(start + size)
    if number_col is None:
        return top.offset(start)
    numbered = top.withColumn(number_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.where(F.col(number_col) > start)


def select_fields(df: DataFrame, includes: Sequence[str] | None = None,
                  excludes: Sequence[str] | None = None) -> DataFrame:
    """Keep the ``includes`` columns (all when None), then drop ``excludes``."""
    out = df.select(*includes) if includes else df
    return out.drop(*excludes) if excludes else out
