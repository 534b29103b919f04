"""Sorts and top-k with deterministic tie-breaking (NULLs last when ascending)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_keys(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """First ``k`` rows in ``order``; all rows when ``k`` is None.

    A sort directly followed by a limit is planned as TakeOrderedAndProject:
    each partition keeps its best k rows, so only k rows per partition move.
    """
    out = df.orderBy(*order)
    return out if k is None else out.limit(k)
