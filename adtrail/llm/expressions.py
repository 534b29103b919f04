"""Column expressions over arrays that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def runs(values: Column, length: int, use: Callable[..., Column], kind: str) -> Column:
    """``use(start, *elements)`` for each run of so many neighbours, as an array of the given type; none if there are fewer."""
    return F.when(F.size(values) >= length, F.transform(
        F.sequence(F.lit(0), F.size(values) - length), lambda i: use(i, *[F.get(values, i + k) for k in range(length)]))).otherwise(
        F.array().cast(f"array<{kind}>"))
