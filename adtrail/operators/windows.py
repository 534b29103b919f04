"""Look-back window operators over per-series rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, cols: Sequence[str], by: Sequence[str], order: str,
                  prev_fmt: str = "prev_{}", diff_fmt: str = "{}_diff") -> DataFrame:
    """Add each column's previous value in its series and the difference.

    The previous row is the series' preceding row by ``order`` (gaps are
    skipped); NULL on the first row. NULL series keys form one series. All
    columns share one window specification, so Spark evaluates one Window
    node for them.
    """
    w = Window.partitionBy(*by).orderBy(F.col(order).asc())
    out = df
    for c in cols:
        out = out.withColumn(prev_fmt.format(c), F.lag(c, 1).over(w))
    for c in cols:
        out = out.withColumn(diff_fmt.format(c), F.col(c) - F.col(prev_fmt.format(c)))
    return out
