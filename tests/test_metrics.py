"""Correlation of inputs that do not vary, spread over several tasks."""

import pytest
from pyspark.sql import functions as F

from adtrail.functions.metrics import pearson_corr


@pytest.mark.parametrize("tasks", [1, 4, 7])
def test_correlation_with_a_constant_is_null(spark, tasks):
    rows = spark.range(0, 1000, numPartitions=tasks).select(F.col("id").alias("x"), F.lit(1).alias("one"), F.lit(0.1).alias("tenth"))
    found = rows.agg(pearson_corr("x", "one").alias("a"), pearson_corr("tenth", "x").alias("b"), pearson_corr("x", "x").alias("c")).first()
    assert (found.a, found.b) == (None, None)
    assert found.c == pytest.approx(1)
