"""Columns that later filters read as values."""

from __future__ import annotations

from pyspark.sql import functions as F

from punchcard.functions.computed import with_computed


def test_filters_do_not_repeat_the_expression(spark):
    texts = spark.createDataFrame([("a1",), ("b2",), (None,)], "text string")
    letters = with_computed(texts, letter=F.regexp_replace("text", "[0-9]", ""))
    kept = letters.where((F.col("letter") != "b") & (F.length("letter") == 1)).select("letter", F.upper("letter").alias("upper"))
    assert [tuple(r) for r in kept.collect()] == [("a", "A")]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
