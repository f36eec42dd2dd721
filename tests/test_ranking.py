"""Positions from the range-partitioned ranking equal a windowed row_number."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from crease.operators.ranking import with_positions


def test_positions_match_row_number_across_many_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 2, 3]), f"n{i:04d}", rng.randint(0, 9)) for i in range(3000)]
    # One group holds most rows, as a hot key would.
    rows += [(4, f"h{i:04d}", rng.randint(0, 3)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g int, name string, v int").repartition(13)
    ranked = with_positions(df, ["g"], [F.col("v").desc(), F.col("name").asc()])
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("name").asc())
    expected = df.withColumn("position", F.row_number().over(w))
    assert sorted(ranked.collect()) == sorted(expected.collect())


def test_global_positions(spark):
    df = spark.createDataFrame([(f"p{i}",) for i in (5, 3, 9, 1)], "player string")
    out = [r["player"] for r in with_positions(df, [], [F.col("player").asc()]).orderBy("position").collect()]
    assert out == ["p1", "p3", "p5", "p9"]
