"""Distinct rows without a shuffle of the whole table. All rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease.operators import repeats


def test_each_row_once(spark, monkeypatch):
    rows = [(1, "a"), (1, "a"), (1, None), (1, None), (None, "a"), (None, "a"), (None, None), (2, ""), (2, None)] + [(n, "x") for n in range(100, 400)]
    frame = spark.createDataFrame(rows, "n long, t string")
    for bits in (repeats.MAP_BITS, 64):  # a map that is full only costs time
        monkeypatch.setattr(repeats, "MAP_BITS", bits)
        found = [tuple(r) for r in repeats.distinct_rows(frame).collect()]
        assert len(found) == len(set(rows)) and set(found) == set(rows)
    assert repeats.distinct_rows(frame.where("false")).count() == 0


def test_rows_without_a_copy_stay_in_place(spark, tmp_path):
    """A plain distinct would move, and so mix, all rows."""
    spark.range(0, 20000, 1, 1).withColumn("text", F.col("id").cast("string")).write.parquet(str(tmp_path / "rows"))
    distinct = repeats.distinct_rows(spark.read.parquet(str(tmp_path / "rows")))
    assert [r["id"] for r in distinct.collect()] == list(range(20000))


def test_few_rows_without_a_copy_are_compared_whole(spark, tmp_path, monkeypatch):
    """Also when many rows are repeated for the size of the map."""
    monkeypatch.setattr(repeats, "MAP_BITS", 1 << 12)
    once, twice = spark.range(0, 20000, 1, 1), spark.range(0, 200, 1, 1)
    once.unionByName(twice).coalesce(1).write.parquet(str(tmp_path / "rows"))
    distinct = repeats.distinct_rows(spark.read.parquet(str(tmp_path / "rows")))
    parts = [r["part"] for r in distinct.select(F.spark_partition_id().alias("part")).collect()]
    assert len(parts) == 20000
    assert 200 <= sum(p > 0 for p in parts) < 600  # the first part holds the rows that stayed in place
