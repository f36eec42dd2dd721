"""File sources and stored tables: exact round trips through fresh folders.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from crease.session import checkpoint_dir
from crease.sources import ingest
from crease.sources.feeds import MATCH_FEED_SCHEMA

T0 = datetime.datetime(2021, 5, 1)


def match_rows(spark, rows):
    full = [
        (mid, season, None, "2021-05-01", a, b, a, "bat", "normal", 1 if mid % 2 else 0, winner, 3, 0, "P One",
         venue, "U1", "U2", None, T0 + datetime.timedelta(minutes=minutes))
        for mid, season, a, b, winner, venue, minutes in rows
    ]
    return spark.createDataFrame(full, MATCH_FEED_SCHEMA)


def test_merge_replaces_only_with_later_messages_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    first = match_rows(spark, [(1, 2021, "A", "B", "A", "G", 0), (2, 2021, "A", "B", "B", "G", 5)])
    ingest.ingest_match_feed(first, root)
    later = match_rows(spark, [(1, 2021, "A", "B", "B", "G", 60), (2, 2021, "A", "B", "A", "G", 1),
                               (3, 2022, "B", "A", "", "G", 70)])
    ingest.merge_matches(f"{root}/matches", later)
    merged = ingest.merge_matches(f"{root}/matches", later)
    got = {r["id"]: r["winner"] for r in merged.collect()}
    assert got == {1: "B", 2: "B", 3: None}


def test_batches_resume_without_repeats_or_gaps(spark):
    root = tempfile.mkdtemp(prefix="batches-")
    data = spark.createDataFrame([(s, i) for s in (2001, 2002, 2003) for i in range(3)], "season int, x int")

    def batch(season):
        return lambda: data.where(F.col("season") == season)

    batches = [(str(s), batch(s)) for s in (2001, 2002, 2003)]
    assert ingest.load_in_batches(batches, f"{root}/t", f"{root}/log", "season", max_batches=1) == 1
    # A stop after writing a batch's data but before logging it: the batch is written again on resume.
    data.where(F.col("season") == 2002).withColumn("load_batch", F.lit("2002")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("load_batch", "season").parquet(f"{root}/t")
    assert ingest.load_in_batches(batches, f"{root}/t", f"{root}/log", "season") == 2
    assert ingest.load_in_batches(batches, f"{root}/t", f"{root}/log", "season") == 0
    stored = spark.read.parquet(f"{root}/t")
    assert sorted((r["season"], r["x"]) for r in stored.collect()) == sorted((r["season"], r["x"]) for r in data.collect())
    assert os.path.isdir(f"{root}/log")


def test_batches_of_one_season_are_all_kept(spark):
    root = tempfile.mkdtemp(prefix="batches-")
    batch = lambda *rows: lambda: spark.createDataFrame(list(rows), "season int, x int")
    first = [("monday", batch((2020, 1))), ("tuesday", batch((2020, 2), (2021, 3)))]
    assert ingest.load_in_batches(first, f"{root}/t", f"{root}/log", "season") == 2
    late = [*first, ("late", batch((2020, 4)))]
    assert ingest.load_in_batches(late, f"{root}/t", f"{root}/log", "season") == 1
    assert sorted(r["x"] for r in spark.read.parquet(f"{root}/t").collect()) == [1, 2, 3, 4]


def test_a_row_sent_again_is_stored_once(spark):
    root = tempfile.mkdtemp(prefix="batches-")
    batch = lambda *rows: lambda: spark.createDataFrame(list(rows), "season int, x int, y string")
    batches = [("monday", batch((2020, 1, None), (2020, 2, "b"))), ("tuesday", batch((2020, 1, None), (2020, 2, "c"), (2021, 1, None))), ("again", batch((2020, 2, "b")))]
    assert ingest.load_in_batches(batches, f"{root}/t", f"{root}/log", "season") == 3
    stored = spark.read.parquet(f"{root}/t").collect()
    assert sorted((r["season"], r["x"], r["y"] or "", r["load_batch"]) for r in stored) == [
        (2020, 1, "", "monday"), (2020, 2, "b", "monday"), (2020, 2, "c", "tuesday"), (2021, 1, "", "tuesday")]


def test_a_match_that_changes_season_is_stored_once(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    at = datetime.datetime(2021, 5, 1)
    row = lambda season, day: {
        "id": 1, "season": season, "city": None, "date": f"{season}-05-01", "team1": "A", "team2": "B", "toss_winner": "A", "toss_decision": "bat",
        "result": "normal", "dl_applied": 0, "winner": "A", "win_by_runs": 1, "win_by_wickets": 0, "player_of_match": "P", "venue": "V",
        "umpire1": None, "umpire2": None, "umpire3": None, "received_at": at + datetime.timedelta(days=day),
    }
    schema = (
        "id long, season int, city string, date string, team1 string, team2 string, toss_winner string, toss_decision string, result string, dl_applied int, "
        "winner string, win_by_runs int, win_by_wickets int, player_of_match string, venue string, umpire1 string, umpire2 string, umpire3 string, received_at timestamp"
    )
    ingest.ingest_match_feed(spark.createDataFrame([row(2020, 0)], schema), root)
    merged = ingest.merge_matches(f"{root}/matches", spark.createDataFrame([row(2021, 1)], schema))
    assert [(r["id"], r["season"]) for r in merged.collect()] == [(1, 2021)]


def test_a_batch_is_set_down_in_little_space(spark):
    """While it is compared with stored rows, a batch takes what its Parquet file takes, not its rows at full length."""
    root = tempfile.mkdtemp(prefix="batches-")
    name = F.sha2((F.col("id") % 1000).cast("string"), 256).alias("name")
    batch = lambda first: lambda: spark.range(first, first + 50000, 1, 1).select(F.lit(2020).alias("season"), "id", name)
    base = checkpoint_dir(spark).removeprefix("file:")
    used = lambda: sum(os.path.getsize(os.path.join(folder, f)) for folder, _, names in os.walk(base) for f in names)
    before = used()
    assert ingest.load_in_batches([("a", batch(0)), ("b", batch(50000))], f"{root}/t", f"{root}/log", "season") == 2
    assert 0 < used() - before < 1_000_000
    assert spark.read.parquet(f"{root}/t").count() == 100000
