"""Ingest the raw feeds into stored, partitioned tables.

* ``ingest_match_feed``: one current row per match id, stored by season,
  with the ids whose date text does not parse kept in a rejects table.
* ``ingest_deliveries``: distinct balls of known matches, stored by season,
  balls of unknown matches kept in a quarantine table, and a small report.
* ``merge_matches``: fold a later batch of match messages into the stored
  match table, rewriting only the seasons the batch touches.
* ``load_in_batches``: load ball batches with a commit log, so a stopped
  load resumes without repeats or gaps.

Every write either replaces a whole table or replaces whole partitions
(dynamic partition overwrite), so rerunning a step never appends twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.scalars import parse_match_date
from crease.operators.balls import clean_balls, unknown_match_balls
from crease.operators.matches import MATCH_COLUMNS, current_matches, latest_messages
from crease.session import checkpoint_dir, fresh_dir

log = logging.getLogger(__name__)

BALL_COLUMNS = (
    "season", "match_id", "inning", "batting_team", "bowling_team", "over", "ball", "batsman", "non_striker",
    "bowler", "is_super_over", "wide_runs", "bye_runs", "legbye_runs", "noball_runs", "penalty_runs",
    "batsman_runs", "extra_runs", "total_runs", "player_dismissed", "dismissal_kind", "fielder",
)


def read_match_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored matches, one row per id.

    A correction can move a match to another season. When that empties the old
    season, its partition keeps the outdated row, which is passed over here.
    """
    return latest_messages_typed(spark.read.parquet(path).select(*MATCH_COLUMNS))


def ingest_match_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Store the current match table by season and the unparsable dates; return the stored table."""
    spark = feed.sparkSession
    matches = current_matches(feed)
    matches.write.mode("overwrite").partitionBy("season").parquet(f"{out_dir}/matches")
    rejects = latest_messages(feed).where(parse_match_date("date").isNull()).select(
        "id", "season", F.col("date").alias("raw_date"), "received_at"
    )
    rejects.write.mode("overwrite").parquet(f"{out_dir}/match_rejects")
    return read_match_table(spark, f"{out_dir}/matches")


@dataclass(frozen=True)
class BallLoad:
    """The stored ball table, the quarantined balls and a report of what was set aside."""

    balls: DataFrame
    quarantine: DataFrame
    report: DataFrame


def ingest_deliveries(deliveries: DataFrame, matches: DataFrame, out_dir: str) -> BallLoad:
    """Store distinct balls of known matches by season; quarantine balls of unknown matches."""
    spark = deliveries.sparkSession
    clean_balls(deliveries, matches).select(*BALL_COLUMNS).write.mode("overwrite").partitionBy("season").parquet(
        f"{out_dir}/balls"
    )
    unknown_match_balls(deliveries, matches).write.mode("overwrite").parquet(f"{out_dir}/ball_quarantine")
    stored = spark.read.parquet(f"{out_dir}/balls").select(*BALL_COLUMNS)
    quarantine = spark.read.parquet(f"{out_dir}/ball_quarantine")
    known = deliveries.join(matches.select(F.col("id").alias("match_id")), "match_id", "left_semi")
    report = spark.createDataFrame(
        [
            ("repeats_removed", known.count() - stored.count()),
            ("balls_quarantined", quarantine.count()),
        ],
        "metric string, rows bigint",
    )
    report.write.mode("overwrite").parquet(f"{out_dir}/ball_report")
    for row in report.collect():
        log.info("ingest_deliveries %s=%d", row["metric"], row["rows"])
    return BallLoad(stored, quarantine, spark.read.parquet(f"{out_dir}/ball_report"))


def merge_matches(table_path: str, batch_feed: DataFrame) -> DataFrame:
    """Merge later match messages into the stored match table; returns the merged table.

    New ids are inserted; an id is replaced only by a message received later
    than the stored one. Only the seasons the batch touches are rewritten
    (the batch's seasons and the stored seasons of its ids, in case a
    correction moves a match). The merged rows are checkpointed before the
    overwrite, so the write never reads the files it replaces. Applying the
    same batch again changes nothing.
    """
    spark = batch_feed.sparkSession
    checkpoint_dir(spark)
    stored = read_match_table(spark, table_path)
    batch = current_matches(batch_feed)
    batch_ids = batch.select("id")
    touched = (
        batch.select("season")
        .unionByName(stored.join(batch_ids, "id", "left_semi").select("season"))
        .distinct()
    )
    candidates = stored.join(touched, "season", "left_semi").unionByName(batch.select(*MATCH_COLUMNS))
    merged = latest_messages_typed(candidates).checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(
        table_path
    )
    return read_match_table(spark, table_path)


def latest_messages_typed(matches: DataFrame) -> DataFrame:
    """One typed match row per id: the one received last."""
    payload = [c for c in MATCH_COLUMNS if c not in ("id", "received_at")]
    grouped = matches.groupBy("id").agg(
        *[F.max_by(c, "received_at").alias(c) for c in payload], F.max("received_at").alias("received_at")
    )
    return grouped.select(*MATCH_COLUMNS)


LOG_SCHEMA = T.StructType(
    [T.StructField("batch", T.StringType()), T.StructField("rows", T.LongType()), T.StructField("committed_at", T.TimestampType())]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def committed_batches(spark: SparkSession, log_path: str) -> set[str]:
    """Batch keys already recorded in the commit log (one small row per batch)."""
    if not path_exists(spark, log_path):
        return set()
    rows = spark.read.schema(LOG_SCHEMA).json(log_path).select("batch").collect()
    return {r["batch"] for r in rows}


def _not_stored(batch: DataFrame, table_path: str, partition_by: str, key: str) -> DataFrame:
    """The rows of a batch that no other batch stored; nulls equal each other.

    The batch is set down once as Parquet, a small part of what a checkpoint of
    its rows takes, and only stored partitions that it has rows for are read.
    Mostly there are none, and the batch goes through as it is.
    """
    spark = batch.sparkSession
    if not path_exists(spark, table_path):
        return batch
    staged = fresh_dir(spark, "batch")
    batch.write.parquet(staged)
    batch = spark.read.schema(batch.schema).parquet(staged)
    values = [r[0] for r in batch.select(partition_by).distinct().collect()]
    schema = T.StructType([*batch.schema.fields, T.StructField("load_batch", T.StringType())])
    stored = spark.read.schema(schema).parquet(table_path)
    stored = stored.where((F.col("load_batch") != key) & (F.col(partition_by).isin(values) | F.col(partition_by).isNull()))
    if stored.isEmpty():
        return batch
    new, old = batch.alias("new"), stored.alias("old")
    same = [F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`")) for c in batch.columns]
    return new.join(old, reduce(lambda a, b: a & b, same), "left_anti")


def load_in_batches(
    batches: Iterable[tuple[str, Callable[[], DataFrame]]],
    table_path: str,
    log_path: str,
    partition_by: str,
    max_batches: int | None = None,
) -> int:
    """Load batches in order, each into partitions of its own, and log them.

    A batch already in the log is skipped. A stop after a batch's data was
    written but before it was logged reruns that batch, and the dynamic
    partition overwrite replaces what it wrote, so no batch is skipped or
    loaded twice. Batches may share values of ``partition_by``, as late balls
    of a season do: column ``load_batch`` of the table keeps them apart. Rows
    that an earlier batch brought already are left out, so a ball sent again
    later is stored once; a batch itself holds each row once. ``max_batches``
    bounds how many batches this call loads (a scheduled job's slice). Returns
    the number loaded.
    """
    loaded = 0
    done: set[str] | None = None
    for key, make in batches:
        if max_batches is not None and loaded >= max_batches:
            break
        frame = make()
        spark = frame.sparkSession
        if done is None:
            done = committed_batches(spark, log_path)
        if key in done:
            continue
        frame = _not_stored(frame, table_path, partition_by, key)
        written = Observation()
        counted = frame.withColumn("load_batch", F.lit(key)).observe(written, F.count(F.lit(1)).alias("rows"))
        target = counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        target.partitionBy("load_batch", partition_by).parquet(table_path)
        entry = spark.createDataFrame([(key, written.get["rows"])], "batch string, rows bigint").withColumn(
            "committed_at", F.current_timestamp()
        )
        entry.coalesce(1).write.mode("append").json(log_path)
        loaded += 1
    return loaded
