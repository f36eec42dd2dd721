"""Live innings scores from a stream of balls.

A ball can be sent again at any time, so the stream remembers every ball that
it has seen, by a fingerprint of 16 bytes, and lets only new ones through. Each micro-batch adds up its new
balls and writes those sums to a folder of its own. A batch that runs again
after a stop writes the same sums to the same folder, and the score of an
innings is the total over all batches: nothing is lost or counted twice, in
whatever order and portions the balls arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.functions.scalars import blank_to_null
from crease.sources.feeds import DELIVERIES_SCHEMA

INNINGS = ["match_id", "inning", "batting_team"]
COUNTS = ["runs", "wickets", "balls"]
SUMS_SCHEMA = "match_id bigint, inning int, batting_team string, runs bigint, wickets bigint, balls bigint, batch bigint"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def innings_sums(balls: DataFrame) -> DataFrame:
    """Runs, wickets and balls of each innings, every row counting once."""
    return balls.groupBy(*INNINGS).agg(
        F.sum("total_runs").cast("bigint").alias("runs"),
        F.count_if(blank_to_null("player_dismissed").isNotNull()).alias("wickets"),
        F.count(F.lit(1)).alias("balls"),
    )


def new_balls(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """What ``innings_sums`` needs of the balls arriving as Parquet files in ``source_dir``, each ball once.

    Rows equal in all columns are one ball. They are told by two 64-bit hashes of
    the whole row, since the balls themselves would fill the disks of a long stream.
    """
    reader = spark.readStream.schema(DELIVERIES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    columns = [F.col(f.name) for f in DELIVERIES_SCHEMA.fields]
    row = [*columns, *[c.isNull() for c in columns]]  # a hash passes over nulls, so say where they are
    seen = {"hash1": F.xxhash64(*row), "hash2": F.xxhash64(F.lit("second"), *row)}
    needed = [*INNINGS, "total_runs", "player_dismissed"]
    return reader.parquet(source_dir).select(*needed, *[h.alias(name) for name, h in seen.items()]).dropDuplicates(list(seen)).select(*needed)


def start_live_scores(
    spark: SparkSession, source_dir: str, sums_dir: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream that adds new balls to the stored sums.

    With ``available_now`` the query processes what has arrived and stops;
    rerunning it later resumes from ``checkpoint``. The balls seen so far are
    kept in RocksDB on the executors' disks, as they outgrow memory, unless
    the session names a state store of its own.
    """

    def store(fresh: DataFrame, batch: int) -> None:
        innings_sums(fresh).write.mode("overwrite").parquet(f"{sums_dir}/batch={batch}")

    writer = new_balls(spark, source_dir, files_per_batch).writeStream.outputMode("append").foreachBatch(store)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    chosen = spark.conf.get(_STATE_STORE, None)
    if chosen and not chosen.endswith("HDFSBackedStateStoreProvider"):
        return writer.start()
    spark.conf.set(_STATE_STORE, _ON_DISK)  # read when the query starts
    try:
        return writer.start()
    finally:
        if chosen:
            spark.conf.set(_STATE_STORE, chosen)
        else:
            spark.conf.unset(_STATE_STORE)


def live_scores(spark: SparkSession, sums_dir: str) -> DataFrame:
    """The current score of every innings: match_id, inning, batting_team, runs, wickets and balls."""
    sums = spark.read.schema(SUMS_SCHEMA).parquet(sums_dir)
    return sums.groupBy(*INNINGS).agg(*[F.sum(c).alias(c) for c in COUNTS])
