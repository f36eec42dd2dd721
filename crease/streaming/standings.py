"""Live season standings from a stream of match messages.

The stream's state is one row per match id: season and winner of the message
received last. Every micro-batch appends the matches that it changed to a
table of results. A match counts once in the standings, with its latest
result, so a batch that is written twice after a restart changes nothing.
There is no watermark: a late correction of an old season still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.operators.ranking import with_positions
from crease.sources.feeds import MATCH_FEED_SCHEMA

RESULT_SCHEMA = "id bigint, received_at timestamp, season int, winner string"


def latest_results(messages: DataFrame) -> DataFrame:
    """Season and winner of each match id by the message received last; works on streams and tables."""
    last = F.max_by(F.struct("season", "winner"), "received_at")
    found = messages.groupBy("id").agg(F.max("received_at").alias("received_at"), last.alias("last"))
    return found.select("id", "received_at", "last.season", "last.winner")


def read_message_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Match messages arriving as Parquet files in ``source_dir``; a micro-batch takes all new files, or at most so many."""
    reader = spark.readStream.schema(MATCH_FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_live_standings(
    spark: SparkSession, source_dir: str, results_dir: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream that turns new messages into stored results.

    With ``available_now`` the query processes what has arrived and stops;
    rerunning it later resumes from ``checkpoint``.
    """

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(results_dir)

    results = latest_results(read_message_stream(spark, source_dir, files_per_batch))
    writer = results.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def live_standings(spark: SparkSession, results_dir: str) -> DataFrame:
    """Current standings: matches won per (season, team), ranked within the season."""
    results = latest_results(spark.read.schema(RESULT_SCHEMA).parquet(results_dir))
    won = results.where(F.col("winner") != "")
    wins = won.groupBy("season", F.col("winner").alias("team")).agg(F.count(F.lit(1)).alias("wins"))
    ranked = with_positions(wins, ["season"], [F.col("wins").desc(), F.col("team").asc()])
    return ranked.select("season", "team", "wins", "position")
