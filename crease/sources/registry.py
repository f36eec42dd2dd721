"""One lasting id for every player, however their name is spelled.

Spellings that differ only in capitals and in blanks around them are one
player. The registry stores an id per player the first time they appear and
only ever adds to that, so an id once given stays, whichever spelling becomes
the commonest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.ranking import with_positions
from crease.operators.request_log import spelling_key
from crease.sources.ingest import path_exists

IDS = "key string, player_id bigint"


def spellings(balls: DataFrame) -> DataFrame:
    """(spelling, key, balls): every name with its balls as batsman and as bowler."""
    names = balls.select(F.explode(F.array("batsman", "bowler")).alias("spelling")).where(F.col("spelling").isNotNull())
    return names.groupBy("spelling").agg(F.count(F.lit(1)).alias("balls")).withColumn("key", spelling_key(F.col("spelling")))


def stored_ids(spark: SparkSession, registry_dir: str) -> DataFrame:
    if not path_exists(spark, registry_dir):
        return spark.createDataFrame([], IDS)
    return spark.read.schema(IDS).parquet(registry_dir)


def register_players(balls: DataFrame, registry_dir: str) -> None:
    """Give an id to every player of these balls who has none; the same balls again add nothing."""
    known = stored_ids(balls.sparkSession, registry_dir)
    last = known.agg(F.max("player_id")).first()[0] or 0
    new = with_positions(spellings(balls).select("key").distinct().join(known, "key", "left_anti"), [], [F.col("key").asc()])
    new.select("key", (F.col("position") + last).cast("bigint").alias("player_id")).write.mode("append").parquet(registry_dir)


def player_registry(balls: DataFrame, registry_dir: str) -> DataFrame:
    """(spelling, player, player_id, balls) of every name in these balls; their players must be registered.

    ``player`` is the player's spelling with the most balls, the first in text order of several.
    """
    names = spellings(balls)
    commonest = names.groupBy("key").agg(F.min(F.struct(-F.col("balls"), "spelling"))["spelling"].alias("player"))
    return names.join(commonest, "key").join(stored_ids(balls.sparkSession, registry_dir), "key").select("spelling", "player", "player_id", "balls")
