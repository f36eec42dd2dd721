"""Fixed schemas of the raw feeds and their Parquet loaders.

Reading with a declared schema means no inference pass over the data, and the
column pruning and filters of each query reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MATCH_FEED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("team1", T.StringType()),
        T.StructField("team2", T.StringType()),
        T.StructField("toss_winner", T.StringType()),
        T.StructField("toss_decision", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("dl_applied", T.IntegerType()),
        T.StructField("winner", T.StringType()),
        T.StructField("win_by_runs", T.IntegerType()),
        T.StructField("win_by_wickets", T.IntegerType()),
        T.StructField("player_of_match", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("umpire1", T.StringType()),
        T.StructField("umpire2", T.StringType()),
        T.StructField("umpire3", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("inning", T.IntegerType()),
        T.StructField("batting_team", T.StringType()),
        T.StructField("bowling_team", T.StringType()),
        T.StructField("over", T.IntegerType()),
        T.StructField("ball", T.IntegerType()),
        T.StructField("batsman", T.StringType()),
        T.StructField("non_striker", T.StringType()),
        T.StructField("bowler", T.StringType()),
        T.StructField("is_super_over", T.IntegerType()),
        T.StructField("wide_runs", T.IntegerType()),
        T.StructField("bye_runs", T.IntegerType()),
        T.StructField("legbye_runs", T.IntegerType()),
        T.StructField("noball_runs", T.IntegerType()),
        T.StructField("penalty_runs", T.IntegerType()),
        T.StructField("batsman_runs", T.IntegerType()),
        T.StructField("extra_runs", T.IntegerType()),
        T.StructField("total_runs", T.IntegerType()),
        T.StructField("player_dismissed", T.StringType()),
        T.StructField("dismissal_kind", T.StringType()),
        T.StructField("fielder", T.StringType()),
    ]
)

TEAM_COLOURS_SCHEMA = T.StructType(
    [T.StructField("team", T.StringType()), T.StructField("colour", T.StringType())]
)

WEB_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("season_lo", T.IntegerType()),
        T.StructField("season_hi", T.IntegerType()),
        T.StructField("name1", T.StringType()),
        T.StructField("name2", T.StringType()),
    ]
)

SCHEMAS = {
    "match_feed": MATCH_FEED_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "team_colours": TEAM_COLOURS_SCHEMA,
    "web_requests": WEB_REQUESTS_SCHEMA,
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<data_dir>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def match_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "match_feed")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "deliveries")


def team_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "team_colours")


def web_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "web_requests")
