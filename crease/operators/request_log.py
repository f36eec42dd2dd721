"""A clean request log: bounds in order, misspelt names resolved, re-submissions marked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.requests import HEAD_TO_HEAD, PROFILE

AVERAGE = "Average"
#: A request is a re-submission if the same one arrived at most so many seconds before.
RESUBMIT_SECONDS = 10
#: The log is cut into spans of so many seconds, so that the requests for one popular answer spread over many tasks.
SPAN_SECONDS = 3600


def spelling_key(name: Column) -> Column:
    """What the spellings of one name share: letters in lower case, without blanks around them."""
    return F.lower(F.trim(name))


def known_names(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(route, name) of every team of the feed and every player with a ball in one of its matches, the average player too."""
    spark = feed.sparkSession
    teams = feed.select(F.explode(F.array("team1", "team2")).alias("name"))
    balls = deliveries.select("match_id", "batsman", "bowler").join(feed.select(F.col("id").alias("match_id")), "match_id", "left_semi")
    players = balls.select(F.explode(F.array("batsman", "bowler")).alias("name")).unionByName(spark.createDataFrame([(AVERAGE,)], "name string"))
    both = teams.withColumn("route", F.lit(HEAD_TO_HEAD)).unionByName(players.withColumn("route", F.lit(PROFILE)))
    return both.where(F.col("name").isNotNull()).distinct().select("route", "name")


def resolve_names(requests: DataFrame, names: DataFrame) -> DataFrame:
    """``requests`` with misspelt names replaced, and ``known``: whether every name is a known one.

    A known name stays. Another one becomes the known name of the same spelling
    key, the first in text order of several. Names of routes without a list of
    names stay and count as known. Each asked name is looked up once, however
    many requests give it.
    """
    listed = names.select("route").distinct()
    asked = requests.select("route", F.explode(F.array_distinct(F.array("name1", "name2"))).alias("asked")).where(F.col("asked").isNotNull())
    asked = asked.distinct().join(F.broadcast(listed), "route").withColumn("key", spelling_key(F.col("asked")))
    by_key = names.groupBy("route", spelling_key(F.col("name")).alias("key")).agg(F.min("name").alias("first"))
    exact = names.select("route", F.col("name").alias("asked"), F.lit(True).alias("exact"))
    found = asked.join(exact, ["route", "asked"], "left").join(by_key, ["route", "key"], "left")
    found = found.select("route", "asked", F.when(F.col("exact"), F.col("asked")).otherwise(F.col("first")).alias("name"))
    out = requests.withColumn("known", F.lit(True))
    for column in ("name1", "name2"):
        own = found.select("route", F.col("asked").alias(column), F.coalesce("name", "asked").alias("_name"), F.col("name").isNotNull().alias("_known"))
        out = out.join(own, ["route", column], "left")
        out = out.withColumns({column: F.coalesce("_name", column), "known": F.col("known") & F.coalesce("_known", F.lit(True))}).drop("_name", "_known")
    return out


def mark_resubmissions(requests: DataFrame, seconds: int = RESUBMIT_SECONDS) -> DataFrame:
    """Add ``resubmitted``: whether an equal request (route, bounds, names) came at most ``seconds`` before.

    Of requests that arrive together, the lower id is the earlier. Each span of
    the log is looked at by itself, together with the last seconds of the span
    before it.
    """
    at = F.unix_micros("received_at")
    size = SPAN_SECONDS * 1_000_000
    span = lambda time: F.floor(time / F.lit(size))
    # requests from the end of a span are seen by the next span too
    spans = F.explode(F.array_distinct(F.array(span(at), span(at + seconds * 1_000_000))))
    placed = requests.withColumn("_span", spans)
    same = Window.partitionBy("_span", "route", "season_lo", "season_hi", "name1", "name2").orderBy("received_at", "request_id")
    before = F.lag(at).over(same)
    marked = placed.withColumn("resubmitted", F.coalesce(at - before <= seconds * 1_000_000, F.lit(False)))
    return marked.where(F.col("_span") == span(at)).drop("_span")


def clean_requests(requests: DataFrame, names: DataFrame) -> DataFrame:
    """The log with bounds in order, names resolved, and unknown names and re-submissions marked."""
    swapped = F.coalesce(F.col("season_lo") > F.col("season_hi"), F.lit(False))
    ordered = requests.select(
        "request_id", "received_at", "route", F.when(swapped, F.col("season_hi")).otherwise(F.col("season_lo")).alias("season_lo"),
        F.when(swapped, F.col("season_lo")).otherwise(F.col("season_hi")).alias("season_hi"), "name1", "name2",
    )
    marked = mark_resubmissions(resolve_names(ordered, names))
    return marked.select("request_id", "received_at", "route", "season_lo", "season_hi", "name1", "name2", "known", "resubmitted")
