"""Data-quality report over the raw feeds: how many rows fail each named check.

Every check is a conditional count, so the whole report costs one pass per
table plus the distinct counts; every (table, check) row is always present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.scalars import parse_match_date
from crease.operators.matches import latest_messages
from crease.operators.repeats import distinct_rows

EXTRA_COLUMNS = ("wide_runs", "bye_runs", "legbye_runs", "noball_runs", "penalty_runs")


def _padded(name: str) -> F.Column:
    col = F.col(name)
    return col.isNotNull() & (col != F.trim(col))


def _report(table: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into (table, check, rows) rows."""
    checks = counts.columns
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in checks])
    )
    return counts.select(stacked.alias("c")).select(F.lit(table).alias("table"), "c.check", "c.rows")


def validate_feeds(feed: DataFrame, deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """(table, check, rows) for the named checks of match_feed, deliveries and web_requests."""
    latest = latest_messages(feed)
    feed_rows = feed.agg(F.count(F.lit(1)).alias("n"))
    feed_distinct = feed.distinct().agg(F.count(F.lit(1)).alias("d"))
    corrected = (
        feed.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > 1)
        .agg(F.count(F.lit(1)).alias("corrected_ids"))
    )
    current = latest.agg(
        F.count_if(parse_match_date("date").isNull()).alias("bad_dates"),
        F.count_if(F.col("winner").isNull() | (F.col("winner") == F.lit(""))).alias("no_winner"),
    )
    repeated = feed_rows.select(
        (F.col("n") - feed_distinct.select("d").scalar()).alias("repeated_rows")
    )
    match_feed = repeated.select(
        "repeated_rows",
        corrected.select("corrected_ids").scalar().alias("corrected_ids"),
        current.select("bad_dates").scalar().alias("bad_dates"),
        current.select("no_winner").scalar().alias("no_winner"),
    )

    ids = feed.select(F.col("id").alias("match_id")).distinct()
    extras = sum((F.col(c) for c in EXTRA_COLUMNS[1:]), F.col(EXTRA_COLUMNS[0]))
    ball_counts = deliveries.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("batsman").isNull() | F.col("bowler").isNull()).alias("null_player"),
        F.count_if(
            (F.col("total_runs") != F.col("batsman_runs") + F.col("extra_runs")) | (F.col("extra_runs") != extras)
        ).alias("bad_totals"),
        F.count_if(_padded("batsman") | _padded("non_striker") | _padded("bowler")).alias("padded_names"),
    )
    ball_distinct = distinct_rows(deliveries).agg(F.count(F.lit(1)).alias("d"))
    unknown = deliveries.join(ids, "match_id", "left_anti").agg(F.count(F.lit(1)).alias("unknown_match"))
    balls = ball_counts.select(
        (F.col("n") - ball_distinct.select("d").scalar()).alias("repeated_rows"),
        unknown.select("unknown_match").scalar().alias("unknown_match"),
        "null_player",
        "bad_totals",
        "padded_names",
    )
    web = requests.agg(F.count_if(F.col("season_lo") > F.col("season_hi")).alias("reversed_bounds"))
    return _report("match_feed", match_feed).unionByName(_report("deliveries", balls)).unionByName(
        _report("web_requests", web)
    )
