"""The current match table and the simple views over it.

The feed re-sends and corrects match messages; the message with the latest
``received_at`` is the truth for its id. Rows equal in id and received_at are
copies, so any of them may be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.scalars import blank_to_null, parse_match_date

MATCH_COLUMNS = (
    "id",
    "season",
    "city",
    "match_date",
    "team1",
    "team2",
    "toss_winner",
    "toss_decision",
    "result",
    "dl_applied",
    "winner",
    "win_by_runs",
    "win_by_wickets",
    "player_of_match",
    "venue",
    "umpire1",
    "umpire2",
    "umpire3",
    "received_at",
)


def latest_messages(feed: DataFrame) -> DataFrame:
    """One raw row per id: the one received last.

    Each column is its own ``max_by`` so that Catalyst drops the aggregates a
    query never reads and the scan reads only the columns it needs; partial
    aggregation runs before the shuffle on id.
    """
    payload = [c for c in feed.columns if c not in ("id", "received_at")]
    aggs = {c: F.max_by(c, "received_at").alias(c) for c in payload}
    aggs["received_at"] = F.max("received_at").alias("received_at")
    grouped = feed.groupBy("id").agg(*aggs.values())
    return grouped.select(*[c for c in feed.columns])


def typed_matches(latest: DataFrame) -> DataFrame:
    """Typed match rows: parsed dates, boolean rain flag, empty winner as null."""
    return latest.select(
        "id",
        "season",
        "city",
        parse_match_date("date").alias("match_date"),
        "team1",
        "team2",
        "toss_winner",
        "toss_decision",
        "result",
        (F.col("dl_applied") == 1).alias("dl_applied"),
        blank_to_null("winner").alias("winner"),
        "win_by_runs",
        "win_by_wickets",
        "player_of_match",
        "venue",
        "umpire1",
        "umpire2",
        "umpire3",
        "received_at",
    )


def current_matches(feed: DataFrame) -> DataFrame:
    """The clean match table: one typed row per match id."""
    return typed_matches(latest_messages(feed))


def decided_matches(matches: DataFrame) -> DataFrame:
    """Matches with a winner, whatever the result column says."""
    return matches.where(F.col("winner").isNotNull())


def match_results(matches: DataFrame) -> DataFrame:
    return matches.select("id", "season", "team1", "team2", "result", "winner")


def matches_between(matches: DataFrame) -> DataFrame:
    """Every match filed under its unordered pair (team_a < team_b in binary order)."""
    return matches.select(
        F.least("team1", "team2").alias("team_a"),
        F.greatest("team1", "team2").alias("team_b"),
        "id",
        "season",
        "winner",
    )


def in_seasons(matches: DataFrame, lo: int, hi: int) -> DataFrame:
    """Matches whose season lies in the inclusive range; reversed bounds are swapped."""
    first, last = min(lo, hi), max(lo, hi)
    return matches.where(F.col("season").between(first, last))


def season_id_bounds(matches: DataFrame) -> DataFrame:
    return matches.groupBy("season").agg(
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count_distinct("id").alias("matches"),
    )


def seasons_present(matches: DataFrame) -> DataFrame:
    """One-row frame holding the sorted array of seasons that have matches."""
    return matches.agg(F.array_sort(F.collect_set("season")).alias("seasons"))
