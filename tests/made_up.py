"""Made-up feed rows for tests: give the fields that matter, the others get plain values."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from crease.sources.feeds import DELIVERIES_SCHEMA, MATCH_FEED_SCHEMA, WEB_REQUESTS_SCHEMA

T0 = datetime.datetime(2022, 4, 1)
MATCH = dict(
    season=2022, city=None, date="2022-04-01", team1="A", team2="B", toss_winner="A", toss_decision="bat", result="normal", dl_applied=0,
    winner="A", win_by_runs=0, win_by_wickets=0, player_of_match=None, venue="Green", umpire1="U", umpire2="V", umpire3=None,
)
BALL = dict(
    match_id=1, inning=1, batting_team="A", bowling_team="B", over=1, ball=1, batsman="Ann", non_striker="Abe", bowler="Bob", is_super_over=0,
    wide_runs=0, bye_runs=0, legbye_runs=0, noball_runs=0, penalty_runs=0, batsman_runs=0, extra_runs=0, player_dismissed=None, dismissal_kind=None, fielder=None,
)


def feed(spark: SparkSession, *rows: dict) -> DataFrame:
    """Match messages; ``hour`` says how many hours after the first day's start one arrived."""
    full = [{**MATCH, "received_at": T0 + datetime.timedelta(hours=r.get("hour", 0)), **{k: v for k, v in r.items() if k != "hour"}} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in MATCH_FEED_SCHEMA) for r in full], MATCH_FEED_SCHEMA)


def deliveries(spark: SparkSession, *rows: dict) -> DataFrame:
    """Balls; their total is the runs off the bat and the extras, unless given."""
    full = [{**BALL, **r} for r in rows]
    full = [{"total_runs": r["batsman_runs"] + r["extra_runs"], **r} for r in full]
    return spark.createDataFrame([tuple(r[f.name] for f in DELIVERIES_SCHEMA) for r in full], DELIVERIES_SCHEMA)


def requests(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Requests as (id, seconds, route, season_lo, season_hi, name1, name2)."""
    return spark.createDataFrame([(i, T0 + datetime.timedelta(seconds=s), *rest) for i, s, *rest in rows], WEB_REQUESTS_SCHEMA)


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
