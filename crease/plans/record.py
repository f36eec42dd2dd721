"""Queries over the whole record of results: versions, season values, team strength and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import forecasts
from crease.operators import matches as M
from crease.operators.history import match_history as versions
from crease.operators.overview import season_values as values_by_season
from crease.operators.strength import team_strength as strengths
from crease.plans.league import CURRENT_MATCHES_SQL
from crease.plans.players import load_balls
from crease.sources import feeds


def match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each match with the time for which it held."""
    return versions(feeds.match_feed(spark, data_dir)).select(
        "id", "version", "valid_from", "valid_to", "is_current", "season", "team1", "team2", "result", "winner", "win_by_runs", "win_by_wickets"
    )


MATCH_HISTORY_SQL = """
WITH messages AS (SELECT DISTINCT ON (id, received_at) * REPLACE (nullif(winner, '') AS winner) FROM match_feed),
listed AS (
  SELECT *, row(season, city, date, team1, team2, toss_winner, toss_decision, result, dl_applied, winner, win_by_runs, win_by_wickets,
                player_of_match, venue, umpire1, umpire2, umpire3)::VARCHAR AS state FROM messages),
opened AS (SELECT * FROM listed QUALIFY lag(state) OVER (PARTITION BY id ORDER BY received_at) IS DISTINCT FROM state)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       lead(received_at) OVER w IS NULL AS is_current, season, team1, team2, result, winner, win_by_runs, win_by_wickets
FROM opened WINDOW w AS (PARTITION BY id ORDER BY received_at)
"""


def season_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's sorted match days, towns, teams and grounds."""
    return values_by_season(M.latest_messages(feeds.match_feed(spark, data_dir)))


SEASON_VALUES_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
listed AS (
  SELECT season, 'date' AS attribute, strftime(match_date, '%Y-%m-%d') AS value FROM current
  UNION SELECT season, 'city', city FROM current
  UNION SELECT season, 'team', team1 FROM current
  UNION SELECT season, 'team', team2 FROM current
  UNION SELECT season, 'venue', regexp_replace(venue, '^"', '') FROM current)
SELECT season, attribute, CAST(row_number() OVER (PARTITION BY season, attribute ORDER BY value) AS INTEGER) AS position, value
FROM listed WHERE value IS NOT NULL
"""


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams rated by whom they beat."""
    return strengths(M.current_matches(feeds.match_feed(spark, data_dir)))


def predict_match_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each side of the latest season's matches is to win, learned from the seasons before."""
    return forecasts.predict_winners(M.current_matches(feeds.match_feed(spark, data_dir)), load_balls(spark, data_dir))


def predict_chases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each chase of the latest season was to succeed after each over, learned from the seasons before."""
    return forecasts.predict_chases(M.current_matches(feeds.match_feed(spark, data_dir)), load_balls(spark, data_dir))
