"""Ball-level and rating queries over a folder of raw feeds.

Each function takes a session and the folder holding ``deliveries.parquet``
and ``match_feed.parquet`` and returns a lazy DataFrame. The SQL constants
state the same results for DuckDB over views named after the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import balls as B
from crease.operators import matches as M
from crease.operators import profiles as P
from crease.operators import ratings as R
from crease.plans.ratings_sql import RATINGS_CTES
from crease.sources import feeds


def load_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct balls of known matches, tagged with the match's current season."""
    matches = M.current_matches(feeds.match_feed(spark, data_dir))
    return B.clean_balls(feeds.deliveries(spark, data_dir), matches)


def stored_counts(spark: SparkSession, data_dir: str) -> R.SeasonCounts:
    """The per-season count tables of the clean balls, computed once and checkpointed.

    Queries that derive several rating views use these, so the balls are
    read and shuffled for the two count tables only, whatever the number of
    branches downstream.
    """
    return R.stored_season_counts(load_balls(spark, data_dir))


def season_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ball of a known match tagged with its season, repeats kept."""
    matches = M.current_matches(feeds.match_feed(spark, data_dir))
    tagged = B.season_deliveries(feeds.deliveries(spark, data_dir), matches)
    return tagged.select(
        "season", "match_id", "inning", "over", "ball", "batsman", "bowler", "batsman_runs", "total_runs"
    )


SEASON_DELIVERIES_SQL = f"""
WITH {RATINGS_CTES}
SELECT c.season, d.match_id, d.inning, d."over", d.ball, d.batsman, d.bowler, d.batsman_runs, d.total_runs
FROM deliveries d JOIN current c ON c.id = d.match_id
"""


def batting_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls faced per batsman and season by runs off the bat."""
    return B.batting_histogram(load_balls(spark, data_dir))


BATTING_HISTOGRAM_SQL = f"WITH {RATINGS_CTES} SELECT * FROM bat_hist"


def bowling_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls bowled per bowler and season by runs conceded, with wickets."""
    return B.bowling_histogram(load_balls(spark, data_dir))


BOWLING_HISTOGRAM_SQL = f"WITH {RATINGS_CTES} SELECT * FROM bowl_hist"


def fielding_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dismissal credits per fielder and season, by batsman and by bowler."""
    return B.fielding_credits(load_balls(spark, data_dir))


FIELDING_CREDITS_SQL = f"WITH {RATINGS_CTES} SELECT season, player, by_batsman, by_bowler FROM credits"


def player_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone who batted or bowled in each season."""
    return B.player_roster(load_balls(spark, data_dir))


PLAYER_ROSTER_SQL = f"WITH {RATINGS_CTES} SELECT season, player, batted, bowled FROM roster"


def credited_dismissals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dismissals per season and kind, with bowler and fielder credits."""
    return B.credited_dismissals(load_balls(spark, data_dir))


CREDITED_DISMISSALS_SQL = f"""
WITH {RATINGS_CTES}
SELECT season, dismissal_kind AS kind, count(*) AS dismissals,
       count(*) FILTER (WHERE dismissal_kind IS NULL OR dismissal_kind <> 'run out') AS bowler_credits,
       count(*) FILTER (WHERE fielder IS NOT NULL AND dismissal_kind IS NOT NULL) AS fielder_credits
FROM b WHERE player_dismissed IS NOT NULL GROUP BY 1, 2
"""


def run_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls per batsman, season and runs-off-the-bat value."""
    return B.run_distribution(load_balls(spark, data_dir))


RUN_DISTRIBUTION_SQL = f"""
WITH {RATINGS_CTES}
SELECT season, batsman AS player, batsman_runs, count(*) AS balls FROM b WHERE batsman IS NOT NULL GROUP BY 1, 2, 3
"""


def batting_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and batsman: histogram, raw score, strike rate and adjusted score."""
    return R.batting_ratings(load_balls(spark, data_dir))


BATTING_RATINGS_SQL = f"""
WITH {RATINGS_CTES}
SELECT season, player, r0, r1, r2, r3, r4, r6, raw, strike_rate, adjusted FROM bat
"""


def bowling_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and bowler: histogram, wickets, raw score, economy and adjusted score."""
    return R.bowling_ratings(load_balls(spark, data_dir))


BOWLING_RATINGS_SQL = f"""
WITH {RATINGS_CTES}
SELECT season, player, r0, r1, r2, r3, r4, r5, r6, wickets, raw, economy, adjusted FROM bowl
"""


def fielding_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, every player who batted or bowled, with fielding credits and score."""
    return R.fielding_ratings(load_balls(spark, data_dir))


FIELDING_RATINGS_SQL = f"WITH {RATINGS_CTES} SELECT season, player, credits, score FROM field"


def strike_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per hundred balls of every batsman and season, rounded exactly."""
    return R.strike_rates(load_balls(spark, data_dir))


STRIKE_RATE_SQL = f"""
WITH {RATINGS_CTES}
SELECT season, player, (r0 + r1 + r2 + r3 + r4 + r6)::BIGINT AS balls,
       (r1 + 2 * r2 + 3 * r3 + 4 * r4 + 6 * r6)::BIGINT AS runs, strike_rate FROM bat
"""


def economy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per scorebook over of every bowler and season, rounded exactly."""
    return R.economy_rates(load_balls(spark, data_dir))


ECONOMY_RATE_SQL = f"""
WITH {RATINGS_CTES}
SELECT season, player, balls::BIGINT AS balls, runs::BIGINT AS runs,
       (balls // 6)::DOUBLE + (balls % 6)::DOUBLE / 10 AS overs, economy FROM bowl
"""


def adjusted_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw season batting score plus the strike-rate bonus."""
    return R.adjusted_batting_scores(load_balls(spark, data_dir))


ADJUSTED_BATTING_SQL = f"WITH {RATINGS_CTES} SELECT season, player, raw, strike_rate, adjusted FROM bat"


def adjusted_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw season bowling score less the economy penalty, floored at zero."""
    return R.adjusted_bowling_scores(load_balls(spark, data_dir))


ADJUSTED_BOWLING_SQL = f"WITH {RATINGS_CTES} SELECT season, player, raw, economy, adjusted FROM bowl"


def season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All season ratings of all three roles in long form (not stored)."""
    return R.season_ratings(load_balls(spark, data_dir))


SEASON_RATINGS_SQL = f"WITH {RATINGS_CTES} SELECT season, role, player, score, rate, adjusted FROM season_long"


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best players of every season and role by adjusted score."""
    return P.season_leaders(R.season_ratings_from(stored_counts(spark, data_dir)))


SEASON_LEADERS_SQL = f"""
WITH {RATINGS_CTES}
SELECT season, role, position, player, adjusted FROM (
  SELECT season, role, player, adjusted,
         CAST(row_number() OVER (PARTITION BY season, role ORDER BY adjusted DESC, player) AS INTEGER) AS position
  FROM season_long)
WHERE position <= 10
"""


def career_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting, bowling and fielding ratings of each player over all seasons pooled."""
    return R.career_from(stored_counts(spark, data_dir))


CAREER_RATINGS_SQL = f"WITH {RATINGS_CTES} SELECT role, player, raw, rate, adjusted FROM career"


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season batting leaderboard by adjusted score, then strike rate."""
    return P.leaderboard(R.batting_ratings(load_balls(spark, data_dir)))


LEADERBOARD_SQL = f"""
WITH {RATINGS_CTES}
SELECT season,
       CAST(row_number() OVER (PARTITION BY season ORDER BY adjusted DESC, strike_rate DESC, player) AS INTEGER)
         AS position,
       player, adjusted, strike_rate
FROM bat
"""
