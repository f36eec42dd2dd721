"""Career profile queries: relative ratings, profiles, comparisons and lists.

Each function takes a session and the folder of raw feeds and returns a lazy
DataFrame; the SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import profiles as P
from crease.operators import ratings as R
from crease.operators import requests as Q
from crease.operators.balls import player_roster
from crease.plans.players import load_balls, stored_counts
from crease.plans.ratings_sql import RATINGS_CTES
from crease.sources import feeds

PROFILE_CTES = f"""{RATINGS_CTES},
rel AS (
  SELECT c.role, c.player, c.raw,
         CASE WHEN m.best = 0 THEN 0 ELSE trunc(100 * c.raw / m.best) END::BIGINT AS relative
  FROM career c JOIN (SELECT role, max(raw) AS best FROM career GROUP BY role) m USING (role)
),
profile AS (
  SELECT player,
         coalesce(max(relative) FILTER (WHERE role = 'batting'), 5)::BIGINT AS batting,
         coalesce(max(relative) FILTER (WHERE role = 'bowling'), 2)::BIGINT AS bowling,
         coalesce(max(relative) FILTER (WHERE role = 'fielding'), 5)::BIGINT AS fielding
  FROM rel GROUP BY player
),
average AS (
  SELECT role, count(*) AS players,
         (sign(sum(relative)) * ((200 * abs(sum(relative)) + count(*)) // (2 * count(*))))::DOUBLE / 100 AS average
  FROM rel GROUP BY role
)"""


def _career(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.career_from(stored_counts(spark, data_dir))


def relative_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career score in each role as a truncated percentage of the role's best."""
    return P.relative_ratings(_career(spark, data_dir))


RELATIVE_RATINGS_SQL = f"WITH {PROFILE_CTES} SELECT role, player, raw, relative FROM rel"


def player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's relative career batting, bowling and fielding, with role defaults."""
    return P.player_profile(_career(spark, data_dir))


PLAYER_PROFILE_SQL = f"WITH {PROFILE_CTES} SELECT player, batting, bowling, fielding FROM profile"


def average_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean relative career rating of the players present in each role."""
    return P.average_player(_career(spark, data_dir))


AVERAGE_PLAYER_SQL = f"WITH {PROFILE_CTES} SELECT role, players, average FROM average"


def player_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's season-by-season ratings relative to that season's best of each role."""
    return P.season_profiles(R.season_ratings_from(stored_counts(spark, data_dir)))


PLAYER_SEASON_PROFILE_SQL = f"""
WITH {RATINGS_CTES},
best AS (SELECT season, role, max(adjusted) AS best FROM season_long GROUP BY 1, 2),
srel AS (
  SELECT l.season, l.role, l.player,
         CASE WHEN b.best = 0 THEN 0 ELSE trunc(100 * l.adjusted / b.best) END::BIGINT AS relative
  FROM season_long l JOIN best b USING (season, role)
)
SELECT season, player,
       coalesce(max(relative) FILTER (WHERE role = 'batting'), 5)::BIGINT AS batting,
       coalesce(max(relative) FILTER (WHERE role = 'bowling'), 2)::BIGINT AS bowling,
       coalesce(max(relative) FILTER (WHERE role = 'fielding'), 5)::BIGINT AS fielding
FROM srel GROUP BY season, player
"""


def player_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side profiles of every distinct pair of requested players."""
    pairs = Q.profile_pairs(feeds.web_requests(spark, data_dir))
    return P.player_comparison(_career(spark, data_dir), pairs)


PLAYER_COMPARISON_SQL = f"""
WITH {PROFILE_CTES},
pairs AS (SELECT DISTINCT name1 AS player1, name2 AS player2 FROM web_requests
          WHERE route = '/PlayerPerformance' AND name1 IS NOT NULL AND name2 IS NOT NULL),
avg_wide AS (SELECT max(average) FILTER (WHERE role = 'batting') AS ab,
                    max(average) FILTER (WHERE role = 'bowling') AS aw,
                    max(average) FILTER (WHERE role = 'fielding') AS af FROM average)
SELECT p.player1, p.player2,
       coalesce(a.batting, 5)::DOUBLE AS batting1, coalesce(a.bowling, 2)::DOUBLE AS bowling1,
       coalesce(a.fielding, 5)::DOUBLE AS fielding1,
       CASE WHEN p.player2 = 'Average' THEN v.ab ELSE coalesce(b.batting, 5)::DOUBLE END AS batting2,
       CASE WHEN p.player2 = 'Average' THEN v.aw ELSE coalesce(b.bowling, 2)::DOUBLE END AS bowling2,
       CASE WHEN p.player2 = 'Average' THEN v.af ELSE coalesce(b.fielding, 5)::DOUBLE END AS fielding2
FROM pairs p LEFT JOIN profile a ON a.player = p.player1 LEFT JOIN profile b ON b.player = p.player2
CROSS JOIN avg_wide v
"""


def serve_profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile request's players with their career ratings (Average and defaults included)."""
    names = Q.profile_names(feeds.web_requests(spark, data_dir))
    return P.requested_profiles(_career(spark, data_dir), names)


SERVE_PROFILE_REQUESTS_SQL = f"""
WITH {PROFILE_CTES},
names AS (
  SELECT DISTINCT request_id, name1 AS player FROM web_requests WHERE route = '/PlayerPerformance' AND name1 IS NOT NULL
  UNION
  SELECT DISTINCT request_id, name2 FROM web_requests
  WHERE route = '/PlayerPerformance' AND name1 IS NOT NULL AND name2 IS NOT NULL),
avg_wide AS (SELECT max(average) FILTER (WHERE role = 'batting') AS ab,
                    max(average) FILTER (WHERE role = 'bowling') AS aw,
                    max(average) FILTER (WHERE role = 'fielding') AS af FROM average)
SELECT n.request_id, n.player,
       CASE WHEN n.player = 'Average' THEN v.ab ELSE coalesce(p.batting, 5)::DOUBLE END AS batting,
       CASE WHEN n.player = 'Average' THEN v.aw ELSE coalesce(p.bowling, 2)::DOUBLE END AS bowling,
       CASE WHEN n.player = 'Average' THEN v.af ELSE coalesce(p.fielding, 5)::DOUBLE END AS fielding
FROM names n LEFT JOIN profile p ON p.player = n.player CROSS JOIN avg_wide v
"""


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable player names in binary order, the average player first."""
    return P.player_directory(player_roster(load_balls(spark, data_dir)))


PLAYER_DIRECTORY_SQL = f"""
WITH {PROFILE_CTES}
SELECT 1 AS position, 'Average' AS player
UNION ALL
SELECT (row_number() OVER (ORDER BY player) + 1)::INTEGER, player FROM (SELECT DISTINCT player FROM roster)
"""


def rating_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best score of each role per season (adjusted) and over the career (raw)."""
    counts = stored_counts(spark, data_dir)
    return P.rating_maxima(R.season_ratings_from(counts), R.career_from(counts))


RATING_MAXIMA_SQL = f"""
WITH {PROFILE_CTES}
SELECT role, season, max(adjusted) AS best FROM season_long GROUP BY 1, 2
UNION ALL
SELECT role, NULL::INTEGER, max(raw) FROM career GROUP BY 1
"""


def player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career rows of the names asked for in profile requests, matched as exact text."""
    names = Q.first_names(feeds.web_requests(spark, data_dir))
    return P.player_rows(_career(spark, data_dir), names)


PLAYER_ROWS_SQL = f"""
WITH {PROFILE_CTES}
SELECT player, role, raw, rate, adjusted FROM career
WHERE player IN (SELECT name1 FROM web_requests WHERE route = '/PlayerPerformance' AND name1 IS NOT NULL)
"""


def combined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair sums of relative career ratings, 0 for a role without a row."""
    return P.combined_ratings(_career(spark, data_dir))


COMBINED_RATINGS_SQL = f"""
WITH {PROFILE_CTES},
w AS (SELECT player, coalesce(max(relative) FILTER (WHERE role = 'batting'), 0) AS bt,
             coalesce(max(relative) FILTER (WHERE role = 'bowling'), 0) AS bw,
             coalesce(max(relative) FILTER (WHERE role = 'fielding'), 0) AS fd FROM rel GROUP BY player)
SELECT player, (bt + bw)::BIGINT AS batting_bowling, (bt + fd)::BIGINT AS batting_fielding,
       (bw + fd)::BIGINT AS bowling_fielding FROM w
"""


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batting or bowling career player with missing roles filled."""
    return P.fill_defaults(_career(spark, data_dir))


FILL_DEFAULTS_SQL = f"""
WITH {PROFILE_CTES}
SELECT player,
       coalesce(max(adjusted) FILTER (WHERE role = 'batting'), 0)::BIGINT AS batting,
       coalesce(max(adjusted) FILTER (WHERE role = 'bowling'), 0)::BIGINT AS bowling,
       coalesce(max(rate) FILTER (WHERE role = 'batting'), 0.0)::DOUBLE AS strike_rate,
       coalesce(max(rate) FILTER (WHERE role = 'bowling'), 100.0)::DOUBLE AS economy
FROM career WHERE role IN ('batting', 'bowling') GROUP BY player
"""
