"""Team and match queries over a folder of raw feeds.

Each function takes a session and the folder holding ``match_feed.parquet``
(and, where needed, ``team_colours.parquet``) and returns a lazy DataFrame.
The SQL constants state the same results for DuckDB over views named after
the raw tables; the tests compare both engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import matches as M
from crease.operators import overview as O
from crease.operators import teams as T
from crease.sources import feeds

# Latest message per match id, typed, as a DuckDB common table expression.
CURRENT_MATCHES_SQL = """
current AS (
  SELECT id, season, city, date AS raw_date,
         coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%d/%m/%y'))::DATE AS match_date,
         team1, team2, toss_winner, toss_decision, result, dl_applied = 1 AS dl_applied,
         nullif(winner, '') AS winner, win_by_runs, win_by_wickets, player_of_match, venue,
         umpire1, umpire2, umpire3, received_at
  FROM match_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)"""


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.current_matches(feeds.match_feed(spark, data_dir))


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins per team in every season, ranked, over decided matches."""
    return T.standings(_matches(spark, data_dir))


STANDINGS_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
wins AS (SELECT season, winner AS team, count(*) AS wins FROM current WHERE winner IS NOT NULL GROUP BY 1, 2)
SELECT season, team, wins,
       CAST(row_number() OVER (PARTITION BY season ORDER BY wins DESC, team) AS INTEGER) AS position
FROM wins
"""


def team_season_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided-match wins of each team in each season."""
    return T.team_season_wins(_matches(spark, data_dir))


TEAM_SEASON_WINS_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT season, winner AS team, count(*) AS wins FROM current WHERE winner IS NOT NULL GROUP BY 1, 2
"""


def eligible_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams that won in more than three distinct seasons."""
    return T.eligible_teams(_matches(spark, data_dir))


ELIGIBLE_TEAMS_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT winner AS team, count(DISTINCT season) AS win_seasons
FROM current WHERE winner IS NOT NULL GROUP BY 1 HAVING count(DISTINCT season) >= 4
"""


def eligible_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season win counts of eligible teams only."""
    return T.eligible_wins(_matches(spark, data_dir))


ELIGIBLE_WINS_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
wins AS (SELECT season, winner AS team, count(*) AS wins FROM current WHERE winner IS NOT NULL GROUP BY 1, 2)
SELECT season, team, wins FROM wins
WHERE team IN (SELECT team FROM wins GROUP BY team HAVING count(*) >= 4)
"""


def win_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and total of each team's season win counts."""
    return T.win_dispersion(_matches(spark, data_dir))


WIN_DISPERSION_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
wins AS (SELECT season, winner AS team, count(*) AS wins FROM current WHERE winner IS NOT NULL GROUP BY 1, 2)
SELECT team, count(*) AS seasons, sum(wins)::BIGINT AS total_wins,
       sqrt((count(*) * sum(wins * wins) - sum(wins) * sum(wins))::DOUBLE / (count(*) * count(*))::DOUBLE) AS sigma
FROM wins GROUP BY team
"""


def team_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every season range, how steady each long-standing team's season wins are."""
    return T.team_consistency(_matches(spark, data_dir))


TEAM_CONSISTENCY_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
wins AS (SELECT season, winner AS team, count(*) AS wins FROM current WHERE winner IS NOT NULL GROUP BY 1, 2),
eligible AS (SELECT team FROM wins GROUP BY team HAVING count(*) >= 4),
seasons AS (SELECT DISTINCT season FROM current),
ranges AS (SELECT a.season AS lo, b.season AS hi FROM seasons a JOIN seasons b ON a.season <= b.season),
scored AS (
  SELECT r.lo, r.hi, w.team,
         (10 - sqrt((count(*) * sum(w.wins * w.wins) - sum(w.wins) * sum(w.wins))::DOUBLE
                    / (count(*) * count(*))::DOUBLE)) / 10 * 100 AS consistency
  FROM ranges r JOIN wins w ON w.season BETWEEN r.lo AND r.hi
  WHERE w.team IN (SELECT team FROM eligible)
  GROUP BY 1, 2, 3)
SELECT lo, hi, team, consistency,
       CAST(row_number() OVER (PARTITION BY lo, hi ORDER BY consistency DESC, team) AS INTEGER) AS position
FROM scored
"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's share of the decided meetings of every pair that met."""
    return T.head_to_head(_matches(spark, data_dir))


HEAD_TO_HEAD_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
d AS (SELECT least(team1, team2) AS a, greatest(team1, team2) AS b, winner FROM current WHERE winner IS NOT NULL),
p AS (SELECT a, b, count(*) AS meetings, count(*) FILTER (WHERE winner = a) AS wa,
             count(*) FILTER (WHERE winner = b) AS wb FROM d GROUP BY 1, 2)
SELECT a AS team, b AS opponent, wa AS wins, meetings, 100.0::DOUBLE * wa / meetings AS win_percent FROM p
UNION ALL
SELECT b, a, wb, meetings, 100.0::DOUBLE * wb / meetings FROM p
"""


def formatted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head shares rounded to hundredths and printed as percentages."""
    return T.formatted_metrics(T.head_to_head(_matches(spark, data_dir)))


FORMATTED_METRICS_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
d AS (SELECT least(team1, team2) AS a, greatest(team1, team2) AS b, winner FROM current WHERE winner IS NOT NULL),
p AS (SELECT a, b, count(*) AS meetings, count(*) FILTER (WHERE winner = a) AS wa,
             count(*) FILTER (WHERE winner = b) AS wb FROM d GROUP BY 1, 2),
s AS (SELECT a AS team, b AS opponent, wa AS wins, meetings FROM p UNION ALL SELECT b, a, wb, meetings FROM p),
h AS (SELECT team, opponent, (20000 * wins + meetings) // (2 * meetings) AS h FROM s)
SELECT team, opponent, h / 100.0::DOUBLE AS value,
       CAST(h // 100 AS VARCHAR) || '.' || lpad(CAST(h % 100 AS VARCHAR), 2, '0') || '%' AS text
FROM h
"""


def decided_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current matches that produced a winner."""
    return M.decided_matches(_matches(spark, data_dir)).select("id", "season", "team1", "team2", "winner")


DECIDED_MATCHES_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT id, season, team1, team2, winner FROM current WHERE winner IS NOT NULL
"""


def matches_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match filed under its unordered pair of teams."""
    return M.matches_between(_matches(spark, data_dir))


MATCHES_BETWEEN_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, id, season, winner FROM current
"""

# The range asked for, given reversed on purpose: it means seasons 2011 to 2016.
IN_SEASONS_BOUNDS = (2016, 2011)


def in_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current matches of seasons 2011 to 2016, asked for with reversed bounds."""
    lo, hi = IN_SEASONS_BOUNDS
    return M.in_seasons(_matches(spark, data_dir), lo, hi).select("id", "season")


IN_SEASONS_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT id, season FROM current WHERE season BETWEEN 2011 AND 2016
"""


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """A narrow result view per match."""
    return M.match_results(_matches(spark, data_dir))


MATCH_RESULTS_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT id, season, team1, team2, result, winner FROM current
"""


def season_id_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest match id of each season, with its match count."""
    return M.season_id_bounds(_matches(spark, data_dir))


SEASON_ID_BOUNDS_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT season, min(id) AS min_id, max(id) AS max_id, count(DISTINCT id) AS matches FROM current GROUP BY 1
"""


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each standings row rendered as one JSON object."""
    return O.json_records(T.standings(_matches(spark, data_dir)))


def json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document of ordered team records per season."""
    return O.json_documents(T.standings(_matches(spark, data_dir)))


def season_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-match sheet of every season with labels and winner colours."""
    return O.season_overview(_matches(spark, data_dir), feeds.team_colours(spark, data_dir))


SEASON_OVERVIEW_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT c.id, c.season, c.match_date, c.city, regexp_replace(c.venue, '^"', '') AS venue, c.team1, c.team2,
       c.toss_winner, c.toss_decision, c.result, c.winner, coalesce(c.winner, 'Tie') AS label,
       coalesce(t.colour, '#000000') AS colour, c.win_by_runs, c.win_by_wickets, c.player_of_match,
       c.umpire1, c.umpire2
FROM current c LEFT JOIN team_colours t ON t.team = c.winner
"""


def match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw date text, the parsed date and its ISO text per match."""
    return O.match_dates(M.latest_messages(feeds.match_feed(spark, data_dir)))


MATCH_DATES_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT id, raw_date AS raw, match_date, strftime(match_date, '%Y-%m-%d') AS iso FROM current
"""


def clean_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct grounds with one stray leading quote removed, with match counts."""
    return O.clean_venues(_matches(spark, data_dir))


CLEAN_VENUES_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT regexp_replace(venue, '^"', '') AS venue, count(DISTINCT id) AS matches FROM current GROUP BY 1
"""


def result_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winner, or Tie, for every match."""
    return O.result_labels(_matches(spark, data_dir))


RESULT_LABELS_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT id, season, coalesce(winner, 'Tie') AS label FROM current
"""


def team_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winner's display colour for each match, black when none."""
    return O.team_attributes(_matches(spark, data_dir), feeds.team_colours(spark, data_dir))


TEAM_ATTRIBUTES_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT c.id, c.winner, coalesce(t.colour, '#000000') AS colour
FROM current c LEFT JOIN team_colours t ON t.team = c.winner
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values of season, team, city and venue for selection lists."""
    return O.distinct_values(_matches(spark, data_dir))


DISTINCT_VALUES_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
v AS (
  SELECT DISTINCT 'season' AS attribute, season AS n, CAST(season AS VARCHAR) AS value FROM current
  UNION SELECT 'team', NULL, team1 FROM current
  UNION SELECT 'team', NULL, team2 FROM current
  UNION SELECT 'city', NULL, city FROM current WHERE city IS NOT NULL
  UNION SELECT 'venue', NULL, regexp_replace(venue, '^"', '') FROM current WHERE venue IS NOT NULL)
SELECT attribute, CAST(row_number() OVER (PARTITION BY attribute ORDER BY n, value) AS INTEGER) AS position, value
FROM v
"""
