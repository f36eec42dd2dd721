"""Season-range queries: running totals, range scores, candidates and squads.

Each function takes a session and the folder of raw feeds and returns a lazy
DataFrame; the SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import matches as M
from crease.operators import ranges as G
from crease.operators import ratings as R
from crease.operators import squads as S
from crease.plans.players import stored_counts
from crease.plans.ratings_sql import RATINGS_CTES
from crease.sources import feeds

# The range the single best-squad report is drawn up for.
BEST_SQUAD_RANGE = (2008, 2016)

RANGES_CTES = f"""{RATINGS_CTES},
seasons AS (SELECT DISTINCT season FROM current),
ranges AS (SELECT a.season AS lo, b.season AS hi FROM seasons a JOIN seasons b ON a.season <= b.season),
rr AS (
  SELECT c.role, r.lo, r.hi, c.player,
         greatest(0, coalesce((SELECT sum(s.adjusted) FROM season_long s
                               WHERE s.role = c.role AND s.player = c.player AND s.season BETWEEN r.lo AND r.hi), 0)
                     - 50 * (r.hi - r.lo))::BIGINT AS score
  FROM career c CROSS JOIN ranges r
),
rbest AS (SELECT role, lo, hi, max(score) AS best FROM rr GROUP BY 1, 2, 3),
rrel AS (
  SELECT rr.role, rr.lo, rr.hi, rr.player,
         CASE WHEN b.best = 0 THEN 0 ELSE trunc(100 * rr.score / b.best) END::BIGINT AS relative
  FROM rr JOIN rbest b USING (role, lo, hi)
),
everyone AS (SELECT DISTINCT player FROM career),
merged AS (
  SELECT r.lo, r.hi, p.player,
         coalesce(max(x.relative) FILTER (WHERE x.role = 'batting'), 0)::BIGINT AS batting,
         coalesce(max(x.relative) FILTER (WHERE x.role = 'bowling'), 0)::BIGINT AS bowling,
         coalesce(max(x.relative) FILTER (WHERE x.role = 'fielding'), 0)::BIGINT AS fielding
  FROM everyone p CROSS JOIN ranges r
  LEFT JOIN rrel x ON x.player = p.player AND x.lo = r.lo AND x.hi = r.hi
  GROUP BY 1, 2, 3
),
pooled_bat AS (
  SELECT r.lo, r.hi, h.player, sum(r0) r0, sum(r1) r1, sum(r2) r2, sum(r3) r3, sum(r4) r4, sum(r6) r6
  FROM ranges r JOIN bat_hist h ON h.season BETWEEN r.lo AND r.hi GROUP BY 1, 2, 3
),
pooled_bowl AS (
  SELECT r.lo, r.hi, h.player, sum(r0) r0, sum(r1) r1, sum(r2) r2, sum(r3) r3, sum(r4) r4, sum(r5) r5,
         sum(r6) r6, sum(wickets) wickets
  FROM ranges r JOIN bowl_hist h ON h.season BETWEEN r.lo AND r.hi GROUP BY 1, 2, 3
),
bat_rate AS (
  SELECT lo, hi, player,
         (CASE WHEN balls = 0 THEN 0 ELSE (20000 * runs + balls) // (2 * balls) END)::DOUBLE / 100 AS strike_rate
  FROM (SELECT *, r0 + r1 + r2 + r3 + r4 + r6 AS balls, r1 + 2 * r2 + 3 * r3 + 4 * r4 + 6 * r6 AS runs FROM pooled_bat)
),
bowl_rate AS (
  SELECT lo, hi, player,
         (CASE WHEN t = 0 THEN 0 ELSE (2000 * runs + t) // (2 * t) END)::DOUBLE / 100 AS economy
  FROM (SELECT *, 10 * (balls // 6) + balls % 6 AS t FROM (
          SELECT *, r0 + r1 + r2 + r3 + r4 + r5 + r6 AS balls,
                 r1 + 2 * r2 + 3 * r3 + 4 * r4 + 5 * r5 + 6 * r6 AS runs FROM pooled_bowl))
),
rates AS (
  SELECT m.lo, m.hi, m.player, coalesce(b.strike_rate, 0.0)::DOUBLE AS strike_rate,
         coalesce(w.economy, 100.0)::DOUBLE AS economy
  FROM merged m LEFT JOIN bat_rate b USING (lo, hi, player) LEFT JOIN bowl_rate w USING (lo, hi, player)
),
cand AS (
  SELECT m.lo, m.hi, m.player, m.batting, m.bowling, m.fielding,
         m.batting + m.bowling AS batting_bowling, m.batting + m.fielding AS batting_fielding,
         m.bowling + m.fielding AS bowling_fielding, r.strike_rate, r.economy
  FROM merged m JOIN rates r USING (lo, hi, player)
),
bpool AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lo, hi ORDER BY batting DESC, player) AS o
                         FROM cand) WHERE o <= 15),
wpool AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lo, hi ORDER BY bowling DESC, player) AS o
                         FROM cand) WHERE o <= 15),
st1 AS (SELECT lo, hi, player, 1 AS stage, o FROM bpool WHERE o <= 4),
st2 AS (SELECT lo, hi, player, 2 AS stage, o FROM (
          SELECT b.lo, b.hi, b.player, row_number() OVER (PARTITION BY b.lo, b.hi ORDER BY b.strike_rate DESC, b.player) AS o
          FROM bpool b WHERE NOT EXISTS (SELECT 1 FROM st1 s WHERE s.lo = b.lo AND s.hi = b.hi AND s.player = b.player))
        WHERE o <= 1),
c2 AS (SELECT lo, hi, player FROM st1 UNION ALL SELECT lo, hi, player FROM st2),
st3 AS (SELECT lo, hi, player, 3 AS stage, o FROM (
          SELECT c.lo, c.hi, c.player, row_number() OVER (PARTITION BY c.lo, c.hi ORDER BY c.batting_fielding DESC, c.player) AS o
          FROM cand c WHERE NOT EXISTS (SELECT 1 FROM c2 s WHERE s.lo = c.lo AND s.hi = c.hi AND s.player = c.player))
        WHERE o <= 1),
alternatives AS (SELECT lo, hi, player, o FROM (
          SELECT c.lo, c.hi, c.player, row_number() OVER (PARTITION BY c.lo, c.hi ORDER BY c.batting_fielding DESC, c.player) AS o
          FROM cand c WHERE NOT EXISTS (SELECT 1 FROM c2 s WHERE s.lo = c.lo AND s.hi = c.hi AND s.player = c.player))
        WHERE o <= 3),
c3 AS (SELECT lo, hi, player FROM c2 UNION ALL SELECT lo, hi, player FROM st3),
st4 AS (SELECT lo, hi, player, 4 AS stage, o FROM (
          SELECT c.lo, c.hi, c.player, row_number() OVER (PARTITION BY c.lo, c.hi ORDER BY c.batting_bowling DESC, c.player) AS o
          FROM cand c WHERE NOT EXISTS (SELECT 1 FROM c3 s WHERE s.lo = c.lo AND s.hi = c.hi AND s.player = c.player))
        WHERE o <= 1),
c4 AS (SELECT lo, hi, player FROM c3 UNION ALL SELECT lo, hi, player FROM st4),
st5 AS (SELECT lo, hi, player, 5 AS stage, o FROM (
          SELECT w.lo, w.hi, w.player, row_number() OVER (PARTITION BY w.lo, w.hi ORDER BY w.bowling DESC, w.player) AS o
          FROM wpool w WHERE NOT EXISTS (SELECT 1 FROM c4 s WHERE s.lo = w.lo AND s.hi = w.hi AND s.player = w.player))
        WHERE o <= 2),
c5 AS (SELECT lo, hi, player FROM c4 UNION ALL SELECT lo, hi, player FROM st5),
st6 AS (SELECT lo, hi, player, 6 AS stage, o FROM (
          SELECT w.lo, w.hi, w.player, row_number() OVER (PARTITION BY w.lo, w.hi ORDER BY w.economy, w.player) AS o
          FROM wpool w WHERE NOT EXISTS (SELECT 1 FROM c5 s WHERE s.lo = w.lo AND s.hi = w.hi AND s.player = w.player))
        WHERE o <= 2),
picks AS (SELECT * FROM st1 UNION ALL SELECT * FROM st2 UNION ALL SELECT * FROM st3 UNION ALL SELECT * FROM st4
          UNION ALL SELECT * FROM st5 UNION ALL SELECT * FROM st6),
squads AS (
  SELECT p.lo, p.hi, CAST(row_number() OVER (PARTITION BY p.lo, p.hi ORDER BY p.stage, p.o) AS INTEGER) AS slot,
         c.player, c.batting, c.bowling, c.fielding, c.batting_bowling, c.batting_fielding, c.bowling_fielding,
         c.strike_rate, c.economy
  FROM picks p JOIN cand c USING (lo, hi, player)
)"""


def _frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Player timelines and the one-row season list of the current matches."""
    matches = M.current_matches(feeds.match_feed(spark, data_dir))
    season = R.season_table_from(stored_counts(spark, data_dir))
    timelines = G.player_timelines(G.facts_from_season_table(season))
    return timelines, M.seasons_present(matches)


def _ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    timelines, seasons = _frame(spark, data_dir)
    return G.range_frame(timelines, seasons)


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.squad_candidates(_ranges(spark, data_dir))


def dense_season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every career player by role against every season, 0 where not played."""
    timelines, seasons = _frame(spark, data_dir)
    return G.dense_season_ratings(timelines, seasons)


DENSE_SEASON_RATINGS_SQL = f"""
WITH {RANGES_CTES}
SELECT c.role, c.player, s.season, coalesce(l.adjusted, 0)::BIGINT AS score, l.adjusted IS NOT NULL AS played
FROM career c CROSS JOIN seasons s
LEFT JOIN season_long l ON l.role = c.role AND l.player = c.player AND l.season = s.season
"""


def cumulative_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each player's season scores by role, over every season."""
    timelines, seasons = _frame(spark, data_dir)
    return G.cumulative_ratings(timelines, seasons)


CUMULATIVE_RATINGS_SQL = f"""
WITH {RANGES_CTES}
SELECT c.role, c.player, s.season,
       coalesce((SELECT sum(l.adjusted) FROM season_long l
                 WHERE l.role = c.role AND l.player = c.player AND l.season <= s.season), 0)::BIGINT AS cumulative
FROM career c CROSS JOIN seasons s
"""


def cumulative_wide(spark: SparkSession, data_dir: str, first: int = 2008, last: int = 2025) -> DataFrame:
    """Running totals with one column per season of the span, ranked by the last; the columns do not follow the data."""
    timelines, _ = _frame(spark, data_dir)
    return G.cumulative_wide(timelines, first, last)


def range_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's score by role over every season range, less the flat penalty."""
    return G.range_ratings(_ranges(spark, data_dir))


RANGE_RATINGS_SQL = f"WITH {RANGES_CTES} SELECT role, lo, hi, player, score FROM rr"


def merge_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative range ratings of the three roles per player and range."""
    return G.merge_roles(_ranges(spark, data_dir))


MERGE_ROLES_SQL = f"WITH {RANGES_CTES} SELECT lo, hi, player, batting, bowling, fielding FROM merged"


def pooled_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting and bowling histograms summed over every season range."""
    return G.pooled_histograms(_ranges(spark, data_dir))


POOLED_HISTOGRAMS_SQL = f"""
WITH {RANGES_CTES}
SELECT 'batting' AS role, lo, hi, player, r0::BIGINT r0, r1::BIGINT r1, r2::BIGINT r2, r3::BIGINT r3,
       r4::BIGINT r4, NULL::BIGINT AS r5, r6::BIGINT r6, NULL::BIGINT AS wickets FROM pooled_bat
UNION ALL
SELECT 'bowling', lo, hi, player, r0, r1, r2, r3, r4, r5, r6, wickets FROM pooled_bowl
"""


def attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled strike rate and economy of every player and range, with defaults."""
    return G.attach_rates(_ranges(spark, data_dir))


ATTACH_RATES_SQL = f"WITH {RANGES_CTES} SELECT lo, hi, player, strike_rate, economy FROM rates"


def squad_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every range's candidates: relative range ratings, pair sums and pooled rates."""
    return _candidates(spark, data_dir)


SQUAD_CANDIDATES_SQL = f"WITH {RANGES_CTES} SELECT * FROM cand"


def top_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 best candidates of every range by batting and by bowling."""
    return S.top_pool(_candidates(spark, data_dir))


TOP_POOL_SQL = f"""
WITH {RANGES_CTES}
SELECT lo, hi, 'batting' AS criterion, o::INTEGER AS rank, player, batting AS rating FROM bpool
UNION ALL SELECT lo, hi, 'bowling', o::INTEGER, player, bowling FROM wpool
"""


def rerank_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each range's batting pool by strike rate and bowling pool by economy."""
    return S.rerank_pool(_candidates(spark, data_dir))


RERANK_POOL_SQL = f"""
WITH {RANGES_CTES}
SELECT lo, hi, 'batting' AS criterion,
       row_number() OVER (PARTITION BY lo, hi ORDER BY strike_rate DESC, player)::INTEGER AS rank, player,
       strike_rate AS rate FROM bpool
UNION ALL
SELECT lo, hi, 'bowling', row_number() OVER (PARTITION BY lo, hi ORDER BY economy, player)::INTEGER, player, economy
FROM wpool
"""


def all_range_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greedy best eleven of every season range."""
    return S.all_range_squads(_candidates(spark, data_dir))


ALL_RANGE_SQUADS_SQL = f"WITH {RANGES_CTES} SELECT * FROM squads"


def squad_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each range's best eleven were already picked for the range one season shorter."""
    matches = M.current_matches(feeds.match_feed(spark, data_dir))
    squads = S.all_range_squads(_candidates(spark, data_dir))
    return S.squad_stability(squads, M.seasons_present(matches))


SQUAD_STABILITY_SQL = f"""
WITH {RANGES_CTES},
sized AS (
  SELECT lo, hi, count(*) AS squad_size,
         (SELECT max(s.season) FROM seasons s WHERE s.season >= q.lo AND s.season < q.hi) AS prev_hi
  FROM squads q GROUP BY lo, hi
)
SELECT z.lo, z.hi, z.prev_hi, z.squad_size::BIGINT AS squad_size,
       (SELECT count(*) FROM squads a JOIN squads b ON a.player = b.player
        WHERE a.lo = z.lo AND a.hi = z.hi AND b.lo = z.lo AND b.hi = z.prev_hi)::BIGINT AS carried
FROM sized z WHERE z.prev_hi IS NOT NULL
"""


def best_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greedy best eleven of seasons 2008 to 2016."""
    timelines, seasons = _frame(spark, data_dir)
    candidates = G.squad_candidates(G.range_frame(timelines, seasons, only=BEST_SQUAD_RANGE))
    return S.best_squad(candidates, *BEST_SQUAD_RANGE)


BEST_SQUAD_SQL = f"""
WITH {RANGES_CTES}
SELECT slot, player, batting, bowling, fielding, batting_bowling, batting_fielding, bowling_fielding,
       strike_rate, economy FROM squads WHERE lo = 2008 AND hi = 2016
"""


def pick_unselected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per range, the first three batting-plus-fielding candidates not picked in the batting stages."""
    return S.pick_unselected(_candidates(spark, data_dir))


PICK_UNSELECTED_SQL = f"""
WITH {RANGES_CTES}
SELECT a.lo, a.hi, a.o::INTEGER AS rank, a.player, c.batting_fielding
FROM alternatives a JOIN cand c USING (lo, hi, player)
"""


def squad_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display sheet of every range's squad with role labels and display substitutes."""
    return S.squad_sheet(S.all_range_squads(_candidates(spark, data_dir)))


SQUAD_SHEET_SQL = f"""
WITH {RANGES_CTES}
SELECT lo, hi, slot, player, CASE WHEN slot <= 6 THEN 'Batsman' ELSE 'Bowler' END AS role, batting,
       CASE WHEN bowling = 0 THEN 2 ELSE bowling END::BIGINT AS bowling, fielding, strike_rate,
       CASE WHEN economy = 100.0 THEN NULL ELSE economy END AS economy
FROM squads
"""


def squad_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every range's squad laid out to be drawn: roles, colours and places on the grid."""
    return S.squad_board(all_range_squads(spark, data_dir))


SQUAD_BOARD_SQL = f"""
WITH {RANGES_CTES}, named AS (
  SELECT *, CASE WHEN slot < 6 THEN 'Batsman' WHEN slot = 6 THEN 'Wicket-Keeper' ELSE 'Bowler' END AS role FROM squads)
SELECT lo, hi, slot, player, role, CASE role WHEN 'Batsman' THEN '#0092CD' WHEN 'Bowler' THEN '#4FC730' ELSE '#DB0033' END AS colour,
       CASE WHEN slot <= 6 THEN 'a' ELSE 'b' END AS side, [2, 3, 4, 5, 6, 1, 6, 5, 4, 3, 2][slot] AS place, batting,
       CASE WHEN bowling = 0 THEN 2 ELSE bowling END::BIGINT AS bowling, fielding, strike_rate, nullif(economy, 100.0) AS economy
FROM named
"""


def squad_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each season's players, picked from all earlier seasons, then did."""
    counts = stored_counts(spark, data_dir)
    seasons = M.seasons_present(M.current_matches(feeds.match_feed(spark, data_dir)))
    timelines = G.player_timelines(G.facts_from_season_table(R.season_table_from(counts)))
    squads = S.all_range_squads(G.squad_candidates(G.range_frame(timelines, seasons)))
    return S.squad_backtest(squads, R.season_ratings_from(counts), seasons)


SQUAD_BACKTEST_SQL = f"""
WITH {RANGES_CTES},
tested AS (
  SELECT (SELECT min(season) FROM seasons WHERE season > q.hi) AS season, slot, player, CASE WHEN slot <= 6 THEN 'batting' ELSE 'bowling' END AS role
  FROM squads q WHERE lo = (SELECT min(season) FROM seasons) AND hi < (SELECT max(season) FROM seasons)),
placed AS (
  SELECT season, role, player, adjusted, rank() OVER (PARTITION BY season, role ORDER BY adjusted DESC) AS place FROM season_long),
sizes AS (SELECT season, role, count(*) AS players FROM season_long GROUP BY 1, 2)
SELECT t.season, t.slot, t.player, t.role, p.adjusted, p.place, coalesce(z.players, 0) AS players
FROM tested t LEFT JOIN placed p USING (season, role, player) LEFT JOIN sizes z USING (season, role)
"""
