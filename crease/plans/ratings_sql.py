"""DuckDB statements of the rating rules, shared by the rating queries' SQL.

``RATINGS_CTES`` defines, over views named after the raw tables:
current (latest message per match), b (distinct balls of known matches with
season, empty text as null), bat and bowl (scored season histograms), credits
(season fielding credits before any roster filter), roster, field (season
fielding ratings), season_long (all roles in long form), career_bat,
career_bowl, career_field and career (all roles over all seasons).
"""

from crease.plans.league import CURRENT_MATCHES_SQL

RATINGS_CTES = f"""
{CURRENT_MATCHES_SQL},
raw_balls AS (
  SELECT DISTINCT c.season, d.* FROM deliveries d JOIN current c ON c.id = d.match_id
),
b AS (
  SELECT season, match_id, inning, batting_team, bowling_team, "over", ball, batsman, non_striker, bowler,
         is_super_over, wide_runs, bye_runs, legbye_runs, noball_runs, penalty_runs, batsman_runs,
         extra_runs, total_runs, nullif(player_dismissed, '') AS player_dismissed,
         nullif(dismissal_kind, '') AS dismissal_kind, nullif(fielder, '') AS fielder
  FROM raw_balls
),
bat_hist AS (
  SELECT season, batsman AS player,
         count(*) FILTER (WHERE batsman_runs = 0) AS r0, count(*) FILTER (WHERE batsman_runs = 1) AS r1,
         count(*) FILTER (WHERE batsman_runs = 2) AS r2, count(*) FILTER (WHERE batsman_runs = 3) AS r3,
         count(*) FILTER (WHERE batsman_runs = 4) AS r4, count(*) FILTER (WHERE batsman_runs = 6) AS r6
  FROM b WHERE batsman IS NOT NULL GROUP BY 1, 2
),
bat AS (
  SELECT *, trunc(raw + 2 * strike_rate)::BIGINT AS adjusted FROM (
    SELECT *, (50 + r1 + r2 + r3 + 8 * r4 + 12 * r6 - r0)::BIGINT AS raw,
           (CASE WHEN balls = 0 THEN 0 ELSE (20000 * runs + balls) // (2 * balls) END)::DOUBLE / 100 AS strike_rate
    FROM (SELECT *, r0 + r1 + r2 + r3 + r4 + r6 AS balls, r1 + 2 * r2 + 3 * r3 + 4 * r4 + 6 * r6 AS runs
          FROM bat_hist))
),
bowl_hist AS (
  SELECT season, bowler AS player,
         count(*) FILTER (WHERE total_runs = 0) AS r0, count(*) FILTER (WHERE total_runs = 1) AS r1,
         count(*) FILTER (WHERE total_runs = 2) AS r2, count(*) FILTER (WHERE total_runs = 3) AS r3,
         count(*) FILTER (WHERE total_runs = 4) AS r4, count(*) FILTER (WHERE total_runs = 5) AS r5,
         count(*) FILTER (WHERE total_runs = 6) AS r6,
         count(*) FILTER (WHERE player_dismissed IS NOT NULL
                          AND (dismissal_kind IS NULL OR dismissal_kind <> 'run out')) AS wickets
  FROM b WHERE bowler IS NOT NULL GROUP BY 1, 2
),
bowl AS (
  SELECT *, greatest(0, trunc(raw - 100 * economy::FLOAT::DOUBLE))::BIGINT AS adjusted FROM (
    SELECT *, (500 + r0 + 100 * wickets - runs)::BIGINT AS raw,
           (CASE WHEN t = 0 THEN 0 ELSE (2000 * runs + t) // (2 * t) END)::DOUBLE / 100 AS economy
    FROM (SELECT *, 10 * (balls // 6) + balls % 6 AS t FROM (
            SELECT *, r0 + r1 + r2 + r3 + r4 + r5 + r6 AS balls,
                   r1 + 2 * r2 + 3 * r3 + 4 * r4 + 5 * r5 + 6 * r6 AS runs FROM bowl_hist)))
),
credit_sets AS (
  SELECT DISTINCT season, fielder AS player, match_id, batsman, bowler, dismissal_kind
  FROM b WHERE fielder IS NOT NULL AND dismissal_kind IS NOT NULL
),
credits AS (
  SELECT season, player,
         count(DISTINCT row(match_id, batsman, dismissal_kind)) AS by_batsman,
         count(DISTINCT row(match_id, bowler, dismissal_kind)) AS by_bowler
  FROM credit_sets GROUP BY 1, 2
),
roster AS (
  SELECT season, player, bool_or(bat) AS batted, bool_or(bowl) AS bowled FROM (
    SELECT season, batsman AS player, true AS bat, false AS bowl FROM b WHERE batsman IS NOT NULL
    UNION ALL SELECT season, bowler, false, true FROM b WHERE bowler IS NOT NULL) GROUP BY 1, 2
),
field AS (
  SELECT r.season, r.player, coalesce(c.by_batsman, 0)::BIGINT AS credits,
         (100 + 20 * coalesce(c.by_batsman, 0))::BIGINT AS score
  FROM roster r LEFT JOIN credits c ON c.season = r.season AND c.player = r.player
),
season_long AS (
  SELECT season, 'batting' AS role, player, raw AS score, strike_rate AS rate, adjusted FROM bat
  UNION ALL SELECT season, 'bowling', player, raw, economy, adjusted FROM bowl
  UNION ALL SELECT season, 'fielding', player, score, NULL::DOUBLE, score FROM field
),
career_bat AS (
  SELECT *, trunc(raw + 2 * rate)::BIGINT AS adjusted FROM (
    SELECT player, (50 + r1 + r2 + r3 + 8 * r4 + 12 * r6 - r0)::BIGINT AS raw,
           (CASE WHEN balls = 0 THEN 0 ELSE (20000 * runs + balls) // (2 * balls) END)::DOUBLE / 100 AS rate
    FROM (SELECT *, r0 + r1 + r2 + r3 + r4 + r6 AS balls, r1 + 2 * r2 + 3 * r3 + 4 * r4 + 6 * r6 AS runs
          FROM (SELECT player, sum(r0) r0, sum(r1) r1, sum(r2) r2, sum(r3) r3, sum(r4) r4, sum(r6) r6
                FROM bat_hist GROUP BY player)))
),
career_bowl AS (
  SELECT *, greatest(0, trunc(raw - 100 * rate::FLOAT::DOUBLE))::BIGINT AS adjusted FROM (
    SELECT player, (500 + r0 + 100 * wickets - runs)::BIGINT AS raw,
           (CASE WHEN t = 0 THEN 0 ELSE (2000 * runs + t) // (2 * t) END)::DOUBLE / 100 AS rate
    FROM (SELECT *, 10 * (balls // 6) + balls % 6 AS t FROM (
            SELECT *, r0 + r1 + r2 + r3 + r4 + r5 + r6 AS balls,
                   r1 + 2 * r2 + 3 * r3 + 4 * r4 + 5 * r5 + 6 * r6 AS runs
            FROM (SELECT player, sum(r0) r0, sum(r1) r1, sum(r2) r2, sum(r3) r3, sum(r4) r4, sum(r5) r5,
                         sum(r6) r6, sum(wickets) wickets FROM bowl_hist GROUP BY player))))
),
career_field AS (
  SELECT p.player, (100 + 20 * coalesce(c.credits, 0))::BIGINT AS raw
  FROM (SELECT DISTINCT player FROM roster) p
  LEFT JOIN (SELECT player, sum(by_batsman) AS credits FROM credits GROUP BY player) c ON c.player = p.player
),
career AS (
  SELECT 'batting' AS role, player, raw, rate, adjusted FROM career_bat
  UNION ALL SELECT 'bowling', player, raw, rate, adjusted FROM career_bowl
  UNION ALL SELECT 'fielding', player, raw, NULL::DOUBLE, raw FROM career_field
)"""
