"""Stored pipelines: ingest the feeds, refresh ratings and squads, write tables.

Each job writes its tables under ``out_dir`` (by default a new folder under
the session's checkpoint folder, the cluster's shared storage) and returns
what it stored, read back. Later steps read the stored tables, not the
lineage that made them, so a lost executor never replays the whole chain,
and every write overwrites whole tables or partitions, so a rerun after a
stop replaces rather than duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import matches as M
from crease.operators import quality
from crease.operators import ranges as G
from crease.operators import ratings as R
from crease.operators import squads as S
from crease.plans.players import load_balls
from crease.session import fresh_dir
from crease.sources import feeds, files, ingest

SEASON_TABLE = "season_ratings"
CAREER_TABLE = "career_ratings"
CUMULATIVE_TABLE = "cumulative_ratings"
SQUAD_TABLE = "squads"


def ingest_match_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, typed match table (one current row per id), stored by season, with date rejects."""
    out = out_dir or fresh_dir(spark, "matches")
    return ingest.ingest_match_feed(feeds.match_feed(spark, data_dir), out)


def ingest_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct balls of known matches tagged with season, stored by season; unknown matches quarantined."""
    out = out_dir or fresh_dir(spark, "balls")
    matches = M.current_matches(feeds.match_feed(spark, data_dir))
    return ingest.ingest_deliveries(feeds.deliveries(spark, data_dir), matches, out).balls


def store_season_table(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, R.SeasonCounts]:
    """Write the season table (ratings with histograms) by season and role; return it read back, and its counts."""
    matches = M.current_matches(feeds.match_feed(spark, data_dir))
    balls = ingest.ingest_deliveries(feeds.deliveries(spark, data_dir), matches, f"{out_dir}/ingest").balls
    counts = R.stored_season_counts(balls)
    path = f"{out_dir}/{SEASON_TABLE}"
    R.season_table_from(counts).write.mode("overwrite").partitionBy("season", "role").parquet(path)
    return spark.read.parquet(path), counts


def season_ratings_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and store every season's batting, bowling and fielding ratings."""
    out = out_dir or fresh_dir(spark, "season-ratings")
    stored, _ = store_season_table(spark, data_dir, out)
    return stored.select("season", "role", "player", "score", "rate", "adjusted")


def offline_squad_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole offline chain: balls, season, career and running-total ratings, squads by range."""
    out = out_dir or fresh_dir(spark, "squads")
    season, counts = store_season_table(spark, data_dir, out)
    R.career_from(counts).write.mode("overwrite").partitionBy("role").parquet(f"{out}/{CAREER_TABLE}")
    seasons = M.seasons_present(M.current_matches(feeds.match_feed(spark, data_dir)))
    timelines = G.player_timelines(G.facts_from_season_table(season))
    G.cumulative_ratings(timelines, seasons).write.mode("overwrite").partitionBy("role").parquet(
        f"{out}/{CUMULATIVE_TABLE}"
    )
    frame = G.range_frame(timelines, seasons)
    S.all_range_squads(G.squad_candidates(frame)).write.mode("overwrite").partitionBy("lo", "hi").parquet(
        f"{out}/{SQUAD_TABLE}"
    )
    return read_squads(spark, f"{out}/{SQUAD_TABLE}")


SQUAD_COLUMNS = (
    "lo", "hi", "slot", "player", "batting", "bowling", "fielding", "batting_bowling", "batting_fielding",
    "bowling_fielding", "strike_rate", "economy",
)


def read_squads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SQUAD_COLUMNS)


def write_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write season ratings as header CSV per (role, season) and report rows per folder."""
    out = out_dir or fresh_dir(spark, "rating-csv")
    return files.write_season_tables(R.season_ratings(load_balls(spark, data_dir)), out)


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each raw feed fail each named data-quality check."""
    return quality.validate_feeds(
        feeds.match_feed(spark, data_dir), feeds.deliveries(spark, data_dir), feeds.web_requests(spark, data_dir)
    )


INGEST_MATCH_FEED_SQL = """
SELECT id, season, city,
       coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%d/%m/%y'))::DATE AS match_date,
       team1, team2, toss_winner, toss_decision, result, dl_applied = 1 AS dl_applied, nullif(winner, '') AS winner,
       win_by_runs, win_by_wickets, player_of_match, venue, umpire1, umpire2, umpire3, received_at
FROM match_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
"""

INGEST_DELIVERIES_SQL = """
WITH current AS (SELECT id, season FROM match_feed
                 QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
raw_balls AS (SELECT DISTINCT c.season, d.* FROM deliveries d JOIN current c ON c.id = d.match_id)
SELECT season, match_id, inning, batting_team, bowling_team, "over", ball, batsman, non_striker, bowler,
       is_super_over, wide_runs, bye_runs, legbye_runs, noball_runs, penalty_runs, batsman_runs, extra_runs,
       total_runs, nullif(player_dismissed, '') AS player_dismissed, nullif(dismissal_kind, '') AS dismissal_kind,
       nullif(fielder, '') AS fielder
FROM raw_balls
"""

VALIDATE_FEEDS_SQL = """
WITH current AS (SELECT * FROM match_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)
SELECT 'match_feed' AS "table", 'repeated_rows' AS "check",
       (SELECT count(*) FROM match_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM match_feed)) AS rows
UNION ALL SELECT 'match_feed', 'corrected_ids',
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM match_feed) GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'match_feed', 'bad_dates',
       (SELECT count(*) FROM current WHERE coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%d/%m/%y')) IS NULL)
UNION ALL SELECT 'match_feed', 'no_winner', (SELECT count(*) FROM current WHERE winner IS NULL OR winner = '')
UNION ALL SELECT 'deliveries', 'repeated_rows',
       (SELECT count(*) FROM deliveries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries))
UNION ALL SELECT 'deliveries', 'unknown_match',
       (SELECT count(*) FROM deliveries WHERE match_id NOT IN (SELECT id FROM match_feed))
UNION ALL SELECT 'deliveries', 'null_player', (SELECT count(*) FROM deliveries WHERE batsman IS NULL OR bowler IS NULL)
UNION ALL SELECT 'deliveries', 'bad_totals',
       (SELECT count(*) FROM deliveries WHERE total_runs <> batsman_runs + extra_runs
          OR extra_runs <> wide_runs + bye_runs + legbye_runs + noball_runs + penalty_runs)
UNION ALL SELECT 'deliveries', 'padded_names',
       (SELECT count(*) FROM deliveries WHERE batsman <> trim(batsman) OR non_striker <> trim(non_striker)
          OR bowler <> trim(bowler))
UNION ALL SELECT 'web_requests', 'reversed_bounds', (SELECT count(*) FROM web_requests WHERE season_lo > season_hi)
"""
