"""Publish the answers of the analysis routes as a stored table, and keep that table up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import documents as D
from crease.operators import matches as M
from crease.operators import profiles as P
from crease.operators import ranges as G
from crease.operators import ratings as R
from crease.operators import request_log as L
from crease.operators import squads as S
from crease.operators import teams as T
from crease.operators.balls import clean_balls
from crease.session import checkpoint_dir, fresh_dir
from crease.sources import feeds

#: Parts of the stored table; a change rewrites only the parts that hold its documents.
PARTS = 32
DOCUMENTS = "name string, document string, part int"


def current_documents(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(name, document) of every answer that these feeds give."""
    matches = M.current_matches(feed)
    counts = R.stored_season_counts(clean_balls(deliveries, matches))
    timelines = G.player_timelines(G.facts_from_season_table(R.season_table_from(counts)))
    squads = S.all_range_squads(G.squad_candidates(G.range_frame(timelines, M.seasons_present(matches))))
    return D.answer_documents(T.standings(matches), T.team_consistency(matches), T.head_to_head(matches), P.player_profile(R.career_from(counts)), squads)


def _in_parts(documents: DataFrame) -> DataFrame:
    return documents.withColumn("part", F.pmod(F.xxhash64("name"), F.lit(PARTS)).cast("int"))


def store_documents(documents: DataFrame, table_dir: str) -> DataFrame:
    """Write the whole table of documents, and read it back."""
    _in_parts(documents).repartition("part").write.mode("overwrite").partitionBy("part").parquet(table_dir)
    return stored_documents(documents.sparkSession, table_dir)


def stored_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(table_dir).where(F.col("document").isNotNull()).select("name", "document")


def apply_changes(changes: DataFrame, table_dir: str) -> None:
    """Put changed documents into the stored table; the same changes again leave it as it is.

    Parts without a change are neither read nor written. A removed document
    leaves a row without content, so that a part never becomes empty and is
    always replaced as a whole.
    """
    spark = changes.sparkSession
    checkpoint_dir(spark)
    placed = _in_parts(changes.select("name", "document"))
    touched = [r["part"] for r in placed.select("part").distinct().collect()]  # PARTS numbers at most
    if not touched:
        return
    table = spark.read.schema(DOCUMENTS).parquet(table_dir).where(F.col("part").isin(touched))
    kept = table.join(changes.select("name"), "name", "left_anti").select("name", "document", "part")
    merged = kept.unionByName(placed).checkpoint()
    merged.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table_dir)


def publish_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every answer that the analysis routes can give, as stored JSON documents."""
    documents = current_documents(feeds.match_feed(spark, data_dir), feeds.deliveries(spark, data_dir))
    return store_documents(documents, out_dir or fresh_dir(spark, "documents"))


def republish(feed: DataFrame, deliveries: DataFrame, table_dir: str) -> DataFrame:
    """Bring the stored documents in line with these feeds; returns (name, change, document) of those that changed."""
    spark = feed.sparkSession
    changes = D.changed_documents(stored_documents(spark, table_dir), current_documents(feed, deliveries)).checkpoint()
    apply_changes(changes, table_dir)
    return changes


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with bounds in order, misspelt names resolved, and unknown names and re-submissions marked."""
    names = L.known_names(feeds.match_feed(spark, data_dir), feeds.deliveries(spark, data_dir))
    return L.clean_requests(feeds.web_requests(spark, data_dir), names)


def answer_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is asked for, and whether there is one."""
    return D.answer_demand(clean_requests(spark, data_dir), publish_documents(spark, data_dir))


CLEAN_REQUESTS_SQL = """
WITH teams AS (SELECT team1 AS name FROM match_feed UNION SELECT team2 FROM match_feed),
known_balls AS (SELECT batsman, bowler FROM deliveries WHERE match_id IN (SELECT id FROM match_feed)),
players AS (SELECT 'Average' AS name UNION SELECT batsman FROM known_balls UNION SELECT bowler FROM known_balls),
names AS (
  SELECT '/TeamVsTeamWinPercentage' AS route, name FROM teams
  UNION ALL SELECT '/PlayerPerformance', name FROM players WHERE name IS NOT NULL),
keyed AS (SELECT route, lower(trim(name)) AS k, min(name) AS first FROM names GROUP BY 1, 2),
resolved AS (
  SELECT r.*, coalesce(e1.name, k1.first, r.name1) AS n1, coalesce(e2.name, k2.first, r.name2) AS n2,
         r.route NOT IN (SELECT route FROM names)
         OR ((r.name1 IS NULL OR k1.k IS NOT NULL) AND (r.name2 IS NULL OR k2.k IS NOT NULL)) AS known
  FROM web_requests r
  LEFT JOIN names e1 ON e1.route = r.route AND e1.name = r.name1
  LEFT JOIN names e2 ON e2.route = r.route AND e2.name = r.name2
  LEFT JOIN keyed k1 ON k1.route = r.route AND k1.k = lower(trim(r.name1))
  LEFT JOIN keyed k2 ON k2.route = r.route AND k2.k = lower(trim(r.name2))),
clean AS (
  SELECT request_id, received_at, route,
         CASE WHEN season_lo > season_hi THEN season_hi ELSE season_lo END AS season_lo,
         CASE WHEN season_lo > season_hi THEN season_lo ELSE season_hi END AS season_hi, n1 AS name1, n2 AS name2, known
  FROM resolved)
SELECT *, coalesce(received_at - lag(received_at) OVER (
         PARTITION BY route, season_lo, season_hi, name1, name2 ORDER BY received_at, request_id) <= INTERVAL 10 SECOND, false) AS resubmitted
FROM clean
"""
