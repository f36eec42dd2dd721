"""Career ratings kept up to date from each new batch of balls alone.

A rating over many seasons needs only counts: balls by runs for batsmen and
bowlers, wickets, and dismissals that a fielder helped with. The store keeps
these counts per batch, a few rows per player, and the matches each batch
brought. Adding a batch reads the new balls and the list of stored matches,
never an old ball. Ratings are worked out from the sums over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.balls import BOWLING_BUCKETS, fielding_credits, role_histograms
from crease.operators.ratings import SeasonCounts, career_from
from crease.session import fresh_dir
from crease.sources.ingest import path_exists

_HISTOGRAM = ", ".join(f"r{n} bigint" for n in BOWLING_BUCKETS)
TABLES = {
    "histograms": f"season int, role string, player string, {_HISTOGRAM}, wickets bigint, batch string",
    "credits": "season int, player string, by_batsman bigint, by_bowler bigint, batch string",
    "matches": "match_id bigint, batch string",
}
#: The columns of a ball that the counts need.
COUNTED = ("season", "match_id", "batsman", "bowler", "batsman_runs", "total_runs", "player_dismissed", "dismissal_kind", "fielder")


def _read(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    path = f"{store_dir}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(path)


def add_balls(balls: DataFrame, store_dir: str, batch: str) -> None:
    """Add the counts of a batch of clean balls (see ``operators.balls.clean_balls``) to the store.

    A batch holds whole matches. Adding it again under its name replaces it, so
    a load that stopped half-way is simply repeated. Balls of matches that
    another batch brought already are passed over, so a match that is
    sent again under a new name counts once. What is counted is stored first,
    so the balls are read and cleaned once for all three tables.
    """
    spark = balls.sparkSession
    known = _read(spark, store_dir, "matches").where(F.col("batch") != batch).select("match_id").distinct()
    counted = fresh_dir(spark, "new-balls")
    balls.join(known, "match_id", "left_anti").select(*COUNTED).write.parquet(counted)
    new = spark.read.parquet(counted)
    # the matches are named last: until then a stopped load has claimed none of them
    for table, rows in (
        ("histograms", role_histograms(new)), ("credits", fielding_credits(new)), ("matches", new.select("match_id").distinct()),
    ):
        target = rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        target.partitionBy("batch").parquet(f"{store_dir}/{table}")


def stored_counts(spark: SparkSession, store_dir: str) -> SeasonCounts:
    """The counts of all batches."""
    return SeasonCounts(_read(spark, store_dir, "histograms").drop("batch"), _read(spark, store_dir, "credits").drop("batch"))


def stored_career_ratings(spark: SparkSession, store_dir: str) -> DataFrame:
    """(role, player, raw, rate, adjusted) over all balls added so far."""
    return career_from(stored_counts(spark, store_dir))
