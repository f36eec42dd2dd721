"""Ball-level operators: season tagging, clean balls and per-player histograms.

Balls are tagged with their match's season by an equi-join on match id
(ids of a season are not contiguous, so no id ranges are used). Repeated
balls, equal in every raw column, are removed before the join without
shuffling the balls that have no copy. All histograms are single conditional aggregates
with map-side partial aggregation, which also absorbs star players' skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.scalars import blank_to_null
from crease.operators.repeats import distinct_rows
from crease.sources.feeds import DELIVERIES_SCHEMA

BATTING_BUCKETS = (0, 1, 2, 3, 4, 6)
BOWLING_BUCKETS = (0, 1, 2, 3, 4, 5, 6)
RUN_OUT = "run out"
TEXT_FIELDS_WITH_BLANKS = ("player_dismissed", "dismissal_kind", "fielder")


def match_seasons(matches: DataFrame) -> DataFrame:
    return matches.select(F.col("id").alias("match_id"), "season")


def season_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Every ball of a known match with its match's season; repeats kept."""
    return deliveries.join(match_seasons(matches), "match_id", "inner")


def unknown_match_balls(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Balls whose match id is no match (kept aside, never silently dropped)."""
    return deliveries.join(match_seasons(matches), "match_id", "left_anti")


def clean_balls(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct raw balls of known matches, tagged with season; empty text read as null.

    Repeats are removed first. Few balls are repeated, so only a hash of each
    is shuffled, and the few that may have a copy are compared whole (see
    ``operators.repeats``). The distinct balls then join the match seasons on
    match id; that join is planned at run time (a broadcast while the match
    side is small, else a sort-merge join whose skewed partitions adaptive
    execution can split).
    """
    raw_columns = [f.name for f in DELIVERIES_SCHEMA.fields]
    distinct = distinct_rows(deliveries.select(*raw_columns))
    cols = [
        blank_to_null(c).alias(c) if c in TEXT_FIELDS_WITH_BLANKS else F.col(c) for c in raw_columns
    ]
    return season_deliveries(distinct, matches).select("season", *cols)


def batting_histogram(balls: DataFrame) -> DataFrame:
    """Balls faced per (season, batsman) by runs off the bat; fives count nowhere."""
    return (
        balls.where(F.col("batsman").isNotNull())
        .groupBy("season", F.col("batsman").alias("player"))
        .agg(*[F.count_if(F.col("batsman_runs") == n).alias(f"r{n}") for n in BATTING_BUCKETS])
    )


def bowler_wicket() -> F.Column:
    """A dismissal credited to the bowler: someone is out and the kind is not a run out."""
    kind_ok = F.coalesce(F.col("dismissal_kind") != F.lit(RUN_OUT), F.lit(True))
    return F.col("player_dismissed").isNotNull() & kind_ok


def fielder_credit() -> F.Column:
    """A dismissal credited to a fielder: a fielder is named and a kind is present."""
    return F.col("fielder").isNotNull() & F.col("dismissal_kind").isNotNull()


def bowling_histogram(balls: DataFrame) -> DataFrame:
    """Balls bowled per (season, bowler) by total runs conceded, with credited wickets."""
    return (
        balls.where(F.col("bowler").isNotNull())
        .groupBy("season", F.col("bowler").alias("player"))
        .agg(
            *[F.count_if(F.col("total_runs") == n).alias(f"r{n}") for n in BOWLING_BUCKETS],
            F.count_if(bowler_wicket()).alias("wickets"),
        )
    )


def role_histograms(balls: DataFrame) -> DataFrame:
    """Batting and bowling histograms in one pass: (season, role, player, r0..r6, wickets).

    Each ball yields a batting row (runs off the bat) and a bowling row (total
    runs, credited wicket), so one shuffle serves both roles. Batting rows
    keep the count of fives in r5, which no batting formula reads.
    """
    sides = F.explode(
        F.array(
            F.struct(
                F.lit("batting").alias("role"),
                F.col("batsman").alias("player"),
                F.col("batsman_runs").alias("runs"),
                F.lit(False).alias("wicket"),
            ),
            F.struct(
                F.lit("bowling").alias("role"),
                F.col("bowler").alias("player"),
                F.col("total_runs").alias("runs"),
                bowler_wicket().alias("wicket"),
            ),
        )
    )
    rows = balls.select("season", sides.alias("s")).select("season", "s.*").where(F.col("player").isNotNull())
    return rows.groupBy("season", "role", "player").agg(
        *[F.count_if(F.col("runs") == n).alias(f"r{n}") for n in BOWLING_BUCKETS],
        F.count_if(F.col("wicket")).alias("wickets"),
    )


def fielding_credits(balls: DataFrame) -> DataFrame:
    """Per (season, fielder): distinct (match, batsman, kind) and distinct (match, bowler, kind).

    Distinct sets are built per (season, fielder, match), a group that holds
    one match's dismissals, and then counted per fielder, so no single
    distinct-count state grows with a busy fielder's career.
    """
    credited = balls.where(fielder_credit())
    per_match = credited.groupBy("season", F.col("fielder").alias("player"), "match_id").agg(
        F.size(F.collect_set(F.struct("batsman", "dismissal_kind"))).alias("by_batsman"),
        F.size(F.collect_set(F.struct("bowler", "dismissal_kind"))).alias("by_bowler"),
    )
    return per_match.groupBy("season", "player").agg(
        F.sum("by_batsman").alias("by_batsman"), F.sum("by_bowler").alias("by_bowler")
    )


def player_roster(balls: DataFrame) -> DataFrame:
    """Everyone who batted or bowled per season, with the roles they appear in."""
    roles = F.explode(
        F.array(
            F.struct(F.col("batsman").alias("player"), F.lit(True).alias("bat"), F.lit(False).alias("bowl")),
            F.struct(F.col("bowler").alias("player"), F.lit(False).alias("bat"), F.lit(True).alias("bowl")),
        )
    )
    people = balls.select("season", roles.alias("p")).select("season", "p.*").where(F.col("player").isNotNull())
    return people.groupBy("season", "player").agg(
        F.max("bat").alias("batted"), F.max("bowl").alias("bowled")
    )


def credited_dismissals(balls: DataFrame) -> DataFrame:
    """Dismissals per (season, kind), with bowler and fielder credits; a null kind is a group."""
    out = balls.where(F.col("player_dismissed").isNotNull())
    return out.groupBy("season", F.col("dismissal_kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("dismissals"),
        F.count_if(F.coalesce(F.col("dismissal_kind") != F.lit(RUN_OUT), F.lit(True))).alias("bowler_credits"),
        F.count_if(fielder_credit()).alias("fielder_credits"),
    )


def run_distribution(balls: DataFrame) -> DataFrame:
    """Balls per (season, batsman, runs off the bat), every value present including five."""
    return (
        balls.where(F.col("batsman").isNotNull())
        .groupBy("season", F.col("batsman").alias("player"), "batsman_runs")
        .agg(F.count(F.lit(1)).alias("balls"))
    )
