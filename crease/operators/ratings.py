"""Batting, bowling and fielding ratings per season and over a career.

The formulas work on histogram columns, so the same expressions score one
season, a pooled career or a pooled season range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.config import BattingWeights, BowlingWeights, FieldingWeights
from crease.functions.scalars import (
    half_up_hundredths,
    hundredths_to_double,
    scorebook_overs,
    scorebook_tenths,
    single_precision,
    trunc_to_long,
)
from crease.operators.balls import (
    BATTING_BUCKETS,
    BOWLING_BUCKETS,
    batting_histogram,
    bowling_histogram,
    fielding_credits,
    player_roster,
    role_histograms,
)
from crease.session import checkpoint_dir


def _balls(buckets, prefix: str = "") -> str:
    return " + ".join(f"{prefix}r{n}" for n in buckets)


def _runs(buckets, prefix: str = "") -> str:
    return " + ".join(f"{n} * {prefix}r{n}" for n in buckets if n)


BAT_BALLS = _balls(BATTING_BUCKETS)
BAT_RUNS = _runs(BATTING_BUCKETS)
BOWL_BALLS = _balls(BOWLING_BUCKETS)
BOWL_RUNS = _runs(BOWLING_BUCKETS)


def strike_rate_hundredths(prefix: str = "") -> Column:
    """Runs per 100 balls in hundredths, half up, exactly; 0 with no counted ball.

    ``prefix`` names the histogram columns (``<prefix>r0`` ...).
    """
    return half_up_hundredths(
        f"100 * ({_runs(BATTING_BUCKETS, prefix)})", f"({_balls(BATTING_BUCKETS, prefix)})"
    )


def economy_hundredths(prefix: str = "") -> Column:
    """Runs per scorebook over in hundredths, half up, exactly; 0 with no ball."""
    return half_up_hundredths(
        f"10 * ({_runs(BOWLING_BUCKETS, prefix)})", scorebook_tenths(_balls(BOWLING_BUCKETS, prefix))
    )


def raw_batting(w: BattingWeights = BattingWeights()) -> Column:
    return F.expr(
        f"CAST({w.base} + {w.single} * r1 + {w.two} * r2 + {w.three} * r3 + {w.four} * r4"
        f" + {w.six} * r6 + ({w.dot}) * r0 AS BIGINT)"
    )


def raw_bowling(w: BowlingWeights = BowlingWeights()) -> Column:
    return F.expr(f"CAST({w.base} + {w.dot} * r0 + {w.wicket} * wickets - ({BOWL_RUNS}) AS BIGINT)")


def strike_rate(prefix: str = "") -> Column:
    return hundredths_to_double(strike_rate_hundredths(prefix))


def economy(prefix: str = "") -> Column:
    return hundredths_to_double(economy_hundredths(prefix))


def adjusted_batting(raw: Column, rate: Column, w: BattingWeights = BattingWeights()) -> Column:
    """raw + bonus * strike rate, truncated toward zero."""
    return trunc_to_long(raw + F.lit(w.strike_rate_bonus) * rate)


def adjusted_bowling(raw: Column, rate: Column, w: BowlingWeights = BowlingWeights()) -> Column:
    """max(0, trunc(raw - penalty * economy)), the economy taken at single precision."""
    return F.greatest(F.lit(0).cast("bigint"), trunc_to_long(raw - F.lit(w.economy_penalty) * single_precision(rate)))


def score_batting(hist: DataFrame, w: BattingWeights = BattingWeights()) -> DataFrame:
    """Histogram plus raw score, strike rate and adjusted score."""
    scored = hist.withColumns({"raw": raw_batting(w), "strike_rate": strike_rate()})
    return scored.withColumn("adjusted", adjusted_batting(F.col("raw"), F.col("strike_rate"), w))


def score_bowling(hist: DataFrame, w: BowlingWeights = BowlingWeights()) -> DataFrame:
    scored = hist.withColumns({"raw": raw_bowling(w), "economy": economy()})
    return scored.withColumn("adjusted", adjusted_bowling(F.col("raw"), F.col("economy"), w))


def score_roles(hist: DataFrame) -> DataFrame:
    """Raw score, rate and adjusted score of batting and bowling rows of one histogram table.

    The role decides the formula row by row, so both roles share one plan
    (and one shuffle of the balls) instead of two filtered copies.
    """
    batting = F.col("role") == F.lit("batting")
    scored = hist.withColumns(
        {
            "raw": F.when(batting, raw_batting()).otherwise(raw_bowling()),
            "rate": F.when(batting, strike_rate()).otherwise(economy()),
        }
    )
    return scored.withColumn(
        "adjusted",
        F.when(batting, adjusted_batting(F.col("raw"), F.col("rate"))).otherwise(
            adjusted_bowling(F.col("raw"), F.col("rate"))
        ),
    )


def fielding_from_roster(roster: DataFrame, credits: DataFrame, keys: list[str]) -> DataFrame:
    """Roster rows with their credit count (0 when none) and fielding score."""
    rated = roster.join(credits, keys, "left").withColumn(
        "credits", F.coalesce(F.col("credits"), F.lit(0).cast("bigint"))
    )
    return rated.withColumn("score", fielding_score(F.col("credits")))


def batting_ratings(balls: DataFrame, w: BattingWeights = BattingWeights()) -> DataFrame:
    """Per (season, batsman): histogram, raw score, strike rate and adjusted score."""
    return score_batting(batting_histogram(balls), w).select(
        "season", "player", *[f"r{n}" for n in BATTING_BUCKETS], "raw", "strike_rate", "adjusted"
    )


def bowling_ratings(balls: DataFrame, w: BowlingWeights = BowlingWeights()) -> DataFrame:
    """Per (season, bowler): histogram, wickets, raw score, economy and adjusted score."""
    return score_bowling(bowling_histogram(balls), w).select(
        "season", "player", *[f"r{n}" for n in BOWLING_BUCKETS], "wickets", "raw", "economy", "adjusted"
    )


def strike_rates(balls: DataFrame) -> DataFrame:
    hist = batting_histogram(balls)
    return hist.select(
        "season",
        "player",
        F.expr(f"CAST({BAT_BALLS} AS BIGINT)").alias("balls"),
        F.expr(f"CAST({BAT_RUNS} AS BIGINT)").alias("runs"),
        strike_rate().alias("strike_rate"),
    )


def economy_rates(balls: DataFrame) -> DataFrame:
    hist = bowling_histogram(balls)
    return hist.select(
        "season",
        "player",
        F.expr(f"CAST({BOWL_BALLS} AS BIGINT)").alias("balls"),
        F.expr(f"CAST({BOWL_RUNS} AS BIGINT)").alias("runs"),
        scorebook_overs(BOWL_BALLS).alias("overs"),
        economy().alias("economy"),
    )


def adjusted_batting_scores(balls: DataFrame) -> DataFrame:
    return batting_ratings(balls).select("season", "player", "raw", "strike_rate", "adjusted")


def adjusted_bowling_scores(balls: DataFrame) -> DataFrame:
    return bowling_ratings(balls).select("season", "player", "raw", "economy", "adjusted")


def fielding_score(credits: Column, w: FieldingWeights = FieldingWeights()) -> Column:
    return (F.lit(w.base) + F.lit(w.credit) * credits).cast("bigint")


def fielding_ratings(balls: DataFrame, w: FieldingWeights = FieldingWeights()) -> DataFrame:
    """Every season roster player with their credits (distinct by batsman) and score."""
    roster = player_roster(balls).select("season", "player")
    credits = fielding_credits(balls).select("season", "player", F.col("by_batsman").alias("credits"))
    rated = roster.join(credits, ["season", "player"], "left").withColumn(
        "credits", F.coalesce(F.col("credits"), F.lit(0).cast("bigint"))
    )
    return rated.select("season", "player", "credits", fielding_score(F.col("credits"), w).alias("score"))


SEASON_HIST_FIELDS = tuple(f"r{n}" for n in BOWLING_BUCKETS) + ("wickets",)


@dataclass(frozen=True)
class SeasonCounts:
    """The two per-season count tables every rating is computed from.

    ``hist``: (season, role, player, r0..r6, wickets) for batting and bowling;
    ``credits``: (season, player, by_batsman, by_bowler) fielding credits.
    Both hold a few rows per player and season, far fewer than there are
    balls, so everything past them is small.
    """

    hist: DataFrame
    credits: DataFrame


def season_counts(balls: DataFrame) -> SeasonCounts:
    """The count tables as lazy plans over the balls."""
    return SeasonCounts(role_histograms(balls), fielding_credits(balls))


def stored_season_counts(balls: DataFrame) -> SeasonCounts:
    """The count tables computed once and kept with reliable checkpoints.

    A query that derives many results from the ratings (season tables,
    career pools, maxima, ranges, squads) branches many times over them;
    without a stored copy each branch would read and shuffle the whole ball
    table again. The checkpoints go to the session's shared checkpoint
    folder, so they also cut the lineage back to the balls and survive the
    loss of executors. Both tables are made in one job, so the search for
    repeated balls is done once for the two.
    """
    checkpoint_dir(balls.sparkSession)
    counts = season_counts(balls)
    both = counts.hist.unionByName(counts.credits, allowMissingColumns=True).checkpoint(eager=True)
    credited = F.col("role").isNull()
    return SeasonCounts(both.where(~credited).select(*counts.hist.columns), both.where(credited).select(*counts.credits.columns))


def season_table_from(counts: SeasonCounts) -> DataFrame:
    """Every season rating of every role with its histogram, in one long table.

    Columns: season, role, player, score (raw score; fielding score), rate
    (strike rate, economy, or null), adjusted (equal to score for fielding),
    r0..r6 and wickets (null where the role has no such count; batting
    keeps no fives and no wickets).
    """
    null_long = F.lit(None).cast("bigint")
    hist = score_roles(counts.hist)
    batting = F.col("role") == F.lit("batting")
    played = hist.select(
        "season", "role", "player", F.col("raw").alias("score"), "rate", "adjusted",
        *[
            F.when(batting & F.lit(c in ("r5", "wickets")), null_long).otherwise(F.col(c)).alias(c)
            for c in SEASON_HIST_FIELDS
        ],
    )
    roster = hist.select("season", "player").distinct()
    credits = counts.credits.select("season", "player", F.col("by_batsman").alias("credits"))
    field = fielding_from_roster(roster, credits, ["season", "player"]).select(
        "season", F.lit("fielding").alias("role"), "player", "score",
        F.lit(None).cast("double").alias("rate"), F.col("score").alias("adjusted"),
        *[null_long.alias(c) for c in SEASON_HIST_FIELDS],
    )
    return played.unionByName(field)


def season_table(balls: DataFrame) -> DataFrame:
    """The long season table straight from the balls (see ``season_table_from``)."""
    return season_table_from(season_counts(balls))


def season_ratings_from(counts: SeasonCounts) -> DataFrame:
    """All three roles in long form: (season, role, player, score, rate, adjusted)."""
    return season_table_from(counts).select("season", "role", "player", "score", "rate", "adjusted")


def season_ratings(balls: DataFrame) -> DataFrame:
    return season_ratings_from(season_counts(balls))


def career_from(counts: SeasonCounts) -> DataFrame:
    """(role, player, raw, rate, adjusted) over all seasons pooled; bases count once.

    Histograms are summed over seasons before scoring. Fielding credits are
    summed over the per-season credit table before any roster filter: a
    season a player only fielded in still counts.
    """
    pooled = counts.hist.groupBy("role", "player").agg(
        *[F.sum(f"r{n}").alias(f"r{n}") for n in BOWLING_BUCKETS], F.sum("wickets").alias("wickets")
    )
    played = score_roles(pooled).select("role", "player", "raw", "rate", "adjusted")
    roster = counts.hist.select("player").distinct()
    credits = counts.credits.groupBy("player").agg(F.sum("by_batsman").alias("credits"))
    field = fielding_from_roster(roster, credits, ["player"]).select(
        F.lit("fielding").alias("role"), "player", F.col("score").alias("raw"),
        F.lit(None).cast("double").alias("rate"), F.col("score").alias("adjusted"),
    )
    return played.unionByName(field)


def career_ratings(balls: DataFrame) -> DataFrame:
    """Career ratings straight from the balls (see ``career_from``)."""
    return career_from(season_counts(balls))
