"""Team analyses: standings, consistency and head-to-head records.

Every analysis is computed for all seasons, ranges and pairs at once; a
request for one of them is a filter or a join on the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.scalars import half_up_hundredths
from crease.operators.matches import decided_matches, matches_between, seasons_present
from crease.operators.ranking import with_positions

ELIGIBLE_MIN_SEASONS = 4


def team_season_wins(matches: DataFrame) -> DataFrame:
    """Decided-match wins per (season, team); a winless season has no row."""
    return (
        decided_matches(matches)
        .groupBy("season", F.col("winner").alias("team"))
        .agg(F.count(F.lit(1)).alias("wins"))
    )


def standings(matches: DataFrame) -> DataFrame:
    """Season standings: wins descending, ties by team name, positions from 1."""
    wins = team_season_wins(matches)
    ranked = with_positions(wins, ["season"], [F.col("wins").desc(), F.col("team").asc()])
    return ranked.select("season", "team", "wins", "position")


def eligible_teams(matches: DataFrame, min_seasons: int = ELIGIBLE_MIN_SEASONS) -> DataFrame:
    """Teams with a win in at least ``min_seasons`` distinct seasons of the whole record."""
    return (
        team_season_wins(matches)
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("win_seasons"))
        .where(F.col("win_seasons") >= min_seasons)
    )


def eligible_wins(matches: DataFrame) -> DataFrame:
    """Season wins of eligible teams only (a semi join, no list on the driver)."""
    wins = team_season_wins(matches)
    return wins.join(eligible_teams(matches).select("team"), "team", "left_semi").select(
        "season", "team", "wins"
    )


def population_sigma(values: str) -> list[Column]:
    """Aggregates for the population deviation of an integer column.

    The deviation is sqrt((n * sum(x^2) - sum(x)^2) / n^2) with the sums in
    exact integers, so equal multisets of wins give bit-identical results
    whatever the order of summation, and ties rank the same everywhere.
    """
    x = F.col(values)
    return [
        F.count(x).alias("_n"),
        F.sum(x).alias("_s1"),
        F.sum(x * x).alias("_s2"),
    ]


def sigma_from_sums() -> Column:
    n, s1, s2 = F.col("_n"), F.col("_s1"), F.col("_s2")
    return F.sqrt((n * s2 - s1 * s1).cast("double") / (n * n).cast("double"))


def win_dispersion(matches: DataFrame) -> DataFrame:
    """Population spread and total of each team's season wins over the whole record."""
    sums = team_season_wins(matches).groupBy("team").agg(*population_sigma("wins"))
    return sums.select(
        "team",
        F.col("_n").alias("seasons"),
        F.col("_s1").alias("total_wins"),
        sigma_from_sums().alias("sigma"),
    )


def season_ranges(seasons: Column) -> Column:
    """Every (lo, hi) pair with lo <= hi of a sorted season array."""
    return F.flatten(
        F.transform(
            seasons,
            lambda lo: F.transform(
                F.filter(seasons, lambda hi: hi >= lo),
                lambda hi: F.struct(lo.alias("lo"), hi.alias("hi")),
            ),
        )
    )


def ranges_containing(season: Column, seasons: Column) -> Column:
    """Every (lo, hi) pair of the season array whose range contains ``season``."""
    return F.flatten(
        F.transform(
            F.filter(seasons, lambda lo: lo <= season),
            lambda lo: F.transform(
                F.filter(seasons, lambda hi: hi >= season),
                lambda hi: F.struct(lo.alias("lo"), hi.alias("hi")),
            ),
        )
    )


def consistency_from_sigma(sigma: Column) -> Column:
    return (F.lit(10.0) - sigma) / F.lit(10.0) * F.lit(100.0)


def team_consistency(matches: DataFrame) -> DataFrame:
    """Per season range: steadiness of each eligible team's in-range season wins.

    Each (season, team) win count is copied to the ranges that contain its
    season (the season list is a scalar subquery, not a join), and one
    grouped population deviation covers every range.
    """
    seasons = seasons_present(matches).select("seasons").scalar()
    fanned = (
        eligible_wins(matches)
        .withColumn("seasons", seasons)
        .withColumn("r", F.explode(ranges_containing(F.col("season"), F.col("seasons"))))
    )
    sums = fanned.groupBy(F.col("r.lo").alias("lo"), F.col("r.hi").alias("hi"), "team").agg(
        *population_sigma("wins")
    )
    scored = sums.select("lo", "hi", "team", consistency_from_sigma(sigma_from_sums()).alias("consistency"))
    ranked = with_positions(
        scored, ["lo", "hi"], [F.col("consistency").desc(), F.col("team").asc()]
    )
    return ranked.select("lo", "hi", "team", "consistency", "position")


def pair_records(matches: DataFrame) -> DataFrame:
    """Decided meetings of each unordered pair and each side's wins."""
    return (
        matches_between(decided_matches(matches))
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.count_if(F.col("winner") == F.col("team_a")).alias("wins_a"),
            F.count_if(F.col("winner") == F.col("team_b")).alias("wins_b"),
        )
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Both directions of every pair that met in a decided match, with win shares."""
    sides = F.explode(
        F.array(
            F.struct(
                F.col("team_a").alias("team"),
                F.col("team_b").alias("opponent"),
                F.col("wins_a").alias("wins"),
            ),
            F.struct(
                F.col("team_b").alias("team"),
                F.col("team_a").alias("opponent"),
                F.col("wins_b").alias("wins"),
            ),
        )
    )
    rows = pair_records(matches).select(sides.alias("s"), "meetings")
    return rows.select(
        "s.team",
        "s.opponent",
        "s.wins",
        "meetings",
        (F.col("s.wins") * F.lit(100.0) / F.col("meetings")).alias("win_percent"),
    )


def formatted_metrics(h2h: DataFrame) -> DataFrame:
    """Win shares rounded half up to hundredths, exactly, and printed as percentages."""
    hundredths = half_up_hundredths("100 * wins", "meetings")
    with_h = h2h.withColumn("h", hundredths)
    text = F.concat(
        (F.col("h") / 100).cast("bigint").cast("string"),
        F.lit("."),
        F.lpad((F.col("h") % 100).cast("string"), 2, "0"),
        F.lit("%"),
    )
    return with_h.select(
        "team",
        "opponent",
        (F.col("h") / F.lit(100)).cast("double").alias("value"),
        text.alias("text"),
    )
