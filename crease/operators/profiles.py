"""Player profiles: career ratings relative to the best, comparisons and lists.

A role's best score is aggregated before any player filter, and joined
back as a one-row-per-role table, so a lookup of one name never changes
the population it is measured against.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.config import AVERAGE_PLAYER, ROLES, ProfileDefaults
from crease.functions.scalars import truncated_ratio
from crease.operators.ranking import with_positions


def role_best(career: DataFrame, score: str = "raw") -> DataFrame:
    """Highest score of each role (one row per role)."""
    return career.groupBy("role").agg(F.max(score).alias("best"))


def relative_ratings(career: DataFrame) -> DataFrame:
    """trunc(100 * raw / best of the role) for every career row; 0 when best is 0."""
    scored = career.join(F.broadcast(role_best(career)), "role")  # a row per role
    return scored.select("role", "player", "raw", truncated_ratio("raw", "best").alias("relative"))


def _pivot_roles(relative: DataFrame, value: str = "relative") -> DataFrame:
    """One row per player with a column per role (null where the role has no row)."""
    return relative.groupBy("player").agg(
        *[F.max(F.when(F.col("role") == r, F.col(value))).alias(r) for r in ROLES]
    )


def player_profile(career: DataFrame, defaults: ProfileDefaults = ProfileDefaults()) -> DataFrame:
    """Per player: relative career batting, bowling and fielding; role defaults where absent."""
    wide = _pivot_roles(relative_ratings(career))
    return wide.select(
        "player",
        *[F.coalesce(F.col(r), F.lit(getattr(defaults, r)).cast("bigint")).alias(r) for r in ROLES],
    )


def average_player(career: DataFrame) -> DataFrame:
    """Per role: how many players have a career row and the mean of their relative ratings.

    The mean is rounded to hundredths, halves away from zero, in exact integers.
    """
    sums = relative_ratings(career).groupBy("role").agg(
        F.count(F.lit(1)).alias("players"), F.sum("relative").alias("total")
    )
    hundredths = F.expr(
        "CASE WHEN total < 0 THEN -1 ELSE 1 END * ((200 * abs(total) + players) div (2 * players))"
    )
    return sums.select("role", "players", (hundredths / F.lit(100)).cast("double").alias("average"))


def average_values(career: DataFrame) -> dict[str, Column]:
    """The average player's three values as scalar subqueries (no join, no driver round trip)."""
    avg = average_player(career)
    return {r: avg.where(F.col("role") == r).select("average").scalar() for r in ROLES}


def _lookup(profile: DataFrame, names: DataFrame, name_col: str, suffix: str, defaults: ProfileDefaults) -> DataFrame:
    renamed = profile.select(
        F.col("player").alias(name_col), *[F.col(r).alias(f"{r}{suffix}") for r in ROLES]
    )
    joined = names.join(renamed, name_col, "left")
    return joined.withColumns(
        {
            f"{r}{suffix}": F.coalesce(F.col(f"{r}{suffix}"), F.lit(getattr(defaults, r))).cast("double")
            for r in ROLES
        }
    )


def player_comparison(
    career: DataFrame, pairs: DataFrame, defaults: ProfileDefaults = ProfileDefaults()
) -> DataFrame:
    """Profiles of each (player1, player2) pair side by side; ``Average`` as player2 is the average player."""
    profile = player_profile(career, defaults)
    first = _lookup(profile, pairs.select("player1", "player2"), "player1", "1", defaults)
    both = _lookup(profile, first, "player2", "2", defaults)
    avg = average_values(career)
    is_avg = F.col("player2") == F.lit(AVERAGE_PLAYER)
    return both.select(
        "player1",
        "player2",
        *[F.col(f"{r}1") for r in ROLES],
        *[F.when(is_avg, avg[r]).otherwise(F.col(f"{r}2")).alias(f"{r}2") for r in ROLES],
    )


def requested_profiles(
    career: DataFrame, names: DataFrame, defaults: ProfileDefaults = ProfileDefaults()
) -> DataFrame:
    """Values for (request_id, player) rows: profile, defaults, or the average for ``Average``."""
    profile = player_profile(career, defaults)
    looked = _lookup(profile, names, "player", "", defaults)
    avg = average_values(career)
    is_avg = F.col("player") == F.lit(AVERAGE_PLAYER)
    return looked.select(
        "request_id",
        "player",
        *[F.when(is_avg, avg[r]).otherwise(F.col(r)).alias(r) for r in ROLES],
    )


def player_directory(roster: DataFrame) -> DataFrame:
    """``Average`` at position 1, then every distinct name in binary order from 2."""
    names = roster.select("player").distinct()
    ranked = with_positions(names, [], [F.col("player").asc()])
    listed = ranked.select((F.col("position") + 1).cast("int").alias("position"), "player")
    first = roster.sparkSession.createDataFrame([(1, AVERAGE_PLAYER)], "position int, player string")
    return first.unionByName(listed)


def rating_maxima(season_long: DataFrame, career: DataFrame) -> DataFrame:
    """Best adjusted score per (season, role), and best raw career score per role (season null)."""
    per_season = season_long.groupBy("role", "season").agg(F.max("adjusted").alias("best"))
    overall = career.groupBy("role").agg(F.max("raw").alias("best")).select(
        "role", F.lit(None).cast("int").alias("season"), "best"
    )
    return per_season.unionByName(overall)


def player_rows(career: DataFrame, names: DataFrame) -> DataFrame:
    """Career rows of the requested names, matched as exact text."""
    wanted = names.select(F.col("name").alias("player")).distinct()
    return career.join(wanted, "player", "left_semi").select("player", "role", "raw", "rate", "adjusted")


def dedupe_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per key: exact repeats vanish and conflicting rows resolve to the highest value."""
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def leaderboard(batting: DataFrame) -> DataFrame:
    """Season batting positions by adjusted score, then strike rate, then name."""
    ranked = with_positions(
        batting.select("season", "player", "adjusted", "strike_rate"),
        ["season"],
        [F.col("adjusted").desc(), F.col("strike_rate").desc(), F.col("player").asc()],
    )
    return ranked.select("season", "position", "player", "adjusted", "strike_rate")


def combined_ratings(career: DataFrame) -> DataFrame:
    """Pair sums of relative career ratings; a role without a row counts 0."""
    wide = _pivot_roles(relative_ratings(career)).na.fill(0, list(ROLES))
    return wide.select(
        "player",
        (F.col("batting") + F.col("bowling")).alias("batting_bowling"),
        (F.col("batting") + F.col("fielding")).alias("batting_fielding"),
        (F.col("bowling") + F.col("fielding")).alias("bowling_fielding"),
    )


def fill_defaults(career: DataFrame, no_strike_rate: float = 0.0, no_economy: float = 100.0) -> DataFrame:
    """One row per batting or bowling career player, missing roles filled with defaults."""
    rows = career.where(F.col("role").isin("batting", "bowling"))
    wide = rows.groupBy("player").agg(
        F.max(F.when(F.col("role") == "batting", F.col("adjusted"))).alias("batting"),
        F.max(F.when(F.col("role") == "bowling", F.col("adjusted"))).alias("bowling"),
        F.max(F.when(F.col("role") == "batting", F.col("rate"))).alias("strike_rate"),
        F.max(F.when(F.col("role") == "bowling", F.col("rate"))).alias("economy"),
    )
    return wide.select(
        "player",
        F.coalesce("batting", F.lit(0).cast("bigint")).alias("batting"),
        F.coalesce("bowling", F.lit(0).cast("bigint")).alias("bowling"),
        F.coalesce("strike_rate", F.lit(no_strike_rate)).alias("strike_rate"),
        F.coalesce("economy", F.lit(no_economy)).alias("economy"),
    )


def season_profiles(season_long: DataFrame, defaults: ProfileDefaults = ProfileDefaults()) -> DataFrame:
    """Per (season, player): each role's season score relative to that season's best in the role.

    The score is the adjusted season score (the fielding score for
    fielding); the relative rating is trunc(100 * score / best), 0 when the
    best is 0, and a role the player has no season row in shows the profile
    default. Seasons' bests are one row per (season, role), so the join
    back to the ratings is small on one side.
    """
    best = season_long.groupBy("season", "role").agg(F.max("adjusted").alias("best"))
    relative = season_long.join(F.broadcast(best), ["season", "role"]).select(
        "season", "role", "player", truncated_ratio("adjusted", "best").alias("relative")
    )
    wide = relative.groupBy("season", "player").agg(
        *[F.max(F.when(F.col("role") == r, F.col("relative"))).alias(r) for r in ROLES]
    )
    return wide.select(
        "season",
        "player",
        *[F.coalesce(F.col(r), F.lit(getattr(defaults, r)).cast("bigint")).alias(r) for r in ROLES],
    )


def season_leaders(season_long: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` players of every season and role by adjusted score, ties broken by name.

    ``row_number() <= top`` over (season, role) lets Spark keep only the
    first ``top`` rows of each group in every task before the shuffle, so a
    group never reaches one task with more than ``top`` rows per input task.
    """
    order = Window.partitionBy("season", "role").orderBy(F.col("adjusted").desc(), F.col("player").asc())
    ranked = season_long.select(
        "season", "role", "player", "adjusted", F.row_number().over(order).cast("int").alias("position")
    )
    return ranked.where(F.col("position") <= top).select("season", "role", "position", "player", "adjusted")
