"""Season-range analyses: running totals, range scores and squad candidates.

Player-season facts are gathered into one short timeline per player (at most
one entry per season and role), so no group grows with the data. The sorted
list of seasons is a scalar subquery, and every range is generated from it
with higher-order functions: a player's row fans out to the ranges of the
league, and each range sum is a fold over the timeline entries inside it.
No cross join, no range join and no driver loop over seasons is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.config import ROLES, RangeRules
from crease.functions.scalars import truncated_ratio
from crease.operators import ratings as R
from crease.operators.balls import BOWLING_BUCKETS
from crease.operators.ranking import with_positions
from crease.operators.teams import season_ranges

HIST_FIELDS = tuple(f"r{n}" for n in BOWLING_BUCKETS) + ("wickets",)
BAT_FIELDS = ("r0", "r1", "r2", "r3", "r4", "r6")
BOWL_FIELDS = HIST_FIELDS


def facts_from_season_table(table: DataFrame) -> DataFrame:
    """(player, season, role, score, r0..r6, wickets) from a season table.

    The season score of a range is the adjusted batting or bowling score, or
    the fielding score (which the table stores as its adjusted value).
    """
    return table.select("player", "season", "role", F.col("adjusted").alias("score"), *HIST_FIELDS)


def player_timelines(facts: DataFrame) -> DataFrame:
    """One row per player with an array of season entries for each role."""
    entry = F.struct("season", "score", *HIST_FIELDS)
    return facts.groupBy("player").agg(
        *[F.collect_list(F.when(F.col("role") == r, entry)).alias(r) for r in ROLES]
    )


def _in_range(entries: Column, lo: Column, hi: Column) -> Column:
    return F.filter(entries, lambda e: e["season"].between(lo, hi))


def _total(entries: Column, field: str) -> Column:
    return F.aggregate(entries, F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(e[field], F.lit(0)))


def _upto(entries: Column, season: Column) -> Column:
    return F.filter(entries, lambda e: e["season"] <= season)


def _season_hit(role: str):
    def hit(season: Column) -> Column:
        return F.struct(season.alias("season"), F.filter(role, lambda e: e["season"] == season).alias("hit"))

    return hit


def _running_total(role: str):
    def total(season: Column) -> Column:
        return F.struct(season.alias("season"), _total(_upto(F.col(role), season), "score").alias("cumulative"))

    return total


def with_seasons(df: DataFrame, seasons: DataFrame) -> DataFrame:
    """Attach the league's sorted season array (a one-row frame) as a scalar column."""
    return df.withColumn("seasons", seasons.select("seasons").scalar())


def dense_season_ratings(timelines: DataFrame, seasons: DataFrame) -> DataFrame:
    """Every career player per role against every season; 0 and played=false when absent."""
    t = with_seasons(timelines, seasons)
    rows = []
    for role in ROLES:
        rows.append(
            t.where(F.size(role) > 0).select(
                F.lit(role).alias("role"),
                "player",
                F.explode(F.transform("seasons", _season_hit(role))).alias("d"),
            )
        )
    out = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return out.select(
        "role",
        "player",
        F.col("d.season").alias("season"),
        F.coalesce(F.get(F.col("d.hit"), 0)["score"], F.lit(0).cast("bigint")).alias("score"),
        (F.size("d.hit") > 0).alias("played"),
    )


def cumulative_ratings(timelines: DataFrame, seasons: DataFrame) -> DataFrame:
    """Running total of each career player's season scores per role, for every season."""
    t = with_seasons(timelines, seasons)
    parts = []
    for role in ROLES:
        parts.append(
            t.where(F.size(role) > 0).select(
                F.lit(role).alias("role"),
                "player",
                F.explode(F.transform("seasons", _running_total(role))).alias("c"),
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("role", "player", F.col("c.season").alias("season"), F.col("c.cumulative").alias("cumulative"))


def cumulative_wide(timelines: DataFrame, first: int, last: int) -> DataFrame:
    """Running totals with one column per year of the span, ranked by the last total.

    A year with no matches holds the previous total, since only seasons up to
    the year are summed.
    """
    years = list(range(first, last + 1))
    parts = []
    for role in ROLES:
        parts.append(
            timelines.where(F.size(role) > 0).select(
                F.lit(role).alias("role"),
                "player",
                *[_total(_upto(F.col(role), F.lit(y)), "score").alias(f"s{y}") for y in years],
            )
        )
    wide = parts[0].unionByName(parts[1]).unionByName(parts[2])
    ranked = with_positions(wide, ["role"], [F.col(f"s{last}").desc(), F.col("player").asc()])
    return ranked.select("role", "player", "position", *[f"s{y}" for y in years])


def range_frame(
    timelines: DataFrame, seasons: DataFrame, rules: RangeRules = RangeRules(), only: tuple[int, int] | None = None
) -> DataFrame:
    """One row per (lo, hi, player): role range scores, pooled histograms and rates; of one range if ``only`` names it.

    Columns: lo, hi, player; for each role ``<role>_career`` (the player has a
    career row in the role), ``<role>_score`` (range score, 0 without a row)
    and ``<role>_seasons`` (seasons with a row inside the range); pooled
    ``bat_r*`` and ``bowl_r*`` histograms, ``strike_rate`` and ``economy``.
    """
    asked = season_ranges(F.col("seasons"))
    if only:
        asked = F.filter(asked, lambda r: (r["lo"] == min(only)) & (r["hi"] == max(only)))
    t = with_seasons(timelines, seasons).withColumn("r", F.explode(asked))
    lo, hi = F.col("r.lo"), F.col("r.hi")
    spans = t.select(
        "player",
        lo.alias("lo"),
        hi.alias("hi"),
        *[(F.size(r) > 0).alias(f"{r}_career") for r in ROLES],
        *[_in_range(F.col(r), lo, hi).alias(f"{r}_in") for r in ROLES],
    )
    penalty = F.lit(rules.season_penalty) * (F.col("hi") - F.col("lo"))
    cols = {}
    for r in ROLES:
        cols[f"{r}_score"] = F.greatest(F.lit(0).cast("bigint"), _total(F.col(f"{r}_in"), "score") - penalty)
        cols[f"{r}_seasons"] = F.size(f"{r}_in")
    for c in BAT_FIELDS:
        cols[f"bat_{c}"] = _total(F.col("batting_in"), c)
    for c in BOWL_FIELDS:
        cols[f"bowl_{c}"] = _total(F.col("bowling_in"), c)
    scored = spans.withColumns(cols).drop(*[f"{r}_in" for r in ROLES])
    return scored.withColumns(
        {
            "strike_rate": F.when(F.col("batting_seasons") > 0, R.strike_rate("bat_")).otherwise(
                F.lit(rules.no_strike_rate)
            ),
            "economy": F.when(F.col("bowling_seasons") > 0, R.economy("bowl_")).otherwise(
                F.lit(rules.no_economy)
            ),
        }
    )


def range_ratings(frame: DataFrame) -> DataFrame:
    """(role, lo, hi, player, score) for players with a career row in the role."""
    parts = [
        frame.where(F.col(f"{r}_career")).select(F.lit(r).alias("role"), "lo", "hi", "player", F.col(f"{r}_score").alias("score"))
        for r in ROLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def range_best(frame: DataFrame) -> DataFrame:
    """Highest range score of each role per range, broadcast: a league has few ranges however many players it has."""
    return F.broadcast(frame.groupBy("lo", "hi").agg(*[F.max(f"{r}_score").alias(f"{r}_best") for r in ROLES]))


def merge_roles(frame: DataFrame) -> DataFrame:
    """Relative range ratings of the three roles per (lo, hi, player); 0 where a role is absent."""
    joined = frame.join(range_best(frame), ["lo", "hi"])
    return joined.select(
        "lo", "hi", "player", *[truncated_ratio(f"{r}_score", f"{r}_best").alias(r) for r in ROLES]
    )


def pooled_histograms(frame: DataFrame) -> DataFrame:
    """Batting and bowling histograms summed over each range, for players with a row in it."""
    null_long = F.lit(None).cast("bigint")
    bat = frame.where(F.col("batting_seasons") > 0).select(
        F.lit("batting").alias("role"), "lo", "hi", "player",
        *[F.col(f"bat_{c}").alias(c) if c in BAT_FIELDS else null_long.alias(c) for c in HIST_FIELDS],
    )
    bowl = frame.where(F.col("bowling_seasons") > 0).select(
        F.lit("bowling").alias("role"), "lo", "hi", "player", *[F.col(f"bowl_{c}").alias(c) for c in HIST_FIELDS]
    )
    return bat.unionByName(bowl)


def attach_rates(frame: DataFrame) -> DataFrame:
    return frame.select("lo", "hi", "player", "strike_rate", "economy")


def squad_candidates(frame: DataFrame) -> DataFrame:
    """Per (lo, hi, player): relative range ratings, their pair sums and pooled rates."""
    merged = frame.join(range_best(frame), ["lo", "hi"]).select(
        "lo",
        "hi",
        "player",
        *[truncated_ratio(f"{r}_score", f"{r}_best").alias(r) for r in ROLES],
        "strike_rate",
        "economy",
    )
    return merged.select(
        "lo",
        "hi",
        "player",
        "batting",
        "bowling",
        "fielding",
        (F.col("batting") + F.col("bowling")).alias("batting_bowling"),
        (F.col("batting") + F.col("fielding")).alias("batting_fielding"),
        (F.col("bowling") + F.col("fielding")).alias("bowling_fielding"),
        "strike_rate",
        "economy",
    )
