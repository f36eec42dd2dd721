"""The answers of the analysis routes as JSON documents, and what changed between two sets of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.requests import CONSISTENCY, HEAD_TO_HEAD, PROFILE, SQUAD, STANDINGS

#: The squad columns under the names that the squad route gives them.
SQUAD_MEMBERS = {
    "player": "name", "batting": "batsmanrating", "bowling": "bowlerrating", "fielding": "fielderrating", "batting_bowling": "batsmanbowlerrating",
    "batting_fielding": "batsmanfielderrating", "bowling_fielding": "bowlerfielderrating", "strike_rate": "strikerate", "economy": "economyrate",
}


def document_name(route: str, *parts: Column) -> Column:
    """The name of a route's document for a season, a range, two teams or a player; null if a part is missing."""
    text = {
        STANDINGS: "Overall_Standings_%s", CONSISTENCY: "Performance_Consistency_%s_to_%s", HEAD_TO_HEAD: "Team_Vs_Team_Win_Percentage_%s_VS_%s",
        PROFILE: "Player_Performance_%s", SQUAD: "Dream_Team_%s_%s",
    }[route]
    return F.when(reduce(lambda a, b: a & b, [p.isNotNull() for p in parts]), F.format_string(text, *[p.cast("string") for p in parts]))


def _documents(rows: DataFrame, name: Column, order: Column, members: dict[str, str]) -> DataFrame:
    """One document per name: its records in order, under the name as the only member."""
    record = F.struct(*[F.col(column).alias(member) for column, member in members.items()])
    listed = rows.groupBy(name.alias("name")).agg(F.array_sort(F.collect_list(F.struct(order.alias("o"), record.alias("r")))).alias("rows"))
    body = F.create_map(F.col("name"), F.transform("rows", lambda x: x["r"]))
    return listed.select("name", F.to_json(body, {"ignoreNullFields": "false"}).alias("document"))


def answer_documents(standings: DataFrame, consistency: DataFrame, meetings: DataFrame, profiles: DataFrame, squads: DataFrame) -> DataFrame:
    """(name, document) of every answer that the five tables hold.

    A pair of teams has a document for each order in which they can be named,
    with the first one's record first. A document holds what one page shows:
    a season's teams, two sides, a player or an eleven.
    """
    sides = F.explode(F.array(
        F.struct(F.col("team").alias("a"), F.col("opponent").alias("b"), F.lit(0).alias("place")),
        F.struct(F.col("opponent").alias("a"), F.col("team").alias("b"), F.lit(1).alias("place")),
    ))
    both = meetings.select("team", "win_percent", sides.alias("s")).select("team", "win_percent", "s.*")
    steady = consistency.withColumn("consistency", F.round("consistency", 6))
    parts = [
        _documents(standings, document_name(STANDINGS, F.col("season")), F.col("position"), {"team": "Team", "wins": "Wins"}),
        _documents(steady, document_name(CONSISTENCY, F.col("lo"), F.col("hi")), F.col("position"), {"team": "Teams", "consistency": "Consistency"}),
        _documents(both, document_name(HEAD_TO_HEAD, F.col("a"), F.col("b")), F.col("place"), {"team": "team1", "win_percent": "win_percent"}),
        _documents(profiles, document_name(PROFILE, F.col("player")), F.lit(0), {"player": "Player", "batting": "batting", "bowling": "bowling", "fielding": "fielding"}),
        _documents(squads, document_name(SQUAD, F.col("lo"), F.col("hi")), F.col("slot"), SQUAD_MEMBERS),
    ]
    return reduce(DataFrame.unionByName, parts)


def changed_documents(stored: DataFrame, new: DataFrame) -> DataFrame:
    """(name, change, document) of every name whose document differs: added, removed (null document) or changed.

    Both sides come from ``answer_documents``, which writes equal answers as equal text.
    """
    both = stored.select("name", F.col("document").alias("old")).join(new.select("name", "document"), "name", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("document").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("document"))).select("name", change.alias("change"), "document")


def answer_demand(requests: DataFrame, published: DataFrame) -> DataFrame:
    """(name, requests, last_asked, published) of every document that the clean request log asks for.

    Re-submissions don't count, a profile request asks for a document per named
    player (the average player has none), and a request that lacks a season or
    team asks for nothing.
    """
    lo, hi, one, two = (F.col(c) for c in ("season_lo", "season_hi", "name1", "name2"))
    player = lambda name: document_name(PROFILE, F.nullif(name, F.lit("Average")))
    route = F.col("route")
    asked = (
        F.when(route == STANDINGS, F.array(document_name(STANDINGS, lo))).when(route == CONSISTENCY, F.array(document_name(CONSISTENCY, lo, hi)))
        .when(route == SQUAD, F.array(document_name(SQUAD, lo, hi))).when(route == HEAD_TO_HEAD, F.array(document_name(HEAD_TO_HEAD, one, two)))
        .when(route == PROFILE, F.array(player(one), player(two)))
    )
    names = requests.where(~F.col("resubmitted")).select("received_at", F.explode(F.array_distinct(asked)).alias("name")).where(F.col("name").isNotNull())
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("requests"), F.max("received_at").alias("last_asked"))
    there = published.select("name", F.lit(True).alias("there"))
    return counts.join(there, "name", "left").select("name", "requests", "last_asked", F.coalesce("there", F.lit(False)).alias("published"))
