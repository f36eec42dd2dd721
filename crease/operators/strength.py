"""Team strength from who beat whom, so that sides that never met can be compared.

Strength flows from every beaten side to those that beat it, in proportion to
their wins over it. A team is strong if it beat strong teams that rarely
lose. A part of all strength is shared out evenly, so every team has some; a
side without a defeat passes its strength on to everyone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import checkpoint_dir

FLOW = 0.85
#: Steps in a round; between rounds, strengths are scaled and their change is measured.
STEPS = 5


def defeats(matches: DataFrame) -> DataFrame:
    """How often each team lost to each other team: loser, winner, defeats."""
    lost = F.when(F.col("winner") == F.col("team1"), F.col("team2")).when(F.col("winner") == F.col("team2"), F.col("team1"))
    pairs = matches.select(lost.alias("loser"), "winner").where(F.col("loser") != F.col("winner"))
    return pairs.groupBy("loser", "winner").agg(F.count(F.lit(1)).alias("defeats"))


def team_strength(matches: DataFrame, flow: float = FLOW, tolerance: float = 1e-7) -> DataFrame:
    """Every team with its wins, defeats and strength; strengths are positive and sum to 1.

    Strengths are passed on until none can be further from its final value than
    ``tolerance``, as a part of itself. Each step sends one number per pair of
    teams that met; the frames between are checkpointed, as the plan would
    grow with every step.
    """
    spark = matches.sparkSession
    checkpoint_dir(spark)
    lost = defeats(matches).checkpoint()
    names = matches.select(F.explode(F.array("team1", "team2")).alias("team")).distinct()
    count = lambda by, name: lost.groupBy(F.col(by).alias("team")).agg(F.sum("defeats").alias(name))
    teams = names.join(count("winner", "wins"), "team", "left").join(count("loser", "defeats"), "team", "left")
    teams = teams.fillna(0, ["wins", "defeats"]).checkpoint()
    n = teams.count()
    shares = lost.join(teams.select(F.col("team").alias("loser"), F.col("defeats").alias("all")), "loser")
    shares = shares.select("loser", F.col("winner").alias("team"), (F.col("defeats") / F.col("all")).alias("share")).checkpoint()

    # Strength that unbeaten sides share out raises everyone's alike, so each round leaves it out and then scales all
    # strengths to what must flow: their sum less what beaten sides passed on is the number of teams.
    now = teams.withColumn("strength", F.lit(1 / (1 - flow)))
    kept = F.sum(F.when(F.col("defeats") == 0, F.col("strength")).otherwise((1 - flow) * F.col("strength")))
    while n:
        before = now
        for _ in range(STEPS):
            won = shares.join(now.select(F.col("team").alias("loser"), "strength"), "loser")
            won = won.groupBy("team").agg(F.sum(F.col("strength") * F.col("share")).alias("won"))
            now = teams.join(won, "team", "left").withColumn("strength", 1 + flow * F.coalesce("won", F.lit(0.0))).drop("won")
        now = now.checkpoint()
        now = now.withColumn("strength", F.col("strength") * (n / now.agg(kept).first()[0]))
        moved = now.join(before.select("team", F.col("strength").alias("old")), "team").agg(F.sum(F.abs(F.col("strength") - F.col("old")))).first()[0]
        # each round leaves at most the part ``flow`` of the error, so this bounds all that is still to come
        if moved * flow / (1 - flow) <= tolerance:
            break
    total = now.agg(F.sum("strength")).first()[0]
    return now.select("team", "wins", "defeats", (F.col("strength") / (total or 1.0)).alias("strength"))
