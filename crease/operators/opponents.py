"""Runs per ball of batsmen and bowlers, allowing for whom they faced.

Every ball is explained by the mean, what its batsman adds and what its bowler
adds. These additions are the ones that leave the least squared error, with a
penalty that draws players with few balls towards the mean. They solve one
linear equation per player, which holds only the opponents that the player
met. Conjugate gradients solve them: every step sends one number per player to
the table of meetings, which stays where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import checkpoint_dir

#: Balls at the mean that every player is taken to have had besides their own.
PENALTY = 100.0
PLAYER = ["role", "player"]


def meetings(balls: DataFrame) -> DataFrame:
    """Balls and runs of every player against each opponent, once from either side. Names are taken as they are."""
    faced = balls.where(F.col("batsman").isNotNull() & F.col("bowler").isNotNull()).groupBy("batsman", "bowler").agg(
        F.count(F.lit(1)).alias("balls"), F.sum("batsman_runs").alias("runs")
    )
    side = lambda role, player, opponent: F.struct(F.lit(role).alias("role"), F.col(player).alias("player"), F.col(opponent).alias("opponent"))
    sides = F.explode(F.array(side("batting", "batsman", "bowler"), side("bowling", "bowler", "batsman")))
    return faced.select(sides.alias("s"), "balls", "runs").select("s.*", "balls", "runs")


def opponent_adjusted(balls: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-5) -> DataFrame:
    """Every player by role with their balls, plain runs per ball, and those to expect against an average opponent.

    ``adjusted`` is at most ``tolerance`` times the mean away from the exact solution. Without balls, no rows.
    """
    checkpoint_dir(balls.sparkSession)
    met = meetings(balls).repartition(*PLAYER).checkpoint()  # a player's meetings together, so that a step adds them up in place
    players = met.groupBy(*PLAYER).agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs"))
    mean = met.where("role = 'batting'").agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0

    # own: weight of a player's own addition in their equation; missing: what the equation still lacks
    now = players.select(*PLAYER, "balls", "runs", (F.col("balls") + penalty).alias("own"), F.lit(0.0).alias("added"), (F.col("runs") - mean * F.col("balls")).alias("missing"))
    now = now.withColumn("step", F.col("missing") / F.col("own"))
    opposite = F.when(F.col("role") == "batting", "bowling").otherwise("batting")
    total = lambda a, b, by=F.lit(1.0): F.sum(F.col(a) * F.col(b) / by)
    while True:
        sent = now.select(opposite.alias("role"), F.col("player").alias("opponent"), "step")
        received = met.join(F.broadcast(sent), ["role", "opponent"]).groupBy(*PLAYER).agg(F.sum(F.col("balls") * F.col("step")).alias("received"))
        now = now.join(received, PLAYER).withColumn("change", F.col("own") * F.col("step") + F.col("received")).drop("received").checkpoint()
        sums = now.agg(
            total("missing", "missing"), total("step", "change"), total("missing", "missing", F.col("own")),
            total("missing", "change", F.col("own")), total("change", "change", F.col("own")),
        ).first()
        # no addition can be wrong by more than the length of what is missing over the penalty
        if not sums[0] or sums[0] ** 0.5 <= tolerance * mean * penalty:
            break
        _, bend, fit, mixed, changed = sums
        length = fit / bend
        turn = (fit - 2 * length * mixed + length * length * changed) / fit
        now = now.withColumns({"added": F.col("added") + length * F.col("step"), "missing": F.col("missing") - length * F.col("change")})
        now = now.withColumn("step", F.col("missing") / F.col("own") + turn * F.col("step")).drop("change")
    return now.select(*PLAYER, "balls", (F.col("runs") / F.col("balls")).alias("plain"), (mean + F.col("added")).alias("adjusted"))
