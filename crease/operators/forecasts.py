"""How likely each side of a match is to win, learned from earlier seasons.

Every feature is a difference between the two sides, known before the first
ball: how often each side won in earlier seasons, lately and over all years,
by how many runs an over it outscored its opponents, how it fared against this
one, and who won the toss. A logistic model without a constant weighs them, so
swapping the sides turns a probability p into 1 - p.

A chase is rated after each of its overs by a second logistic model, from the
runs still needed, the overs left and the wickets lost.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.scorecards import innings_progress
from crease.session import checkpoint_dir

#: Matches that a side is taken to have played with even results before its first one.
PRIOR_MATCHES = 10
FEATURES = ["all_years", "last_season", "run_rate", "meetings", "toss", "toss_batting"]
#: Overs of a full innings.
OVERS = 20


def side_seasons(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Per team and season it played in: its record in all earlier seasons, in the one before, and its run margin."""
    sides = F.explode(F.array(F.col("team1"), F.col("team2"))).alias("team")
    own = matches.select("season", "winner", sides).groupBy("season", "team").agg(
        F.count("winner").alias("decided"), F.count_if(F.col("winner") == F.col("team")).alias("won")
    )
    part = lambda team, sign: F.struct(F.col(team).alias("team"), (sign * F.col("total_runs")).alias("runs"))
    runs = balls.select("season", F.explode(F.array(part("batting_team", 1), part("bowling_team", -1))).alias("s"))
    runs = runs.groupBy("season", "s.team").agg(F.sum("s.runs").alias("margin"), F.count(F.lit(1)).alias("balls"))
    record = own.join(runs, ["season", "team"], "left").fillna(0, ["margin", "balls"])
    years = Window.partitionBy("team").orderBy("season")
    earlier = years.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0))
    share = lambda won, decided: (won + PRIOR_MATCHES / 2) / (decided + PRIOR_MATCHES)
    last = lambda name: F.coalesce(F.lag(name).over(years), F.lit(0))
    return record.select(
        "season", "team", share(before("won"), before("decided")).alias("all_years"), share(last("won"), last("decided")).alias("last_season"),
        (6 * before("margin") / (before("balls") + 240 * PRIOR_MATCHES)).alias("run_rate"),
    )


def meeting_balance(matches: DataFrame) -> DataFrame:
    """Per pair of teams and season they met in: what part of their earlier decided meetings the first team won, less a half."""
    first, second = F.least("team1", "team2"), F.greatest("team1", "team2")
    met = matches.select("season", first.alias("a"), second.alias("b"), "winner").groupBy("a", "b", "season").agg(
        F.count("winner").alias("n"), F.count_if(F.col("winner") == F.col("a")).alias("won")
    )
    earlier = Window.partitionBy("a", "b").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    n, won = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "won"))
    return met.select("a", "b", "season", ((won + PRIOR_MATCHES / 2) / (n + PRIOR_MATCHES) - 0.5).alias("balance"))


def match_features(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Every match with the features of FEATURES, each from ``team1``'s side and each its own negative from the other."""
    record = side_seasons(matches, balls)
    known = ["all_years", "last_season", "run_rate"]
    side = lambda team, mark: record.select("season", F.col("team").alias(team), *[F.col(c).alias(f"{c}{mark}") for c in known])
    both = matches.join(side("team1", 1), ["season", "team1"]).join(side("team2", 2), ["season", "team2"])
    both = both.withColumns({"a": F.least("team1", "team2"), "b": F.greatest("team1", "team2")}).join(meeting_balance(matches), ["a", "b", "season"])
    toss = F.when(F.col("toss_winner") == F.col("team1"), 1.0).when(F.col("toss_winner") == F.col("team2"), -1.0).otherwise(0.0)
    batting = F.when(F.col("toss_decision") == "bat", toss).otherwise(0.0)
    return both.select(
        "id", "season", "team1", "team2", "winner", *[(F.col(f"{c}1") - F.col(f"{c}2")).alias(c) for c in known],
        F.when(F.col("team1") == F.col("a"), F.col("balance")).otherwise(-F.col("balance")).alias("meetings"), toss.alias("toss"), batting.alias("toss_batting"),
    )


def chance(model: LogisticRegressionModel, features: list[str]) -> Column:
    """The probability that a fitted model gives, from its weights alone.

    A model with its training summary holds on to the session, which can't always be sent to tasks.
    """
    weighed = [F.lit(float(weight)) * F.col(name) for weight, name in zip(model.coefficients, features)]
    return 1 / (1 + F.exp(-sum(weighed, F.lit(float(model.intercept)))))


def predict_winners(matches: DataFrame, balls: DataFrame, season: int | None = None) -> DataFrame:
    """Each match of ``season`` (the latest, if not given) with ``p_team1``, the probability that team1 wins.

    Learned from the decided matches of earlier seasons; without any, every
    probability is 0.5. A side that never played before counts as an average one.
    """
    season = season if season is not None else matches.agg(F.max("season")).first()[0]
    checkpoint_dir(matches.sparkSession)  # one small row per match, read by every step of the fit
    features = match_features(matches, balls).checkpoint()
    decided = features.where((F.col("season") < season) & F.col("winner").isin(F.col("team1"), F.col("team2")))
    # each match is shown from both sides, so that neither place has an advantage
    shown = decided.withColumn("sign", F.explode(F.array(F.lit(1.0), F.lit(-1.0))))
    shown = shown.select(*[(F.col("sign") * F.col(c)).alias(c) for c in FEATURES], ((F.col("winner") == F.col("team1")) == (F.col("sign") > 0)).cast("double").alias("label"))
    asked = features.where(F.col("season") == season)
    if decided.isEmpty():
        return asked.select("id", "team1", "team2", F.lit(0.5).alias("p_team1"))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(fitIntercept=False, regParam=0.01, maxIter=50).fit(vector.transform(shown))
    return asked.select("id", "team1", "team2", chance(model, FEATURES).alias("p_team1"))


def chase_states(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Every over of every chase with the runs still needed at its end, and whether the chase succeeded in the end."""
    overs = innings_progress(balls.where(F.col("inning") <= 2)).where(F.col("needed").isNotNull())
    chase = Window.partitionBy("match_id")
    states = overs.withColumn("success", F.min("needed").over(chase) == 0)
    return states.join(matches.select(F.col("id").alias("match_id"), "season"), "match_id").select(
        "season", "match_id", "over", "needed", F.col("wickets_so_far").alias("wickets"), "success"
    )


def chase_features() -> dict[str, Column]:
    """What a chase is judged by: runs needed, on a plain and a bent scale, each also by the overs left; and wickets."""
    left = F.greatest(F.lit(OVERS) - F.col("over"), F.lit(0)) / OVERS
    runs, bent = F.col("needed") / 100, F.log1p(F.col("needed"))
    return {
        "left": left, "left_squared": left * left, "runs": runs, "runs_left": runs * left, "runs_squared": runs * runs, "bent": bent, "bent_left": bent * left,
        "rate": F.col("needed") / (OVERS * left + 1) / 10, "wickets": F.col("wickets") / 10, "wickets_left": F.col("wickets") / 10 * left,
    }


def predict_chases(matches: DataFrame, balls: DataFrame, season: int | None = None) -> DataFrame:
    """Every over of the chases of ``season`` (the latest, if not given) with ``p_success``, the chance that the chase succeeds.

    Learned from the overs of earlier seasons' chases. If those all ended
    alike, or there are none, every chance is their share of successes, with
    one success and one failure added. A chase that needs no more runs has
    succeeded.
    """
    season = season if season is not None else matches.agg(F.max("season")).first()[0]
    features = chase_features()
    checkpoint_dir(matches.sparkSession)  # one small row per over, read by every step of the fit
    states = chase_states(matches, balls).checkpoint().withColumns({f"f_{name}": value for name, value in features.items()})
    past = states.where((F.col("season") < season) & (F.col("needed") > 0)).withColumn("label", F.col("success").cast("double"))
    asked = states.where(F.col("season") == season).drop("success")
    n, won = past.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < won < n:
        inputs = [f"f_{name}" for name in features]
        vector = VectorAssembler(inputCols=inputs, outputCol="features")
        succeeds = chance(LogisticRegression(regParam=1e-4, maxIter=40).fit(vector.transform(past)), inputs)
    else:
        succeeds = F.lit((won + 1) / (n + 2))
    return asked.select("match_id", "over", "needed", F.when(F.col("needed") == 0, 1.0).otherwise(succeeds).alias("p_success"))
