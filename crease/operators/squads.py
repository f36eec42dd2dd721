"""Greedy best-eleven selection for every season range at once.

Each stage needs only the first few candidates of one ordering: the batting
and bowling pools are the top 15, and the stages that draw on all candidates
need one more than the number already chosen. These short lists come from a
``row_number() <= k`` filter, which Spark plans as a partial top-k before
the shuffle, so a range's candidates never sit in one task. The lists of a
range (at most a few dozen rows) are collected into arrays and the six stages
run as a fold of array expressions: sort the pool, drop chosen players, take
the stage's count, append.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.config import SquadRules, Stage

CANDIDATE_VALUES = (
    "batting",
    "bowling",
    "fielding",
    "batting_bowling",
    "batting_fielding",
    "bowling_fielding",
    "strike_rate",
    "economy",
)

# Extra list read by the report of stage-3 alternatives: the first three
# batting-plus-fielding candidates after the batting stages' five picks.
ALTERNATIVES = 3


# Ends the name of an ordering that puts the lowest values first.
ASCENDING = " ascending"


def _ordering(stage: Stage) -> str:
    """The ordering whose first candidates a stage chooses from."""
    if stage.pool != "all":
        return stage.pool
    return stage.order_by + ASCENDING if stage.ascending else stage.order_by


def _ordered_value(ordering: str) -> Column:
    """What the candidates of an ordering are ranked by, highest first."""
    value = F.col(ordering.removesuffix(ASCENDING)).cast("double")
    return -value if ordering.endswith(ASCENDING) else value


def _list_sizes(rules: SquadRules) -> dict[str, int]:
    """How many ranked candidates each ordering must keep so every stage can fill."""
    sizes: dict[str, int] = {}
    taken = 0
    for stage in rules.stages:
        if stage.pool == "all":
            sizes[_ordering(stage)] = max(sizes.get(_ordering(stage), 0), taken + stage.take)
        else:
            sizes[stage.pool] = rules.pool_size
        taken += stage.take
    batting_stage_picks = sum(s.take for s in rules.stages if s.pool == "batting")
    sizes["batting_fielding"] = max(sizes.get("batting_fielding", 0), batting_stage_picks + ALTERNATIVES)
    return sizes


def ranked_lists(candidates: DataFrame, rules: SquadRules = SquadRules()) -> DataFrame:
    """(lo, hi, criterion, rank, cand) for the first k candidates of each ordering."""
    sizes = _list_sizes(rules)
    cand = F.struct("player", *CANDIDATE_VALUES)
    per_criterion = F.explode(
        F.array(*[F.struct(F.lit(c).alias("criterion"), _ordered_value(c).alias("value")) for c in sizes])
    )
    long = candidates.select("lo", "hi", cand.alias("cand"), per_criterion.alias("k"))
    w = Window.partitionBy("lo", "hi", "k.criterion").orderBy(F.col("k.value").desc(), F.col("cand.player").asc())
    limit = max(sizes.values())
    ranked = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    keep = F.lit(False)
    for criterion, k in sizes.items():
        keep = keep | ((F.col("k.criterion") == criterion) & (F.col("rank") <= k))
    return ranked.where(keep).select("lo", "hi", F.col("k.criterion").alias("criterion"), "rank", "cand")


def range_lists(ranked: DataFrame) -> DataFrame:
    """One row per range with each ordering's short list as an array in rank order."""
    return ranked.groupBy("lo", "hi").agg(
        F.array_sort(F.collect_list(F.struct("criterion", "rank", "cand"))).alias("lists")
    )


def _list_of(lists: Column, criterion: str) -> Column:
    return F.transform(F.filter(lists, lambda x: x["criterion"] == F.lit(criterion)), lambda x: x["cand"])


def _sorted(pool: Column, field: str, ascending: bool) -> Column:
    def compare(a: Column, b: Column) -> Column:
        va, vb = a[field], b[field]
        first, second = (va, vb) if ascending else (vb, va)
        return (
            F.when(first < second, F.lit(-1))
            .when(first > second, F.lit(1))
            .when(a["player"] < b["player"], F.lit(-1))
            .when(a["player"] > b["player"], F.lit(1))
            .otherwise(F.lit(0))
        )

    return F.array_sort(pool, compare)


def _without(pool: Column, chosen: Column) -> Column:
    names = F.transform(chosen, lambda c: c["player"])
    return F.filter(pool, lambda c: ~F.array_contains(names, c["player"]))


def stage_pools(lists: Column, rules: SquadRules = SquadRules()) -> list[Column]:
    """Each stage's pool in the stage's own order (independent of earlier picks)."""
    pools = []
    for stage in rules.stages:
        pool = _list_of(lists, _ordering(stage))
        if stage.pool != "all" and (stage.order_by != stage.pool or stage.ascending):
            pool = _sorted(pool, stage.order_by, stage.ascending)
        pools.append(pool)
    return pools


def select_squads(lists: DataFrame, rules: SquadRules = SquadRules()) -> DataFrame:
    """Run the stages per range as one fold; adds ``chosen`` (the squad in pick order).

    The fold's accumulator is the list chosen so far; each step appends the
    first ``take`` players of the stage's pool that are not in it yet.
    """
    pools = stage_pools(F.col("lists"), rules)
    steps = F.array(
        *[F.struct(pool.alias("pool"), F.lit(stage.take).alias("take")) for pool, stage in zip(pools, rules.stages)]
    )
    empty = F.slice(pools[0], 1, 0)
    chosen = F.aggregate(
        steps,
        empty,
        lambda acc, step: F.concat(acc, F.slice(_without(step["pool"], acc), 1, step["take"])),
    )
    return lists.withColumn("chosen", chosen)


def squads_long(selected: DataFrame) -> DataFrame:
    """(lo, hi, slot, player, nine values) from the chosen arrays, slots in pick order."""
    exploded = selected.select("lo", "hi", F.posexplode("chosen").alias("pos", "c"))
    return exploded.select(
        "lo", "hi", (F.col("pos") + 1).cast("int").alias("slot"), "c.player", *[f"c.{v}" for v in CANDIDATE_VALUES]
    )


def all_range_squads(candidates: DataFrame, rules: SquadRules = SquadRules()) -> DataFrame:
    """The greedy eleven of every (lo, hi) range of the candidate table."""
    return squads_long(select_squads(range_lists(ranked_lists(candidates, rules)), rules))


def best_squad(candidates: DataFrame, lo: int, hi: int, rules: SquadRules = SquadRules()) -> DataFrame:
    """The greedy eleven of one range; reversed bounds mean the same range."""
    first, last = min(lo, hi), max(lo, hi)
    one = candidates.where((F.col("lo") == first) & (F.col("hi") == last))
    return all_range_squads(one, rules).drop("lo", "hi")


def top_pool(candidates: DataFrame, rules: SquadRules = SquadRules()) -> DataFrame:
    """The 15 best candidates per range by batting and by bowling, with their rating."""
    ranked = ranked_lists(candidates, rules).where(
        F.col("criterion").isin("batting", "bowling") & (F.col("rank") <= rules.pool_size)
    )
    rating = F.when(F.col("criterion") == "batting", F.col("cand.batting")).otherwise(F.col("cand.bowling"))
    return ranked.select(
        "lo", "hi", "criterion", F.col("rank").cast("int").alias("rank"), F.col("cand.player").alias("player"),
        rating.alias("rating"),
    )


def rerank_pool(candidates: DataFrame, rules: SquadRules = SquadRules()) -> DataFrame:
    """Each range's batting pool by strike rate (desc) and bowling pool by economy (asc)."""
    lists = range_lists(ranked_lists(candidates, rules))
    bat = _sorted(_list_of(F.col("lists"), "batting"), "strike_rate", False)
    bowl = _sorted(_list_of(F.col("lists"), "bowling"), "economy", True)
    both = lists.select(
        "lo",
        "hi",
        F.explode(
            F.array(
                F.struct(F.lit("batting").alias("criterion"), F.transform(bat, lambda c: F.struct(c["player"].alias("player"), c["strike_rate"].alias("rate"))).alias("pool")),
                F.struct(F.lit("bowling").alias("criterion"), F.transform(bowl, lambda c: F.struct(c["player"].alias("player"), c["economy"].alias("rate"))).alias("pool")),
            )
        ).alias("p"),
    )
    out = both.select("lo", "hi", F.col("p.criterion").alias("criterion"), F.posexplode("p.pool").alias("pos", "e"))
    return out.select(
        "lo", "hi", "criterion", (F.col("pos") + 1).cast("int").alias("rank"), "e.player", "e.rate"
    )


def pick_unselected(candidates: DataFrame, rules: SquadRules = SquadRules()) -> DataFrame:
    """Per range, the first three by batting plus fielding not picked in the batting stages."""
    lists = range_lists(ranked_lists(candidates, rules))
    batting_picks = sum(s.take for s in rules.stages if s.pool == "batting")
    selected = select_squads(lists, rules)
    chosen = F.slice(F.col("chosen"), 1, batting_picks)
    pool = _list_of(F.col("lists"), "batting_fielding")
    rest = F.slice(_without(pool, chosen), 1, ALTERNATIVES)
    out = selected.select("lo", "hi", F.posexplode(rest).alias("pos", "c"))
    return out.select(
        "lo", "hi", (F.col("pos") + 1).cast("int").alias("rank"), "c.player", "c.batting_fielding"
    )


def squad_sheet(
    squads: DataFrame, batsman_slots: int = 6, no_bowling_shown: int = 2, no_economy: float = 100.0, keeper_slot: int = 0
) -> DataFrame:
    """Display sheet: role label by slot, bowling 0 shown as 2, the no-bowling economy as null.

    The player in ``keeper_slot``, if there is such a slot, is labelled as the wicket-keeper.
    """
    role = F.when(F.col("slot") == keeper_slot, F.lit("Wicket-Keeper")).when(F.col("slot") <= batsman_slots, F.lit("Batsman"))
    return squads.select(
        "lo",
        "hi",
        "slot",
        "player",
        role.otherwise(F.lit("Bowler")).alias("role"),
        "batting",
        F.when(F.col("bowling") == 0, F.lit(no_bowling_shown).cast("bigint")).otherwise(F.col("bowling")).alias("bowling"),
        "fielding",
        "strike_rate",
        F.when(F.col("economy") == F.lit(no_economy), F.lit(None).cast("double")).otherwise(F.col("economy")).alias("economy"),
    )


def squad_stability(squads: DataFrame, seasons: DataFrame) -> DataFrame:
    """How settled each range's eleven is: players it shares with the range one season shorter.

    For every range (lo, hi) with a squad and an earlier season of the
    league in [lo, hi): ``prev_hi`` is the latest such season, ``squad_size``
    the players of the (lo, hi) squad and ``carried`` how many of them were
    also picked for (lo, prev_hi). ``seasons`` is the one-row frame of the
    league's sorted season array.

    Each squad row is emitted twice, for its own range and for the range
    that extends it by the next season, so one grouping per (lo, hi, player)
    pairs the two squads without joining the squad table to itself.
    """
    listed = squads.select("lo", "hi", "player").withColumn("seasons", seasons.select("seasons").scalar())
    next_hi = F.array_min(F.filter("seasons", lambda s: s > F.col("hi")))
    sides = F.explode(
        F.array(
            F.struct(F.col("hi").alias("at"), F.lit(True).alias("own")),
            F.struct(next_hi.alias("at"), F.lit(False).alias("own")),
        )
    )
    rows = listed.select("lo", "player", "seasons", sides.alias("s")).select(
        "lo", "player", "seasons", "s.*"
    ).where(F.col("at").isNotNull())
    per_player = rows.groupBy("lo", "at", "player").agg(
        F.max("own").alias("own"), F.max(~F.col("own")).alias("before"), F.first("seasons").alias("seasons")
    )
    per_range = per_player.groupBy("lo", "at").agg(
        F.count_if(F.col("own")).alias("squad_size"),
        F.count_if(F.col("own") & F.col("before")).alias("carried"),
        F.first("seasons").alias("seasons"),
    )
    prev_hi = F.array_max(F.filter("seasons", lambda s: (s >= F.col("lo")) & (s < F.col("at"))))
    return per_range.where(F.col("squad_size") > 0).select(
        "lo", F.col("at").alias("hi"), prev_hi.alias("prev_hi"), "squad_size", "carried"
    ).where(F.col("prev_hi").isNotNull())


ROLE_COLOURS = {"Batsman": "#0092CD", "Wicket-Keeper": "#DB0033", "Bowler": "#4FC730"}
#: Grid places of slots 1 to 11, out and back.
BOARD_PLACES = (2, 3, 4, 5, 6, 1, 6, 5, 4, 3, 2)
KEEPER_SLOT = 6


def squad_board(squads: DataFrame) -> DataFrame:
    """The squad sheet laid out to be drawn: the wicket-keeper named, a colour per role, and each slot's side and place."""
    sheet = squad_sheet(squads, keeper_slot=KEEPER_SLOT)
    colour = F.create_map(*[F.lit(x) for pair in ROLE_COLOURS.items() for x in pair])[F.col("role")]
    return sheet.select(
        "lo", "hi", "slot", "player", "role", colour.alias("colour"), F.when(F.col("slot") <= KEEPER_SLOT, "a").otherwise("b").alias("side"),
        F.get(F.array(*map(F.lit, BOARD_PLACES)), F.col("slot") - 1).alias("place"), "batting", "bowling", "fielding", "strike_rate", "economy",
    )


def squad_backtest(squads: DataFrame, ratings: DataFrame, seasons: DataFrame) -> DataFrame:
    """How the squad picked from all seasons before a season did in it.

    ``squads`` are those of every range, ``ratings`` the season ratings of all
    roles, ``seasons`` the one-row frame of the sorted season array. Slots up
    to the wicket-keeper's are judged as batsmen, the others as bowlers. A
    player without a rating in the season has no score and no place.

    Places come from counting how many players reached each score, so that no
    task has to sort a whole season's players.
    """
    listed = squads.select("lo", "hi", "slot", "player").withColumn("seasons", seasons.select("seasons").scalar())
    own = listed.where(F.col("lo") == F.get("seasons", F.lit(0)))
    own = own.withColumn("season", F.array_min(F.filter("seasons", lambda s: s > F.col("hi")))).where(F.col("season").isNotNull())
    own = own.select("season", "slot", "player", F.when(F.col("slot") <= KEEPER_SLOT, "batting").otherwise("bowling").alias("role"))
    reached = ratings.where(F.col("role").isin("batting", "bowling")).groupBy("season", "role", "adjusted").agg(F.count(F.lit(1)).alias("n"))
    judged = own.join(ratings.select("season", "role", "player", "adjusted"), ["season", "role", "player"], "left")
    others = reached.select("season", "role", F.col("adjusted").alias("other"), "n")
    better = F.sum(F.when(F.col("other") > F.col("adjusted"), F.col("n")).otherwise(0))
    ranked = judged.join(others, ["season", "role"], "left").groupBy("season", "slot", "player", "role", "adjusted")
    ranked = ranked.agg(better.alias("better"), F.coalesce(F.sum("n"), F.lit(0)).alias("players"))
    return ranked.select("season", "slot", "player", "role", "adjusted", F.when(F.col("adjusted").isNotNull(), F.col("better") + 1).alias("place"), "players")
