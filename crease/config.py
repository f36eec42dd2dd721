"""Scoring weights, display defaults and squad stages.

The values are the league's published rating rules; every operator takes
these dataclasses as parameters with these defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class BattingWeights:
    """Raw batting = base + one point per single, two and three + 8 per four + 12 per six - 1 per dot."""

    base: int = 50
    single: int = 1
    two: int = 1
    three: int = 1
    four: int = 8
    six: int = 12
    dot: int = -1
    strike_rate_bonus: int = 2


@dataclass(frozen=True)
class BowlingWeights:
    """Raw bowling = base + dots + 100 per wicket - runs conceded; economy penalty 100 per run per over."""

    base: int = 500
    dot: int = 1
    wicket: int = 100
    economy_penalty: int = 100


@dataclass(frozen=True)
class FieldingWeights:
    """Fielding = base + 20 per credited dismissal."""

    base: int = 100
    credit: int = 20


@dataclass(frozen=True)
class ProfileDefaults:
    """Ratings shown for a player with no career row in a role."""

    batting: int = 5
    bowling: int = 2
    fielding: int = 5


@dataclass(frozen=True)
class RangeRules:
    """Flat penalty per extra season in a range, and the rates of a role not played."""

    season_penalty: int = 50
    no_strike_rate: float = 0.0
    no_economy: float = 100.0


@dataclass(frozen=True)
class Stage:
    """One squad selection stage: which pool, how it is ordered, how many to take."""

    pool: str  # "batting", "bowling" or "all"
    order_by: str  # candidate column that orders the stage
    ascending: bool
    take: int


@dataclass(frozen=True)
class SquadRules:
    """The six greedy stages of the best eleven, in order."""

    pool_size: int = 15
    stages: tuple[Stage, ...] = field(
        default_factory=lambda: (
            Stage("batting", "batting", False, 4),
            Stage("batting", "strike_rate", False, 1),
            Stage("all", "batting_fielding", False, 1),
            Stage("all", "batting_bowling", False, 1),
            Stage("bowling", "bowling", False, 2),
            Stage("bowling", "economy", True, 2),
        )
    )


ROLES = ("batting", "bowling", "fielding")
AVERAGE_PLAYER = "Average"
NO_COLOUR = "#000000"
TIE_LABEL = "Tie"
