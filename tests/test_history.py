"""Versions of matches and the state at any moment."""

from __future__ import annotations

import datetime

from crease.operators.history import match_history, matches_as_of
from made_up import T0, feed


def at(hour):
    return T0 + datetime.timedelta(hours=hour)


def test_versions(spark):
    messages = feed(
        spark, dict(id=1, winner="A"), dict(id=1, winner="A"), dict(id=1, winner="A", hour=1), dict(id=1, winner="", hour=2), dict(id=1, winner=None, hour=3),
        dict(id=1, winner="A", hour=5), dict(id=1, winner="A", umpire3="W", hour=6), dict(id=2, winner="B", hour=4),
    )
    history = match_history(messages).cache()
    found = [tuple(r) for r in history.orderBy("id", "version").select("id", "version", "valid_from", "valid_to", "is_current", "winner", "umpire3").collect()]
    assert found == [
        (1, 1, at(0), at(2), False, "A", None), (1, 2, at(2), at(5), False, None, None), (1, 3, at(5), at(6), False, "A", None),
        (1, 4, at(6), None, True, "A", "W"), (2, 1, at(4), None, True, "B", None),
    ]
    held = lambda hour: {r["id"]: r["version"] for r in matches_as_of(history, at(hour)).collect()}
    assert [held(h) for h in (-1, 0, 2, 4, 9)] == [{}, {1: 1}, {1: 2}, {1: 2, 2: 1}, {1: 4, 2: 1}]
    assert match_history(messages.where("false")).count() == 0
