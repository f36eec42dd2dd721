"""Lasting player ids. Names and balls are made up."""

from __future__ import annotations

import tempfile

from crease.sources.registry import player_registry, register_players
from made_up import deliveries, rows


def test_ids_stay(spark):
    registry = f"{tempfile.mkdtemp(prefix='players-')}/ids"
    old = deliveries(spark, dict(batsman="Ann", bowler="Bob"), dict(batsman="Ann ", bowler=None))
    register_players(old, registry)
    first = {r["spelling"]: (r["player"], r["player_id"], r["balls"]) for r in player_registry(old, registry).collect()}
    assert first["Ann"] == ("Ann", first["Ann "][1], 1) and len({i for _, i, _ in first.values()}) == 2
    every = old.unionByName(deliveries(spark, *[dict(batsman="ANN", bowler="Abe")] * 2))
    for _ in range(2):
        register_players(every, registry)
    found = {r["spelling"]: (r["player"], r["player_id"], r["balls"]) for r in player_registry(every, registry).collect()}
    assert found["Ann"] == ("ANN", first["Ann"][1], 1) and found["Bob"][1] == first["Bob"][1]
    assert len(found) == 5 and len({i for _, i, _ in found.values()}) == 3
    assert len(rows(spark.read.parquet(registry))) == 3
