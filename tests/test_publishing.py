"""Published documents: their shape, and replacing only those that changed."""

from __future__ import annotations

import json
import tempfile

from crease.operators.documents import changed_documents
from crease.plans import publishing
from made_up import deliveries, feed, rows


def parsed(documents):
    return {r["name"]: json.loads(r["document"])[r["name"]] for r in documents.collect()}


def test_republish(spark):
    table = f"{tempfile.mkdtemp(prefix='documents-')}/documents"
    balls = deliveries(spark, dict(batsman_runs=4), dict(batsman='An "n" é', bowler="Bob"))
    before = feed(spark, dict(id=1, season=2021), dict(id=2, season=2022, team1="C"))
    stored = parsed(publishing.store_documents(publishing.current_documents(before, balls), table))
    assert stored["Overall_Standings_2021"] == [{"Team": "A", "Wins": 1}]
    assert stored["Team_Vs_Team_Win_Percentage_B_VS_A"] == [{"team1": "B", "win_percent": 0.0}, {"team1": "A", "win_percent": 100.0}]
    assert [list(r) for r in stored['Player_Performance_An "n" é']] == [["Player", "batting", "bowling", "fielding"]]
    assert stored["Dream_Team_2021_2021"][0]["name"] == "Ann"

    after = feed(spark, dict(id=1, season=2021, winner="B", hour=2), dict(id=2, season=2022, team1="C", winner=None, hour=2), dict(id=3, season=2022, team1="D", winner="D"))
    changes = publishing.republish(after, balls, table)
    kinds = {r["name"]: r["change"] for r in changes.collect()}
    assert kinds["Overall_Standings_2021"] == "changed" and kinds["Team_Vs_Team_Win_Percentage_D_VS_B"] == "added"
    assert not any(name.startswith("Player") for name in kinds)
    want = rows(publishing.current_documents(after, balls))
    assert rows(publishing.stored_documents(spark, table)) == want
    publishing.apply_changes(changes, table)
    assert rows(publishing.stored_documents(spark, table)) == want


def test_removed_documents(spark):
    table = f"{tempfile.mkdtemp(prefix='documents-')}/documents"
    documents = spark.createDataFrame([("a", "1"), ("b", "2")], "name string, document string")
    stored = publishing.store_documents(documents, table)
    changes = changed_documents(stored, documents.where("name = 'b'"))
    assert rows(changes) == [("a", "removed", None)]
    changes = changes.checkpoint()
    for _ in range(2):
        publishing.apply_changes(changes, table)
        assert rows(publishing.stored_documents(spark, table)) == [("b", "2")]
