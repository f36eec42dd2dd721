"""Live standings: corrections withdraw wins, restarts never double count."""

from __future__ import annotations

import datetime
import tempfile

from crease.sources.feeds import MATCH_FEED_SCHEMA
from crease.streaming import standings as live

T0 = datetime.datetime(2022, 4, 1)


def messages(spark, rows):
    return spark.createDataFrame(
        [(mid, season, None, "2022-04-01", "A", "B", "A", "bat", "normal", 0, winner, 0, 0, None, "G", "U1", "U2",
          None, T0 + datetime.timedelta(hours=h)) for mid, season, winner, h in rows],
        MATCH_FEED_SCHEMA,
    )


def test_corrections_and_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = f"{root}/src", f"{root}/results", f"{root}/ckpt"
    messages(spark, [(1, 2022, "A", 0), (2, 2022, "B", 1), (3, 2021, "A", 2)]).coalesce(1).write.parquet(src)
    live.start_live_standings(spark, src, out, ckpt).awaitTermination()
    # A late correction of an old season, a repeat, and a stale message that must change nothing.
    messages(spark, [(3, 2021, "B", 30), (2, 2022, "B", 1), (1, 2022, "", 40), (2, 2022, "A", 0)]) \
        .coalesce(1).write.mode("append").parquet(src)
    live.start_live_standings(spark, src, out, ckpt, files_per_batch=1).awaitTermination()
    live.start_live_standings(spark, src, out, ckpt).awaitTermination()
    standings = lambda: {(r["season"], r["team"]): (r["wins"], r["position"]) for r in live.live_standings(spark, out).collect()}
    assert standings() == {(2022, "B"): (1, 1), (2021, "B"): (1, 1)}
    # A batch that was stored before a stop and is stored again on resume.
    spark.read.parquet(out).coalesce(1).write.parquet(f"{root}/again")
    spark.read.parquet(f"{root}/again").write.mode("append").parquet(out)
    assert standings() == {(2022, "B"): (1, 1), (2021, "B"): (1, 1)}
