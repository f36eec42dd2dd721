"""Live scores: copies count once however late they come, and restarts lose nothing."""

from __future__ import annotations

import tempfile

from crease.streaming import scores
from made_up import deliveries, rows


def test_late_copies_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="balls-")
    run = lambda **options: scores.start_live_scores(spark, f"{root}/source", f"{root}/sums", f"{root}/checkpoint", **options).awaitTermination()
    arrive = lambda *balls: deliveries(spark, *balls).coalesce(1).write.mode("append").parquet(f"{root}/source")
    four, out = dict(ball=1, batsman_runs=4), dict(ball=2, player_dismissed="Ann")
    arrive(four, four, out, dict(ball=3, extra_runs=1, wide_runs=1))
    run()
    assert rows(scores.live_scores(spark, f"{root}/sums")) == [(1, 1, "A", 5, 1, 3)]
    # copies of both balls, one that differs in a single column, an empty name and another innings
    arrive(out, four, dict(four, bowler=None), dict(ball=4, player_dismissed=""))
    arrive(four, dict(inning=2, batting_team="B", batsman_runs=6))
    run(files_per_batch=1)
    run()
    want = [(1, 1, "A", 9, 1, 5), (1, 2, "B", 6, 0, 1)]
    assert rows(scores.live_scores(spark, f"{root}/sums")) == want
    # a stop before the last batch was marked as done: it runs again and replaces its sums
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/checkpoint/commits").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    path = lambda name: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/checkpoint/commits/{name}")
    last = max(int(f.getPath().getName()) for f in fs.listStatus(path(".")) if f.getPath().getName().isdigit())
    assert fs.delete(path(last), False)
    run()
    assert rows(scores.live_scores(spark, f"{root}/sums")) == want
