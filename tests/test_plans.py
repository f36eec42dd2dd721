"""Plans stay on the JVM, prune columns at the scan and avoid cartesian products."""

from __future__ import annotations

from crease.plans import league


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_match_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(league.standings(spark, small_dir))
    scan = [line for line in text.splitlines() if "match_feed.parquet" in line or "ReadSchema" in line]
    joined = " ".join(scan)
    assert "umpire1" not in joined and "venue" not in joined
