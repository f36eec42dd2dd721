"""League analytics on Spark.

Standings, team consistency, head-to-head records, season overviews, batting,
bowling and fielding ratings, player profiles and best-eleven squads for a
cricket league, computed from raw match messages and ball-by-ball events.

Every operator is a function from DataFrames to DataFrames built from
Spark's own column expressions, so one lazy plan covers every season, team,
player and season range at once.
"""

__all__ = ["config", "session"]
