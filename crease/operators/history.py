"""Every version of a match, with the time for which it held.

The feed sends a match again when something about it is corrected, and
sometimes without any change. A message opens a new version only if it
differs from the one before it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scalars import blank_to_null


def match_history(feed: DataFrame) -> DataFrame:
    """One row per version: the feed's columns with version, valid_from, valid_to and is_current.

    Versions count from 1 within an id. A version holds from the arrival of the
    message that opened it until the next version's; the last one's
    ``valid_to`` is null. An empty winner is read as null, and nulls equal each
    other. Messages equal in id and time are copies.
    """
    values = [c for c in feed.columns if c not in ("id", "received_at")]
    messages = feed.withColumn("winner", blank_to_null("winner")).dropDuplicates(["id", "received_at"])
    in_order = Window.partitionBy("id").orderBy("received_at")
    state = F.struct(*values)
    opened = messages.withColumn("_before", F.lag(state).over(in_order)).where(
        F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before"))
    )
    until = F.lead("received_at").over(in_order)
    return opened.select(
        "id", F.row_number().over(in_order).alias("version"), F.col("received_at").alias("valid_from"),
        until.alias("valid_to"), until.isNull().alias("is_current"), *values,
    )


def matches_as_of(history: DataFrame, moment: datetime.datetime | Column) -> DataFrame:
    """The versions that held at ``moment``: one row for each match known by then."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
