"""Consecutive positions within groups that may be arbitrarily large.

A window partitioned by the group would put a whole group (a season's
players, or every player for a global list) into one task. Instead the rows
are sorted once with Spark's range partitioner, which samples the keys and
spreads a big group over many tasks, and each row's position is its offset
inside its sorted partition plus the number of group rows in earlier
partitions. Only a table of (group, partition) counts is windowed, and it
holds at most one row per partition for each group.

The sorted, numbered rows are saved with a reliable checkpoint, so both uses
of the row numbers read the same materialised data even if a task is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import checkpoint_dir

_ROW = "__row"
_PART = "__part"
_FIRST = "__first"
_BEFORE = "__before"


def with_positions(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group`` following ``order``.

    ``order`` must break every tie inside a group, so the numbering is unique.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(g).asc() for g in group] + list(order)
    numbered = (
        df.orderBy(*keys)
        .withColumn(_ROW, F.monotonically_increasing_id())
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    spans = numbered.groupBy(*group, _PART).agg(
        F.min(_ROW).alias(_FIRST), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn(_BEFORE, F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    out = numbered.join(spans, [*group, _PART], "inner")
    position = (F.col(_BEFORE) + F.col(_ROW) - F.col(_FIRST) + 1).cast("int")
    return out.withColumn(name, position).drop(_ROW, _PART, _FIRST, _BEFORE)
