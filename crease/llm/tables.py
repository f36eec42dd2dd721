"""Intermediate tables in the shared checkpoint folder, and joins that spread hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.session import fresh_dir

#: Parts into which the rows of one key are dealt before they meet the row of their group.
SALTS = 32
#: Size of a filter of keys in bits: 1 MB, whatever the input.
FILTER_BITS = 1 << 23
#: Rows handed to a Python worker at once, in bytes. Both sides hold a batch or two of each task, so long texts would fill memory.
BATCH_BYTES = 1 << 22
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet where every executor can read it, and read it back.

    Later steps start from the written rows, so a lost executor costs no more than its own tasks.
    Python workers get their rows in batches of BATCH_BYTES, unless the session names a size of its own.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    chosen = spark.conf.get(_BATCH_LIMIT, None)
    if chosen is None:
        spark.conf.set(_BATCH_LIMIT, str(BATCH_BYTES))  # read when the write is planned
    try:
        df.write.options(**options).parquet(path)
    finally:
        if chosen is None:
            spark.conf.unset(_BATCH_LIMIT)
    return spark.read.schema(df.schema).parquet(path)


def with_row_ids(docs: DataFrame, name: str = "rows") -> tuple[DataFrame, str]:
    """A stored copy of ``docs`` with a unique number for each row, and that column's name.

    Ids of documents can be null or repeat; these numbers do not, and stay the same however often the copy is read.
    """
    column = free_name(docs, "row")
    return stored(docs.withColumn(column, F.monotonically_increasing_id()), name), column


def with_row_keys(docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells its rows apart, and that column's name. Keys sort by id, null ids last.

    A unique id is its row's key, so the table need not be copied. Only rows whose id is null or (perhaps) repeated
    are stored with a number each. ``docs`` is read several times and must give the same rows each time.
    """
    key, odd = free_name(docs, "key"), free_name(docs, "odd")
    repeated = docs.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1 or id is null")
    marked = with_possible(docs, stored(key_filter(repeated, "id"), "repeated-ids"), id_col, odd)
    of = lambda number: F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), number.cast("long").alias("number"))
    plain = marked.filter(~F.col(odd)).withColumn(key, of(F.lit(-1)))
    numbered = stored(marked.filter(odd).withColumn(key, of(F.monotonically_increasing_id())), "repeated-rows")
    return plain.unionByName(numbered).drop(odd), key


def without_rows(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` but for those whose ``key``, unique in ``rows``, is in the first column of ``dropped``; without that key.

    Most rows that stay are told by a bitmap and never shuffled; only the others meet ``dropped`` itself.
    """
    asked = free_name(rows, "asked")
    dropped = stored(dropped.toDF(key), "dropped")
    marked = with_possible(rows, stored(key_filter(dropped, key), "dropped-filter"), key, asked)
    unsure = marked.filter(asked).join(dropped, key, "left_anti")
    return marked.filter(~F.col(asked)).unionByName(unsure).drop(asked, key)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """A bitmap of the values in column ``key``: 1 MB at most, however many there are, so it can always be broadcast."""
    slots = keys.select(_slot(F.col(key)).alias("slot"))
    return slots.groupBy(F.expr("bitmap_bucket_number(slot)").alias("_bucket")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("_bits"))


def with_possible(rows: DataFrame, found: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with ``name``: false if ``key`` is surely not among those of a ``key_filter``, without a shuffle of rows.

    Two keys can share a bit, and more do the more keys there are: true means that a look is worthwhile.
    """
    slot, bucket, bit, bits, byte = own = [free_name(rows, c) for c in ("_slot", "_bucket", "_bit", "_bits", "_byte")]
    placed = rows.withColumn(slot, _slot(F.col(key))).withColumns({bucket: F.bitmap_bucket_number(slot), bit: F.bitmap_bit_position(slot).cast("int")})
    marked = placed.join(F.broadcast(found.toDF(bucket, bits)), bucket, "left")
    value = F.conv(F.hex(F.expr(f"substring({bits}, {bit} div 8 + 1, 1)")), 16, 10).cast("int")
    marked = marked.withColumn(byte, F.coalesce(value, F.lit(0))).withColumn(name, F.expr(f"shiftright({byte}, {bit} % 8) & 1 = 1"))
    return marked.drop(*own)


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], spread_by: Column) -> DataFrame:
    """Left-join one row per group to ``rows``, with each group's rows dealt over many tasks.

    ``groups`` repeats once per part, so pass only the groups that matter, not one for every single row.
    """
    salted = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, [*keys, "_salt"], "left").drop("_salt")
