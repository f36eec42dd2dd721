"""Exact duplicates by progressive refinement, in Spark's own expressions.

Texts are equal when they are identical without white space. Groups are
refined step by step: first by length, then by a hash of the beginning, and
only rows that still share both with another row have their whole text hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import join_groups, key_filter, stored, with_possible, with_row_keys, without_rows

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text without spaces, tabs and line breaks; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with _norm, the normalised text, its _length and the hash of its beginning, _prefix."""
    rows = docs.withColumn("_norm", normalised(F.col(text)))
    rows = rows.withColumns({"_length": F.length("_norm"), "_prefix": F.xxhash64(F.substring("_norm", 1, PREFIX_CHARS))})
    return rows.withColumn("_start", F.struct("_length", "_prefix"))


def fingerprints(docs: DataFrame, text: str = "text", hash_all: bool = False) -> DataFrame:
    """``docs`` without the text, plus _n_chars (of the original text), _length, _prefix, _shared and _full.

    _shared says that another row may have the same length and beginning. Only then is _full, the SHA-256 of the
    whole normalised text, computed; ``hash_all`` asks for it as a plain digest of every other row too.
    """
    repeated = _measured(docs.select(text), text).groupBy("_length", "_prefix").count().filter("count > 1")
    survivors = key_filter(repeated.select(F.struct("_length", "_prefix").alias("_start")), "_start")
    rows = _measured(docs.withColumn("_n_chars", F.length(F.coalesce(F.col(text), F.lit("")))), text)
    marked = with_possible(rows, survivors, "_start", "_shared")
    digest = F.sha2("_norm", 256)
    return marked.withColumn("_full", digest if hash_all else F.when(F.col("_shared"), digest)).drop(text, "_norm", "_start")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", hash_all: bool = False) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept and text_sha256.

    Of equal texts the one with the most code points stays, then the smallest id (a null id last), then any one
    of the repeated rows. Null and empty texts are equal to each other. text_sha256 is null for texts that needed
    no full hash, unless ``hash_all``. An empty table gives an empty result; other columns are not looked at.
    """
    rows = fingerprints(docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")), "_text", hash_all)
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    best = F.min(F.struct((-F.col("_n_chars")).alias("n"), F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_row").alias("row")))
    keys = ["_length", "_prefix", "_full"]
    groups = rows.filter("_shared").groupBy(*keys).agg(best.alias("_best"), F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    found = join_groups(rows, groups, keys, F.col("_row"))
    single = F.col("_size").isNull()
    return found.select(
        F.col("_id").alias(id_col),
        F.when(single, F.col("_id")).otherwise(F.col("_best.id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("_best.row") == F.col("_row"))).alias("kept"),
        F.col("_full").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay when of each group of equal texts only one does; same columns."""
    rows, key = with_row_keys(docs, id_col)
    groups = duplicate_groups(rows.select(F.col(key).alias("key"), F.col(text).alias("body")), "key", "body")
    return without_rows(rows, groups.filter("not kept").select("key"), key)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of which, with a digest of every document's text."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), hash_all=True)
