"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written before the next one reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.llm import exact_dedup, mixing, near_dedup, packing, quality_rules
from crease.llm.subwords import tokenizer_path
from crease.llm.tables import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the limits and the rules learned from the labels."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return near_dedup.without_near_duplicates(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of sources short of their weight up to four times."""
    return mixing.mixed(docs, max_epochs=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of sequences of 1024 tokens, with their ids."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact duplicates", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
