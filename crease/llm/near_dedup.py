"""Near-duplicates by b-bit MinHash over word shingles, confirmed on the full shingle sets.

A document is the set of its distinct five-word runs. 125 minima of that set
make 25 band keys of five minima each: documents that agree on a key are
candidates. The lowest two bits of each minimum are packed into a signature,
and the share of equal bit pairs, corrected for those equal by chance,
estimates the similarity of two candidates. Those that can reach the threshold
are compared on their full sets. Two documents at similarity 0.8 agree on no
key with a probability of 5 in 100,000, at 0.85 of 5 in 10 million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.components import components
from crease.llm.tables import join_groups, key_filter, stored, with_possible, with_row_ids, with_row_keys, without_rows
from crease.llm.words import mix, shingle_hashes, text_slices, word_bounds, word_hashes

WORDS = 5
BANDS, ROWS = 25, 5
MINIMA = BANDS * ROWS
#: Standard deviations by which the estimate may lie below the threshold.
MARGIN = 5
#: Shingles that one task compares at once; larger groups are compared block by block.
BLOCK = 3_000_000

_FACTORS = np.random.default_rng(7).integers(0, 1 << 62, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PAIRS = np.uint64(0x5555555555555555)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (rows x BANDS) and packed two-bit minima (rows x 4 words) of sets, none of them empty."""
    flat = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])[:-1]
    minima = np.stack([np.minimum.reduceat(flat * f, starts) for f in _FACTORS], axis=1)
    keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys + minima[:, k::ROWS])
    low = np.zeros((len(sets), 128), dtype=np.uint64)
    low[:, :MINIMA] = mix(minima) & np.uint64(3)
    packed = (low.reshape(-1, 4, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(axis=2, dtype=np.uint64)
    return keys, packed


def estimated(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one signature to others from the bit pairs that differ; a quarter of unlike minima agree by chance."""
    unlike = one ^ others
    differ = np.bitwise_count((unlike | (unlike >> np.uint64(1))) & _PAIRS).sum(axis=1)
    return 1 - differ / MINIMA / 0.75


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle count, a hash of the set, band keys and signature of each row."""
    for batch in batches:
        for first, raw, rows in text_slices(batch.column(1)):
            begin, end, bounds = word_bounds(raw, rows)
            sets = shingle_hashes(word_hashes(raw, begin, end), bounds, WORDS)
            full = [k for k, s in enumerate(sets) if len(s)]
            keys, packed = signatures([sets[k] for k in full]) if full else (np.zeros((0, BANDS), np.uint64), np.zeros((0, 4), np.uint64))
            at = iter(range(len(full)))
            place = [next(at) if len(s) else None for s in sets]
            lists = lambda m: pa.array([None if k is None else m[k].view(np.int64) for k in place], pa.list_(pa.int64()))
            total = np.array([np.add.reduce(mix(s)) if len(s) else 0 for s in sets], dtype=np.uint64).view(np.int64)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), sizes, pa.array(total), lists(keys), lists(packed)], names=["row", "n_shingles", "set_hash", "keys", "signature"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full sets, as bytes, of the rows that have candidates."""
    for batch in batches:
        for first, raw, rows in text_slices(batch.column(1)):
            begin, end, bounds = word_bounds(raw, rows)
            sets = [s.tobytes() for s in shingle_hashes(word_hashes(raw, begin, end), bounds, WORDS)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())], names=["row", "shingles"])


def _linked(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect a group's documents as all their links would: at most one fewer than documents.

    Documents already connected are not compared again. ``side`` 1 and 2 compare with each other only, 0 with all.
    """
    n = len(group)
    sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    places = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    held = np.zeros(sizes.sum(), dtype=bool)  # the shingles of the document in hand
    signature = np.stack(group["signature"].to_list()).astype(np.int64).view(np.uint64)
    label, side, rows = group["known"].to_numpy().copy(), group["side"].to_numpy(), group["row"].to_numpy()
    least = percent / 100
    floor = least - MARGIN * np.sqrt((0.25 + 0.75 * least) * 0.75 * (1 - least) / MINIMA) / 0.75
    found = []
    for i in range(n - 1):
        later = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
        later = later[(side[later] != side[i]) | (side[i] == 0)]
        small, large = np.minimum(sizes[later], sizes[i]), np.maximum(sizes[later], sizes[i])
        later = later[100 * small >= percent * large]
        if len(later):
            guess = estimated(signature[i], signature[later])
            order = np.argsort(-guess, kind="stable")
            later = later[order][guess[order] >= floor]
        held[places[i]] = True
        for j in later.tolist():
            if label[j] == label[i]:
                continue
            both = int(np.count_nonzero(held[places[j]]))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                found.append((rows[i], rows[j]))
                label[label == label[j]] = label[i]
        held[places[i]] = False
    return pd.DataFrame(found, columns=["a", "b"])


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id and kept.

    Rows are linked when 100 x shared shingles >= ``percent`` x all shingles of the two; component_id is the
    smallest id that links reach, and one row of each component is kept. A text of fewer than five words is one
    shingle; null, empty and blank texts have none and link with nothing. Null ids are never the smallest unless
    alone; of rows that repeat an id, one is kept.
    """
    numbered, row = with_row_ids(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")), "texts")
    numbered = numbered.withColumnRenamed(row, "row")
    profiles = numbered.select("row", "text").mapInArrow(_profiles, "row long, n_shingles long, set_hash long, keys array<long>, signature array<long>")
    profiles = stored(profiles, "signatures")

    # rows with the same set are one class, which its first row stands for
    classes = profiles.filter("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    same = join_groups(profiles.select("row", "set_hash", "n_shingles"), classes.filter("n > 1").drop("n"), ["set_hash", "n_shingles"], F.col("row"))
    same = stored(same.select("row", "n_shingles", F.coalesce("first", "row").alias("class")), "classes")
    unique = profiles.join(same.filter("row = class").select("row"), "row", "left_semi")

    # documents with a band key in common meet in the group of the first of them
    keys = unique.select("row", F.posexplode("keys").alias("band", "key"))
    hubs = keys.groupBy("band", "key").agg(F.min("row").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    members = stored(join_groups(keys, hubs, ["band", "key"], F.col("row")).filter("hub is not null").select("hub", "row").distinct(), "candidates")
    involved = members.select("row").distinct()
    texts = with_possible(numbered.select("row", "text"), key_filter(involved, "row"), "row", "asked").filter("asked")
    sets = texts.select("row", "text").mapInArrow(_with_sets, "row long, shingles binary").join(involved, "row", "left_semi")
    sets = stored(sets.join(profiles.select("row", "signature"), "row"), "candidate-sets")

    links = _group_links(members, sets, percent)
    found = components(links.unionByName(same.filter("row != class").select(F.col("class").alias("a"), F.col("row").alias("b"))))
    labelled = same.select("row", "n_shingles").join(found.withColumnRenamed("id", "row"), "row", "left").join(numbered.select("row", "id"), "row")
    labelled = stored(labelled.select("row", "id", "n_shingles", F.coalesce("component", "row").alias("component")), "components")
    least = F.min(F.struct(F.col("id").isNull(), F.col("id").alias("id"), F.col("row").alias("row"))).alias("least")
    named = labelled.groupBy("component").agg(least, F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    result = join_groups(labelled, named, ["component"], F.col("row"))
    alone = F.col("least").isNull()
    return result.select(
        F.col("id").alias(id_col), "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("least.id")).alias("component_id"),
        (alone | (F.col("least.row") == F.col("row"))).alias("kept"),
    )


def _group_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within the candidate groups, stored.

    A group of up to BLOCK shingles is compared as a whole. A larger one is dealt into blocks: first each block by
    itself, then pairs of blocks, where only documents that are not yet connected are compared.
    """
    schema = "a long, b long"
    compare = lambda group: _linked(group, percent)
    sized = members.join(sets.withColumn("size", F.length("shingles") / 8), "row")
    blocks = sized.groupBy("hub").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    large = stored(blocks.filter("blocks > 1"), "large-groups")
    dealt = join_groups(members, large, ["hub"], F.col("row")).withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    own = dealt.join(sets, "row").withColumns({"known": F.col("row"), "side": F.lit(0)})
    links = stored(own.groupBy("hub", "block").applyInPandas(compare, schema), "links-in-blocks")
    if large.isEmpty():
        return links
    known = components(links)
    spread = dealt.filter("blocks > 1").join(known.withColumnRenamed("id", "row"), "row", "left").withColumn("known", F.coalesce("component", "row"))
    # the largest connected part of a group needs no comparison with itself: the others are held against everything
    parts = spread.groupBy("hub", "known").count().groupBy("hub").agg(F.max_by("known", F.struct("count", "known")).alias("main"))
    spread = stored(join_groups(spread, parts, ["hub"], F.col("row")).select("hub", "row", "known", "blocks", "block", "main"), "large-members")
    rest = spread.filter("known != main")
    asked = rest.withColumns({"other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "side": F.lit(1)})
    queried = rest.select("hub", F.col("block").alias("from")).distinct()
    held = spread.withColumnRenamed("block", "other").join(queried, "hub").withColumn("side", F.lit(2))
    columns = ["hub", "from", "other", "row", "known", "side"]
    pairs = asked.withColumnRenamed("block", "from").select(columns).unionByName(held.select(columns))
    across = pairs.join(sets, "row").groupBy("hub", "from", "other").applyInPandas(compare, schema)
    return links.unionByName(stored(across, "links-across-blocks"))


def without_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when one document of each component does; same columns."""
    rows, key = with_row_keys(docs, id_col)
    found = near_duplicates(rows.select(F.col(key).alias("key"), F.col(text).alias("body")), percent, "key", "body")
    return without_rows(rows, found.filter("not kept").select("key"), key)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word runs with another of the group."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
