"""A quality classifier: a support vector machine on indicators scaled by naive Bayes.

A text is the set of its three-byte runs, with all digits alike. Each run
weighs as much as the logarithm of its odds among good and bad texts, and a
linear hinge-loss model is fitted on these by dual coordinate descent. A
logistic curve, fitted on texts kept out of that, turns its margin into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.words import text_slices

BITS = 18
#: Labelled texts that the model is fitted on, at most; which ones depends on their ids alone.
TRAINED_ON = 12_000
#: Bytes that their runs may take together; of long texts, fewer are used.
TRAINED_BYTES = 400 << 20
ROUNDS = 12
#: Cost of an error, and what each run is taken to have been seen beforehand in either class.
COST, PRIOR = 1.0, 1.0
LIKELY = 0.7

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[48:58] = 48


def runs_of(raw: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The distinct runs of each row as numbers below 2**BITS, in no set order."""
    folded = _FOLD[raw]
    code = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:] if len(raw) > 2 else np.zeros(0, np.uint32)
    code = ((code * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int64)
    last = np.zeros(1 << BITS, dtype=np.int64)
    found = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        own = code[a : max(a, b - 2)]
        place = np.arange(len(own))
        last[own] = place
        found.append(own[last[own] == place])  # one place for each run
    return found


@dataclass(frozen=True)
class Model:
    """Weight of each run (the odds are in it), the odds themselves for the length of a text, and the curve."""

    weights: np.ndarray
    odds: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, texts: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[t].sum() / max(1e-9, np.sqrt((self.odds[t] ** 2).sum())) + self.bias for t in texts])

    def probability(self, texts: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -30, 30)))


def fit(texts: list[np.ndarray], good: np.ndarray, seed: int = 3) -> Model:
    """Fit on lists of runs and their labels; a fifth of them shapes the curve only."""
    if not len(good) or good.all() or not good.any():  # nothing to tell apart
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(1 << BITS), np.ones(1 << BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    curve, train = order[: len(texts) // 5], order[len(texts) // 5 :]
    count = lambda kind: PRIOR + np.bincount(np.concatenate([texts[k] for k in train if good[k] == kind] or [np.zeros(0, np.int64)]), minlength=1 << BITS)
    p, q = count(True), count(False)
    odds = np.log(p / p.sum() / (q / q.sum()))

    weights, bias = np.zeros(1 << BITS), 0.0
    sign = np.where(good, 1.0, -1.0)
    values = {k: odds[texts[k]] / max(1e-9, np.sqrt((odds[texts[k]] ** 2).sum())) for k in train.tolist()}
    dual = np.zeros(len(texts))
    for _ in range(ROUNDS):
        for k in rng.permutation(train).tolist():
            x, own = values[k], texts[k]
            gradient = sign[k] * (weights[own] @ x + bias) - 1
            changed = min(max(dual[k] - gradient / 2, 0.0), COST)  # x and the constant have length 1 each
            if changed != dual[k]:
                step = sign[k] * (changed - dual[k])
                weights[own] += step * x
                bias += step
                dual[k] = changed
    model = Model(weights * odds, odds, bias, 1.0, 0.0)
    margin, label = model.margins([texts[k] for k in curve]), good[curve].astype(float)
    at, design = np.array([2.0, 0.0]), np.stack([margin, np.ones(len(margin))], axis=1)
    for _ in range(30):  # Newton's method with a slight pull towards the start
        chance = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        slope = design.T @ (chance - label) + 0.1 * (at - [2.0, 0.0])
        at = at - np.linalg.solve((design * (chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    return Model(weights * odds, odds, bias, float(at[0]), float(at[1]))


def score(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """One row per row of ``docs``: id, held_out, score (0 to 1, higher: label 1 likelier) and predicted.

    Only ids for which ``held_out`` (a condition on the id) is false are learned from, and of those at most
    TRAINED_ON, or fewer if their runs could take more than TRAINED_BYTES. Null labels, ids with contradicting labels and labels without a document are left out. Null and
    empty texts have no runs and score as the model's constant says.
    """
    known = labels.filter(~held_out & F.col(label).isNotNull()).groupBy(id_col).agg(F.min(label).alias("label"), F.max(label).alias("most"))
    known = known.filter("label = most").orderBy(F.xxhash64(id_col), id_col).limit(TRAINED_ON).select(F.col(id_col).alias("id"), "label")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    # a run takes four bytes, and no text has more than 2**BITS different ones
    size = F.least(4 * F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), F.lit(4 << BITS))
    sizes = rows.select("id", size.alias("size")).join(F.broadcast(known), "id").groupBy("id", "label").agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.orderBy(F.xxhash64("id"), "id"))  # over one small row for each of these ids
    known = sizes.withColumn("so_far", so_far).filter(F.col("so_far") <= TRAINED_BYTES).select("id", "label")

    def indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, bounds in text_slices(batch.column(1)):
                texts = [t.astype(np.int32).tobytes() for t in runs_of(raw, bounds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(texts, pa.binary())], names=["label", "runs"])

    sample = rows.join(F.broadcast(known), "id").select(F.col("label").cast("int").alias("label"), "text")
    found = sample.mapInArrow(indicators, "label int, runs binary").toArrow()
    texts = [np.frombuffer(x.as_buffer(), np.int32) for x in found["runs"]]
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, found["label"].to_numpy() == 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, bounds in text_slices(batch.column(1)):
                values = model.value.probability(runs_of(raw, bounds))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(values)), pa.array(values)], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    result = rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
    return result.select(id_col, held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good one; a quarter of the ids is never learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    return score(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"), held_out)
