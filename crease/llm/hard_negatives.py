"""Hard negatives for contrastive training: near rows of another label, but not as near as a true match.

Vectors become whole numbers and their inner products are exact. Products of
whole numbers fit single precision only while they are small, so the matrices
are multiplied modulo a few small primes, and the Chinese remainder theorem
puts the signed scores together again.

Anchors meet all rows in blocks: every pair of an anchor block and a row block
is a group of its own, of bounded size, that any executor can work on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.tables import stored

#: Vectors of a block at most, of either side.
ROWS_IN_BLOCK, ANCHORS_IN_BLOCK = 1 << 16, 1 << 14
#: Scores that a task holds at once.
SCORES_AT_ONCE = 1 << 20
#: Whole numbers up to here are exact in single precision, and so are their remainders: a quotient is never rounded
#: to the wrong whole number.
EXACT = 1 << 22
SCALE = 256


def primes_for(size: int, bound: int) -> list[int]:
    """The largest primes whose residues, multiplied over ``size`` components, stay exact, until they tell all scores
    from -bound to bound apart."""
    largest = 2 * math.isqrt(EXACT // max(1, size)) + 1
    found, product = [], 1
    for p in range(largest, 2, -1):
        if product > 2 * bound:
            break
        if all(p % q for q in range(2, math.isqrt(p) + 1)):
            found.append(p)
            product *= p
    if product <= 2 * bound:
        raise ValueError(f"vectors of {size} components are too long to be scored exactly")
    return found or [3]


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo the odd number ``p``, from -(p-1)/2 to (p-1)/2."""
    return x - p * np.rint(x / x.dtype.type(p))


def residues(whole: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The matrix of whole numbers modulo each prime, in single precision."""
    return [((whole + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products of the rows of two matrices, given by their residues."""
    total, weight = None, 1
    digits: list[np.ndarray] = []
    for k, p in enumerate(primes):
        digit = _centred(left[k] @ right[k].T, p)
        for q, known in zip(primes[:k], digits):  # take the digits known so far away and divide by their prime
            inverse = (pow(q, -1, p) + p // 2) % p - p // 2
            digit = _centred(_centred(digit - known, p) * np.float32(inverse), p)
        digits.append(digit)
        total = digit.astype(np.int64) if total is None else total + weight * digit.astype(np.int64)
        weight *= p
    return total


def _first_of_each(group: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the first ``most`` of their group; ``group`` is sorted."""
    return np.arange(len(group)) - np.searchsorted(group, group, side="left") < most


def _whole(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors scaled and rounded down, one row each; short ones end in zeros."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), size), dtype=np.int64)
    out[np.arange(size) < lengths[:, None]] = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _same_label(anchors: pa.Table, rows: pa.Table, primes: list[int], size: int, most: int) -> Iterator[list[np.ndarray]]:
    """The best rows of each anchor's own label in this block: anchor, row, score."""
    anchor_ids, row_ids = _numbers(anchors, "id"), _numbers(rows, "id")
    anchor_labels, row_labels = _numbers(anchors, "label"), _numbers(rows, "label")
    left, right = _whole(anchors.column("vector"), size), _whole(rows.column("vector"), size)
    for label in np.unique(anchor_labels):
        a, r = np.flatnonzero(anchor_labels == label), np.flatnonzero(row_labels == label)
        if not len(r):
            continue
        own = residues(right[r], primes)
        step = max(1, SCORES_AT_ONCE // len(r))
        for k in range(0, len(a), step):
            some = a[k : k + step]
            scores = exact_scores(residues(left[some], primes), own, primes)
            allowed = anchor_ids[some][:, None] != row_ids[r]
            ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
            if len(r) > most:
                allowed &= ranked >= np.partition(ranked, -most, axis=1)[:, -most][:, None]
            at, col = np.nonzero(allowed)
            order = np.lexsort((row_ids[r][col], -scores[at, col], at))
            at, col = at[order], col[order]
            best = _first_of_each(at, most)
            at, col = at[best], col[best]
            yield [anchor_ids[some][at], row_ids[r][col], scores[at, col]]


def _other_labels(anchors: pa.Table, rows: pa.Table, primes: list[int], size: int, most: int, low: int, high: int) -> Iterator[list[np.ndarray]]:
    """The best rows of other labels in this block for each anchor and positive: anchor, positive, positive score, row, score."""
    anchor_ids, row_ids = _numbers(anchors, "id"), _numbers(rows, "id")
    anchor_labels, row_labels = _numbers(anchors, "label"), _numbers(rows, "label")
    left, right = _whole(anchors.column("vector"), size), residues(_whole(rows.column("vector"), size), primes)
    lists = anchors.column("positives").combine_chunks()
    counts = lists.value_lengths().to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    shape = np.arange(counts.max()) < counts[:, None]
    ids, scores_of = np.zeros(shape.shape, np.int64), np.full(shape.shape, -1, np.int64)
    ids[shape], scores_of[shape] = flat.field("id").to_numpy(), flat.field("score").to_numpy()
    least, top = -((-low * scores_of) // 100), high * scores_of // 100  # no whole number lies between them below 0
    step = max(1, SCORES_AT_ONCE // max(1, len(row_ids)))
    for k in range(0, len(anchor_ids), step):
        some = slice(k, k + step)
        scores = exact_scores(residues(left[some], primes), right, primes)
        usable = np.where(least[some] <= top[some], least[some], np.iinfo(np.int64).max).min(axis=1)
        near = (scores >= usable[:, None]) & (scores <= top[some].max(axis=1)[:, None])
        near &= anchor_labels[some][:, None] != row_labels
        at, col = np.nonzero(near)
        found = scores[at, col]
        order = np.lexsort((row_ids[col], -found, at))
        at, col, found = at[order], col[order], found[order]
        for j in range(shape.shape[1]):
            fits = np.flatnonzero((found >= least[some][at, j]) & (found <= top[some][at, j]))
            fits = fits[_first_of_each(at[fits], most)]
            yield [anchor_ids[some][at[fits]], ids[some][at[fits], j], scores_of[some][at[fits], j], row_ids[col[fits]], found[fits]]


def _in_blocks(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], find: Callable, columns: list[str]) -> DataFrame:
    """Apply ``find`` to every block of anchors with every block of rows."""
    many_anchors, many_rows = blocks
    # int on both sides, as the sequences are: numbers of other types hash apart, and blocks would not meet
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("a", block(many_anchors)).withColumn("r", every(many_rows))
    right = rows.withColumn("r", block(many_rows)).withColumn("a", every(many_anchors))

    def met(some: pa.Table, others: pa.Table) -> pa.Table:
        parts = list(find(some, others)) if len(some) and len(others) else []
        joined = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(columns)
        return pa.table([pa.array(c, pa.int64()) for c in joined], names=columns)

    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(met, ", ".join(f"{c} long" for c in columns))


def mine(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score from ``low`` to ``high``
    percent of what the positive scores.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. A score is the inner
    product of both vectors after each component x became floor(256 * x). Positives are the rows of the anchor's label
    that score highest. Of equal scores, the smaller id comes first. Rows with a null id, label or vector, or with a
    null or infinite component or one that is no number, take no part; missing components of shorter vectors count as
    0. Ids and labels are whole numbers, and a row with the anchor's own id is never its positive. A vector whose
    product with itself passes 2**62 raises ValueError.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("anchor"))
    proper = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = usable.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & proper)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(SCALE * x.cast("double")).cast("double"), F.lit(2.0)))
    seen = usable.agg(F.count(F.lit(1)).alias("n"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("size"), F.max(square).alias("longest")).first()
    size, longest = max(1, seen["size"] or 0), seen["longest"] or 0.0
    if longest > 2.0**62:
        raise ValueError("a vector is too long for its scores to fit 64 bits")
    primes = primes_for(size, int(longest * 1.001) + 1)

    spread = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = (-(-seen["anchors"] // ANCHORS_IN_BLOCK) or 1, max(spread, -(-seen["n"] // ROWS_IN_BLOCK)))
    rows = usable.select("id", "label", "vector")
    anchors = usable.filter("anchor").select("id", "label", "vector")

    same = _in_blocks(anchors, rows, blocks, lambda a, r: _same_label(a, r, primes, size, positives), ["anchor", "id", "score"])
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    same = same.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= positives)
    same = same.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    with_positives = stored(anchors.join(same, "id"), "positives")

    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    other = _in_blocks(with_positives, rows, blocks, lambda a, r: _other_labels(a, r, primes, size, negatives, low, high), columns)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    other = other.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    return other.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
