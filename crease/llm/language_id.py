"""The language of a text, told by the order of its most frequent letter runs.

Every language has a profile: its most frequent runs of one to three bytes of
lower-case words, in order of frequency over all texts known to be in it. A
text has such an order too. It is taken for the language whose profile places
the text's runs nearest to where the text has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.words import text_slices

#: Runs in a profile, and the most that are compared of a text.
PROFILE_SIZE = 400
UNKNOWN = "und"
#: Runs gathered by a task before it passes their counts on.
COUNTED_AT_ONCE = 1 << 22

#: a to z and the bytes of other scripts have a symbol of seven bits each; 0 stands for everything between words.
_SYMBOL = np.zeros(256, dtype=np.int32)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:192] = np.arange(27, 91)
_SYMBOL[192:] = 91 + np.arange(64) % 37
_PAIRS, _SINGLES = 1 << 21, (1 << 21) + (1 << 14)


def letter_runs(raw: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The runs of one to three letters of each row as numbers, repeats included; a word's edge counts as a letter.

    Rows begin and end with a blank, so that no run belongs to two of them.
    """
    s = _SYMBOL[raw]
    a, b, c = s[:-2], s[1:-1], s[2:]
    inside = b > 0  # a run lies in one word
    place = np.flatnonzero(inside)
    a, b, c = a[inside], b[inside], c[inside]
    found = np.stack([(a << 14) | (b << 7) | c, _PAIRS + ((a << 7) | b), _SINGLES + b], axis=1)
    return [found[x:y].ravel() for x, y in zip(*(np.searchsorted(place, rows[k : len(rows) - 1 + k] - k) for k in (0, 1)))]


def ranked(runs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` most frequent runs and their places from 0; runs of one frequency share their middle place."""
    kinds, counts = np.unique(runs, return_counts=True)
    order = np.argsort(-counts, kind="stable")[:size]
    ordered = counts[order]
    first = np.searchsorted(-ordered, -ordered, side="left")
    last = np.searchsorted(-ordered, -ordered, side="right")
    return kinds[order], (first + last - 1) / 2


class Profiles:
    """The place of every profile's runs, laid out as one row per run and one column per language."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int) -> None:
        self.size = size
        self.languages = sorted({r[0] for r in rows})
        self.runs = np.unique(np.array([r[1] for r in rows], dtype=np.int64))
        self.places = np.full((len(self.runs) + 1, len(self.languages)), np.nan, dtype=np.float32)
        column = {name: k for k, name in enumerate(self.languages)}
        for name, run, place in rows:
            self.places[np.searchsorted(self.runs, run), column[name]] = place

    def nearest(self, runs: np.ndarray) -> tuple[str, float]:
        """The language at the least mean distance, the first by name of several, and how near it is from 0 to 1."""
        kinds, own = ranked(runs, self.size)
        if not len(kinds):
            return self.languages[0], 0.0
        at = np.searchsorted(self.runs, kinds)
        at[self.runs[np.minimum(at, len(self.runs) - 1)] != kinds] = len(self.runs)
        away = np.abs(self.places[at] - own[:, None])
        away = np.where(np.isnan(away), self.size, away).mean(axis=0)
        best = int(away.argmin())
        return self.languages[best], float(1 - away[best] / self.size)


def _prepared(text: Column) -> Column:
    return F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit("  "))


def language_profiles(texts: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """The ``size`` most frequent letter runs of each language over all its texts: lang, run, place from 0.

    Rows without a language take no part. Runs of one frequency are ordered by their number.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        held = 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            for name, parts in waiting.items():
                kinds, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(kinds), pa.string()), pa.array(kinds, pa.int64()), pa.array(counts, pa.int64())], names=["lang", "run", "n"])
            waiting.clear()

        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, raw, rows in text_slices(batch.column(1)):
                for k, runs in enumerate(letter_runs(raw, rows)):
                    waiting.setdefault(names[first + k], []).append(runs)
                    held += len(runs)
                if held >= COUNTED_AT_ONCE:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    known = texts.filter(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), _prepared(F.col(text)).alias("text"))
    counts = known.mapInArrow(counted, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "run")
    return counts.withColumn("place", F.row_number().over(order) - 1).filter(F.col("place") < size).select("lang", "run", "place")


def identify(docs: DataFrame, profiles: DataFrame, text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score``, how near the text is to that language from 0 to 1.

    A null text and one without any letter are of language ``und`` with score 0; so is every text when there are no
    profiles. A text that shares nothing with any profile gets the first language by name. Columns of ``docs`` with
    one of the two new names are replaced. The profiles of all languages are held by each worker: ``size`` runs each.
    """
    found = [(r["lang"], r["run"], r["place"]) for r in profiles.collect()]
    known = docs.sparkSession.sparkContext.broadcast(Profiles(found, size) if found else None)
    kept = [c for c in docs.columns if c not in (text, "lang_pred", "score")]

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.column(0)
            for first, raw, rows in text_slices(batch.column(1)):
                lettered = batch.column(2).slice(first, len(rows) - 1).to_pylist()
                pairs = [known.value.nearest(r) if yes and known.value else (UNKNOWN, 0.0) for yes, r in zip(lettered, letter_runs(raw, rows))]
                yield pa.RecordBatch.from_arrays(
                    [rest.slice(first, len(pairs)), pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.float64())],
                    names=["rest", "lang_pred", "score"],
                )

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("rest"), _prepared(F.col(text)).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    kind = rows.schema["rest"].dataType.simpleString()
    return rows.mapInArrow(told, f"rest {kind}, lang_pred string, score double").select("rest.*", "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of the ids is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    profiles = language_profiles(docs.filter(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles)
