"""Stretches of a text in which a few words repeat over and over, found as the text grows.

Whenever a block of 2, 4, 8, ... words is complete, a catcher is set on it: it
watches the words appended after the block and notes when they end in the same
words again. The distance is the period of a square, two equal halves side by
side. Squares of one period that touch are one run, whose ends are found by
comparing single words. All catchers of one size advance together, over many
texts at once, so a word costs a few comparisons per size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.words import mix, text_slices, word_bounds, word_hashes

#: A run repeats its period at least this often. With fewer, blocks at half their length apart could miss one.
REPEATS = 4
MIN_WORDS = 6

_FACTOR = np.uint64(0x9FB21C651E98DF25)


def catch_squares(words: np.ndarray, size: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where catchers of ``size`` words stand that saw their block again, and after how many words they first did.

    ``blocks`` has a hash of the ``size`` words from each place. A catcher stands on every half block and watches
    for one block's length; distances up to half of it are left to smaller catchers.
    """
    step = max(1, size // 2)
    watched = np.lib.stride_tricks.sliding_window_view(blocks, size + 1)[::step]
    seen = watched[:, 1:] == watched[:, :1]
    after = seen.argmax(axis=1) + 1
    caught = np.flatnonzero(seen[np.arange(len(seen)), after - 1] & (after > size // 2))
    return caught * step, after[caught]


def _steps_equal(words: np.ndarray, start: np.ndarray, period: np.ndarray, way: int, most: int) -> np.ndarray:
    """How many words in a row, from ``start`` on in one direction, equal the word a period later."""
    at = np.clip(start[:, None] + way * np.arange(most + 1), 0, len(words) - 1)
    other = np.minimum(at + period[:, None], len(words) - 1)
    return (words[at] != words[other]).argmax(axis=1)


def runs_in(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of many texts: one row each of text, start, length and period, sorted by text, start and period.

    ``first`` has where each text begins in ``words``, and their end. A run can't be longer with its period, has no
    smaller one, and holds at least REPEATS periods and MIN_WORDS words.
    """
    lengths = np.diff(first)
    longest = int(lengths.max(initial=0)) // REPEATS
    if not longest:
        return np.zeros((0, 4), dtype=np.int64)
    # words that occur once, between the texts and after the last, end every comparison
    texts = len(lengths)
    row = np.repeat(np.arange(texts), lengths)
    line = mix(np.arange(1, len(words) + texts + 4 * longest + 8, dtype=np.uint64) * _FACTOR)
    line[np.arange(len(words)) + row + 1] = words
    begins = first[:-1] + np.arange(texts) + 1

    found = []
    size, blocks = 1, line
    while size // 2 < longest:
        start, period = catch_squares(line, size, blocks)
        if len(start):
            step = max(1, size // 2)
            new = np.append(True, (np.diff(start) != step) | (np.diff(period) != 0))
            last = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)
            low, high, period = start[new], start[last] + size, period[new]
            low = low - _steps_equal(line, low - 1, period, -1, step)
            high = high + _steps_equal(line, high, period, 1, step)
            length = high - low + period
            fits = length >= np.maximum(MIN_WORDS, REPEATS * period)
            found.append(np.stack([low, length, period], axis=1)[fits])
        if size < len(blocks):
            blocks = mix(blocks[:-size] * _FACTOR + blocks[size:])
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    text = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs = np.column_stack([text, runs[:, 0] - begins[text], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _without_repeats(raw: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray, rows: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Each text's words but for those that a run repeats, joined by one space. Every word has a blank after it."""
    covered = np.zeros(len(begin) + 1, dtype=np.int64)
    at = first[runs[:, 0]] + runs[:, 1]
    np.add.at(covered, at + runs[:, 3], 1)
    np.add.at(covered, at + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
    ends = end[kept] + 1
    bounds = np.searchsorted(kept, first)
    ends[bounds[1:][bounds[1:] > bounds[:-1]] - 1] -= 1  # no space after a text's last word
    change = np.zeros(len(raw) + 1, dtype=np.int8)
    np.add.at(change, begin[kept], 1)
    np.add.at(change, ends, -1)
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    between = np.zeros(len(raw), dtype=bool)
    between[end] = True
    out = np.where(between, np.uint8(32), raw)[inside]
    offsets = np.append(0, np.cumsum(inside))[rows].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(rows) - 1, pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``runs`` (start, length and period in words, by start and period) and
    ``collapsed``, the text's words joined by single spaces without those that a run repeats.

    Words are what stands between spaces and the controls 9 to 13. Null texts and texts without words have no runs and
    an empty ``collapsed``. Columns of ``docs`` with one of the two new names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "runs", "collapsed")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("rest"), F.concat(F.coalesce(F.col(text), F.lit("")), F.lit("\n")).alias("text"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, raw, bounds in text_slices(batch.column(1)):
                begin, end, first = word_bounds(raw, bounds)
                runs = runs_in(word_hashes(raw, begin, end, lower=False), first)
                values = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(runs[:, k]), pa.int64()) for k in (1, 2, 3)], names=["start", "length", "period"])
                offsets = pa.array(np.searchsorted(runs[:, 0], np.arange(len(bounds))), pa.int32())
                columns = [batch.column(0).slice(start, len(bounds) - 1), pa.ListArray.from_arrays(offsets, values), _without_repeats(raw, begin, end, first, bounds, runs)]
                yield pa.RecordBatch.from_arrays(columns, names=["rest", "runs", "collapsed"])

    kind = rows.schema["rest"].dataType.simpleString()
    return rows.mapInArrow(found, f"rest {kind}, runs {RUN_TYPE}, collapsed string").select("rest.*", "runs", "collapsed")


def run_digests(docs: DataFrame, id_col: str, text: str = "text") -> DataFrame:
    """Per row: its id, the number of runs, the longest run, and hashes of all runs and of the text without repeats.

    Of equally long runs the first counts, then the one of the smaller period; without runs its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    found = with_runs(docs.select(id_col, text), text).withColumn("longest", longest)
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
