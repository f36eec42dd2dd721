"""A hierarchical Pitman-Yor language model that scores every text by its words.

Words are customers in Chinese restaurants, one for each preceding word and
kind of context. The context of a word is the last very common word before it,
by the group of common words that it keeps company with: in mixed corpora these
are languages. In the restaurant of a preceding word each dish has one table,
which is a customer in the restaurant of the context, as in Kneser-Ney
smoothing. The context restaurants share a parent that knows all words, and its tables
order their dishes from a spelling model, whose restaurants for the letters
after two letters share those for one letter, and so on up to uniform bytes.
Gibbs sampling seats the customers of each dish anew, given all others; a
text's score averages the predictive probabilities over the last samples. A
word never seen still has the probability of its spelling.

All counts come from all training texts. Frequent words, at most FREQUENT of
them however large the corpus, are sent to the texts; the other words of the
texts are sent to the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import stored
from crease.llm.words import mix, text_slices, word_bounds, word_hashes

#: No more words than this can each make up more than one in FREQUENT of all tokens.
FREQUENT = 400_000
BURN_IN, SAMPLES = 3, 4
STRENGTH = 1.0
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000
#: The end of a text as a word: white space can't be part of any other.
END = b"\n"
END_HASH = word_hashes(np.frombuffer(END, np.uint8), np.array([0]), np.array([1]))
ADDED = 0.1
#: Common words that set the context, the groups they form, and all contexts: the last is that of a text without one yet.
COMMON, GROUPS = 64, 6
CONTEXTS = GROUPS + 1
COUNTS = [f"n{k}" for k in range(CONTEXTS)]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers have been seated again, one after another.

    ``opening`` is the weight of a new table: (strength + discount x all tables) x the parent's probability.
    From the seventeenth customer on, a sixteenth of those seated enter together.
    """
    tables = (customers > 0).astype(np.float64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        together = max(1, seated // 16)
        entering = np.minimum(together, customers[active] - seated)
        weight = opening[active]
        tables[active] += rng.binomial(entering, weight / (weight + seated - discount * tables[active]))
        seated += together
        active = active[customers[active] > seated]
    return tables


def discount_of(once: float, twice: float) -> float:
    """The discount that fits the numbers of dishes with one and two customers."""
    return float(np.clip(once / (once + 2 * twice), 0.05, 0.95)) if once else 0.5


class Spelling:
    """Probability of a byte after the two before it, from restaurants that share their parents."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, seed: int = 5) -> None:
        """``codes`` are three bytes as one number, the last byte lowest; ``counts`` how often they occur."""
        rng = np.random.default_rng(seed)
        levels = [(codes, counts.astype(np.int64))]
        tables = [np.ones(len(codes))]
        for bits in (16, 8):
            code, place = np.unique(levels[-1][0] & ((1 << bits) - 1), return_inverse=True)
            levels.append((code, np.bincount(place, tables[-1], len(code)).astype(np.int64)))
            tables.append(np.ones(len(code)))
        total = np.zeros(1 << 24, dtype=np.float32)
        for step in range(BURN_IN + SAMPLES):
            parent = np.full(1, 1 / 256)
            for k in (2, 1, 0):  # from the shared restaurants down
                code, customers = levels[k]
                room, dishes = code >> 8, 1 << (24 - 8 * k)
                d = discount_of((customers == 1).sum(), (customers == 2).sum())
                above = parent[code & (len(parent) - 1)]
                size = int(room.max(initial=0)) + 1
                opened = STRENGTH + d * np.bincount(room, tables[k], size)
                tables[k] = seat(customers, opened[room] * above, d, rng)
                opened = STRENGTH + d * np.bincount(room, tables[k], size)
                seated = STRENGTH + np.bincount(room, customers, size)
                # a room without customers passes its parent's probabilities on
                share = np.ones(dishes >> 8, dtype=np.float32)
                share[:size] = opened / seated
                value = (share[:, None] * np.resize(parent.astype(np.float32), dishes).reshape(-1, 256)).ravel()
                value[code] += ((customers - d * tables[k]) / seated[room]).astype(np.float32)
                parent = value
            for k in (1, 2):  # each table is a customer of the restaurant above
                low = levels[k - 1][0] & ((1 << (24 - 8 * k)) - 1)
                levels[k] = (levels[k][0], np.bincount(np.searchsorted(levels[k][0], low), tables[k - 1], len(levels[k][0])).astype(np.int64))
            if step >= BURN_IN:
                total += parent
        self.log = np.log(total / SAMPLES)

    def of(self, words: pa.Array) -> np.ndarray:
        """Natural logarithm of the probability to spell each word and stop."""
        codes, rows = spelled(words)
        return np.add.reduceat(self.log[codes], rows) if len(rows) else np.zeros(0)


def spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the words with the two before it, and where each word begins; blanks surround a word."""
    _, offsets, data = words.cast(pa.large_binary()).buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    sizes = np.diff(bounds)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    text = np.full(len(raw) + len(sizes) + 2, 32, dtype=np.int32)
    text[np.arange(len(raw)) + np.repeat(np.arange(len(sizes)), sizes) + 2] = raw
    before = text[1:-1].copy()
    earlier = text[:-2].copy()
    earlier[starts] = 32  # a word doesn't see the one before it
    if len(starts):
        longer = starts + 1 < len(earlier)
        earlier[starts[longer] + 1] = 32
    return (earlier << 16) | (before << 8) | text[2:], starts


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a slice of text."""
    for batch in batches:
        for _, raw, rows in text_slices(batch.column(0)):
            begin, end, _ = word_bounds(raw, rows)
            unique, n = np.unique(word_hashes(raw, begin, end).view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(unique), pa.array(n)], names=["hash", "n"])


def _company(common: np.ndarray):
    """How often each of the common words (sorted hashes) is the next common one of its text after another, by their places."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(common) ** 2, np.int64)
        for batch in batches:
            for _, raw, rows in text_slices(batch.column(0)):
                begin, end, bounds = word_bounds(raw, rows)
                hashes = word_hashes(raw, begin, end).view(np.int64)
                at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                found = np.flatnonzero(common[at] == hashes)
                row, at = np.searchsorted(bounds, found, side="right"), at[found]
                together = row[1:] == row[:-1]
                total += np.bincount((at[:-1] * len(common) + at[1:])[together], minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs // len(common)), pa.array(pairs % len(common)), pa.array(total[pairs])], names=["a", "b", "n"])

    return count


def context_groups(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most common words, sorted, and the group of each: words that follow each other share one.

    Both come from exact counts over all texts, so they don't depend on how the table is stored.
    """
    counts = texts.mapInArrow(_occurrences, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    words = np.sort(np.array([r["hash"] for r in counts.orderBy(F.desc("n"), "hash").limit(COMMON).collect()], dtype=np.int64))
    if len(words) <= GROUPS:
        return words, np.arange(len(words))
    matrix = np.zeros((len(words), len(words)))
    for r in texts.mapInArrow(_company(words), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).collect():
        matrix[r["a"], r["b"]] = r["n"]
    matrix += matrix.T + 1e-9
    scale = 1 / np.sqrt(matrix.sum(axis=1))
    points = np.linalg.eigh(matrix * scale[:, None] * scale)[1][:, -GROUPS:]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centres = [points[0]]
    while len(centres) < GROUPS:  # start from points far from each other
        centres.append(points[np.argmin(np.max(points @ np.array(centres).T, axis=1))])
    middle = np.array(centres)
    for _ in range(20):
        group = np.argmax(points @ middle.T, axis=1)
        middle = np.array([points[group == k].mean(axis=0) if (group == k).any() else middle[k] for k in range(GROUPS)])
    return words, group


def contexts(hashes: np.ndarray, bounds: np.ndarray, groups: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The context of each word, and of the end of each row."""
    common, group = groups
    none = np.full(len(bounds) - 1, GROUPS)
    if not len(hashes) or not len(common):
        return np.full(len(hashes), GROUPS), none
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    hit = common[at] == hashes
    last = np.maximum.accumulate(np.where(hit, np.arange(len(hashes)), -1))
    start = np.repeat(bounds[:-1], np.diff(bounds))
    before = np.concatenate([[-1], last[:-1]])
    own = np.where(before >= start, group[at[before]], GROUPS)
    final = last[np.maximum(bounds[1:] - 1, 0)]
    return own, np.where((final >= bounds[:-1]) & (bounds[1:] > bounds[:-1]), group[at[final]], none)


def followed(hashes: np.ndarray, bounds: np.ndarray, context: np.ndarray, final: np.ndarray) -> tuple[np.ndarray, ...]:
    """Room, pair, word, context and row of each word and then of each row's end.

    A room stands for the preceding word (or none) and the context, a pair for a word in its room.
    """
    n, words = len(bounds) - 1, np.concatenate([hashes.view(np.uint64), np.repeat(END_HASH, len(bounds) - 1)])
    before, filled = np.zeros(len(words), np.uint64), bounds[1:] > bounds[:-1]
    before[1 : len(hashes)] = words[: max(len(hashes) - 1, 0)]
    before[bounds[:-1][filled]] = 0
    before[len(hashes) :][filled] = words[bounds[1:][filled] - 1]
    context = np.concatenate([context, final])
    room = mix(before + (context + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return room.view(np.int64), (room ^ words).view(np.int64), words.view(np.int64), context, np.concatenate([np.repeat(np.arange(n), np.diff(bounds)), np.arange(n)])


def _pair_counter(groups: tuple[np.ndarray, np.ndarray]):
    """How often each word follows another in a task's texts."""

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        room, word, context, n = [np.concatenate(x) for x in zip(*parts)]
        unique, first, place = np.unique(room ^ word, return_index=True, return_inverse=True)
        return room[first], word[first], context[first], np.bincount(place, n, len(unique)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        batch_of = lambda part: pa.RecordBatch.from_arrays([*map(pa.array, part)], names=["room", "hash", "context", "n"])
        for batch in batches:
            for _, raw, rows in text_slices(batch.column(0)):
                begin, end, bounds = word_bounds(raw, rows)
                hashes = word_hashes(raw, begin, end).view(np.int64)
                room, _, word, context, _ = followed(hashes, bounds, *contexts(hashes, bounds, groups))
                parts.append(merged([(room, word, context.astype(np.int32), np.ones(len(room), np.int64))]))
                waiting += len(parts[-1][0])
                if waiting > 4 * COUNTED:
                    parts = [merged(parts)]
                    waiting = len(parts[0][0])
                    if waiting > 2 * COUNTED:
                        yield batch_of(parts.pop())
                        waiting = 0
        if parts:
            yield batch_of(merged(parts))

    return count


def pair_gains(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """What preceding words add to log10 probabilities by context: value and n by key.

    The key of a room has the share that it leaves to its parent, for every word in it; that of a pair what the word
    gains there over one never seen in the room.
    """
    number = lambda k: F.sum((F.col("n") == k).cast("long"))
    d = discount_of(*[float(x or 0) for x in pairs.agg(number(1), number(2)).first()])
    rooms = stored(pairs.groupBy("room").agg(F.sum("n").alias("seated"), (STRENGTH + d * F.count(F.lit(1))).alias("opening")), "rooms")
    ratio = F.log10((F.col("n") - d) / F.col("opening")) - F.get("log_p", F.col("context")).cast("double")
    gain = F.when(F.col("ratio") > 15, F.col("ratio")).otherwise(F.log10(1 + F.pow(F.lit(10.0), "ratio")))
    found = pairs.join(rooms.drop("seated"), "room").join(words.select("hash", "log_p"), "hash").select(F.col("room").bitwiseXOR(F.col("hash")).alias("key"), "n", ratio.alias("ratio"))
    left = F.log10(F.col("opening") / (STRENGTH + F.col("seated")))
    return stored(found.select("key", "n", gain.alias("value")).unionByName(rooms.select(F.col("room").alias("key"), F.col("seated").alias("n"), left.alias("value"))), "gains")


def _merged(parts: list[tuple[np.ndarray, pa.Array, np.ndarray]]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    hashes, counts = np.concatenate([p[0] for p in parts]), np.concatenate([p[2] for p in parts])
    unique, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    words = pa.concat_arrays([p[1] for p in parts]).take(pa.array(first))
    return unique, words, np.stack([np.bincount(place, c, len(unique)) for c in counts.T], axis=1).astype(np.int32)


def _counter(groups: tuple[np.ndarray, np.ndarray]):
    """Words of a task's texts, each with its number in training texts by context (0 if only others have it)."""

    def batch_of(part: tuple[np.ndarray, pa.Array, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([part[1].cast(pa.binary()), pa.array(part[0].view(np.int64)), *[pa.array(c.astype(np.int64)) for c in part[2].T]], names=["word", "hash", *COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        ends = np.zeros((1, CONTEXTS), dtype=np.int32)
        for batch in batches:
            training = np.array(batch.column(1).to_pylist(), dtype=bool)
            for first, raw, rows in text_slices(batch.column(0)):
                begin, end, bounds = word_bounds(raw, rows)
                hashes = word_hashes(raw, begin, end)
                context, last = contexts(hashes.view(np.int64), bounds, groups)
                learned = training[first : first + len(rows) - 1]
                ends[0] += np.bincount(last[learned], minlength=CONTEXTS).astype(np.int32)
                if not len(begin):
                    continue
                unique, where, place = np.unique(hashes, return_index=True, return_inverse=True)
                cells = np.bincount(place * CONTEXTS + context, np.repeat(learned, np.diff(bounds)), len(unique) * CONTEXTS)
                # every second entry is a word, the others what lies between two
                offsets = np.stack([begin, end], axis=1).ravel().astype(np.int64)
                text = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[raw])])
                parts.append((unique, text.take(pa.array(2 * where)), cells.reshape(-1, CONTEXTS).astype(np.int32)))
                waiting += len(unique)
                if waiting > 2 * COUNTED:
                    parts = [_merged(parts)]
                    waiting = len(parts[0][0])
                    if waiting > COUNTED:
                        yield batch_of(parts.pop())
                        waiting = 0
        yield batch_of(_merged([*parts, (END_HASH, pa.array([END], pa.large_binary()), ends)]))

    return count


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each three bytes occur in the training words, every word counted once."""
    total = np.zeros(0, np.int64), np.zeros(0)
    for batch in batches:
        codes, counts = np.unique(spelled(batch.column(0))[0], return_counts=True)
        both, place = np.unique(np.concatenate([total[0], codes]), return_inverse=True)
        total = both, np.bincount(place, np.concatenate([total[1], counts]), len(both))
    yield pa.RecordBatch.from_arrays([pa.array(total[0].astype(np.int32)), pa.array(total[1].astype(np.int64))], names=["code", "n"])


def _sample(counts: np.ndarray, log_base: np.ndarray, state: np.ndarray, totals: np.ndarray, discount: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat all customers of some words, given the tables of each restaurant (``state``, the shared one last).

    Returns their tables in each restaurant and, by context, the natural logarithm of their probabilities.
    """
    base = np.exp(np.maximum(log_base, -700))
    opening = STRENGTH + discount * state
    seated = STRENGTH + np.append(totals, state[:-1].sum())
    tables = np.zeros((len(counts), CONTEXTS + 1))
    # what the shared restaurant would say if each context had one table a word, to begin with
    below = (counts > 0).sum(axis=1)
    shared = (below - discount * (below > 0) + opening[-1] * base) / seated[-1]
    for k in range(CONTEXTS):
        tables[:, k] = seat(counts[:, k], opening[k] * shared, discount, rng)
    below = tables[:, :CONTEXTS].sum(axis=1).astype(np.int64)
    tables[:, -1] = seat(below, opening[-1] * base, discount, rng)
    shared = (below - discount * tables[:, -1] + opening[-1] * base) / seated[-1]
    with np.errstate(divide="ignore"):  # of words too long for a number, which are set below
        found = np.log((counts - discount * tables[:, :CONTEXTS] + opening[:-1] * shared[:, None]) / seated[:-1])
    new = below == 0
    found[new] = log_base[new, None] + np.log(opening[-1] / seated[-1] * opening[:-1] / seated[:-1])
    return tables, found


def word_table(docs: DataFrame, text: str, training: Column) -> tuple[DataFrame, DataFrame, dict[str, float], tuple[np.ndarray, np.ndarray]]:
    """Every distinct word with its hash, its count n in training texts and log_p by context; gains by preceding word; totals; the contexts."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text"), training.alias("training"))
    groups = context_groups(texts.filter("training").select("text"))
    columns = ", ".join(f"{c} long" for c in COUNTS)
    counted = texts.filter("training").select("text").mapInArrow(_pair_counter(groups), "room long, hash long, context int, n long")
    pairs = stored(counted.groupBy("room", "hash", "context").agg(F.sum("n").alias("n")), "pairs", compression="zstd")
    number = lambda condition: F.sum(condition.cast("long"))
    # the customers of a context are the tables in the rooms of preceding words
    tables = pairs.groupBy("hash").agg(*[number(F.col("context") == k).alias(c) for k, c in enumerate(COUNTS)])
    total = F.expr(" + ".join(COUNTS))
    words = texts.mapInArrow(_counter(groups), f"word binary, hash long, {columns}").groupBy("word", "hash").agg(F.sum(total).alias("n"))
    words = stored(words.join(tables, "hash", "left").select("word", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS], "hash", "n"), "words")
    n = F.col("n")
    sums = words.agg(F.sum(n).alias("tokens"), number(n > 0).alias("types"), number(total == 1).alias("once"), number(total == 2).alias("twice"), *[F.sum(c).alias(c) for c in COUNTS]).first()
    totals = {k: float(v or 0) for k, v in sums.asDict().items()}
    seen = words.filter(n > 0).select("word").mapInArrow(_letters, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    seen = seen.sort_values("code")
    spelling = spark.sparkContext.broadcast(Spelling(seen["code"].to_numpy(np.int64), seen["n"].to_numpy(np.int64)))
    d, customers = discount_of(totals["once"], totals["twice"]), np.array([totals[c] for c in COUNTS])

    def samples(states: list[np.ndarray], step: int, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng([step, batch.num_rows, *batch.column(0)[0].as_py()[:8]])  # the same when a task runs again
        counts = np.stack([c.to_numpy() for c in batch.columns[1 : CONTEXTS + 1]], axis=1)
        log_base = spelling.value.of(batch.column(0))
        for state in states:
            yield _sample(counts, log_base, state, customers, d, rng)

    def seating(state: np.ndarray, step: int):
        def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    tables = next(samples([state], step, batch))[0].sum(axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in tables], names=names)

        names = [f"t{k}" for k in range(CONTEXTS + 1)]
        return words.mapInArrow(seated, ", ".join(f"{c} double" for c in names)).agg(*[F.sum(c) for c in names]).first()

    chain = [np.append(np.minimum(customers, totals["types"]), totals["types"])]
    for step in range(BURN_IN + SAMPLES - 1):
        chain.append(np.array([x or 0.0 for x in seating(chain[-1], step)]))
    chain = chain[-SAMPLES:]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            total = None
            for _, found in samples(chain, 99, batch):
                total = found if total is None else np.logaddexp(total, found)
            value = (total - np.log(SAMPLES)) / np.log(10)
            log_p = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * CONTEXTS), pa.array(value.ravel().astype(np.float32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[CONTEXTS + 1 :], log_p], names=["hash", "n", "log_p"])

    scores = stored(words.mapInArrow(scored, "hash long, n long, log_p array<float>"), "word-scores")
    spelling.destroy()  # 64 MB on each executor's disk
    return scores, pair_gains(pairs, scores), totals, groups


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words of a text, A to Z in lower case, and its end. base_score is the log10 probability under
    counts with ADDED for each word, score that of the model; ``training`` (never null) says which texts are
    learned from. A null or empty text is just an end. Rows that repeat an id are scored one by one. Without any
    training text, every word has the probability of its spelling under uniform bytes.
    """
    words, gains, totals, groups = word_table(docs, text, training)
    tokens, types = totals["tokens"], totals["types"]
    base = lambda n: np.log10((n + ADDED) / (tokens + ADDED * (types + 1)))
    end = int(END_HASH.view(np.int64)[0])
    frequent = words.filter((F.col("n") * FREQUENT > tokens) | (F.col("hash") == end)).toPandas().sort_values("hash")
    log_p = np.stack(frequent["log_p"].to_list()) if len(frequent) else np.zeros((0, CONTEXTS), np.float32)
    known = docs.sparkSession.sparkContext.broadcast((frequent["hash"].to_numpy(np.int64), frequent["n"].to_numpy(np.float64), log_p))

    often = gains.filter(F.col("n") * FREQUENT > tokens).select("key", "value").toPandas().sort_values("key")
    gained = docs.sparkSession.sparkContext.broadcast((np.append(often["key"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(often["value"].to_numpy(np.float64), 0.0)))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts, log_p = known.value
        keys, values = gained.value
        own, last = base(counts), int(np.searchsorted(table, end))
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, raw, rows in text_slices(batch.column(2)):
                begin, stop, bounds = word_bounds(raw, rows)
                n = len(rows) - 1
                hashes = word_hashes(raw, begin, stop).view(np.int64)
                context, final = contexts(hashes, bounds, groups)
                unique, place = np.unique(hashes, return_inverse=True)
                at = np.minimum(np.searchsorted(table, unique), len(table) - 1)
                hit, at = (table[at] == unique)[place], at[place]
                row = np.repeat(np.arange(n), np.diff(bounds))
                add = lambda values: np.bincount(row[hit], values, n)
                sums = [add(counts[at[hit]] > 0) + (counts[last] > 0), add(own[at[hit]]) + own[last], add(log_p[at[hit], context[hit]]) + log_p[last][final]]
                listed = lambda rows, x: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32)), pa.array(x))
                others = [listed(row[~hit], x) for x in (hashes[~hit], context[~hit].astype(np.int32))]
                room, pair, _, _, where = followed(hashes, bounds, context, final)
                asked, where = np.concatenate([room, pair]), np.concatenate([where, where])
                at = np.searchsorted(keys, asked)
                hit = keys[at] == asked
                sums[2] = sums[2] + np.bincount(where[hit], values[at[hit]], n)
                order = np.flatnonzero(~hit)[np.argsort(where[~hit], kind="stable")]
                others.append(listed(where[order], asked[order]))
                given = [pa.array(number + np.arange(n)), *[batch.column(k).slice(first, n) for k in (0, 1)], pa.array(np.diff(bounds).astype(np.int64) + 1)]
                yield pa.RecordBatch.from_arrays([*given, *map(pa.array, sums), *others], names=names)
                number += n

    names = ["row", "id", "training", "n_tokens", "known", "base", "score", "rare", "contexts", "asked"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"row long, id {kind}, training boolean, n_tokens long, known double, base double, score double, rare array<long>, contexts array<int>, asked array<long>"
    rows = stored(docs.select(F.col(id_col).alias("id"), training.alias("training"), F.col(text).alias("text")).mapInArrow(looked_up, schema), "text-scores")
    asked = rows.select("row", F.explode(F.arrays_zip("rare", "contexts")).alias("x")).select("row", F.col("x.rare").alias("hash"), F.col("x.contexts").alias("context"))
    more = asked.join(words, "hash").groupBy("row").agg(
        F.sum((F.col("n") > 0).cast("long")).alias("known_"), F.sum(F.log10((F.col("n") + ADDED) / (tokens + ADDED * (types + 1)))).alias("base_"),
        F.sum(F.get("log_p", F.col("context")).cast("double")).alias("score_"),
    )
    gain = rows.select("row", F.explode("asked").alias("key")).join(gains, "key").groupBy("row").agg(F.sum("value").alias("gain"))
    plus = lambda name: F.col(name) + F.coalesce(f"{name}_", F.lit(0))
    return rows.drop("rare", "contexts", "asked").join(more, "row", "left").join(gain, "row", "left").select(
        F.col("id").alias(id_col), (~F.col("training")).alias("held_out"), "n_tokens", plus("known").cast("long").alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"), plus("base").alias("base_score"), (plus("score") + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model that has not seen one document in ten."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return score_texts(docs, ~held_out)
