"""Token ids of whole texts with a given tokenizer, written once and numbered through the corpus.

Natural text repeats its words, so every word is encoded by the tokenizer
once per worker and joined from there on. That gives the same ids as encoding
the whole text, because a byte-level tokenizer never merges across the blank
before a word.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import stored

#: Words that a worker remembers: the first that it meets, as frequent words come early.
REMEMBERED = 400_000
#: Text cut into words at once; the more, the fewer words are looked up twice.
BYTES_AT_ONCE = 1 << 22
#: New words encoded in one go; the tokenizer holds some hundred bytes for each of their ids meanwhile.
WORDS_AT_ONCE = 20_000

#: White space as the tokenizer's pattern has it: what the first string and the second name.
_NARROW, _WIDE = "\t-\r ", "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANK = _NARROW + _WIDE
#: The tokenizer cuts white space before its last character, so only three in a row, or two at the end, stay together.
_PLAIN = f"\\A[^{_BLANK}]"
_TOGETHER = f"[{_BLANK}]{{3}}|[{_BLANK}]{{2}}\\z"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Texts to ids, as native unsigned integers of 16 or 32 bits in a byte string."""

    _made: dict[int, Encoder] = {}

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's other cores have tasks of their own
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.code = id_code(len(vocabulary))
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how byte-level vocabularies write a blank
        added = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        #: tokens that the tokenizer cuts out of a text before it looks at blanks
        self.whole = "|".join(added) or None
        #: ids of a beginning of a text, and of what follows it: a word after a blank, or a line's first word with its break
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """The worker's encoder for this definition; tasks of one worker share what it remembers."""
        key = hash(definition)
        if key not in cls._made:
            cls._made.clear()
            cls._made[key] = cls(definition)
        return cls._made[key]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Words after a blank, in one go: each begins at an id whose text begins with the blank."""
        if not words:
            return []
        found = self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids
        ids = np.array(found, dtype=self.code)
        bounds = np.append(np.flatnonzero(self.opens[ids]), len(ids)).tolist()
        if len(bounds) != len(words) + 1:
            return self._encode_each([" " + w for w in words])
        raw, width = ids.tobytes(), ids.itemsize
        return [raw[width * a : width * b] for a, b in zip(bounds, bounds[1:])]

    def _ids_of(self, words: pa.Array, known: dict[str, bytes], blank: str) -> list[bytes]:
        """Ids of words, with ``blank`` before each but those that begin a line; new ones are remembered while there is room."""
        names = words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(known.get, names))
        new = [k for k, x in enumerate(ids) if x is None]
        if not new:
            return ids
        plain = pc.match_substring_regex(words, _PLAIN).to_numpy(zero_copy_only=False) if blank else np.zeros(len(words), bool)
        new = np.array(new)
        odd, new = new[~plain[new]].tolist(), new[plain[new]].tolist()
        learned = self._encode_each([names[k] if names[k][:1] == "\n" else blank + names[k] for k in odd])
        for k in range(0, len(new), WORDS_AT_ONCE):
            learned += self._encode_words([names[j] for j in new[k : k + WORDS_AT_ONCE]])
        for k, x in zip(odd + new, learned):
            ids[k] = x
        if len(known) < REMEMBERED:
            known.update(zip([names[k] for k in odd + new], learned))
        return ids

    def _joined(self, texts: pa.Array) -> list[bytes]:
        """The ids of texts whose blanks stand alone: each different word is looked up once, and its ids are copied."""
        cut = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        words, bounds = cut.flatten(), cut.offsets.to_numpy() - cut.offsets[0].as_py()
        kinds = words.dictionary_encode()
        at = kinds.indices.to_numpy().copy()
        at[bounds[:-1]] = len(kinds.dictionary) + np.arange(len(texts))  # a text's first word has no blank before it
        found = self._ids_of(kinds.dictionary, self.later, " ") + self._ids_of(words.take(pa.array(bounds[:-1])), self.first, "")
        _, offsets, data = pa.array(found, pa.binary()).take(pa.array(at)).buffers()
        ends = np.frombuffer(offsets, np.int32)[bounds].tolist()
        raw = data.to_pybytes() if data else b""
        return [raw[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of a string column; null texts are empty."""
        texts = texts.fill_null("")
        if not len(texts):
            return []
        together = pc.match_substring_regex(texts, _TOGETHER)
        if self.whole:
            together = pc.or_(together, pc.match_substring_regex(texts, self.whole))
        odd = iter(self._encode_each(texts.filter(together).to_pylist()))
        plain = texts.filter(pc.invert(together))
        others = iter(self._joined(plain) if len(plain) else [])
        return [next(odd if x else others) for x in together.to_pylist()]


def id_code(vocabulary: int) -> str:
    """The array type code of the narrowest integers that hold every id."""
    return "H" if vocabulary <= 1 << 16 else "I"


def vocabulary_size(tokenizer: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer).get_vocab_size()


def _runs(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Texts in runs of bounded size, or one longer text, with the place of their first."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def token_table(docs: DataFrame, id_col: str, text: str, end_id: int, tokenizer: str, name: str = "tokens") -> DataFrame:
    """A stored table with the ids of every row of ``docs``: id, n_tokens, ids, part, before.

    ``ids`` ends with ``end_id``; a null text counts as empty. ``part`` numbers the task that wrote the row and
    ``before`` counts the tokens that this task wrote before it, so that ``part_starts`` gives every token
    of the corpus its place. The table is written as a whole: tasks that run again leave no second copy.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(definition.value)
        end, width = array(encoder.code, [end_id]).tobytes(), array(encoder.code).itemsize
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, run in _runs(batch.column(1)):
                ids = [x + end for x in encoder.encode(run)]
                counts = [len(x) // width for x in ids]
                places = []
                for n in counts:
                    places.append(before)
                    before += n
                rows = [batch.column(0).slice(start, len(run)), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array([part] * len(run), pa.int32()), pa.array(places, pa.int64())]
                yield pa.RecordBatch.from_arrays(rows, names=["id", "n_tokens", "ids", "part", "before"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(encoded, f"id {kind}, n_tokens long, ids binary, part int, before long"), name, compression="zstd")


def part_starts(tokens: DataFrame) -> dict[int, int]:
    """Where the tokens of each part begin in the whole corpus: one number per task that wrote the table."""
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    starts, total = {}, 0
    for row in sorted(totals, key=lambda r: r["part"]):
        starts[row["part"]] = total
        total += row["n"]
    return starts
