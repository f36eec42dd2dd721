"""Packing documents into training sequences by concatenating and cutting.

All documents form one long run of tokens, which is cut every ``length``
tokens, so only the very last sequence is short. Two passes place every token:
the first writes the ids with the totals of each part, the second adds up
those totals and cuts each document where a window ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.subwords import id_code, part_starts, token_table, tokenizer_path, vocabulary_size

SEQUENCE = 1024
ROWS_AT_ONCE = 4096


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, end_id: int = 0, id_col: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: id, start, length, ids_crc32, doc_tokens, sequence_id, offset and ids.

    The pieces of a sequence lie without a gap from offset 0. A null or empty text still has its end token.
    Repeated rows and null ids are packed like any other. ``ids`` are little-endian unsigned 32-bit integers;
    without ``with_ids`` that column is left out.
    """
    tokens = token_table(docs, id_col, text, end_id, tokenizer)
    starts = part_starts(tokens)
    code = id_code(vocabulary_size(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, places = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            found: list[tuple] = []
            origin: list[int] = []
            for k in range(batch.num_rows):
                ids = np.frombuffer(batch.column(2)[k].as_buffer(), dtype=code).astype("<u4")
                raw, at, done = ids.tobytes(), starts[parts[k]] + places[k], 0
                while done < len(ids):
                    n = min(len(ids) - done, length - (at + done) % length)
                    piece = raw[4 * done : 4 * (done + n)]
                    found.append((done, n, zlib.crc32(piece), len(ids), (at + done) // length, (at + done) % length, piece if with_ids else None))
                    origin.append(k)
                    done += n
                if len(found) >= ROWS_AT_ONCE or k == batch.num_rows - 1:
                    columns = list(zip(*found))
                    made = [pa.array(c, pa.int64()) for c in columns[:6]] + ([pa.array(columns[6], pa.binary())] if with_ids else [])
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(origin)), *made], names=names)
                    found, origin = [], []

    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids binary" * with_ids
    return tokens.mapInArrow(cut, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, n_tokens and ids, from pieces that carry their ids.

    A sequence has at most as many pieces as tokens, so a group stays small whatever the input.
    """
    rows = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(rows, F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, tokenizer_path(), with_ids=False)
