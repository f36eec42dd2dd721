"""Token files coded with a canonical, length-limited Huffman code.

Documents lie in ascending order of their ids. Code lengths come from the
counts of all ids in the corpus and never exceed 16 bits, so one table of
65,536 entries decodes any of them. Each document is coded from a byte
boundary, with a checkpoint of the bit offset every 256 tokens: every span
between two checkpoints can be decoded on its own, and a reader decodes all
spans of a batch side by side.

A folder has three Parquet tables, so any store that Spark can write to holds
it: ``documents`` (id, part, before, n_tokens, checkpoints, bits), ``parts``
(part, start: tokens in all parts before) and ``code`` (token, bits: its length).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.subwords import id_code, part_starts, token_table, tokenizer_path, vocabulary_size
from crease.session import fresh_dir

LONGEST = 16
SPAN = 256
TOKENS_AT_ONCE = 1 << 20


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits for each symbol by package-merge: the least total with no code over ``longest``; 0 for unused symbols."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of more than {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))  # which of this level, in rising order, are symbols
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for level in reversed(levels):
        symbols = int(level[:take].sum())
        lengths[order[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical(lengths: np.ndarray) -> np.ndarray:
    """The codes that follow from the lengths alone: shorter ones first, then by symbol."""
    codes = np.zeros(len(lengths), dtype=np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    bits = lengths[order].astype(np.int64)
    steps = np.left_shift(1, LONGEST - bits)
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST - bits)
    return codes


def encode(ids: np.ndarray, rows: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Bits and checkpoints of each row; ``rows`` has the bounds of the rows within ``ids``."""
    bits = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    sizes = (ends[rows[1:]] - ends[rows[:-1]] + 15) // 16 * 2  # bytes
    starts = np.concatenate([[0], np.cumsum(sizes)])
    at = ends[:-1] + np.repeat(8 * starts[:-1] - ends[rows[:-1]], np.diff(rows))
    # a code of up to 16 bits reaches over at most two units of 16 bits
    unit, shifted = at >> 4, codes[ids].astype(np.int64) << (32 - bits - (at & 15))
    n = int(starts[-1] // 2) + 1
    units = np.bincount(unit, shifted >> 16, n) + np.bincount(unit + 1, shifted & 0xFFFF, n + 1)[:n]
    raw = units.astype(">u2").tobytes()
    offsets = (at - np.repeat(8 * starts[:-1], np.diff(rows))).astype("<u4" if sizes.max(initial=0) < 1 << 28 else "<u8")
    payloads = [raw[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
    return payloads, [offsets[a:b:SPAN].astype("<u8").tobytes() for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]


def decoding_table(lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and length for each 16 bits that can come next."""
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    spans = np.left_shift(1, LONGEST - lengths[used].astype(np.int64))
    symbols = np.zeros(1 << LONGEST, dtype=np.uint32)
    bits = np.ones(1 << LONGEST, dtype=np.int64)
    symbols[: spans.sum()] = np.repeat(used, spans)
    bits[: spans.sum()] = np.repeat(lengths[used], spans)
    return symbols, bits


def decode(payloads: list[bytes], checkpoints: list[bytes], counts: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of all rows, one after another; every span is decoded at the same time."""
    symbols, bits = table
    raw = np.frombuffer(b"".join(payloads) + b"\0\0\0\0", dtype=">u2").astype(np.uint32)
    windows = (raw[:-1] << np.uint32(16)) | raw[1:]
    begin = np.concatenate([[0], np.cumsum([8 * len(p) for p in payloads])])[:-1]
    spans = -(-counts // SPAN)
    at = np.frombuffer(b"".join(checkpoints), dtype="<u8").astype(np.int64) + np.repeat(begin, spans)
    sizes = np.full(len(at), SPAN)
    sizes[np.cumsum(spans) - 1] = counts - (spans - 1) * SPAN
    out = np.empty((SPAN, len(at)), dtype=np.uint32)
    last = len(windows) - 1
    for k in range(SPAN):
        window = windows[np.minimum(at >> 4, last)]
        ahead = (window >> (16 - (at & 15)).astype(np.uint32)) & np.uint32(0xFFFF)
        out[k] = symbols[ahead]
        at += bits[ahead]
    return out.T[np.arange(SPAN) < sizes[:, None]]


def _runs(counts: list[int]) -> Iterator[tuple[int, int]]:
    """Rows of a batch in runs of bounded size."""
    start = total = 0
    for k, n in enumerate(counts):
        total += n
        if total >= TOKENS_AT_ONCE or k == len(counts) - 1:
            yield start, k + 1
            start, total = k + 1, 0


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text: str = "text") -> None:
    """Encode all texts and write them to the new folder ``path``.

    Null ids come first; rows that share an id lie next to each other. A null text counts as empty, and every
    document ends with ``end_id``. An empty table gives a folder from which no documents are read.
    """
    spark, code, vocabulary = docs.sparkSession, id_code(vocabulary_size(tokenizer)), vocabulary_size(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(n, "id", F.xxhash64("text")).sortWithinPartitions("id")
    tokens = token_table(rows, "id", "text", end_id, tokenizer, "ordered-tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_buffer(), dtype=code), minlength=vocabulary) if len(ids.as_buffer()) > vocabulary else 0
            short = b"".join(x for x in batch.column(0).to_pylist() if len(x) <= vocabulary)
            total += np.bincount(np.frombuffer(short, dtype=code), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["token", "n"])

    counts = np.zeros(vocabulary, dtype=np.int64)
    for row in tokens.select("ids").mapInArrow(count, "token int, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[row["token"]] = row["n"]
    lengths = code_lengths(counts)
    codes = canonical(lengths)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _runs(batch.column("n_tokens").to_pylist()):
                own = batch.slice(a, b - a)
                ids = np.frombuffer(b"".join(own.column("ids").to_pylist()), dtype=code)
                bounds = np.concatenate([[0], np.cumsum(own.column("n_tokens").to_numpy())])
                payloads, checkpoints = encode(ids, bounds, lengths, codes)
                yield pa.RecordBatch.from_arrays([*[own.column(c) for c in ("id", "part", "before", "n_tokens")], pa.array(checkpoints, pa.binary()), pa.array(payloads, pa.binary())], names=["id", "part", "before", "n_tokens", "checkpoints", "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    tokens.mapInArrow(coded, f"id {kind}, part int, before long, n_tokens long, checkpoints binary, bits binary").write.parquet(f"{path}/documents")
    spark.createDataFrame(list(part_starts(tokens).items()), "part int, start long").write.parquet(f"{path}/parts")
    spark.createDataFrame([(int(t), int(lengths[t])) for t in np.flatnonzero(lengths)], "token int, bits int").write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a folder: id, start (tokens of all documents before), n_tokens, ids_crc32 and ids.

    ``ids`` are little-endian unsigned 32-bit integers, and ids_crc32 is their checksum.
    """
    code = {r["token"]: r["bits"] for r in spark.read.parquet(f"{path}/code").collect()}
    lengths = np.zeros(max(code, default=0) + 1, dtype=np.uint8)
    lengths[list(code)] = list(code.values())
    table = decoding_table(lengths, canonical(lengths))
    starts = {r["part"]: r["start"] for r in spark.read.parquet(f"{path}/parts").collect()}

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _runs(batch.column("n_tokens").to_pylist()):
                own = batch.slice(a, b - a)
                counts = own.column("n_tokens").to_numpy()
                raw = decode(own.column("bits").to_pylist(), own.column("checkpoints").to_pylist(), counts, table).astype("<u4").tobytes()
                ends = np.cumsum(4 * counts).tolist()
                ids = [raw[x:y] for x, y in zip([0, *ends], ends)]
                place = [starts[p] + q for p, q in zip(own.column("part").to_pylist(), own.column("before").to_pylist())]
                yield pa.RecordBatch.from_arrays([own.column("id"), pa.array(place, pa.int64()), own.column("n_tokens"), pa.array(map(zlib.crc32, ids), pa.int64()), *[pa.array(ids, pa.binary())] * with_ids], names=names)

    names = ["id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    rows = spark.read.parquet(f"{path}/documents")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decoded, f"id {kind}, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents to a new folder and read them back."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_path())
    return read_token_files(spark, path, with_ids=False).withColumnRenamed("id", "doc_id")
