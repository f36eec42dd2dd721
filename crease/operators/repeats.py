"""Distinct rows of a large table in which few rows are repeated.

A plain distinct moves every whole row between executors. Here only a hash of
each row travels, eight bytes, to find the hashes that occur more than once.
Rows whose hash occurs once have no copy and stay where they are; the others
are compared whole, so rows that merely share a hash are both kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the map that tells rows without a copy: 8 MB at most, whatever the input, so it can always be broadcast.
#: More repeated rows fill it up, and then more rows are compared whole. Each hash sets up to three bits of one word,
#: so a row without a copy is taken for a repeated one only if all three are set by others.
MAP_BITS = 1 << 26
_WORD, _MASK, _HASH = "_repeats_word", "_repeats_mask", "_repeats_hash"


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each different row of ``rows`` once; nulls equal each other.

    ``rows`` is read more than once and must give the same rows each time.
    """
    columns = rows.columns
    row_hash = F.xxhash64(*columns)
    slot = F.pmod(F.col(_HASH), F.lit(MAP_BITS))
    word = F.shiftright(slot, 6).cast("int")
    bits = F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned({_HASH}, {at}) & 63 as int))" for at in (0, 32, 40)))
    # spread first: nearly all hashes differ, so counting them before the shuffle would only fill memory
    hashes = rows.select(row_hash.alias(_HASH)).repartition(_HASH).groupBy(_HASH).agg(F.count(F.lit(1)).alias("n"))
    repeated = hashes.where("n > 1").groupBy(word.alias(_WORD)).agg(F.bit_or(bits).alias(_MASK))
    marked = rows.withColumn(_HASH, row_hash).withColumn(_WORD, word).join(F.broadcast(repeated), _WORD, "left")
    suspect = F.coalesce(F.col(_MASK).bitwiseAND(bits) == bits, F.lit(False))
    compared = marked.where(suspect).select(*columns)
    return marked.where(~suspect).select(*columns).unionByName(compared.repartition(*columns).dropDuplicates(columns))
