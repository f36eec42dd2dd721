"""Tables written on the way from one step to the next."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from crease.llm.tables import BATCH_BYTES, stored


def test_long_texts_reach_python_workers_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["rows", "bytes"])

    texts = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    found = stored(texts.mapInArrow(sizes, "rows long, bytes long"), "sizes").collect()
    assert sum(r.rows for r in found) == 200
    assert max(r.bytes for r in found) < BATCH_BYTES + 200_000
    # the session's own queries keep their setting
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
