"""A bitmap that leaves out most rows without a wanted key before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the bitmap; it takes 8 MB whatever the number of keys.
BITS = 1 << 26


def rows_with_keys(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in the one column of ``wanted``, and a few others that share a bit with one.

    An exact join has to follow; it then has little left to shuffle.
    """
    bit = lambda column: F.pmod(F.xxhash64(column), F.lit(BITS)) + 1
    set_bits = wanted.select(bit(wanted.columns[0]).alias("bit__"))
    parts = set_bits.groupBy(F.expr("bitmap_bucket_number(bit__)").alias("part")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit__))").alias("bits"))
    maps = {r.part: np.frombuffer(r.bits, np.uint8) for r in parts.toLocalIterator()}
    size = max((len(m) for m in maps.values()), default=1)
    bitmap = np.zeros(-(-BITS // (8 * size)) * size, np.uint8)
    for part, bits in maps.items():
        bitmap[(part - 1) * size : part * size] = bits
    shared, names = rows.sparkSession.sparkContext.broadcast(bitmap), rows.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("bit__").to_numpy() - 1
            yield batch.filter(pa.array(shared.value[at // 8] >> (at % 8) & 1 == 1)).select(names)

    return rows.withColumn("bit__", bit(key)).mapInArrow(keep, rows.schema)
