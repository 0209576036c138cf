"""Reading the text tables, and tables that a job writes once to cut its lineage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.session import fresh_path
from aerocast.sources.tables import table_path

#: White space between words, as a Java pattern and as a word pattern.
WORD = r"[^\x20\x09-\x0D]+"


#: Most texts in one batch between Spark and Python workers.
TEXTS_IN_BATCH = 1000


def small_batches(spark: SparkSession) -> None:
    """Let the session pass at most ``TEXTS_IN_BATCH`` rows to a Python worker at once.

    Both sides hold a batch several times over, and texts are much longer than the values Spark's default is made for.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_IN_BATCH:
        spark.conf.set(setting, TEXTS_IN_BATCH)


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (documents, labels, pages, benchmark) of the data folder."""
    small_batches(spark)
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back.

    Later steps then start from files that every executor can read again, so
    a lost executor costs the reruns of its own tasks only.
    """
    small_batches(df.sparkSession)
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """``texts`` in parts of about ``most_bytes``, whatever the length of each text."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(size) - size) // most_bytes
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(texts))):
        yield texts.slice(start, end - start)


def training_part(doc_id) -> "F.Column":
    """True for the rows that labels may be learned from; the others are held out for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0, F.lit(True))
