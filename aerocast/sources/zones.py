"""Zone tables: where jobs store what they produce, and idempotent writes.

Every stored table lives under the session's shared checkpoint folder, in a
sub-folder named after the input data folder, so reruns over the same input
land in the same place and runs over different inputs never mix.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerocast.session import work_path


def _slug(root: str) -> str:
    tail = re.sub(r"[^A-Za-z0-9_.-]+", "_", root.rstrip("/").split("/")[-1] or "root")
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def zone_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Path of a stored table for jobs over the data folder ``root``."""
    return work_path(spark, "zones", _slug(root), *parts)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Replace exactly the partitions present in ``df``: rerunning the same input is idempotent."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (
        df.hint("rebalance", *[F.col(c) for c in cols])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame | None:
    """The table at ``path``, or None while nothing has been stored there."""
    try:
        return spark.read.options(**options).schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_partitions(spark: SparkSession, path: str, schema: StructType, column: str, values: list) -> DataFrame | None:
    """The partitions of the table at ``path`` whose ``column`` is among ``values``; None if it has none of them.

    Other partitions are neither listed nor read.
    """
    names = ",".join("__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values)
    return read_stored(spark, f"{path}/{column}={{{names}}}", schema, basePath=path) if values else None


def append_new(df: DataFrame, path: str, key: str, partition_by: str, values: list | None = None) -> None:
    """Append the rows whose ``key`` their partition of the table lacks, so nothing stored is lost or repeated.

    Only partitions that ``df`` has rows for are read; name them in ``values``
    if finding them out costs much. Rows without a date have a partition of
    their own.
    """
    if values is None:
        values = [row[0] for row in df.select(partition_by).distinct().collect()]
    held = read_partitions(df.sparkSession, path, df.schema, partition_by, values)
    if held is not None:
        held = held.select(F.col(key).alias("_key"), F.col(partition_by).alias("_part"))
        df = df.join(held, F.col(key).eqNullSafe(F.col("_key")) & F.col(partition_by).eqNullSafe(F.col("_part")), "left_anti")
    df.hint("rebalance", F.col(partition_by)).write.mode("append").partitionBy(partition_by).parquet(path)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
