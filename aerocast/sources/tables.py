"""Reading the landed tables of a data folder under their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, root).requests``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
