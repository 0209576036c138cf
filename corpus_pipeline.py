"""From raw documents to token files: the steps that prepare a training corpus, in order.

Each step takes ``(spark, docs, root)``: the documents that the step before it
kept, and the data folder with the other tables. All steps but the last return
rows with the columns of the table documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.llm.decontamination import decontaminated
from aerocast.llm.mixing import mixed_documents
from aerocast.llm.near_duplicates import without_near_duplicates
from aerocast.llm.quality_rules import passing_quality_rules
from aerocast.llm.tables import read_text_table, stored
from aerocast.llm.token_files import tokenize_documents


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the basic counts and lie in the perplexity band of their language."""
    return passing_quality_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the table benchmark."""
    return decontaminated(docs, read_text_table(spark, root, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the mix; the result is their index."""
    return tokenize_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate documents", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("token files", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all steps to the table documents; each one's result is written before the next reads it."""
    docs = read_text_table(spark, root, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, root), name.replace(" ", "_"))
    return docs
