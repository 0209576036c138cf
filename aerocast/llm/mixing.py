"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.llm.tables import WORD, read_text_table

#: No source is repeated more often than this.
MAX_EPOCHS = 3
#: Parts of a source that the fractional repetition is chosen from.
PARTS = 4096


def source_targets(sizes: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets add up to all sizes (or to all caps, if ``max_epochs`` is
    below 1). A source takes its weight's share of what is not taken by capped
    sources, and at most ``max_epochs`` times its own size. Sources reach
    their caps in ascending order of cap by weight, so the level at which
    each would be filled follows from running sums, without repeated passes.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_level = Window.orderBy(F.col("source_size") / F.col("weight"), "rank")
    every = Window.partitionBy()
    capped = F.sum(cap).over(by_level) - cap
    rest = F.sum("weight").over(every) - F.sum("weight").over(by_level) + F.col("weight")
    level = (F.sum("source_size").over(every) - capped) / rest
    # The level of the first source that stays under its cap holds for all after it.
    ranked = sizes.withColumn("cap__", cap).withColumn("level__", level)
    free = F.min(F.when(F.col("level__") * F.col("weight") <= F.col("cap__"), F.struct(F.col("source_size") / F.col("weight"), F.col("rank"), F.col("level__").alias("level")))).over(every)["level"]
    return ranked.withColumn("target", F.least("cap__", F.coalesce(free * F.col("weight"), F.col("cap__")))).drop("cap__", "level__")


def repetitions(sizes: np.ndarray, target: float, most: int) -> np.ndarray:
    """How often each part of one source is taken, at most ``most`` times, for all to add up to about ``target``.

    After the whole repetitions, parts are taken once more in their order
    wherever they fit into what is missing. If all that fit do not fill it,
    because one part is most of its source, they are repeated further.
    """
    total = int(sizes.sum())
    whole = min(int(target // total), most) if total else 0
    times, missing = np.full(len(sizes), whole), target - whole * total
    for _ in range(most - whole):
        for k in np.flatnonzero((sizes > 0) & (sizes <= missing)):
            if sizes[k] <= missing:
                times[k] += 1
                missing -= sizes[k]
    # One part more than fits, if that brings the source nearer to its target.
    spare = np.flatnonzero((sizes > 0) & (times < most))
    if len(spare) and sizes[spare].min() < 2 * missing:
        times[spare[sizes[spare].argmin()]] += 1
    return times


def mix_sources(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """How often each row of ``docs`` (``doc_id``, ``text``, ``source``) enters the mix.

    Adds ``size__`` (words), ``source_size__``, ``target__`` and ``times__``.
    Sources weigh 1, 2, 3, 1, ... in the order of their names, the null source
    last. Every document of a source is taken as many whole times as its
    target allows; the rest of the target is filled by ``repetitions`` of the
    source's parts, into which documents are dealt by a seeded hash of
    ``doc_id``. Reruns choose the same documents. A null
    text has no words. Sources without words have target 0. Other columns are
    kept and not looked at.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS))
    sized = docs.withColumn("size__", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).withColumn("part__", part)
    parts = sized.groupBy("source", "part__").agg(F.sum("size__").alias("part_size"))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    # One row per source from here on.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    targets = source_targets(sizes.withColumn("rank", rank).withColumn("weight", (F.col("rank") - 1) % 3 + 1), max_epochs)

    def choose(source: pd.DataFrame) -> pd.DataFrame:
        source = source.sort_values("number__")
        times = repetitions(source["part_size"].to_numpy(), source["target__"].iloc[0], math.ceil(max_epochs))
        return source.assign(times__=times)[["name__", "number__", "source_size__", "target__", "times__"]]

    # A source has at most PARTS rows here, however many documents it holds.
    chosen = (
        parts.withColumnRenamed("source", "name__").join(targets, F.col("name__").eqNullSafe(F.col("source")))
        .select("rank", "name__", F.col("part__").alias("number__"), "part_size", F.col("source_size").alias("source_size__"), F.col("target").alias("target__"))
        .groupBy("rank").applyInPandas(choose, "name__ string, number__ long, source_size__ long, target__ double, times__ int")
    )
    return sized.join(chosen, F.col("source").eqNullSafe(F.col("name__")) & (F.col("part__") == F.col("number__"))).drop("part__", "number__", "name__")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it."""
    mixed = mix_sources(docs).where("times__ > 0")
    return mixed.withColumn("copy__", F.explode(F.sequence(F.lit(1), "times__"))).select(docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the table documents: size of each, its source's size and target, and the words taken."""
    mixed = mix_sources(read_text_table(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", F.col("size__").alias("size"), F.col("source_size__").alias("source_size"), F.col("target__").alias("target"), (F.col("size__") * F.col("times__")).alias("taken"))
