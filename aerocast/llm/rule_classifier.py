"""Quality classifier: a sparse ensemble of rules over text statistics.

Small trees are grown on labelled rows; every path in them is a rule, a
conjunction of thresholds. A lasso logistic regression keeps the rules that
matter, and those become one Spark column expression.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from aerocast.llm.tables import read_text_table, stored, training_part

#: Labelled rows that the model is fitted on at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
TREES, DEPTH = 20, 3
#: Strength of the lasso.
PENALTY = 0.002
THRESHOLD = 0.3

STATISTICS = ["log_words", "word_length", "symbols", "upper", "marks", "digits", "other_bytes", "distinct_words", "distinct_lines", "line_words"]


def _kinds() -> np.ndarray:
    kind = np.zeros(256, np.uint8)
    for k, chars in enumerate((b"#*$%&|<>", bytes(range(65, 91)), b"!?;:()\"'", b"0123456789", bytes(range(128, 256))), 1):
        kind[list(chars)] = k
    return kind


_KIND = _kinds()


def statistics_of(text: bytes) -> list[float]:
    """``STATISTICS`` of one text; shares are of its bytes, words or lines."""
    words, lines = text.split(), text.split(b"\n")
    n, size = max(1, len(words)), max(1, len(text))
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=6) / size
    return [math.log1p(len(words)), (size - n) / n, *kinds[1:].tolist(), len(set(words)) / n, len(set(lines)) / len(lines), math.log1p(n / len(lines))]


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics_of(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))


def tree_rules(description: str) -> list[tuple[tuple[int, bool, float], ...]]:
    """Every path of the trees in a model's printed form: (statistic, whether above, threshold) of each step."""
    rules, path = {}, []
    for line in description.splitlines():
        if step := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(step[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(step[2]), step[3] == ">", float(step[4])))]
            rules[tuple(sorted({p[1] for p in path}))] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def rule_column(rule: tuple[tuple[int, bool, float], ...], statistics: Column) -> Column:
    """1.0 where every step of the rule holds, else 0.0."""
    holds = F.lit(True)
    for k, above, threshold in rule:
        holds = holds & ((statistics[k] > threshold) if above else (statistics[k] <= threshold))
    return holds.cast("double")


def fit_rules(rows: DataFrame, statistics: Column) -> Column:
    """A column expression for the probability of ``label`` 1, fitted on ``rows``.

    Without rows of both labels the expression is their mean, or 0.5 without any.
    """
    seen = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        return F.lit(float(next(iter(seen), 0.5)))
    values = rows.select("label", *[statistics[k].alias(n) for k, n in enumerate(STATISTICS)])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, minInstancesPerNode=5).fit(VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(values))
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return F.lit(seen.get(1.0, 0) / sum(seen.values()))
    named = rows.select("label", *[rule_column(r, statistics).alias(f"r{k}") for k, r in enumerate(rules)])
    ready = VectorAssembler(inputCols=named.columns[1:], outputCol="features").transform(named).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=100, standardization=False).fit(ready)
    total = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients.toArray().tolist()):
        if weight:
            total = total + weight * rule_column(rule, statistics)
    return 1 / (1 + F.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` gives ``quality`` for some ids; a fifth of them is held out. A
    null text counts as empty. Rows without ``doc_id`` are scored like all
    others. Other columns are not read.
    """
    measured = stored(docs.select("doc_id", text_statistics(F.col("text").cast("string")).alias("statistics")), "text_statistics")
    known = labels.where(F.col("quality").isin(0, 1) & training_part(F.col("doc_id"))).select("doc_id", F.col("quality").cast("double").alias("label"))
    sample = measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).select("label", "statistics")
    score = fit_rules(stored(sample, "training_rows"), F.col("statistics"))
    return measured.select("doc_id", (~training_part(F.col("doc_id"))).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the table documents, learned from the table labels."""
    return quality_scores(read_text_table(spark, root, "documents"), read_text_table(spark, root, "labels"))
