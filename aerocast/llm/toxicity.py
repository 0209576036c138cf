"""Toxic spans by a linear-chain conditional random field.

Labels exist for documents only, so tokens are labelled first: a word is taken
as toxic where it occurs in toxic documents and far more often there than in
others. The field learns to tag such tokens from their form and their
neighbours. Forward-backward marginals give the spans, and their largest and
summed values the score of a document.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.shingles import words
from aerocast.llm.tables import WORD, read_text_table, training_part

#: Labelled documents of each class that the model is fitted on at most, chosen by a hash of their ids.
TRAINING_DOCS = 2500
#: A toxic word occurs in at least so many toxic documents, and in so many times as many of them as of the others.
LEAST_DOCS, LEAST_RATIO = 3, 8
#: Tokens that one chain covers; a longer text is a row of chains.
CHAIN = 64
BUCKETS = 1 << 16
_MARKS = b".,;:!?\"'()|#*$%&<>-"
_WORD = re.compile(WORD)


def _forms(distinct: list[bytes]) -> np.ndarray:
    """Feature buckets of words: the word without marks, and its ending."""
    plain = [w.strip(_MARKS) for w in distinct]
    return np.array([(zlib.crc32(w) % BUCKETS, zlib.crc32(b"-" + w[-3:]) % BUCKETS) for w in plain], np.int64).reshape(-1, 2)


class ToxicSpans:
    """The field (states: ordinary, toxic) and the calibration of document scores."""

    def __init__(self, texts: list[str], toxic: list[int]):
        self.weights = np.zeros((4, BUCKETS))  # of the word, its ending, and the words before and after
        self.start, self.step = np.zeros(2), np.zeros((2, 2))
        self.scale = np.zeros(3)
        self._fit_field(texts, toxic, self._toxic_words(texts, toxic))
        self._calibrate(texts, np.array(toxic, float))

    @staticmethod
    def _toxic_words(texts: list[str], toxic: list[int]) -> set[bytes]:
        """Words that mark toxic documents. Only those of toxic documents are ever counted in others."""
        stems = lambda label: ({w.strip(_MARKS) for w in words(t)} for t, k in zip(texts, toxic) if k == label)
        seen: Counter = Counter()
        for found in stems(1):
            seen.update(found)
        seen = Counter({w: n for w, n in seen.items() if w and n >= LEAST_DOCS})
        others: Counter = Counter()
        for found in stems(0):
            others.update(found & seen.keys())
        docs = [max(1, toxic.count(k)) for k in (0, 1)]
        return {w for w, n in seen.items() if n / docs[1] >= LEAST_RATIO * (others[w] + 0.5) / docs[0]}

    def _features(self, parts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature buckets of all tokens laid out in chains, which cells hold a token, and the first chain of each text."""
        coded = pa.array([w for p in parts for w in p], pa.binary()).dictionary_encode()
        forms = _forms(coded.dictionary.to_pylist())
        sizes = np.array([len(p) for p in parts], np.int64)
        chains = -(-sizes // CHAIN)
        first = np.cumsum(chains) - chains
        at = np.arange(sizes.sum()) + np.repeat(first * CHAIN - np.cumsum(sizes) + sizes, sizes)
        token = np.full(chains.sum() * CHAIN, -1, np.int64)
        token[at] = coded.indices.to_numpy() if len(at) else at
        token = token.reshape(-1, CHAIN)
        return (forms if len(forms) else np.zeros((1, 2), np.int64)), token, first

    def _emissions(self, forms: np.ndarray, token: np.ndarray) -> np.ndarray:
        """How much each token's features speak for the toxic state."""
        own = self.weights[0][forms[:, 0]] + self.weights[1][forms[:, 1]]
        before, after = self.weights[2][forms[:, 0]], self.weights[3][forms[:, 0]]
        score = own[token]
        score[:, 1:] += before[token[:, :-1]]
        score[:, :-1] += np.where(token[:, 1:] >= 0, after[token[:, 1:]], 0)
        return np.where(token >= 0, score, 0)

    def _marginals(self, emission: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the toxic state at each token, and expected transitions over all chains."""
        n, length = emission.shape
        local = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))], 2)
        move, forward, backward = np.exp(self.step), np.empty((n, length, 2)), np.ones((n, length, 2))
        forward[:, 0] = np.exp(self.start) * local[:, 0]
        forward[:, 0] /= forward[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            forward[:, t] = forward[:, t - 1] @ move * local[:, t]
            forward[:, t] /= forward[:, t].sum(1, keepdims=True)
        inside = token >= 0
        for t in range(length - 2, -1, -1):
            backward[:, t] = np.where(inside[:, t + 1, None], (backward[:, t + 1] * local[:, t + 1]) @ move.T, 1)
            backward[:, t] /= backward[:, t].sum(1, keepdims=True)
        both = forward * backward
        toxic = np.where(inside, both[:, :, 1] / both.sum(2), 0)
        pairs = forward[:, :-1, :, None] * move * (local * backward)[:, 1:, None, :]
        pairs = pairs / pairs.sum((2, 3), keepdims=True) * inside[:, 1:, None, None]
        return toxic, pairs.sum((0, 1))

    def _fit_field(self, texts: list[str], toxic: list[int], bad: set[bytes], rounds: int = 60) -> None:
        """Gradient steps (with per-weight step sizes) on the chains with toxic tokens and one other chain from anywhere in each text."""
        tagged, others = [], []
        for text, label in zip(texts, toxic):
            parts = words(text)
            mark = np.array([label and w.strip(_MARKS) in bad for w in parts], float)
            cut = [(parts[i : i + CHAIN], mark[i : i + CHAIN]) for i in range(0, len(parts), CHAIN)]
            tagged += [c for c in cut if c[1].any()]
            if clean := [c for c in cut if not c[1].any()]:
                others.append(clean[zlib.crc32(text.encode("utf-8", "surrogatepass")) % len(clean)])
        chosen = tagged + others
        if not tagged:
            self.start[1] = -8.0
            return
        forms, token, _ = self._features([c[0] for c in chosen])
        truth = np.zeros(token.shape)
        for row, (_, mark) in enumerate(chosen):
            truth[row, : len(mark)] = mark
        inside = token >= 0
        state = truth.astype(int)
        pairs = np.zeros((2, 2))
        np.add.at(pairs, (state[:, :-1][inside[:, 1:]], state[:, 1:][inside[:, 1:]]), 1)
        size = [np.full(self.weights.shape, 1e-8), np.full(2, 1e-8), np.full((2, 2), 1e-8)]
        for _ in range(rounds):
            marginal, expected = self._marginals(self._emissions(forms, token), token)
            error = np.where(inside, truth - marginal, 0)
            slope = np.zeros_like(self.weights)
            np.add.at(slope[0], forms[token[inside], 0], error[inside])
            np.add.at(slope[1], forms[token[inside], 1], error[inside])
            np.add.at(slope[2], forms[token[:, :-1][inside[:, 1:]], 0], error[:, 1:][inside[:, 1:]])
            np.add.at(slope[3], forms[token[:, 1:][inside[:, 1:]], 0], error[:, :-1][inside[:, 1:]])
            first = np.array([-error[:, 0].sum(), error[:, 0].sum()])
            for value, change, seen in zip((self.weights, self.start, self.step), (slope - 0.05 * self.weights, first, pairs - expected), size):
                seen += change**2
                value += 0.5 * change / np.sqrt(seen)

    def tag(self, texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest and summed marginal of each text, and the positions of its toxic words."""
        parts = [words(t) for t in texts]
        forms, token, first = self._features(parts)
        summary, places = np.zeros((len(texts), 2)), [np.zeros(0, np.int64)] * len(texts)
        if len(token):
            marginal, _ = self._marginals(self._emissions(forms, token), token)
            some = np.flatnonzero([len(p) > 0 for p in parts])
            summary[some, 0] = np.maximum.reduceat(marginal.max(1), first[some])
            # Many faint marginals of a long text are no evidence.
            summary[some, 1] = np.add.reduceat(np.where(marginal > 0.5, marginal, 0).sum(1), first[some])
            for k in np.flatnonzero(summary[:, 0] > 0.5):
                places[k] = np.flatnonzero(marginal[first[k] : first[k] + -(-len(parts[k]) // CHAIN)].ravel() > 0.5)
        return summary, places

    def _calibrate(self, texts: list[str], toxic: np.ndarray) -> None:
        summary = np.concatenate([self.tag(texts[i : i + 200])[0] for i in range(0, len(texts), 200)]) if texts else np.zeros((0, 2))
        inputs = self._inputs(summary)
        for _ in range(30):  # Newton steps of a logistic regression
            p = 1 / (1 + np.exp(-inputs @ self.scale))
            curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(3)
            self.scale += np.linalg.solve(curve, inputs.T @ (toxic - p) - 0.1 * self.scale)

    @staticmethod
    def _inputs(summary: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(summary)), summary[:, 0], np.log1p(summary[:, 1])])

    def score(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._inputs(summary) @ self.scale))


def fit_toxic_spans(docs: DataFrame, labels: DataFrame) -> ToxicSpans:
    """Fit the model on at most ``TRAINING_DOCS`` labelled documents of each class."""
    known = labels.where(F.col("toxic").isin(0, 1) & training_part(F.col("doc_id")) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS) for k in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "toxic").distinct().orderBy("doc_id", "toxic", "text").collect()
    return ToxicSpans([r.text or "" for r in rows], [int(r.toxic) for r in rows])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` gives ``toxic`` for some ids; a fifth of them is held out.
    ``spans`` are the character offsets of toxic words. A null or empty text
    has the score of a text without toxic words. Without labels every text
    scores 0.5. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxic_spans(docs, labels))

    @F.arrow_udf("score double, spans array<struct<start: int, end: int>>")
    def judge(texts: pa.Array) -> pa.Array:
        scores, spans = [], []
        for i in range(0, len(texts), 200):
            part = texts.slice(i, 200).to_pylist()
            summary, places = shared.value.tag(part)
            scores += shared.value.score(summary).tolist()
            for text, at in zip(part, places):
                found = [m.span() for m in _WORD.finditer(text)] if len(at) else []
                spans.append([dict(zip(("start", "end"), found[k])) for k in at])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, kind)], ["score", "spans"])

    found = docs.select("doc_id", judge(F.col("text").cast("string")).alias("judged"))
    return found.select(
        "doc_id", (~training_part(F.col("doc_id"))).alias("held_out"), "judged.score", (F.col("judged.score") >= 0.5).cast("int").alias("predicted"), "judged.spans"
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of the table documents, learned from the table labels."""
    return toxicity_scores(read_text_table(spark, root, "documents"), read_text_table(spark, root, "labels"))
