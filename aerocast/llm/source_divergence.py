"""How the vocabulary of each source differs from other sources and from its whole language.

Two passes read the texts. The first counts in how many documents a term
occurs; the frequent ones are kept, sorted, and compiled into minimal acyclic
transducers. The second streams the texts through them, which leaves a place in
the order of terms instead of a text for each count. Places also settle ties.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.llm.tables import read_text_table, stored
from aerocast.llm.transducer import Builder, Transducer

#: Documents of its language that a kept term occurs in, at least.
LEAST_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Probabilities are whole numbers of this part.
PARTS = 1_000_000_000

#: Edges of one transducer, and of all that are broadcast at once (16 bytes each). Larger
#: vocabularies are counted in several passes over the texts.
TRANSDUCER_EDGES = 1 << 20
PASS_EDGES = 1 << 23
#: Counts that a task holds before it hands them on; what comes twice is added up later.
HELD_COUNTS = 1 << 18
#: Terms of a block, and sources on one side of it, that one task compares.
BLOCK_BITS = 12
BLOCK_SOURCES = 128

#: ASCII letters in lower case and all bytes of other characters; anything else divides terms.
_LETTERS = bytes(b | 0x20 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters, A-Z in lower case."""
    return text.translate(_LETTERS).split()


def _counted(batches: Iterator[pa.RecordBatch], group: list[str], found: Callable[[bytes], object], rows: Callable[[dict], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """Counts of what ``found`` gives for each text, by the columns ``group``, handed to ``rows`` whenever many are held."""
    held: dict[tuple, Counter] = defaultdict(Counter)
    size = 0
    for batch in batches:
        for *key, text in zip(*(batch.column(name).to_pylist() for name in group), batch.column("text")):
            counter = held[tuple(key)]
            size -= len(counter)
            counter.update(found(text.as_py()))
            size += len(counter)
            if size >= HELD_COUNTS:
                yield from rows(held)
                held.clear()
                size = 0
    yield from rows(held)


def kept_terms(texts: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang``, ``term`` (bytes) and ``place`` of every term in ``least`` documents of its language.

    ``place`` ascends with ``lang`` and ``term``; terms next to each other
    mostly have places next to each other.
    """

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang,), counter in held.items():
            columns = [pa.array([lang] * len(counter), pa.string()), pa.array(list(counter), pa.binary()), pa.array(list(counter.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(batches, ["lang"], lambda text: set(terms(text)), rows)

    found = texts.select("lang", "text").mapInArrow(count, "lang string, term binary, docs long")
    kept = found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)
    return stored(kept.select("lang", "term").orderBy("lang", "term").withColumn("place", F.monotonically_increasing_id()), "kept_terms")


def language_key(lang: str) -> bytes:
    """What stands before a term of ``lang``, so that keys sort like (lang, term)."""
    return lang.encode("utf-8", "surrogatepass").replace(b"\0", b"\0\xff") + b"\0"


def transducers(kept: DataFrame) -> DataFrame:
    """``first`` (place of its first term), ``edges`` and ``data`` of transducers for all of ``kept``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            data = builder.finish()
            return pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([len(builder.edges)], pa.int64()), pa.array([data], pa.binary())], ["first", "edges", "data"])

        builder, first, following = None, 0, 0
        for batch in batches:
            for lang, term, place in zip(*(batch.column(name).to_pylist() for name in ("lang", "term", "place"))):
                if builder is not None and (place != following or len(builder.edges) >= TRANSDUCER_EDGES):
                    yield packed()
                    builder = None
                if builder is None:
                    builder, first = Builder(), place
                builder.add(language_key(lang) + term)
                following = place + 1
        if builder is not None:
            yield packed()

    return stored(kept.orderBy("place").mapInArrow(build, "first long, edges long, data binary"), "transducers")


def _passes(built: DataFrame) -> Iterator[list]:
    """Rows of ``transducers`` that are small enough together to be broadcast at once."""
    chosen, edges = [], 0
    for row in built.select("first", "edges").orderBy("first").toLocalIterator():
        if chosen and edges + row.edges > PASS_EDGES:
            yield built.where(F.col("first").between(chosen[0], chosen[-1])).collect()
            chosen, edges = [], 0
        chosen.append(row.first)
        edges += row.edges
    if chosen:
        yield built.where(F.col("first").between(chosen[0], chosen[-1])).collect()


def term_counts(texts: DataFrame, built: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``place`` and ``count`` of every kept term that occurs in a source."""
    counts = None
    for rows in _passes(built):
        shared = texts.sparkSession.sparkContext.broadcast([(row.first, bytes(row.data)) for row in rows])

        def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [(first, Transducer(data)) for first, data in shared.value]

            def rows(held: dict) -> Iterator[pa.RecordBatch]:
                for (lang, source), counter in held.items():
                    start, times = language_key(lang), np.fromiter(counter.values(), np.int64, len(counter))
                    keys = [start + term for term in counter]
                    for first, part in parts:
                        place = part.places(keys)
                        known = place >= 0
                        number = int(known.sum())
                        columns = [pa.array([lang] * number, pa.string()), pa.array([source] * number, pa.string()), pa.array(first + place[known]), pa.array(times[known])]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "place", "count"])

            return _counted(batches, ["lang", "source"], terms, rows)

        found = texts.mapInArrow(recount, "lang string, source string, place long, count long")
        counts = found if counts is None else counts.union(found)
    if counts is None:
        counts = texts.sparkSession.createDataFrame([], "lang string, source string, place long, count long")
    return stored(counts.groupBy("lang", "source", "place").agg(F.sum("count").alias("count")), "term_counts")


def _probability(count: str, size: str) -> Column:
    """Smoothed probability in whole ``PARTS``; ``size`` is the sum of counts and twice the number of terms."""
    return F.expr(f"1 + (cast({PARTS} as decimal(19, 0)) * cast({count} + 2 as decimal(19, 0))) div {size}")


def distinctive_terms(counts: DataFrame, sizes: DataFrame, kept: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The terms that a source uses more than its language does, those with the greatest difference first."""
    whole = counts.withColumn("all", F.sum("count").over(Window.partitionBy("place")))
    both = whole.join(sizes, ["lang", "source"]).withColumn("p", _probability("count", "size")).withColumn("q", _probability("all", "lang_size"))
    value = both.where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place"))
    first = value.withColumn("rank", rank).where(F.col("rank") <= top)
    return first.join(kept.select("place", F.col("term").cast("string").alias("item")), "place").select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")


def probabilities(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``_probability`` in numpy: long division by thousands stays exact in 64 bits."""
    rest, result = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, sizes)
        result = result * 1000 + digit
    return result + 1


def source_distances(counts: DataFrame, sizes: DataFrame, kept: DataFrame) -> DataFrame:
    """For each source, every other one of its language, the most different first.

    A task compares a block of terms for up to ``BLOCK_SOURCES`` sources on
    either side, so neither many terms nor many sources meet in one place.
    """
    number = sizes.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).alias("sides"))
    tiled = sizes.join(number, "lang").withColumn("side", F.pmod(F.xxhash64("source"), F.col("sides")))
    block = F.shiftright("place", BLOCK_BITS)
    # A block without terms makes sure that languages without kept terms have pairs too.
    blocks = kept.groupBy("lang", block.alias("block")).agg(F.count("*").alias("terms")).union(number.select("lang", F.lit(-1).cast("long"), F.lit(0).cast("long")))
    members = blocks.join(tiled, "lang").select("lang", "block", "source", "side", "sides", "size", "terms", F.lit(None).cast("long").alias("place"), F.lit(0).cast("long").alias("count"))
    rows = members.union(counts.join(tiled, ["lang", "source"]).select("lang", block, "source", "side", "sides", "size", F.lit(0).cast("long"), "place", "count"))
    met = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)))
    met = met.withColumn("x", F.least("side", "other")).withColumn("y", F.greatest("side", "other")).drop("sides", "other")

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        member = table.filter(pa.compute.is_null(table["place"]))
        names, side, size = member["source"].to_pylist(), member["side"].to_numpy(), member["size"].to_numpy()
        total = member["terms"][0].as_py()
        count = table.filter(pa.compute.is_valid(table["place"]))
        row = {name: i for i, name in enumerate(names)}
        places, column = np.unique(count["place"].to_numpy(), return_inverse=True)
        # One more column stands for all terms that no source here uses.
        matrix = np.zeros((len(names), len(places) + 1), np.int64)
        matrix[[row[name] for name in count["source"].to_pylist()], column] = count["count"].to_numpy()
        times = np.append(np.ones(len(places), np.int64), total - len(places))
        p = probabilities(matrix, np.maximum(size, 1)[:, None])
        order = np.array(sorted(range(len(names)), key=names.__getitem__), np.int64)
        x, y = key[2].as_py(), key[3].as_py()
        one, two, value = [], [], []
        for at, i in enumerate(order):
            others = order[at + 1 :]
            if x != y:
                others = others[side[others] != side[i]]
            gap = p[others] - p[i]
            one += [names[i]] * len(others)
            two += [names[j] for j in others]
            value.append((gap * gap // (p[others] + p[i]) * times).sum(axis=1))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()), "one": pa.array(one, pa.string()), "two": pa.array(two, pa.string()), "value": np.concatenate(value)})

    pairs = met.groupBy("lang", "block", "x", "y").applyInArrow(compare, "lang string, one string, two string, value long")
    summed = pairs.groupBy("lang", "one", "two").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("two").alias("item")), F.struct(F.col("two").alias("source"), F.col("one").alias("item"))))
    both = summed.select("lang", "value", ways.alias("way")).select("lang", "way.*", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return both.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources in ``docs`` (``text``, ``lang``, ``source``) by their kept terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` lists every other source of the language by its distance,
    part ``term`` the ``top`` terms that the source prefers. Both sum the
    squared difference of two probabilities over their sum, in whole numbers.
    Nulls count as empty texts or names. Every row counts, repeated ones too.
    Sources without kept terms are listed in pairs; a source alone in its
    language has none. An empty table gives no rows; other columns are not read.
    """
    texts = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")]).withColumn("text", F.col("text").cast("binary"))
    kept = kept_terms(texts, least)
    counts = term_counts(texts, transducers(kept))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    used = counts.groupBy("lang", "source").agg(F.sum("count").alias("used"))
    groups = texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(vocabulary, "lang", "left").fillna(0, ["used", "terms"])
    smoothed = 2 * F.col("terms")
    sizes = stored(groups.select("lang", "source", (F.col("used") + smoothed).alias("size"), (F.sum("used").over(Window.partitionBy("lang")) + smoothed).alias("lang_size")), "source_sizes")
    return source_distances(counts, sizes, kept).union(distinctive_terms(counts, sizes, kept, top))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the sources of the table documents."""
    return source_divergence(read_text_table(spark, root, "documents"))
