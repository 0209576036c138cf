"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of hash groups are computed for each document. Every
pair of a group from the first and one from the second makes the key of one
hash table, so that 24 groups of 2 MinHashes (48 hashes) serve 144 tables of
4 hashes, which would otherwise need 576. Documents that meet in a table are
candidates; their whole shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.components import connected_components
from aerocast.llm.crowds import linked_within, paired_blocks
from aerocast.llm.key_filter import rows_with_keys
from aerocast.llm.shingles import mix, shared, shingles
from aerocast.llm.tables import read_text_table, stored

#: Groups in each collection, and MinHashes in each group. Two sets of similarity 0.75 meet in no
#: table once in 10,000 times: 2 * (1 - 0.75**2)**12.
GROUPS = 12
GROUP_HASHES = 2
#: Shared share of the union from which two documents are linked, in percent.
PERCENT = 75

#: Tables with at most so many documents compare them pair by pair; larger ones compare each with
#: a central document first and what that leaves apart in blocks.
SMALL_TABLE = 16
#: Of the 48 MinHashes, the least that candidates must share. Sets of similarity 0.75 share 36 on
#: average, and fewer than 22 once in 100,000 times.
LEAST_EQUAL = 22
_SHINGLES_AT_ONCE = 1 << 14


def _factors() -> np.ndarray:
    return mix(np.arange(1, 2 * GROUPS * GROUP_HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def minhash_groups(hashes: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit value for each hash group of a shingle set, those of the first collection first,
    and a byte of each MinHash, packed into 64-bit values."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        part = hashes[start : start + _SHINGLES_AT_ONCE]
        lowest = np.minimum(lowest, (part[None, :] * factors[:, None]).min(axis=1))
    grouped = lowest.reshape(-1, GROUP_HASHES)
    value = np.zeros(len(grouped), np.uint64)
    for column in grouped.T:
        value = mix(value ^ column)
    return value, mix(lowest).astype(np.uint8).view(np.uint64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole shingle set, its groups (``left``, ``right``) and ``marks`` of all MinHashes."""
    factors = _factors()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                groups, marks = (x.view(np.int64) for x in minhash_groups(found, factors)) if len(found) else [np.zeros(0, np.int64)] * 2
                both = np.array([found.sum(dtype=np.uint64), mix(found ^ np.uint64(len(found))).sum(dtype=np.uint64)]).view(np.int64)
                rows.append((len(found), *both.tolist(), groups[:GROUPS], groups[GROUPS:], marks))
            size, one, two, left, right, marks = zip(*rows) if rows else [[]] * 6
            groups = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(left, groups), pa.array(right, groups), pa.array(marks, groups)],
                ["doc_id", "n_shingles", "set_1", "set_2", "left", "right", "marks"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_1 long, set_2 long, left array<long>, right array<long>, marks array<long>"
    )


def table_keys(sets: DataFrame) -> DataFrame:
    """``node`` and ``key`` for every hash table: each left group with each right group."""
    left = sets.select("node", "right", F.posexplode("left").alias("i", "x"))
    return left.select("node", "i", "x", F.posexplode("right").alias("j", "y")).select("node", F.xxhash64("i", "j", "x", "y").alias("key"))


def equal_minhashes(a: str, b: str) -> F.Column:
    """Number of equal bytes in two columns of ``marks``."""
    equal = F.lit(0)
    for k in range(2 * GROUPS * GROUP_HASHES // 8):
        differs = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        for shift in (4, 2, 1):  # any set bit of a byte reaches its lowest
            differs = differs.bitwiseOR(F.shiftrightunsigned(differs, shift))
        equal = equal + 8 - F.bit_count(differs.bitwiseAND(F.lit(0x0101010101010101)))
    return equal


def hash_tables(keys: DataFrame) -> DataFrame:
    """``key``, ``node``, ``size`` and ``centre`` (its lowest node) of every table that more than one node is in."""
    met = keys.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("centre")).where("size > 1")
    return stored(keys.join(met, "key"), "tables")


def crowds(tables: DataFrame) -> DataFrame:
    """The nodes of large tables by their ``centre``.

    Copies of a text meet in many tables, and the lowest nodes among them are
    the centres of most of these. So a node is listed a few times instead of
    once for each table.
    """
    return stored(tables.where(F.col("size") > SMALL_TABLE).select("centre", "node").distinct(), "crowds")


def centre_pairs(crowded: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of each node of a crowd and its centres."""
    return crowded.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b"))


def table_pairs(tables: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of nodes within the small tables."""
    small = tables.where(F.col("size") <= SMALL_TABLE)
    pairs = small.select("key", F.col("node").alias("a")).join(small.select("key", F.col("node").alias("b")), "key")
    return pairs.where("a < b").select("a", "b").distinct()


def _likely(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` that share enough MinHashes, and how many (``equal``)."""
    marks_a, marks_b = sets.select(F.col("node").alias("a"), F.col("marks").alias("marks_a")), sets.select(F.col("node").alias("b"), F.col("marks").alias("marks_b"))
    counted = pairs.join(marks_a, "a").join(marks_b, "b").select("a", "b", equal_minhashes("marks_a", "marks_b").alias("equal"))
    return counted.where(F.col("equal") >= LEAST_EQUAL)


def candidates(sets: DataFrame, tables: DataFrame, crowded: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` to compare: likely ones of small tables, and each node of a crowd with its most alike centre.

    Centres are compared with all others they meet, so that they hold a crowd together.
    """
    stars = stored(_likely(sets, centre_pairs(crowded)), "stars")
    best = stars.groupBy("b").agg(F.max_by("a", "equal").alias("a")).select("a", "b")
    between = stars.select("a", "b").join(crowded.select(F.col("centre").alias("b")).distinct(), "b", "left_semi").select("a", "b")
    pairs = best.union(between)
    return stored(pairs.union(_likely(sets, table_pairs(tables)).select("a", "b")).distinct(), "pairs")


def texts_of(docs: DataFrame, nodes: DataFrame, repeated: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the documents in the one column of ``nodes`` (and some others), each once.

    Only rows whose ``doc_id`` is among the ``repeated`` ones are grouped, so that few texts are ever sorted.
    """
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    rows = rows_with_keys(named, "node", nodes)
    return rows.join(repeated, "node", "left_anti").union(rows.join(repeated, "node", "left_semi").dropDuplicates(["node"]))


def verified(docs: DataFrame, pairs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: doc_id) whose shingle sets are similar enough."""
    texts = stored(texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")), repeated), "candidate_texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if a != last:
                    last, one = a, shingles(text_a.as_py())
                two = shingles(text_b.as_py())
                both = shared(one, two)
                keep.append(100 * both >= PERCENT * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    return first.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def crowd_links(docs: DataFrame, sets: DataFrame, crowded: DataFrame, links: DataFrame, repeated: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join what ``links`` leaves apart within a crowd; see ``crowds.paired_blocks``."""
    components = stored(connected_components(links), "components")
    # Crowds whose centres are linked are one crowd.
    own = components.select(F.col("node").alias("centre"), F.col("component").alias("own"))
    merged = crowded.join(own, "centre", "left").select(F.coalesce("own", "centre").alias("centre"), "node").distinct()
    blocks = stored(paired_blocks(merged, components, sets.select("node", "n_shingles")), "blocks")
    return linked_within(blocks.join(texts_of(docs, blocks.select("node"), repeated), "node"), PERCENT)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents with the same shingle set are one node from the start, so a
    group of exact copies costs as much as one document. All nodes that meet
    in a table are compared, unless they are linked through others already.

    A text of fewer than five words is one shingle; one without words (or
    null) has none and no links. A row without ``doc_id`` can't be referred
    to: its component is null and it is kept. Rows that repeat a ``doc_id``
    share its component; if their texts differ, any one of them is compared.
    Other columns are not read.
    """
    signed = stored(signatures(docs), "signatures")
    repeated = stored(signed.where("doc_id is not null").groupBy(F.col("doc_id").alias("node")).count().where("count > 1").select("node"), "repeated_ids")
    named = signed.where("doc_id is not null and n_shingles > 0")
    sets = stored(named.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("left").alias("left"), F.first("right").alias("right"), F.first("marks").alias("marks")), "shingle_sets")

    tables = hash_tables(table_keys(sets))
    crowded = crowds(tables)
    links = stored(verified(docs, candidates(sets, tables, crowded), repeated), "links")
    links = links.union(stored(crowd_links(docs, sets, crowded, links, repeated), "crowd_links"))

    # Copies follow the node of their shingle set.
    same = named.join(sets.select("set_1", "set_2", "node"), ["set_1", "set_2"]).where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links.union(same))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.join(groups, signed.doc_id == groups.node, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, one for each group of near duplicates: the lowest ``doc_id``.

    Of rows with the same ``doc_id`` one stays; rows without a ``doc_id`` all stay.
    """
    groups = near_duplicate_groups(docs).where("doc_id is not null")
    kept = groups.groupBy("doc_id").agg(F.count("*").alias("rows__"), F.min("kept").alias("kept__")).withColumnRenamed("doc_id", "id__")
    marked = docs.join(kept, docs.doc_id == kept["id__"], "left").where("coalesce(kept__, true)")
    once = marked.where("coalesce(rows__, 1) = 1").select(docs["*"])
    return once.unionByName(marked.where("rows__ > 1").select(docs["*"]).dropDuplicates(["doc_id"]))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the table documents."""
    return near_duplicate_groups(read_text_table(spark, root, "documents"))
