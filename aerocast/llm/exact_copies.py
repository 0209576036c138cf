"""Exact copies among documents by two-pass Bloom filtering, as DataFrame expressions alone.

Most texts occur once, so most rows need no partner. The first pass sets a few
bits for the hash of each text and keeps the bits that were set more than once.
The second pass looks up each row's bits: a row with a bit that no other text
shares has no copy and passes straight through. Only the rest is shuffled and
grouped by the whole hash, so a wrong guess of the filter costs time, not copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.tables import read_text_table, stored

#: White space that doesn't tell texts apart: blanks and ASCII control spaces.
SPACES = r"[\x20\x09-\x0D]+"

#: Bits that each text sets, and bits of the filter for each row.
HASHES = 2
BITS_PER_ROW = 16
#: Most bits of a filter (256 MB), and so of what is broadcast. Beyond about 134 million rows more
#: and more rows without a copy are shuffled too; the result stays the same.
MOST_BITS = 1 << 31
#: Groups with at least this part of all rows are joined by broadcast: there can't be more than so many.
LARGE_GROUPS = 1000


def text_digest(text: str) -> F.Column:
    """Lower-case hex SHA-256 of a text without its white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), SPACES, ""), 256)


def filter_bits(rows: int) -> int:
    """Size of the filter for a table: a power of two, bounded by ``MOST_BITS``."""
    return min(MOST_BITS, 1 << max(16, (BITS_PER_ROW * rows - 1).bit_length()))


def _place(digest: str, number: int, bits: int) -> F.Column:
    return F.pmod(F.xxhash64(digest, F.lit(number)), F.lit(bits)) + 1


def repeated_bits(digests: DataFrame, digest: str, bits: int) -> DataFrame:
    """First pass: ``part__`` and ``bitmap__`` of the bits that more than one row sets."""
    places = digests.select(F.explode(F.array(*[_place(digest, k, bits) for k in range(HASHES)])).alias("place"))
    twice = places.groupBy("place").agg(F.count("*").alias("times")).where("times > 1")
    return twice.groupBy(F.expr("bitmap_bucket_number(place)").alias("part__")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bitmap__"))


def with_likely_copies(rows: DataFrame, digest: str, repeated: DataFrame, bits: int) -> DataFrame:
    """Second pass: add ``likely__``, false only for rows whose ``digest`` no other row has."""
    rows = rows.withColumn("likely__", F.lit(True))
    for k in range(HASHES):
        place = _place(digest, k, bits)
        rows = rows.withColumn("part__", F.call_function("bitmap_bucket_number", place)).withColumn("bit__", F.call_function("bitmap_bit_position", place))
        byte = F.conv(F.hex(F.expr("substring(bitmap__, cast(bit__ div 8 as int) + 1, 1)")), 16, 10).cast("int")
        rows = rows.join(F.broadcast(repeated), "part__", "left").withColumn("byte__", byte)
        is_set = F.coalesce(F.expr("shiftright(byte__, cast(bit__ % 8 as int)) & 1") == 1, F.lit(False))
        rows = rows.withColumn("likely__", F.col("likely__") & is_set).drop("part__", "bit__", "bitmap__", "byte__")
    return rows


def _groups(likely: DataFrame) -> DataFrame:
    """``digest``, ``keep_id``, ``keep_chars`` and ``group_size`` of every text that likely copies hold more than once."""
    # bitwise_not turns the order of ids around, so that the greatest struct has the smallest id.
    best = F.max(F.struct(F.col("doc_id").isNotNull().alias("named"), "chars", F.bitwise_not("doc_id").alias("id")))
    found = likely.groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("group_size")).where("group_size > 1")
    return found.select(F.col("text_sha256").alias("digest"), F.bitwise_not("best.id").alias("keep_id"), F.col("best.chars").alias("keep_chars"), "group_size")


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are copies if they are equal without white space. The row with the
    longest text stays, then the one with the smallest ``doc_id``; a row
    without ``doc_id`` only if no copy has one, and then ``keep_id`` is null
    and all such rows are kept. Rows that repeat the ``doc_id`` of the row
    that stays are kept with it. Null, empty and blank texts are copies of
    each other. An empty table gives no rows; other columns are not read.
    """
    digests = stored(
        docs.select(F.col("doc_id").cast("long"), F.char_length(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("chars"), text_digest("text").alias("text_sha256")),
        "digests",
    )
    rows = digests.count()
    bits = filter_bits(rows)
    repeated = stored(repeated_bits(digests, "text_sha256", bits), "repeated_bits")
    marked = with_likely_copies(digests, "text_sha256", repeated, bits)
    likely = stored(marked.where("likely__").drop("likely__"), "likely_copies")
    groups = stored(_groups(likely), "copy_groups")

    large = F.col("group_size") * LARGE_GROUPS >= rows
    same = F.col("text_sha256") == F.col("digest")
    in_large = likely.join(F.broadcast(groups.where(large)), same)
    others = likely.join(F.broadcast(groups.where(large)), same, "left_anti").join(groups.where(~large), same, "left")
    alone = marked.where("not likely__").select("doc_id", "text_sha256", F.lit(None).cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    columns = ["doc_id", "text_sha256", "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size")]
    result = in_large.select(columns).union(others.select(columns)).union(alone)
    keep_id = F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(F.col("doc_id"))
    return result.withColumn("keep_id", keep_id).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, one for each text; see ``exact_copies`` for which one stays.

    Whole rows are shuffled only where the filter finds a likely copy. Of rows
    that repeat both ``doc_id`` and text one stays.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    signed = docs.withColumn("digest__", text_digest("text"))
    digests = stored(signed.select(F.col("doc_id").cast("long"), F.char_length(text).alias("chars"), F.col("digest__").alias("text_sha256")), "digests")
    bits = filter_bits(digests.count())
    repeated = stored(repeated_bits(digests, "text_sha256", bits), "repeated_bits")
    groups = stored(_groups(with_likely_copies(digests, "text_sha256", repeated, bits).where("likely__")), "copy_groups")
    marked = with_likely_copies(signed, "digest__", repeated, bits)
    best = groups.select(F.col("digest").alias("digest__"), F.struct("keep_id", "keep_chars").alias("best__"))
    likely = marked.where("likely__").join(best, "digest__", "left")
    stays = F.col("doc_id").cast("long").eqNullSafe(F.col("best__.keep_id")) & (F.char_length(text) == F.col("best__.keep_chars"))
    once = likely.where(F.col("best__").isNull() | stays).dropDuplicates(["digest__"])
    return marked.where("not likely__").select(docs.columns).union(once.select(docs.columns))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies of the table documents."""
    return exact_copies(read_text_table(spark, root, "documents"))
