"""Exact deduplication in which only possibly repeated rows are shuffled.

A Bloom filter holds the hashes that more than one row set. It is split into
blocks of 32768 bits, and a hash sets all its bits in one block, so the test of
a row is one lookup. In the first pass the bits that are set at least twice are
gathered; in the second, rows whose bits are all among them may have a copy and
are grouped by their digest. All other rows have none and pass straight through.

A filter has at most ``MAX_BLOCKS`` blocks of 4 KB. A corpus too large for that
is worked through in ranges of hashes, each with a filter of its own. The few
texts that stand in very many rows are joined by broadcast, so that their rows
stay where they are.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvforge.llm.common import stored

BLOCK_BITS = 1 << 15
#: Filter bits per row; about 2% of the rows without a copy are then marked.
BITS_PER_ROW = 16
#: At most 64 MB of filter at a time.
MAX_BLOCKS = 1 << 14
#: Bits that a hash sets in its block, each taken from 15 bits of the hash.
BITS_SET = 2
#: A text is frequent if it stands in more than one of so many rows; there are fewer such texts than this.
FREQUENT = 1000
RESULT_COLUMNS = ["keep_id", "group_size", "kept", "text_sha256"]


def normalized(text: Column) -> Column:
    """Text with A-Z in lower case and all else unchanged; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _hash(digest: str) -> Column:
    """60 bits of the digest serve as the hash of a row."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _places(hash_: Column) -> Column:
    """The bits of a hash in its block, as numbers from 0."""
    return F.array(*[F.shiftrightunsigned(hash_, 15 * i).bitwiseAND(BLOCK_BITS - 1) for i in range(BITS_SET)])


def _has_bit(bitmap: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.call_function("getbit", byte, (place % 8).cast("int")) == 1


def repeated_filter(hashes: DataFrame, blocks: int) -> DataFrame:
    """The bits that at least two rows of ``hashes`` (hash) set: one bitmap per block that has any."""
    bits = hashes.select(_block("hash", blocks), F.explode(F.array_distinct(_places(F.col("hash")))).alias("place"))
    twice = bits.groupBy("block", "place").count().filter("count > 1")
    return twice.groupBy("block").agg(F.bitmap_construct_agg(F.col("place").cast("long")).alias("bitmap"))


def _block(column: str, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(F.col(column), 30), F.lit(blocks)).alias("block")


def text_digest(text_column: str) -> Column:
    """Lowercase hex SHA-256 of the normalised text, as column ``text_sha256``."""
    return F.sha2(normalized(F.col(text_column)).cast("binary"), 256).alias("text_sha256")


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after A-Z are put in lower case;
    null counts as empty. Of equal texts exactly one row is kept, one with the
    largest id; rows without an id come last. Existing columns with the names of
    the four new ones are replaced. An empty table gives an empty table.
    """
    docs = docs.drop(*RESULT_COLUMNS)
    digests = stored(docs.select(text_digest(text_column)), "digests")
    return _mark(docs.select(F.struct("*").alias("row"), text_digest(text_column)), digests, id_column)


def duplicate_ids(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of every row with the columns of ``mark_duplicates``; texts are read only once."""
    digests = stored(docs.select(F.struct(id_column).alias("row"), text_digest(text_column)), "digests")
    return _mark(digests, digests, id_column)


def _mark(rows: DataFrame, digests: DataFrame, id_column: str) -> DataFrame:
    """Mark ``rows`` (row, text_sha256), whose digests are also in ``digests``, one range of hashes after the other."""
    total = digests.count()
    blocks = max(1, -(-total * BITS_PER_ROW // BLOCK_BITS))
    ranges = -(-blocks // MAX_BLOCKS)
    if ranges == 1:
        return _mark_range(rows, digests, id_column, blocks, total)
    blocks = -(-blocks // ranges)
    in_range = F.pmod(F.xxhash64("text_sha256"), F.lit(ranges))
    parts = [
        stored(_mark_range(rows.filter(in_range == i), digests.filter(in_range == i), id_column, blocks, total), "marked-rows")
        for i in range(ranges)
    ]
    return reduce(DataFrame.unionByName, parts)


def _mark_range(rows: DataFrame, digests: DataFrame, id_column: str, blocks: int, total: int) -> DataFrame:
    bitmaps = repeated_filter(digests.select(_hash("text_sha256").alias("hash")), blocks)
    bitmaps = F.broadcast(stored(bitmaps, "filter"))  # at most MAX_BLOCKS rows
    rows = rows.withColumn("hash", _hash("text_sha256")).withColumn("block", _block("hash", blocks))
    tested = rows.join(bitmaps, "block", "left").withColumn(
        "repeated", F.coalesce(F.forall(_places(F.col("hash")), lambda p: _has_bit(F.col("bitmap"), p)), F.lit(False))
    )
    id_ = F.col(f"row.{id_column}")
    single = tested.filter(~F.col("repeated")).select(
        "row.*", id_.alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    # Rows may share an id, so each gets a number; stored, it is the same in all uses.
    maybe = tested.filter("repeated").select("row", "text_sha256", F.monotonically_increasing_id().alias("number"))
    maybe = stored(maybe, "possible-copies")
    groups = maybe.groupBy("text_sha256").agg(
        F.max(F.struct(id_.alias("id"), "number")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    groups = stored(groups, "groups-of-copies")
    often = F.col("group_size") > total // FREQUENT
    frequent = F.broadcast(groups.filter(often))  # fewer than FREQUENT rows
    grouped = maybe.join(frequent, "text_sha256").unionByName(
        maybe.join(frequent, "text_sha256", "left_anti").join(groups.filter(~often), "text_sha256")
    )
    return single.unionByName(
        grouped.select(
            "row.*", F.col("keep.id").alias("keep_id"), "group_size", (F.col("number") == F.col("keep.number")).alias("kept"), "text_sha256"
        )
    )
