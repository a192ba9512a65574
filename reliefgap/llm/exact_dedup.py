"""Exact de-duplication with a Bloom filter of repeated texts.

Texts are equal when they are identical after lower-casing A-Z.  The first
pass adds every text's digest to two hashed slots and keeps the slots hit
more than once, as bitmaps.  The second pass probes those bitmaps: a text
with an unrepeated slot has no copy and passes straight through, and only
the rest are shuffled and grouped by their full digest, so a false positive
costs a shuffled row and never a wrong answer.

NULL texts count as empty.  Of equal texts the row with the largest order
value stays (NULL is smallest); of rows equal in that too, one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgap.llm.text import ascii_lower, whole
from reliefgap.session import checkpoint

#: Bits in one bitmap of Spark's bitmap functions.
BLOCK = 32768


def text_digest(text: str | Column) -> Column:
    """SHA-256 (lowercase hex) of the text after lower-casing A-Z."""
    return F.sha2(ascii_lower(whole(text)).cast("binary"), 256)


def _slots(digest: Column, blocks: int) -> list[Column]:
    """Two slots for a digest, each in its own half of the filter."""
    bits = blocks * BLOCK
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) + i * bits for i in (0, 1)]


def repeated_slots(digests: DataFrame, blocks: int) -> DataFrame:
    """The filter: (block, bitmap) for slots that two or more rows share."""
    return (digests.select(F.explode(F.array(*_slots(F.col("digest"), blocks))).alias("slot"))
            .groupBy("slot").agg(F.count("*").alias("hits")).where("hits > 1")
            .groupBy(F.bitmap_bucket_number("slot").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")))


def filter_blocks(rows: int, max_mb: int) -> int:
    """Blocks in each half of the filter: 16 bits a row, up to ``max_mb``."""
    return max(1, min(rows * 16 // BLOCK + 1, max_mb * 2**20 // 4096 // 2))


def flag_repeats(rows: DataFrame, repeated: DataFrame, blocks: int) -> DataFrame:
    """Adds ``maybe``: false only where the digest surely occurs once.

    ``repeated`` has at most 2 x ``blocks`` rows of 4 KB, which bounds what
    is broadcast.
    """
    hits = []
    for i, slot in enumerate(_slots(F.col("digest"), blocks)):
        found = F.broadcast(repeated.select(F.col("block").alias(f"block{i}"), F.col("bitmap").alias(f"bitmap{i}")))
        rows = rows.join(found, F.bitmap_bucket_number(slot) == F.col(f"block{i}"), "left")
        position = F.bitmap_bit_position(slot)
        byte = F.conv(F.hex(F.substring(f"bitmap{i}", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        hits.append(F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False)))
    kept = [c for c in rows.columns if c[:-1] not in ("block", "bitmap")]
    return rows.select(*kept, (hits[0] & hits[1]).alias("maybe"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_mb: int = 32) -> DataFrame:
    """One row per document, dropped ones too, with the copy that stays.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  The filter grows with the rows up to
    ``max_filter_mb``; beyond it more rows are shuffled.
    """
    digests = checkpoint(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")))
    blocks = filter_blocks(digests.count(), max_filter_mb)
    flagged = flag_repeats(digests, repeated_slots(digests, blocks), blocks)
    single = flagged.where("not maybe").select("id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    maybe = flagged.where("maybe")
    groups = maybe.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    # a join key of its own has both sides shuffled for the join, and Spark can then split a hot group
    groups = groups.select(F.unhex("digest").alias("key"), "keep_id", "group_size")
    shared = maybe.withColumn("key", F.unhex("digest")).join(groups, "key").select("id", "digest", "keep_id", "group_size")
    return single.unionByName(shared).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, order_col: str = "doc_id", text_col: str = "text", max_filter_mb: int = 32) -> DataFrame:
    """The documents with one row left of every group of equal texts.

    Copies are reduced within each task before the shuffle, so a text that
    a third of all rows share does not gather in one task.
    """
    digests = checkpoint(docs.select(text_digest(text_col).alias("digest")))
    blocks = filter_blocks(digests.count(), max_filter_mb)
    rows = docs.select(F.struct("*").alias("row"), F.struct(order_col).alias("place"), text_digest(text_col).alias("digest"))
    flagged = flag_repeats(rows, repeated_slots(digests, blocks), blocks)
    first = flagged.where("maybe").groupBy("digest").agg(F.max_by("row", "place").alias("row"))
    return flagged.where("not maybe").select("row.*").unionByName(first.select("row.*"))
