"""Joins with small tables that keep the large side where it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Tables of at most this many short rows are sent to every task.
MOST_ROWS = 500_000


def sent_if_small(table: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``table`` marked for broadcast when it has few rows; else the join shuffles both sides.

    Pass a checkpointed or written table, as its rows are counted.
    """
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table


#: Each 64-bit hash of a large table stands for one of this many bits (16 MB in all).
HASH_BITS = 2**27
#: The bits are sent in rows of this many 64-bit words.
ROW_WORDS = 2**13


def hash_bit(key: Column) -> Column:
    """The bit that a 64-bit hash stands for."""
    return F.pmod(key, F.lit(HASH_BITS))


def with_bits(table: DataFrame, key: str, bits: DataFrame) -> DataFrame:
    """The rows of ``table`` whose hash ``key`` stands for one of ``bits`` (one column, ``bit``).

    Neither side's size matters: ``table`` stays where it is, and every task
    gets 16 MB.  Different hashes may stand for the same bit.
    """
    given = bits.select(F.expr("bit DIV 64 AS word"), F.expr("shiftleft(1L, CAST(bit % 64 AS INT))").alias("bits"))
    unset = table.sparkSession.range(HASH_BITS // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = given.union(unset).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    rows = F.broadcast(words.groupBy(F.expr(f"word DIV {ROW_WORDS}").alias("row")).agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("words")))
    bit = hash_bit(table[key])
    word = F.shiftright(bit, 6)
    is_set = F.getbit(F.get(rows["words"], (word % ROW_WORDS).cast("int")), (bit % 64).cast("int")) == 1
    return table.join(rows, (F.floor(word / ROW_WORDS) == rows["row"]) & is_set, "left_semi")
