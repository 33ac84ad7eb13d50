"""Contiguous shards of nearly equal byte size.

Rows are ordered by id and cut into range partitions.  Each partition's total
gives its offset, so every row knows how many bytes stand before it in the
whole table without any task seeing more than its own partition.  A row goes
to the shard in which the middle of its bytes falls; shards are therefore
contiguous in id order, and their sizes differ by less than the largest row.

Defined cases: a null text weighs one byte, as an empty one does; rows with a
null id come first; repeated rows are kept and numbered one after the other;
an empty table gives an empty result; other columns are ignored by
:func:`shard_by_bytes` and kept by :func:`with_shard`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.columns import byte_size
from starwright.operators.ordered import slice_by_range

ORDER = ["doc_id", "text_crc32", "size"]


def _key() -> list[Column]:
    """The order of rows, computed from a document: its id, then checksum and size for repeated ids."""
    text = F.col("text")
    return [F.col("doc_id"), F.coalesce(F.crc32(text), F.lit(0)).cast("bigint").alias("text_crc32"), (byte_size(text) + 1).alias("size")]


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot (its place in the shard)."""
    sliced = slice_by_range(docs.select(*_key()), [], ORDER)
    # One row per range partition, so this window and the broadcast are bounded by the partition count.
    slices = sliced.groupBy("_slice").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = slices.select(
        "_slice",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(everything).alias("_total"),
    )
    inside = Window.partitionBy("_slice").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = sliced.join(F.broadcast(offsets), "_slice").select(
        *ORDER,
        F.least(F.lit(shards - 1), F.floor(middle / F.col("_total") * shards)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.count(F.lit(1)).over(inside)).alias("_row"),
    )
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def with_shard(docs: DataFrame, shards: int = 8, out: str = "shard") -> DataFrame:
    """``docs`` with each row's shard in column ``out``.

    The shards' first keys (at most one row per shard) are all that is needed
    to place a row, so the texts are neither shuffled nor joined.
    """
    placed = shard_by_bytes(docs, shards)
    first_keys = placed.groupBy("shard").agg(F.min(F.struct(*ORDER)).alias("first")).orderBy("shard").collect()
    kinds = dict(placed.dtypes)
    shard = F.lit(first_keys[0]["shard"] if first_keys else 0)
    for row in first_keys[1:]:
        start = F.struct(*[F.lit(row["first"][c]).cast(kinds[c]).alias(c) for c in ORDER])
        shard = F.when(F.struct(*_key()) >= start, F.lit(row["shard"])).otherwise(shard)
    return docs.withColumn(out, shard.cast("int"))
