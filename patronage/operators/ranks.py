"""Ranks over a whole table without sorting it in one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.stored import stored


def ranked(df: DataFrame, order: Sequence[Column], folder: str) -> DataFrame:
    """Add ``rank`` (from 1, by ``order``) and ``of`` (the number of rows) to ``df``.

    Rows are dealt into ranges of ``order``, the range sizes give each range's
    first rank, and ranks are counted on inside the ranges.  The dealt table is
    written to ``folder``/ranges.  Rows equal in ``order`` get ranks in any order.
    """
    dealt = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), folder, "ranges")
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # one row per range, so this window is small whatever the number of rows
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"),
                          F.sum("_n").over(Window.partitionBy()).alias("of"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.join(before, "_range").withColumn("rank", rank).drop("_range", "_before")


def part_of(parts: int) -> Column:
    """The part, from 1, of a row with ``rank`` and ``of`` when rows are cut into
    ``parts`` parts whose sizes differ by at most one, larger ones first."""
    size, larger, rank = F.floor(F.col("of") / parts), F.col("of") % parts, F.col("rank")
    in_larger = larger * (size + 1)
    return F.when(rank <= in_larger, F.ceil(rank / (size + 1))).otherwise(larger + F.ceil((rank - in_larger) / F.greatest(size, F.lit(1)))).cast("int")
