"""Values shared by several keys (duplicate e-mails, phones, addresses ...).

Input is a long table ``(kind, value, member)``.  Group sizes come from a hash
aggregation that combines map-side, so a value held by a third of all members
still shuffles only partial counts.  Attaching the size back to each member is a
join on ``(kind, value)`` whose right side holds one row per value; adaptive
execution splits an oversized left partition across tasks (skew-join
handling), so a hot value is never processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_sizes(long_df: DataFrame, member: str = "master_customer_id", members_unique: bool = False) -> DataFrame:
    """``(kind, value, members)``: distinct members per non-null value.

    With ``members_unique`` (each member holds at most one value per kind) a plain
    count is exact and saves the extra aggregation a distinct count needs.
    """
    size = F.count(F.lit(1)) if members_unique else F.count_distinct(member)
    return (
        long_df.where(F.col("value").isNotNull())
        .groupBy("kind", "value")
        .agg(size.alias("members"))
    )


def attach_group_size(long_df: DataFrame, member: str = "master_customer_id") -> DataFrame:
    """Add ``members`` (group size of the row's value) to every row with a value."""
    sizes = group_sizes(long_df, member)
    return long_df.join(sizes, ["kind", "value"], "left")


def shared_groups(long_df: DataFrame, min_members: int = 2, member: str = "master_customer_id") -> DataFrame:
    """``(kind, value, customers, customer_ids)`` for values held by at least ``min_members`` members.

    ``customer_ids`` is the ascending, repeat-free list of members; the set is
    built with partial aggregation so each task only ships its own share.
    """
    return (
        long_df.where(F.col("value").isNotNull())
        .groupBy("kind", "value")
        .agg(F.array_sort(F.collect_set(member)).alias("customer_ids"))
        .withColumn("customers", F.size("customer_ids").cast("long"))
        .where(F.col("customers") >= min_members)
        .select("kind", "value", "customers", "customer_ids")
    )
