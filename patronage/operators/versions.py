"""Pick one version of each keyed record.

Both operators are a single aggregation on the key: Spark combines rows
map-side (partial aggregation) before the shuffle, so a key with many versions
never lands whole on one task before it has been reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ordering(order: Column | Sequence[Column], known_first: bool) -> Column:
    """Comparable struct of the ordering columns, led by a flag that ranks rows whose
    leading ordering value is known ahead of rows where it is null.  Nulls in the
    later (tie-breaking) columns compare lower than any value."""
    cols = list(order) if isinstance(order, (list, tuple)) else [order]
    flag = cols[0].isNotNull() if known_first else cols[0].isNull()
    return F.struct(flag.alias("_rank_flag"), *[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def latest_by(df: DataFrame, keys: Sequence[str], order: Column | Sequence[Column], *extra_aggs: Column) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` value.

    ``order`` may be a list of columns compared lexicographically (later columns
    break ties of earlier ones); rows with a null leading value are picked only
    when no other row exists.  ``extra_aggs`` are computed over all rows of the
    key in the same aggregation (for example a count of versions).
    """
    value_cols = [c for c in df.columns if c not in keys]
    ordering = _ordering(order, known_first=True)
    picked = F.max_by(F.struct(*value_cols), ordering).alias("_picked")
    out = df.groupBy(*keys).agg(picked, *extra_aggs)
    extra_names = [c for c in out.columns if c not in keys and c != "_picked"]
    return out.select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in value_cols], *extra_names)


def earliest_by(df: DataFrame, keys: Sequence[str], order: Column | Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` value (rows with a
    null leading value only when no other row exists)."""
    value_cols = [c for c in df.columns if c not in keys]
    ordering = _ordering(order, known_first=False)
    out = df.groupBy(*keys).agg(F.min_by(F.struct(*value_cols), ordering).alias("_picked"))
    return out.select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in value_cols])
