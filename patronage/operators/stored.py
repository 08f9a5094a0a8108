"""Intermediate tables in the shared folder.

A table written once is read by every later step instead of being computed
again, and a lost executor costs no more than the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder``/``name`` and return the written table."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
