"""Large tables kept in buckets of their key, so that updates don't move them.

Rows of one key always lie in the same bucket.  A join on the key then shuffles only
the other, smaller side into the same buckets, and the result is written bucket by
bucket as the next version of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def default_buckets(spark: SparkSession) -> int:
    """As many buckets as shuffles have partitions: with fewer, Spark would shuffle the table after all."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def save_bucketed(df: DataFrame, table: str, folder: str, key: str, buckets: int, in_place: bool = False) -> DataFrame:
    """Write ``df`` to the new ``folder`` as the catalog table ``table`` in ``buckets`` buckets of ``key``.

    Rows are first moved to their buckets, so that each is one sorted file, unless
    they come from an update of a table in the same buckets (``in_place``).
    """
    rows = df if in_place else df.repartition(buckets, key)
    (rows.write.mode("errorifexists").format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", folder).saveAsTable(table))
    return df.sparkSession.table(table)


def open_bucketed(spark: SparkSession, table: str, folder: str, schema: StructType, key: str, buckets: int) -> DataFrame:
    """The bucketed table written to ``folder``, for sessions whose catalog doesn't hold it yet."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{folder}'")
    return spark.table(table)


def with_rows_replaced(table: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``table`` with the rows of ``changed`` in place of those with the same ``key``; new keys are added.

    Both hold one row per key, which is never null, and the same columns.
    """
    values = [c for c in table.columns if c != key]
    new = changed.select(key, F.struct(*values).alias("_new"))
    return table.join(new, key, "full").select(
        *[F.col(c) if c == key else F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
          for c in table.columns])
