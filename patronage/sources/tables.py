"""Readers for the raw and published tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_history(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Event table ``name`` together with the earlier events in its archive."""
    return read_table(spark, base_dir, name).unionByName(read_table(spark, base_dir, f"{name}_archive"))


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open table ``name`` as a file stream with its declared schema.

    New numbered parquet files that appear next to the table (``name_1.parquet``,
    ``name_2.parquet`` and so on) are picked up in arrival order, other tables
    whose names begin alike are not; ``max_files_per_trigger`` bounds each micro-batch.
    """
    base = base_dir.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base}/{name}{{,_[0-9]*}}.parquet")


def read_jdbc(spark: SparkSession, url: str, table: str, name: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a warehouse table over JDBC in ``num_partitions`` parallel range reads
    on ``partition_column`` and project it onto the declared schema of ``name``.

    Credentials belong in ``properties`` (or the driver's own configuration),
    never in code.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column).option("lowerBound", lower_bound)
              .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    schema = SCHEMAS[name]
    raw = reader.load()
    lowered = {c.lower(): c for c in raw.columns}
    return raw.select(*[raw[lowered[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])
