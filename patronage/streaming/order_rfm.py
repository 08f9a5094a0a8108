"""Recency, frequency and spend per customer, maintained from the stream of
loaded order versions.

Two chained streaming queries, built only from Spark's own stateful operators:

1. A streaming aggregation keyed by order id collects the order's loaded
   versions; every micro-batch logs the version sets of the orders it touched.
2. A file stream over that log turns each version into a transition (add this
   version, retract the one loaded before it; a status change can move an
   order in or out of the fulfilled counts), de-duplicates transitions in the
   state store so replays add nothing, and aggregates the signed contributions
   by (customer, order day).  Per-day cells let the latest and earliest days
   move in both directions.

Each micro-batch of the second query upserts the changed day cells, then
recomputes the features of just the customers it touched from those cells and
upserts them into the features table.  The cell log is partitioned by a hash
bucket of the customer, so that recomputation reads only the touched buckets,
and regular snapshots keep it from reading the whole log.  Versions arrive in
load order; a late load (an order loaded long after it was placed) is applied
whenever it arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from patronage.functions.text import norm_code
from patronage.plans.features import DEFAULT_AS_OF
from patronage.session import run_folder
from patronage.sources.ingest import FULFILLED_STATUSES
from patronage.sources.tables import read_stream
from patronage.streaming.changelog import SNAPSHOT_EVERY, ensure_folder, fold, read_current, run, write_changes

VERSIONS_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("versions", ArrayType(StructType([
        StructField("loaded_at", TimestampNTZType()),
        StructField("master_customer_id", LongType()),
        StructField("day", IntegerType()),
        StructField("fulfilled", BooleanType()),
        StructField("cents", LongType()),
    ]))),
])
CELL_SCHEMA = StructType([
    StructField("master_customer_id", LongType()),
    StructField("day", IntegerType()),
    StructField("orders", LongType()),
    StructField("fulfilled", LongType()),
    StructField("cents", LongType()),
    StructField("cents_n", LongType()),
    StructField("bucket", IntegerType()),
])
FEATURE_SCHEMA = StructType([
    StructField("master_customer_id", LongType()),
    StructField("orders", LongType()),
    StructField("frequency", IntegerType()),
    StructField("monetary", DecimalType(28, 2)),
    StructField("recency", IntegerType()),
    StructField("first_order_date", DateType()),
    StructField("last_order_date", DateType()),
])


def order_versions(orders: DataFrame) -> DataFrame:
    """Streaming set of loaded versions per order (update mode: orders touched by a micro-batch)."""
    version = F.struct(
        F.col("loaded_at"),
        F.col("master_customer_id"),
        F.datediff(F.to_date("order_ts"), F.lit(dt.date(1970, 1, 1))).alias("day"),
        norm_code("order_status").isin(*FULFILLED_STATUSES).alias("fulfilled"),
        (F.col("order_total") * 100).cast("long").alias("cents"),
    )
    return orders.groupBy("order_id").agg(F.array_sort(F.collect_set(version)).alias("versions"))


def _signed(version, sign: int):
    counted = version["fulfilled"] & version["cents"].isNotNull()
    return F.struct(
        version["master_customer_id"].alias("master_customer_id"),
        version["day"].alias("day"),
        F.lit(sign).cast("long").alias("d_orders"),
        (version["fulfilled"].cast("long") * sign).alias("d_fulfilled"),
        (F.when(counted, version["cents"]).otherwise(F.lit(0)) * sign).cast("long").alias("d_cents"),
        (counted.cast("long") * sign).alias("d_cents_n"),
    )


def day_cells(logged_versions: DataFrame) -> DataFrame:
    """Streaming (customer, day) order counts from logged version sets.

    Each version becomes one transition: add the version, retract the version
    loaded just before it.  Transitions are de-duplicated by (order, version) in
    Spark's state store, so re-logged version sets add nothing, and the
    transitions of one order telescope to the contribution of its latest version.
    """
    transitions = logged_versions.select(
        "order_id",
        F.explode(F.transform(
            "versions",
            lambda v, i: F.struct(v.alias("cur"),
                                  F.when(i > 0, F.col("versions")[i - 1]).alias("prev")),
        )).alias("t"),
    ).select("order_id", F.col("t.cur").alias("cur"), F.col("t.prev").alias("prev"),
             F.col("t.cur.loaded_at").alias("version"))
    unique = transitions.dropDuplicates(["order_id", "version"])
    signed = unique.select(F.explode(F.array(
        _signed(F.col("cur"), 1),
        F.when(F.col("prev").isNotNull(), _signed(F.col("prev"), -1)),
    )).alias("c")).select("c.*").where(F.col("master_customer_id").isNotNull())
    return signed.groupBy("master_customer_id", "day").agg(
        F.sum("d_orders").alias("orders"), F.sum("d_fulfilled").alias("fulfilled"),
        F.sum("d_cents").alias("cents"), F.sum("d_cents_n").alias("cents_n"))


# The day-cell log is partitioned by a hash bucket of the customer: a micro-batch
# re-reads only the buckets of the customers it touched.  At most this many
# bucket numbers are ever collected to the driver.
CELL_BUCKETS = 64


def with_bucket(cells: DataFrame) -> DataFrame:
    """Add the bucket and deal the rows out by it; where there are more shuffle
    partitions than buckets, each bucket is written by several tasks."""
    tasks = max(1, int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")) // CELL_BUCKETS)
    key = F.xxhash64("master_customer_id")
    bucketed = cells.withColumn("bucket", F.pmod(key, F.lit(CELL_BUCKETS)).cast("int"))
    return bucketed.repartition("bucket", F.pmod(F.xxhash64("master_customer_id", "day"), F.lit(tasks)))


def features_from_cells(cells: DataFrame, as_of: dt.date) -> DataFrame:
    """RFM features of the customers present in ``cells`` (current day cells)."""
    epoch = F.lit(dt.date(1970, 1, 1))
    live = cells.where(F.col("orders") > 0)
    agg = live.groupBy("master_customer_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("fulfilled").cast("int").alias("frequency"),
        F.sum("cents").alias("cents"),
        F.sum("cents_n").alias("cents_n"),
        F.max(F.when(F.col("fulfilled") > 0, F.col("day"))).alias("last_fulfilled"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return agg.select(
        "master_customer_id", "orders", "frequency",
        F.when(F.col("frequency") > 0, (F.col("cents").cast("decimal(38,0)") / 100).cast("decimal(28,2)"))
        .alias("monetary"),
        F.datediff(F.lit(as_of), F.date_add(epoch, F.col("last_fulfilled"))).cast("int").alias("recency"),
        F.date_add(epoch, F.col("first_day")).alias("first_order_date"),
        F.date_add(epoch, F.col("last_day")).alias("last_order_date"),
    )


def run_order_rfm(spark: SparkSession, base_dir: str, cells_table: str, features_table: str, work_dir: str,
                  as_of: dt.date = DEFAULT_AS_OF, max_files_per_trigger: int | None = None,
                  interval: str | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> list:
    """Process the order header files in ``base_dir``; upsert day cells and changed customers.

    ``work_dir`` holds both queries' checkpoints and the version log between
    them; reuse it to resume.  Without ``interval`` everything present now is
    processed and the call returns when done; with ``interval`` both queries keep
    running on that trigger and their handles are returned.  Both tables get a
    snapshot every ``snapshot_every`` micro-batches.
    """
    versions_log = f"{work_dir}/versions"
    versions = order_versions(read_stream(spark, base_dir, "order_header", max_files_per_trigger))

    def log_versions(changed: DataFrame, batch_id: int) -> None:
        write_changes(changed, versions_log, batch_id)

    first_query = run(versions.writeStream.outputMode("update").foreachBatch(log_versions)
                      .option("checkpointLocation", f"{work_dir}/checkpoint_versions"), interval)

    ensure_folder(spark, versions_log)
    logged_schema = StructType(list(VERSIONS_SCHEMA.fields)).add("batch_id", LongType())
    logged = (spark.readStream.schema(logged_schema).option("basePath", versions_log)
              .parquet(f"{versions_log}/batch_id=*")
              .select("order_id", "versions"))
    cells = day_cells(logged)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        write_changes(with_bucket(changed).select(*CELL_SCHEMA.fieldNames()), cells_table, batch_id, ["bucket"])
        written = spark.read.schema(CELL_SCHEMA).parquet(f"{cells_table}/batch_id={batch_id}")
        touched = written.select("master_customer_id").distinct()
        buckets = [row[0] for row in written.select("bucket").distinct().collect()]
        current = read_current(spark, cells_table, ["master_customer_id", "day"], CELL_SCHEMA,
                               where=F.col("bucket").isin(buckets))
        recomputed = features_from_cells(current.join(touched, "master_customer_id", "left_semi"), as_of)
        gone = touched.join(recomputed, "master_customer_id", "left_anti")
        removed = gone.select("master_customer_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                                      for f in FEATURE_SCHEMA.fields[1:]])
        write_changes(recomputed.unionByName(removed).select(*FEATURE_SCHEMA.fieldNames()), features_table,
                      batch_id)
        fold(spark, cells_table, ["master_customer_id", "day"], CELL_SCHEMA, batch_id, snapshot_every, ["bucket"],
             with_bucket)
        fold(spark, features_table, ["master_customer_id"], FEATURE_SCHEMA, batch_id, snapshot_every)

    second_query = run(cells.writeStream.outputMode("update").foreachBatch(upsert)
                       .option("checkpointLocation", f"{work_dir}/checkpoint_cells"), interval)
    return [q for q in (first_query, second_query) if q is not None]


def current_order_features(spark: SparkSession, features_table: str) -> DataFrame:
    """Current per-customer features (customers with at least one current order)."""
    current = read_current(spark, features_table, ["master_customer_id"], FEATURE_SCHEMA)
    return current.where(F.col("orders") > 0).select(
        "master_customer_id", "frequency", "monetary", "recency", "first_order_date", "last_order_date")


def order_stream_rfm_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the order stream from a fresh checkpoint; current RFM features."""
    root = run_folder(spark, "order_stream_rfm_refresh")
    run_order_rfm(spark, base_dir, f"{root}/cells", f"{root}/features", f"{root}/work")
    return current_order_features(spark, f"{root}/features")
