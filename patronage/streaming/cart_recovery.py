"""Abandoned carts, kept current from the web event stream so that customers can be reminded.

Two chained streaming queries: the first keeps every event's earliest delivery, the
second reduces cart events to the last time each item was added and removed, and
purchases to the first and last one of each customer's day.  That is enough to
judge every cart, with one row per item or day in state however many events there are.
A purchase that arrives late changes its day's row, which withdraws the cart at
the next refresh of the table.  No event is dropped for lateness, and redeliveries
or a replay after a restart change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType

from patronage.functions.text import norm_lower
from patronage.operators.stored import stored
from patronage.session import run_folder
from patronage.sources.ingest import clock_error
from patronage.sources.schemas import WEB_EVENT
from patronage.sources.tables import read_stream
from patronage.streaming.changelog import ensure_folder, read_current, run_to_end, write_changes
from patronage.streaming.web_signals import first_deliveries

EVENTS = StructType([WEB_EVENT[name] for name in (
    "event_id", "master_customer_id", "session_key", "sku", "event_type", "event_ts", "ingested_at")])
# One row per item of a session (bought_on null) or per customer and day with a purchase.
KEYS = ["master_customer_id", "session_key", "sku", "bought_on"]
ACTIONS = StructType([
    *[WEB_EVENT[name] for name in KEYS[:3]],
    StructField("bought_on", DateType()),
    *[StructField(name, TimestampNTZType()) for name in ("added", "removed", "first_bought", "last_bought")],
])


def cart_actions(events: DataFrame) -> DataFrame:
    """Last addition and removal of every item, first and last purchase of every customer's day."""
    kind, at = F.col("event_type"), F.col("event_ts")
    bought = kind == "purchase"
    known = events.where(F.col("master_customer_id").isNotNull() & ~clock_error()
                         & kind.isin("add_to_cart", "remove_from_cart", "purchase"))
    return known.groupBy(
        "master_customer_id",
        F.when(~bought, F.col("session_key")).alias("session_key"),
        F.when(~bought, F.col("sku")).alias("sku"),
        F.when(bought, F.to_date(at)).alias("bought_on"),
    ).agg(
        F.max(F.when(kind == "add_to_cart", at)).alias("added"),
        F.max(F.when(kind == "remove_from_cart", at)).alias("removed"),
        F.min(F.when(bought, at)).alias("first_bought"),
        F.max(F.when(bought, at)).alias("last_bought"),
    )


def abandoned_carts(actions: DataFrame) -> DataFrame:
    """Sessions with items left in the cart whose customer bought nothing within 24 hours of the last addition.

    The 24 hours end on the following day, so a cart needs only that its own day's
    last purchase came before it and the next day's first purchase too late.
    """
    left = F.col("added").isNotNull() & F.coalesce(F.col("removed") < F.col("added"), F.lit(True))
    carts = actions.where(F.col("bought_on").isNull()).groupBy("master_customer_id", "session_key").agg(
        F.max("added").alias("last_add_ts"), F.array_sort(F.collect_set(F.when(left, F.col("sku")))).alias("skus")
    ).where(F.size("skus") > 0).withColumn("day", F.to_date("last_add_ts"))
    days = actions.where(F.col("bought_on").isNotNull())
    same = days.select("master_customer_id", F.col("bought_on").alias("day"), "last_bought")
    following = days.select("master_customer_id", F.date_sub("bought_on", 1).alias("day"), "first_bought")
    bought = (F.col("last_bought") >= F.col("last_add_ts")) | (
        F.col("first_bought") <= F.col("last_add_ts") + F.expr("INTERVAL 24 HOURS"))
    return (carts.join(same, ["master_customer_id", "day"], "left").join(following, ["master_customer_id", "day"], "left")
            .where(~F.coalesce(bought, F.lit(False))).select("master_customer_id", "session_key", "last_add_ts", "skus"))


def run_cart_recovery(spark: SparkSession, base_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the web event files that are new in ``base_dir`` and write the table of abandoned carts.

    ``work_dir`` holds checkpoints and state between runs; reuse it to resume.  Every
    run writes a new version of the table, in a folder of its own under ``work_dir``/carts.
    """
    log, actions = f"{work_dir}/events", f"{work_dir}/actions"

    def log_to(folder: str):
        def write(changed: DataFrame, batch_id: int) -> None:
            write_changes(changed, folder, batch_id)
        return write

    raw = read_stream(spark, base_dir, "web_event", max_files_per_trigger)
    firsts = first_deliveries(raw.withColumn("event_type", norm_lower("event_type")).select(*EVENTS.fieldNames()))
    run_to_end(firsts.writeStream.outputMode("update").foreachBatch(log_to(log))
               .option("checkpointLocation", f"{work_dir}/checkpoint_events"))
    ensure_folder(spark, log)
    logged = spark.readStream.schema(StructType(list(EVENTS.fields)).add("batch_id", LongType())).option(
        "basePath", log).parquet(f"{log}/batch_id=*")
    run_to_end(cart_actions(logged).writeStream.outputMode("update").foreachBatch(log_to(actions))
               .option("checkpointLocation", f"{work_dir}/checkpoint_actions"))
    current = read_current(spark, actions, KEYS, ACTIONS)
    return stored(abandoned_carts(current), f"{work_dir}/carts", uuid.uuid4().hex)


def cart_recovery_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over the web event table from a fresh checkpoint; currently abandoned carts."""
    return run_cart_recovery(spark, base_dir, run_folder(spark, "cart_recovery_stream"))
