"""Per-customer browse counts kept current from the web event stream.

Two chained streaming queries, built only from Spark's own stateful operators:

1. A streaming aggregation keyed by event id keeps each event's earliest
   delivery (``min_by`` on ingestion time); every micro-batch logs the events it
   touched.  The stream arrives in ingestion order, so an event's earliest
   delivery is fixed by the first micro-batch that carries it, and the
   clock-error verdict is taken on that delivery.
2. A file stream over that log de-duplicates events, then session and
   purchase-session markers, in Spark's state store, and aggregates by customer
   (partially aggregated before its shuffle, so a kiosk login holding a large
   share of events is spread over every task).  The changed customer totals of
   each micro-batch are upserted into a change-log table.

Redeliveries and replays after a restart change nothing; events are never
dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from patronage.functions.text import norm_lower
from patronage.session import run_folder
from patronage.sources.ingest import clock_error
from patronage.sources.tables import read_stream
from patronage.streaming.changelog import ensure_folder, fold, read_current, run, write_changes

FIRST_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("master_customer_id", LongType()),
    StructField("session_key", StringType()),
    StructField("event_ts", TimestampNTZType()),
    StructField("ingested_at", TimestampNTZType()),
    StructField("is_purchase", BooleanType()),
])
RESULT_SCHEMA = StructType([
    StructField("master_customer_id", LongType()),
    StructField("events", LongType()),
    StructField("sessions", LongType()),
    StructField("purchase_sessions", LongType()),
    StructField("last_event_ts", TimestampNTZType()),
])


def first_deliveries(events: DataFrame) -> DataFrame:
    """Streaming row of every ``event_id`` that was ingested first."""
    payload = F.struct(*[c for c in events.columns if c != "event_id"])
    return events.groupBy("event_id").agg(F.min_by(payload, F.col("ingested_at")).alias("first")).select(
        "event_id", "first.*")


def earliest_deliveries(events: DataFrame) -> DataFrame:
    """Streaming earliest delivery of every event (update mode: events touched by a micro-batch)."""
    prepared = events.select(
        "event_id", "master_customer_id", "session_key", "event_ts", "ingested_at",
        (norm_lower("event_type") == "purchase").alias("is_purchase"),
    )
    return first_deliveries(prepared)


def customer_totals(firsts: DataFrame) -> DataFrame:
    """Streaming per-customer totals from a stream of unique earliest deliveries.

    Each valid event counts once as an event; its session, and its session
    again when it is a purchase, become markers that Spark's streaming
    de-duplication keeps once.  Events and markers meet in one aggregation by
    customer, so distinct sessions and purchase sessions are plain counts.
    """
    clean = firsts.where(F.col("master_customer_id").isNotNull()).where(~clock_error())
    events = clean.select("master_customer_id", F.lit("e").alias("kind"),
                          F.lit(None).cast("string").alias("marker"), "event_ts")
    markers = clean.select(
        "master_customer_id",
        F.explode(F.array(
            F.struct(F.lit("s").alias("kind"), F.col("session_key").alias("marker")),
            F.struct(F.when(F.col("is_purchase"), F.lit("p")).alias("kind"), F.col("session_key").alias("marker")),
        )).alias("m"),
    ).select("master_customer_id", "m.kind", "m.marker").where(F.col("kind").isNotNull())
    unique_markers = markers.dropDuplicates(["master_customer_id", "kind", "marker"]).withColumn(
        "event_ts", F.lit(None).cast("timestamp_ntz"))
    kind = F.col("kind")
    return events.unionByName(unique_markers).groupBy("master_customer_id").agg(
        F.count_if(kind == "e").alias("events"),
        F.count_if(kind == "s").alias("sessions"),
        F.count_if(kind == "p").alias("purchase_sessions"),
        F.max("event_ts").alias("last_event_ts"),
    )


def run_web_signals(spark: SparkSession, base_dir: str, table: str, work_dir: str,
                    max_files_per_trigger: int | None = None, interval: str | None = None) -> list:
    """Process the web event files in ``base_dir`` into the change-log ``table``.

    ``work_dir`` holds both queries' checkpoints and the earliest-delivery log
    between them; reuse it to resume.  Without ``interval`` everything present
    now is processed and the call returns when done; with ``interval`` both
    queries keep running on that trigger and their handles are returned.
    """
    firsts_log = f"{work_dir}/earliest"
    firsts = earliest_deliveries(read_stream(spark, base_dir, "web_event", max_files_per_trigger))

    def log_firsts(changed: DataFrame, batch_id: int) -> None:
        write_changes(changed, firsts_log, batch_id)

    first_query = run(firsts.writeStream.outputMode("update").foreachBatch(log_firsts)
                      .option("checkpointLocation", f"{work_dir}/checkpoint_earliest"), interval)

    ensure_folder(spark, firsts_log)
    logged_schema = StructType(list(FIRST_SCHEMA.fields)).add("batch_id", LongType())
    logged = (spark.readStream.schema(logged_schema).option("basePath", firsts_log)
              .parquet(f"{firsts_log}/batch_id=*"))
    totals = customer_totals(logged.select(*FIRST_SCHEMA.fieldNames()).dropDuplicates(["event_id"]))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        write_changes(changed.select(*RESULT_SCHEMA.fieldNames()), table, batch_id)
        fold(spark, table, ["master_customer_id"], RESULT_SCHEMA, batch_id)

    second_query = run(totals.writeStream.outputMode("update").foreachBatch(upsert)
                       .option("checkpointLocation", f"{work_dir}/checkpoint_totals"), interval)
    return [q for q in (first_query, second_query) if q is not None]


def current_web_signals(spark: SparkSession, table: str) -> DataFrame:
    """Current per-customer browse counts from the change-log table."""
    return read_current(spark, table, ["master_customer_id"], RESULT_SCHEMA).where(F.col("events") > 0)


def web_event_stream_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over the web event table from a fresh checkpoint; current counts."""
    root = run_folder(spark, "web_event_stream_signals")
    run_web_signals(spark, base_dir, f"{root}/table", f"{root}/work")
    return current_web_signals(spark, f"{root}/table")
