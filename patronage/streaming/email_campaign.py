"""Running per-campaign delivery and engagement counts from the e-mail event stream.

Each event is reduced to one de-duplication key: the event id for counted
event types, and (campaign, type, address) for opens and clicks, so a message
opened many times, or the same export delivered twice, is counted once.
Spark's streaming de-duplication keeps those keys in its state store, the
per-campaign counts are a streaming aggregation, and the changed campaigns of
each micro-batch are upserted into a change-log table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from patronage.functions.text import norm_lower
from patronage.session import run_folder
from patronage.sources.tables import read_stream
from patronage.streaming.changelog import read_current, run, write_changes

RESULT_SCHEMA = StructType([StructField(name, LongType()) for name in (
    "campaign_id", "sent", "delivered", "bounced", "unique_opens", "unique_clicks", "unsubscribes")])


def campaign_counts(events: DataFrame) -> DataFrame:
    """Streaming per-campaign counts from a stream of raw e-mail events."""
    kind = norm_lower("event_type")
    keyed = events.select(
        "campaign_id", kind.alias("kind"),
        F.when(kind.isin("open", "click"),
               F.concat_ws("|", F.lit("u"), kind, F.col("campaign_id").cast("string"), norm_lower("email_address")))
        .otherwise(F.concat_ws("|", F.lit("e"), F.col("email_event_id").cast("string"))).alias("dedupe_key"),
    )
    unique = keyed.dropDuplicates(["dedupe_key"])
    k = F.col("kind")
    return unique.groupBy("campaign_id").agg(
        F.count_if(k == "sent").alias("sent"),
        F.count_if(k == "delivered").alias("delivered"),
        F.count_if(k == "bounce").alias("bounced"),
        F.count_if(k == "open").alias("unique_opens"),
        F.count_if(k == "click").alias("unique_clicks"),
        F.count_if(k == "unsubscribe").alias("unsubscribes"),
    )


def run_email_campaigns(spark: SparkSession, base_dir: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, interval: str | None = None) -> list:
    """Process the e-mail event files in ``base_dir`` into the change-log ``table``.

    Without ``interval`` everything present now is processed and the call
    returns when done; with ``interval`` the query keeps running on that trigger
    and its handle is returned.
    """
    counts = campaign_counts(read_stream(spark, base_dir, "email_event", max_files_per_trigger))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        write_changes(changed.select(*RESULT_SCHEMA.fieldNames()), table, batch_id)

    query = run(counts.writeStream.outputMode("update").foreachBatch(upsert)
                .option("checkpointLocation", checkpoint), interval)
    return [query] if query is not None else []


def current_campaign_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, ["campaign_id"], RESULT_SCHEMA)


def email_event_stream_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the e-mail stream from a fresh checkpoint; current per-campaign counts."""
    root = run_folder(spark, "email_event_stream_engagement")
    run_email_campaigns(spark, base_dir, f"{root}/table", f"{root}/checkpoint")
    return current_campaign_counts(spark, f"{root}/table")
