"""Ingest and cleaning jobs: raw loads in, current/clean tables out.

Every job reads its raw table with the declared schema, reduces repeated loads
to one row per business key and normalises code values.  The ``publish_*``
functions write the results; the DataFrame-returning functions are lazy and
are what downstream jobs build on ('current orders', 'current lines', 'clean
web events', 'clean e-mail events', 'current contacts').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.labels import choose
from patronage.functions.text import norm_code, norm_lower
from patronage.operators.versions import earliest_by, latest_by
from patronage.session import run_folder
from patronage.sources.tables import read_table

# Statuses of orders that count as purchases.
FULFILLED_STATUSES = ("COMPLETE", "SHIPPED")

# Preference among contact records updated at the same instant, most trusted first.
SOURCE_PREFERENCE = ("ECOM", "PRO_DESK", "POS", "CALL_CENTER")

# A web event stamped later than its arrival, or more than this many days before
# it, comes from a wrong device clock.
MAX_EVENT_DELAY_DAYS = 30


# --------------------------------------------------------------------------- orders

def current_orders_from(order_header: DataFrame) -> DataFrame:
    """Latest loaded version of every order, status normalised, with its version count."""
    versions = order_header.withColumn("order_status", norm_code("order_status"))
    current = latest_by(
        versions,
        ["order_id"],
        F.col("loaded_at"),
        F.size(F.collect_set("loaded_at")).cast("int").alias("versions"),
    )
    return current.select(
        "order_id", "master_customer_id", "order_ts", "order_status", "channel",
        "order_total", "loaded_at", "versions",
    )


def order_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start an order history, publish the current version of every order and return it."""
    folder = run_folder(spark, "order_ingest")
    return publish_orders(spark, base_dir, f"{folder}/order_history", folder)


def _exists(spark: SparkSession, path: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def publish_orders(spark: SparkSession, base_dir: str, history_path: str, out_dir: str) -> DataFrame:
    """Append newly seen order versions to the history ``history_path`` and write
    the current orders computed from the full history to ``out_dir/current_orders``.

    The history is append-only: a version (order_id, loaded_at) already present
    is never written twice, so re-running a load adds nothing.  ``out_dir`` is a
    new folder per publication; nothing is ever overwritten.
    """
    raw = read_table(spark, base_dir, "order_header").dropDuplicates(["order_id", "loaded_at"])
    fresh = raw
    if _exists(spark, history_path):
        known = spark.read.schema(raw.schema).parquet(history_path).select("order_id", "loaded_at")
        fresh = raw.join(known, ["order_id", "loaded_at"], "left_anti")
    fresh.write.mode("append").parquet(history_path)
    history = spark.read.schema(raw.schema).parquet(history_path)
    current = current_orders_from(history)
    current.write.mode("errorifexists").parquet(f"{out_dir}/current_orders")
    return spark.read.parquet(f"{out_dir}/current_orders")


# ---------------------------------------------------------------------- order lines

def current_lines_from(order_line: DataFrame, order_header: DataFrame) -> DataFrame:
    """One row per (order_id, line_number), status normalised, ``has_order`` flag.

    Repeated lines are collapsed by an aggregation that combines copies on each
    task before its shuffle, so even a line repeated millions of times never
    reaches one task whole; the header lookup is a join on ``order_id``.
    """
    lines = (
        order_line.withColumn("line_status", norm_code("line_status"))
        .dropDuplicates(["order_id", "line_number"])
    )
    headers = order_header.select("order_id").distinct().withColumn("has_order", F.lit(True))
    return (
        lines.join(headers, "order_id", "left")
        .withColumn("has_order", F.coalesce("has_order", F.lit(False)))
        .select(
            "order_id", "line_number", "sku", "product_category", "quantity", "unit_price",
            "discount_amount", "line_status", "returned_quantity", "shipped_ts", "has_order",
        )
    )


def order_line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish current order lines, those without a header in quarantine too, and return them."""
    return publish_lines(spark, base_dir, run_folder(spark, "order_line_ingest"))


def publish_lines(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write current lines to ``out_dir/order_lines``; lines without a header go to
    ``out_dir/quarantine/orphan_lines`` as well.  ``out_dir`` is a new folder."""
    lines = current_lines_from(read_table(spark, base_dir, "order_line"), read_table(spark, base_dir, "order_header"))
    lines.write.mode("errorifexists").parquet(f"{out_dir}/order_lines")
    written = spark.read.parquet(f"{out_dir}/order_lines")
    written.where(~F.col("has_order")).write.mode("errorifexists").parquet(f"{out_dir}/quarantine/orphan_lines")
    return written


# ------------------------------------------------------------------------ web events

def clock_error(event_ts: str = "event_ts", ingested_at: str = "ingested_at") -> "F.Column":
    """True when the event time is after arrival or too long before it."""
    ts, arrived = F.col(event_ts), F.col(ingested_at)
    return (ts > arrived) | (ts < arrived - F.expr(f"INTERVAL {MAX_EVENT_DELAY_DAYS} DAYS"))


# Columns every cleaning step needs: the key, the pick order and the clock check.
_WEB_CORE = ("event_id", "event_ts", "ingested_at")


def first_deliveries_from(web_event: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per event_id: the earliest-ingested delivery, type normalised.

    ``columns`` limits the carried payload to what the caller needs, so the scan
    reads only those columns (the pick does not depend on the payload).
    """
    if columns is not None:
        web_event = web_event.select(*dict.fromkeys(_WEB_CORE + tuple(columns)))
    first = earliest_by(web_event, ["event_id"], [F.col("ingested_at")])
    if "event_type" in first.columns:
        first = first.withColumn("event_type", norm_lower("event_type"))
    return first


def _flatten_web(df: DataFrame) -> DataFrame:
    if "context" not in df.columns:
        return df
    flat = [c for c in df.columns if c != "context"]
    return df.select(*flat, F.col("context.utm_source").alias("utm_source"),
                     F.col("context.utm_campaign").alias("utm_campaign"))


def clean_web_events_from(web_event: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Clean web events: one per event, normalised type, flat context, no clock errors.

    With ``columns`` only those payload columns are carried (see
    :func:`first_deliveries_from`).
    """
    first = first_deliveries_from(web_event, columns)
    return _flatten_web(first.where(~clock_error()))


def web_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish clean web events by date, clock errors in quarantine, and return the clean ones."""
    return publish_web_events(spark, base_dir, run_folder(spark, "web_event_ingest")).drop("event_date")


def publish_web_events(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write clean events partitioned by event date to ``out_dir/web_events`` and
    clock-error events to ``out_dir/quarantine/web_clock_errors``.

    The de-duplicated events are written once to a run folder and both outputs
    are split from that copy, so the raw table is scanned and shuffled only once.
    """
    first = first_deliveries_from(read_table(spark, base_dir, "web_event")).withColumn("clock_error", clock_error())
    staged_path = f"{out_dir}/_first_deliveries"
    first.write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    _flatten_web(staged.where(F.col("clock_error"))).write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine/web_clock_errors")
    clean = _flatten_web(staged.where(~F.col("clock_error")).drop("clock_error")).withColumn("event_date", F.to_date("event_ts"))
    # few files per date: small dates are joined, a date with very many events is split
    clean.hint("rebalance", F.col("event_date")).write.mode("errorifexists").partitionBy("event_date").parquet(
        f"{out_dir}/web_events")
    return spark.read.parquet(f"{out_dir}/web_events")


# ---------------------------------------------------------------------- e-mail events

def clean_email_events_from(email_event: DataFrame, email_campaign: DataFrame) -> DataFrame:
    """One row per e-mail event, normalised type and address, ``known_campaign`` flag.

    The campaign lookup is a join against the distinct campaign ids; Spark
    broadcasts that side only when its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    events = (
        email_event.dropDuplicates(["email_event_id"])
        .withColumn("event_type", norm_lower("event_type"))
        .withColumn("email_address", norm_lower("email_address"))
    )
    campaigns = email_campaign.select("campaign_id").distinct().withColumn("known_campaign", F.lit(True))
    return (
        events.join(campaigns, "campaign_id", "left")
        .withColumn("known_campaign", F.coalesce("known_campaign", F.lit(False)))
        .select("email_event_id", "campaign_id", "master_customer_id", "email_address", "event_type",
                "event_ts", "link_url", "known_campaign")
    )


def email_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish clean e-mail events and return them."""
    return publish_email_events(spark, base_dir, run_folder(spark, "email_event_ingest"))


def publish_email_events(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write clean e-mail events to ``out_dir/email_events``."""
    events = clean_email_events_from(read_table(spark, base_dir, "email_event"),
                                     read_table(spark, base_dir, "email_campaign"))
    events.write.mode("errorifexists").parquet(f"{out_dir}/email_events")
    return spark.read.parquet(f"{out_dir}/email_events")


# --------------------------------------------------------------------------- contacts

def source_rank(col: str = "source_system") -> "F.Column":
    """0 for the most trusted source system, larger for less trusted, unknown last."""
    ranks = [(F.col(col) == name, F.lit(i)) for i, name in enumerate(SOURCE_PREFERENCE)]
    return choose(ranks, F.lit(len(SOURCE_PREFERENCE)))


CONTACT_COLUMNS = [
    "master_customer_id", "source_system", "first_name", "last_name", "email_address", "phone_number",
    "address_line1", "city", "state", "zip_code", "reward_number", "cust_type", "customer_reg_date",
    "record_updated_at",
]


# Remaining tie-break among records updated at the same instant by the same
# source: the greatest field values in this order, so the pick is reproducible.
CONTACT_TIE_BREAK = (
    "first_name", "last_name", "email_address", "phone_number", "address_line1", "city", "state", "zip_code",
    "reward_number", "cust_type", "customer_reg_date",
)


def current_contacts_from(customer_contact: DataFrame) -> DataFrame:
    """One record per customer: newest ``record_updated_at``, ties broken by source
    preference, then by :data:`CONTACT_TIE_BREAK`; ``records`` counts the
    customer's distinct rows.

    Verbatim repeats are removed first and the pick is made per customer; both
    aggregations combine rows on each task before their shuffle, so a customer
    or a repeated record holding a large share of the rows is reduced early.
    """
    distinct_rows = customer_contact.dropDuplicates()
    current = latest_by(
        distinct_rows,
        ["master_customer_id"],
        [F.col("record_updated_at"), -source_rank(), *[F.col(c) for c in CONTACT_TIE_BREAK]],
        F.count(F.lit(1)).cast("int").alias("records"),
    )
    return current.select(*CONTACT_COLUMNS, "records")


def contact_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the current contact record of every customer and return it."""
    return publish_contacts(spark, base_dir, run_folder(spark, "contact_ingest"))


def publish_contacts(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write current contacts to ``out_dir/current_contacts``."""
    contacts = current_contacts_from(read_table(spark, base_dir, "customer_contact"))
    contacts.write.mode("errorifexists").parquet(f"{out_dir}/current_contacts")
    return spark.read.parquet(f"{out_dir}/current_contacts")
