"""Per-customer feature jobs built on current orders, current lines and clean events.

Every job is one or two hash aggregations keyed by customer.  Aggregations
combine map-side, so a customer holding a large share of the rows (a kiosk
login, a professional account) reaches the shuffle as a handful of partial
rows per task.  Distinct counts (sessions, campaigns) are computed as a first
aggregation on (customer, session) or (customer, campaign) followed by a
second on customer, which keeps the hot customer spread over many keys in the
first step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.quantiles import bucket_ascending, bucket_descending, cutoffs_of
from patronage.sources.ingest import (
    FULFILLED_STATUSES,
    clean_email_events_from,
    clean_web_events_from,
    current_lines_from,
    current_orders_from,
)
from patronage.sources.tables import read_table

# Reporting date of the feature jobs unless another is given.
DEFAULT_AS_OF = dt.date(2027, 1, 1)


def _date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def _fulfilled() -> Column:
    return F.col("order_status").isin(*FULFILLED_STATUSES)


# ------------------------------------------------------------------------------ RFM

def rfm_features_from(current_orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer from current orders."""
    fulfilled = _fulfilled()
    order_date = F.to_date("order_ts")
    agg = (
        current_orders.where(F.col("master_customer_id").isNotNull())
        .groupBy("master_customer_id")
        .agg(
            F.count_if(fulfilled).cast("int").alias("frequency"),
            F.sum(F.when(fulfilled, F.col("order_total"))).alias("monetary"),
            F.max(F.when(fulfilled, order_date)).alias("_last_fulfilled"),
            F.min(order_date).alias("first_order_date"),
            F.max(order_date).alias("last_order_date"),
        )
    )
    # a buyer whose fulfilled totals are all unknown has spent 0; only customers
    # without a fulfilled order have no monetary value
    monetary = F.when(F.col("frequency") > 0, F.coalesce(F.col("monetary"), F.lit(0)))
    return agg.select(
        "master_customer_id",
        "frequency",
        monetary.cast("decimal(28,2)").alias("monetary"),
        F.datediff(_date(as_of), F.col("_last_fulfilled")).cast("int").alias("recency"),
        "first_order_date",
        "last_order_date",
    )


def rfm_features(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """RFM inputs per customer from the order header table."""
    return rfm_features_from(current_orders_from(read_table(spark, base_dir, "order_header")), as_of)


QUINTILES = (0.2, 0.4, 0.6, 0.8)


def _with_scores(features: DataFrame) -> DataFrame:
    """``features`` plus r_score, f_score, m_score (null for non-buyers).

    The cut-offs of all three measures come from one scalar subquery over the
    buyers, attached once as a column (so the subquery runs once); each customer
    is then scored in a narrow projection (no global sort, no join).
    """
    buyers = features.where(F.col("frequency") > 0)
    cuts = cutoffs_of(buyers, {m: F.col(m) for m in ("recency", "frequency", "monetary")}, QUINTILES)
    n = len(QUINTILES)
    is_buyer = F.col("frequency") > 0
    c = F.col("_cuts")
    return features.withColumn("_cuts", cuts).select(
        *features.columns,
        F.when(is_buyer, bucket_descending(F.col("recency"), c["recency"], n)).alias("r_score"),
        F.when(is_buyer, bucket_ascending(F.col("frequency"), c["frequency"], n)).alias("f_score"),
        F.when(is_buyer, bucket_ascending(F.col("monetary"), c["monetary"], n)).alias("m_score"),
    )


def rfm_scores_from(features: DataFrame) -> DataFrame:
    """r/f/m scores 1..5 over buyers (frequency > 0) by approximate quintile cut-offs."""
    return _with_scores(features).where(F.col("frequency") > 0).select(
        "master_customer_id", "r_score", "f_score", "m_score")


def rfm_quintile_scores(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """RFM scores 1..5 per buyer."""
    return rfm_scores_from(rfm_features(spark, base_dir, as_of))


def rfm_score_expr(r: Column, f: Column, m: Column) -> Column:
    """Combined 1..10 score from three 1..5 scores (integer arithmetic)."""
    return (F.lit(1) + F.floor((r + f + m - 3) * 9 / 12)).cast("int")


def rfm_segment_expr(r: Column, f: Column, m: Column) -> Column:
    """Named segment from the three scores; customers without scores are Non-Buyers."""
    return (
        F.when(r.isNull(), F.lit("Non-Buyer"))
        .when((r >= 4) & (f >= 4) & (m >= 4), F.lit("Champions"))
        .when(f >= 4, F.lit("Loyal"))
        .when(r >= 4, F.lit("Potential Loyalists"))
        .when(r >= 2, F.lit("At Risk"))
        .otherwise(F.lit("Hibernating"))
    )


def rfm_segments_from(features: DataFrame) -> DataFrame:
    """rfm_score 1..10 and a named segment for every customer with orders.

    Buyers are scored; customers whose orders are all unfulfilled get no scores
    and the Non-Buyer segment.  One projection over the features, no join.
    """
    scored = _with_scores(features.select("master_customer_id", "recency", "frequency", "monetary"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "master_customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.when(r.isNotNull(), rfm_score_expr(r, f, m)).alias("rfm_score"),
        rfm_segment_expr(r, f, m).alias("rfm_segment"),
    )


def rfm_segment_rules(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """rfm_score and RFM segment per customer."""
    return rfm_segments_from(rfm_features(spark, base_dir, as_of))


# -------------------------------------------------------------------- web behaviour

# Payload the behaviour jobs need from clean web events.
_BROWSE_COLUMNS = ("master_customer_id", "session_key", "event_type")

def browse_signals_from(clean_web: DataFrame) -> DataFrame:
    """Events, sessions, product views, cart adds and purchase sessions per customer."""
    per_session = (
        clean_web.where(F.col("master_customer_id").isNotNull())
        .groupBy("master_customer_id", "session_key")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "product_view").alias("product_views"),
            F.count_if(F.col("event_type") == "add_to_cart").alias("add_to_carts"),
            F.max((F.col("event_type") == "purchase").cast("int")).alias("purchased"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    per_customer = per_session.groupBy("master_customer_id").agg(
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("product_views").alias("product_views"),
        F.sum("add_to_carts").alias("add_to_carts"),
        F.sum("purchased").cast("long").alias("purchase_sessions"),
        F.max("last_event_ts").alias("last_event_ts"),
    )
    return per_customer.select(
        "master_customer_id", "events", "sessions", "product_views", "add_to_carts", "purchase_sessions",
        (F.col("purchase_sessions") / F.col("sessions")).alias("browse_conversion_score"),
        "last_event_ts",
    )


def browse_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Browsing activity and session conversion per customer."""
    return browse_signals_from(clean_web_events_from(read_table(spark, base_dir, "web_event"), _BROWSE_COLUMNS))


def cart_signals_from(clean_web: DataFrame) -> DataFrame:
    """Whether each customer's latest cart addition was followed by a purchase."""
    kind = F.col("event_type")
    agg = (
        clean_web.where(F.col("master_customer_id").isNotNull() & kind.isin("add_to_cart", "purchase"))
        .groupBy("master_customer_id")
        .agg(
            F.max(F.when(kind == "add_to_cart", F.col("event_ts"))).alias("last_add_to_cart_ts"),
            F.max(F.when(kind == "purchase", F.col("event_ts"))).alias("last_purchase_ts"),
        )
    )
    cart, bought = F.col("last_add_to_cart_ts"), F.col("last_purchase_ts")
    flag = F.when(bought.isNotNull() & (cart.isNull() | (bought >= cart)), F.lit(1)).otherwise(F.lit(0))
    return agg.select("master_customer_id", "last_add_to_cart_ts", "last_purchase_ts",
                      flag.cast("int").alias("cart_conversion_flag"))


def cart_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart outcome per customer."""
    return cart_signals_from(clean_web_events_from(read_table(spark, base_dir, "web_event"), _BROWSE_COLUMNS))


# ------------------------------------------------------------------- e-mail behaviour

def email_engagement_from(clean_email: DataFrame) -> DataFrame:
    """Campaigns delivered, opened and clicked per customer, engagement rate, unsubscribes."""
    kind = F.col("event_type")
    per_campaign = (
        clean_email.where(F.col("master_customer_id").isNotNull())
        .groupBy("master_customer_id", "campaign_id")
        .agg(
            F.max((kind == "delivered").cast("int")).alias("delivered"),
            F.max(kind.isin("open", "click").cast("int")).alias("opened"),
            F.max((kind == "click").cast("int")).alias("clicked"),
            F.max((kind == "unsubscribe").cast("int")).alias("unsubscribed"),
        )
    )
    delivered = F.col("delivered") == 1
    agg = per_campaign.groupBy("master_customer_id").agg(
        F.count_if(delivered).alias("campaigns_delivered"),
        F.count_if(delivered & (F.col("opened") == 1)).alias("campaigns_opened"),
        F.count_if(delivered & (F.col("clicked") == 1)).alias("campaigns_clicked"),
        (F.max("unsubscribed") == 1).alias("unsubscribed"),
    )
    rate = F.when(F.col("campaigns_delivered") > 0, F.col("campaigns_opened") / F.col("campaigns_delivered"))
    return agg.select("master_customer_id", "campaigns_delivered", "campaigns_opened", "campaigns_clicked",
                      rate.alias("email_engagement_rate"), "unsubscribed")


def email_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail engagement per customer."""
    return email_engagement_from(clean_email_events_from(read_table(spark, base_dir, "email_event"),
                                                         read_table(spark, base_dir, "email_campaign")))


# ------------------------------------------------------------ returns and cancellations

def return_cancel_flags_from(current_orders: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Order, cancellation and return counts per customer with the two behaviour flags.

    Lines are reduced to one row per order before the join, so the join is 1:1
    on ``order_id`` and the final aggregation is the only shuffle by customer.
    """
    counted = F.col("line_status").isin("SHIPPED", "RETURNED")
    per_order = current_lines.where(counted).groupBy("order_id").agg(
        F.sum("quantity").alias("purchased_quantity"),
        F.sum(F.coalesce("returned_quantity", F.lit(0))).alias("returned_quantity"),
    )
    agg = (
        current_orders.where(F.col("master_customer_id").isNotNull())
        .join(per_order, "order_id", "left")
        .groupBy("master_customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("order_status") == "CANCELLED").alias("cancelled_orders"),
            F.coalesce(F.sum("purchased_quantity"), F.lit(0)).cast("long").alias("purchased_quantity"),
            F.coalesce(F.sum("returned_quantity"), F.lit(0)).cast("long").alias("returned_quantity"),
        )
    )
    high_cancel = F.when(F.col("cancelled_orders") / F.col("orders") > 0.5, 1).otherwise(0)
    net_returner = F.when(
        (F.col("purchased_quantity") > 0) & (F.col("returned_quantity") > F.col("purchased_quantity") * 0.5), 1
    ).otherwise(0)
    return agg.select("master_customer_id", "orders", "cancelled_orders", "purchased_quantity", "returned_quantity",
                      high_cancel.cast("int").alias("high_cancel_rate"),
                      net_returner.cast("int").alias("is_net_returner"))


def return_cancel_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-cancel and net-returner flags per customer."""
    header = read_table(spark, base_dir, "order_header")
    return return_cancel_flags_from(current_orders_from(header),
                                    current_lines_from(read_table(spark, base_dir, "order_line"), header))


# ------------------------------------------------------------------------ activity dates

def activity_dates_from(current_orders: DataFrame, clean_web: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First order date, latest activity date and days since last web activity.

    Orders and events are stacked into one narrow table and reduced by customer
    in a single aggregation.
    """
    orders = current_orders.where(F.col("master_customer_id").isNotNull()).select(
        "master_customer_id",
        F.to_date("order_ts").alias("order_date"),
        F.lit(None).cast("date").alias("event_date"),
    )
    events = clean_web.where(F.col("master_customer_id").isNotNull()).select(
        "master_customer_id",
        F.lit(None).cast("date").alias("order_date"),
        F.to_date("event_ts").alias("event_date"),
    )
    agg = orders.unionByName(events).groupBy("master_customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("_last_order"),
        F.max("event_date").alias("_last_event"),
    )
    return agg.select(
        "master_customer_id", "first_order_date",
        F.greatest("_last_order", "_last_event").alias("latest_active_date"),
        F.datediff(_date(as_of), F.col("_last_event")).cast("int").alias("effective_recency"),
    )


def activity_dates(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First order, latest activity and web recency per customer."""
    return activity_dates_from(current_orders_from(read_table(spark, base_dir, "order_header")),
                               clean_web_events_from(read_table(spark, base_dir, "web_event"), _BROWSE_COLUMNS),
                               as_of)
