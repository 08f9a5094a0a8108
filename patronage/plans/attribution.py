"""Revenue of e-mail campaigns by the last click before an order.

A customer with very many orders and clicks must not land in one task, so time is
cut into days: inside a day, a window finds the latest click before each order;
from earlier days only each day's last click matters, and it is carried forward to
the days on which it can still earn an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.sources.ingest import FULFILLED_STATUSES, clean_email_events_from, current_orders_from
from patronage.sources.tables import read_table

# An order is credited to a click at most this many days (of 24 hours) before it.
CREDIT_DAYS = 30


def last_click_before(orders: DataFrame, clicks: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """``orders`` with ``click``: their customer's latest click (event_ts, email_event_id,
    campaign_id) at or before order_ts and at most ``days`` days earlier, else null.

    Of clicks at the same time, the one with the greatest id counts.
    """
    click = F.struct("event_ts", "email_event_id", "campaign_id")
    clicks = clicks.where(F.col("event_ts").isNotNull()).select(
        "master_customer_id", F.col("event_ts").alias("_at"), F.to_date("event_ts").alias("_day"), click.alias("_click"))
    orders = orders.withColumns({"_at": F.col("order_ts"), "_day": F.to_date("order_ts"), "_order": F.lit(True)})

    so_far = Window.partitionBy("master_customer_id", "_day").orderBy("_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_day = (orders.unionByName(clicks, allowMissingColumns=True)
                .withColumn("_click", F.max("_click").over(so_far)).where("_order"))

    carried = (
        clicks.groupBy("master_customer_id", "_day").agg(F.max("_click").alias("_earlier"))
        .withColumn("_day", F.explode(F.sequence(F.date_add("_day", 1), F.date_add("_day", days))))
        .groupBy("master_customer_id", "_day").agg(F.max("_earlier").alias("_earlier"))
    )
    found = F.coalesce("_click", "_earlier")
    in_time = found["event_ts"] >= F.col("order_ts") - F.expr(f"INTERVAL {days * 24} HOURS")
    return (same_day.join(carried, ["master_customer_id", "_day"], "left")
            .withColumn("click", F.when(in_time, found))
            .drop("_at", "_day", "_order", "_click", "_earlier"))


def campaign_revenue_from(current_orders: DataFrame, clean_email: DataFrame, email_campaign: DataFrame) -> DataFrame:
    """Clicking customers, credited orders and their revenue for every campaign."""
    clicks = clean_email.where((F.col("event_type") == "click") & F.col("master_customer_id").isNotNull()
                               & F.col("known_campaign"))
    orders = current_orders.where(F.col("order_status").isin(*FULFILLED_STATUSES)
                                  & F.col("master_customer_id").isNotNull())
    earned = (
        last_click_before(orders.select("master_customer_id", "order_ts", "order_total"), clicks)
        .where(F.col("click").isNotNull())
        .groupBy(F.col("click.campaign_id").alias("campaign_id"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"))
    )
    customers = (clicks.select("campaign_id", "master_customer_id").distinct()
                 .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("clicking_customers")))
    zero = F.lit(0)
    return email_campaign.join(customers, "campaign_id", "left").join(earned, "campaign_id", "left").select(
        "campaign_id", "campaign_name", "campaign_type",
        F.coalesce("clicking_customers", zero).cast("long").alias("clicking_customers"),
        F.coalesce("orders", zero).cast("long").alias("orders"),
        F.coalesce("revenue", zero).cast("decimal(28,2)").alias("revenue"),
    )


def campaign_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each e-mail campaign earned from orders after its clicks."""
    campaigns = read_table(spark, base_dir, "email_campaign")
    return campaign_revenue_from(
        current_orders_from(read_table(spark, base_dir, "order_header")),
        clean_email_events_from(read_table(spark, base_dir, "email_event"), campaigns), campaigns)
