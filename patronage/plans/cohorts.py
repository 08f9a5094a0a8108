"""How long new customers keep buying, and how customers move between segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.plans.customer_value import cltv_from
from patronage.plans.features import DEFAULT_AS_OF, rfm_features_from, rfm_segments_from
from patronage.sources.ingest import FULFILLED_STATUSES, current_lines_from, current_orders_from
from patronage.sources.tables import read_table


def cohort_value_from(current_orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Buyers and revenue by month of first purchase and month since, up to the month before ``as_of``.

    Months without purchases are there too.  Orders are summed per customer and
    month first, so a customer with very many orders is reduced on every task.
    """
    before = F.lit(as_of).cast("timestamp_ntz")
    bought = current_orders.where(F.col("order_status").isin(*FULFILLED_STATUSES) & F.col("master_customer_id").isNotNull() & (F.col("order_ts") < before))
    monthly = bought.groupBy("master_customer_id", F.trunc("order_ts", "month").alias("month")).agg(F.sum("order_total").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("master_customer_id"))  # a row per month at most
    number = F.months_between("month", "cohort_month").cast("int")
    seen = monthly.withColumn("cohort_month", first).groupBy("cohort_month", number.alias("month_number")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    # from here on a row per cohort and month
    sizes = seen.where("month_number = 0").select("cohort_month", F.col("active_customers").alias("customers"))
    last = F.months_between(F.trunc(F.date_sub(F.lit(as_of), 1), "month"), "cohort_month").cast("int")
    grid = sizes.withColumn("month_number", F.explode(F.sequence(F.lit(0), last)))
    so_far = Window.partitionBy("cohort_month").orderBy("month_number")
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)")
    return grid.join(seen, ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "customers", F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        revenue.alias("revenue"), F.sum(revenue).over(so_far).cast("decimal(28,2)").alias("cumulative_revenue"))


def cohort_value(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Activity and revenue of each month's new customers over time."""
    return cohort_value_from(current_orders_from(read_table(spark, base_dir, "order_header")), as_of)


def segments_as_of(order_header: DataFrame, order_line: DataFrame, day: dt.date) -> DataFrame:
    """Segment and predicted value of every customer, from what was known on ``day``."""
    start = F.lit(day).cast("timestamp_ntz")
    orders = current_orders_from(order_header.where(F.col("loaded_at") < start)).where(F.col("order_ts") < start)
    lines = current_lines_from(order_line, order_header).where(F.col("shipped_ts") < start)
    segments = rfm_segments_from(rfm_features_from(orders, day)).select("master_customer_id", "rfm_segment")
    return segments.join(cltv_from(orders, lines, day).select("master_customer_id", "cltv_adjusted"), "master_customer_id")


def segment_migration(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers that moved from one segment to another in the year before ``as_of``, and their predicted value then and now.

    Customers who came in that year start from "New".
    """
    header, lines = read_table(spark, base_dir, "order_header"), read_table(spark, base_dir, "order_line")
    then = segments_as_of(header, lines, as_of.replace(year=as_of.year - 1, day=min(as_of.day, 28)))
    now = segments_as_of(header, lines, as_of)
    then = then.select("master_customer_id", F.col("rfm_segment").alias("from_segment"), F.col("cltv_adjusted").alias("value_before"))
    moved = now.join(then, "master_customer_id", "left").groupBy(
        F.coalesce("from_segment", F.lit("New")).alias("from_segment"), F.col("rfm_segment").alias("to_segment"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    return moved.agg(F.count(F.lit(1)).alias("customers"), total("value_before").alias("value_before"), total("cltv_adjusted").alias("value_now"))
