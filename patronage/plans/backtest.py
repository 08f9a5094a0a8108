"""Check of the value prediction against what customers spent afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.ranks import ranked
from patronage.plans.customer_value import cltv_from
from patronage.session import run_folder
from patronage.sources.ingest import FULFILLED_STATUSES, current_lines_from, current_orders_from
from patronage.sources.tables import read_table

DEFAULT_CUTOFF = dt.date(2026, 1, 1)


def predicted_and_actual(order_header: DataFrame, order_line: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predicted and actual spending in the twelve months from ``cutoff`` of every buyer before it.

    The prediction sees only order versions loaded, orders placed and lines shipped
    before ``cutoff``; what was spent comes from the orders as they stand now.
    """
    start, end = F.lit(cutoff).cast("date"), F.lit(cutoff.replace(year=cutoff.year + 1)).cast("date")
    known = current_orders_from(order_header.where(F.col("loaded_at") < start)).where(F.col("order_ts") < start)
    lines = current_lines_from(order_line, order_header).where(F.col("shipped_ts") < start)
    predicted = cltv_from(known, lines, cutoff).where(F.col("cltv_adjusted").isNotNull())
    spent = (
        current_orders_from(order_header)
        .where(F.col("order_status").isin(*FULFILLED_STATUSES) & (F.col("order_ts") >= start) & (F.col("order_ts") < end))
        .groupBy("master_customer_id").agg(F.sum("order_total").alias("actual"))
    )
    return predicted.join(spent, "master_customer_id", "left").select(
        "master_customer_id",
        F.col("cltv_adjusted").cast("decimal(28,2)").alias("predicted_value"),
        F.coalesce("actual", F.lit(0)).cast("decimal(28,2)").alias("actual_value"),
    )


def backtest_summary(buyers: DataFrame, folder: str) -> DataFrame:
    """Totals over ``buyers`` and the share of actual value in the tenth (rounded up) predicted highest.

    Ties go to the smaller customer id.  One row per buyer is written under ``folder``.
    """
    placed = ranked(buyers, [F.desc("predicted_value"), F.asc("master_customer_id")], folder)
    totals = placed.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.coalesce(F.sum("predicted_value"), F.lit(0)).cast("decimal(28,2)").alias("predicted_value"),
        F.coalesce(F.sum("actual_value"), F.lit(0)).cast("decimal(28,2)").alias("actual_value"),
        F.sum(F.when(F.col("rank") <= F.ceil(F.col("of") / 10), F.col("actual_value"))).cast("double").alias("_top"),
    )
    share = F.when(F.col("actual_value") != 0, F.col("_top") / F.col("actual_value").cast("double"))
    return totals.select("buyers", "predicted_value", "actual_value", share.alias("top_tenth_share"))


def customer_value_backtest(spark: SparkSession, base_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """How well the value predicted at ``cutoff`` matched the following twelve months."""
    buyers = predicted_and_actual(read_table(spark, base_dir, "order_header"), read_table(spark, base_dir, "order_line"),
                                  cutoff)
    return backtest_summary(buyers, run_folder(spark, "customer_value_backtest"))
