"""Customer profiles for analysts who may not know who the customers are."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.text import norm_code
from patronage.operators.stored import stored
from patronage.plans.households import zip5
from patronage.session import run_folder
from patronage.sources.ingest import current_contacts_from
from patronage.sources.tables import read_table

# What could tell who a customer is, the most telling first.
REVEALING = ("zip3", "state", "cust_type")
MEASURES = ("rfm_segment_v2", "cltv_segment", "churn_segment", "churn_browse_signal", "rfm_score", "cltv_score",
            "engagement_multiplier", "cart_conversion_flag", "is_net_returner", "high_cancel_rate")


def pseudonym(value: Column, key: bytes) -> Column:
    """HMAC-SHA256 of ``value`` as text: the same for the same key, and untraceable without it."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))), 256)


def without_rare(rows: DataFrame, columns: tuple[str, ...], least: int, folder: str) -> DataFrame:
    """``rows`` in which every combination of ``columns`` is held by at least ``least`` rows.

    Where one is rarer, its first column is emptied, then the next one, until
    enough rows look alike.  Fewer than ``least`` rows can be left over at the
    end; they are left out.  Each step's rows are written under ``folder``.
    """
    look = F.to_json(F.struct(*columns))  # nulls count as a value of their own
    for step, column in enumerate((*columns, None)):
        rows = stored(rows.withColumn("_look", look), folder, f"step-{step}")
        rare = rows.groupBy("_look").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") < least)
        if column is None:
            return rows.join(rare, "_look", "left_anti").drop("_look")
        rows = rows.join(rare, "_look", "left").withColumn(column, F.when(F.col("_n").isNull(), F.col(column))).drop("_look", "_n")


def masked_profiles_from(profile: DataFrame, current_contacts: DataFrame, key: bytes, folder: str, least: int = 10) -> DataFrame:
    """One row per customer: pseudonym, rough place, customer type, segments and scores.

    Names, addresses, exact amounts and dates are left out.  A place is the first
    three digits of the ZIP and the state; any combination of place and type in the
    result is shared by at least ``least`` customers.
    """
    place = current_contacts.select("master_customer_id", F.left(zip5(F.col("zip_code")), F.lit(3)).alias("zip3"), norm_code("state").alias("state"))
    rows = profile.join(place, "master_customer_id", "left").select(
        pseudonym(F.col("master_customer_id"), key).alias("customer"), "zip3", "state", norm_code("cust_type").alias("cust_type"), *MEASURES)
    return without_rare(rows, REVEALING, least, folder).select("customer", *REVEALING, *MEASURES)


def masked_profile_export(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """The published profile without anything that tells who a customer is.

    Without ``key`` a new one is drawn, so that two exports can't be matched.
    """
    return masked_profiles_from(
        read_table(spark, base_dir, "customer_profile"), current_contacts_from(read_table(spark, base_dir, "customer_contact")),
        key or secrets.token_bytes(32), run_folder(spark, "masked_profile_export"))
