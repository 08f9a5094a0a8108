"""Households to mail once each: customers at one address, despite typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.contact_rules import VALID, address_norm, address_validity
from patronage.functions.text import strip_ws
from patronage.operators.components import connected_components
from patronage.operators.stored import stored
from patronage.session import run_folder
from patronage.sources.ingest import current_contacts_from
from patronage.sources.tables import read_table


def zip5(col: Column) -> Column:
    """Five-digit ZIP: without a hyphen and what follows, lost leading zeros put back; null if it is none."""
    digits = F.regexp_replace(strip_ws(col), r"(?s)-.*", "")
    return F.when(digits.rlike(r"\A[0-9]{1,5}\z"), F.lpad(digits, 5, "0"))


def similar_addresses(addresses: DataFrame) -> DataFrame:
    """Links (node, to) that connect all ``addresses`` (block, text, node) of one block
    whose texts differ by at most one character inserted, removed or replaced.

    Texts that are equal once the character at the same place is removed differ in
    that character only; a text that equals another with one character removed has
    one less.  So each text meets its neighbours through its shortened forms, and
    every such group is linked through one member: no pairs are compared.
    """
    places = F.sequence(F.lit(1), F.length("text"))
    shorter = addresses.where(F.length("text") > 0).select("block", "text", "node", F.explode(places).alias("place"))
    left = F.concat(F.expr("left(text, place - 1)"), F.expr("substring(text, place + 1)"))
    # a digest keeps the many forms of long texts small
    shorter = shorter.select(F.md5(F.concat_ws("\n", "block", left)).alias("form"), "place", "node")
    # as many texts share a form and place as there are characters to put there
    first = F.min("node").over(Window.partitionBy("form", "place"))
    shorter = shorter.withColumn("to", first)
    whole = addresses.select(F.md5(F.concat_ws("\n", "block", "text")).alias("form"), F.col("node").alias("whole"))
    # the size of exploded rows is underestimated, and neither side may be gathered in one place
    removed = shorter.where("node = to").join(whole.hint("merge"), "form").select("node", F.col("whole").alias("to"))
    return shorter.where("node != to").select("node", "to").unionByName(removed)


def households_from(current_contacts: DataFrame, folder: str) -> DataFrame:
    """One row per household of the customers with a valid address and a ZIP.

    Customers are linked when ZIP and house number are equal and the rest of their
    addresses differs by one character at most; links carry over through others.
    The member whose record is newest is the addressee.  Intermediate tables are
    written under ``folder``.
    """
    address = address_norm(F.col("address_line1"))
    known = current_contacts.where(F.col("master_customer_id").isNotNull() & (address_validity(F.col("address_line1")) == VALID))
    known = known.select("master_customer_id", "record_updated_at", address.alias("address"), zip5(F.col("zip_code")).alias("zip5"))
    known = stored(known.where(F.col("zip5").isNotNull()), folder, "addresses")
    # customers with the same address, however many, are one node, named by the smallest
    same = known.groupBy("zip5", "address").agg(F.min("master_customer_id").alias("node"))
    same = stored(same, folder, "distinct_addresses")
    house = F.substring_index("address", " ", 1)
    blocks = same.select(F.concat_ws(" ", "zip5", house).alias("block"), F.expr("substring(address, locate(' ', address) + 1)").alias("text"), "node")
    linked = connected_components(similar_addresses(blocks), folder)
    home = same.join(linked, "node", "left").select("zip5", "address", F.coalesce("component", "node").alias("household_id"))
    newest = F.struct("record_updated_at", -F.col("master_customer_id"))
    return known.join(home, ["zip5", "address"]).groupBy("household_id").agg(
        F.array_sort(F.collect_set("master_customer_id")).alias("customer_ids"),
        F.max_by(F.struct("master_customer_id", "address", "zip5"), newest).alias("to"),
    ).select("household_id", "customer_ids", F.col("to.master_customer_id").alias("addressee_id"), "to.address", "to.zip5")


def household_mailing_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households with all their members and the one to address."""
    return households_from(current_contacts_from(read_table(spark, base_dir, "customer_contact")),
                           run_folder(spark, "household_mailing_list"))
