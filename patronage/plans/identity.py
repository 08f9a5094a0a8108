"""Customer records that belong to one person, linked by shared contact values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.components import connected_components
from patronage.operators.stored import stored
from patronage.plans.contacts import shared_values_from
from patronage.session import run_folder
from patronage.sources.ingest import current_contacts_from
from patronage.sources.tables import read_table

# A value held by more customers, such as a shop's own e-mail address, says nothing about a person.
MOST_HOLDERS = 10
PERSONAL_KINDS = ("email", "phone", "reward_number")


def identity_clusters_from(current_contacts: DataFrame, folder: str, most_holders: int = MOST_HOLDERS) -> DataFrame:
    """Cluster (its smallest customer) and cluster size of every customer.

    Customers holding the same valid e-mail, phone or reward number are linked,
    unless more than ``most_holders`` hold it; links carry over through others.
    Intermediate tables are written under ``folder``.
    """
    values = stored(
        shared_values_from(current_contacts.where(F.col("master_customer_id").isNotNull())), folder, "values")
    held = values.where(F.col("value").isNotNull() & F.col("kind").isin(*PERSONAL_KINDS))
    # contacts hold one record per customer, so rows of a value are its holders
    groups = held.groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("holders"), F.min("master_customer_id").alias("first")
    ).where(F.col("holders").between(2, most_holders))
    clusters = connected_components(held.join(groups, ["kind", "value"]).select("master_customer_id", "first"), folder)
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    linked = clusters.join(sizes, "component").withColumnRenamed("node", "master_customer_id")
    return values.where(F.col("kind") == PERSONAL_KINDS[0]).join(linked, "master_customer_id", "left").select(
        "master_customer_id",
        F.coalesce("component", "master_customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("cluster_size"),
    )


def customer_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers grouped into persons by shared e-mail, phone or reward number."""
    return identity_clusters_from(current_contacts_from(read_table(spark, base_dir, "customer_contact")),
                                  run_folder(spark, "customer_identity_clusters"))
