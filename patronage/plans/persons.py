"""One record per person, merged from the customer records that belong to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.contact_rules import (
    VALID,
    address_validity,
    email_norm,
    email_validity,
    name_validity,
    phone_digits,
    phone_validity,
    reward_norm,
    reward_validity,
)
from patronage.operators.stored import stored
from patronage.plans.features import rfm_features_from
from patronage.plans.identity import identity_clusters_from
from patronage.session import run_folder
from patronage.sources.ingest import current_contacts_from, current_orders_from
from patronage.sources.tables import read_table

CUSTOMER = "master_customer_id"


def _newest(valid: Column, *values: Column) -> Column:
    """``values``, as a struct, of the group's newest contact where ``valid`` holds; of
    contacts updated at the same time, the one of the smallest customer."""
    # flipping all bits of an id turns the order round
    return F.max_by(F.when(valid, F.struct(*values)),
                    F.when(valid, F.struct("record_updated_at", F.bitwise_not(CUSTOMER))))


def person_records_from(current_contacts: DataFrame, rfm: DataFrame, clusters: DataFrame) -> DataFrame:
    """Merge the customers of each cluster into one person.

    ``rfm`` holds frequency, monetary and recency per customer, ``clusters`` the
    cluster_id of every customer with a contact.  Customers with orders but no
    contact are persons of their own.  E-mail, phone and reward number are each the
    newest valid one in its normal form; names and addresses are taken whole from
    the newest contact where they are valid, as stored.  What no record of a person
    has is null.
    """
    members = (current_contacts.join(clusters.select(CUSTOMER, "cluster_id"), CUSTOMER)
               .join(rfm.select(CUSTOMER, "frequency", "monetary", "recency"), CUSTOMER, "full"))
    email, phone, reward = F.col("email_address"), F.col("phone_number"), F.col("reward_number")
    merged = members.groupBy(F.coalesce("cluster_id", CUSTOMER).alias("person_id")).agg(
        F.sort_array(F.collect_list(CUSTOMER)).alias("customer_ids"),
        _newest(name_validity(F.col("first_name"), F.col("last_name")) == VALID,
                F.col("first_name"), F.col("last_name")).alias("name"),
        _newest(email_validity(email) == VALID, email_norm(email).alias("value")).alias("email"),
        _newest(phone_validity(phone) == VALID, phone_digits(phone).alias("value")).alias("phone"),
        _newest(address_validity(F.col("address_line1")) == VALID,
                *map(F.col, ("address_line1", "city", "state", "zip_code"))).alias("address"),
        _newest(reward_validity(reward) == VALID, reward_norm(reward).alias("value")).alias("reward"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("int").alias("frequency"),
        F.sum("monetary").cast("decimal(28,2)").alias("monetary"),
        F.min("recency").alias("recency"),
    )
    return merged.select(
        "person_id", "customer_ids", "name.first_name", "name.last_name",
        F.col("email.value").alias("email_address"), F.col("phone.value").alias("phone_number"),
        "address.address_line1", "address.city", "address.state", "address.zip_code",
        F.col("reward.value").alias("reward_number"), "frequency", "monetary", "recency")


def person_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person with the best contact details and the whole order history of their customer records."""
    folder = run_folder(spark, "person_records")
    contacts = stored(current_contacts_from(read_table(spark, base_dir, "customer_contact")), folder, "contacts")
    rfm = rfm_features_from(current_orders_from(read_table(spark, base_dir, "order_header")))
    return person_records_from(contacts, rfm, identity_clusters_from(contacts, folder))
