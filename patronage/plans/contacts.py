"""Contact-data quality: field validity, shared values and completeness.

Duplicate detection works on a long table ``(customer, kind, value)`` holding
the normalised VALID e-mail, phone, address and reward number of every current
contact: one aggregation counts customers per value for all four kinds at once,
and one join attaches the counts back.  See
:mod:`patronage.operators.groups` for how a hot value (a shared desk e-mail
or address) is kept off a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.contact_rules import (
    COMPLETENESS_FIELDS,
    SHARED_KINDS,
    VALID,
    address_validity,
    email_validity,
    name_validity,
    phone_validity,
    reward_validity,
)
from patronage.functions.text import is_blank
from patronage.operators.groups import group_sizes, shared_groups
from patronage.sources.ingest import current_contacts_from
from patronage.sources.tables import read_table


def contact_validity_from(customer_contact: DataFrame) -> DataFrame:
    """Validity of every distinct contact record (verbatim repeats once)."""
    rows = customer_contact.dropDuplicates()
    return rows.select(
        "master_customer_id", "source_system", "record_updated_at",
        name_validity(F.col("first_name"), F.col("last_name")).alias("name_validity"),
        email_validity(F.col("email_address")).alias("email_validity"),
        phone_validity(F.col("phone_number")).alias("phone_validity"),
        address_validity(F.col("address_line1")).alias("address_validity"),
        reward_validity(F.col("reward_number")).alias("reward_number_validity"),
    )


def contact_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field validity of every contact record."""
    return contact_validity_from(read_table(spark, base_dir, "customer_contact"))


def shared_values_from(current_contacts: DataFrame) -> DataFrame:
    """Long table ``(master_customer_id, kind, value)``; value is the normal form
    when the field is VALID, else null."""
    entries = [
        F.struct(F.lit(kind).alias("kind"),
                 F.when(rule(F.col(column)) == VALID, norm(F.col(column))).alias("value"))
        for kind, column, norm, rule in SHARED_KINDS
    ]
    return current_contacts.select("master_customer_id", F.explode(F.array(*entries)).alias("e")).select(
        "master_customer_id", "e.kind", "e.value")


def duplicate_counts_from(current_contacts: DataFrame) -> DataFrame:
    """Per customer, how many customers share each of its VALID contact values.

    Only VALID values are counted and pivoted back per customer; customers are
    then left-joined from the current contacts, so null and invalid values never
    form a group and every customer keeps exactly one row.
    """
    with_value = shared_values_from(current_contacts).where(F.col("value").isNotNull())
    # current contacts hold one record per customer, so one value per kind
    counted = with_value.join(group_sizes(with_value, members_unique=True), ["kind", "value"], "left")
    wide = counted.groupBy("master_customer_id").agg(
        *[F.max(F.when(F.col("kind") == kind, F.col("members"))).cast("int").alias(f"{kind}_duplicate_count")
          for kind in ("email", "phone", "address", "reward_number")]
    )
    return current_contacts.select("master_customer_id").join(wide, "master_customer_id", "left").select(
        "master_customer_id", "email_duplicate_count", "phone_duplicate_count", "address_duplicate_count",
        "reward_number_duplicate_count")


def contact_duplicate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers sharing each customer's valid e-mail, phone, address and reward number."""
    return duplicate_counts_from(current_contacts_from(read_table(spark, base_dir, "customer_contact")))


def duplicate_groups_from(current_contacts: DataFrame) -> DataFrame:
    """Every VALID value held by two or more customers, with the sorted customer ids."""
    return shared_groups(shared_values_from(current_contacts), min_members=2)


def duplicate_contact_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared e-mails, phones, addresses and reward numbers with their customers."""
    return duplicate_groups_from(current_contacts_from(read_table(spark, base_dir, "customer_contact")))


def completeness_from(current_contacts: DataFrame) -> DataFrame:
    """Filled contact fields (of nine) and a 0-100 score, rounded half up.

    ``(200 * filled + 9) div 18`` equals ``round(100 * filled / 9)`` exactly, in
    integer arithmetic.
    """
    filled = sum((~is_blank(c)).cast("int") for c in COMPLETENESS_FIELDS)
    return current_contacts.select(
        "master_customer_id",
        filled.cast("int").alias("filled_fields"),
    ).withColumn("completeness_score", F.floor((F.col("filled_fields") * 200 + 9) / 18).cast("int"))


def contact_completeness_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness score of each customer's current contact record."""
    return completeness_from(current_contacts_from(read_table(spark, base_dir, "customer_contact")))
