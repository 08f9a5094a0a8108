"""Build the one-row-per-customer profile from the feature jobs.

Three stages, as the profile's update-source tags record:

1. RFM and value: RFM features, scores and segment; predicted value, score, tier.
2. Churn: the gradient-boosted model is trained on the labelled customers
   (point-in-time features as of each label date) and scores every customer on
   the same features as of ``as_of``; the probability is banded into risk levels.
3. Browse/e-mail enrichment: browse signal from days since last web activity,
   engagement multiplier, session conversion, e-mail engagement, cart outcome,
   the behaviour-refined segment and the engagement-adjusted value; plus
   contact validity, shared-value counts and completeness of the current
   contact record.

Every component is an aggregation keyed by customer, so the final assembly is
a chain of joins on the customer key over inputs already partitioned by it.
Cleaned tables are written to the run folder first and every stage reads those, so
a build with a saved model scans each raw table once; training also reads the
archived events.  The stage-2 scores are stored as well before assembly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.labels import RISK_LEVELS, SOURCE_BROWSE_EMAIL, choose
from patronage.operators.quantiles import bucket_descending, cutoffs_of
from patronage.operators.stored import stored
from patronage.plans import churn
from patronage.plans.contacts import completeness_from, duplicate_counts_from
from patronage.plans.customer_value import cltv_from
from patronage.plans.features import (
    DEFAULT_AS_OF,
    activity_dates_from,
    browse_signals_from,
    cart_signals_from,
    email_engagement_from,
    return_cancel_flags_from,
    rfm_features_from,
    rfm_segments_from,
)
from patronage.functions.contact_rules import (
    address_validity,
    email_validity,
    name_validity,
    phone_validity,
    reward_validity,
)
from patronage.session import run_folder
from patronage.sources.ingest import (
    FULFILLED_STATUSES,
    clean_email_events_from,
    clean_web_events_from,
    current_contacts_from,
    current_lines_from,
    current_orders_from,
)
from patronage.sources.schemas import CUSTOMER_PROFILE
from patronage.sources.tables import read_history, read_table

# Risk levels are quarters of the buyers by churn probability: with most customers
# lapsing sooner or later, fixed bounds would put nearly all of them in one level.
RISK_QUANTILES = (0.25, 0.5, 0.75)
# Browse signal by days since last web activity (upper bounds).
SIGNAL_BANDS = (("Active", 7), ("Warm", 30), ("Cool", 90), ("Cold", 180))
# Engagement multiplier per browse signal (others 1.0).
MULTIPLIERS = {"Active": "1.3", "Warm": "1.2", "Cool": "1.1", "Dark": "0.8"}
AT_RISK_SEGMENTS = ("At Risk", "Hibernating")


def churn_probability() -> Column:
    return F.round(F.col("churn_probability_raw"), 4).cast("decimal(6,4)")


def risk_cutoffs(scores: DataFrame, buyers: DataFrame) -> Column:
    """Bounds between the risk levels, from the scores of ``buyers``."""
    scored = scores.join(buyers, "master_customer_id", "left_semi")
    return cutoffs_of(scored, {"probability": churn_probability()}, RISK_QUANTILES)


def risk_level(probability: Column, cuts: Column) -> Column:
    """Risk level of a churn probability; null without one."""
    level = bucket_descending(probability, cuts["probability"], len(RISK_QUANTILES))
    return F.when(probability.isNotNull(), F.element_at(F.array(*map(F.lit, RISK_LEVELS)), level))


def browse_signal(days_since_web: Column) -> Column:
    expr = F.when(days_since_web.isNull(), F.lit("NoData"))
    for name, bound in SIGNAL_BANDS:
        expr = expr.when(days_since_web <= bound, F.lit(name))
    return expr.otherwise(F.lit("Dark"))


def multiplier(signal: Column) -> Column:
    return choose([(signal == name, F.lit(value)) for name, value in MULTIPLIERS.items()],
                  F.lit("1.0")).cast("decimal(2,1)")


def refined_segment(segment: Column, product_views: Column, last_cart: Column, last_purchase: Column) -> Column:
    """Window Shoppers among Non-Buyers who viewed products; Cart Abandoners and
    Re-Engaged customers among At Risk / Hibernating by their latest cart action."""
    lapsing = segment.isin(*AT_RISK_SEGMENTS)
    return (
        F.when((segment == "Non-Buyer") & (F.coalesce(product_views, F.lit(0)) > 0), F.lit("Window Shopper"))
        .when(lapsing & last_cart.isNotNull() & (last_purchase.isNull() | (last_cart > last_purchase)),
              F.lit("Cart Abandoner"))
        .when(lapsing & last_purchase.isNotNull(), F.lit("Re-Engaged"))
        .otherwise(segment)
    )


def churn_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of churn per customer from point-in-time features."""
    scored = model.transform(features)
    return scored.select("master_customer_id", F.col(churn.CALIBRATED).alias("churn_probability_raw"))


@dataclass(frozen=True)
class CleanTables:
    """What the profile is built from, each written once to the run folder."""

    order_versions: DataFrame
    orders: DataFrame
    lines: DataFrame
    web: DataFrame
    email: DataFrame
    contacts: DataFrame
    customers: DataFrame


def clean_tables(spark: SparkSession, base_dir: str, folder: str) -> CleanTables:
    """Clean the raw tables of ``base_dir`` into ``folder``; ``customers`` are those with a contact or an order."""
    versions = stored(read_table(spark, base_dir, "order_header").dropDuplicates(["order_id", "loaded_at"]), folder, "order_versions")
    contacts = stored(current_contacts_from(read_table(spark, base_dir, "customer_contact")), folder, "contacts")
    web = clean_web_events_from(read_table(spark, base_dir, "web_event"), ("master_customer_id", "session_key", "event_type"))
    email = clean_email_events_from(read_table(spark, base_dir, "email_event"), read_table(spark, base_dir, "email_campaign"))
    known = contacts.select("master_customer_id").unionByName(versions.select("master_customer_id"))
    return CleanTables(
        order_versions=versions,
        orders=stored(current_orders_from(versions), folder, "orders"),
        lines=stored(current_lines_from(read_table(spark, base_dir, "order_line"), versions), folder, "lines"),
        web=stored(web, folder, "web"),
        email=stored(email, folder, "email"),
        contacts=contacts,
        customers=stored(known.where(F.col("master_customer_id").isNotNull()).distinct(), folder, "customers"),
    )


def score_customers(tables: CleanTables, model: PipelineModel, as_of: dt.date, folder: str) -> DataFrame:
    """Churn probability of every customer on features as of ``as_of``, written to ``folder``/scores."""
    rows = tables.customers.select("master_customer_id", F.lit(as_of).cast("date").alias("label_date"),
                                   F.lit(0).alias("churned"))
    feats = churn.point_in_time_features(rows, tables.order_versions, tables.lines, tables.web, tables.email)
    return stored(churn_scores(model, feats), folder, "scores")


def build_profile_from(tables: CleanTables, scores: DataFrame, model_version: str, folder: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Assemble the profile (profile schema) of all customers; ``scores`` holds the
    stage-2 churn probabilities (``master_customer_id, churn_probability_raw``)."""
    orders, current_lines, clean_web, clean_email = tables.orders, tables.lines, tables.web, tables.email
    contacts = tables.contacts

    rfm = stored(rfm_segments_from(stored(rfm_features_from(orders, as_of), folder, "rfm")), folder, "rfm_segments")
    value = cltv_from(orders, current_lines, as_of).select("master_customer_id", "cltv_adjusted", "cltv_score",
                                                             "cltv_segment")
    dates = activity_dates_from(orders, clean_web, as_of)
    browse = browse_signals_from(clean_web).select("master_customer_id", "product_views", "browse_conversion_score")
    cart = cart_signals_from(clean_web)
    mail = email_engagement_from(clean_email).select("master_customer_id", "email_engagement_rate")
    flags = return_cancel_flags_from(orders, current_lines).select("master_customer_id", "is_net_returner",
                                                                     "high_cancel_rate")
    quality = contacts.select(
        "master_customer_id", "cust_type", "customer_reg_date",
        name_validity(F.col("first_name"), F.col("last_name")).alias("first_last_name_validity"),
        email_validity(F.col("email_address")).alias("email_validity"),
        phone_validity(F.col("phone_number")).alias("phone_validity"),
        address_validity(F.col("address_line1")).alias("address_validity"),
        reward_validity(F.col("reward_number")).alias("reward_number_validity"),
    )
    dups = duplicate_counts_from(contacts)
    complete = completeness_from(contacts).select("master_customer_id", "completeness_score")

    wide = tables.customers
    for part in (rfm, value, dates, browse, cart, mail, flags, scores, quality, dups, complete):
        wide = wide.join(part, "master_customer_id", "left")
    wide = wide.withColumn("_risk", risk_cutoffs(scores, rfm.where(F.col("frequency") > 0)))

    has_orders = F.col("frequency").isNotNull()
    probability = F.when(has_orders & (F.col("frequency") > 0),
                         churn_probability())
    signal = browse_signal(F.col("effective_recency"))
    mult = multiplier(signal)
    segment = F.when(has_orders, F.col("rfm_segment")).otherwise(F.lit("Non-Buyer"))
    columns = {
        "cust_type": F.col("cust_type"),
        "customer_reg_date": F.coalesce(F.col("customer_reg_date"), F.col("first_order_date")),
        "recency": F.col("recency"),
        "effective_recency": F.col("effective_recency"),
        "frequency": F.coalesce(F.col("frequency"), F.lit(0)),
        "total_orders": F.coalesce(F.col("frequency"), F.lit(0)),
        "monetary": F.col("monetary").cast("decimal(18,2)"),
        "rfm_score": F.col("rfm_score"),
        "rfm_segment": segment,
        "rfm_segment_v2": refined_segment(segment, F.col("product_views"), F.col("last_add_to_cart_ts"),
                                          F.col("last_purchase_ts")),
        "cltv_adjusted": F.col("cltv_adjusted"),
        "cltv_score": F.col("cltv_score"),
        "cltv_segment": F.when(has_orders, F.col("cltv_segment")),
        "churn_probability": probability,
        "churn_segment": risk_level(probability, F.col("_risk")),
        "churn_model_version": F.when(probability.isNotNull(), F.lit(model_version)),
        "churn_scored_date": F.when(probability.isNotNull(), F.lit(as_of).cast("date")),
        "churn_browse_signal": signal,
        "browse_conversion_score": F.col("browse_conversion_score"),
        "email_engagement_rate": F.col("email_engagement_rate"),
        "engagement_multiplier": mult,
        "cltv_adjusted_v2": (F.col("cltv_adjusted") * mult).cast("decimal(18,2)"),
        "cart_conversion_flag": F.col("cart_conversion_flag"),
        "is_net_returner": F.col("is_net_returner"),
        "high_cancel_rate": F.col("high_cancel_rate"),
        "latest_active_date": F.col("latest_active_date"),
        "update_date": F.lit(as_of).cast("date").cast("timestamp_ntz"),
        "update_source": F.lit(SOURCE_BROWSE_EMAIL),
        "total_customer_completeness_score": F.col("completeness_score"),
    }
    return wide.select("master_customer_id", *[
        (columns[f.name] if f.name in columns else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in CUSTOMER_PROFILE.fields if f.name != "master_customer_id"
    ])


def train_on_labels(spark: SparkSession, base_dir: str, tables: CleanTables, folder: str) -> tuple[str, str]:
    """Train the churn model on the labelled customers; returns where it is saved and its version."""
    features = churn.point_in_time_features(
        read_table(spark, base_dir, "churn_label"), tables.order_versions, tables.lines,
        clean_web_events_from(read_history(spark, base_dir, "web_event"), ("master_customer_id",)),
        clean_email_events_from(read_history(spark, base_dir, "email_event"), read_table(spark, base_dir, "email_campaign")))
    version = churn.train_churn_model(stored(features, folder, "training_features"), f"{folder}/models").first()["model_version"]
    return f"{folder}/models/{version}/model", version


def _banded(scores: DataFrame, orders: DataFrame, model_version: str, as_of: dt.date) -> DataFrame:
    buyers = (orders.where(F.col("order_status").isin(*FULFILLED_STATUSES) & F.col("master_customer_id").isNotNull())
              .select("master_customer_id").distinct())
    probability = churn_probability()
    scored = scores.join(buyers, "master_customer_id", "left_semi").withColumn("_risk", risk_cutoffs(scores, buyers))
    return scored.select(
        "master_customer_id",
        probability.alias("churn_probability"),
        risk_level(probability, F.col("_risk")).alias("churn_segment"),
        F.lit(model_version).alias("churn_model_version"),
        F.lit(as_of).cast("date").alias("churn_scored_date"),
    )


def score_with_saved_model(spark: SparkSession, base_dir: str, model_path: str, model_version: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Churn probability and risk level of every buyer as of ``as_of`` from a
    model saved by :func:`patronage.plans.churn.train_churn_model` (no retraining)."""
    folder = run_folder(spark, "churn_scores")
    tables = clean_tables(spark, base_dir, folder)
    scores = score_customers(tables, PipelineModel.load(model_path), as_of, folder)
    return _banded(scores, tables.orders, model_version, as_of)


def churn_scoring(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Churn probability, risk level and model version of every buyer as of ``as_of``.

    The model is trained on the labelled customers (features as of each label
    date) and applied to the same features as of ``as_of``.
    """
    folder = run_folder(spark, "churn_scoring")
    tables = clean_tables(spark, base_dir, folder)
    model_path, version = train_on_labels(spark, base_dir, tables, folder)
    return _banded(score_customers(tables, PipelineModel.load(model_path), as_of, folder), tables.orders, version, as_of)


def profile_build(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                  model_path: str | None = None, model_version: str | None = None) -> DataFrame:
    """Build the profile as of ``as_of``, scoring churn with the saved model at
    ``model_path`` (named ``model_version``) or, without one, with a model
    freshly trained on the labelled customers."""
    folder = run_folder(spark, "profile_build")
    tables = clean_tables(spark, base_dir, folder)
    if model_path is None:
        model_path, model_version = train_on_labels(spark, base_dir, tables, folder)
    scores = score_customers(tables, PipelineModel.load(model_path), as_of, folder)
    return stored(build_profile_from(tables, scores, model_version, folder, as_of), folder, "profile")
