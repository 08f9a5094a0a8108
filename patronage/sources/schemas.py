"""Declared schemas of every input and published table.

Raw tables are always read with these schemas, never inferred, so a changed or
corrupt file fails loudly instead of silently changing types downstream.
Timestamps carry no zone (``timestamp_ntz``); money is decimal.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(18, 2)
PRICE = DecimalType(12, 2)

CUSTOMER_CONTACT = _schema(
    ("master_customer_id", LongType()),
    ("source_system", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email_address", StringType()),
    ("phone_number", StringType()),
    ("address_line1", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("zip_code", StringType()),
    ("reward_number", StringType()),
    ("cust_type", StringType()),
    ("customer_reg_date", DateType()),
    ("record_updated_at", TimestampNTZType()),
)

CUSTOMER_PROFILE = _schema(
    ("master_customer_id", LongType()),
    ("cust_type", StringType()),
    ("customer_reg_date", DateType()),
    ("recency", IntegerType()),
    ("effective_recency", IntegerType()),
    ("frequency", IntegerType()),
    ("total_orders", IntegerType()),
    ("monetary", MONEY),
    ("rfm_score", IntegerType()),
    ("rfm_segment", StringType()),
    ("rfm_segment_v2", StringType()),
    ("cltv_adjusted", MONEY),
    ("cltv_score", IntegerType()),
    ("cltv_segment", StringType()),
    ("churn_probability", DecimalType(6, 4)),
    ("churn_segment", StringType()),
    ("churn_model_version", StringType()),
    ("churn_scored_date", DateType()),
    ("churn_browse_signal", StringType()),
    ("browse_conversion_score", DoubleType()),
    ("email_engagement_rate", DoubleType()),
    ("engagement_multiplier", DecimalType(2, 1)),
    ("cltv_adjusted_v2", MONEY),
    ("cart_conversion_flag", IntegerType()),
    ("is_net_returner", IntegerType()),
    ("high_cancel_rate", IntegerType()),
    ("latest_active_date", DateType()),
    ("update_date", TimestampNTZType()),
    ("update_source", StringType()),
    ("total_customer_completeness_score", IntegerType()),
    ("first_last_name_validity", StringType()),
    ("email_validity", StringType()),
    ("phone_validity", StringType()),
    ("address_validity", StringType()),
    ("reward_number_validity", StringType()),
    ("email_duplicate_count", IntegerType()),
    ("phone_duplicate_count", IntegerType()),
    ("address_duplicate_count", IntegerType()),
    ("reward_number_duplicate_count", IntegerType()),
)


def _staging(*names: str) -> StructType:
    """Staging table of a profile stage: key, batch, update stamp and the profile columns ``names``."""
    stamped = ["update_date", "update_source", *names]
    return StructType([CUSTOMER_PROFILE["master_customer_id"], StructField("batch_id", LongType(), True),
                       *[CUSTOMER_PROFILE[name] for name in stamped]])


VALUE_STAGING = _staging("recency", "frequency", "total_orders", "monetary", "rfm_score", "rfm_segment",
                         "cltv_adjusted", "cltv_score", "cltv_segment")
CHURN_STAGING = _staging("churn_probability", "churn_segment", "churn_model_version", "churn_scored_date")
PROFILE_STAGING = _staging("churn_browse_signal", "browse_conversion_score", "email_engagement_rate",
                           "engagement_multiplier", "cart_conversion_flag", "rfm_segment_v2", "cltv_adjusted_v2")

ORDER_HEADER = _schema(
    ("order_id", LongType()),
    ("master_customer_id", LongType()),
    ("order_ts", TimestampNTZType()),
    ("order_status", StringType()),
    ("channel", StringType()),
    ("order_total", MONEY),
    ("loaded_at", TimestampNTZType()),
)

ORDER_LINE = _schema(
    ("order_id", LongType()),
    ("line_number", IntegerType()),
    ("sku", StringType()),
    ("product_category", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", PRICE),
    ("discount_amount", PRICE),
    ("line_status", StringType()),
    ("returned_quantity", IntegerType()),
    ("shipped_ts", TimestampNTZType()),
)

WEB_EVENT = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("master_customer_id", LongType(), True),
        StructField("session_key", StringType(), True),
        StructField("event_ts", TimestampNTZType(), True),
        StructField("ingested_at", TimestampNTZType(), True),
        StructField("event_type", StringType(), True),
        StructField("sku", StringType(), True),
        StructField("page_url", StringType(), True),
        StructField("device", StringType(), True),
        StructField(
            "context",
            StructType(
                [
                    StructField("utm_source", StringType(), True),
                    StructField("utm_campaign", StringType(), True),
                ]
            ),
            True,
        ),
    ]
)

EMAIL_EVENT = _schema(
    ("email_event_id", LongType()),
    ("campaign_id", LongType()),
    ("master_customer_id", LongType()),
    ("email_address", StringType()),
    ("event_type", StringType()),
    ("event_ts", TimestampNTZType()),
    ("link_url", StringType()),
)

EMAIL_CAMPAIGN = _schema(
    ("campaign_id", LongType()),
    ("campaign_name", StringType()),
    ("campaign_type", StringType()),
    ("send_ts", TimestampNTZType()),
    ("subject_line", StringType()),
)

CHURN_LABEL = _schema(
    ("master_customer_id", LongType()),
    ("label_date", DateType()),
    ("window_days", IntegerType()),
    ("churned", IntegerType()),
)

SCHEMAS: dict[str, StructType] = {
    "customer_contact": CUSTOMER_CONTACT,
    "customer_profile": CUSTOMER_PROFILE,
    "profile_staging": PROFILE_STAGING,
    "order_header": ORDER_HEADER,
    "order_line": ORDER_LINE,
    "web_event": WEB_EVENT,
    "email_event": EMAIL_EVENT,
    "web_event_archive": WEB_EVENT,
    "email_event_archive": EMAIL_EVENT,
    "email_campaign": EMAIL_CAMPAIGN,
    "churn_label": CHURN_LABEL,
}

