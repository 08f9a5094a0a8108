"""Refresh of the stored customer features after new data arrived.

Only customers touched by the new rows are computed again, each over the whole
history; their rows replace the stored ones in a new version of the table.  The
table is kept in buckets by customer, so a refresh reads it but never shuffles it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.bucketed import default_buckets, save_bucketed, with_rows_replaced
from patronage.operators.stored import stored
from patronage.plans.features import (
    browse_signals_from,
    cart_signals_from,
    email_engagement_from,
    return_cancel_flags_from,
    rfm_features_from,
)
from patronage.session import run_folder
from patronage.sources.ingest import (
    clean_email_events_from,
    clean_web_events_from,
    current_lines_from,
    current_orders_from,
)
from patronage.sources.tables import read_table

DEFAULT_SINCE = dt.datetime(2026, 12, 30)
CUSTOMER = "master_customer_id"
# Raw tables by record key and by the time at which a row arrived.
ARRIVALS = {
    "order_header": ("order_id", "loaded_at"),
    "web_event": ("event_id", "ingested_at"),
    "email_event": ("email_event_id", "event_ts"),
}
FEATURES = (
    "frequency", "monetary", "first_order_date", "last_order_date", "orders", "cancelled_orders", "high_cancel_rate",
    "is_net_returner", "events", "sessions", "browse_conversion_score", "last_event_ts", "cart_conversion_flag",
    "campaigns_delivered", "campaigns_opened", "email_engagement_rate",
)


def customers_in(*tables: DataFrame) -> DataFrame:
    """Distinct known customers of all ``tables``."""
    return reduce(DataFrame.union, [t.select(CUSTOMER) for t in tables]).where(F.col(CUSTOMER).isNotNull()).distinct()


def changed_customers(tables: dict[str, DataFrame], since: dt.datetime) -> DataFrame:
    """Customers with a web or e-mail row, or any version of an order, that arrived from ``since`` on.

    An order that moved from one customer to another changes both.
    """
    new = {name: tables[name].where(F.col(at) >= F.lit(since).cast("timestamp_ntz")) for name, (_, at) in ARRIVALS.items()}
    orders = tables["order_header"].join(new["order_header"].select("order_id").distinct(), "order_id", "left_semi")
    return customers_in(orders, new["web_event"], new["email_event"])


def features_of(customers: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """All features of ``customers`` over the rows in ``tables``; null where a customer has none."""
    orders = current_orders_from(tables["order_header"])
    web = clean_web_events_from(tables["web_event"], (CUSTOMER, "session_key", "event_type"))
    parts = (
        rfm_features_from(orders),
        return_cancel_flags_from(orders, current_lines_from(tables["order_line"], tables["order_header"])),
        browse_signals_from(web),
        cart_signals_from(web),
        email_engagement_from(clean_email_events_from(tables["email_event"], tables["email_campaign"])),
    )
    for part in parts:
        customers = customers.join(part.select(CUSTOMER, *[c for c in part.columns if c in FEATURES]), CUSTOMER, "left")
    return customers.select(CUSTOMER, *FEATURES)


def records_of(customers: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``tables`` cut down to the records of ``customers``, with all rows of each such record."""
    mine = {}
    for name, (key, _) in ARRIVALS.items():
        keys = tables[name].join(customers, CUSTOMER, "left_semi").select(key).distinct()
        mine[name] = tables[name].join(keys, key, "left_semi")
    lines = tables["order_line"].join(mine["order_header"].select("order_id").distinct(), "order_id", "left_semi")
    return tables | mine | {"order_line": lines}


def save_features(features: DataFrame, folder: str, name: str, in_place: bool = False) -> DataFrame:
    """Write a feature table to ``folder``/``name`` in buckets by customer."""
    return save_bucketed(features, f"customer_features_{uuid.uuid4().hex}", f"{folder}/{name}", CUSTOMER,
                         default_buckets(features.sparkSession), in_place)


def refresh_features(previous: DataFrame, tables: dict[str, DataFrame], since: dt.datetime, folder: str):
    """Compute changed customers again and merge them into the ``previous`` feature table.

    Returns the changed rows and the merged table, written to ``folder``/changed and
    ``folder``/features.  Running it again on the merged table gives the same table.
    """
    customers = stored(changed_customers(tables, since), folder, "changed_customers")
    changed = stored(features_of(customers, records_of(customers, tables)), folder, "changed")
    return changed, save_features(with_rows_replaced(previous, changed, CUSTOMER), folder, "features", in_place=True)


def arrived_before(tables: dict[str, DataFrame], since: dt.datetime) -> dict[str, DataFrame]:
    """What a run at ``since`` saw; order lines arrive with the first version of their order."""
    old = {name: tables[name].where(F.col(at) < F.lit(since).cast("timestamp_ntz")) for name, (_, at) in ARRIVALS.items()}
    lines = tables["order_line"].join(old["order_header"].select("order_id").distinct(), "order_id", "left_semi")
    return tables | old | {"order_line": lines}


def build_features(tables: dict[str, DataFrame], folder: str, name: str) -> DataFrame:
    """The feature table of all customers in ``tables``, written to ``folder``/``name``."""
    customers = stored(customers_in(*[tables[t] for t in ARRIVALS]), folder, f"{name}_customers")
    return save_features(features_of(customers, tables), folder, name)


def feature_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in (*ARRIVALS, "order_line", "email_campaign")}


def changed_customer_refresh(spark: SparkSession, base_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Build the feature table as of ``since``, merge in what arrived from then on, return the changed rows."""
    folder, tables = run_folder(spark, "changed_customer_refresh"), feature_inputs(spark, base_dir)
    previous = build_features(arrived_before(tables, since), folder, "previous")
    return refresh_features(previous, tables, since, folder)[0]
