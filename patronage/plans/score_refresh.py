"""Recency, frequency and monetary scores of customers whose orders changed.

A full scoring reads every buyer to find the quintiles.  Here the quintiles follow
from stored sketches: the changed customers' old values are taken out and their new
ones put in, and only these customers are scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.quantiles import bucket_ascending, bucket_descending
from patronage.operators.running_quantiles import merged_sketches, running_cutoffs, sketches_of, worn_out
from patronage.operators.stored import stored
from patronage.plans.features import DEFAULT_AS_OF, QUINTILES, rfm_features_from
from patronage.plans.refresh import CUSTOMER, DEFAULT_SINCE, customers_in
from patronage.session import run_folder
from patronage.sources.ingest import current_orders_from
from patronage.sources.tables import read_table

MEASURES = ("since_purchase", "frequency", "monetary")


def measured(features: DataFrame, as_of: dt.date) -> DataFrame:
    """Buyers with ``since_purchase``, their recency on a fixed day, so that it only changes when they buy."""
    fixed = F.col("recency") - F.unix_date(F.lit(as_of))
    return features.where("frequency > 0").withColumn("since_purchase", fixed)


def score_sketches(features: DataFrame, as_of: dt.date, removed: bool = False) -> DataFrame:
    return sketches_of(measured(features, as_of), MEASURES, removed)


def scored_by(features: DataFrame, sketches: DataFrame, as_of: dt.date) -> DataFrame:
    """Scores 1 to 5 of the buyers in ``features`` by the quintiles of all values in ``sketches``."""
    cuts = running_cutoffs(sketches, QUINTILES).agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "cuts"))).alias("cuts")).scalar()
    n, c = len(QUINTILES), F.col("_cuts")
    return measured(features, as_of).withColumn("_cuts", cuts).select(
        CUSTOMER, "recency", "frequency", "monetary",
        bucket_descending(F.col("since_purchase"), c["since_purchase"], n).alias("r_score"),
        bucket_ascending(F.col("frequency"), c["frequency"], n).alias("f_score"),
        bucket_ascending(F.col("monetary"), c["monetary"], n).alias("m_score"))


def refresh_scores(features: DataFrame, sketches: DataFrame, order_header: DataFrame, since: dt.datetime, folder: str,
                   as_of: dt.date = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Score the customers with an order version loaded from ``since`` on.

    ``features`` and ``sketches`` are those of the last run, before ``since``.  An
    order that moved to another customer changes both.  Returns the scores of the
    changed customers that are buyers now, and the sketches for the next run.
    """
    new = order_header.where(F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")).select("order_id").distinct()
    customers = stored(customers_in(order_header.join(new, "order_id", "left_semi")), folder, "customers")
    theirs = order_header.join(customers, CUSTOMER, "left_semi").select("order_id").distinct()
    orders = current_orders_from(order_header.join(theirs, "order_id", "left_semi"))
    now = stored(rfm_features_from(orders.join(customers, CUSTOMER, "left_semi"), as_of), folder, "changed")
    before = features.join(customers, CUSTOMER, "left_semi")
    after = stored(merged_sketches(sketches, score_sketches(now, as_of), score_sketches(before, as_of, removed=True)),
                   folder, "merged_sketches")
    if worn_out(after):
        everyone = features.join(customers, CUSTOMER, "left_anti").unionByName(now)
        after = stored(score_sketches(everyone, as_of), folder, "new_sketches")
    return scored_by(now, after, as_of), after


def changed_customer_scores(spark: SparkSession, base_dir: str, since: dt.datetime = DEFAULT_SINCE,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sketch all buyers as of ``since``, then score the customers whose orders changed from then on."""
    folder, orders = run_folder(spark, "changed_customer_scores"), read_table(spark, base_dir, "order_header")
    earlier = orders.where(F.col("loaded_at") < F.lit(since).cast("timestamp_ntz"))
    features = stored(rfm_features_from(current_orders_from(earlier), as_of), folder, "features")
    sketches = stored(score_sketches(features, as_of), folder, "sketches")
    return refresh_scores(features, sketches, orders, since, folder, as_of)[0]
