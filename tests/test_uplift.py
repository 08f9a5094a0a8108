"""Campaign uplift on a few customers whose result can be worked out by hand."""

import datetime as dt
from decimal import Decimal

from patronage.plans.uplift import campaign_uplift_from, customer_moments

SENT = dt.datetime(2026, 6, 1, 12)
DAY, SECOND = dt.timedelta(days=1), dt.timedelta(seconds=1)
# made-up orders; in the year before, 1 and 2 have one order, 3 and 5 none, 4 has two; 6 has no contact
ORDERS = [
    (1, SENT - 365 * DAY, 5), (1, SENT, 100), (1, SENT + 30 * DAY, 999), (2, SENT - SECOND, 5), (2, SENT + 30 * DAY - SECOND, 40),
    (3, SENT - 365 * DAY - SECOND, 5), (3, SENT + DAY, 7), (4, SENT - DAY, 5), (4, SENT - 2 * DAY, 5), (4, SENT + DAY, None),
    (6, SENT + DAY, 1000),
]


def _uplift(spark, campaigns):
    orders = [(c, at, None if total is None else Decimal(total), "COMPLETE") for c, at, total in ORDERS]
    return [tuple(r) for r in campaign_uplift_from(
        spark.createDataFrame(orders, "master_customer_id long, order_ts timestamp_ntz, order_total decimal(18,2), order_status string"),
        spark.createDataFrame([(c, 7, "delivered") for c in (1, 1, 3, 4, 6)] + [(2, 7, "open")],
                              "master_customer_id long, campaign_id long, event_type string"),
        spark.createDataFrame(campaigns, "campaign_id long, campaign_name string, send_ts timestamp_ntz"),
        spark.createDataFrame([(c,) for c in range(1, 6)], "master_customer_id long"),
    ).orderBy("campaign_id").collect()]


def test_recipients_are_compared_with_customers_of_the_same_habit(spark):
    got = _uplift(spark, [(7, "spring", SENT), (8, "nobody", SENT), (9, "later", SENT + 400 * DAY)])
    # 1 is compared with 2, 3 with 5; nobody is like 4
    assert got == [(7, "spring", 2, Decimal(107), 40.0), (8, "nobody", 0, Decimal(0), 0.0), (9, "later", 0, Decimal(0), 0.0)]


def test_no_campaigns_give_no_rows(spark):
    assert _uplift(spark, []) == []


def test_orders_are_spread_before_they_become_many_rows(spark):
    orders = spark.createDataFrame([(c, at, None) for c, at, _ in ORDERS], "master_customer_id long, order_ts timestamp_ntz, order_total decimal(18,2)")
    campaigns = spark.createDataFrame([(7, SENT)], "campaign_id long, send_ts timestamp_ntz")
    moments = customer_moments(orders, spark.createDataFrame([], "master_customer_id long, campaign_id long"), campaigns)
    # an order placed more than a year before the only campaign counts for none
    assert {r.master_customer_id for r in moments.collect()} == {1, 2, 3, 4, 6}
    assert "REPARTITION_BY_NUM" in moments._jdf.queryExecution().executedPlan().toString()
