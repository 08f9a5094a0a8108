"""Churn model: point-in-time features and held-out quality."""

import datetime as dt

from pyspark.sql import functions as F

from patronage.plans import churn
from patronage.sources.schemas import SCHEMAS
from patronage.sources.tables import read_table


def test_features_never_look_past_label_date(spark):
    labels = spark.createDataFrame([(1, dt.date(2026, 3, 1), 180, 0)],
                                   "master_customer_id long, label_date date, window_days int, churned int")
    orders = spark.createDataFrame(
        [(10, 1, dt.datetime(2026, 2, 1), "COMPLETE", "WEB", 100.0, dt.datetime(2026, 2, 1), 1),
         (11, 1, dt.datetime(2026, 2, 28, 23), "SHIPPED", "STORE", 50.0, dt.datetime(2026, 3, 1), 1),
         # on and after the label date: must be ignored
         (12, 1, dt.datetime(2026, 3, 1), "COMPLETE", "WEB", 1000.0, dt.datetime(2026, 3, 1), 1),
         (13, 1, dt.datetime(2026, 6, 1), "COMPLETE", "WEB", 1000.0, dt.datetime(2026, 6, 1), 1)],
        "order_id long, master_customer_id long, order_ts timestamp_ntz, order_status string, channel string, "
        "order_total double, loaded_at timestamp_ntz, versions int",
    ).withColumn("order_total", F.col("order_total").cast("decimal(18,2)"))
    lines = spark.createDataFrame([], "order_id long, line_number int, sku string, product_category string, "
                                      "quantity int, unit_price decimal(12,2), discount_amount decimal(12,2), "
                                      "line_status string, returned_quantity int, shipped_ts timestamp_ntz, "
                                      "has_order boolean")
    web = spark.createDataFrame([(1, 1, dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 1))],
                                "event_id long, master_customer_id long, event_ts timestamp_ntz, "
                                "ingested_at timestamp_ntz")
    email = spark.createDataFrame([], "email_event_id long, campaign_id long, master_customer_id long, "
                                      "email_address string, event_type string, event_ts timestamp_ntz, "
                                      "link_url string, known_campaign boolean")
    row = churn.point_in_time_features(labels, orders, lines, web, email).collect()[0]
    assert row["frequency"] == 2 and row["monetary"] == 150.0
    assert row["recency_days"] == 1 and row["tenure_days"] == 28
    assert row["orders_30d"] == 2 and row["channels"] == 2
    assert row["web_events_90d"] == 0


def test_later_versions_and_shipments_leave_features_unchanged(spark):
    # made-up customer with one order before the label date
    labels = spark.createDataFrame([(1, dt.date(2026, 3, 1), 0)], "master_customer_id long, label_date date, churned int")
    placed, later = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 5)
    first = (10, 1, placed, "complete ", "WEB", None, placed)
    orders = [[first], [first, (10, 1, placed, "CANCELLED", "WEB", None, later)]]
    shipped = (10, 1, "sku", "Tools", 2, None, None, "SHIPPED", None, placed)
    lines = [[shipped], [shipped, (10, 2, "sku", "Paint", 5, None, None, "SHIPPED", None, later)]]
    web, email = (spark.createDataFrame([], s) for s in (
        "master_customer_id long, event_ts timestamp_ntz", "master_customer_id long, event_ts timestamp_ntz, event_type string"))
    rows = [churn.point_in_time_features(labels, spark.createDataFrame(o, SCHEMAS["order_header"]),
                                         spark.createDataFrame(x, SCHEMAS["order_line"]), web, email).first()
            for o, x in zip(orders, lines)]
    assert rows[0] == rows[1]
    assert rows[0]["frequency"] == 1 and rows[0]["units_purchased"] == 2 and rows[0]["categories"] == 1


def test_order_versions_are_picked_once_for_orders_and_once_for_lines(spark, sf001):
    tables = [read_table(spark, sf001, name) for name in ("churn_label", "order_header", "order_line", "web_event", "email_event")]
    plan = churn.point_in_time_features(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max_by(") == 2


def test_channels_and_categories_are_counted_once_and_nulls_never(spark):
    # made-up customer with two orders in one channel, one in another and one in none
    placed, day = dt.datetime(2026, 2, 1), dt.date(2026, 3, 1)
    labels = spark.createDataFrame([(1, day, 0)], "master_customer_id long, label_date date, churned int")
    orders = spark.createDataFrame([(k, 1, placed, "COMPLETE", c, None, placed) for k, c in enumerate(["WEB", "WEB", "STORE", None])],
                                   SCHEMAS["order_header"])
    lines = spark.createDataFrame([(k, 1, "sku", c, 2, None, None, "RETURNED", r, placed) for k, c, r in
                                   [(0, "Tools", 1), (1, "Tools", None), (2, None, None)]], SCHEMAS["order_line"])
    web = spark.createDataFrame([(1, placed), (None, placed)], "master_customer_id long, event_ts timestamp_ntz")
    email = spark.createDataFrame([(1, placed, "open"), (1, placed, "sent")],
                                  "master_customer_id long, event_ts timestamp_ntz, event_type string")
    row = churn.point_in_time_features(labels, orders, lines, web, email).first()
    assert (row["channels"], row["categories"], row["frequency"], row["monetary"]) == (2, 1, 4, 0)
    assert (row["units_purchased"], row["units_returned"], row["web_events_90d"], row["email_engagements_90d"]) == (6, 1, 1, 1)


def test_training_meets_quality_bar(spark, sf001):
    out = churn.churn_model_training(spark, sf001).collect()[0]
    labels = read_table(spark, sf001, "churn_label").count()
    assert out["train_rows"] + out["holdout_rows"] == labels
    assert out["feature_count"] == len(churn.FEATURES) == 19
    assert out["holdout_auc"] >= 0.70


def test_training_is_reproducible(spark, odd):
    first = churn.churn_model_training(spark, odd, seed=7).collect()[0]
    second = churn.churn_model_training(spark, odd, seed=7).collect()[0]
    assert first == second


def test_calibration_by_tenth(spark, tmp_path):
    """Twenty-three made-up scores: larger tenths first, ties by customer."""
    rows = [(k, dt.date(2026, 3, 1), k % 2, 0.5 if k < 12 else 0.5 + k / 100) for k in range(23)]
    scored = spark.createDataFrame(rows[::-1], "master_customer_id long, label_date date, churned int, probability double")
    found = churn.calibration_by_tenth(scored.repartition(4), f"file://{tmp_path}/ranks").collect()
    assert [r.customers for r in found] == [3, 3, 3] + [2] * 7 and [r.tenth for r in found] == list(range(1, 11))
    ranks = iter(rows)
    for r in found:
        own = [next(ranks) for _ in range(r.customers)]
        assert abs(r.mean_probability - sum(x[3] for x in own) / len(own)) < 1e-9
        assert abs(r.churn_rate - sum(x[2] for x in own) / len(own)) < 1e-9
    few = churn.calibration_by_tenth(scored.limit(4), f"file://{tmp_path}/few").collect()
    assert [(r.tenth, r.customers) for r in few] == [(k, 1) for k in range(1, 5)]


def test_probabilities_match_how_many_left(spark):
    from tests.conftest import data_root

    base = f"{data_root()}/sf0.1"
    found = churn.churn_calibration(spark, base).collect()
    assert sum(r.customers for r in found) == read_table(spark, base, "churn_label").count()
    assert all(abs(r.mean_probability - r.churn_rate) <= 0.05 for r in found)
    assert [r.mean_probability for r in found] == sorted(r.mean_probability for r in found)
    assert found[-1].churn_rate > found[0].churn_rate
