"""Churn model: point-in-time features, gradient-boosted trees, held-out AUC.

Every labelled customer gets 19 features computed only from orders, lines and
events dated before that row's ``label_date``, so the model never sees the
future it is asked to predict.  Events are first reduced per (customer, day),
which bounds the rows per customer before they are joined to the labels, and
the label join is on the customer key.  A seeded hash of the customer key puts
labelled customers in fifths, one held out and one kept for calibration; the split depends only on
the key and the seed, not on partitioning, so the same seed and data give the
same model.
"""

from __future__ import annotations

import functools
import json
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.text import norm_code
from patronage.operators.ranks import part_of, ranked
from patronage.operators.stored import stored
from patronage.operators.versions import latest_by
from patronage.session import run_folder
from patronage.sources.ingest import (
    FULFILLED_STATUSES,
    clean_email_events_from,
    clean_web_events_from,
    current_lines_from,
)
from patronage.sources.tables import read_history, read_table

FEATURES = (
    "recency_days", "tenure_days", "frequency", "monetary", "avg_order_value",
    "orders_30d", "orders_90d", "orders_180d", "orders_365d", "spend_365d",
    "cancelled_orders", "returned_orders", "cancel_rate", "channels",
    "units_purchased", "units_returned", "categories",
    "web_events_90d", "email_engagements_90d",
)
# Stand-in for "never" in day-count features (trees need a number, not null).
NEVER_DAYS = 99_999
PARTS = 5
# Column of the calibrated probability that a model adds.
CALIBRATED = "churn_chance"
DEFAULT_SEED = 42
# Shallow trees, a small learning rate and at least ten customers per leaf keep
# the ensemble from memorising small label sets.
GBT_PARAMS = {"maxIter": 50, "maxDepth": 3, "stepSize": 0.05, "minInstancesPerNode": 10}


def orders_as_of(labels: DataFrame, order_versions: DataFrame) -> DataFrame:
    """Orders placed before each label date, as the version loaded last by then showed them."""
    keys = labels.select("master_customer_id", "label_date").distinct()
    versions = order_versions.select("order_id", "master_customer_id", "order_ts", "order_status", "channel",
                                     "order_total", "loaded_at")
    start = F.col("label_date").cast("timestamp_ntz")
    seen = versions.join(keys, "master_customer_id").where((F.col("order_ts") < start) & (F.col("loaded_at") <= start))
    return latest_by(seen, ["order_id", "label_date"], F.col("loaded_at")).withColumn(
        "order_status", norm_code("order_status"))


def lines_as_of(orders: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Bought lines of ``orders`` without those shipped on or after the label date."""
    bought = current_lines.where(F.col("line_status").isin("SHIPPED", "RETURNED")).select(
        "order_id", "product_category", "quantity", "returned_quantity", "shipped_ts")
    shipped_later = F.coalesce(F.col("shipped_ts") >= F.col("label_date").cast("timestamp_ntz"), F.lit(False))
    return orders.select("order_id", "label_date", "master_customer_id").join(
        bought, "order_id").where(~shipped_later)


def _order_features(orders: DataFrame) -> DataFrame:
    """What the orders of each (customer, label date) tell.

    They are first reduced per channel, so that counting channels needs no pass of its own.
    """
    keys = ["master_customer_id", "label_date"]
    days_before = F.datediff(F.col("label_date"), F.to_date("order_ts"))
    fulfilled = F.col("order_status").isin(*FULFILLED_STATUSES)
    recent = {days: fulfilled & (days_before <= days) for days in (30, 90, 180, 365)}
    per_channel = orders.groupBy(*keys, "channel").agg(
        F.min(F.when(fulfilled, days_before)).alias("recency_days"),
        F.max(days_before).alias("tenure_days"),
        F.count_if(fulfilled).alias("frequency"),
        F.sum(F.when(fulfilled, F.col("order_total"))).alias("monetary"),
        *[F.count_if(bought).alias(f"orders_{days}d") for days, bought in recent.items()],
        F.sum(F.when(recent[365], F.col("order_total"))).alias("spend_365d"),
        F.count_if(F.col("order_status") == "CANCELLED").alias("cancelled_orders"),
        F.count_if(F.col("order_status") == "RETURNED").alias("returned_orders"),
        F.count(F.lit(1)).alias("_orders"),
    )
    added = ("frequency", *[f"orders_{days}d" for days in recent], "cancelled_orders", "returned_orders", "_orders")
    return per_channel.groupBy(*keys).agg(
        F.min("recency_days").alias("recency_days"),
        F.max("tenure_days").alias("tenure_days"),
        *[F.sum(name).alias(name) for name in added],
        *[F.coalesce(F.sum(name).cast("double"), F.lit(0.0)).alias(name) for name in ("monetary", "spend_365d")],
        F.count("channel").alias("channels"),
    )


def _line_features(lines: DataFrame) -> DataFrame:
    """Units and categories bought by each (customer, label date), first reduced per category."""
    keys = ["master_customer_id", "label_date"]
    per_category = lines.groupBy(*keys, "product_category").agg(
        F.sum("quantity").alias("units_purchased"), F.sum("returned_quantity").alias("units_returned"))
    return per_category.groupBy(*keys).agg(
        F.sum("units_purchased").alias("units_purchased"), F.sum("units_returned").alias("units_returned"),
        F.count("product_category").alias("categories"))


def _daily_events(clean_web: DataFrame, clean_email: DataFrame) -> DataFrame:
    """Web events and e-mail engagements of each customer and day, counted in one pass."""
    day = F.to_date("event_ts").alias("day")
    web = clean_web.select("master_customer_id", day, F.lit(1).alias("web"), F.lit(0).alias("email"))
    email = clean_email.where(F.col("event_type").isin("open", "click")).select(
        "master_customer_id", day, F.lit(0).alias("web"), F.lit(1).alias("email"))
    return web.unionByName(email).where(F.col("master_customer_id").isNotNull()).groupBy("master_customer_id", "day").agg(
        F.sum("web").alias("web_events"), F.sum("email").alias("email_engagements"))


def point_in_time_features(labels: DataFrame, order_versions: DataFrame, current_lines: DataFrame,
                           clean_web: DataFrame, clean_email: DataFrame) -> DataFrame:
    """One row per label row with the 19 features as of its label date.

    ``order_versions`` are the order headers as loaded, all versions of them.
    """
    keys = labels.select("master_customer_id", "label_date")
    days_before = F.datediff(F.col("label_date"), F.col("day"))
    known = orders_as_of(labels, order_versions)
    events = _daily_events(clean_web, clean_email).join(keys, "master_customer_id").where(
        (F.col("day") < F.col("label_date")) & (days_before <= 90))
    event_feats = events.groupBy("master_customer_id", "label_date").agg(
        F.coalesce(F.sum("web_events"), F.lit(0)).alias("web_events_90d"),
        F.coalesce(F.sum("email_engagements"), F.lit(0)).alias("email_engagements_90d"),
    )
    joined = (labels.join(_order_features(known), ["master_customer_id", "label_date"], "left")
              .join(_line_features(lines_as_of(known, current_lines)), ["master_customer_id", "label_date"], "left")
              .join(event_feats, ["master_customer_id", "label_date"], "left"))
    frequency = F.coalesce(F.col("frequency"), F.lit(0))
    values = {
        "recency_days": F.coalesce(F.col("recency_days"), F.lit(NEVER_DAYS)),
        "tenure_days": F.coalesce(F.col("tenure_days"), F.lit(-1)),
        "frequency": frequency,
        "monetary": F.coalesce(F.col("monetary"), F.lit(0.0)),
        "avg_order_value": F.when(frequency > 0, F.col("monetary") / frequency).otherwise(F.lit(0.0)),
        "cancel_rate": F.when(F.col("_orders") > 0, F.col("cancelled_orders") / F.col("_orders")).otherwise(0.0),
    }
    return joined.select(
        "master_customer_id", "label_date", "churned",
        *[(values[name] if name in values else F.coalesce(F.col(name), F.lit(0))).cast("double").alias(name)
          for name in FEATURES],
    )


def part(seed: int) -> F.Column:
    """The seeded fifth of customers, from 0, that a row belongs to."""
    return F.pmod(F.xxhash64(F.col("master_customer_id"), F.lit(seed)), F.lit(PARTS))


def fit_calibrated(train: DataFrame, calibration: DataFrame, seed: int) -> PipelineModel:
    """Boosted trees fitted to ``train``, then an isotonic curve from their scores to
    the churn rates seen in ``calibration``, whose customers the trees don't know.

    The model adds the calibrated probability as :data:`CALIBRATED`.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = Pipeline(stages=[assembler, GBTClassifier(labelCol="label", featuresCol="features", seed=seed, **GBT_PARAMS)]).fit(train)
    # class 1 of the probability vector; the trees' own prediction column gives way
    curve = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="label", predictionCol=CALIBRATED)
    return PipelineModel(stages=[*trees.stages, curve.fit(trees.transform(calibration))])


def train_churn_model(features: DataFrame, model_folder: str, seed: int = DEFAULT_SEED,
                      model_version: str | None = None) -> DataFrame:
    """Fit the classifier on the training rows, score the hold-out rows, save the
    model with its feature names and metrics; one summary row out.

    A fifth of the customers is held out, another fifth calibrates the probabilities.
    """
    version = model_version or f"churn_gbt_s{seed}"
    data = features.withColumn("label", F.col("churned").cast("double")).withColumn("_part", part(seed))
    model = fit_calibrated(data.where("_part > 1"), data.where("_part = 1"), seed)
    holdout = model.transform(data.where("_part = 0"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=CALIBRATED,
                                        metricName="areaUnderROC").evaluate(holdout)
    counts = data.groupBy((F.col("_part") == 0).alias("held_out")).count().collect()
    n_holdout = sum(r["count"] for r in counts if r["held_out"])
    n_train = sum(r["count"] for r in counts if not r["held_out"])
    model.write().save(f"{model_folder}/{version}/model")
    spark = features.sparkSession
    meta = {"model_version": version, "features": list(FEATURES), "seed": seed, "holdout_auc": auc,
            "train_rows": n_train, "holdout_rows": n_holdout}
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.mode("errorifexists").text(
        f"{model_folder}/{version}/metadata")
    return spark.createDataFrame(
        [(version, n_train, n_holdout, len(FEATURES), float(auc))],
        "model_version string, train_rows bigint, holdout_rows bigint, feature_count int, holdout_auc double",
    )


def labelled_features(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """The features of every label row as of its label date, written under ``folder``."""
    header = read_table(spark, base_dir, "order_header")
    features = point_in_time_features(
        read_table(spark, base_dir, "churn_label"),
        header,
        current_lines_from(read_table(spark, base_dir, "order_line"), header),
        clean_web_events_from(read_history(spark, base_dir, "web_event"), ("master_customer_id",)),
        clean_email_events_from(read_history(spark, base_dir, "email_event"),
                                read_table(spark, base_dir, "email_campaign")),
    )
    return stored(features, folder, "features")


def churn_model_training(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build point-in-time features for every label row, train and evaluate the model."""
    root = run_folder(spark, "churn_model_training")
    return train_churn_model(labelled_features(spark, base_dir, root), f"{root}/models", seed)


def held_out_probabilities(features: DataFrame, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A churn probability for every row of ``features`` from a model that saw no row of its customer.

    Each fifth of the customers is scored by a model trained on three others and
    calibrated on the fourth.  Returns master_customer_id, label_date, churned, probability.
    """
    data = features.withColumn("label", F.col("churned").cast("double")).withColumn("_part", part(seed))
    parts = [r["_part"] for r in data.select("_part").distinct().orderBy("_part").collect()]

    def score(own: int) -> DataFrame:
        other = (own + 1) % PARTS
        model = fit_calibrated(data.where(~F.col("_part").isin(own, other)), data.where(F.col("_part") == other), seed)
        found = model.transform(data.where(F.col("_part") == own)).select(
            "master_customer_id", "label_date", "churned", F.col(CALIBRATED).alias("probability"))
        return stored(found, folder, f"scores-{own}")

    # boosting runs many short jobs one after the other, so the models are trained side by side
    with ThreadPool(PARTS) as pool:
        scored = pool.map(inheritable_thread_target(features.sparkSession)(score), parts)
    return functools.reduce(DataFrame.unionByName, scored)


def calibration_by_tenth(scored: DataFrame, folder: str) -> DataFrame:
    """Mean probability and churn rate of each tenth of ``scored`` by probability."""
    order = [F.asc("probability"), F.asc("master_customer_id"), F.asc("label_date")]
    tenths = ranked(scored, order, folder).groupBy(part_of(10).alias("tenth"))
    # rounded, so that equal probabilities have equal means
    return tenths.agg(F.count(F.lit(1)).alias("customers"), F.round(F.avg("probability"), 12).alias("mean_probability"),
                      F.avg("churned").alias("churn_rate")).orderBy("tenth")


def churn_calibration(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How well predicted churn probabilities match the customers who really left, by tenth."""
    root = run_folder(spark, "churn_calibration")
    return calibration_by_tenth(held_out_probabilities(labelled_features(spark, base_dir, root), root, seed), root)
