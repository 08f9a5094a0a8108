"""The built profile: one row per known customer, values inside their domains."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronage.functions.labels import BROWSE_SIGNALS, RISK_LEVELS, SEGMENTS, VALUE_TIERS
from patronage.plans import profile_build, reports
from patronage.sources.schemas import CUSTOMER_PROFILE
from patronage.sources.tables import read_table


@pytest.fixture(scope="module")
def built_df(spark, sf001):
    return profile_build.profile_build(spark, sf001)


@pytest.fixture(scope="module")
def built(built_df, sf001):
    return built_df.toPandas(), sf001


def _check_risk_levels(scores):
    """Every scored customer has a level, levels follow the probability, and none holds most buyers."""
    assert (scores["churn_probability"].notna() == scores["churn_segment"].notna()).all()
    levels = [scores[scores["churn_segment"] == name]["churn_probability"] for name in RISK_LEVELS]
    assert all(0 < len(level) < scores["churn_segment"].count() / 2 for level in levels)
    assert all(lower.max() < higher.min() for higher, lower in zip(levels, levels[1:]))


def test_one_row_per_known_customer(spark, built):
    prof, base = built
    assert list(prof.columns) == CUSTOMER_PROFILE.fieldNames()
    assert prof["master_customer_id"].is_unique
    contacts = read_table(spark, base, "customer_contact").select("master_customer_id")
    buyers = read_table(spark, base, "order_header").where(F.col("master_customer_id").isNotNull()).select(
        "master_customer_id")
    expected = {r[0] for r in contacts.union(buyers).distinct().collect()}
    assert set(prof["master_customer_id"]) == expected


def test_values_in_domain(built, built_df):
    prof, _ = built
    assert set(prof["rfm_segment_v2"].dropna()) <= set(SEGMENTS)
    assert set(prof["cltv_segment"].dropna()) <= set(VALUE_TIERS)
    assert set(prof["churn_segment"].dropna()) <= set(RISK_LEVELS)
    assert set(prof["churn_browse_signal"].dropna()) <= set(BROWSE_SIGNALS)
    status = reports.pipeline_status_from(built_df).first()
    assert status["bad_rfm"] == status["bad_cltv"] == status["bad_churn_prob"] == status["bad_mult"] == 0


def test_adjusted_value_and_bands(built):
    prof, _ = built
    for _, row in prof.iterrows():
        if row["cltv_adjusted"] is not None and row["engagement_multiplier"] is not None:
            expected = (row["cltv_adjusted"] * row["engagement_multiplier"]).quantize(Decimal("0.01"))
            assert abs(row["cltv_adjusted_v2"] - expected) <= Decimal("0.01")
        if row["frequency"] == 0 and row["rfm_segment_v2"] not in ("Window Shopper",):
            assert row["rfm_segment_v2"] == "Non-Buyer"
    _check_risk_levels(prof)


def test_churn_scoring_bands_every_buyer(spark, sf001):
    from patronage.plans.features import rfm_features

    scores = profile_build.churn_scoring(spark, sf001).toPandas()
    buyers = rfm_features(spark, sf001).where(F.col("frequency") > 0).count()
    assert len(scores) == buyers and scores["master_customer_id"].is_unique
    assert scores["churn_probability"].between(Decimal("0"), Decimal("1")).all()
    _check_risk_levels(scores)


def test_saved_model_scores_like_fresh_training(spark, sf001):
    import glob
    import os

    from patronage.session import shared_root

    fresh = profile_build.churn_scoring(spark, sf001)
    fresh_rows = {r["master_customer_id"]: r["churn_probability"] for r in fresh.collect()}
    version = fresh.first()["churn_model_version"]
    saved = sorted(glob.glob(f"{shared_root(spark).replace('file:', '')}/churn_scoring/*/models/{version}/model"),
                   key=os.path.getmtime)[-1]
    again = profile_build.score_with_saved_model(spark, sf001, saved, version)
    assert {r["master_customer_id"]: r["churn_probability"] for r in again.collect()} == fresh_rows


def test_profile_build_with_saved_model(spark, sf001, built):
    import glob
    import os

    from patronage.session import shared_root

    prof, _ = built
    version = prof["churn_model_version"].dropna().iloc[0]
    saved = sorted(glob.glob(f"{shared_root(spark).replace('file:', '')}/*/*/models/{version}/model"),
                   key=os.path.getmtime)[-1]
    again = profile_build.profile_build(spark, sf001, model_path=saved, model_version=version).toPandas()
    assert len(again) == len(prof) and again["churn_model_version"].dropna().eq(version).all()
