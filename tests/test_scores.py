"""Quantile-based scores: checked against exact ranks and brute-force rules."""

import pandas as pd
import pytest

from patronage.plans import features

QUINTILES = (0.2, 0.4, 0.6, 0.8)


def _scored(spark, base):
    feats = features.rfm_features(spark, base).toPandas()
    scores = features.rfm_quintile_scores(spark, base).toPandas()
    return feats.merge(scores, on="master_customer_id", how="inner"), feats


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_quintile_cutoffs_are_within_one_percent_of_exact_ranks(spark, table_set):
    from tests.conftest import data_root

    merged, feats = _scored(spark, f"{data_root()}/{table_set}")
    buyers = feats[feats["frequency"] > 0]
    assert len(merged) == len(buyers)
    for value, score, ascending in (("frequency", "f_score", True), ("monetary", "m_score", True),
                                    ("recency", "r_score", False)):
        known = merged[merged[value].notna()]
        assert known[score].notna().all() and merged[merged[value].isna()][score].isna().all()
        n = len(known)
        x = known[value].astype(float)
        s = known[score] if ascending else 6 - known[score]
        # equal values, equal scores; scores never go down as the value grows
        assert (known.groupby(value)[score].nunique() == 1).all()
        order = known.assign(_x=x, _s=s).sort_values("_x")
        assert order["_s"].is_monotonic_increasing
        for k, p in enumerate(QUINTILES, start=1):
            at_or_below = x[s <= k]
            if at_or_below.empty:
                continue
            cut = at_or_below.max()
            assert (x < cut).sum() <= p * n + 0.01 * n, (value, k)
            assert (x <= cut).sum() >= p * n - 0.01 * n, (value, k)


def test_segment_rules_match_brute_force(spark, sf001):
    seg = features.rfm_segment_rules(spark, sf001).toPandas()

    def expected(row):
        r, f, m = row["r_score"], row["f_score"], row["m_score"]
        if pd.isna(r):
            return "Non-Buyer", None
        score = 1 + (r + f + m - 3) * 9 // 12
        if r >= 4 and f >= 4 and m >= 4:
            return "Champions", score
        if f >= 4:
            return "Loyal", score
        if r >= 4:
            return "Potential Loyalists", score
        if r >= 2:
            return "At Risk", score
        return "Hibernating", score

    for _, row in seg.iterrows():
        name, score = expected(row)
        assert row["rfm_segment"] == name
        if score is None:
            assert pd.isna(row["rfm_score"])
        else:
            assert row["rfm_score"] == score and 1 <= score <= 10
    assert (seg["frequency"] == 0).sum() == (seg["rfm_segment"] == "Non-Buyer").sum()
