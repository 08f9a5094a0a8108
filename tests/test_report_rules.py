"""Report rules on hand-written rows: every branch and boundary."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronage.functions.report_filters import ReportParams
from patronage.plans import reports
from patronage.sources.schemas import CUSTOMER_PROFILE

# (tier, risk, churn_pct, priority, action, priority colour)
MATRIX_CASES = [
    ("Platinum", "High Risk", 82.0, "URGENT", "Immediate executive intervention", "#ef4444"),
    ("Gold", "High Risk", 70.0, "URGENT", "Immediate executive intervention", "#ef4444"),
    ("Gold", "High Risk", 69.9, "HIGH", "VIP retention programs", "#f59e0b"),
    ("Platinum", "Medium Risk", 45.0, "HIGH", "VIP retention programs", "#f59e0b"),
    ("Silver", "High Risk", 78.0, "HIGH", "Targeted retention offers", "#ef4444"),
    ("Bronze", "Medium Risk", 40.0, "HIGH", "Targeted retention offers", "#f59e0b"),
    ("Dormant", "Medium Risk", 55.0, "HIGH", "Low-cost reactivation", "#f59e0b"),
    ("Silver", "High Risk", 10.0, "HIGH", "Targeted retention offers", "#22c55e"),
    ("Gold", "Medium Risk", 39.9, "MONITOR", "Engagement campaigns", "#22c55e"),
    ("Silver", "Medium Risk", 30.0, "MONITOR", "Engagement campaigns", "#22c55e"),
    ("Silver", "Medium Risk", 29.9, "MONITOR", "Low-cost reactivation", "#22c55e"),
    ("Platinum", "Healthy", 2.0, "LOW", "Automated nurture", "#22c55e"),
    ("Silver", "Low Risk", 20.0, "LOW", "Standard nurture", "#22c55e"),
    ("Dormant", "Healthy", 10.0, "LOW", "Standard nurture", "#22c55e"),
    ("Gold", "Low Risk", None, "LOW", "Automated nurture", "#22c55e"),
    ("Silver", "Medium Risk", None, "MONITOR", "Low-cost reactivation", "#22c55e"),
]


def _profile(spark, rows):
    """Profile rows from dicts; unspecified columns are null (frequency/total_orders 0)."""
    base = {f.name: None for f in CUSTOMER_PROFILE.fields}
    base.update(frequency=0, total_orders=0, update_date=dt.datetime(2027, 1, 1), update_source="TEST")
    full = []
    for i, row in enumerate(rows):
        record = dict(base, master_customer_id=i + 1)
        record.update(row)
        full.append(tuple(record[f.name] for f in CUSTOMER_PROFILE.fields))
    return spark.createDataFrame(full, CUSTOMER_PROFILE)


def test_matrix_priority_and_action_branches(spark):
    cells = spark.createDataFrame(
        [(t, r, 1, None if p is None else Decimal(str(p / 100)).quantize(Decimal("0.001")), 100)
         for t, r, p, *_ in MATRIX_CASES],
        "cltv_segment string, churn_segment string, customers bigint, avg_churn_prob decimal(38,3), "
        "total_cltv_value bigint",
    )
    got = {(r["cltv_segment"], r["churn_segment"], r["churn_pct"]): r for r in reports.matrix_rules(cells).collect()}
    for tier, risk, pct, priority, action, colour in MATRIX_CASES:
        row = got[(tier, risk, pct)]
        assert (row["priority"], row["action"], row["priority_color"]) == (priority, action, colour), (tier, risk, pct)


def test_matrix_orders_urgent_first_then_churn(spark):
    cells = spark.createDataFrame(
        [(t, r, 1, None if p is None else Decimal(str(p / 100)).quantize(Decimal("0.001")), 100)
         for t, r, p, *_ in MATRIX_CASES],
        "cltv_segment string, churn_segment string, customers bigint, avg_churn_prob decimal(38,3), "
        "total_cltv_value bigint",
    )
    rows = reports.matrix_rules(cells).collect()
    assert [r["priority"] for r in rows[:2]] == ["URGENT", "URGENT"]
    rest = [r["churn_pct"] for r in rows[2:]]
    known = [p for p in rest if p is not None]
    assert known == sorted(known, reverse=True) and rest[-2:] == [None, None]


def test_customer_type_filter(spark):
    prof = _profile(spark, [{"cust_type": v} for v in (None, "PRO", "pro", "WEB,PRO", "WEB")])
    web = reports.summary_from(prof, ReportParams(cust_type="WEB")).first()["total"]
    pro = reports.summary_from(prof, ReportParams(cust_type="PRO")).first()["total"]
    both = reports.summary_from(prof, ReportParams()).first()["total"]
    assert (web, pro, both) == (3, 2, 5)


@pytest.mark.parametrize("years", [1, 2])
def test_activity_window_boundaries(spark, years):
    days = 365 * years
    as_of = dt.date(2024, 2, 29)
    rows = [
        {"recency": days},                                   # in
        {"recency": days + 1},                               # out
        {"recency": None, "effective_recency": 10},          # in through web activity
        {"recency": days + 5, "effective_recency": None},    # out
        {"customer_reg_date": dt.date(2024 - years, 2, 28)},  # registered on the calendar boundary: in
        {"customer_reg_date": dt.date(2024 - years, 2, 27)},  # out
    ]
    prof = _profile(spark, rows)
    kept = reports.summary_from(prof, ReportParams(as_of=as_of, years=years)).first()["total"]
    assert kept == 3


def test_activity_window_28_years_reaches_never_active(spark):
    prof = _profile(spark, [{}, {"recency": None, "effective_recency": None}])
    assert reports.summary_from(prof, ReportParams(years=27)).first()["total"] == 0
    assert reports.summary_from(prof, ReportParams(years=28)).first()["total"] == 2


def test_negative_years_rejected():
    with pytest.raises(ValueError):
        ReportParams(years=-1)


def test_pipeline_range_checks(spark):
    rows = [{"rfm_score": v} for v in (0, 1, 10, 11, None)]
    rows += [{"cltv_score": v} for v in (0, 100, 101)]
    rows += [{"churn_probability": Decimal(v)} for v in ("-0.1", "0", "1", "1.1")]
    rows += [{"engagement_multiplier": Decimal("0.9")}, {"engagement_multiplier": Decimal("1.3")}]
    rows += [{"churn_model_version": "v2.9"}, {"churn_model_version": "v2.10"}]
    status = reports.pipeline_status_from(_profile(spark, rows)).first()
    assert status["bad_rfm"] == 2 and status["bad_cltv"] == 2 and status["bad_churn_prob"] == 2
    assert status["bad_mult"] == 1
    assert status["churn_version"] == "v2.9"


def test_export_flags(spark):
    prof = _profile(spark, [{"cart_conversion_flag": v, "is_net_returner": v, "high_cancel_rate": v,
                             "cltv_adjusted_v2": Decimal(i)} for i, v in enumerate((1, 0, None))])
    out = reports.segment_export_from(prof, None, "all", 1000).collect()
    assert len(out) == 3
    by_id = {r["Customer ID"]: r for r in out}
    assert [by_id[i]["Net Returner"] for i in (1, 2, 3)] == ["Yes", "No", "No"]
    assert [by_id[i]["Completed Cart Checkout"] for i in (1, 2, 3)] == ["Yes", "No", "No"]
    with pytest.raises(ValueError):
        reports.segment_export_from(prof, None, "all", -1)


def test_samples_put_unknown_value_first(spark):
    prof = _profile(spark, [{"rfm_segment_v2": "Non-Buyer", "cltv_adjusted_v2": v}
                            for v in (Decimal("5"), None, Decimal("9"))])
    ids = [r["master_customer_id"] for r in reports.samples_from(prof, "Non-Buyer").collect()]
    assert ids == [2, 3, 1]


def test_predictions_round_per_group_before_summing(spark):
    rows = [{"churn_segment": "High Risk", "rfm_segment_v2": s, "engagement_multiplier": Decimal("1.0"),
             "cltv_adjusted_v2": Decimal("0.40")} for s in ("At Risk", "Loyal", "Champions")]
    out = reports.predictions_from(_profile(spark, rows)).first()
    # each group rounds 0.40 to 0 first; a single sum would give 1
    assert out["high_risk_revenue"] == 0


@pytest.mark.parametrize("report", [
    reports.summary_from, reports.pipeline_status_from, reports.segments_from, reports.cltv_distribution_from,
    reports.churn_distribution_from, reports.engagement_distribution_from, reports.cltv_churn_matrix_from,
    reports.cltv_churn_matrix_export_from, reports.predictions_from, reports.data_quality_from,
    reports.top_customers_from,
])
def test_reports_accept_empty_input(spark, report):
    empty = spark.createDataFrame([], CUSTOMER_PROFILE)
    rows = report(empty).collect()
    assert len(rows) <= 1
    if rows and "total" in rows[0].asDict():
        assert rows[0]["total"] == 0


def test_null_keys_only(spark):
    prof = _profile(spark, [{"rfm_segment_v2": None, "cltv_segment": None, "churn_segment": None}] * 3)
    assert reports.segments_from(prof).count() == 0
    assert reports.cltv_churn_matrix_from(prof).count() == 0
    assert reports.summary_from(prof).first()["total"] == 3
    quality = reports.data_quality_from(prof.withColumn("total_customer_completeness_score", F.lit(None)))
    assert quality.first()["score_poor"] == 3


def _row(**values):
    """A profile row; texts of digits become decimals."""
    return {k: Decimal(v) if isinstance(v, str) and v.replace(".", "").isdigit() else v for k, v in values.items()}


#: Made-up customers; every measure below differs if one of them is counted wrongly.
CUSTOMERS = [
    _row(total_orders=3, frequency=3, recency=10, monetary="90.00", cltv_adjusted="40.00", cltv_adjusted_v2="100.10", cltv_segment="Gold", churn_segment="High Risk",
         churn_probability="0.9000", rfm_segment_v2="Champions", engagement_multiplier="1.3", browse_conversion_score=0.5, email_engagement_rate=0.2, is_net_returner=1,
         churn_scored_date=dt.date(2026, 12, 1), total_customer_completeness_score=90, email_validity="VALID", email_duplicate_count=3, first_last_name_validity="VALID"),
    _row(total_orders=1, frequency=1, recency=21, monetary="10.01", cltv_adjusted_v2="0.75", cltv_segment="Silver", churn_segment="High Risk", churn_probability="0.7001",
         rfm_segment_v2="Champions", engagement_multiplier="1.0", high_cancel_rate=1, update_date=dt.datetime(2027, 1, 2), total_customer_completeness_score=70,
         email_validity="INVALID", email_duplicate_count=1, first_last_name_validity="INVALID", phone_validity="VALID"),
    _row(cltv_segment="Platinum", churn_segment="Low Risk", rfm_segment_v2="Cart Abandoner", cltv_adjusted_v2="7.00", total_customer_completeness_score=50, phone_duplicate_count=2),
    _row(rfm_segment_v2="Re-Engaged", engagement_multiplier="1.3", total_customer_completeness_score=49, address_validity="VALID", reward_number_duplicate_count=4),
    _row(cltv_segment="Platinum", churn_segment="High Risk", cltv_adjusted_v2="2.00"),
]


def test_summary_measures(spark):
    assert reports.summary_from(_profile(spark, CUSTOMERS)).first().asDict() == {
        "total": 5, "buyers": 2, "non_buyers": 3, "avg_cltv": 27.46, "total_portfolio": 110, "urgent_winback": 2, "revenue_at_risk": 102, "hot_leads": 2,
        "cart_abandoners": 1, "re_engaged": 1, "champions": 2, "high_risk_total": 3, "net_returners": 1, "high_cancellers": 1,
        "last_refresh": dt.datetime(2027, 1, 2), "churn_scored": dt.date(2026, 12, 1)}


def test_segment_measures(spark):
    found = {r.segment: r for r in reports.segments_from(_profile(spark, CUSTOMERS)).collect()}
    assert found.keys() == {"Champions", "Cart Abandoner", "Re-Engaged"}
    row = found["Champions"]
    assert (row.customers, row.avg_cltv, row.total_value, row.avg_recency, row.avg_frequency, row.avg_monetary) == (2, 50.43, 101, 15.5, 2.0, 50.01)
    assert (row.high_risk, row.churn_prob, row.browse_score, row.email_rate, row.eng_mult, row.avg_spend, row.high_risk_count, row.pct) == (2, 0.8, 0.5, 0.2, 1.15, 50.01, 2, 100.0)
    assert (found["Re-Engaged"].avg_cltv, found["Re-Engaged"].total_value, found["Re-Engaged"].churn_prob, found["Re-Engaged"].pct) == (0.0, 0, 0.0, 0.0)


def test_quality_measures(spark):
    row = reports.data_quality_from(_profile(spark, CUSTOMERS)).first()
    assert (row.total, row.avg_completeness, row.score_excellent, row.score_good, row.score_fair, row.score_poor) == (5, 64.8, 1, 1, 1, 2)
    assert (row.name_valid, row.name_invalid, row.email_valid, row.email_invalid, row.phone_valid, row.address_valid, row.reward_invalid) == (1, 1, 1, 1, 1, 1, 0)
    assert (row.email_dup_customers, row.email_dup_avg, row.email_dup_max, row.phone_dup_customers, row.phone_dup_avg, row.reward_dup_max) == (1, 1.4, 3, 1, 1.2, 4)


def test_stage_counts(spark):
    row = reports.pipeline_status_from(_profile(spark, CUSTOMERS)).first()
    assert (row.rfm_rows, row.cltv_rows, row.churn_rows, row.browse_rows, row.total_rows) == (0, 1, 0, 0, 5)
    assert (row.null_rfm, row.null_cltv_adj, row.null_churn, row.null_cltv_v2, row.null_browse_sig) == (5, 4, 3, 1, 5)
    assert row.latest_ts == dt.datetime(2027, 1, 2) and row.browse_ts is None


def test_top_customers_by_value(spark):
    rows = reports.top_customers_from(_profile(spark, CUSTOMERS), k=3).collect()
    assert [(r.master_customer_id, r.cltv_adjusted_v2) for r in rows] == [(1, Decimal("100.10")), (3, Decimal("7.00")), (5, Decimal("2.00"))]
    assert (rows[0].engagement_multiplier, rows[1].engagement_multiplier, rows[0].is_net_returner, rows[1].is_net_returner) == (1.3, 1.0, 1, 0)
