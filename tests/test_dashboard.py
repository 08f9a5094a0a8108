"""The reports made in one pass equal the single ones."""

from collections import Counter

import pytest

from patronage.functions.report_filters import ReportParams
from patronage.plans import dashboard, reports
from patronage.sources.tables import read_table

SINGLE = {
    "segments": reports.segments_from,
    "cltv_distribution": reports.cltv_distribution_from,
    "churn_distribution": reports.churn_distribution_from,
    "engagement_distribution": reports.engagement_distribution_from,
    "cltv_churn_matrix": reports.cltv_churn_matrix_from,
}


@pytest.mark.parametrize("params", [ReportParams(), ReportParams(years=1, cust_type="PRO")], ids=["all", "pro"])
def test_reports_of_one_pass_equal_single_reports(spark, odd, params):
    groups = dashboard.profile_distributions(spark, odd, params)
    profile = read_table(spark, odd, "customer_profile")
    for name, single in SINGLE.items():
        together, alone = dashboard.report_of(groups, name), single(profile, params)
        assert together.columns == alone.columns
        assert Counter(map(tuple, together.collect())) == Counter(map(tuple, alone.collect())), name


def test_profile_is_scanned_once(spark, odd):
    plan = dashboard.all_groups(read_table(spark, odd, "customer_profile"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_empty_profile_has_no_groups(spark, odd):
    assert dashboard.all_groups(read_table(spark, odd, "customer_profile").limit(0)).isEmpty()
