"""The five distribution reports of the profile from one pass over it.

Each report groups the customers by another column.  Grouping sets compute all of
them in a single scan and aggregation; the few resulting rows are stored, and every
report is a projection of its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.report_filters import ReportParams
from patronage.operators.stored import stored
from patronage.plans import reports
from patronage.session import run_folder
from patronage.sources.tables import read_table

GROUPS = ("rfm_segment_v2", "cltv_segment", "churn_segment", "churn_browse_signal")
# Report: the columns that it groups by, its measures, and what makes it from them.
REPORTS: dict[str, tuple[tuple[str, ...], Callable[[], list[Column]], Callable[[DataFrame], DataFrame]]] = {
    "segments": (("rfm_segment_v2",), reports.segment_measures, reports.segment_report),
    "cltv_distribution": (("cltv_segment",), reports.tier_measures, reports.tier_report),
    "churn_distribution": (("churn_segment",), reports.risk_measures, reports.risk_report),
    "engagement_distribution": (("churn_browse_signal",), reports.signal_measures, reports.signal_report),
    "cltv_churn_matrix": (("cltv_segment", "churn_segment"), reports.matrix_measures, reports.matrix_rules),
}


def all_groups(profile: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Measures of the groups of all reports: ``report``, the grouping columns (null where
    the report doesn't group by them), ``customers``, and one struct of measures per report,
    null in the rows of the others."""
    rows = reports.filtered(profile, params)
    grouped = rows.groupingSets([[F.col(c) for c in keys] for keys, _, _ in REPORTS.values()], *GROUPS).agg(
        F.array(*[F.grouping(c) for c in GROUPS]).alias("_apart"),
        F.count(F.lit(1)).alias("customers"),
        *[F.struct(*measures()).alias(name) for name, (_, measures, _) in REPORTS.items()])
    found = F.lit(None).cast("string")
    for name, (keys, _, _) in REPORTS.items():
        mine = F.col("_apart") == F.array(*[F.lit(int(c not in keys)).cast("tinyint") for c in GROUPS])
        for key in keys:
            mine &= F.col(key).isNotNull()
        found = F.when(mine, F.lit(name)).otherwise(found)
    named = grouped.withColumn("report", found).where(F.col("report").isNotNull())
    return named.select("report", *GROUPS, "customers",
                        *[F.when(F.col("report") == name, F.col(name)).alias(name) for name in REPORTS])


def report_of(groups: DataFrame, name: str) -> DataFrame:
    """Report ``name`` from the rows of :func:`all_groups`."""
    keys, _, report = REPORTS[name]
    return report(groups.where(F.col("report") == name).select(*keys, f"{name}.*"))


def profile_distributions(spark: SparkSession, base_dir: str, params: ReportParams = ReportParams()) -> DataFrame:
    """Customers by segment, value tier, risk level, browse signal, and tier with risk, with the measures of each report."""
    return stored(all_groups(read_table(spark, base_dir, "customer_profile"), params),
                  run_folder(spark, "profile_distributions"), "groups")
