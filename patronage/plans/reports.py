"""Reports over the published customer profile.

Each report is a function ``(profile, params) -> DataFrame``: one hash
aggregation (partial on every task, final on at most a few dozen groups) or one
top-k (``TakeOrderedAndProject``: each task keeps its own best k), followed by
narrow projections.  Display metadata is attached with literal map expressions,
so there is no join and no Python in the plan.  Averages are rounded half away
from zero on exact decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.labels import (
    DEFAULT_COLOR,
    RISK_COLORS,
    SIGNAL_COLORS,
    SEGMENT_META,
    SOURCE_BROWSE_EMAIL,
    TIER_COLORS,
    TOP_LIST_DEFAULT_COLOR,
    VALID_MULTIPLIERS,
    lookup,
    segment_field,
)
from patronage.functions.report_filters import (
    ReportParams,
    activity_window,
    apply_filters,
    cust_type_filter,
    rounded_double,
    rounded_long,
)
from patronage.sources.ingest import current_contacts_from
from patronage.sources.tables import read_table

TOP_TIERS = ("Platinum", "Gold")
HOT_LEAD_MULTIPLIER = "1.3"


def filtered(profile: DataFrame, params: ReportParams, with_cust_type: bool = True) -> DataFrame:
    return apply_filters(profile, activity_window(params), cust_type_filter(params) if with_cust_type else None)


def _multiplier_is(value: str) -> Column:
    return F.col("engagement_multiplier") == F.lit(value).cast("decimal(2,1)")


# ------------------------------------------------------------------- global reports

def summary_from(profile: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Portfolio headline numbers (one row)."""
    urgent = (F.col("churn_segment") == "High Risk") & F.col("cltv_segment").isin(*TOP_TIERS)
    value = F.col("cltv_adjusted_v2")
    return filtered(profile, params).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("total_orders") > 0).alias("buyers"),
        F.count_if(F.col("total_orders") == 0).alias("non_buyers"),
        rounded_double(F.avg(value), 2).alias("avg_cltv"),
        rounded_long(F.sum(value)).alias("total_portfolio"),
        F.count_if(urgent).alias("urgent_winback"),
        rounded_long(F.sum(F.when(urgent, value).otherwise(F.lit(0)))).alias("revenue_at_risk"),
        F.count_if(_multiplier_is(HOT_LEAD_MULTIPLIER)).alias("hot_leads"),
        F.count_if(F.col("rfm_segment_v2") == "Cart Abandoner").alias("cart_abandoners"),
        F.count_if(F.col("rfm_segment_v2") == "Re-Engaged").alias("re_engaged"),
        F.count_if(F.col("rfm_segment_v2") == "Champions").alias("champions"),
        F.count_if(F.col("churn_segment") == "High Risk").alias("high_risk_total"),
        F.count_if(F.col("is_net_returner") == 1).alias("net_returners"),
        F.count_if(F.col("high_cancel_rate") == 1).alias("high_cancellers"),
        F.max("update_date").alias("last_refresh"),
        F.max("churn_scored_date").alias("churn_scored"),
    )


def pipeline_status_from(profile: DataFrame) -> DataFrame:
    """Row counts per stage, freshness and range checks over the whole profile (one row)."""
    browse = F.col("update_source") == SOURCE_BROWSE_EMAIL
    prob = F.col("churn_probability")
    return profile.agg(
        F.count("rfm_segment").alias("rfm_rows"),
        F.count("cltv_adjusted").alias("cltv_rows"),
        F.count("churn_model_version").alias("churn_rows"),
        F.max("churn_model_version").alias("churn_version"),
        F.max("churn_scored_date").alias("churn_scored"),
        F.count_if(browse).alias("browse_rows"),
        F.max(F.when(browse, F.col("update_date"))).alias("browse_ts"),
        F.max("update_date").alias("latest_ts"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("rfm_score").isNull()).alias("null_rfm"),
        F.count_if(F.col("cltv_adjusted").isNull()).alias("null_cltv_adj"),
        F.count_if(prob.isNull()).alias("null_churn"),
        F.count_if(F.col("cltv_adjusted_v2").isNull()).alias("null_cltv_v2"),
        F.count_if(F.col("churn_browse_signal").isNull()).alias("null_browse_sig"),
        F.count_if((F.col("rfm_score") < 1) | (F.col("rfm_score") > 10)).alias("bad_rfm"),
        F.count_if((F.col("cltv_score") < 1) | (F.col("cltv_score") > 100)).alias("bad_cltv"),
        F.count_if((prob < 0) | (prob > 1)).alias("bad_churn_prob"),
        F.count_if(~F.col("engagement_multiplier").isin(*[F.lit(v).cast("decimal(2,1)") for v in VALID_MULTIPLIERS]))
        .alias("bad_mult"),
    )


QUALITY_KINDS = (("email", "email"), ("phone", "phone"), ("address", "address"), ("reward", "reward_number"))


def data_quality_from(profile: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Completeness bands, validity counts and duplicate statistics (one row)."""
    score = F.col("total_customer_completeness_score")
    measures = [
        F.count(F.lit(1)).alias("total"),
        rounded_double(F.avg(score.cast("double")), 1).alias("avg_completeness"),
        F.count_if(score >= 90).alias("score_excellent"),
        F.count_if((score >= 70) & (score < 90)).alias("score_good"),
        F.count_if((score >= 50) & (score < 70)).alias("score_fair"),
        F.count_if((score < 50) | score.isNull()).alias("score_poor"),
        F.count_if(F.col("first_last_name_validity") == "VALID").alias("name_valid"),
        F.count_if(F.col("first_last_name_validity") == "INVALID").alias("name_invalid"),
    ]
    for short, column in QUALITY_KINDS:
        dup = F.col(f"{column}_duplicate_count")
        measures += [
            F.count_if(F.col(f"{column}_validity") == "VALID").alias(f"{short}_valid"),
            F.count_if(F.col(f"{column}_validity") == "INVALID").alias(f"{short}_invalid"),
            F.count_if(dup > 1).alias(f"{short}_dup_customers"),
            rounded_double(F.avg(F.coalesce(dup, F.lit(1)).cast("double")), 2).alias(f"{short}_dup_avg"),
            F.max(dup).alias(f"{short}_dup_max"),
        ]
    return filtered(profile, params).agg(*measures)


# ---------------------------------------------------------------- grouped reports

def _zero(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def segment_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("customers"),
        rounded_double(F.avg("cltv_adjusted_v2"), 2).alias("avg_cltv"),
        rounded_long(F.sum("cltv_adjusted_v2")).alias("total_value"),
        rounded_double(F.avg("recency"), 1).alias("avg_recency"),
        rounded_double(F.avg("frequency"), 1).alias("avg_frequency"),
        rounded_double(F.avg("monetary"), 2).alias("avg_monetary"),
        F.count_if(F.col("churn_segment") == "High Risk").alias("high_risk"),
        rounded_double(F.avg("churn_probability"), 3).alias("churn_prob"),
        rounded_double(F.avg("browse_conversion_score"), 3).alias("browse_score"),
        rounded_double(F.avg("email_engagement_rate"), 3).alias("email_rate"),
        rounded_double(F.avg("engagement_multiplier"), 2).alias("eng_mult"),
    ]


def segments_from(profile: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Per RFM segment: size, value, behaviour averages, risk share and display metadata."""
    rows = filtered(profile, params).where(F.col("rfm_segment_v2").isNotNull())
    return segment_report(rows.groupBy("rfm_segment_v2").agg(*segment_measures()))


def segment_report(grouped: DataFrame) -> DataFrame:
    """The segment report from the measures of every ``rfm_segment_v2``."""
    grouped = grouped.withColumnRenamed("rfm_segment_v2", "segment")
    seg = F.col("segment")
    return grouped.select(
        "segment", "customers",
        _zero(F.col("avg_cltv")).cast("double").alias("avg_cltv"),
        _zero(F.col("total_value")).alias("total_value"),
        _zero(F.col("avg_recency")).cast("double").alias("avg_recency"),
        _zero(F.col("avg_frequency")).cast("double").alias("avg_frequency"),
        _zero(F.col("avg_monetary")).cast("double").alias("avg_monetary"),
        "high_risk",
        _zero(F.col("churn_prob")).cast("double").alias("churn_prob"),
        _zero(F.col("browse_score")).cast("double").alias("browse_score"),
        _zero(F.col("email_rate")).cast("double").alias("email_rate"),
        _zero(F.col("eng_mult")).cast("double").alias("eng_mult"),
        _zero(F.col("avg_monetary")).cast("double").alias("avg_spend"),
        F.col("high_risk").alias("high_risk_count"),
        F.when(F.col("customers") > 0, F.col("high_risk") / F.col("customers") * 100).otherwise(F.lit(0.0))
        .alias("pct"),
        segment_field(seg, 0).alias("color"),
        segment_field(seg, 1).alias("emoji"),
        segment_field(seg, 2).alias("action"),
    )


def tier_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("customers"),
        rounded_double(F.avg("cltv_adjusted_v2"), 2).alias("avg_cltv"),
        rounded_long(F.sum("cltv_adjusted_v2")).alias("total_value"),
    ]


def cltv_distribution_from(profile: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Customers and value per value tier."""
    rows = filtered(profile, params).where(F.col("cltv_segment").isNotNull())
    return tier_report(rows.groupBy("cltv_segment").agg(*tier_measures()))


def tier_report(grouped: DataFrame) -> DataFrame:
    """The value-tier distribution from the measures of every ``cltv_segment``."""
    return grouped.select(
        "cltv_segment", "customers",
        _zero(F.col("avg_cltv")).cast("double").alias("avg_cltv"),
        _zero(F.col("total_value")).alias("total_value"),
        lookup(TIER_COLORS, F.col("cltv_segment"), DEFAULT_COLOR).alias("color"),
    )


def risk_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("customers"),
        rounded_double(F.avg("churn_probability"), 3).alias("avg_probability"),
        rounded_long(F.sum("cltv_adjusted_v2")).alias("value_at_risk"),
    ]


def churn_distribution_from(profile: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Customers, mean churn probability and value per risk level."""
    rows = filtered(profile, params).where(F.col("churn_segment").isNotNull())
    return risk_report(rows.groupBy("churn_segment").agg(*risk_measures()))


def risk_report(grouped: DataFrame) -> DataFrame:
    """The risk distribution from the measures of every ``churn_segment``."""
    return grouped.withColumnRenamed("churn_segment", "segment").select(
        "segment", "customers",
        _zero(F.col("avg_probability")).cast("double").alias("avg_probability"),
        _zero(F.col("value_at_risk")).alias("value_at_risk"),
        lookup(RISK_COLORS, F.col("segment"), DEFAULT_COLOR).alias("color"),
    )


def signal_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("customers"),
        rounded_double(F.avg("browse_conversion_score"), 3).alias("avg_browse_score"),
        rounded_double(F.avg("email_engagement_rate"), 3).alias("avg_email_rate"),
    ]


def engagement_distribution_from(profile: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Customers and mean browse/e-mail scores per browse signal (means stay null when unknown)."""
    rows = filtered(profile, params).where(F.col("churn_browse_signal").isNotNull())
    return signal_report(rows.groupBy("churn_browse_signal").agg(*signal_measures()))


def signal_report(grouped: DataFrame) -> DataFrame:
    """The engagement distribution from the measures of every ``churn_browse_signal``."""
    return grouped.withColumnRenamed("churn_browse_signal", "level").withColumn("color", lookup(SIGNAL_COLORS, F.col("level"), DEFAULT_COLOR))


# --------------------------------------------------------------- value x risk matrix

def matrix_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("customers"),
        F.round(F.avg("churn_probability").cast("decimal(38,6)"), 3).alias("avg_churn_prob"),
        rounded_long(F.sum("cltv_adjusted_v2")).alias("total_cltv_value"),
    ]


def _matrix_cells(profile: DataFrame, params: ReportParams, with_cust_type: bool) -> DataFrame:
    rows = filtered(profile, params, with_cust_type)
    return (rows.where(F.col("cltv_segment").isNotNull() & F.col("churn_segment").isNotNull())
            .groupBy("cltv_segment", "churn_segment").agg(*matrix_measures()))


def priority_expr(churn_pct: Column, tier: Column, risk: Column) -> Column:
    """URGENT / HIGH / MONITOR / LOW from the cell's churn percentage, tier and risk level."""
    top = tier.isin(*TOP_TIERS)
    return (
        F.when((churn_pct >= 70) & top, F.lit("URGENT"))
        .when((churn_pct >= 40) | (risk == "High Risk"), F.lit("HIGH"))
        .when(risk == "Medium Risk", F.lit("MONITOR"))
        .otherwise(F.lit("LOW"))
    )


def action_expr(priority: Column, churn_pct: Column, tier: Column) -> Column:
    """Recommended action for a matrix cell."""
    top = tier.isin(*TOP_TIERS)
    return (
        F.when(priority == "URGENT", F.lit("Immediate executive intervention"))
        .when((priority == "HIGH") & top, F.lit("VIP retention programs"))
        .when((priority == "HIGH") & tier.isin("Silver", "Bronze"), F.lit("Targeted retention offers"))
        .when(priority == "HIGH", F.lit("Low-cost reactivation"))
        .when((priority == "MONITOR") & (churn_pct >= 30), F.lit("Engagement campaigns"))
        .when(priority == "MONITOR", F.lit("Low-cost reactivation"))
        .when(top, F.lit("Automated nurture"))
        .otherwise(F.lit("Standard nurture"))
    )


def priority_color_expr(churn_pct: Column) -> Column:
    return (F.when(churn_pct >= 70, F.lit("#ef4444")).when(churn_pct >= 40, F.lit("#f59e0b"))
            .otherwise(F.lit("#22c55e")))


def matrix_rules(cells: DataFrame) -> DataFrame:
    """Derived columns, priority and action for aggregated matrix cells, URGENT first
    then by churn percentage (highest first)."""
    churn_pct = F.round(F.col("avg_churn_prob") * 100, 1)
    staged = cells.select(
        "cltv_segment", "churn_segment", "customers", "avg_churn_prob", "total_cltv_value",
        churn_pct.alias("_pct"),
    )
    pct, tier, risk = F.col("_pct"), F.col("cltv_segment"), F.col("churn_segment")
    ranked = staged.withColumn("priority", priority_expr(pct, tier, risk))
    out = ranked.select(
        "cltv_segment", "churn_segment", "customers",
        F.col("avg_churn_prob").cast("double").alias("avg_churn_prob"),
        F.col("total_cltv_value"),
        _zero((F.col("total_cltv_value") / F.col("customers")).cast("long")).alias("avg_cltv"),
        F.col("total_cltv_value").alias("total_cltv"),
        lookup(TIER_COLORS, tier, None).alias("dot_color"),
        pct.cast("double").alias("churn_pct"),
        "priority",
        priority_color_expr(pct).alias("priority_color"),
        action_expr(F.col("priority"), pct, tier).alias("action"),
        F.col("total_cltv_value").alias("revenue_at_risk"),
    )
    return out.orderBy(
        F.when(F.col("priority") == "URGENT", 0).otherwise(1),
        F.col("churn_pct").desc_nulls_last(),
        "cltv_segment",
        "churn_segment",
    )


def cltv_churn_matrix_from(profile: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Value tier x risk level cells with priority, colour and recommended action."""
    return matrix_rules(_matrix_cells(profile, params, with_cust_type=True))


def cltv_churn_matrix_export_from(profile: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """The matrix as an export table with business headers (activity window only)."""
    cells = _matrix_cells(profile, params, with_cust_type=False)
    return cells.select(
        F.col("cltv_segment").alias("Value Tier"),
        F.col("churn_segment").alias("Churn Risk"),
        F.col("customers").alias("Customer Count"),
        F.col("avg_churn_prob").cast("double").alias("Avg Churn Probability"),
        F.col("total_cltv_value").alias("Total CLTV Value"),
    ).orderBy("Value Tier", "Churn Risk")


# ------------------------------------------------------------------- revenue scenarios

def predictions_from(profile: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Revenue scenario estimates (one row).

    Value is first summed and rounded per (risk level, segment, multiplier) group,
    then the scenario totals add up those rounded group totals.  Scenarios overlap
    and are not meant to be added together.
    """
    groups = (
        filtered(profile, params, with_cust_type=False)
        .where(F.col("cltv_adjusted_v2").isNotNull() & (F.col("cltv_adjusted_v2") > 0))
        .groupBy("churn_segment", "rfm_segment_v2", "engagement_multiplier")
        .agg(F.round(F.sum("cltv_adjusted_v2"), 0).cast("double").alias("total_cltv"))
    )
    risk, seg, total = F.col("churn_segment"), F.col("rfm_segment_v2"), F.col("total_cltv")

    def part(cond: Column) -> Column:
        return F.sum(F.when(cond, total).otherwise(F.lit(0.0)))

    sums = groups.agg(
        part(risk == "High Risk").alias("high_risk"),
        part(risk == "Medium Risk").alias("med_risk"),
        part(seg == "Champions").alias("champions"),
        part(_multiplier_is(HOT_LEAD_MULTIPLIER)).alias("hot_leads"),
        part(seg == "Cart Abandoner").alias("cart"),
        part(risk.isin("High Risk", "Medium Risk")).alias("at_risk"),
        part(seg == "Re-Engaged").alias("reengaged"),
        part(seg == "Window Shopper").alias("window"),
    )

    def whole(col: Column) -> Column:
        return _zero(col.cast("long"))

    return sums.select(
        whole(F.col("high_risk")).alias("high_risk_revenue"),
        whole(F.col("med_risk")).alias("med_risk_revenue"),
        whole(F.col("champions")).alias("champions_value"),
        whole(F.col("hot_leads")).alias("hot_leads_value"),
        whole(F.col("cart") * 0.15).alias("cart_opp"),
        whole(F.col("at_risk") * 0.20).alias("at_risk_save"),
        whole(F.col("reengaged") * 0.25).alias("reengaged_opp"),
        whole(F.col("window") * 0.05).alias("window_opp"),
    )


# --------------------------------------------------------------------- top-k reports

def _value_order(nulls_first: bool) -> list[Column]:
    value = F.col("cltv_adjusted_v2")
    return [value.desc_nulls_first() if nulls_first else value.desc(), F.col("master_customer_id").asc()]


def top_customers_from(profile: DataFrame, params: ReportParams = ReportParams(), k: int = 20) -> DataFrame:
    """The ``k`` customers of highest engagement-adjusted value."""
    top = (
        filtered(profile, params).where(F.col("cltv_adjusted_v2").isNotNull())
        .orderBy(*_value_order(False)).limit(k)
    )
    return top.select(
        "master_customer_id", "rfm_segment_v2", "cltv_segment",
        F.round("cltv_adjusted_v2", 2).alias("cltv_adjusted_v2"),
        F.round("cltv_adjusted", 2).alias("cltv_adjusted"),
        F.round("monetary", 2).alias("monetary"),
        "frequency", "recency", "churn_segment",
        F.round("churn_probability", 3).alias("churn_probability"),
        "churn_browse_signal",
        F.coalesce(F.col("engagement_multiplier").cast("double"), F.lit(1.0)).alias("engagement_multiplier"),
        _zero(F.col("cart_conversion_flag")).alias("cart_conversion_flag"),
        _zero(F.col("is_net_returner")).alias("is_net_returner"),
        _zero(F.col("high_cancel_rate")).alias("high_cancel_rate"),
        F.col("latest_active_date").cast("string").alias("latest_active_date"),
        "churn_model_version",
        lookup({seg: meta[0] for seg, meta in SEGMENT_META.items()}, F.col("rfm_segment_v2"),
               TOP_LIST_DEFAULT_COLOR).alias("color"),
    )


def samples_from(profile: DataFrame, segment: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-value customers of one segment (unknown values first, as
    the warehouse orders them)."""
    top = profile.where(F.col("rfm_segment_v2") == F.lit(segment)).orderBy(*_value_order(True)).limit(k)
    return top.select(
        "master_customer_id", "rfm_segment_v2", "rfm_segment", "cltv_segment",
        F.round("cltv_adjusted_v2", 2).alias("cltv_adjusted_v2"),
        F.round("monetary", 2).alias("monetary"),
        "frequency", "recency", "churn_segment",
        F.round("churn_probability", 3).alias("churn_probability"),
        "churn_browse_signal", "engagement_multiplier",
        rounded_double(F.col("browse_conversion_score"), 3).alias("browse_conversion_score"),
        rounded_double(F.col("email_engagement_rate"), 3).alias("email_engagement_rate"),
        "cart_conversion_flag", "is_net_returner", "high_cancel_rate",
    )


def _yes_no(col: str) -> Column:
    return F.when(F.col(col) == 1, F.lit("Yes")).otherwise(F.lit("No"))


def profile_export_columns() -> list[tuple[str, Column]]:
    """Business headers and expressions of the profile part of a segment export."""
    return [
        ("Customer Segment", F.col("rfm_segment_v2")),
        ("Value Tier", F.col("cltv_segment")),
        ("Predicted Value (12m $)", F.round("cltv_adjusted_v2", 2)),
        ("Total Spend to Date ($)", F.round("monetary", 2)),
        ("Total Orders", F.col("frequency")),
        ("Days Since Last Order", F.col("recency")),
        ("Churn Risk Level", F.col("churn_segment")),
        ("Churn Probability", F.round("churn_probability", 2)),
        ("Online Engagement", F.col("churn_browse_signal")),
        ("Browse Conversion Score", rounded_double(F.col("browse_conversion_score"), 3)),
        ("Email Engagement Rate", rounded_double(F.col("email_engagement_rate"), 3)),
        ("Engagement Multiplier", F.col("engagement_multiplier")),
        ("Completed Cart Checkout", _yes_no("cart_conversion_flag")),
        ("Net Returner", _yes_no("is_net_returner")),
        ("High Cancel Rate", _yes_no("high_cancel_rate")),
        ("Last Active Date", F.col("latest_active_date").cast("string")),
    ]

CONTACT_EXPORT_COLUMNS = [
    ("First Name", "first_name"), ("Last Name", "last_name"), ("Email Address", "email_address"),
    ("Phone Number", "phone_number"), ("Address", "address_line1"), ("City", "city"), ("State", "state"),
    ("Zip Code", "zip_code"),
]


def segment_export_from(profile: DataFrame, contacts: DataFrame | None, segment: str = "all",
                        n: int | None = None) -> DataFrame:
    """Top ``n`` customers (all without ``n``) of a segment ('all' for every segment) with
    business headers, joined to their current contact record when ``contacts``
    (raw contact master rows) is given.

    The top-n is taken first; only the contact rows of those customers are
    reduced to current records.
    """
    if n is not None and n < 0:
        raise ValueError("n must be >= 0")
    rows = profile if segment == "all" else profile.where(F.col("rfm_segment_v2") == F.lit(segment))
    order = _value_order(True)
    top = rows if n is None else rows.orderBy(*order).limit(n)
    profile_cols = [expr.alias(name) for name, expr in profile_export_columns()]
    if contacts is None:
        return top.orderBy(*order).select(F.col("master_customer_id").alias("Customer ID"), *profile_cols)
    current = current_contacts_from(contacts.join(top.select("master_customer_id"), "master_customer_id", "left_semi"))
    joined = top.join(current.select("master_customer_id", *[c for _, c in CONTACT_EXPORT_COLUMNS]),
                      "master_customer_id", "left")
    return joined.orderBy(*order).select(
        F.col("master_customer_id").alias("Customer ID"),
        *[F.col(c).alias(name) for name, c in CONTACT_EXPORT_COLUMNS],
        *profile_cols,
    )


def export_file_name(segment: str, n: int | None, as_of: dt.date) -> str:
    """File name of a segment export: segment with spaces as underscores, number of rows asked for, date."""
    return f"segment_{segment.replace(' ', '_')}_{'all' if n is None else f'top{n}'}_{as_of.isoformat()}"


def write_csv_export(df: DataFrame, out_dir: str) -> str:
    """Write an export as headed CSV files into the new folder ``out_dir``; the files' names keep its order.

    Texts are written as they are: white space around them stays, quotes are doubled.
    """
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").options(**options).csv(out_dir)
    return out_dir


# ---------------------------------------------------------------- table-level entry points

def _profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_profile")


def summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portfolio summary over every customer."""
    return summary_from(_profile(spark, base_dir))


def summary_active_1y(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portfolio summary over customers active within the last year."""
    return summary_from(_profile(spark, base_dir), ReportParams(years=1))


def summary_pro_active_2y(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portfolio summary over professional customers active within two years."""
    return summary_from(_profile(spark, base_dir), ReportParams(years=2, cust_type="PRO"))


def pipeline_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage row counts, freshness and range checks of the profile."""
    return pipeline_status_from(_profile(spark, base_dir))


def segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment report over every customer."""
    return segments_from(_profile(spark, base_dir))


def segments_web(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment report over web (non-professional) customers."""
    return segments_from(_profile(spark, base_dir), ReportParams(cust_type="WEB"))


def segments_pro_active_1y(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment report over professional customers active within the last year."""
    return segments_from(_profile(spark, base_dir), ReportParams(years=1, cust_type="PRO"))


def cltv_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value-tier distribution."""
    return cltv_distribution_from(_profile(spark, base_dir))


def churn_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk-level distribution."""
    return churn_distribution_from(_profile(spark, base_dir))


def engagement_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Browse-signal distribution."""
    return engagement_distribution_from(_profile(spark, base_dir))


def cltv_churn_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value x risk priority matrix."""
    return cltv_churn_matrix_from(_profile(spark, base_dir))


def cltv_churn_matrix_active_2y(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value x risk priority matrix over customers active within two years."""
    return cltv_churn_matrix_from(_profile(spark, base_dir), ReportParams(years=2))


def cltv_churn_matrix_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value x risk matrix export table."""
    return cltv_churn_matrix_export_from(_profile(spark, base_dir))


def predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue scenario estimates."""
    return predictions_from(_profile(spark, base_dir))


def predictions_active_1y(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue scenario estimates over customers active within the last year."""
    return predictions_from(_profile(spark, base_dir), ReportParams(years=1))


def data_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact-data quality summary of the profile."""
    return data_quality_from(_profile(spark, base_dir))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 customers by adjusted value."""
    return top_customers_from(_profile(spark, base_dir))


def samples_champions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten highest-value Champions."""
    return samples_from(_profile(spark, base_dir), "Champions")


def samples_non_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten Non-Buyers in value order (their value is mostly unknown)."""
    return samples_from(_profile(spark, base_dir), "Non-Buyer")


def export_top100_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 100 customers of all segments with contact details."""
    return segment_export_from(_profile(spark, base_dir), read_table(spark, base_dir, "customer_contact"), "all", 100)


def export_at_risk_no_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 500 At Risk customers without contact details."""
    return segment_export_from(_profile(spark, base_dir), None, "At Risk", 500)
