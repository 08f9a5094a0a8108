"""Row filters and number formatting shared by the profile reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Effective recency assumed for customers never seen on the web.
NO_WEB_ACTIVITY_DAYS = 9999
CUST_TYPES = ("WEB", "PRO", "WEB+PRO")


@dataclass(frozen=True)
class ReportParams:
    """Report parameters.

    ``years`` limits reports to customers active within that many years
    (0 = everyone); ``cust_type`` is WEB, PRO or WEB+PRO (everyone); ``as_of``
    anchors the registration-date side of the activity window.
    """

    as_of: dt.date = dt.date(2027, 1, 1)
    years: int = 0
    cust_type: str = "WEB+PRO"

    def __post_init__(self) -> None:
        if int(self.years) < 0:
            raise ValueError("years must be >= 0")


def activity_window(params: ReportParams) -> Column | None:
    """Customers ordering or browsing within ``years*365`` days, or registered
    within ``years`` calendar years before ``as_of``; None when unfiltered."""
    years = int(params.years or 0)
    if years == 0:
        return None
    days = years * 365
    recent = F.least(F.col("recency"), F.coalesce(F.col("effective_recency"), F.lit(NO_WEB_ACTIVITY_DAYS))) <= days
    registered = F.col("customer_reg_date") >= F.add_months(F.lit(params.as_of).cast("date"), -12 * years)
    return recent | registered


def cust_type_filter(params: ReportParams) -> Column | None:
    """WEB: type without 'PRO' or unknown; PRO: type containing 'PRO' (case-sensitive)."""
    if params.cust_type == "WEB":
        return ~F.col("cust_type").contains("PRO") | F.col("cust_type").isNull()
    if params.cust_type == "PRO":
        return F.col("cust_type").contains("PRO")
    return None


def apply_filters(df, *conditions: Column | None):
    for cond in conditions:
        if cond is not None:
            df = df.where(cond)
    return df


def round_half_up(col: Column, digits: int) -> Column:
    """Round half away from zero on the exact decimal value of ``col``."""
    return F.round(col.cast("decimal(38,6)"), digits)


def rounded_double(col: Column, digits: int) -> Column:
    return round_half_up(col, digits).cast("double")


def rounded_long(col: Column) -> Column:
    """Rounded to a whole number and truncated to a long (null stays null)."""
    return round_half_up(col, 0).cast("long")
