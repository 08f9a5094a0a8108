"""Label sets and display metadata shared by the profile jobs and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFM segment labels (rfm_segment_v2 domain).
SEGMENTS = (
    "Champions", "Loyal", "Potential Loyalists", "At Risk", "Hibernating",
    "Cart Abandoner", "Re-Engaged", "Window Shopper", "Non-Buyer",
)
VALUE_TIERS = ("Platinum", "Gold", "Silver", "Bronze", "Dormant")
RISK_LEVELS = ("High Risk", "Medium Risk", "Low Risk", "Healthy")
BROWSE_SIGNALS = ("Active", "Warm", "Cool", "Cold", "Dark", "NoData")
VALID_MULTIPLIERS = ("0.8", "1.0", "1.1", "1.2", "1.3")

# Update-source tags written by the three profile stages.
SOURCE_RFM_CLTV = "PYSPARK_RFM_CLTV"
SOURCE_CHURN = "PYSPARK_CHURN_SCORING"
SOURCE_BROWSE_EMAIL = "PYSPARK_BROWSE_EMAIL_ENRICHMENT"

# Segment display metadata: colour, emoji, recommended action.
SEGMENT_META = {
    "Champions":           ("#00c8ff", "🏆", "VIP loyalty & early access"),
    "Loyal":               ("#22c55e", "💛", "Loyalty programme enrollment"),
    "Potential Loyalists": ("#84cc16", "🌱", "Nurture email series"),
    "At Risk":             ("#f59e0b", "⚠️", "Re-engage: 15% off time-limited"),
    "Hibernating":         ("#6b7280", "❄️", "Last-chance win-back"),
    "Cart Abandoner":      ("#ef4444", "🛒", "Cart recovery < 24h"),
    "Re-Engaged":          ("#3b82f6", "🔄", "Welcome-back 48h offer"),
    "Window Shopper":      ("#a855f7", "👀", "First-purchase incentive"),
    "Non-Buyer":           ("#4b5563", "👤", "Low-cost nurture email"),
}
# Defaults for segments without metadata.
SEGMENT_DEFAULT = ("#6b7280", "📊", "Standard nurture")

# Colours of value tiers, risk levels and browse signals.
TIER_COLORS = {"Platinum": "#00c8ff", "Gold": "#f59e0b", "Silver": "#6b7280", "Bronze": "#78350f", "Dormant": "#374151"}
RISK_COLORS = {"High Risk": "#ef4444", "Medium Risk": "#f59e0b", "Low Risk": "#22c55e", "Healthy": "#00c8ff"}
SIGNAL_COLORS = {"Active": "#22c55e", "Warm": "#84cc16", "Cool": "#3b82f6", "Cold": "#f59e0b", "Dark": "#6b7280",
                 "NoData": "#374151"}
# Fallback colour of the distribution reports; the top-customer list uses its own.
DEFAULT_COLOR = "#6b7280"
TOP_LIST_DEFAULT_COLOR = "#555"


def lookup(mapping: dict[str, str], key: Column, default: str | None) -> Column:
    """Literal dictionary lookup as a Catalyst map expression (no join, no UDF)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.create_map(*pairs)[key]
    return found if default is None else F.coalesce(found, F.lit(default))


def segment_field(key: Column, index: int) -> Column:
    """Colour (0), emoji (1) or action (2) of a segment, with the segment default."""
    return lookup({k: v[index] for k, v in SEGMENT_META.items()}, key, SEGMENT_DEFAULT[index])


def choose(pairs: list[tuple[Column, Column]], otherwise: Column) -> Column:
    """``CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... ELSE otherwise END`` from (condition, value) pairs."""
    if not pairs:
        return otherwise
    (cond, value), rest = pairs[0], pairs[1:]
    expr = F.when(cond, value)
    for cond, value in rest:
        expr = expr.when(cond, value)
    return expr.otherwise(otherwise)
