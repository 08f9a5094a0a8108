"""Small text normalisations used across jobs (all JVM-side Catalyst expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space (spaces, tabs, line breaks); ``F.trim`` only strips spaces.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove white space at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def squeeze_ws(col: Column | str) -> Column:
    """Strip both ends and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(col), r"\s+", " ")


def norm_code(col: Column | str) -> Column:
    """Upper-cased, stripped code value ('complete ' -> 'COMPLETE')."""
    return F.upper(strip_ws(col))


def norm_lower(col: Column | str) -> Column:
    """Lower-cased, stripped value (event types, e-mail addresses)."""
    return F.lower(strip_ws(col))


def is_blank(col: Column | str) -> Column:
    """True when null or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_ws(c) == "")
