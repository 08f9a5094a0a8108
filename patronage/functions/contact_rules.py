"""Syntax checks and normal forms of contact fields, as Catalyst expressions.

Each ``*_validity`` expression gives 'VALID', 'INVALID', or null when the
field is null.  Checks run on text stripped of surrounding white space; blank
text is INVALID.  Letters are letters of any script; case never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.text import squeeze_ws, strip_ws

# E-mail: local part of letters, digits and . _ % + -, one '@', then dot-joined
# labels of letters, digits and hyphens, the last label two or more letters.
EMAIL_PATTERN = r"^[\p{L}0-9._%+-]+@([\p{L}0-9-]+\.)+\p{L}{2,}$"
# Address: house number, one space, then a letter.
ADDRESS_PATTERN = r"^[0-9]+ \p{L}"
# Reward number: exactly twelve digits.
REWARD_PATTERN = r"^[0-9]{12}$"
# Phone: ten digits, the first 2-9.
PHONE_PATTERN = r"^[2-9][0-9]{9}$"
LETTER = r"\p{L}"
DIGIT = r"\p{Nd}"

VALID, INVALID = "VALID", "INVALID"


def _verdict(field: Column, ok: Column) -> Column:
    return F.when(field.isNull(), F.lit(None).cast("string")).when(ok, F.lit(VALID)).otherwise(F.lit(INVALID))


def email_norm(col: Column) -> Column:
    """Stripped, lower-cased e-mail."""
    return F.lower(strip_ws(col))


def email_validity(col: Column) -> Column:
    return _verdict(col, email_norm(col).rlike(EMAIL_PATTERN))


def phone_digits(col: Column) -> Column:
    """The phone's digits with a leading 1 dropped from eleven digits."""
    digits = F.regexp_replace(col, r"[^0-9]", "")
    return F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)


def phone_validity(col: Column) -> Column:
    d = phone_digits(col)
    ok = d.rlike(PHONE_PATTERN) & (d != F.repeat(F.substring(d, 1, 1), 10))
    return _verdict(col, ok)


def address_norm(col: Column) -> Column:
    """Stripped, upper-cased address with white-space runs made one space."""
    return F.upper(squeeze_ws(col))


def address_validity(col: Column) -> Column:
    return _verdict(col, address_norm(col).rlike(ADDRESS_PATTERN))


def reward_norm(col: Column) -> Column:
    return strip_ws(col)


def reward_validity(col: Column) -> Column:
    return _verdict(col, reward_norm(col).rlike(REWARD_PATTERN))


def _good_name(col: Column) -> Column:
    text = strip_ws(col)
    return F.coalesce(text.rlike(LETTER) & ~text.rlike(DIGIT), F.lit(False))


def name_validity(first: Column, last: Column) -> Column:
    """VALID when both names have a letter and no digit; null when both are null."""
    both_null = first.isNull() & last.isNull()
    return (F.when(both_null, F.lit(None).cast("string"))
            .when(_good_name(first) & _good_name(last), F.lit(VALID))
            .otherwise(F.lit(INVALID)))


# Kinds of contact value that can be shared between customers, with their
# column, normal form and validity rule.
SHARED_KINDS = (
    ("email", "email_address", email_norm, email_validity),
    ("phone", "phone_number", phone_digits, phone_validity),
    ("address", "address_line1", address_norm, address_validity),
    ("reward_number", "reward_number", reward_norm, reward_validity),
)

# Fields counted by the completeness score.
COMPLETENESS_FIELDS = (
    "first_name", "last_name", "email_address", "phone_number", "address_line1", "city", "state", "zip_code",
    "reward_number",
)
