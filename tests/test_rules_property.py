"""Contact rules agree with a plain Python statement of the same rules on generated text."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.functions import contact_rules as rules

ALPHABET = st.sampled_from(list("abcXYZéÅßđ東京0123456789 .@-_+%()\t") + ["ing", "@mail.", ".com", "555"])
TEXT = st.lists(ALPHABET, max_size=14).map("".join)


def _strip(text):
    return regex.sub(r"^\s+|\s+$", "", text)


def py_email(text):
    if text is None:
        return None
    ok = regex.search(rules.EMAIL_PATTERN, _strip(text).lower())
    return "VALID" if ok else "INVALID"


def py_phone(text):
    if text is None:
        return None
    digits = regex.sub(r"[^0-9]", "", text)
    if len(digits) == 11 and digits.startswith("1"):
        digits = digits[1:]
    ok = regex.fullmatch(r"[2-9][0-9]{9}", digits) and digits != digits[0] * 10
    return "VALID" if ok else "INVALID"


def py_address(text):
    if text is None:
        return None
    squeezed = regex.sub(r"\s+", " ", _strip(text)).upper()
    return "VALID" if regex.search(rules.ADDRESS_PATTERN, squeezed) else "INVALID"


def py_reward(text):
    if text is None:
        return None
    return "VALID" if regex.fullmatch(r"[0-9]{12}", _strip(text)) else "INVALID"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXT), min_size=50, max_size=80))
def test_rules_match_python_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v",
        rules.email_validity(F.col("v")).alias("email"),
        rules.phone_validity(F.col("v")).alias("phone"),
        rules.address_validity(F.col("v")).alias("address"),
        rules.reward_validity(F.col("v")).alias("reward"),
    ).collect()
    for row in rows:
        v = row["v"]
        assert row["email"] == py_email(v), v
        assert row["phone"] == py_phone(v), v
        assert row["address"] == py_address(v), v
        assert row["reward"] == py_reward(v), v
