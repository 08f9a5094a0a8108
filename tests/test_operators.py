"""Generic operators and text helpers on hand-written rows."""

from pyspark.sql import functions as F

from patronage.functions import contact_rules as rules
from patronage.functions.text import is_blank, norm_code, squeeze_ws, strip_ws
from patronage.operators.groups import group_sizes, shared_groups
from patronage.operators.versions import earliest_by, latest_by


def test_latest_and_earliest_pick(spark):
    df = spark.createDataFrame(
        [(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (2, 5, None), (2, 5, None), (3, None, "x"), (3, 1, "y")],
        "k int, v int, payload string")
    latest = {r["k"]: (r["v"], r["payload"]) for r in latest_by(df, ["k"], F.col("v")).collect()}
    earliest = {r["k"]: (r["v"], r["payload"]) for r in earliest_by(df, ["k"], [F.col("v")]).collect()}
    assert latest == {1: (30, "c"), 2: (5, None), 3: (1, "y")}
    assert earliest == {1: (10, "a"), 2: (5, None), 3: (1, "y")}


def test_latest_by_breaks_ties_with_later_columns(spark):
    df = spark.createDataFrame([(1, 5, 2, "low"), (1, 5, 7, "high"), (1, 4, 9, "older")],
                               "k int, t int, tie int, payload string")
    row = latest_by(df, ["k"], [F.col("t"), F.col("tie")]).first()
    assert row["payload"] == "high"


def test_group_sizes_and_shared_groups(spark):
    long_df = spark.createDataFrame(
        [(1, "email", "a"), (2, "email", "a"), (2, "email", "a"), (3, "email", "b"), (4, "email", None),
         (5, "phone", "a")],
        "master_customer_id long, kind string, value string")
    sizes = {(r["kind"], r["value"]): r["members"] for r in group_sizes(long_df).collect()}
    assert sizes == {("email", "a"): 2, ("email", "b"): 1, ("phone", "a"): 1}
    groups = [(r["kind"], r["value"], r["customers"], r["customer_ids"]) for r in shared_groups(long_df).collect()]
    assert groups == [("email", "a", 2, [1, 2])]


def test_text_helpers(spark):
    row = spark.createDataFrame([(" \t complete \n", "  12   Main\t St ", "   ")], "a string, b string, c string").select(
        strip_ws("a").alias("s"), norm_code("a").alias("code"), squeeze_ws("b").alias("sq"),
        is_blank("c").alias("blank"), is_blank(F.lit(None).cast("string")).alias("null_blank")).first()
    assert (row["s"], row["code"], row["sq"], row["blank"], row["null_blank"]) == (
        "complete", "COMPLETE", "12 Main St", True, True)


def test_contact_rules(spark):
    # made-up contact values for the test, including deliberately malformed ones
    cases = [
        ("email", " Ana.Pérez+news@Example.co.uk ", "VALID"), ("email", "no-at-sign.example", "INVALID"),
        ("email", "a@b.c", "INVALID"), ("email", "a@@b.com", "INVALID"), ("email", "", "INVALID"),
        ("email", None, None),
        ("phone", "(802) 555-0100", "VALID"), ("phone", "+1 802.555.0100", "VALID"),
        ("phone", "0000000000", "INVALID"), ("phone", "1802555010", "INVALID"), ("phone", "2222222222", "INVALID"),
        ("phone", "555-CALL", "INVALID"),
        ("address", "  12   elm   street", "VALID"), ("address", "UNKNOWN", "INVALID"),
        ("address", "12B Elm", "INVALID"),
        ("reward", " 123456789012 ", "VALID"), ("reward", "RW-1234", "INVALID"), ("reward", "NONE", "INVALID"),
    ]
    check = {"email": rules.email_validity, "phone": rules.phone_validity, "address": rules.address_validity,
             "reward": rules.reward_validity}
    df = spark.createDataFrame([(v,) for _, v, _ in cases], "v string")
    results = df.select(*[check[k](F.col("v")).alias(k) for k in check]).collect()
    for (kind, value, expected), row in zip(cases, results):
        assert row[kind] == expected, (kind, value)
    names = spark.createDataFrame(
        [("Ana", "Pérez"), ("Ana", None), (None, None), ("R2D2", "Droid"), ("  ", "Lee"), ("Đặng", "Nakamura")],
        "f string, l string").select(rules.name_validity(F.col("f"), F.col("l")).alias("n")).collect()
    assert [r["n"] for r in names] == ["VALID", "INVALID", None, "INVALID", "INVALID", "VALID"]
    digits = spark.createDataFrame([("+1 (802) 555-0100",)], "p string").select(
        rules.phone_digits(F.col("p")).alias("d")).first()["d"]
    assert digits == "8025550100"
