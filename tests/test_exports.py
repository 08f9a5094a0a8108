"""Segment exports and the CSV files they are written to."""

import csv
import datetime as dt
import glob
import tempfile
from decimal import Decimal

from pyspark.sql.types import StructField, StructType

from patronage.plans import reports
from patronage.sources.schemas import SCHEMAS
from patronage.sources.tables import read_table


def test_csv_export_round_trip(spark, sf001):
    df = reports.export_top100_all(spark, sf001)
    folder = f"{tempfile.mkdtemp(prefix='patronage-export-')}/{reports.export_file_name('At Risk', 900, dt.date(2027, 1, 1))}"
    reports.write_csv_export(df, folder)
    files = glob.glob(f"{folder}/*.csv")
    assert files
    back = spark.read.option("header", True).csv(folder)
    assert back.columns == df.columns and back.count() == df.count() == 100


def test_export_file_name():
    name = reports.export_file_name("Cart Abandoner", 900, dt.date(2027, 1, 1))
    assert name == "segment_Cart_Abandoner_top900_2027-01-01"
    assert reports.export_file_name("all", None, dt.date(2027, 1, 1)) == "segment_all_all_2027-01-01"


def test_export_has_as_many_rows_as_asked_for(spark, sf001):
    profile, contacts = (read_table(spark, sf001, t) for t in ("customer_profile", "customer_contact"))
    assert reports.segment_export_from(profile, contacts, "all", 900).count() == 900
    assert reports.segment_export_from(profile, contacts, "all").count() == profile.count()


def test_export_puts_the_highest_value_first_and_adds_its_contact(spark):
    # made-up customers
    profile = spark.createDataFrame([], SCHEMAS["customer_profile"]).union(spark.createDataFrame(
        [tuple({"master_customer_id": k, "rfm_segment_v2": s, "cltv_adjusted_v2": v}.get(f.name) for f in SCHEMAS["customer_profile"])
         for k, s, v in ((1, "At Risk", Decimal(5)), (2, "At Risk", Decimal(9)), (3, "Loyal", Decimal(7)))],
        StructType([StructField(f.name, f.dataType) for f in SCHEMAS["customer_profile"]])))
    kind = SCHEMAS["customer_contact"]
    record = lambda k, name, day: tuple({"master_customer_id": k, "source_system": "POS", "first_name": name, "record_updated_at": dt.datetime(2026, 1, day)}.get(f.name) for f in kind)
    contacts = spark.createDataFrame([record(2, "Old", 1), record(2, "New", 2), record(3, "Other", 1)], kind)
    rows = reports.segment_export_from(profile, contacts, "At Risk", 5).collect()
    assert [(r["Customer ID"], r["First Name"]) for r in rows] == [(2, "New"), (1, None)]
    assert [r["Customer ID"] for r in reports.segment_export_from(profile, None, "all", 2).collect()] == [2, 3]


def test_csv_keeps_texts_as_they_are(spark):
    texts = [" ANA ", "\tx", " ", 'say "hi", bye', "\\N", "a\\", "é"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    folder = reports.write_csv_export(df, f"{tempfile.mkdtemp(prefix='patronage-export-')}/out")
    found = {}
    for name in glob.glob(f"{folder}/*.csv"):
        with open(name, newline="", encoding="utf-8") as lines:
            found |= {int(r["k"]): r["text"] for r in csv.DictReader(lines)}
    assert [found[k] for k in range(len(texts))] == texts
