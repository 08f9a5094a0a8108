"""Publishing the cleaned tables: history, quarantines, partitioned layout."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from patronage.session import shared_root
from patronage.sources import ingest
from patronage.sources.tables import read_table


def _fresh():
    return tempfile.mkdtemp(prefix="patronage-publish-")


def test_order_history_is_append_only_and_idempotent(spark, odd):
    root = _fresh()
    history = f"{root}/order_history"
    first = ingest.publish_orders(spark, odd, history, f"{root}/run1")
    versions = read_table(spark, odd, "order_header").select("order_id", "loaded_at").distinct().count()
    assert spark.read.parquet(history).count() == versions
    second = ingest.publish_orders(spark, odd, history, f"{root}/run2")
    assert spark.read.parquet(history).count() == versions
    assert first.exceptAll(second).count() == 0 and first.count() == ingest.order_ingest(spark, odd).count()


def test_orphan_lines_are_quarantined(spark, odd):
    out = f"{_fresh()}/run"
    lines = ingest.publish_lines(spark, odd, out)
    orphans = spark.read.parquet(f"{out}/quarantine/orphan_lines")
    assert orphans.count() == lines.where(~F.col("has_order")).count()
    assert orphans.where(F.col("has_order")).count() == 0


def test_web_events_split_into_clean_and_clock_errors(spark, odd):
    out = f"{_fresh()}/run"
    clean = ingest.publish_web_events(spark, odd, out)
    errors = spark.read.parquet(f"{out}/quarantine/web_clock_errors")
    distinct_events = read_table(spark, odd, "web_event").select("event_id").distinct().count()
    assert clean.count() + errors.count() == distinct_events
    assert clean.count() == ingest.web_event_ingest(spark, odd).count()
    assert any(name.startswith("event_date=") for name in os.listdir(f"{out}/web_events"))


def test_ingest_jobs_write_all_their_tables(spark, odd):
    jobs = {ingest.order_ingest: ["order_history", "current_orders"],
            ingest.order_line_ingest: ["order_lines", "quarantine/orphan_lines"],
            ingest.web_event_ingest: ["web_events", "quarantine/web_clock_errors"],
            ingest.email_event_ingest: ["email_events"], ingest.contact_ingest: ["current_contacts"]}
    for job, tables in jobs.items():
        root = shared_root(spark).removeprefix("file:") + f"/{job.__name__}"
        before = set(os.listdir(root)) if os.path.isdir(root) else set()
        rows = job(spark, odd).count()
        (folder,) = set(os.listdir(root)) - before
        counts = {t: spark.read.parquet(f"{root}/{folder}/{t}").count() for t in tables}
        assert rows == counts[next(t for t in tables if t != "order_history")]


def test_contacts_and_email_events_published(spark, odd):
    out = f"{_fresh()}/run"
    assert ingest.publish_contacts(spark, odd, out).count() == ingest.contact_ingest(spark, odd).count()
    assert ingest.publish_email_events(spark, odd, out).count() == ingest.email_event_ingest(spark, odd).count()


def _changed(before, after):
    """Columns that differ in any customer's row, by update source of the changed row."""
    old = {r["master_customer_id"]: r for r in before.collect()}
    new = after.collect()
    assert sorted(r["master_customer_id"] for r in new) == sorted(old)
    found = {}
    for row in new:
        names = {c for c in row.asDict() if row[c] != old[row["master_customer_id"]][c]}
        if names:
            found.setdefault(row["update_source"], set()).update(names)
    return found
