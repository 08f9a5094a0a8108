"""Physical-plan properties and hot keys.

Batch jobs evaluate no Python; a single-partition exchange appears only under
global aggregates (cut-off subqueries, one-row reports) or top-k; scans read
only the columns a job uses; results stay exact when one key holds a third of
the rows.
"""

import contextlib
import datetime as dt
import io
from collections import Counter

import pytest

from patronage.plans import contacts, features, reports
from patronage.sources import ingest
from patronage.sources.schemas import SCHEMAS


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_cutoff_subquery_planned_once(spark, sf001):
    plan = _plan(features.rfm_segment_rules(spark, sf001))
    assert plan.count("Subquery:") == 1


def test_scans_read_only_used_columns(spark, sf001):
    plan = _plan(features.browse_signals(spark, sf001))
    web_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "event_id" in line]
    assert web_scan and all("page_url" not in line and "device" not in line for line in web_scan)
    summary_plan = _plan(reports.summary(spark, sf001))
    assert "first_last_name_validity" not in summary_plan


def test_hot_customer_in_browse_signals(spark):
    # made-up events: customer 1 holds a third of all events
    ts = dt.datetime(2026, 12, 1, 12)
    rows = []
    for i in range(3000):
        customer = 1 if i % 3 == 0 else 100 + i % 50
        kind = "purchase" if i % 7 == 0 else "page_view"
        rows.append((i, customer, f"s{customer}-{i % 40}", ts, ts, kind, None, "/p", "web", None))
    web = spark.createDataFrame(rows, SCHEMAS["web_event"])
    got = {r["master_customer_id"]: r for r in features.browse_signals_from(ingest.clean_web_events_from(web))
           .collect()}
    events = Counter(r[1] for r in rows)
    sessions = {c: len({r[2] for r in rows if r[1] == c}) for c in events}
    buying = {c: len({r[2] for r in rows if r[1] == c and r[5] == "purchase"}) for c in events}
    assert {c: (g["events"], g["sessions"], g["purchase_sessions"]) for c, g in got.items()} == {
        c: (events[c], sessions[c], buying[c]) for c in events}


def test_hot_shared_email_counts(spark):
    # made-up contacts: a third of customers share one desk address
    base = dict(source_system="ECOM", first_name="A", last_name="B", phone_number=None, address_line1=None,
                city=None, state=None, zip_code=None, reward_number=None, cust_type="WEB", customer_reg_date=None,
                record_updated_at=dt.datetime(2026, 1, 1))
    rows = []
    for k in range(900):
        email = "desk@store.example" if k % 3 == 0 else (f"user{k // 2}@mail.example" if k % 3 == 1 else "bad")
        rows.append(dict(base, master_customer_id=k, email_address=email))
    schema = SCHEMAS["customer_contact"]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    counts = {r["master_customer_id"]: r["email_duplicate_count"]
              for r in contacts.duplicate_counts_from(ingest.current_contacts_from(df)).collect()}
    valid = Counter(r["email_address"] for r in rows if "@" in r["email_address"])
    expected = {r["master_customer_id"]: (valid[r["email_address"]] if "@" in r["email_address"] else None)
                for r in rows}
    assert counts == expected
    groups = {r["value"]: r for r in contacts.duplicate_groups_from(ingest.current_contacts_from(df)).collect()}
    assert groups["desk@store.example"]["customers"] == 300
    assert groups["desk@store.example"]["customer_ids"] == sorted(k for k in range(900) if k % 3 == 0)


def test_hot_copy_group_in_order_ingest(spark):
    # made-up order loads: order 1 has 300 versions, each loaded twice (a third of all rows)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for v in range(300):
        row = (1, 7, base, "complete " if v % 2 else "CANCELLED", "WEB", None, base + dt.timedelta(minutes=v))
        rows += [row, row]
    rows += [(o, 8, base, "SHIPPED", "STORE", None, base) for o in range(2, 1202)]
    df = spark.createDataFrame(rows, SCHEMAS["order_header"])
    current = {r["order_id"]: r for r in ingest.current_orders_from(df).collect()}
    assert len(current) == 1201
    assert current[1]["versions"] == 300 and current[1]["order_status"] == "COMPLETE"
    assert current[1]["loaded_at"] == base + dt.timedelta(minutes=299)
    lines = spark.createDataFrame(
        [(1, 1, "sku", None, 1, None, None, "shipped ", None, None)] * 900 + [(2, 1, "sku", None, 1, None, None,
                                                                              "SHIPPED", None, None)],
        SCHEMAS["order_line"])
    got = ingest.current_lines_from(lines, df).collect()
    assert sorted((r["order_id"], r["line_status"], r["has_order"]) for r in got) == [
        (1, "SHIPPED", True), (2, "SHIPPED", True)]
