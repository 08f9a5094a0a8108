"""Streaming jobs: final state equals the batch result, across restarts and replays.

The input is the web/order/e-mail tables of one table set, split by arrival
time into several files that are made available one at a time.
"""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage import reference_sql
from patronage.sources.tables import read_table
from patronage.streaming import cart_recovery, email_campaign, order_rfm, web_signals
from patronage.streaming.changelog import fold, live_folders, read_current, write_changes
from tests.compare import compare, duck_connection

PARTS = 3


def _split(spark, base, table, order_col, out_dir, parts=PARTS):
    """Write ``table`` as ``parts`` files in arrival order; returns their folders."""
    df = read_table(spark, base, table)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{out_dir}/_arrivals/{table}_{i}.parquet"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _release(path, base_dir, name):
    shutil.copytree(path, f"{base_dir}/{name}")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="patronage-stream-")


def test_web_stream_resumes_and_ignores_replays(spark, sf001, scratch):
    parts = _split(spark, sf001, "web_event", "ingested_at", scratch)
    stream_dir, table, work = f"{scratch}/in", f"{scratch}/table", f"{scratch}/work"
    _release(parts[0], stream_dir, "web_event_1.parquet")
    web_signals.run_web_signals(spark, stream_dir, table, work)
    first = web_signals.current_web_signals(spark, table).count()
    assert first > 0
    # a restart with no new input changes nothing
    web_signals.run_web_signals(spark, stream_dir, table, work)
    assert web_signals.current_web_signals(spark, table).count() == first
    for i, path in enumerate(parts[1:], start=2):
        _release(path, stream_dir, f"web_event_{i}.parquet")
        web_signals.run_web_signals(spark, stream_dir, table, work)
    # the first file delivered a second time (a replayed export)
    _release(parts[0], stream_dir, "web_event_9_replay.parquet")
    web_signals.run_web_signals(spark, stream_dir, table, work)
    con = duck_connection(sf001)
    problems = compare(web_signals.current_web_signals(spark, table), con, reference_sql.load("web_signals"))
    assert not problems, "\n".join(problems)


def test_abandoned_carts_follow_late_purchases_and_restarts(spark, sf001, scratch):
    parts = _split(spark, sf001, "web_event", "ingested_at", scratch)
    for i, path in enumerate([*parts, parts[0]], start=1):  # the first file comes a second time at the end
        _release(path, f"{scratch}/in", f"web_event_{i}.parquet")
        carts = cart_recovery.run_cart_recovery(spark, f"{scratch}/in", f"{scratch}/work")
    problems = compare(carts, duck_connection(sf001), reference_sql.load("abandoned_carts"))
    assert not problems, "\n".join(problems)


def test_order_stream_applies_new_versions_across_restarts(spark, sf001, scratch):
    parts = _split(spark, sf001, "order_header", "loaded_at", scratch)
    stream_dir = f"{scratch}/in"
    tables = (f"{scratch}/cells", f"{scratch}/features", f"{scratch}/work")
    for i, path in enumerate(parts, start=1):
        _release(path, stream_dir, f"order_header_{i}.parquet")
        order_rfm.run_order_rfm(spark, stream_dir, *tables)
    _release(parts[1], stream_dir, "order_header_9_replay.parquet")
    order_rfm.run_order_rfm(spark, stream_dir, *tables)
    con = duck_connection(sf001)
    problems = compare(order_rfm.current_order_features(spark, tables[1]), con, reference_sql.load("rfm_features"))
    assert not problems, "\n".join(problems)


def test_email_stream_counts_once_across_restarts(spark, sf001, scratch):
    parts = _split(spark, sf001, "email_event", "event_ts", scratch)
    stream_dir, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint"
    for i, path in enumerate(parts, start=1):
        _release(path, stream_dir, f"email_event_{i}.parquet")
        email_campaign.run_email_campaigns(spark, stream_dir, table, checkpoint)
    _release(parts[0], stream_dir, "email_event_9_replay.parquet")
    email_campaign.run_email_campaigns(spark, stream_dir, table, checkpoint)
    con = duck_connection(sf001)
    problems = compare(email_campaign.current_campaign_counts(spark, table), con,
                       reference_sql.load("campaign_engagement"))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("job,sql_name", [
    (web_signals.web_event_stream_signals, "web_signals"),
    (order_rfm.order_stream_rfm_refresh, "rfm_features"),
    (email_campaign.email_event_stream_engagement, "campaign_engagement"),
])
def test_single_pass_matches_batch(spark, odd, job, sql_name):
    problems = compare(job(spark, odd), duck_connection(odd), reference_sql.load(sql_name))
    assert not problems, "\n".join(problems)


def test_web_stream_runs_continuously(spark, sf001, scratch):
    parts = _split(spark, sf001, "web_event", "ingested_at", scratch)
    stream_dir, table, work = f"{scratch}/in", f"{scratch}/table", f"{scratch}/work"
    _release(parts[0], stream_dir, "web_event_1.parquet")
    queries = web_signals.run_web_signals(spark, stream_dir, table, work, interval="1 second")
    try:
        assert len(queries) == 2
        for path_index, path in enumerate(parts[1:], start=2):
            _release(path, stream_dir, f"web_event_{path_index}.parquet")
        for _ in range(2):
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    problems = compare(web_signals.current_web_signals(spark, table), duck_connection(sf001),
                       reference_sql.load("web_signals"))
    assert not problems, "\n".join(problems)


def test_order_stream_reads_no_more_with_every_batch(spark, sf001, scratch):
    stream_dir, tables = f"{scratch}/in", (f"{scratch}/cells", f"{scratch}/features", f"{scratch}/work")
    read = []
    for i, path in enumerate(_split(spark, sf001, "order_header", "loaded_at", scratch, parts=7), start=1):
        _release(path, stream_dir, f"order_header_{i}.parquet")
        order_rfm.run_order_rfm(spark, stream_dir, *tables, snapshot_every=3)
        read.append([sum(map(len, live_folders(spark, t).values())) for t in tables[:2]])
    assert len(os.listdir(tables[0])) >= 7
    assert max(map(max, read)) <= 3
    problems = compare(order_rfm.current_order_features(spark, tables[1]), duck_connection(sf001),
                       reference_sql.load("rfm_features"))
    assert not problems, "\n".join(problems)


def test_snapshot_keeps_the_latest_row_of_every_key(spark, scratch):
    table, schema = f"{scratch}/table", StructType.fromDDL("key long, value string")
    assert read_current(spark, table, ["key"], schema).count() == 0
    for batch, rows in enumerate([[(1, "a"), (2, "a")], [(2, "b")], [(3, "c"), (1, None)], [(2, "d")]]):
        write_changes(spark.createDataFrame(rows, schema), table, batch)
        fold(spark, table, ["key"], schema, batch, every=2)
    assert sorted(map(tuple, read_current(spark, table, ["key"], schema).collect())) == [(1, None), (2, "d"), (3, "c")]
    # a replayed batch changes nothing
    assert not write_changes(spark.createDataFrame([(2, "x")], schema), table, 3)
    assert [len(f) for f in live_folders(spark, table).values()] == [1]
