"""Tables in buckets: updates give the same rows and leave the large side where it is."""

import re
import uuid

import pytest

from patronage.operators.bucketed import with_rows_replaced
from patronage.plans import refresh


@pytest.fixture
def no_broadcast(spark):
    """Plan joins as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def steps_above_scan(df, table):
    """Names of the plan's steps from the scan of ``table`` up to the result."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    starts = [re.search(r"[A-Za-z]", line) for line in lines]
    (at,) = [i for i, line in enumerate(lines) if "FileScan" in line and table in line]
    depth, names = starts[at].start(), []
    for line, start in zip(reversed(lines[:at]), reversed(starts[:at])):
        if start and start.start() < depth:
            depth = start.start()
            names.append(line[depth:].split(" ")[0])
    return names


def test_rows_are_replaced_added_and_kept(spark):
    table = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, None, 3)], "id long, x string, y int")
    changed = spark.createDataFrame([(2, None, 5), (4, "d", None)], table.schema)
    got = {tuple(r) for r in with_rows_replaced(table, changed, "id").collect()}
    assert got == {(1, "a", 1), (2, None, 5), (3, None, 3), (4, "d", None)}
    assert {tuple(r) for r in with_rows_replaced(table, changed.limit(0), "id").collect()} == {tuple(r) for r in table.collect()}
