"""The purchase-and-dropout model, and the value predicted with it."""

import datetime as dt
import itertools

import numpy as np
import pytest

from patronage.plans.backtest import customer_value_backtest
from patronage.plans.cohorts import segment_migration, segments_as_of
from patronage.plans.features import DEFAULT_AS_OF
from patronage.sources.tables import read_table


def by_hand(model, bought):
    """Chance of a sequence of months (1: bought), by its definition: leave after some month, or never."""
    (a, b), (c, d) = model.buy, model.drop

    def sequence(yes, no):
        chance = 1.0
        for k in range(yes):
            chance *= (a + k) / (a + b + k)
        for k in range(no):
            chance *= (b + k) / (a + b + yes + k)
        return chance

    total, stayed = 0.0, 1.0
    for month in range(len(bought) + 1):
        if not any(bought[month:]):
            leaves = c / (c + d + month) if month < len(bought) else 1.0
            total += stayed * leaves * sequence(sum(bought[:month]), month - sum(bought[:month]))
        stayed *= (d + month) / (c + d + month)
    return total


def summary(bought):
    months = [k for k, b in enumerate(bought, 1) if b]
    return len(months), months[-1] if months else 0, len(bought)


@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1"])
def test_prediction_holds_for_a_year_not_used_for_fitting(spark, table_set):
    from tests.conftest import data_root

    row = customer_value_backtest(spark, f"{data_root()}/{table_set}", dt.date(2026, 1, 1)).first()
    assert 0.8 <= row.predicted_value / row.actual_value <= 1.25 and row.top_tenth_share >= 0.5


def test_everyone_with_orders_is_in_one_migration(spark, sf001):
    moves = segment_migration(spark, sf001).collect()
    tables = (read_table(spark, sf001, t) for t in ("order_header", "order_line"))
    now = segments_as_of(*tables, DEFAULT_AS_OF).groupBy("rfm_segment").count().collect()
    assert len({(m.from_segment, m.to_segment) for m in moves}) == len(moves)
    assert {r.rfm_segment: r["count"] for r in now} == {
        to: sum(m.customers for m in moves if m.to_segment == to) for to in {m.to_segment for m in moves}}
    assert all(m.value_before == 0 for m in moves if m.from_segment in ("New", "Non-Buyer"))
