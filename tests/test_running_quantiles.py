"""Quantiles kept current from sketches: against exact ranks of the values that are left."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.operators.running_quantiles import merged_sketches, running_cutoffs, sketches_of, worn_out
from patronage.operators.stored import stored
from patronage.plans import features, score_refresh
from patronage.session import run_folder
from patronage.sources.ingest import current_orders_from
from patronage.sources.tables import read_table

PROBABILITIES = (0.2, 0.4, 0.6, 0.8)


def rank_errors(values, cuts):
    """How far each cut-off is from its exact rank, as a share of all values; ties count as one rank range."""
    values = np.sort(np.asarray(values, float))
    below, upto = np.searchsorted(values, cuts, "left") / len(values), np.searchsorted(values, cuts, "right") / len(values)
    return [max(0, low - p, p - high) for p, low, high in zip(PROBABILITIES, below, upto)]


def test_batches_of_changes_keep_cutoffs_right(spark):
    draw = np.random.default_rng(8)
    frame = lambda x: spark.createDataFrame([(float(v), float(v > 50)) for v in x], "x double, tied double")
    now = draw.lognormal(3, 1, 40_000)
    state = sketches_of(frame(now), ["x", "tied"])
    folder = run_folder(spark, "running_quantiles")
    for batch in range(3):  # the largest values leave, others come in
        order = np.argsort(now)
        gone, now = now[order[-5000:]], now[order[:-5000]]
        new = draw.normal(20 * batch, 1, 3000)
        state = stored(merged_sketches(state, sketches_of(frame(new), ["x", "tied"]), sketches_of(frame(gone), ["x", "tied"], True)),
                       folder, f"{batch}")
        now = np.r_[now, new]
    cuts = {r.measure: r.cuts for r in running_cutoffs(state, PROBABILITIES).collect()}
    assert max(rank_errors(now, cuts["x"])) <= 0.01 and max(rank_errors(now > 50, cuts["tied"])) <= 0.01
    assert not worn_out(state)
    assert worn_out(merged_sketches(state, sketches_of(frame(now[:15_000]), ["x", "tied"], True)))


def test_nothing_left_gives_no_cutoffs(spark):
    rows = spark.createDataFrame([(1.0,), (None,), (2.0,)], "x double")
    state = merged_sketches(sketches_of(rows, ["x"]), sketches_of(rows, ["x"], removed=True))
    assert running_cutoffs(state, PROBABILITIES).isEmpty()
    assert running_cutoffs(sketches_of(rows.limit(0), ["x"]), PROBABILITIES).isEmpty()


@pytest.mark.parametrize("since", [dt.datetime(2026, 12, 1), dt.datetime(2024, 1, 1)])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_changed_customers_are_scored_as_in_a_full_run(spark, tables, since, request):
    base, as_of = request.getfixturevalue(tables), features.DEFAULT_AS_OF
    orders = read_table(spark, base, "order_header")
    earlier = features.rfm_features_from(current_orders_from(orders.where(F.col("loaded_at") < F.lit(since).cast("timestamp_ntz"))))
    found, sketches = score_refresh.refresh_scores(
        earlier, score_refresh.score_sketches(earlier, as_of), orders, since, run_folder(spark, "scores"))
    everyone = features.rfm_features_from(current_orders_from(orders)).where("frequency > 0").toPandas().set_index("master_customer_id")
    cuts = {r.measure: r.cuts for r in running_cutoffs(sketches, PROBABILITIES).collect()}
    day = (as_of - dt.date(1970, 1, 1)).days
    for measure, values in (("since_purchase", everyone.recency - day), ("frequency", everyone.frequency), ("monetary", everyone.monetary)):
        assert max(rank_errors(values, cuts[measure])) <= 0.01, measure
    changed = orders.where(F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")).select("order_id").distinct()
    owners = {r[0] for r in orders.join(changed, "order_id").select("master_customer_id").distinct().collect()}
    rows = {r.master_customer_id: r for r in found.collect()}
    assert set(rows) == owners & set(everyone.index)
    for customer, row in rows.items():
        expected = everyone.loc[customer]
        assert (row.recency, row.frequency, row.monetary) == (expected.recency, expected.frequency, expected.monetary)
        assert row.m_score == 1 + sum(float(row.monetary) > c for c in cuts["monetary"])
        assert row.r_score == 5 - sum(row.recency - day > c for c in cuts["since_purchase"])
