"""Identity clusters, the value backtest and the feature refresh against plain statements of their rules."""

import math
from collections import Counter, defaultdict

import pytest

from patronage.plans import backtest, identity, refresh
from patronage.plans.contacts import shared_values_from
from patronage.session import run_folder
from patronage.sources.ingest import current_contacts_from
from patronage.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_identity_clusters_match_a_search_over_all_links(spark, base):
    holders, customers = defaultdict(set), set()
    for r in shared_values_from(current_contacts_from(read_table(spark, base, "customer_contact"))).collect():
        if r.master_customer_id is not None:
            customers.add(r.master_customer_id)
            if r.value is not None and r.kind != "address":
                holders[r.kind, r.value].add(r.master_customer_id)
    near = defaultdict(set)
    for group in holders.values():
        if len(group) <= 10:
            for c in group:
                near[c] |= group
    cluster = {}
    for start in sorted(customers):
        waiting = [start]
        while waiting:
            c = waiting.pop()
            if c not in cluster:
                cluster[c] = start
                waiting += near[c]
    size = Counter(cluster.values())
    got = sorted(tuple(r) for r in identity.customer_identity_clusters(spark, base).collect())
    assert got == sorted((c, first, size[first]) for c, first in cluster.items())


def test_long_chain_is_one_cluster_and_shared_desk_links_nobody(spark):
    # made-up contacts: 1-2 share an e-mail, 2-3 a phone, 3-4 a reward number; 11 more share one desk address
    rows = [(1, "a@x.com", None, None), (2, " A@X.COM ", "2125550100", None), (3, "c@x.com", "1-212-555-0100", "123456789012"),
            (4, None, "5", "123456789012")] + [(i, "desk@x.com", "", None) for i in range(20, 31)]
    contacts = spark.createDataFrame(
        rows, "master_customer_id long, email_address string, phone_number string, reward_number string"
    ).selectExpr("*", "'1 Main St' AS address_line1")
    got = {tuple(r) for r in identity.identity_clusters_from(contacts, run_folder(spark, "clusters")).collect()}
    assert got == {(i, 1, 4) for i in range(1, 5)} | {(i, i, 1) for i in range(20, 31)}


def test_backtest_totals_and_top_tenth(spark, sf001):
    buyers = backtest.predicted_and_actual(read_table(spark, sf001, "order_header"), read_table(spark, sf001, "order_line"),
                                           backtest.DEFAULT_CUTOFF).collect()
    best = sorted(buyers, key=lambda r: (-r.predicted_value, r.master_customer_id))[: math.ceil(len(buyers) / 10)]
    actual = sum(r.actual_value for r in buyers)
    row = backtest.customer_value_backtest(spark, sf001).first()
    assert (row.buyers, row.predicted_value, row.actual_value) == (len(buyers), sum(r.predicted_value for r in buyers), actual)
    assert row.top_tenth_share == pytest.approx(float(sum(r.actual_value for r in best) / actual))
    assert row.top_tenth_share >= 0.4 and actual / 2 <= row.predicted_value <= 2 * actual


def test_refreshed_table_equals_a_full_rebuild(spark, base):
    folder, tables = run_folder(spark, "refresh"), refresh.feature_inputs(spark, base)
    since = refresh.DEFAULT_SINCE
    previous = refresh.build_features(refresh.arrived_before(tables, since), folder, "previous")
    _, once = refresh.refresh_features(previous, tables, since, f"{folder}/1")
    _, twice = refresh.refresh_features(once, tables, since, f"{folder}/2")
    rebuilt = Counter(map(tuple, refresh.build_features(tables, folder, "rebuilt").collect()))
    assert Counter(map(tuple, once.collect())) == rebuilt == Counter(map(tuple, twice.collect()))
