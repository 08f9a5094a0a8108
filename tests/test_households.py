"""Households and masked profiles."""

import datetime as dt
import hashlib
import hmac
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.plans.households import household_mailing_list, households_from, similar_addresses
from patronage.plans.masking import masked_profile_export, pseudonym, without_rare
from patronage.sources.ingest import current_contacts_from
from patronage.sources.tables import read_table

CONTACTS = "master_customer_id long, address_line1 string, zip_code string, record_updated_at timestamp_ntz"


def one_apart(a: str, b: str) -> bool:
    """At most one character inserted, removed or replaced."""
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and (a[same:] == b[same + 1 :] or (len(a) == len(b) and a[same + 1 :] == b[same + 1 :]))


def by_hand(rows):
    """Households of (customer, house number and rest, ZIP, time) by comparing everyone with everyone."""
    of = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                (house_a, rest_a), (house_b, rest_b) = a[1].split(" ", 1), b[1].split(" ", 1)
                if of[a[0]] < of[b[0]] and a[2] == b[2] and house_a == house_b and one_apart(rest_a, rest_b):
                    of[b[0]], changed = of[a[0]], True
    out = []
    for first in sorted(set(of.values())):
        members = sorted((r for r in rows if of[r[0]] == first), key=lambda r: r[0])
        to = max(members, key=lambda r: (r[3], -r[0]))
        out.append((first, [r[0] for r in members], to[0], to[1], to[2]))
    return out


def test_households_match_a_comparison_of_all(spark, tmp_path):
    draw, rows = random.Random(12), []
    for k in range(220):
        street = "".join(draw.choice("AB ") for _ in range(draw.randrange(4))).strip()
        street = " ".join(f"M{street}".split())
        rows.append((k, f"{draw.choice([1, 12])} {street}", draw.choice(["00501", "10001"]), dt.datetime(2026, 1, draw.randrange(1, 9))))
    written = [(k, f"  {a.lower().replace(' ', '   ')} ", z.lstrip("0") + draw.choice(["", "-1234"]), t) for k, a, z, t in rows]
    odd = [(900, None, "10001", rows[0][3]), (901, "1 Main St", "1000100", rows[0][3]), (902, "Main St", "10001", rows[0][3]), (903, "1 Main St", None, rows[0][3])]
    found = households_from(spark.createDataFrame(written + odd, CONTACTS), f"file://{tmp_path}/run").collect()
    assert sorted(map(tuple, found)) == by_hand(rows)
    assert households_from(spark.createDataFrame([], CONTACTS), f"file://{tmp_path}/none").count() == 0


def test_shortened_addresses_are_not_gathered_in_one_place(spark, tmp_path):
    spark.createDataFrame([("10001 1", "MAIN ST", 1), ("10001 1", "MAIN S", 2)], "block string, text string, node long").write.parquet(f"file://{tmp_path}/addresses")
    links = similar_addresses(spark.read.parquet(f"file://{tmp_path}/addresses"))
    assert {tuple(sorted(r)) for r in links.collect()} == {(1, 2)}
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_every_customer_with_an_address_is_in_one_household(spark, table_set, request):
    base = request.getfixturevalue(table_set)
    contacts = current_contacts_from(read_table(spark, base, "customer_contact"))
    found = household_mailing_list(spark, base).collect()
    members = [c for r in found for c in r.customer_ids]
    known = {r.master_customer_id: r for r in contacts.collect()}
    assert len(members) == len(set(members)) and all(r.household_id == r.customer_ids[0] and r.addressee_id in r.customer_ids for r in found)
    rows = [(c, " ".join(known[c].address_line1.upper().split()), known[c].zip_code.strip().split("-")[0].zfill(5), known[c].record_updated_at) for c in members]
    assert sorted(map(tuple, found)) == by_hand(rows)


def test_pseudonyms_depend_on_the_key(spark):
    row = spark.range(7, 8).select(pseudonym(F.col("id"), b"made-up key"), pseudonym(F.col("id"), b"another " * 20)).first()
    assert list(row) == [hmac.new(key, b"7", hashlib.sha256).hexdigest() for key in (b"made-up key", b"another " * 20)]


def test_rare_combinations_are_emptied_step_by_step(spark, tmp_path):
    rows = [("1", "NY")] * 5 + [("2", "NY")] * 2 + [("3", "NY")] * 2 + [("4", "VT")] * 2 + [(None, "ME")] * 4
    found = without_rare(spark.createDataFrame(rows, "zip string, state string"), ("zip", "state"), 4, f"file://{tmp_path}/run")
    # two from Vermont alike are too few in the end
    assert Counter(map(tuple, found.collect())) == {("1", "NY"): 5, (None, "NY"): 4, (None, "ME"): 4}


def test_masked_profiles(spark, sf001):
    first, again, other = (masked_profile_export(spark, sf001, key).toPandas() for key in (b"made-up key", b"made-up key", None))
    assert first.groupby(["zip3", "state", "cust_type"], dropna=False).size().min() >= 10
    total = read_table(spark, sf001, "customer_profile").count()
    assert total - 10 < len(first) <= total and first.customer.is_unique
    assert set(first.customer) == set(again.customer) and not set(first.customer) & set(other.customer)
