"""Near-duplicate texts and embeddings against brute force."""

import random
import re

import numpy as np

from patronage.llm.near_text import FILLED, WORD, bucket_bytes, cut_large_groups, linked, near_duplicates
from patronage.llm.near_vectors import in_tiles, near_vectors


def smallest_reachable(nodes, links):
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(of[a], of[b])
            changed |= of[a] != of[b]
            of[a] = of[b] = least
    return of


def shingles(text, n=5):
    words = [w for w in re.split("[ \t-\r]+", (text or "").lower()) if w]
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def varied_texts():
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(3))
    passage = " ".join(word() for _ in range(30))
    texts = [None, "", " \n", "one", "One", "one two", "x " * 20000]
    for _ in range(25):
        base = [word() for _ in range(draw.randrange(6, 120))]
        for _ in range(draw.randrange(1, 6)):
            copy = list(base)
            for _ in range(draw.randrange(0, 4)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + draw.choice(["", " " + passage]))
    return texts + texts[-3:] + [passage] * 4


def test_text_groups_match_brute_force(spark):
    texts = varied_texts()
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, component_id int")
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(range(len(sets)), links)
    assert len(set(expected.values())) < len(texts) - 20
    for group_bytes in (16 << 20, 4000):  # the second splits buckets and chains
        found = near_duplicates(docs.repartition(3), group_bytes=group_bytes).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), expected[k]) for k in expected}


def test_rows_between_sources_and_buckets_stay_filled():
    for corpus in (10**9, 10**12, 10**14, 10**15):
        bucket = bucket_bytes(corpus, 8 << 20)
        assert bucket / 2 / WORD / (corpus / bucket) >= FILLED * 0.99
    assert bucket_bytes(10**9, 8 << 20) == 8 << 20 and bucket_bytes(10**14, 8 << 20) < 150e6


def chain_of_documents(n):
    """Each text shares nine tenths of its words with the next one only; links run from end to end."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefghijklm") for _ in range(6)) for _ in range(6 * n + 60)]
    return [" ".join(words[6 * k : 6 * k + 60]) for k in range(n)]


def test_one_chain_larger_than_a_tile(spark):
    texts = chain_of_documents(120) + chain_of_documents(1) * 3
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(range(len(sets)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for group_bytes in (4000, 400):  # the second makes tiles smaller than the sharers of one shingle
        found = near_duplicates(docs, group_bytes=group_bytes).collect()
        assert {r.doc_id: r.component_id for r in found} == expected


def test_large_groups_are_cut_where_that_moves_less(spark):
    members = [(k, 1, 10) for k in range(40)] + [(k, 100, 10) for k in range(100, 140)] + [(k, 200, 10) for k in range(200, 203)]
    # neighbours of the first group share one shingle each, all of the second share twenty, the third is small
    prefixes = [(k, -1 - k - d) for k in range(40) for d in (0, 1)] + [(k, -1000 - s) for k in range(100, 140) for s in range(20)]
    cut = cut_large_groups(spark.createDataFrame(members, "doc_id long, _group long, n_shingles long"),
                           spark.createDataFrame(prefixes, "doc_id long, _shingle long"), most=50)
    groups = {}
    for r in cut.collect():
        groups.setdefault(r._group, set()).add(r.doc_id)
    pairs = {-2 - k: {k, k + 1} for k in range(39)}
    assert groups == pairs | {100: set(range(100, 140)), 200: {200, 201, 202}}


def test_texts_without_rows_or_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, None), (3, 3), (4, 3)]


def test_connected_copies_are_checked_once():
    ranks = [np.arange(100, dtype=np.uint64) + np.uint64(k % 3) for k in range(300)]
    found = linked(list(range(300)), [100] * 300, ranks, [0] * 300, 80)
    assert len(found) == 299


def test_vector_groups_match_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = []
    for _ in range(40):
        base = draw.standard_normal(20)
        for _ in range(draw.integers(1, 6)):
            rows.append((base + draw.standard_normal(20) * draw.choice([0, 0.1, 0.25, 0.4])).astype(np.float32).tolist())
    rows += rows[-4:] + [(np.array(rows[0]) * 7).tolist()]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [float("inf")] * 20, [None] * 20, rows[0][:19]]
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    expected = smallest_reachable(range(len(x)), np.argwhere(near).tolist())
    vectors = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>")
    for tile in (16384, 20):
        found = {r.vec_id: r for r in near_vectors(vectors, tile=tile).collect()}
        assert len(found) == len(rows) + len(odd)
        for k in range(len(rows) + len(odd)):
            links, group = (int(near[k].sum()), expected[k]) if k < len(rows) else (0, k)
            assert (found[k].n_links, found[k].component_id, found[k].kept) == (links, group, group == k)
    assert near_vectors(vectors.limit(0)).count() == 0


def test_vectors_are_copied_once_per_part(spark):
    rows = [(k, 1, [float(k), 1.0]) for k in range(200)]
    found = in_tiles(spark.createDataFrame(rows, "first long, copies long, embedding array<float>"), tile=25).collect()
    assert len(found) == 8 * len(rows)
    tiles = {}
    for r in found:
        tiles.setdefault((r.a, r.b), set()).add(r["first"])
    together = np.zeros((200, 200), int)
    for (a, b), members in tiles.items():
        part = {r["first"]: r.part for r in found if (r.a, r.b) == (a, b)}
        for i in members:
            for j in members:
                together[i, j] += {part[i], part[j]} == {a, b}
    assert (together == 1).all()
