"""Documents in shards of nearly equal size."""

import itertools
import random

from patronage.llm.sharding import difference, write_shards


def spread(sizes, shard_of, shards):
    held = [0] * shards
    for size, shard in zip(sizes, shard_of):
        held[shard] += size
    return max(held) - min(held)


def test_differencing_is_close_to_the_best_split():
    draw, worse = random.Random(3), 0
    for _ in range(60):
        sizes = [draw.randrange(1, 60) for _ in range(draw.randrange(1, 8))]
        best = min(spread(sizes, s, 3) for s in itertools.product(range(3), repeat=len(sizes)))
        worse += spread(sizes, difference(sizes, 3), 3) - best
    assert worse / 60 < 6
    many = [draw.randrange(1, 10_000) for _ in range(3000)]
    assert spread(many, difference(many, 24), 24) <= 2


def test_a_size_above_an_even_share_stands_alone():
    shard_of = difference([1000, 10, 10, 10, 10, 10, 10], 4)
    assert shard_of.count(shard_of[0]) == 1 and spread([10] * 6, [s for s in shard_of[1:]], 4) == 20
    assert difference([], 3) == [] and difference([5, 7], 1) == [0, 0]


def test_written_shards(spark, tmp_path):
    draw = random.Random(5)
    texts = [None, "", "é" * 40, "long " * 50_000] + ["x" * draw.randrange(400) for _ in range(300)] + ["copy"] * 900
    rows = [(k % 1200, t, "kept", 7) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies string, shard int").repartition(5)
    found = write_shards(docs, f"file://{tmp_path}/out", 4).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((r[0], r[1] or "") for r in rows)
    assert {r.copies for r in found} == {"kept"}
    assert len({(r.text, r.shard) for r in found}) == len({t for t in texts})  # copies share a shard
    held = {}
    for r in found:
        held.setdefault(r.shard, []).append(r)
    for shard in held.values():
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
    bytes_in = sorted(sum(len((r.text or "").encode()) + 8 for r in shard) for shard in held.values())
    assert bytes_in[-1] > 240_000 and bytes_in[2] - bytes_in[0] <= 8  # the long text stands alone


def test_no_documents(spark, tmp_path):
    assert write_shards(spark.createDataFrame([], "doc_id long, text string"), f"file://{tmp_path}/out").count() == 0
