"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their sets of shingles (runs of five words) are similar
enough.  The join is exact and works on prefixes: with all shingles ordered from
rare to frequent, two similar sets share one of their first few.

1. Shingle hashes are dealt into buckets and counted there.  Only shingles that
   occur in two documents or more go back to their documents, packed by source,
   so a document whose prefix is all its own is done at this point.
2. Documents that share a prefix shingle are candidates of one another.  Chains
   of candidates are mostly small; each is checked in one place with length,
   positional and suffix filters and then the full sets.  A large chain is cut up
   by its prefix shingles, or into tiles where that moves less.  Pairs already
   connected need no check, so a large group of copies costs about one check per
   document.

What is shuffled for a gigabyte of text hardly depends on the size of the corpus:
sources and buckets grow together with its square root, which keeps the rows
between them filled (see ``bucket_bytes``).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.words import NON_SPACE, Words, find_words, mix, small_batches
from patronage.operators.components import connected_components
from patronage.operators.stored import stored
from patronage.session import run_folder

PACKED = "bucket long, source long, high binary, low binary, doc binary, times binary"
SETS = "doc_id long, n_shingles long, ranks binary, prefix array<long>, content long"
MANY = 0xFFFF  # instead of a document's number: several documents of the source hold the shingle
WORD = 6  # about the bytes of text for each shingle
FILLED = 16  # shingles in a row from a source to a bucket, at least: they outweigh the row's own bytes


def shingle_sets(words: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, joined, and the size of each set.

    A text of fewer than ``n`` words has one shingle, all its words; one without words has none.
    """
    hashes, sets = words.hashes(), []
    weights = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    joined = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        joined += hashes[k : len(hashes) - n + 1 + k] * weights[k]
    joined = mix(joined)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= n:
            sets.append(np.unique(joined[a : b - n + 1]))
        elif b > a:
            sets.append(mix((hashes[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.array([len(s) for s in sets], np.int64)


def prefix_length(size, percent: int):
    """How many of a set's first shingles any similar set must meet."""
    return size - -(-percent * size // 100) + 1


def bucket_bytes(corpus_bytes: int, least: int) -> int:
    """The text that one bucket of shingles stands for; a source is half as large.

    A source sends a row to every bucket.  With a fixed size the rows would grow with
    the square of the corpus and end up holding one shingle each, so that beyond
    a few terabytes the size grows too: at 100 TB a bucket stands for about 140 MB.
    """
    return max(least, math.isqrt(2 * WORD * FILLED * corpus_bytes))


def sources(batches, n: int, source_bytes: int):
    """Runs of documents with about ``source_bytes`` of text: doc_id column, joined shingle sets, size of each set."""
    held, n_docs, n_shingles = [], 0, 0

    def joined():
        ids, hashes, sizes = zip(*held)
        return pa.chunked_array(ids).combine_chunks(), np.concatenate(hashes), np.concatenate(sizes)

    for batch in small_batches(batches, "text", min(source_bytes, 4 << 20)):
        for at in range(0, batch.num_rows, MANY):
            part = batch.slice(at, MANY)
            hashes, sizes = shingle_sets(find_words(part.column("text"), NON_SPACE), n)
            if held and (n_docs + len(sizes) > MANY or (n_shingles + len(hashes)) * WORD > source_bytes):
                yield joined()
                held, n_docs, n_shingles = [], 0, 0
            held.append((part.column("doc_id"), hashes, sizes))
            n_docs, n_shingles = n_docs + len(sizes), n_shingles + len(hashes)
    if held:
        yield joined()


def pack_shingles(docs: DataFrame, n: int, n_buckets: int, source_bytes: int) -> DataFrame:
    """Each source's shingles by bucket, 8 bytes apiece; a row with a negative bucket lists the source's documents."""

    def work(batches):
        task = TaskContext.get().partitionId()
        for number, (doc_id, hashes, sizes) in enumerate(sources(batches, n, source_bytes)):
            source = (task << 32) + number
            doc = np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(hashes)
            hashes, doc = hashes[order], doc[order]
            first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
            times = np.diff(np.r_[first, len(hashes)])
            several = np.repeat(times > 1, times)
            ids = doc_id.fill_null(0).to_numpy(zero_copy_only=False)
            rows = [(-1 - source, source, np.stack([ids, sizes]).tobytes(), (hashes[several] >> np.uint64(16)).tobytes(), doc[several].astype("<u2").tobytes(), doc_id.is_valid().to_numpy(zero_copy_only=False).tobytes())]
            key, doc = hashes[first], np.where(times > 1, MANY, doc[first]).astype("<u2")
            bucket = (key & np.uint64(0xFFFFFFFF)) % np.uint64(n_buckets)
            order = np.argsort(bucket, kind="stable")
            edge = np.flatnonzero(np.r_[True, bucket[order][1:] != bucket[order][:-1]][: len(order)])
            for a, b in zip(edge.tolist(), [*edge[1:].tolist(), len(order)]):
                these = order[a:b]
                often = times[these]
                rows.append((int(bucket[these[0]]), source, (key[these] >> np.uint64(32)).astype("<u4").tobytes(), (key[these] >> np.uint64(16)).astype("<u2").tobytes(), doc[these].tobytes(), often[often > 1].astype("<u2").tobytes()))
            kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["bucket", "source", "high", "low", "doc", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, PACKED)


def joined(table: pa.Table, name: str, kind) -> np.ndarray:
    """The values of all rows of a binary column."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def shared_shingles(table: pa.Table) -> pa.Table:
    """One bucket: keep the shingles of two documents or more, with a rank that puts rare ones first."""
    if table.column("bucket")[0].as_py() < 0:
        return table
    sizes = pc.binary_length(table.column("doc")).to_numpy() // 2
    key = joined(table, "high", "<u4").astype(np.uint64) << np.uint64(16) | joined(table, "low", "<u2")
    doc = joined(table, "doc", "<u2")
    times = np.ones(len(key), np.int64)
    times[doc == MANY] = joined(table, "times", "<u2")
    order = np.argsort(key)
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    total = np.add.reduceat(times[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    texts = np.empty_like(total)
    texts[order] = total
    rank = np.minimum(255, 8 * np.log2(texts)).astype(np.uint64) << np.uint64(56) | key << np.uint64(8)
    some = texts > 1
    rank, doc = rank[some], doc[some]
    end = np.r_[0, np.cumsum(some)][np.cumsum(sizes)]
    start = np.r_[0, end[:-1]]
    sent = np.flatnonzero(end > start)  # a source without shared shingles here gets no row
    cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(start[sent], end[sent])], pa.binary())
    none = pa.array([b""] * len(sent), pa.binary())
    return pa.table([*(table.column(c).take(sent) for c in ("bucket", "source")), cut(rank), none, cut(doc), none], table.schema)


def document_sets(percent: int):
    """One source: its documents with the ranks of their shared shingles and the part of the prefix that is shared."""

    def work(table: pa.Table) -> pa.Table:
        (head,) = table.filter(pc.less(table.column("bucket"), 0)).to_pylist()
        table = table.filter(pc.greater_equal(table.column("bucket"), 0))
        ids, sizes = np.frombuffer(head["high"], np.int64).reshape(2, -1)
        rank, doc = joined(table, "high", np.uint64), joined(table, "doc", "<u2")
        # shingles of several documents of this source are listed in its own row
        several, key = rank[doc == MANY], np.frombuffer(head["low"], np.uint64)
        several = several[np.argsort(several << np.uint64(8))]
        again = several[np.searchsorted(several << np.uint64(8), key << np.uint64(16))] if len(key) else several[:0]
        rank = np.concatenate([rank[doc != MANY], again])
        doc = np.concatenate([doc[doc != MANY], np.frombuffer(head["doc"], "<u2")])
        order = np.lexsort((rank, doc))
        rank, first = rank[order], np.searchsorted(doc[order], np.arange(len(ids) + 1))
        valid, out = np.frombuffer(head["times"], bool), []
        for k, (doc_id, size) in enumerate(zip(ids.tolist(), sizes.tolist())):
            ranks = rank[first[k] : first[k + 1]]
            prefix = prefix_length(size, percent) - (size - len(ranks))
            if not valid[k] or not size or prefix <= 0:
                out.append((doc_id if valid[k] else None, size, None, None, None))
                continue
            content = int(mix(ranks).sum().astype(np.int64)) if len(ranks) == size else None
            out.append((doc_id, size, ranks.tobytes(), ranks[:prefix].astype(np.int64), content))
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["doc_id", "n_shingles", "ranks", "prefix", "content"])

    return work


def linked(ids: list[int], sizes: list[int], ranks: list[np.ndarray], part: list[int], percent: int) -> list[tuple[int, int]]:
    """Enough of the links between sets to connect all that are connected.

    ``ranks`` are the shared shingles of each set in ascending order, ``sizes``
    count all.  Where ``part`` has two values, only pairs across them are checked.
    """
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    across, found = len(set(part)) > 1, []
    # shingle -> connected group -> (set, place in its order) of sets with the shingle in their prefix
    index: dict[int, dict[int, list[tuple[int, int]]]] = {}
    for x in sorted(range(len(ids)), key=lambda k: (sizes[k], ids[k])):
        size, own = sizes[x], sizes[x] - len(ranks[x])
        prefix, tried = ranks[x][: prefix_length(size, percent) - own].tolist(), set()
        for at, shingle in enumerate(prefix, own):
            groups = index.get(shingle)
            if groups is None:
                continue
            for group in list(groups):
                if root(group) != group:
                    groups.setdefault(root(group), []).extend(groups.pop(group))
            for group, members in list(groups.items()):
                for y, place in members:
                    if root(group) == root(x):
                        break
                    if y in tried or across and part[x] == part[y]:
                        continue
                    tried.add(y)
                    need = -(-percent * (size + sizes[y]) // (100 + percent))
                    if 100 * sizes[y] < percent * size or 1 + min(size - at, sizes[y] - place) - 1 < need:
                        continue
                    if overlap_bound(ranks[x], ranks[y]) >= need and len(np.intersect1d(ranks[x], ranks[y], assume_unique=True)) >= need:
                        parent[root(x)] = root(y)
                        found.append((ids[x], ids[y]))
        for at, shingle in enumerate(prefix, own):
            index.setdefault(shingle, {}).setdefault(root(x), []).append((x, at))
    return found


def overlap_bound(x: np.ndarray, y: np.ndarray, cuts: int = 8) -> int:
    """At most this many values are common: the smaller count in each of a few ranges, summed."""
    at = np.arange(1, cuts) * len(x) // cuts
    other = np.searchsorted(y, x[at])
    return int(np.minimum(np.diff(np.r_[0, at, len(x)]), np.diff(np.r_[0, other, len(y)])).sum())


def cut_large_groups(members: DataFrame, prefixes: DataFrame, most: int) -> DataFrame:
    """Replace groups of over ``most`` shingles by the sharers of each prefix shingle, where that moves fewer shingles.

    ``members`` are (doc_id, _group, n_shingles), ``prefixes`` (doc_id, _shingle).  Two
    similar sets share a prefix shingle, so they still meet.  Tiles of a group hold
    each of its sets as often as the group has parts; sharers of a shingle that are
    too many for one place are tiled in turn.
    """
    parts = lambda shingles: F.ceil(F.col(shingles) / most)
    large = members.groupBy("_group").agg(F.sum("n_shingles").alias("_size")).where(F.col("_size") > most)
    held = members.join(large, "_group").join(prefixes, "doc_id")
    sharers = held.groupBy("_group", "_size", "_shingle").agg(F.sum("n_shingles").alias("_shared"), F.count("*").alias("_sets"))
    moved = F.sum(F.when(F.col("_sets") > 1, F.col("_shared") * parts("_shared")).otherwise(0))
    cut = sharers.groupBy("_group", "_size").agg(moved.alias("_moved")).where(F.col("_moved") < F.col("_size") * parts("_size"))
    several = sharers.where("_sets > 1").join(cut.select("_group"), "_group", "left_semi").select("_group", "_shingle")
    by_shingle = held.join(several, ["_group", "_shingle"]).select("doc_id", F.col("_shingle").alias("_group"), "n_shingles")
    return members.join(cut, "_group", "left_anti").select("doc_id", "_group", "n_shingles").union(by_shingle)


def tiled(members: DataFrame, most: int) -> DataFrame:
    """Where each set is checked: small groups share a tile, a large one has a tile for every two of its parts."""
    weight = members.groupBy("_group").agg(F.sum("n_shingles").alias("_weight"))
    n_tiles = -(-(weight.agg(F.sum("_weight")).first()[0] or 0) // most) or 1
    parts = weight.select("_group", F.ceil(F.col("_weight") / most).cast("int").alias("_parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("_parts")).cast("int")
    placed = members.join(parts, "_group").withColumn("part", part)
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    alone = F.col("_parts") == 1
    return placed.select(
        "doc_id", "part",
        F.when(alone, F.pmod(F.xxhash64("_group"), F.lit(n_tiles))).otherwise(F.col("_group")).alias("_tile"),
        F.when(alone, -1).otherwise(F.least("part", "_other")).alias("_a"),
        F.when(alone, -1).otherwise(F.greatest("part", "_other")).alias("_b"))


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, group_bytes: int = 8 << 20) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links of at least ``percent`` % Jaccard similarity.

    Returns a row per row of ``docs``: doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links.  Documents without words, and rows without
    doc_id, link with nothing; rows with the same doc_id count as one document.
    Other columns are left out.  ``group_bytes`` sets how much text one group of
    shingles stands for, up to some terabytes in all, and so the memory of a task.
    """
    folder = run_folder(docs.sparkSession, "near_duplicates")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket = bucket_bytes(size, group_bytes)
    packed = pack_shingles(docs, words, n_buckets=-(-size // bucket) or 1, source_bytes=bucket // 2)
    counted = packed.groupBy("bucket").applyInArrow(shared_shingles, PACKED)
    sets = stored(counted.groupBy("source").applyInArrow(document_sets(percent), SETS), folder, "sets")

    # documents with equal sets are one from here on
    some = sets.where("prefix is not null")
    same = some.where("content is not null").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("_first"))
    copies = some.select("doc_id", "content", "n_shingles").join(same, ["content", "n_shingles"]).where("doc_id != _first")
    copies = stored(copies.select("doc_id", "_first"), folder, "copies")
    keyed = some.select("doc_id", F.explode("prefix").alias("_shingle")).join(copies, "doc_id", "left_anti")
    leaders = keyed.groupBy("_shingle").agg(F.min("doc_id").alias("_leader"), F.max("doc_id").alias("_last")).where("_leader != _last")
    candidates = keyed.join(leaders, "_shingle").where("doc_id != _leader").select("doc_id", "_leader")
    chains = stored(connected_components(candidates, f"{folder}/candidates"), folder, "chains")

    most = group_bytes // 2  # shingles in a tile
    members = chains.join(some.select(F.col("doc_id").alias("node"), "n_shingles"), "node").select(
        F.col("node").alias("doc_id"), F.col("component").alias("_group"), "n_shingles")
    largest = members.groupBy("_group").agg(F.sum("n_shingles").alias("_size")).agg(F.max("_size")).first()[0] or 0
    if largest > most:
        members = stored(cut_large_groups(members, keyed, most), folder, "members")
    placed = tiled(members, most)
    if largest > most:
        placed = placed.distinct()  # sharers of several shingles may meet in one tile

    def check(table: pa.Table) -> pa.Table:
        ranks = [np.frombuffer(r, np.uint64) for r in table.column("ranks").to_pylist()]
        found = linked(*(table.column(c).to_pylist() for c in ("doc_id", "n_shingles")), ranks, table.column("part").to_pylist() if table.column("_a")[0].as_py() >= 0 else [0] * len(ranks), percent)
        ends = list(zip(*found)) or [(), ()]
        return pa.table([pa.array(e, pa.int64()) for e in ends], ["doc_id", "_first"])

    tiles = placed.join(some.select("doc_id", "n_shingles", "ranks"), "doc_id").groupBy("_tile", "_a", "_b")
    links = tiles.applyInArrow(check, "doc_id long, _first long").union(copies)
    groups = connected_components(links, f"{folder}/links").withColumnsRenamed({"node": "doc_id", "component": "_found"})
    return sets.join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("_found", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
