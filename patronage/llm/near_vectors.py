"""Near-duplicate embeddings by an exact cosine join in tiles.

Vectors are dealt into parts by a hash, and every two parts meet in one tile, so a
vector is copied once per part and no tile depends on how the vectors lie.  Unit
vectors of cosine c are at squared distance 2 - 2c, and never closer than a few of
their coordinates are.  So within a tile a matrix product over some coordinates of a
random basis rules out nearly all pairs, and what passes is compared in full.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.components import connected_components
from patronage.operators.stored import stored
from patronage.session import run_folder

LEAST_PARTS = 6  # so that a few vectors also keep several tasks busy
BLOCK = 512  # vectors compared at a time with as many others


@functools.lru_cache(8)
def leading_basis(size: int) -> np.ndarray:
    """Some vectors of a random orthogonal basis, which spread any structure evenly; the same ones for every task."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, -(-size * 3 // 8))))[0]


def unit(embeddings: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors."""
    embeddings = embeddings.combine_chunks() if isinstance(embeddings, pa.ChunkedArray) else embeddings
    x = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(embeddings), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give connected nodes the smallest label among them; ``label`` maps each node to one of its group."""
    while len(a):
        least = np.minimum(label[a], label[b])
        if (label[a] == label[b]).all():
            return
        for end in (label[a], label[b]):
            np.minimum.at(label, end, least)
        while (label[label] != label).any():
            label[:] = label[label]


def near_pairs(x: np.ndarray, mine: np.ndarray, others: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the unit vectors ``x``, of ``mine`` and of ``others``, with a cosine of at least ``cosine``.

    If both are the same rows, each pair comes once and none with itself.
    """
    within = mine is others
    some = x @ leading_basis(x.shape[1])
    half, one = (some * some).sum(1, keepdims=True) / 2, np.ones((len(x), 1))
    # their product is half the squared distance in the leading coordinates, negated
    left, right = (np.concatenate(c, 1).astype(np.float32) for c in ((some, -half, one), (some, one, -half)))
    left, right = left[mine], right[others].T.copy()
    bound = np.float32(cosine - 1 - 1e-5)  # with room for rounding
    for a in range(0, len(mine), BLOCK):
        for b in range(a if within else 0, len(others), BLOCK):
            h, o = mine[a : a + BLOCK], others[b : b + BLOCK]
            close = left[a : a + BLOCK] @ right[:, b : b + BLOCK] >= bound
            many = np.count_nonzero(close) > close.size // 50
            i, j = np.nonzero(x[h] @ x[o].T >= cosine) if many else np.divmod(np.flatnonzero(close), len(o))
            if within and a == b:
                i, j = i[i < j], j[i < j]
            i, j = h[i], o[j]
            if not many:
                kept = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
                i, j = i[kept], j[kept]
            if len(i):
                yield i, j


def in_tiles(distinct: DataFrame, tile: int) -> DataFrame:
    """Deal ``distinct`` (embedding, first, copies) into tiles (size, a, b) of the parts a and b; each row is in one tile for every part."""
    sized = distinct.withColumn("size", F.size("embedding"))
    sides = F.ceil(F.count("*") * F.greatest("size", F.lit(64)) / (64 * tile))
    parts = sized.groupBy("size").agg(F.greatest(sides, F.lit(LEAST_PARTS)).cast("int").alias("parts"))
    dealt = sized.join(F.broadcast(parts), "size").withColumn("part", F.expr("cast(pmod(xxhash64(first), parts) as int)"))
    return dealt.withColumn("meets", F.explode(F.expr("sequence(0, parts - 1)"))).select(
        "size", F.least("part", "meets").alias("a"), F.greatest("part", "meets").alias("b"), "part", "first", "copies", "embedding")


def near_vectors(vectors: DataFrame, cosine: float = 0.95, tile: int = 65536) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding) whose cosine is at least ``cosine``, in double precision.

    Returns a row per row of ``vectors``: vec_id, n_links (rows linked directly),
    component_id (the smallest vec_id reachable by links) and kept (whether that is
    its own).  A vector that is null, zero or holds a null or non-finite component
    links with nothing, and so do vectors of different length.  Equal vectors are
    compared once.  A tile has about ``tile`` vectors a side, fewer if they have more
    than 64 dimensions.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "near_vectors")
    clean = ("vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
             " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.expr(clean))
    distinct = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), folder, "distinct")

    def check(table: pa.Table) -> pa.Table:
        x, ids, copies = unit(table.column("embedding")), table.column("first").to_numpy(), table.column("copies").to_numpy()
        part, a, b = table.column("part").to_numpy(), table.column("a")[0].as_py(), table.column("b")[0].as_py()
        mine = np.flatnonzero(part == a)
        links, label, found = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for i, j in near_pairs(x, mine, mine if a == b else np.flatnonzero(part == b), cosine):
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            found.append(np.stack([i, j]))
            if len(i) > 100_000 or len(found) > 500:
                join_labels(label, *np.concatenate(found, 1))
                found = []
        if found:
            join_labels(label, *np.concatenate(found, 1))
        some = links > 0
        return pa.table([ids[some], links[some], ids[label[some]]], ["first", "links", "to"])

    found = in_tiles(distinct, tile).groupBy("size", "a", "b").applyInArrow(check, "first long, links long, to long")
    found = stored(found, folder, "links")
    groups = connected_components(found.select("first", "to"), f"{folder}/components").withColumnsRenamed({"node": "first"})
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    by_vector = distinct.select("embedding", "first", "copies").join(links, "first", "left").join(groups, "first", "left")
    by_vector = by_vector.select(F.col("embedding").alias("_of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                                 F.coalesce("component", "first").alias("_component"))
    result = vectors.select(F.col("vec_id").cast("long"), F.when(F.expr(clean), F.col("embedding")).alias("_own"))
    result = result.join(by_vector, F.col("_own") == F.col("_of"), "left")
    component = F.coalesce("_component", "vec_id")
    return result.select("vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all embeddings: cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
