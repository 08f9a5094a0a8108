"""Hard negatives for contrastive training, found with packed R-trees.

For an anchor and a positive (a near vector of the same label), hard negatives are
vectors of other labels that score somewhat lower than the positive.  Scores are
inner products.  Vectors are packed into tiles by sorting on one coordinate,
cutting, and sorting each slab on the next; inside a tile the same packing makes
an R-tree.  The smallest and largest coordinates in a box bound the inner product
of an anchor with everything inside, so a search opens the most promising box
first and skips boxes outside the wanted scores or below the worst result it holds.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.fixed_point import fixed_point
from patronage.operators.stored import stored
from patronage.session import run_folder

LEAF, FAN_OUT = 128, 16  # vectors in a leaf, boxes in a box
TOGETHER = 256  # queries searched at once
NO_ID = np.iinfo(np.int64).max


def packed(x: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Row numbers of ``x`` by sort-tile-recursive packing on the coordinates that vary most."""
    depth = max(1, int(np.ceil(np.log2(max(2, len(x) / leaf)))))
    by_spread = np.argsort(-x.var(0), kind="stable")[:depth]

    def tile(rows: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        leaves = -(-len(rows) // leaf)
        rows = rows[np.argsort(x[rows, coordinates[0]], kind="stable")]
        if leaves == 1 or len(coordinates) == 1:
            return rows
        slab = leaf * -(-leaves // int(np.ceil(leaves ** (1 / len(coordinates)))))
        return np.concatenate([tile(rows[at : at + slab], coordinates[1:]) for at in range(0, len(rows), slab)])

    return tile(np.arange(len(x)), by_spread)


class Tree:
    """An R-tree over vectors ``x`` of whole numbers; ``ids`` break ties of scores, ``rows`` tell vectors apart."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, leaf: int = LEAF):
        order = packed(x, leaf)
        self.x, self.ids, self.rows, self.labels, self.leaf = x[order], ids[order], rows[order], labels[order], leaf
        starts = np.arange(0, len(x), leaf)
        self.boxes = [(np.minimum.reduceat(self.x, starts), np.maximum.reduceat(self.x, starts))]
        while len(self.boxes[-1][0]) > 1:
            low, high = self.boxes[-1]
            starts = np.arange(0, len(low), FAN_OUT)
            self.boxes.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, queries: np.ndarray, rows: np.ndarray, labels: np.ndarray, same: bool, least: np.ndarray, most: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's first ``k`` vectors with a score from ``least`` to ``most``.

        They have the query's label, or with ``same`` false any other; ``rows`` are
        the queries' own numbers, which never count.  Higher scores come first,
        then smaller ids; missing ones score minus infinity.
        """
        above, below = np.maximum(queries, 0), np.minimum(queries, 0)
        scores, ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), NO_ID)
        waiting, number = [(0.0, 0, len(self.boxes), 0, np.arange(len(queries)), np.minimum(np.inf, most))], 0
        while waiting:
            _, _, level, box, who, bound = heapq.heappop(waiting)
            who = who[bound >= scores[who, -1]]  # the worst result may have risen since
            if not len(who):
                continue
            if not level:
                self._score(slice(box * self.leaf, (box + 1) * self.leaf), queries, rows, labels, same, least, most, who, scores, ids)
                continue
            low, high = self.boxes[level - 1]
            inside = slice(box * FAN_OUT, (box + 1) * FAN_OUT) if level < len(self.boxes) else slice(None)
            low, high = low[inside], high[inside]
            upper, lower = above[who] @ high.T + below[who] @ low.T, above[who] @ low.T + below[who] @ high.T
            open_to = (upper >= least[who, None]) & (lower <= most[who, None])
            upper = np.minimum(upper, most[who, None])
            open_to &= upper >= scores[who, -1:]
            for child in np.flatnonzero(open_to.any(0)):
                some, number = open_to[:, child], number + 1
                heapq.heappush(waiting, (-upper[some, child].max(), number, level - 1, inside.start and inside.start + child or child, who[some], upper[some, child]))
        return scores, ids

    def _score(self, leaf, queries, rows, labels, same, least, most, who, scores, ids) -> None:
        found = queries[who] @ self.x[leaf].T
        fits = (found >= np.maximum(least[who], scores[who, -1])[:, None]) & (found <= most[who, None])
        fits &= ((labels[who, None] == self.labels[leaf]) == same) & (rows[who, None] != self.rows[leaf])
        better = np.flatnonzero(fits.any(1))
        if len(better):
            who, fits = who[better], fits[better]
            all_scores = np.concatenate([scores[who], np.where(fits, found[better], -np.inf)], 1)
            all_ids = np.concatenate([ids[who], np.where(fits, self.ids[leaf], NO_ID)], 1)
            first = np.lexsort((all_ids, -all_scores), axis=1)[:, : scores.shape[1]]
            scores[who], ids[who] = np.take_along_axis(all_scores, first, 1), np.take_along_axis(all_ids, first, 1)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Arrays of equal length as rows of doubles."""
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def tiled(rows: DataFrame, tile_rows: int) -> DataFrame:
    """Add ``tile`` to ``rows`` (x, row): slabs by the coordinate that varies most, each cut by the next one.

    Equal coordinates are told apart by a hash of the row number, so copies of one
    vector spread over tiles too.
    """
    slabs = int(np.ceil(np.sqrt(rows.count() / tile_rows)))
    if slabs < 2:
        return rows.withColumn("tile", F.lit(0))
    spread = rows.select(F.posexplode("x")).groupBy("pos").agg(F.var_pop("col").alias("spread"))
    first, second = ([r.pos for r in spread.orderBy(F.desc("spread"), "pos").limit(2).collect()] * 2)[:2]
    cuts = [k / slabs for k in range(1, slabs)]

    def at(coordinate: int, seed: int) -> Column:
        return F.col("x")[coordinate] + F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)

    def part(value: Column, bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda bound: bound < value))

    bounds = rows.agg(F.percentile_approx(at(first, 1), cuts)).first()[0]
    rows = rows.withColumn("slab", part(at(first, 1), F.lit(bounds)))
    bounds = rows.groupBy("slab").agg(F.percentile_approx(at(second, 2), cuts).alias("bounds"))  # a row per slab
    rows = rows.join(F.broadcast(bounds), "slab")
    return rows.withColumn("tile", F.col("slab") * slabs + part(at(second, 2), F.col("bounds"))).drop("slab", "bounds")


def best_matches(queries: DataFrame, tiles: DataFrame, same: bool, k: int, block: int) -> DataFrame:
    """For each of ``queries`` the first ``k`` rows of ``tiles`` that fit, as ``Tree.search`` defines it.

    ``queries`` has query (a number of its own), row, x, label, least and most.
    Every block of about ``block`` queries meets every tile in a task of its own.
    Returns query, rank (from 1), score and id.
    """
    blocks = max(1, -(-queries.count() // block))
    tile_numbers = F.lit([r.tile for r in tiles.select("tile").distinct().orderBy("tile").collect()] or [0])
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")).withColumn("tile", F.explode(tile_numbers))
    offered = tiles.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(asked) and len(offered):
            tree = Tree(matrix(offered["x"]), *(offered[c].to_numpy() for c in ("vec_id", "row", "label")))
            x, number = matrix(asked["x"]), asked["query"].to_numpy()
            row, label, least, most = (asked[c].to_numpy() for c in ("row", "label", "least", "most"))
            for at in range(0, len(x), TOGETHER):
                some = slice(at, at + TOGETHER)
                scores, ids = tree.search(x[some], row[some], label[some], same, least[some], most[some], k)
                found = np.isfinite(scores)
                for column, values in zip(out, (np.repeat(number[some], found.sum(1)), scores[found].astype(np.int64), ids[found])):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(c) if c else [], pa.int64()) for c in out], ["query", "score", "id"])

    found = asked.groupBy("tile", "block").cogroup(offered.groupBy("tile", "block")).applyInArrow(search, "query long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256, tile_rows: int = 16384, block: int = 2048) -> DataFrame:
    """Mine ``vectors`` (vec_id, embedding, label) for hard negatives of the rows where ``is_anchor`` holds.

    An anchor's positives are the first ``positives`` other rows of its label.  For
    each, the first ``negatives`` rows of other labels are returned whose score is
    ``least`` to ``most`` per cent of the positive's.  Higher scores come first, then
    smaller vec_ids.  Scores are inner products of ``fixed_point`` vectors, which
    says which vectors are left out; rows without vec_id or label are left out too.
    Repeated rows are vectors of their own, and other columns are ignored.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "hard_negatives")
    known = vectors.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = stored(fixed_point(known, scale).withColumn("row", F.monotonically_increasing_id()), folder, "rows")
    tiles = stored(tiled(rows.drop("anchor"), tile_rows), folder, "tiles")
    anchors = rows.where("anchor").drop("anchor")
    any_score = [F.lit(-np.inf).alias("least"), F.lit(np.inf).alias("most")]
    near = best_matches(anchors.select(F.col("row").alias("query"), "row", "x", "label", *any_score), tiles, True, positives, block)
    near = near.select(F.col("query").alias("row"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = stored(near.withColumn("query", F.monotonically_increasing_id()), folder, "positives")
    # whole bounds: 100 * score lies between least and most times the positive's score
    bounds = [F.ceil(F.expr(f"positive_score * {least} / 100.0D")), F.floor(F.expr(f"positive_score * {most} / 100.0D"))]
    asked = near.join(anchors, "row").select("query", "row", "x", "label", *(b.cast("double").alias(c) for b, c in zip(bounds, ("least", "most"))))
    far = best_matches(asked, tiles, False, negatives, block).select("query", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    found = far.join(near, "query").join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
