"""Shards of nearly equal size for documents whose copies must stay together.

Documents of equal text form a group that is never split.  Which shard a group
goes to is decided by Karmarkar-Karp differencing: every group starts as a
partition of its own with one filled shard, and again and again the two
partial partitions with the largest spread are combined, the fullest shard of
one with the emptiest of the other, so that only differences remain.

A corpus has more groups than one machine can order.  So only those above a
small share of all bytes take part on their own, of which there can't be many;
the others are bundled by a hash of their text, and bundles take part like groups.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.stored import stored
from patronage.session import run_folder

ROW_BYTES = 8  # what a document takes besides its text


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard, from 0, of each size, by repeated differencing."""
    shard_of, left, rest = [0] * len(sizes), sum(sizes), shards
    order = sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)
    # one that alone exceeds an even share fills a shard, and the others share what remains
    while order and rest > 1 and sizes[order[0]] * rest >= left:
        rest -= 1
        shard_of[order[0]] = rest
        left -= sizes[order.pop(0)]
    # a partial partition: its spread, a number that breaks ties, and per shard (fullest first) what it holds above the emptiest, and who
    empty = [(0, None)] * (rest - 1)
    heap = [(-sizes[k] if rest > 1 else 0, n, [(sizes[k], k), *empty]) for n, k in enumerate(order)]
    heapq.heapify(heap)
    for n in range(len(order), 2 * len(order) - 1):
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sorted(((x + y, (p, q) if p is not None and q is not None else q if p is None else p)
                       for (x, p), (y, q) in zip(a, reversed(b))), key=lambda part: -part[0])
        least = both[-1][0]
        heapq.heappush(heap, (least - both[0][0], n, [(size - least, members) for size, members in both]))
    for shard, (_, members) in enumerate(heap[0][2] if heap else ()):
        waiting = [members]
        while waiting:
            member = waiting.pop()
            if isinstance(member, tuple):
                waiting += member
            elif member is not None:
                shard_of[member] = shard
    return shard_of


def assign_shards(docs: DataFrame, shards: int = 24, bundles: int = 200) -> DataFrame:
    """Add ``shard``, 0 to ``shards`` - 1, to ``docs`` (text and any other columns).

    Equal texts share a shard, and the shards' bytes (UTF-8, and 8 for each
    document) are as near equal as that allows.  A null text counts as an empty
    one.  A group of copies larger than an even share has a shard for itself.
    About ``bundles`` bundles per shard are weighed against each other.  A column
    ``shard`` that is there already gives way; repeated rows all stay.
    """
    spark, parts = docs.sparkSession, shards * bundles
    text = F.coalesce(F.col("text"), F.lit(""))
    copies = F.xxhash64(text).alias("copies")  # two texts with the same hash merely stay together
    groups = docs.select(copies, (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"))
    groups = stored(groups.groupBy("copies").agg(F.sum("size").alias("size")), run_folder(spark, "sharding"), "groups")
    share = (groups.agg(F.sum("size")).first()[0] or 0) / parts
    large, bundle = F.col("size") > share, F.pmod("copies", F.lit(parts))
    # at most ``parts`` large groups and ``parts`` bundles, however many documents there are
    items = groups.groupBy(large.alias("large"), F.when(large, F.col("copies")).otherwise(bundle).alias("item")).agg(F.sum("size").alias("size"))
    items = sorted(items.collect())
    placed = [(i.large, i.item, shard) for i, shard in zip(items, difference([i.size for i in items], shards))]
    placed = F.broadcast(spark.createDataFrame(placed, "large boolean, item long, shard int"))
    rows = docs.drop("shard").select(F.struct("*").alias("row"), copies, F.pmod(copies, F.lit(parts)).alias("bundle"))
    alone = placed.where("large").select(F.col("item").alias("copies"), F.col("shard").alias("alone"))
    bundled = placed.where("not large").select(F.col("item").alias("bundle"), F.col("shard").alias("bundled"))
    rows = rows.join(alone, "copies", "left").join(bundled, "bundle", "left")
    return rows.select("row.*", F.coalesce("alone", "bundled").alias("shard"))


def write_shards(docs: DataFrame, folder: str, shards: int = 24) -> DataFrame:
    """Write ``docs`` as Parquet into one sub-folder of ``folder`` per shard; returns ``read_shards(folder)``.

    An empty table gives no shards and an empty result.
    """
    placed = assign_shards(docs, shards)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return read_shards(docs.sparkSession, folder, placed.schema)


def read_shards(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Written documents with ``shard`` and ``slot``, a document's place in its shard, gapless from 0.

    Places follow the order of the shard's files and of the rows in each file.
    """
    rows = spark.read.schema(schema).parquet(folder)
    rows = rows.drop("slot").select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_at"))
    ahead = Window.partitionBy("shard").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "_at.file_path").agg(F.count("*").alias("n"))
    first = files.select("file_path", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("_first"))
    found = rows.join(first, F.col("_at.file_path") == F.col("file_path"))
    return found.withColumn("slot", F.col("_first") + F.col("_at.row_index")).drop("_at", "file_path", "_first")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to 24 shards of nearly equal bytes and return where each one lies."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return write_shards(docs, f"{run_folder(spark, 'sharding')}/shards").select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
