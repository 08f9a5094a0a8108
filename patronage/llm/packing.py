"""Pack documents into training sequences of a fixed number of tokens.

The plan is made on the histogram of piece lengths, which has at most one entry
per possible length however large the corpus is.  Sequences are filled by
minimum bin slack: around the longest piece left, a subset-sum over the lengths
still available finds the fullest combination, and that combination is taken as
often as the histogram allows.  Spark then numbers the pieces of each length
and looks up each one's place in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.tokens import encoder
from patronage.operators.stored import stored
from patronage.session import run_folder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, shard int"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token counts and checksums of the pieces that ``docs`` (doc_id, text) are cut into.

    A document's ids end with ``end_id``; only one longer than ``capacity`` is
    cut, into full pieces and a rest.  A null text is an empty one.  ``shard``
    is the task that made the piece.
    """

    def cut(batches):
        encode, shard = encoder(tokenizer_file), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), shard))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
                names = ("doc_id", "piece", "start", "length", "ids_crc32", "shard")
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fullest(lengths: list[tuple[int, int]], room: int) -> list[int]:
    """Lengths, out of (length, how many there are), whose sum comes closest to ``room`` from below.

    Bit s of ``sums`` says that some of the lengths seen so far add up to s.
    """
    sums, steps, all_bits = 1, [], (1 << (room + 1)) - 1
    for length, available in lengths:
        for _ in range(min(available, room // length)):
            more = sums | (sums << length) & all_bits
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room:
            break
    left, taken = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            taken.append(length)
            left -= length
    return taken


def fill_plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths, each with the number of sequences filled that way."""
    left, plan = {k: n for k, n in sorted(counts.items(), reverse=True) if n}, []
    while left:
        longest = next(iter(left))
        others = [(k, n - (k == longest)) for k, n in left.items() if k <= capacity - longest]
        taken = Counter([longest, *fullest(others, capacity - longest)])
        times = min(left[k] // n for k, n in taken.items())
        plan.append((sorted(taken.elements(), reverse=True), times))
        for k, n in taken.items():
            left[k] -= times * n
            if not left[k]:
                del left[k]
    return plan


def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """The plan by piece number; pieces are numbered by length, then within it.

    Columns: first piece number of a run, sequence of that piece, offset in the
    sequence.  The following pieces of the run go to the following sequences.
    """
    lengths = sorted(counts)
    following = dict(zip(lengths, np.cumsum([0, *(counts[k] for k in lengths)]).tolist()))
    slots, sequence = [], 0
    for taken, times in fill_plan(counts, capacity):
        offset = 0
        for length in taken:
            slots.append((following[length], sequence, offset))
            following[length] += times
            offset += length
        sequence += times
    return np.array(sorted(slots), np.int64).reshape(-1, 3)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces.

    ``pieces`` has doc_id, piece, length (1 to ``capacity``) and shard, any
    value that deals the rows into groups that fit a task.  Each piece gets a
    place of its own; sequences are gapless from offset 0.  Repeated rows are
    pieces of their own.
    """
    spark = pieces.sparkSession
    per_shard = pieces.groupBy("length", "shard").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in per_shard.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    slots = spark.sparkContext.broadcast(plan_slots(counts, capacity))
    lengths = sorted(counts)
    first_of = spark.sparkContext.broadcast(
        np.array([lengths, np.cumsum([0, *(counts[k] for k in lengths)])[:-1]], np.int64))

    before = F.sum("_n").over(Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    earlier = per_shard.select("length", "shard", F.coalesce(before, F.lit(0)).alias("_earlier"))
    within = F.row_number().over(Window.partitionBy("length", "shard").orderBy("doc_id", "piece"))
    numbered = pieces.withColumn("_within", within - 1).join(earlier, ["length", "shard"])
    numbered = numbered.select(*pieces.columns, (F.col("_within") + F.col("_earlier")).alias("_number"))

    def place(batches):
        run, (known, first) = slots.value, first_of.value
        for batch in batches:
            number = batch.column("_number").to_numpy() + first[np.searchsorted(known, batch.column("length").to_numpy())]
            at = np.searchsorted(run[:, 0], number, "right") - 1
            found = [run[at, 1] + number - run[at, 0], run[at, 2]]
            columns = batch.columns[:-1] + [pa.array(x, pa.int64()) for x in found]
            yield pa.record_batch(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str = "word_bpe_49k.json", end_id: int = 1,
                   capacity: int = 4096) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into pieces and pack them into sequences of ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Other
    columns of ``docs`` are left out; an empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer_file, end_id, capacity)
    pieces = stored(pieces, run_folder(docs.sparkSession, "packing"), "pieces")
    return pack(pieces, capacity).drop("shard")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
