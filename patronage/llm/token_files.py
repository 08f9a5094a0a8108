"""Token ids in Arrow files of equal-length sequences.

Documents are written in ascending order of doc_id, one file per range of ids.
A file holds record batches with two fixed-size-list columns, ``ids`` and
``mask`` (1 for a token, 0 for the padding after a file's last token), so that
sequence k lies at a computable place and a memory map gives it without a
copy.  A second file beside it lists the documents: doc_id, start and n_tokens
within the file.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.tokens import encoder
from patronage.operators.stored import stored
from patronage.session import run_folder

FILES = "shard int, path string, n_docs long, n_tokens long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceWriter:
    """Writes ids as they come, ``per_batch`` sequences to a record batch."""

    def __init__(self, sink, dtype: np.dtype, length: int, per_batch: int = 256):
        self.length, self.size, self.dtype = length, length * per_batch, dtype
        kinds = [pa.list_(pa.field("item", t, nullable=False), length) for t in (pa.from_numpy_dtype(dtype), pa.uint8())]
        self.schema = pa.schema([pa.field(n, t, nullable=False) for n, t in zip(("ids", "mask"), kinds)])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.n_waiting, self.written = [], 0, 0

    def _write(self, ids: np.ndarray) -> None:
        full = -(-len(ids) // self.length) * self.length
        mask = np.zeros(full, np.uint8)
        mask[: len(ids)] = 1
        ids = np.concatenate([ids, np.zeros(full - len(ids), self.dtype)])
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), type=t) for x, t in zip((ids, mask), self.schema.types)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.written += len(ids)
        if self.n_waiting >= self.size:
            joined = np.concatenate(self.waiting)
            whole = len(joined) // self.size * self.size
            for at in range(0, whole, self.size):
                self._write(joined[at : at + self.size])
            self.waiting, self.n_waiting = [joined[whole:].copy()], len(joined) - whole

    def close(self) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        self.writer.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = 2048) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``; returns the written list of files.

    Each document's ids end with ``end_id``; a null text is an empty one, a null
    doc_id comes first, and documents with the same id stand in order of text.
    The list (shard, path, n_docs, n_tokens) names only files of finished
    tasks; a task that runs again writes files of its own.  Other columns are
    left out.  ``folder`` must be reachable from all executors.
    """

    def write(batches):
        encode, shard = encoder(tokenizer_file), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        path, n_docs = f"{root}/{shard:06d}-{uuid.uuid4().hex}", 0
        store.create_dir(root)
        with store.open_output_stream(f"{path}.arrow") as sink, store.open_output_stream(f"{path}.docs.arrow") as index:
            tokens, listed = SequenceWriter(sink, encode.dtype, length), pa.ipc.new_file(index, DOCUMENTS)
            for batch in batches:
                starts, sizes = [], []
                for ids in encode(batch.column(1)):
                    starts.append(tokens.written)
                    sizes.append(len(ids) + 1)
                    tokens.add(np.append(ids, encode.dtype.type(end_id)))
                n_docs += len(sizes)
                listed.write_batch(pa.record_batch([batch.column(0), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())], schema=DOCUMENTS))
            tokens.close()
            listed.close()
        name = folder.rstrip("/") + path[len(root):]
        yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([name]), pa.array([n_docs], pa.int64()), pa.array([tokens.written], pa.int64())], ["shard", "path", "n_docs", "n_tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, FILES), folder.rstrip("/"), "files")


def read_sequences(path: str, first: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and masks of ``count`` sequences of a local file from number ``first`` on, as views of the mapped file."""
    reader = pa.ipc.open_file(pa.memory_map(f"{path}.arrow"))
    per_batch = len(reader.get_batch(0)) if reader.num_record_batches else 1
    batch = reader.get_batch(first // per_batch).slice(first % per_batch, count)
    return tuple(c.flatten().to_numpy(zero_copy_only=True).reshape(len(batch), -1) for c in batch.columns)


def read_documents(files: DataFrame) -> DataFrame:
    """Read the files back: doc_id, start, n_tokens and ids_crc32 of every document.

    ``start`` counts the tokens of all documents before it, across files;
    ``ids_crc32`` is taken over the ids as little-endian 32-bit integers.
    """
    # one row per file: its token total goes to the driver, no document does
    totals = files.select("shard", "n_tokens").orderBy("shard").collect()
    first = dict(zip((r["shard"] for r in totals), np.cumsum([0, *(r["n_tokens"] for r in totals)]).tolist()))
    spark = files.sparkSession
    before = spark.sparkContext.broadcast(first)

    def read(batches):
        for batch in batches:
            for shard, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, path = fs.FileSystem.from_uri(name)
                with store.open_input_file(f"{path}.arrow") as source, store.open_input_file(f"{path}.docs.arrow") as index:
                    tokens, listed = pa.ipc.open_file(source), pa.ipc.open_file(index)
                    held, held_from, upcoming = np.zeros(0, "<u4"), 0, 0
                    for k in range(listed.num_record_batches):
                        part = listed.get_batch(k)
                        sums = []
                        for start, size in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                            pieces = [held[start - held_from :]]
                            while sum(map(len, pieces)) < size:
                                ids = tokens.get_batch(upcoming).column(0).flatten().to_numpy().astype("<u4")
                                pieces.append(ids)
                                upcoming += 1
                            held, held_from = np.concatenate(pieces) if len(pieces) > 1 else pieces[0], start
                            sums.append(zlib.crc32(held[:size].tobytes()))
                        starts = pa.array(part.column(1).to_numpy() + before.value[shard], pa.int64())
                        yield pa.record_batch([part.column(0), starts, part.column(2), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("shard", "path").repartition(max(1, len(totals)), "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids to Arrow files and return what the files hold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_documents(write_token_files(docs, run_folder(spark, "token_files"), "word_bpe_49k.json", end_id=2))
