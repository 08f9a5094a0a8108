"""Idempotent upserts from ``foreachBatch`` into a change-log table.

Every micro-batch writes only the rows it changed, into its own folder
``<table>/batch_id=<n>``.  A micro-batch replayed after a restart finds its
folder already committed and writes nothing, so output is exactly-once without
a transactional table format.  The current table is the latest row per key
across batch folders.  Every so many batches :func:`fold` writes the current rows
to ``<table>_snapshots``; reads start from the newest snapshot and take only the
batches after it, so what a micro-batch reads does not grow with the log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.operators.versions import latest_by

SNAPSHOT_EVERY = 20


def _path(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _path(spark, path)
    return bool(fs.exists(hadoop_path))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` (and parents) when missing, so a stream can watch it."""
    hadoop_path, fs = _path(spark, path)
    fs.mkdirs(hadoop_path)


def _batches(spark: SparkSession, table: str) -> dict[int, str]:
    """The batch folders of ``table`` by batch number."""
    hadoop_path, fs = _path(spark, table)
    names = [found.getPath().getName() for found in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []
    return {int(name.removeprefix("batch_id=")): f"{table}/{name}" for name in names if name.startswith("batch_id=")}


def live_folders(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """The folders that hold the current rows: the newest finished snapshot and the batches after it."""
    snapshots = _batches(spark, f"{table}_snapshots")
    newest = next((n for n in sorted(snapshots, reverse=True) if _exists(spark, f"{snapshots[n]}/_SUCCESS")), -1)
    later = [folder for n, folder in sorted(_batches(spark, table).items()) if n > newest]
    found = {f"{table}_snapshots": [snapshots[newest]] if newest >= 0 else [], table: later}
    return {root: folders for root, folders in found.items() if folders}


def write_changes(changes: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Write the changed rows of micro-batch ``batch_id``; False when already committed.

    A folder without a commit marker can only hold the uncommitted (invisible)
    task output of an earlier attempt of this same batch; the new attempt is
    written next to it.
    """
    folder = f"{table}/batch_id={batch_id}"
    if _exists(changes.sparkSession, f"{folder}/_SUCCESS"):
        return False
    changes.write.mode("append").partitionBy(*partition_by).parquet(folder)
    return True


def read_current(spark: SparkSession, table: str, keys: Sequence[str], schema: StructType,
                 where: F.Column | None = None) -> DataFrame:
    """Latest row per key across all batches (empty with ``schema`` before the first).

    ``where`` filters before the pick; on a partition column of the batch folders
    it leaves the other folders unread.
    """
    full = StructType(list(schema.fields)).add("batch_id", "long")
    parts = [spark.read.schema(full).option("basePath", root).parquet(*folders)
             for root, folders in live_folders(spark, table).items()]
    if not parts:
        return spark.createDataFrame([], schema)
    log = reduce(DataFrame.unionByName, parts)
    if where is not None:
        log = log.where(where)
    return latest_by(log, list(keys), F.col("batch_id")).select(*schema.fieldNames())


def fold(spark: SparkSession, table: str, keys: Sequence[str], schema: StructType, batch_id: int,
         every: int = SNAPSHOT_EVERY, partition_by: Sequence[str] = (),
         deal: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """After each ``every`` batches, write the current rows as the snapshot of ``batch_id``.

    Call it when the batch's changes are written.  Earlier folders stay as they
    are.  ``deal`` distributes the rows over the writing tasks.
    """
    if (batch_id + 1) % every == 0:
        rows = read_current(spark, table, keys, schema)
        write_changes(deal(rows) if deal else rows, f"{table}_snapshots", batch_id, partition_by)


def run_to_end(writer) -> None:
    """Process everything available now, then stop; failures surface as exceptions."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run(writer, interval: str | None):
    """Without ``interval``: process what is available and stop (returns None).
    With ``interval`` (e.g. '1 minute'): start a continuously running query and return it."""
    if interval is None:
        run_to_end(writer)
        return None
    return writer.trigger(processingTime=interval).start()
