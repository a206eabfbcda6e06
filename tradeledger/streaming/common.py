"""Shared pieces of the stream jobs: running to completion and per-batch folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tradeledger.sources.sinks import _fs, path_exists


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress and operator state live in ``checkpoint``; a restart with the
    same folder resumes after the last committed batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_dir(out_root: str, batch_id: int) -> str:
    return f"{out_root.rstrip('/')}/b={batch_id:012d}"


def earlier_batches(spark: SparkSession, out_root: str, batch_id: int, part: str) -> list[str]:
    """Folders of ``part`` written by batches before ``batch_id``, oldest first.

    A replayed batch rewrites its own folder, and folders of later batches
    (left by an interrupted run) are ignored, so replays are harmless.
    """
    if not path_exists(spark, out_root):
        return []
    fs, p = _fs(spark, out_root)
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("b=") and int(name[2:]) < batch_id:
            full = f"{out_root.rstrip('/')}/{name}/{part}"
            if path_exists(spark, f"{full}/_SUCCESS"):
                found.append(full)
    return sorted(found)


def read_union(spark: SparkSession, paths: list[str], empty: DataFrame) -> DataFrame:
    """All rows under ``paths``; ``empty`` (with the right schema) when there are none."""
    if not paths:
        return empty
    return reduce(lambda a, b: a.unionByName(b), [spark.read.parquet(p) for p in paths])


def all_batches(spark: SparkSession, out_root: str, part: str) -> list[str]:
    return earlier_batches(spark, out_root, 1 << 62, part)
