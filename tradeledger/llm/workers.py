"""Memory of Python workers.

A worker process serves many tasks one after another, also of later stages and jobs.
What one task frees stays with the process unless it is handed back, and adds up
with the memory of the executor beside it.
"""

from __future__ import annotations

import ctypes
import gc
import threading
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tradeledger.session import ship_package

BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

Run = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# How long a process that gets no task keeps what the next one of its stage could use.
IDLE_SECONDS = 5.0

_kept: dict[Any, Any] = {}
_kept_stage: int | None = None
_idle: threading.Timer | None = None
_forgetting = threading.Lock()


def kept_for_stage(make: Callable[..., Any], *arguments: Any) -> Any:
    """``make(*arguments)``, made once for tasks of a stage that this process runs in quick succession."""
    key = (make, arguments)
    if key not in _kept:
        _kept[key] = make(*arguments)
    return _kept[key]


def _trim() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _forget() -> None:
    with _forgetting:
        if _idle:
            _kept.clear()
            _trim()


def begin_task() -> None:
    """Drop what was kept for another stage."""
    global _kept_stage, _idle
    with _forgetting:
        if _idle:
            _idle.cancel()
            _idle = None
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if stage != _kept_stage:
        _kept.clear()
        _kept_stage = stage


def end_task() -> None:
    """Hand freed memory back to the system, and soon also what is kept."""
    global _idle
    _trim()
    if _kept:
        _idle = threading.Timer(IDLE_SECONDS, _forget)
        _idle.daemon = True
        _idle.start()


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, and get at most ``BATCH_ROWS`` rows at once.

    Spark's own limit suits short rows. As many texts take tens of megabytes, held
    several times over on their way. The setting stays with the session; a lower one is kept.
    """
    ship_package(spark)
    if int(spark.conf.get(BATCH_SETTING)) > BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def lean(run: Run) -> Run:
    """``run``, a function for ``mapInArrow``, that leaves no unused memory with its worker."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_task()
        try:
            yield from run(batches)
        finally:
            end_task()

    return task
