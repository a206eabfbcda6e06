"""Stream jobs that create delivery notes as firms or order requests arrive.

Stock is shared by every request, so it cannot live in per-key state: each
micro-batch continues from the stock, notes and lines that earlier ones
published and publishes its own changes together. Requests already handled are
skipped, so a replayed micro-batch adds nothing.

A micro-batch is decided in ``request_seq`` order. Notes once issued stand: a
request that arrives after later ones takes what stock they left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.plans.notes import OUTCOME, post_requests, post_starter_notes, starter_outcomes
from tradeledger.session import scratch_path
from tradeledger.sources.sinks import read_added
from tradeledger.sources.tables import stream_table
from tradeledger.streaming.common import run_available


def stream_starter_notes(
    spark: SparkSession, root: str, work: str, as_of=None, files_per_trigger: int | None = None
) -> DataFrame:
    """Each arriving firm gets one starter note, decided in firm id order."""
    firms = stream_table(spark, root, "firm", files_per_trigger)
    run_available(
        firms.writeStream.foreachBatch(
            lambda batch, _: post_starter_notes(spark, root, f"{work}/tables", batch, as_of)
        ),
        f"{work}/checkpoint",
    )
    return starter_outcomes(read_added(spark, f"{work}/tables", "starter_outcome", OUTCOME))


def stream_starter_notes_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_starter_notes(spark, root, scratch_path(spark, "stream_starter_notes"))


def stream_create_delivery_notes(
    spark: SparkSession, root: str, work: str, as_of=None, files_per_trigger: int | None = None
) -> DataFrame:
    """Order requests become notes as they arrive, each all or nothing."""
    requests = stream_table(spark, root, "note_request", files_per_trigger)
    run_available(
        requests.writeStream.foreachBatch(
            lambda batch, _: post_requests(spark, root, f"{work}/tables", batch, as_of)
        ),
        f"{work}/checkpoint",
    )
    return read_added(spark, f"{work}/tables", "request_outcome", OUTCOME)


def stream_create_delivery_notes_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_create_delivery_notes(spark, root, scratch_path(spark, "stream_create_delivery_notes"))
