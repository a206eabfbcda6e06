"""Stream jobs over the incoming line feed.

Redelivered rows share a ``line_seq`` and count once: the streams drop
duplicates by ``line_seq`` with state kept in the checkpoint (no watermark, so
nothing is ever dropped as late). Aggregates run as stateful streaming
aggregations; each micro-batch writes its complete result to a folder of its
own. Pricing depends on each firm's running spend, which is kept as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions.money import line_amount, sum_amount, zero_amount
from tradeledger.operators.base import firm_spend_frame
from tradeledger.operators.feed import LATE_DELAY, late_feed_lines
from tradeledger.plans.notes import PRICED_LINE
from tradeledger.session import materialise, scratch_path
from tradeledger.sources.schemas import AMOUNT
from tradeledger.sources.sinks import publish_version, read_keyed
from tradeledger.sources.tables import ShopTables, stream_table
from tradeledger.streaming.common import (
    all_batches,
    batch_dir,
    earlier_batches,
    read_union,
    run_available,
)
from tradeledger.streaming.line_pricing import ROCKSDB, STATE_STORE, price_line_stream


def _new_lines(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream, each ``line_seq`` once."""
    return stream_table(spark, root, "note_line_feed", files_per_trigger).dropDuplicates(["line_seq"])


def _run_complete(spark: SparkSession, aggregate: DataFrame, work: str) -> DataFrame:
    """Run a streaming aggregation over what is there; return its latest complete result."""
    out = f"{work}/results"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{batch_dir(out, batch_id)}/result")

    run_available(aggregate.writeStream.outputMode("complete").foreachBatch(write), f"{work}/checkpoint")
    return spark.read.parquet(all_batches(spark, out, "result")[-1])


# ---------------------------------------------------------------------------
# validation


def validate_line_stream(feed: DataFrame, notes: DataFrame, product: DataFrame) -> DataFrame:
    """``line_seq, reason`` of lines that cannot be stored (NULL price is fine)."""
    n = notes.select(F.col("id").alias("note_id"), F.lit(True).alias("_note")).dropDuplicates(["note_id"])
    p = product.select(F.col("id").alias("product_id"), F.lit(True).alias("_prod")).dropDuplicates(
        ["product_id"]
    )
    checked = (
        feed.join(n, "note_id", "left")
        .join(p, "product_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("_note").isNull(), "unknown_note")
            .when(F.col("_prod").isNull(), "unknown_product")
            .when(F.col("count").isNull(), "null_count")
            .when(F.col("price") < 0, "negative_price"),
        )
    )
    return checked.filter(F.col("reason").isNotNull()).select("line_seq", "reason")


def stream_validate_line_feed(spark: SparkSession, root: str, work: str) -> DataFrame:
    t = ShopTables(spark, root)
    bad = validate_line_stream(_new_lines(spark, root), t.delivery_note, t.product)
    out = f"{work}/quarantine"
    run_available(bad.writeStream.format("parquet").option("path", out), f"{work}/checkpoint")
    return spark.read.parquet(out)


def stream_validate_line_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_validate_line_feed(spark, root, scratch_path(spark, "stream_validate_line_feed"))


# ---------------------------------------------------------------------------
# running aggregates


def stream_firm_spend(spark: SparkSession, root: str, work: str) -> DataFrame:
    """History spend per firm plus counted feed lines, maintained as lines arrive."""
    t = ShopTables(spark, root)
    notes = t.delivery_note.select(F.col("id").alias("note_id"), "firm_id").dropDuplicates(["note_id"])
    counted = (
        _new_lines(spark, root)
        .filter(F.col("count").isNotNull() & (F.col("price") >= 0))
        .join(notes, "note_id")
        .groupBy("firm_id")
        .agg(F.sum(line_amount()).alias("spend"))
    )
    history = firm_spend_frame(t.delivery_note, t.product_in_note)
    return (
        history.unionByName(_run_complete(spark, counted, work))
        .groupBy("firm_id")
        .agg(F.sum("spend").cast(AMOUNT).alias("spend"))
    )


def stream_firm_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_firm_spend(spark, root, scratch_path(spark, "stream_firm_spend"))


def stream_product_sales(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Lines, units and revenue per existing product over priced feed lines."""
    t = ShopTables(spark, root)
    products = t.product.select(F.col("id").alias("product_id")).dropDuplicates()
    sales = (
        _new_lines(spark, root)
        .filter(F.col("count").isNotNull() & (F.col("price") >= 0))
        .join(products, "product_id")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("count").cast("long").alias("units"),
            sum_amount().alias("revenue"),
        )
    )
    return _run_complete(spark, sales, work)


def stream_product_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_product_sales(spark, root, scratch_path(spark, "stream_product_sales"))


def stream_daily_feed_totals(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Per UTC day of entry: lines, units, priced lines and their amount."""
    priced = F.col("count").isNotNull() & F.col("price").isNotNull()
    daily = (
        _new_lines(spark, root)
        .groupBy(F.to_date(F.to_utc_timestamp("entered_at", F.current_timezone())).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("count").cast("long").alias("units"),
            F.count("price").alias("priced_lines"),
            F.sum(F.when(priced, line_amount())).alias("priced_amount"),
        )
    )
    return _run_complete(spark, daily, work).select(
        "day", "lines", "units", "priced_lines",
        F.coalesce(F.col("priced_amount").cast(AMOUNT), zero_amount()).alias("priced_amount"),
    )


def stream_daily_feed_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_daily_feed_totals(spark, root, scratch_path(spark, "stream_daily_feed_totals"))


# ---------------------------------------------------------------------------
# pricing as lines arrive


def stream_price_lines(
    spark: SparkSession, root: str, work: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Lines checked and priced as they arrive, in any order, as the batch job prices them.

    Each micro-batch publishes its accepted lines as sales and its rejected ones in
    quarantine, both under ``{work}/tables`` (see :class:`CurrentTables`). A line whose
    price is corrected later replaces itself there, and so does a repeated micro-batch.
    """
    t, out = ShopTables(spark, root), f"{work}/tables"

    def publish(batch: DataFrame, _: int) -> None:
        lines = materialise(batch.withColumn("row_key", F.col("line_seq")))
        sales = lines.filter("accepted").select("row_key", "count", "price", "product_id", "note_id")
        publish_version(
            spark, {}, out,
            keyed={"product_in_note": sales, "rejected_line": lines.filter("NOT accepted"), "priced_line": lines},
        )

    lines = price_line_stream(
        _new_lines(spark, root, files_per_trigger), t.delivery_note, t.product,
        firm_spend_frame(t.delivery_note, t.product_in_note),
    )
    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        run_available(lines.writeStream.foreachBatch(publish), f"{work}/checkpoint")
    finally:
        spark.conf.set(STATE_STORE, store)
    return read_keyed(spark, out, "priced_line", PRICED_LINE)


def stream_price_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_price_lines(spark, root, scratch_path(spark, "stream_price_lines"))


# ---------------------------------------------------------------------------
# late lines as the feed arrives


_SEEN_SCHEMA = "line_seq long, entered_at timestamp"
_LATE_SCHEMA = "line_seq long, entered_at timestamp, lateness long"


def _batch_id_of(part_path: str) -> int:
    return int(part_path.rstrip("/").split("/")[-2][2:])


def late_lines_batch(
    spark: SparkSession, out: str, batch: DataFrame, batch_id: int, delay=LATE_DELAY
) -> None:
    """Decide the late lines of one micro-batch of new (deduplicated) lines.

    Each batch stores its lines under ``seen`` and a one-row ``carry`` with the
    highest ``line_seq`` and latest ``entered_at`` so far (in epoch
    microseconds, so no local time zone is involved). When every new line
    comes after all earlier ones, the carried ``entered_at`` is the only thing
    earlier batches contribute: it enters the batch job as one extra row just
    below the batch, and the batch's late lines go to ``late``. A batch that
    brings an older ``line_seq`` can change lines already reported, so the
    report is recomputed over every stored line and written whole to ``full``.
    """
    here = batch_dir(out, batch_id)
    batch.select("line_seq", "entered_at").write.mode("overwrite").parquet(f"{here}/seen")
    lines = spark.read.parquet(f"{here}/seen")
    carries = earlier_batches(spark, out, batch_id, "carry")
    prev = spark.read.parquet(carries[-1]).first() if carries else None
    stats = lines.agg(
        F.min("line_seq").alias("lo"), F.max("line_seq").alias("hi"),
        F.unix_micros(F.max("entered_at")).alias("high"),
    ).first()
    prev_seq = prev.max_seq if prev else None
    prev_high = prev.high if prev else None
    in_order = prev_seq is None or stats.lo is None or stats.lo > prev_seq
    if in_order:
        if prev_high is not None:
            below = spark.range(1).select(
                F.lit(prev_seq).cast("long").alias("line_seq"),
                F.timestamp_micros(F.lit(prev_high)).alias("entered_at"),
            )
            late = late_feed_lines(lines.unionByName(below), delay).filter(
                F.col("line_seq") > F.lit(prev_seq)
            )
        else:
            late = late_feed_lines(lines, delay)
        late.write.mode("overwrite").parquet(f"{here}/late")
    else:
        seen = read_union(
            spark, earlier_batches(spark, out, batch_id, "seen") + [f"{here}/seen"],
            spark.createDataFrame([], _SEEN_SCHEMA),
        )
        late_feed_lines(seen, delay).write.mode("overwrite").parquet(f"{here}/full")
    seqs = [v for v in (stats.hi, prev_seq) if v is not None]
    highs = [v for v in (stats.high, prev_high) if v is not None]
    spark.createDataFrame(
        [(max(seqs) if seqs else None, max(highs) if highs else None)], "max_seq long, high long"
    ).coalesce(1).write.mode("overwrite").parquet(f"{here}/carry")


def read_late_lines(spark: SparkSession, out: str) -> DataFrame:
    """The report: the latest whole snapshot plus the late lines of later batches."""
    fulls = all_batches(spark, out, "full")
    after = _batch_id_of(fulls[-1]) if fulls else -1
    parts = fulls[-1:] + [p for p in all_batches(spark, out, "late") if _batch_id_of(p) > after]
    return read_union(spark, parts, spark.createDataFrame([], _LATE_SCHEMA))


def stream_late_lines(spark: SparkSession, root: str, work: str, delay=LATE_DELAY) -> DataFrame:
    """Lines entered more than ``delay`` before an earlier-arriving line, kept up as lines arrive."""
    out = f"{work}/late_lines"
    run_available(
        _new_lines(spark, root).writeStream.foreachBatch(
            lambda batch, batch_id: late_lines_batch(spark, out, batch, batch_id, delay)
        ),
        f"{work}/checkpoint",
    )
    return read_late_lines(spark, out)


def stream_late_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_late_lines(spark, root, scratch_path(spark, "stream_late_lines"))
