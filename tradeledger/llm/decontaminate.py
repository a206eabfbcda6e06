"""Passages of benchmark items inside training documents, found by winnowing.

Every run of ``WINDOW_WORDS`` words has ``WINDOW_WORDS - GRAM_WORDS + 1`` grams
of ``GRAM_WORDS`` words; the smallest gram hash is the window's fingerprint.
Equal windows have equal fingerprints, so every shared run of that length is
found. Windows of documents whose fingerprint occurs in no item are dropped in
the scan; the others are joined to the items' windows on their words, and
overlapping hits are merged into maximal spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeledger.llm.slots import slot_set
from tradeledger.llm.tables import read_corpus
from tradeledger.llm.words import Words, gram_hashes, sequence_keys, words_of
from tradeledger.llm.workers import lean, prepare_workers
from tradeledger.session import materialise

WINDOW_WORDS = 13
GRAM_WORDS = 7

_WINDOW = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("print", pa.int64()), ("words", pa.string())])
_ROW = "id long, key long, n_words long, windows array<struct<start: long, length: long, print: long, words: string>>"


def fingerprints(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and fingerprint of every run of ``window`` words within one text."""
    grams = gram_hashes(words.hash, gram)
    n = len(words.hash) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = grams[:n].copy()
    for j in range(1, window - gram + 1):
        np.minimum(least, grams[j : j + n], out=least)
    start = np.arange(n)
    text_end = words.first[np.searchsorted(words.first, start, side="right")]
    inside = start + window <= text_end
    return start[inside], least[inside]


def _windows(window: int, gram: int, short: list[int], wanted):
    """Rows of texts with their windows.

    Without ``wanted``, texts are items: one of fewer words than ``window`` is
    one window. With it, texts are documents: their windows whose fingerprint
    may be an item's, also of the lengths in ``short``.
    """

    def found(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        start, prints = fingerprints(words, window, gram)
        if wanted is None:
            yield start, prints, window
            counts = np.diff(words.first)
            for i in np.flatnonzero((counts > 0) & (counts < window)):
                own = words.hash[words.first[i] : words.first[i + 1]]
                yield words.first[i : i + 1], gram_hashes(own, len(own)), len(own)
            return
        hit = wanted.value.holds(prints)
        yield start[hit], prints[hit], window
        for length in short:
            start, prints = fingerprints(words, length, length)
            hit = wanted.value.holds(prints)
            yield start[hit], prints[hit], length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                rows = [[] for _ in range(len(words.first) - 1)]
                for starts, prints, length in found(words):
                    owners = np.searchsorted(words.first, starts, side="right") - 1
                    for start, value, i in zip(starts.tolist(), prints.view(np.int64).tolist(), owners.tolist()):
                        rows[i].append(
                            (start - int(words.first[i]), length, value, words.text(start, start + length))
                        )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[words.rows],
                        pa.array(sequence_keys(words)[0].view(np.int64)),
                        pa.array(np.diff(words.first)),
                        pa.array(rows, pa.list_(_WINDOW)),
                    ],
                    names=["id", "key", "n_words", "windows"],
                )

    return run


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Where documents contain runs of ``window_words`` words of ``benchmark(item_id, text)``.

    An item of fewer words counts as one run. One row for each document row: the
    id column, ``n_words``, ``spans`` (maximal runs of hit words as ``start`` and
    ``end``, in order), ``n_hit`` (hit words) and ``items`` (ids of the items hit,
    as sorted strings).

    Texts that are null or have no words have no hits and hit nothing. Items
    without an id mark words but are not listed. Repeated items count once;
    repeated document rows each have their own result. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text")

    windows = (
        items.mapInArrow(lean(_windows(window_words, gram_words, [], None)), _ROW)
        .select("id", F.explode("windows").alias("w"))
        .groupBy("w.words", "w.print", "w.length")
        .agg(F.sort_array(F.collect_set(F.col("id").cast("string"))).alias("items"))
    )
    windows = materialise(windows)
    wanted = spark.sparkContext.broadcast(slot_set(windows, "print"))
    # At most window_words - 1 lengths.
    short = [r[0] for r in windows.filter(F.col("length") < window_words).select("length").distinct().collect()]

    scanned = materialise(texts.mapInArrow(lean(_windows(window_words, gram_words, short, wanted)), _ROW))
    hits = materialise(
        scanned.select("id", "key", F.explode("windows").alias("w"))
        .select("id", "key", "w.*")
        .join(windows.drop("length"), ["print", "words"])
        .select("id", "key", "start", (F.col("start") + F.col("length")).alias("end"), "items")
    )

    text = Window.partitionBy("id", "key").orderBy("start", "end")
    before = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        hits.select("id", "key", "start", "end")
        .distinct()
        .withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(text))
        .groupBy("id", "key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("id", "key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        )
    )
    named = (
        hits.select("id", "key", "items")
        .distinct()
        .select("id", "key", F.explode("items").alias("item"))
        .groupBy("id", "key")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    def with_hits(rows: DataFrame, hits: DataFrame, name: str) -> DataFrame:
        same = F.col("id").eqNullSafe(F.col(f"{name}_id")) & (F.col("key") == F.col(f"{name}_key"))
        return rows.join(hits.withColumnsRenamed({"id": f"{name}_id", "key": f"{name}_key"}), same, "left")

    return with_hits(scanned, with_hits(spans, named, "item"), "span").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated(hits: DataFrame) -> DataFrame:
    """Add ``contaminated``: at least one word in twenty lies inside benchmark passages."""
    return hits.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, and which documents they contaminate."""
    hits = benchmark_hits(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
    return is_contaminated(hits).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
