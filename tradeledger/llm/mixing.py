r"""Mixing sources to target weights by weighted fair queueing.

Every source's documents are shuffled and queue up behind one another. The virtual
finish time of a document is the number of words its source has queued up to its
end, divided by the source's target. Sorted by that time over all sources, any
prefix of the mix holds the sources in proportion, and the mix ends where the
total budget is reached. Sources whose target exceeds their size queue up again.

Long documents queue in parts, so that none holds up its source for long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeledger.llm.tables import read_corpus
from tradeledger.session import materialise

WORD = r"[^\x20\x09-\x0D]+"
REPEATS = 3
PART_WORDS = 256
# Weights of the sources in order, over and over.
CYCLE = (5.0, 2.0, 1.0)


def source_targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add ``target``, the words to take from each of ``source, source_size, weight``.

    Targets share the sum of all sizes by weight. None exceeds ``repeats`` times its
    source's size; the others share what is left, again by weight. Weights must be
    above zero. There is one row for each source, so a single task sorts them.
    """
    full = F.col("source_size") * repeats
    need = Window.orderBy(full / F.col("weight"), "source")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = need.rowsBetween(Window.unboundedPreceding, -1)
    onwards = need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Sources in the order in which a rising level of words per weight would fill them.
    level = (F.col("budget") - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(onwards)
    filled = (
        sources.withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("filled", level * F.col("weight") > full)
        .withColumn("rest", F.col("budget") - F.sum(F.when(F.col("filled"), full).otherwise(0)).over(everything))
        .withColumn("open", F.sum(F.when(~F.col("filled"), F.col("weight"))).over(everything))
    )
    share = F.col("rest") * F.col("weight") / F.col("open")
    return filled.withColumn("target", F.when(F.col("filled"), full.cast("double")).otherwise(share)).drop(
        "filled", "rest", "open"
    )


def _words_before(rows: DataFrame, keys: list[str], stretch: Column, order: list[str], name: str) -> DataFrame:
    """Add the sum of ``words`` over all rows before each one, by ``order`` within ``keys``.

    ``stretch`` cuts the order into short ranges: it must not fall as the order rises.
    Only the rows of one range, and one total for each range, are ever sorted together.
    """
    part = [*keys, "_stretch"]
    earlier = lambda window: F.coalesce(
        F.sum("words").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    cut = rows.withColumn("_stretch", stretch)
    totals = cut.groupBy(*part).agg(F.sum("words").alias("words"))
    bases = totals.select(*part, earlier(Window.partitionBy(*keys).orderBy("_stretch")).alias("_base"))
    own = cut.withColumn("_own", earlier(Window.partitionBy(*part).orderBy(*order)))
    return own.join(bases, part).withColumn(name, F.col("_base") + F.col("_own")).drop("_stretch", "_base", "_own")


def mix_sources(
    documents: DataFrame, sources: DataFrame, repeats: int = REPEATS, part_words: int = PART_WORDS
) -> DataFrame:
    """The parts of documents that make up the mix, with their place in it.

    ``documents``: ``row`` (a stored number, unique), ``source``, ``words``, and
    ``draw`` (0 to 1), by which a source is shuffled. ``sources``: ``source, source_size, budget,
    target`` (see ``source_targets``).

    One row for each part: ``row``, ``source``, ``round`` (0 when the source is gone
    through for the first time), ``first`` (words of the document before it),
    ``words`` and ``position`` (words of the mix before it, gapless from 0). The last part is cut to the
    budget. Documents without words take no place. A null source is a source like any other.
    """
    numbered = sources.filter("target > 0").select(
        F.col("source").alias("_source"),
        F.row_number().over(Window.orderBy("source")).alias("queue"),
        "source_size", "budget", "target",
    )
    queued = documents.filter("words > 0").join(numbered, F.col("source").eqNullSafe(F.col("_source")))
    counts = materialise(queued.groupBy("queue").agg(F.sqrt(F.count(F.lit(1))).alias("stretches")))
    queued = _words_before(
        queued.join(counts, "queue"), ["queue"], F.floor(F.col("draw") * F.ceil("stretches")), ["draw", "row"], "ahead"
    )
    rounds = F.least(F.lit(repeats), F.floor(F.col("target") / F.col("source_size")) + 1).cast("int")
    steps = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    parts = (
        queued.withColumn("round", steps(rounds))
        .withColumn("part", steps(F.ceil(F.col("words") / part_words)))
        .withColumn("first", F.col("part") * part_words)
        .withColumn("words", F.least(F.lit(part_words), F.col("words") - F.col("first")))
        .withColumn("queued", F.col("round") * F.col("source_size") + F.col("ahead") + F.col("first"))
        .withColumn("finish", (F.col("queued") + F.col("words")) / F.col("target"))
        .select("row", "source", "round", "first", "words", "queue", "queued", "finish", "budget")
    )
    size = counts.agg(F.sum(F.col("stretches") * F.col("stretches"))).first()[0] or 1
    stretch = F.floor(F.col("finish") * max(1, int(size**0.5)))
    placed = _words_before(parts, [], stretch, ["finish", "queue", "queued"], "position")
    return placed.filter("position < budget").select(
        "row", "source", "round", "first",
        F.least("words", F.col("budget") - F.col("position")).alias("words"),
        "position",
    )


def shuffled(documents: DataFrame, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """``row, id, source, words, draw`` of all documents, stored; null texts have no words.

    The draw depends on id and text alone, so a document keeps its place in any run,
    and rows that share an id do not share a place.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    drawn = F.xxhash64(F.col(id_column), F.xxhash64(text), F.lit(seed))
    return materialise(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            "source",
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
            # 53 bits: exact as a double.
            (F.shiftrightunsigned(drawn, 11) / (1 << 53)).alias("draw"),
        )
    )


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of all sources, weighted 5, 2, 1 and so on in turn."""
    documents = shuffled(read_corpus(spark, root, "documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, CYCLE)), (turn % len(CYCLE) + 1).cast("int"))
    sizes = documents.groupBy("source").agg(F.sum("words").alias("source_size")).withColumn("weight", weight)
    sources = materialise(source_targets(sizes))
    taken = mix_sources(documents, sources).groupBy("row").agg(F.sum("words").alias("taken"))
    named = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        documents.join(named, F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, "row", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("words").alias("size"),
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )
    )
