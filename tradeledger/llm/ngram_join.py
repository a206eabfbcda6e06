"""Documents whose word shingles overlap: a Jaccard self-join by MinHash banding.

1. Texts with the same words form one copy class, which is compared once.
2. Each class gets MinHash values, cut into bands. Classes that agree on a whole
   band are candidates; each band bucket adds one link for each member, to its
   smallest, never all pairs.
3. Candidates that hang together are brought to the same task, in blocks of
   bounded size, and every pair there is checked on its full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm.components import class_groups, connected_components
from tradeledger.llm.slots import slot_set
from tradeledger.llm.tables import read_corpus
from tradeledger.llm.words import mix, sequence_keys, text_grams, words_of
from tradeledger.llm.workers import lean, prepare_workers
from tradeledger.session import materialise

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MOST_HASHES = 256

# A block of candidates holds about this many classes and shingles at most.
BLOCK_CLASSES = 1024
BLOCK_SHINGLES = 4_000_000


def band_shape(threshold: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the longest bands that still find a pair of similarity
    ``threshold`` with probability ``recall``, within ``most_hashes`` values."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1) if threshold < 1 else (1, 1)
    for rows in range(2, most_hashes + 1):
        hit = threshold**rows
        bands = 1 if hit == 1 else math.ceil(math.log(1 - recall) / math.log(1 - hit))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def _signatures(n: int, bands: int, rows: int):
    """For each text: keys of its word sequence and one hash for each band."""
    draw = np.random.default_rng(20)
    factors = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                grams, first = text_grams(words, n)
                ids = batch.column(0)[words.rows]
                key, check = sequence_keys(words)
                full = np.diff(first) > 0
                values = np.zeros((bands, int(full.sum())), dtype=np.uint64)
                if len(grams):
                    low = (grams >> np.uint64(32)).astype(np.uint32)
                    start, hashed = first[:-1][full], np.empty_like(low)
                    for i in range(bands * rows):
                        np.multiply(low, factors[i], out=hashed)
                        np.add(hashed, shifts[i], out=hashed)
                        band = i // rows
                        values[band] = mix(values[band] + np.minimum.reduceat(hashed, start) + np.uint64(band + 1))
                ends = np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array(key.view(np.int64)),
                        pa.array(check.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(values.T.ravel().view(np.int64))),
                    ],
                    names=["id", "key", "check", "bands"],
                )

    return run


# Ids made by Spark hold the partition above bit 33 and count from 0 below it. Slots
# look at low bits only, so the upper part is folded in.
_FOLD = 0x9E3779B1


def _id_slots(ids: np.ndarray) -> np.ndarray:
    bits = ids.view(np.uint64)
    return bits ^ ((bits >> np.uint64(33)) * np.uint64(_FOLD))


def _id_slot(name: str) -> Column:
    return F.col(name).bitwiseXOR(F.shiftrightunsigned(name, 33) * F.lit(_FOLD))


def _shingle_sets(n: int, wanted):
    """Sorted distinct shingle hashes of the texts whose id is in the slot set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy()
            batch = batch.filter(pa.array(wanted.value.holds(_id_slots(ids))))
            for words in words_of(batch.column(1)):
                grams, first = text_grams(words, n)
                key, check = sequence_keys(words)
                sets = [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[words.rows],
                        pa.array(key.view(np.int64)),
                        pa.array(check.view(np.int64)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                    ],
                    names=["first", "key", "check", "size", "shingles"],
                )

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two of the given sets of hashes.

    Elements of many sets are counted by matrix products, the others by adding
    up the pairs of sets that hold them.
    """
    m = len(sets)
    shared = np.zeros(m * m, dtype=np.float64)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    element = np.concatenate(sets) if m else np.zeros(0, np.uint64)
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    start = np.flatnonzero(np.concatenate([[True], element[1:] != element[:-1]])) if len(element) else order
    held = np.diff(np.append(start, len(element)))

    common = held >= max(2, m // 16)
    for at in range(0, int(common.sum()), 4096):
        part = np.flatnonzero(common)[at : at + 4096]
        rows = np.repeat(start[part] - np.concatenate([[0], np.cumsum(held[part])[:-1]]), held[part])
        rows = owner[rows + np.arange(len(rows))]
        table = np.zeros((m, len(part)), dtype=np.float32)
        table[rows, np.repeat(np.arange(len(part)), held[part])] = 1
        shared += (table @ table.T).ravel()

    rare = np.flatnonzero((held >= 2) & ~common)
    cost = np.cumsum(held[rare] ** 2)
    while len(rare):
        upto = max(1, int(np.searchsorted(cost, cost[0] + 4_000_000)))
        part, rare, cost = rare[:upto], rare[upto:], cost[upto:]
        sizes = np.repeat(held[part], held[part])
        places = np.repeat(start[part] - np.concatenate([[0], np.cumsum(held[part])[:-1]]), held[part])
        left = np.repeat(owner[places + np.arange(len(places))], sizes)
        base = np.repeat(np.repeat(start[part], held[part]), sizes)
        step = np.arange(len(base)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        shared += np.bincount(left * m + owner[base + step], minlength=m * m)
    return shared.reshape(m, m)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each row of a symmetric link matrix."""
    m = len(linked)
    root = np.full(m, -1)
    for i in range(m):
        if root[i] < 0:
            root[i] = i
            front = np.array([i])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[front] = i
    return root


def _checked_links(threshold: float):
    """Links within each cell; a cell's rows come one after another.

    A cell of two blocks only counts pairs that lie across them.
    """

    def links(cell, nodes, copies, blocks, sets) -> tuple[list[int], list[int], list[int]]:
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        shared = shared_counts(sets)
        linked = shared * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-6
        linked &= shared > 0
        np.fill_diagonal(linked, False)
        _, low, high = cell
        if low != high:
            block = np.array(blocks)
            linked &= block[:, None] != block[None, :]
        nodes = np.array(nodes)
        return nodes, linked @ np.array(copies), nodes[local_roots(linked)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(parts):
            nodes, counts, roots = (np.concatenate(x) for x in zip(*parts))
            return pa.RecordBatch.from_arrays(
                [pa.array(x.astype(np.int64)) for x in (nodes, counts, roots)], names=["node", "links", "root"]
            )

        cell, rows, done = None, [], []
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[:-1]]
            for *key, block, node, copies, shingles in zip(*columns, batch.column(batch.num_columns - 1)):
                if key != cell:
                    if len(rows) > 1:
                        done.append(links(cell, *zip(*rows)))
                    cell, rows = key, []
                    if len(done) >= 5000:
                        yield batch_of(done)
                        done = []
                if not rows or rows[-1][0] != node:
                    rows.append((node, copies, block, np.frombuffer(shingles.as_buffer(), dtype=np.uint64)))
        if len(rows) > 1:
            done.append(links(cell, *zip(*rows)))
        if done:
            yield batch_of(done)

    return run


def ngram_jaccard_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Near-duplicate links and groups of documents.

    Two documents are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``threshold``. A pair right at
    the threshold is found with probability ``recall``, closer ones more often;
    what is found is checked exactly.

    One row for each input row: the id column; ``copy_id``, the smallest id with
    the same word sequence; ``n_links``, the number of other rows linked to it,
    copies included; ``group_id``, the smallest id reachable over links; and
    ``kept``, whether this row stands for its group.

    A text of fewer words has one shingle, all its words. Null texts and texts
    without words link with nothing. A row without an id has links only to rows
    with the same words. Rows that repeat an id and a text count as copies, and
    each has the same result. Different texts may share an id: they are compared
    like any others, and one of them at most stands for their group. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    bands, rows = band_shape(threshold, recall)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    signed = materialise(
        texts.mapInArrow(
            lean(_signatures(shingle_words, bands, rows)), "id long, key long, check long, bands array<long>"
        )
    )
    worded = signed.filter(F.size("bands") > 0)
    # Stored with a number for each class, since different texts may share an id.
    classes = materialise(
        worded.groupBy("key", "check")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.max("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    members = classes.filter("first IS NOT NULL").select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last"))
    near = connected_components(
        members.join(buckets.filter("head < last"), "band").select(F.col("node").alias("a"), F.col("head").alias("b"))
    )
    near = near.join(classes.select("node", "first", "key", "check", "copies"), "node")

    wanted = spark.sparkContext.broadcast(slot_set(near, _id_slot("first")))
    sets = texts.mapInArrow(
        lean(_shingle_sets(shingle_words, wanted)), "first long, key long, check long, size long, shingles binary"
    )
    near = materialise(near.join(sets, ["first", "key", "check"]))
    blocks = near.groupBy("component").agg(
        F.ceil(
            F.greatest(F.count(F.lit(1)) / BLOCK_CLASSES, F.sum("size") / BLOCK_SHINGLES)
        ).cast("int").alias("blocks")
    )
    # Every two blocks of a component meet in one cell.
    cells = (
        near.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "node",
            "copies",
            "shingles",
        )
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high", "block", "node")
    )
    checked = materialise(cells.mapInArrow(lean(_checked_links(threshold)), "node long, links long, root long"))
    groups = class_groups(checked.select(F.col("node").alias("a"), F.col("root").alias("b")), classes)
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))

    known = (
        classes.select("key", "check", "node", "first", "copies")
        .join(links, "node", "left")
        .join(groups, "node", "left")
    )
    found = signed.select("id", "key", "check", (F.size("bands") > 0).alias("worded")).join(
        known.withColumn("worded", F.lit(True)), ["key", "check", "worded"], "left"
    )
    group = F.coalesce("group", "first", "id")
    return found.select(
        F.col("id").alias(id_column),
        F.coalesce("first", "id").alias("copy_id"),
        (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
        group.alias("group_id"),
        (F.coalesce(F.col("id") == group, group.isNull()) & F.coalesce("heads", F.lit(True))).alias("kept"),
    )


def ngram_jaccard_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents at a shingle similarity of 0.8."""
    return ngram_jaccard_groups(read_corpus(spark, root, "documents"))
