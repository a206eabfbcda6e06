"""Packing documents into training sequences: first-fit decreasing in random groups.

Documents are dealt into random groups of bounded size. A group is tokenised,
cut into pieces of at most one sequence, and packed by itself: from the longest
piece to the shortest, each goes into the first sequence with room for it, found
in a tournament tree of the space left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm.blobs import partitions_for
from tradeledger.llm.tables import read_corpus
from tradeledger.llm.tokens import text_encoder, vocabulary_path
from tradeledger.llm.words import texts_of
from tradeledger.llm.workers import lean, prepare_workers

SEQUENCE_TOKENS = 1024
GROUP_TEXT_BYTES = 16 << 20


class SpaceTree:
    """Tournament tree over the space left in each sequence; each node holds its larger child."""

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """The first sequence with room for ``length``, which it takes."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        found = node - self.leaves
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece. Lengths must be sorted from long to short."""
    full = int(np.searchsorted(-lengths, -capacity, side="right"))
    sequence, offset = np.arange(len(lengths)), np.zeros(len(lengths), dtype=np.int64)
    rest = lengths[full:].tolist()
    if rest:
        tree, filled = SpaceTree(len(rest), capacity), [0] * len(rest)
        for i, length in enumerate(rest, full):
            found = tree.take(length)
            sequence[i], offset[i] = full + found, filled[found]
            filled[found] += length
    return sequence, offset


def _pack(vocabulary: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        docs, ids = [], []
        for batch in batches:
            docs.append(batch.column(0))
            ids += encoder.documents(texts_of(batch.column(1)), end_id)
        if not ids:
            return
        docs = pa.chunked_array(docs).combine_chunks()
        total = np.array([len(x) // 4 for x in ids])
        pieces = -(-total // capacity)
        doc = np.repeat(np.arange(len(ids)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        length = np.minimum(total[doc] - start, capacity)
        # Ties are broken by document, so that a repeated task packs alike.
        order = np.lexsort((start, docs.fill_null(-1).to_numpy(zero_copy_only=False)[doc], -length))
        doc, start, length = doc[order], start[order], length[order]
        sequence, offset = first_fit_decreasing(length, capacity)
        sequence = sequence + (TaskContext.get().partitionId() << 32)
        for at in range(0, len(doc), 1024):
            part = slice(at, at + 1024)
            cut = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc[part], start[part], length[part])]
            yield pa.RecordBatch.from_arrays(
                [
                    docs.take(pa.array(doc[part])),
                    *[pa.array(x[part].astype(np.int64)) for x in (start, length, total[doc], sequence, offset)],
                    pa.array(cut, pa.binary()),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return run


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    group_text_bytes: int = GROUP_TEXT_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Pieces of all documents and their places in sequences of at most ``sequence_tokens``.

    A document is its token ids followed by ``end_id``; a null text is empty. One
    row for each piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian unsigned 32-bit integers). The pieces of a sequence,
    by offset, are its contents without gaps. Every row of ``documents`` is
    packed, also those that repeat or lack an id; other columns are ignored.
    """
    prepare_workers(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    total = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
    groups = partitions_for(total, group_text_bytes)
    # Texts take part so that rows which share an id do not pile up in one group.
    drawn = F.xxhash64("doc", F.crc32(F.col("text").cast("binary")), F.lit(seed))
    return rows.repartition(groups, drawn).mapInArrow(
        lean(_pack(vocabulary, sequence_tokens, end_id)),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    pieces = pack_documents(read_corpus(spark, root, "documents"), vocabulary_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
