"""Vectors compressed into short codes: a codebook for each part, trained by ball k-means.

Vectors become integers and are cut into equal parts. Each part position has a
codebook, and a part is stored as the number of its nearest entry. All
arithmetic is exact, so results do not depend on how rows are spread.

The parts assigned to an entry form a ball around it. By the triangle inequality,
a part at distance ``d`` from its entry can only be as near to entries within
``2 d`` of that one. So a ball's radius tells its neighbour entries; parts nearer to
their entry than half-way to the first neighbour, the stable core, are done, and
those in the ring that reaches the n-th neighbour are compared with n entries.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm.tables import read_corpus
from tradeledger.session import materialise, ship_package

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


class Balls:
    """The entries of one codebook, and for each entry the others by their distance to it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = _squares(entries[:, None], entries[None])
        np.fill_diagonal(apart, -1)  # each entry comes first in its own list
        self.others = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.others, axis=1)

    def nearest(self, points: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point (the lowest of equals) and its squared distance.

        ``near`` names an entry for each point. Any will do; the nearer it is, the less is compared.
        """
        distance = _squares(points, self.entries[near])
        best, least = near.copy(), distance.copy()
        radius = np.full(len(self.entries), -1)
        np.maximum.at(radius, near, distance)
        neighbours = (self.apart <= 4 * radius[:, None]).sum(axis=1) - 1
        ring = np.flatnonzero(neighbours[near] > 0)
        for rank in range(1, neighbours.max(initial=0) + 1):
            ring = ring[self.apart[near[ring], rank] <= 4 * distance[ring]]
            other = self.others[near[ring], rank]
            found = _squares(points[ring], self.entries[other])
            better = (found < least[ring]) | ((found == least[ring]) & (other < best[ring]))
            best[ring[better]], least[ring[better]] = other[better], found[better]
        return best, least


def _points(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _assigned(books: np.ndarray, points: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances, one column for each part; ``books`` is parts x entries x dimensions."""
    cut = points.reshape(len(points), len(books), -1)
    found = [Balls(book).nearest(cut[:, i], near[:, i]) for i, book in enumerate(books)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _codes(column: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, parts).astype(np.int64)


def _as_binary(codes: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())


def _encode(books):
    """Adds codes to ``id, label, point``; then, from rows that have codes, the final ones and their errors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = books.value
        parts, _, dims = entries.shape
        for batch in batches:
            points = _points(batch.column(2), parts * dims)
            first = batch.num_columns == 3
            near = np.zeros((len(points), parts), dtype=np.int64) if first else _codes(batch.column(3), parts)
            codes, errors = _assigned(entries, points, near)
            last = batch.column(2) if first else pa.array(errors.sum(axis=1))
            names = ["id", "label", "point", "code"] if first else ["id", "label", "error", "code"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), last, _as_binary(codes)], names=names)

    return run


def _sums(books):
    """Component sums and row counts of each entry's parts, one set for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = books.value
        parts, count, dims = entries.shape
        sums, rows = np.zeros(entries.shape, dtype=np.int64), np.zeros((parts, count), dtype=np.int64)
        for batch in batches:
            points = _points(batch.column(2), parts * dims)
            codes, _ = _assigned(entries, points, _codes(batch.column(3), parts))
            for part in range(parts):
                np.add.at(sums[part], codes[:, part], points[:, part * dims : (part + 1) * dims])
                rows[part] += np.bincount(codes[:, part], minlength=count)
        columns = [np.arange(sums.size), sums.ravel(), np.repeat(rows.ravel(), dims)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "total", "n"])

    return run


def _first_entries(rows: DataFrame, parts: int, entries: int, width: int) -> np.ndarray:
    """Codebooks made of the rows with the smallest ids; few rows give few entries."""
    first = rows.orderBy(F.col("id").asc_nulls_last(), "point").limit(entries).select("point").toArrow()
    return _points(first.column(0).combine_chunks(), width).reshape(-1, parts, width // parts).swapaxes(0, 1)


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts x entries x dimensions) they refer to.

    One row for each vector: the id and label columns, ``code`` (one byte for each
    part) and ``error`` (squared distance from the vector to what the code stands
    for). A component ``x`` counts as the integer ``floor(scale * x)``.

    Vectors that are null or hold a null or non-finite component are left out.
    Shorter vectors, and those whose length ``parts`` does not divide, are filled up
    with zeros. Repeated rows each count. Codebooks start from the rows with the
    smallest ids; rows without an id come last. An entry that is nearest to no part
    stays as it is. Components so large that squared distances overflow raise
    ``ValueError``. Other columns are ignored.

    Only codebooks and their sums, of ``parts * entries`` rows, pass through the driver.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so at most 256 entries")
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.col(label_column).alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    ).filter(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    longest, largest = rows.agg(
        F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))
    ).first()
    dims = max(1, -(-(longest or 0) // parts))
    if (largest or 0) * scale >= min(1 << 31, math.isqrt((1 << 61) // dims) // 2):
        raise ValueError(f"components as large as {largest} cannot be compared exactly at a scale of {scale}")
    point = F.transform("vector", lambda x: F.floor(x * scale).cast("int"))
    filled = F.concat(point, F.array_repeat(F.lit(0), F.lit(parts * dims) - F.size("vector")))
    rows = rows.select("id", "label", filled.alias("point"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    named = f"id {kinds['id']}, label {kinds['label']}"

    books = _first_entries(rows, parts, entries, parts * dims)
    if books.shape[1]:
        coded = materialise(
            rows.mapInArrow(_encode(spark.sparkContext.broadcast(books)), f"{named}, point array<int>, code binary")
        )
        for _ in range(rounds):
            sums = coded.mapInArrow(_sums(spark.sparkContext.broadcast(books)), "place long, total long, n long")
            moved = books.copy().ravel()
            for place, total, n in sums.groupBy("place").agg(F.sum("total"), F.sum("n")).collect():
                if n:
                    moved[place] = total // n
            books = moved.reshape(books.shape)
        rows = coded.mapInArrow(_encode(spark.sparkContext.broadcast(books)), f"{named}, error long, code binary")
    else:
        rows = rows.select("id", "label", F.lit(0).cast("long").alias("error"), F.lit(b"").alias("code"))
    return rows.select(F.col("id").alias(id_column), F.col("label").alias(label_column), "code", "error"), books


def decompress(code: str, books: np.ndarray, scale: int = SCALE):
    """A column expression: the vector that a code stands for, as an array of doubles."""
    table = F.lit([[[(x + 0.5) / scale for x in entry] for entry in book] for book in books.tolist()])
    number = lambda part: F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10).cast("int")
    return F.concat(*[F.get(table[part], number(part)) for part in range(len(books))])


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings as codes of 8 bytes, with the error of each and of all with its label."""
    codes, books = compress_vectors(read_corpus(spark, root, "embeddings"))
    codes = materialise(codes)
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"),
    )
