"""Near-duplicate embeddings: an exact range join in a metric space cut up by pivots.

Unit vectors with a cosine of at least ``c`` lie within ``r = sqrt(2 - 2c)`` of
each other. Each vector belongs to the cell of its nearest pivot, and each cell is
cut into shells of similar distance from it. Every two shells meet once. By the triangle
inequality, a vector can be linked into another shell only if its distance from
that shell's pivot is within ``r`` of the shell's own, and it lies no further than
``r`` behind the plane between the two pivots; only such vectors are compared.

Shells are stored once and read again by the tasks that compare them, so the space
needed grows with the vectors, although the comparisons may grow with their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm.components import class_groups
from tradeledger.llm.tables import read_corpus
from tradeledger.llm.workers import BATCH_SETTING
from tradeledger.session import materialise, ship_package

COSINE = 0.95
# One pivot for so many vectors, but no more pivots than can be broadcast; no shell holds more vectors.
CELL_VECTORS = 4096
MOST_PIVOTS = 1024
# Vectors compared with a shell at once, and pairs of shells handed to a Python worker at once.
_TILE = 512
_PAIRS_AT_ONCE = 16


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors, filled up with zeros to ``width``, and their own widths."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = values
    # Scaled first, so that squares neither overflow nor vanish.
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True, initial=0), 1e-320)
    return out / np.linalg.norm(out, axis=1, keepdims=True), lengths


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * vectors @ pivots.T, 0))


def _homes(pivots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, _ = _matrix(batch.column(2), pivots.value.shape[1])
            far = _distances(vectors, pivots.value)
            home = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(home, pa.int64()), pa.array(far[np.arange(len(far)), home])],
                names=["node", "copies", "vector", "home", "distance"],
            )

    return run


_SHELL = "home long, nearest double, farthest double, node binary, copies binary, width binary, vectors binary"


def _shells(width: int, most: int):
    """Vectors in order of cell and distance, packed into one row for each shell."""

    def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        node, copies, vectors, home, distance = (c.chunk(0) for c in rows.columns)
        matrix, widths = _matrix(vectors, width)
        far = distance.to_numpy()
        blobs = [x.astype(np.int64).tobytes() for x in (node.to_numpy(), copies.to_numpy(), widths)]
        row = [home[0].as_py(), far.min(), far.max(), *blobs, matrix.tobytes()]
        types = [pa.int64(), pa.float64(), pa.float64(), *[pa.binary()] * 4]
        names = [c.split()[0] for c in _SHELL.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, parts, held = None, [], 0
        for batch in batches:
            homes = batch.column(3).to_numpy()
            cuts = np.flatnonzero(np.diff(homes)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(homes)]):
                while a < b:
                    if homes[a] != home or held == most:
                        if parts:
                            yield packed(parts)
                        home, parts, held = homes[a], [], 0
                    taken = min(b - a, most - held)
                    parts.append(batch.slice(a, taken))
                    a, held = a + taken, held + taken
        if parts:
            yield packed(parts)

    return run


class _Shell:
    """One shell as numpy arrays."""

    def __init__(self, home, nearest, farthest, node, copies, width, vectors):
        self.home, self.nearest, self.farthest = home, nearest, farthest
        self.node, self.copies, self.width = (np.frombuffer(x, np.int64) for x in (node, copies, width))
        self.vectors = np.frombuffer(vectors).reshape(len(self.node), -1)

    def reaching(self, other: _Shell, pivots: np.ndarray, reach: float) -> np.ndarray:
        """Positions of the vectors that may be linked to one of ``other``."""
        own, far = _distances(self.vectors, pivots[[self.home, other.home]]).T
        near = (far <= other.farthest + reach + 1e-9) & (far >= other.nearest - reach - 1e-9)
        if self.home != other.home:
            between = max(_distances(pivots[[self.home]], pivots[[other.home]])[0, 0], 1e-12)
            near &= (far**2 - own**2) / (2 * between) <= reach + 1e-9
        return np.flatnonzero(near)


def _compare(a: _Shell, b: _Shell, at_a: np.ndarray, at_b: np.ndarray, cosine: float) -> tuple[np.ndarray, ...]:
    """``node, other, links`` of linked vectors: how many links each has, and one node it is joined to.

    The joins connect all that the links connect, with at most two rows for each vector.
    """
    same = a.node[0] == b.node[0]
    single = b.vectors[at_b].astype(np.float32)
    links_a, links_b = np.zeros(len(a.node), np.int64), np.zeros(len(b.node), np.int64)
    group, joined = np.arange(len(b.node)), []
    for start in range(0, len(at_a), _TILE):
        tile = at_a[start : start + _TILE]
        # Single precision finds candidates, double precision decides.
        close = a.vectors[tile].astype(np.float32) @ single.T >= cosine - 1e-4
        if not close.any():
            continue
        i, j = np.nonzero(close)
        i, j = tile[i], at_b[j]
        exact = np.empty(len(i))
        for at in range(0, len(i), 1 << 16):
            part = slice(at, at + (1 << 16))
            exact[part] = np.einsum("ij,ij->i", a.vectors[i[part]], b.vectors[j[part]])
        linked = (exact >= cosine) & (a.node[i] != b.node[j]) & (a.width[i] == b.width[j])
        i, j = i[linked], j[linked]
        np.add.at(links_a, i, b.copies[j])
        if not same:
            np.add.at(links_b, j, a.copies[i])
        first = np.flatnonzero(np.diff(i, prepend=-1))
        for x, y in zip(first, np.append(first[1:], len(i))):
            groups = np.unique(group[j[x:y]])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
        joined.append((a.node[i[first]], b.node[j[first]], links_a[i[first]]))
    moved = np.flatnonzero((links_b > 0) | (group != np.arange(len(group))))
    joined.append((b.node[moved], b.node[group[moved]], links_b[moved]))
    return tuple(np.concatenate(x) for x in zip(*joined))


def _links(pivots, reach: float, cosine: float):
    """Links between the two shells of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = _Shell(*row[: len(row) // 2]), _Shell(*row[len(row) // 2 :])
                at_a, at_b = a.reaching(b, pivots.value, reach), b.reaching(a, pivots.value, reach)
                if len(at_a) and len(at_b):
                    columns = _compare(a, b, at_a, at_b, cosine)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "other", "links"])

    return run


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = COSINE
) -> DataFrame:
    """Links between all vectors with a cosine of at least ``cosine``, and their groups.

    One row for each input row: the id column, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (whether the two ids are equal).

    Vectors that are null, empty or zero, or hold a null or non-finite component,
    link with nothing; neither do vectors of different widths. Equal vectors are
    compared once. A row without an id is linked only to equal vectors. Rows that
    share an id are rows like any other; if it is the smallest of their group, all
    are kept. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(
        "vector", lambda x: x != 0
    )
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = materialise(
        rows.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        # Different vectors may share an id, so each gets a number of its own.
        .select(F.monotonically_increasing_id().alias("node"), "first", "copies", "vector")
    )
    compared = distinct.filter("first IS NOT NULL").drop("first")
    count, width = compared.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()

    known = distinct.select("vector", "node", "first", (F.col("copies") - 1).alias("links"))
    if count:
        pivots = min(MOST_PIVOTS, -(-count // CELL_VECTORS))
        drawn = compared.orderBy(F.xxhash64("vector"), "node").limit(pivots).select("vector").toArrow()
        points = spark.sparkContext.broadcast(_matrix(drawn.column(0).combine_chunks(), width)[0])
        housed = compared.mapInArrow(
            _homes(points), "node long, copies long, vector array<double>, home long, distance double"
        )
        shells = materialise(
            housed.repartitionByRange("home", "distance", "node")
            .sortWithinPartitions("home", "distance")
            .mapInArrow(_shells(width, CELL_VECTORS), _SHELL)
            .withColumn("shell", F.monotonically_increasing_id())
        )
        others = shells.select(*[F.col(c).alias(f"other_{c}") for c in shells.columns])
        pairs = shells.join(others, F.col("shell") <= F.col("other_shell")).drop("shell", "other_shell")
        reach = float(np.sqrt(2 - 2 * cosine))
        rows_at_once = spark.conf.get(BATCH_SETTING)
        spark.conf.set(BATCH_SETTING, _PAIRS_AT_ONCE)
        try:
            found = materialise(pairs.mapInArrow(_links(points, reach, cosine), "node long, other long, links long"))
        finally:
            spark.conf.set(BATCH_SETTING, rows_at_once)
        groups = class_groups(found.select(F.col("node").alias("a"), F.col("other").alias("b")), distinct)
        links = found.groupBy("node").agg(F.sum("links").alias("near"))
        known = known.join(links, "node", "left").join(groups, "node", "left")
    else:
        known = known.withColumns({"near": F.lit(0), "group": F.col("first")})

    component = F.coalesce("group", "first", "id")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_column),
        (F.coalesce("links", F.lit(0)) + F.coalesce("near", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def vector_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(read_corpus(spark, root, "embeddings"))
