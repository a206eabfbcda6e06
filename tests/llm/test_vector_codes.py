"""Vector codes against plain k-means in Python integers."""

import math

import numpy as np
import pytest

from tradeledger.llm.vector_codes import Balls, codebook_digest, compress_vectors, decompress

SCHEMA = "vec_id long, embedding array<double>, label int, error string, code int"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of integer vectors, each part compared with every entry."""
    dims = len(vectors[0]) // parts
    cut = [[v[p * dims : (p + 1) * dims] for v in vectors] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    codes, errors, books = [], [], []
    for points in cut:
        book = points[:entries]
        for done in range(rounds + 1):
            near = [min(range(len(book)), key=lambda e: (away(x, book[e]), e)) for x in points]
            if done < rounds:
                members = [[x for x, n in zip(points, near) if n == e] for e in range(len(book))]
                book = [
                    [sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, book)
                ]
        codes.append(near)
        errors.append([away(x, book[n]) for x, n in zip(points, near)])
        books.append(book)
    return list(zip(*codes)), [sum(e) for e in zip(*errors)], books


def test_codes_equal_plain_k_means(spark):
    draw = np.random.default_rng(4)
    rows = draw.integers(-30, 30, (70, 8)) / 8
    # Repeated rows give equal entries, and coarse values give many ties.
    rows = [*rows.tolist(), *rows[:9].tolist(), *rows[:3].tolist()]
    rows[1] = rows[0]
    table = [(i, v, i % 3 or None, "x", 1) for i, v in enumerate(rows)]
    odd = [None, [1.0, None], [math.nan] * 8, [math.inf, 1.0]]
    table += [(-1 - i, v, 0, "x", 1) for i, v in enumerate(odd)]
    found, books = compress_vectors(spark.createDataFrame(table, SCHEMA).repartition(4), parts=4, entries=6, scale=8)
    codes, errors, expected = plain_codes([[math.floor(8 * x) for x in v] for v in rows], 4, 6, 6)
    assert books.tolist() == expected
    got = sorted((r.vec_id, tuple(r.code), r.error, r.label) for r in found.collect())
    assert got == [(i, codes[i], errors[i], i % 3 or None) for i in range(len(rows))]


def test_any_entry_named_leads_to_the_nearest():
    draw = np.random.default_rng(5)
    entries, points = draw.integers(-9, 9, (12, 2)), draw.integers(-12, 12, (500, 2))
    away = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    best, least = Balls(entries).nearest(points, draw.integers(0, 12, 500))
    assert (best == away.argmin(axis=1)).all() and (least == away.min(axis=1)).all()


def test_odd_tables(spark):
    none, books = compress_vectors(spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA))
    assert none.isEmpty() and books.size == 0
    # Vectors of other lengths are filled up with zeros; an absent id comes last.
    rows = [(None, [1.0], 1, "x", 1), (2, [], 1, "x", 1), (2, [0.0] * 9, 1, "x", 1)]
    found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (8, 3, 2) and [r.error for r in found.collect()] == [0, 0, 0]
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1e30], 1, "x", 1)], SCHEMA))


def test_codes_stand_for_vectors_nearby(spark):
    rows = [(i, [i / 10, -i / 10], 1, "x", 1) for i in range(16)]
    found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    for r in found.select("vec_id", decompress("code", books).alias("vector")).collect():
        assert r.vector == pytest.approx([r.vec_id / 10, -r.vec_id / 10], abs=1 / 4096)
    assert len(codebook_digest(books)) == 64
