"""Joins by similarity and shared passages against brute force."""

import re
import tempfile
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from tradeledger.llm import ngram_join, vector_dedup
from tradeledger.llm.components import connected_components
from tradeledger.llm.decontaminate import benchmark_hits, is_contaminated
from tradeledger.llm.ngram_join import band_shape, ngram_jaccard_groups, shared_counts
from tradeledger.llm.vector_dedup import near_duplicate_vectors

pytest_plugins = ["odd_rows"]

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def smallest_reachable(ids, linked):
    found = list(ids)
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            if found[j] < found[i]:
                found[i], changed = found[j], True
    return found


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


def test_shared_counts_of_common_and_rare_elements():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 400, n)).astype(np.uint64) for n in draw.integers(0, 120, 70)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert (shared_counts(sets) == expected).all()


def test_bands_reach_the_recall_within_the_hash_budget():
    bands, rows = band_shape(0.8, 0.999, 256)
    assert bands * rows <= 256 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_jaccard_links_and_groups(odd_documents, odd_texts):
    rows = [(i, t) for i, t in odd_texts if i is not None]
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(1, len(w))))})
    near = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets)
        if i != j and a and b and len(a & b) >= 0.8 * len(a | b)
    ]
    links, group = Counter(i for i, _ in near), smallest_reachable([i for i, _ in rows], near)
    found = ngram_jaccard_groups(odd_documents).filter("doc_id IS NOT NULL").collect()
    assert Counter((r.doc_id, r.n_links, r.group_id) for r in found) == Counter(
        (rows[i][0], links[i], group[i]) for i in range(len(rows))
    )


def test_different_texts_that_share_an_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(7, text), (7, text + " more"), (7, "another text"), (9, text + " end"), (9, "a last one")]
    found = ngram_jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_links, r.group_id) for r in found) == Counter(
        [(7, 2, 7), (7, 2, 7), (9, 2, 7), (7, 0, 7), (9, 0, 9)]
    )
    assert sorted((r.doc_id, r.n_links) for r in found if r.kept) == [(7, 0), (7, 2), (9, 0)]


def test_links_count_once_however_blocks_are_cut(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 60)
    rows = [((i << 33) + 10 * i + j - 50, " ".join(f"w{i}x{k}" for k in range(50 + j))) for i in range(12) for j in range(2)]
    found = ngram_jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_links, r.group_id) for r in found} == {i: (1, rows[n - n % 2][0]) for n, (i, _) in enumerate(rows)}


def test_benchmark_passages(spark, odd_documents, odd_texts):
    texts = [t for _, t in odd_texts]
    items = [(1, texts[5]), (2, "a b"), (2, None), (3, texts[503 - 500]), (4, "?"), (None, texts[9])]
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])] |= {str(item)} if item else set()
    expected = Counter()
    for doc, text in odd_texts:
        w, hit, named = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    named |= windows[tuple(w[i : i + n])]
        expected[doc, len(w), len(hit), tuple(sorted(named)), 0 < len(hit) and 20 * len(hit) >= len(w)] += 1
    found = is_contaminated(benchmark_hits(odd_documents, spark.createDataFrame(items, "item_id long, text string")))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found.collect()) == expected


def test_vector_links(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 8))
    vectors = [*base.tolist(), *(base[:15] + draw.normal(size=(15, 8)) * 0.12).tolist(), *[base[0].tolist()] * 5]
    good = len(vectors)
    vectors += [None, [], [0.0] * 8, [1.0, None], [float("nan"), 1.0], [float("inf")] * 8, base[0, :7].tolist()]
    unit = base[:0].reshape(0, 8)
    unit = np.array(vectors[:good]) / np.linalg.norm(vectors[:good], axis=1, keepdims=True)
    near = [(i, j) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.95)) if i != j]
    links, group = Counter(i for i, _ in near), smallest_reachable(range(len(vectors)), near)
    found = near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        i: (links[i], group[i], group[i] == i) for i in range(len(vectors))
    }


def test_space_for_vectors_that_no_pivot_tells_apart(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", 50)
    draw = np.random.default_rng(5)
    base = draw.normal(size=(1500, 64))
    vectors = np.concatenate([base, base[:300] + draw.normal(size=(300, 64)) * 0.2])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = [(int(i), int(j)) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.95)) if i != j]
    links, group = Counter(i for i, _ in near), smallest_reachable(range(len(vectors)), near)
    folder = Path(spark.conf.get("spark.local.dir", None) or tempfile.gettempdir())
    shuffled = lambda: {f: f.stat().st_size for f in folder.glob("**/blockmgr-*/*/shuffle_*.data")}
    before = shuffled()
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(rows).collect()
    written = sum(size for f, size in shuffled().items() if f not in before)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (links[i], group[i]) for i in range(len(vectors))}
    assert len(near) >= 300 and 0 < written < 10 * vectors.nbytes


@pytest.mark.parametrize("job", [ngram_jaccard_groups, lambda d: benchmark_hits(d, d.withColumnRenamed("doc_id", "item_id"))])
def test_empty_tables(no_documents, job):
    assert job(no_documents).isEmpty()


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()


def test_different_vectors_that_share_an_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.01]), (2, [1.0, 0.02]), (3, [0.0, 1.0]), (3, [-1.0, 0.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (3, 0, 3, True)]
