"""Source mixing: targets against repeated resharing, and the laws that any mix must keep."""

from collections import Counter, defaultdict

import pytest

from tradeledger.llm.mixing import PART_WORDS, mix_sources, shuffled, source_targets

pytest_plugins = ["odd_rows"]


def reshared(sizes, weights, repeats):
    """Targets by weight, resharing whatever exceeds a source's limit until nothing does."""
    filled, total = set(), sum(sizes)
    while True:
        rest = total - sum(repeats * sizes[i] for i in filled)
        share = sum(w for i, w in enumerate(weights) if i not in filled)
        targets = [repeats * s if i in filled else rest * weights[i] / share for i, s in enumerate(sizes)]
        above = {i for i, t in enumerate(targets) if t > repeats * sizes[i]}
        if not above:
            return targets
        filled |= above


@pytest.mark.parametrize("sizes", [[10, 1000, 40, 0, 900], [5, 5, 5, 5, 5], [0, 0, 0, 0, 0], [1, 2, 4, 8, 10**12]])
def test_targets(spark, sizes):
    weights = [5.0, 2.0, 1.0, 5.0, 2.0]
    rows = [(str(i) if i else None, s, w) for i, (s, w) in enumerate(zip(sizes, weights))]
    found = source_targets(spark.createDataFrame(rows, "source string, source_size long, weight double")).collect()
    assert {r.source: r.target for r in found} == {
        r[0]: pytest.approx(t) for r, t in zip(rows, reshared(sizes, weights, 3))
    }


@pytest.fixture(scope="module")
def uneven(spark):
    """One large source, one small one, one without a name and one without words."""
    rows = [(i, "w " * (i % 90), "large") for i in range(700)] + [(i, "a b c\td", "small") for i in range(50)]
    rows += [(None, "x " * 3000, None), (None, "x " * 3000, None), (1, None, "empty"), (1, " \n", "empty")]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, words int, row int")
    return shuffled(table.repartition(6))


def targets_of(documents):
    sizes = documents.groupBy("source").agg({"words": "sum"}).toDF("source", "source_size")
    return source_targets(sizes.selectExpr("*", "CASE source WHEN 'small' THEN 9D ELSE 1D END AS weight"))


def test_mix_follows_the_targets(uneven):
    sources = targets_of(uneven)
    parts = sorted(mix_sources(uneven, sources).collect(), key=lambda r: r.position)
    end = 0
    for part in parts:
        assert part.position == end
        end += part.words
    documents = {r.row: r for r in uneven.collect()}
    assert end == sum(d.words for d in documents.values())
    spoken, taken = Counter(), Counter()
    for part in parts:
        taken[part.source] += part.words
        spoken[part.row, part["round"], part["first"]] += 1
        assert part["first"] + part.words <= documents[part.row].words
    assert set(spoken.values()) == {1} and {r for _, r, _ in spoken} <= {0, 1, 2}
    target = {r.source: r.target for r in sources.collect()}
    assert all(abs(taken[s] - t) <= 2 * PART_WORDS for s, t in target.items())
    # Any prefix of the mix is in proportion, not only the whole.
    so_far = Counter()
    for part in parts:
        so_far[part.source] += part.words
        share = (part.position + part.words) / end
        assert all(abs(so_far[s] - share * t) <= 3 * PART_WORDS for s, t in target.items())


def test_reruns_agree(spark, odd_documents):
    def taken(partitions):
        documents = shuffled(odd_documents.repartition(partitions))
        counts = defaultdict(int)
        for part in mix_sources(documents, targets_of(documents)).join(documents.select("row", "id"), "row").collect():
            counts[part.id] += part.words
        return counts

    assert taken(1) == taken(7)


def test_no_documents(no_documents):
    documents = shuffled(no_documents)
    assert mix_sources(documents, targets_of(documents)).isEmpty()
