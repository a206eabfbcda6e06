"""From raw documents to packed training sequences, in four stages.

Each stage works on what the one before it kept, written as Parquet in between.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm.decontaminate import benchmark_hits, is_contaminated
from tradeledger.llm.language_id import identify_languages, learn_profiles
from tradeledger.llm.ngram_join import ngram_jaccard_groups
from tradeledger.llm.packing import pack_documents
from tradeledger.llm.tables import read_corpus
from tradeledger.llm.tokens import vocabulary_path
from tradeledger.session import materialise


def _numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: each row of ``docs`` under a stored number of its own, since ids may be missing or repeat."""
    return materialise(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def _without(numbered: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row is not rejected; the list of rows is written first, so that its size is known."""
    return numbered.join(materialise(rejected.select("row")), "row", "left_anti").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told from any labels: those without any letter."""
    profiles = learn_profiles(docs)
    # As one column, so that no column of the documents is taken for a result.
    whole = docs.select("text", F.struct("*").alias("doc"))
    return identify_languages(whole, profiles, columns=["doc"]).filter("has_letter").select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: one with the smallest id, if any has an id."""
    docs = _numbered(docs)
    groups = ngram_jaccard_groups(docs.select("row", "doc.text"), "row").filter("n_links > 0")
    grouped = materialise(groups.select("row", "group_id").join(docs.select("row", "doc.doc_id"), "row"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = grouped.groupBy("group_id").agg(F.min(order).alias("first")).select("first.row")
    return _without(docs, grouped.join(first, "row", "left_anti"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    docs = _numbered(docs)
    hits = benchmark_hits(docs.select("row", "doc.text"), read_corpus(spark, sf_dir, "benchmark"), "row")
    return _without(docs, is_contaminated(hits).filter("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and their places in training sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
