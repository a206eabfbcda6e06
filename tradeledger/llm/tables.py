"""Readers for the corpus tables of a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table of the folder ``root``, with its fixed schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(root, name))
