"""Schemas and loader for a corpus, stored as a directory with one `<name>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawlake.sources.datasets import get_extract_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a corpus table, which is expected to have at least the columns listed in `CORPUS_SCHEMAS`."""
    if table_name not in CORPUS_SCHEMAS:
        raise ValueError(f"a corpus has no table {table_name!r}")
    return spark.read.parquet(get_extract_path(data_dir, table_name))
