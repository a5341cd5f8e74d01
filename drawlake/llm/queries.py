"""Queries that run each operator with its production settings on a full table in a corpus directory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.bpe import encode_texts
from drawlake.llm.corpus import load_corpus
from drawlake.llm.decontamination import find_contamination
from drawlake.llm.embeddings import embedding_groups
from drawlake.llm.extraction import extract_main_text
from drawlake.llm.jaccard import jaccard_groups
from drawlake.llm.quality import QualityModel, fit_quality_model, score_quality
from drawlake.llm.token_counts import count_tokens
from drawlake.llm.token_files import read_token_files, write_token_files
from drawlake.llm.urls import ALLOW, BLOCK, apply_url_rules
from drawlake.scratch import new_scratch_path

# Files in `$TOKENIZER_DIR`.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule from `URL_RULES`."""
    pages = load_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of `held_out` documents."""
    docs = load_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, corpus_quality_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(load_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the one to keep per group."""
    return embedding_groups(load_corpus(spark, data_dir, "embeddings"), threshold=0.98)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of three-word shingles, with a threshold of 0.9."""
    return jaccard_groups(
        load_corpus(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the length of its longest prefix within 1,024 tokens."""
    docs = load_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, BYTE_TOKENIZER, limit=1024).drop("text")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return encode_and_verify(load_corpus(spark, data_dir, "documents")).drop("ids")


def token_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, token count and token id checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        load_corpus(spark, data_dir, "documents"), output_dir, BYTE_TOKENIZER, end_id=0
    )
    stored = read_token_files(spark, output_dir, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a summary of the matched items and a contamination flag."""
    docs = load_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, load_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on 75% of the corpus labels, holding out the rest for evaluation."""
    labels = load_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(load_corpus(spark, data_dir, "documents"), labels)


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return each document's `ids` and `n_tokens`, with SHA-256 digests of the ids and the decoded text."""
    return encode_texts(
        docs.select("doc_id", "text"), WORD_TOKENIZER, decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
