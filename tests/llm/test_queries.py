"""Test the corpus queries on sample tables against reference SQL or the `tokenizers` library."""

from __future__ import annotations

import struct
import zlib
from functools import partial
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from drawlake.llm import queries
from drawlake.llm.corpus import CORPUS_SCHEMAS
from drawlake.query_sql import load_query_sql
from drawlake.sources.datasets import get_extract_path
from tests.comparison import assert_same_table
from tests.llm.samples import run_concurrently, load_reference_tokenizer

SQL_QUERIES = ("url_verdicts", "text_duplicates", "benchmark_overlap")
TOKEN_QUERIES = ("token_counts", "token_digests", "token_file_listing")


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    def run_query(name: str):
        return getattr(queries, name)(spark, sample_dir).toArrow()

    return run_concurrently(
        **{name: partial(run_query, name) for name in SQL_QUERIES + TOKEN_QUERIES}
    )


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[str]:
    return (
        pq.read_table(get_extract_path(sample_dir, "documents"))
        .sort_by("doc_id")["text"]
        .fill_null("")
        .to_pylist()
    )


def get_sorted_rows(results, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in results[name].result().sort_by("doc_id").select(columns).to_pylist()
    ]


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(results, sample_dir, name):
    with duckdb.connect() as connection:
        for table in CORPUS_SCHEMAS:
            connection.read_parquet(get_extract_path(sample_dir, table)).create_view(
                table
            )
        assert_same_table(
            results[name].result(),
            connection.sql(load_query_sql("drawlake.llm", name)).to_arrow_table(),
        )


def test_token_counts(results, texts):
    encodings = load_reference_tokenizer(queries.BYTE_TOKENIZER).encode_batch(
        texts, add_special_tokens=False
    )
    expected = [
        (len(text.encode()), len(tokens), len(tokens) > 1024)
        for text, tokens in zip(texts, encodings)
    ]
    assert (
        get_sorted_rows(results, "token_counts", "n_bytes", "n_tokens", "over_limit")
        == expected
    )


def test_token_digests(results, texts):
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    expected = []
    for tokens in tokenizer.encode_batch(texts, add_special_tokens=False):
        hash_inputs = " ".join(map(str, tokens.ids)), tokenizer.decode(
            tokens.ids, skip_special_tokens=False
        )
        expected.append(
            (len(tokens), *(sha256(text.encode()).hexdigest() for text in hash_inputs))
        )
    assert (
        get_sorted_rows(
            results, "token_digests", "n_tokens", "ids_sha256", "decoded_sha256"
        )
        == expected
    )


def test_token_file_listing(results, texts):
    start, expected = 0, []
    for tokens in load_reference_tokenizer(queries.BYTE_TOKENIZER).encode_batch(
        texts, add_special_tokens=False
    ):
        ids = [*tokens.ids, 0]
        expected.append(
            (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert (
        get_sorted_rows(results, "token_file_listing", "start", "n_tokens", "ids_crc32")
        == expected
    )
