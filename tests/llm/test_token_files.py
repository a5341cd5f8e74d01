"""Test that token IDs round-trip through packed blocks and shard files."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drawlake.llm.patched_blocks import pack_blocks, unpack_blocks
from drawlake.llm.queries import BYTE_TOKENIZER
from drawlake.llm.token_files import Shard, read_token_files, write_token_files
from tests.helpers import make_df, temporary_settings
from tests.llm.samples import EDGE_CASE_TEXTS, load_reference_tokenizer, prose

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (-7, prose(0, 30_000)),
    (3, "same id"),
    (3, "same id"),
]
ROWS += [(100 - i, prose(i, 10 * i)) for i in range(40)]


@given(st.integers(0, 1000), st.integers(1, 700), st.integers(0, 32), st.floats(1, 100))
@settings(deadline=None)
def test_pack_unpack_round_trip(seed, size, bits, percentile):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(0, 1 << bits, size) >> rng.integers(0, bits + 1, size)
    ).astype(np.uint32)
    assert (unpack_blocks(*pack_blocks(values, percentile))[:size] == values).all()


def test_byte_layout_of_block_with_outlier():
    values = 1000 + np.arange(256) % 4
    values[5] = 1000 + (0x1234 << 2 | 1)
    payload, index = pack_blocks(values, 90)
    assert index.tolist() == [(0, 1000, 1, 2, 2)]
    assert payload.tobytes() == b"\xaa" * 32 + b"\xcc" * 32 + b"\x05\x34\x12"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files") / "corpus"
    docs_df = make_df(
        spark,
        "doc_id bigint, text string, start int, ids int",
        [(*row, 1, 2) for row in ROWS],
    )
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with temporary_settings(spark, multi_partition_conf):
        write_token_files(
            docs_df, str(output_dir), BYTE_TOKENIZER, end_id=50256, shard_tokens=4000
        )
    return output_dir


def test_edge_case_long_and_duplicate_documents_round_trip_in_order(spark, folder):
    # Simulate a partial shard left by a task whose executor was lost.
    (folder / "shards" / "000000-000000-lost.pfor").write_bytes(b"cut off")
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    rows = read_token_files(spark, str(folder)).collect()
    rows.sort(key=lambda row: row.start)
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 50256)
        for doc_id, text in ROWS
    ]
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(expected)
    assert [row.doc_id for row in rows] == [
        *sorted(row[0] for row in ROWS if row[0] is not None),
        None,
    ]
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(row.ids) for row in rows)
    )


def test_shards_support_range_reads_without_spark(spark, folder):
    rows = sorted(
        read_token_files(spark, str(folder), as_bytes=True)
        .select("start", "ids")
        .collect()
    )
    token_ids = np.frombuffer(b"".join(ids for _, ids in rows), "<u4")
    manifest = spark.read.parquet(str(folder / "manifest")).collect()
    assert len(manifest) > 3
    for entry in manifest:
        with pa.OSFile(str(folder / "shards" / entry.file)) as file:
            shard, start, stop = Shard(file), entry.n_tokens // 3, entry.n_tokens - 1
            assert (
                shard.read(start, stop)
                == token_ids[entry.start + start : entry.start + stop]
            ).all()
            with pytest.raises(IndexError):
                shard.read(0, entry.n_tokens + 1)


def test_rejects_truncated_shard_and_existing_output(spark, folder):
    shard_bytes = max(
        (path.read_bytes() for path in (folder / "shards").iterdir()), key=len
    )
    with pytest.raises(ValueError):
        Shard(pa.BufferReader(shard_bytes[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(
            make_df(spark, "doc_id bigint, text string", []),
            str(folder),
            BYTE_TOKENIZER,
            0,
        )


def test_empty_input(spark, tmp_path):
    write_token_files(
        make_df(spark, "doc_id bigint, text string", []),
        f"{tmp_path}/none",
        BYTE_TOKENIZER,
        0,
    )
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []
