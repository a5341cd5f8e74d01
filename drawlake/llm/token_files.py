"""Store a corpus as a single stream of token ids in binary shards that support random access during training.

The directory contains `shards/*.pfor` and `manifest`, a Parquet table mapping each `file` to its `start` offset in
the stream. A shard consists of data blocks (see `patched_blocks`), a block index, a document index and a footer.

Each task attempt writes to unique file names, and the manifest is written last, from the attempts that Spark
accepted. Files missing from the manifest are orphans left by lost executors and are never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from drawlake.llm.arrays import binary_column, list_column
from drawlake.llm.batches import WorkerSingleton, slice_batches, sanitize_text
from drawlake.llm.chunks import PackedChunkCache
from drawlake.llm.patched_blocks import (
    BLOCK_ENTRY,
    BLOCK_VALUES,
    block_bytes,
    pack_blocks,
    unpack_blocks,
)
from drawlake.llm.vocabulary import read_tokenizer
from drawlake.operators.scans import with_running_aggregates_by_block, sum_preceding
from drawlake.scratch import materialize
from drawlake.sources.folders import Location

DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("stop", "<i8"), ("has_id", "?")])

# Block count, document count and magic bytes.
_FOOTER = "<QQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_MAGIC = b"PFORIDS1"

_READ_TOKENS = 1 << 20
_TASKS_PER_BLOCK = 4096

# Document ids, flattened token ids, and each document's end offset.
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer: str,
    end_id: int,
    percentile: float = 90,
    shard_tokens: int = 1 << 27,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode full texts with the `tokenizers` library, append `end_id` to each, and write them in document id order.

    `output_dir` must not exist. A block's bit width covers `percentile` percent of its ids. A task rolls over to a
    new shard at a document boundary once the current one has `shard_tokens` ids. Texts are shuffled once, by range.

    A null or empty text is written as just the end id, and a long one spans as many blocks as it needs. Every row
    is written: duplicate ids are ordered by text hash, and null ids sort last. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    if not 0 < percentile <= 100 or not 0 <= end_id < 1 << 31:
        raise ValueError(
            "the percentile must be above 0 and up to 100, and the end id a non-negative int"
        )
    target = Location(docs.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    encoder = WorkerSingleton(
        docs.sparkSession, _build_library_encoder, read_tokenizer(tokenizer)
    )
    (target / "shards").make_folder()

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write = partial(
        _write_shards, _shards_uri(target), encoder, end_id, percentile, shard_tokens
    )
    shards = materialize(
        ordered.mapInArrow(
            write, "task bigint, file string, n_docs bigint, n_tokens bigint"
        )
    )
    block = F.floor(F.col("task") / _TASKS_PER_BLOCK)
    manifest = with_running_aggregates_by_block(
        shards, [], ["task", "file"], block, start=sum_preceding(F.col("n_tokens"))
    )
    manifest.drop("task").write.parquet((target / "manifest").path)


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read token files into one row per document: `doc_id`, its `start` offset in the stream, `n_tokens` and `ids`.

    With `as_bytes`, `ids` is a single binary value of little-endian 32-bit integers instead of an array.
    """
    source = Location(spark, input_dir)
    manifest = spark.read.schema("file string, start bigint").parquet(
        (source / "manifest").path
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return partitioned_manifest.mapInArrow(
        partial(_read_shards, _shards_uri(source), as_bytes), schema
    )


class Shard:
    """A reader for one token file. It needs no Spark session and reads only the blocks in the requested range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER_BYTES, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_docs, _ = struct.unpack(_FOOTER, footer)
        index_size = n_blocks * BLOCK_ENTRY.itemsize + n_docs * DOCUMENT_ENTRY.itemsize
        indexes = file.read_at(index_size, footer_offset - index_size)
        self.blocks = np.frombuffer(indexes, BLOCK_ENTRY, n_blocks)
        self.documents = np.frombuffer(
            indexes, DOCUMENT_ENTRY, n_docs, self.blocks.nbytes
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, relative to the beginning of this shard."""
        if not 0 <= start < stop <= self.documents["stop"][-1]:
            raise IndexError(f"the shard has no ids from {start} to {stop}")
        index = self.blocks[start // BLOCK_VALUES : (stop - 1) // BLOCK_VALUES + 1]
        payload = self._file.read_at(
            int(block_bytes(index).sum()), int(index["start"][0])
        )
        return unpack_blocks(np.frombuffer(payload, np.uint8), index)[
            start % BLOCK_VALUES :
        ][: stop - start]


def _shards_uri(directory: Location) -> str:
    return quote((directory / "shards").qualified(), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def _build_library_encoder(definition: str) -> PackedChunkCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode, add_special_tokens=False)
    return PackedChunkCache(lambda chunks: (encode(chunk).ids for chunk in chunks))


def _write_shards(
    uri: str,
    encoder: WorkerSingleton,
    end_id: int,
    percentile: float,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def encode(docs: pa.RecordBatch) -> _EncodedBatch:
        ids, offsets = encoder.get().apply(docs["text"])
        return (
            docs["doc_id"],
            np.insert(ids, offsets[1:], end_id),
            offsets[1:] + np.arange(1, len(offsets)),
        )

    filesystem, root = arrow_fs.FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    encoded = map(encode, slice_batches(batches))
    for shard_number, first_batch in enumerate(encoded):
        filename = f"{partition_id:06d}-{shard_number:06d}-{uuid.uuid4().hex}.pfor"
        with filesystem.open_output_stream(f"{root}/{filename}") as out:
            n_docs, n_tokens = _write_shard(
                out, chain([first_batch], encoded), percentile, shard_tokens
            )
        # The worker outlives the task, and Arrow's memory pool would otherwise retain the freed buffers.
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {
                "task": [partition_id],
                "file": [filename],
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )


def _write_shard(
    out: pa.NativeFile,
    encoded: Iterator[_EncodedBatch],
    percentile: float,
    target_tokens: int,
) -> tuple[int, int]:
    """Write documents until `target_tokens` is reached or the input ends. Only the two indexes stay in memory."""
    block_entries = []
    doc_entries = []
    n_tokens = 0
    pending_ids = np.empty(0, np.int32)

    def write_blocks(ids: np.ndarray) -> None:
        payload, index = pack_blocks(ids, percentile)
        index["start"] += out.tell()
        block_entries.append(index)
        out.write(payload)

    for doc_ids, ids, end_offsets in encoded:
        columns = doc_ids.fill_null(0), end_offsets + n_tokens, doc_ids.is_valid()
        doc_entries.append(np.rec.fromarrays(columns, DOCUMENT_ENTRY))
        n_tokens += len(ids)
        ids = np.concatenate((pending_ids, ids))
        full_blocks, pending_ids = np.split(ids, [len(ids) - len(ids) % BLOCK_VALUES])
        write_blocks(full_blocks)
        if n_tokens >= target_tokens:
            break
    write_blocks(pending_ids)

    n_docs = sum(map(len, doc_entries))
    out.write(b"".join(index.tobytes() for index in block_entries + doc_entries))
    out.write(struct.pack(_FOOTER, sum(map(len, block_entries)), n_docs, _MAGIC))
    return n_docs, n_tokens


def _read_shards(
    uri: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = arrow_fs.FileSystem.from_uri(uri)
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{root}/{manifest_entry['file']}") as file:
            shard, start = Shard(file), 0
            split_indices = (
                np.flatnonzero(np.diff(shard.documents["stop"] // _READ_TOKENS)) + 1
            )
            for doc_entries in np.split(shard.documents, split_indices):
                offsets = np.append(start, doc_entries["stop"])
                ids = shard.read(start, offsets[-1]).astype("<i4"), offsets - start
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_entries["doc_id"].copy(), mask=~doc_entries["has_id"]
                        ),
                        "start": manifest_entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": (
                            binary_column(*ids).cast(pa.binary())
                            if as_bytes
                            else list_column(*ids)
                        ),
                    }
                )
                start = offsets[-1]
