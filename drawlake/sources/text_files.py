"""Write text files with explicit file names, which Spark's built-in writers do not support."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.operators.sizing import repartition_by_range_for_size
from drawlake.operators.skew import repartition_without_coalescing
from drawlake.sources.folders import Location

_COPY_BYTES = 16 << 20


def write_text_files(
    lines: DataFrame, output_dir: str, order_by: Sequence[Column | str]
) -> None:
    """Create `output_dir` with one file per `file_name`, containing its `line_text` values sorted by `order_by`.

    Lines are range-partitioned by file name and sort key, so a very large file is sorted and written in
    parallel as part files. Only the final concatenation runs in a single task. The output directory becomes
    visible once all files are complete.
    """
    target = Location(lines.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    staging = target.parent().staging()
    for subdir in ("pieces", "files"):
        (staging / subdir).make_folder()
    uri = quote(staging.path, safe=":/@").replace("s3a://", "s3://", 1)

    sorted_df = repartition_by_range_for_size(
        lines, lines.count(), "file_name", *order_by
    ).sortWithinPartitions("file_name", *order_by)
    content = F.concat("line_text", F.lit("\n")).cast("binary")
    parts_df = sorted_df.select("file_name", content).mapInArrow(
        partial(_write_part_files, uri), "file_name string, task int, piece string"
    )
    # Each task writes at most one part per file, so sorting by task gives the part order.
    sorted_parts = F.sort_array(F.collect_list(F.struct("task", "piece")))["piece"]
    files_df = (
        repartition_without_coalescing(parts_df, "file_name")
        .groupBy("file_name")
        .agg(sorted_parts.alias("pieces"))
    )
    files_df.mapInArrow(
        partial(_merge_part_files, uri), "file_name string"
    ).write.format("noop").mode("append").save()

    (staging / "files").move_to(target)
    filesystem, staging_path = arrow_fs.FileSystem.from_uri(uri)
    filesystem.delete_dir(staging_path)


def _write_part_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write this task's part of each file. Part names are unique per attempt, so retries do not conflict."""
    filesystem, root = arrow_fs.FileSystem.from_uri(uri)
    file_names, part_paths = [], []
    for file_name, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        file_names.append(file_name)
        part_paths.append(f"{root}/pieces/{uuid.uuid4().hex}")
        with filesystem.open_output_stream(part_paths[-1]) as out:
            for _, chunk in chunks:
                out.write(chunk)
    if file_names:
        partition_ids = pa.array(
            [TaskContext.get().partitionId()] * len(file_names), pa.int32()
        )
        yield pa.record_batch(
            {"file_name": file_names, "task": partition_ids, "piece": part_paths}
        )


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the file name and concatenated bytes for each run of consecutive lines in the same file."""
    for batch in batches:
        file_names, content = batch.columns
        runs = pc.run_end_encode(file_names)
        lines_by_run = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], content
        )
        for file_name, chunk in zip(
            runs.values, pc.binary_join(lines_by_run, pa.scalar(b"", content.type))
        ):
            yield file_name.as_py(), chunk.as_buffer()


def _merge_part_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge part files into their named output files, skipping any completed by an earlier task attempt."""
    filesystem, root = arrow_fs.FileSystem.from_uri(uri)
    for batch in batches:
        for file_name, part_paths in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if "/" in file_name or not file_name.strip("."):
                raise ValueError(f"not a plain file name: {file_name!r}")
            output_path = f"{root}/files/{file_name}"
            if not filesystem.get_file_info(output_path).is_file:
                filesystem.move(
                    (
                        part_paths[0]
                        if len(part_paths) == 1
                        else _concatenate(filesystem, root, part_paths)
                    ),
                    output_path,
                )
        yield batch.select(["file_name"])


def _concatenate(
    filesystem: arrow_fs.FileSystem, root: str, part_paths: list[str]
) -> str:
    merged_path = f"{root}/pieces/{uuid.uuid4().hex}"
    with filesystem.open_output_stream(merged_path) as out:
        for part_path in part_paths:
            with filesystem.open_input_stream(part_path) as source:
                shutil.copyfileobj(source, out, _COPY_BYTES)
    return merged_path
