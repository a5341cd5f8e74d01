"""Text file readers that index lines in file order, even when a large file is split across tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawlake.operators.joins import join_lookup
from drawlake.scratch import materialize

LinePredicate = Callable[[Column], Column]

# Files that fit within both this limit and a single split are read as one value.
_SMALL_FILE_BYTES = 4 << 20

_SPLIT = ["_task", "_split"]


def read_lines(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Recursively read the files at `location` into `line_text` rows, with the file path as `file_id`."""
    text_df = spark.read.text(location, recursiveFileLookup=True)
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"), F.col("value").alias("line_text")
    )


def list_files(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Recursively list the `file_id` of each file at `location`, including empty files, without opening any."""
    # A scan skips empty files, but its underlying file listing includes them. The paths stay in the JVM.
    input_files = spark.read.text(location, recursiveFileLookup=True)._jdf.inputFiles()
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        input_files
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    files = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    # Normalize URIs without a host: the listing returns `file:///a` where a scan returns `file:/a`.
    return files.select(
        F.regexp_replace("value", "^([^:/]+):///", "$1:/").alias("file_id")
    )


def read_indexed_lines(
    spark: SparkSession, location: str | list[str], keep: LinePredicate | None = None
) -> DataFrame:
    """Read the lines matching the `keep` predicate and number them per file with a zero-based `line_index`.

    Lines are not cached or copied, so the files must not change while the result is in use. Each small file is
    indexed by the task that reads it, regardless of the file count. For large files, a first pass counts the
    lines per split, and the total of the preceding splits is added to each line's position within its split.
    """
    reader_session = _with_fixed_splits(spark)
    split_bytes = (
        reader_session._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    is_small = F.col("_metadata.file_size") <= min(split_bytes, _SMALL_FILE_BYTES)

    small_files = reader_session.read.text(
        location, wholetext=True, recursiveFileLookup=True
    ).filter(is_small)
    lines = _split_lines(F.col("value"))
    indexed = F.posexplode(
        F.filter(lines, lambda line: keep(line)) if keep else lines
    ).alias("line_index", "line_text")
    small_file_lines = small_files.select(
        F.col("_metadata.file_path").alias("file_id"), indexed
    )
    large_file_lines = read_lines(reader_session, location).filter(~is_small)
    large_file_lines = _index_by_split(
        large_file_lines.filter(keep(F.col("line_text"))) if keep else large_file_lines
    )

    # A union inherits the session of its first input, so start with an empty DataFrame in the caller's session.
    empty_df = spark.sql(
        "SELECT string(NULL) AS file_id, string(NULL) AS line_text, bigint(NULL) AS line_index WHERE false"
    )
    return empty_df.unionByName(large_file_lines).unionByName(small_file_lines)


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Create a session that pins the file split settings of `spark` against later config or executor changes."""
    settings = {
        # Opening a file costs about as much as parsing a hundred lines. Spark's default of 4 MB would limit a
        # task to 32 small files, and every task writes its own output files.
        "spark.sql.files.openCostInBytes": "4k",
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
    }
    settings |= {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith(("spark.sql.files.", "fs."))
    }
    reader_session = spark.newSession()
    for key, value in settings.items():
        reader_session.conf.set(key, value)
    return reader_session


def _split_lines(content: Column) -> Column:
    """Split file content like Spark's line reader, stripping any byte order mark. Accepts non-UTF-8 bytes."""

    def split_on_newlines(text: Column) -> Column:
        return F.split(
            F.replace(
                F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
            ),
            "\n",
        )

    raw_bytes = content.cast("binary")
    start_pos = F.when(content.startswith("\ufeff"), 4).otherwise(1)
    trailing_eol_length = (
        F.when(content.endswith("\r\n"), 2)
        .when(content.endswith("\n") | content.endswith("\r"), 1)
        .otherwise(0)
    )
    body = F.substr(
        raw_bytes, start_pos, F.length(raw_bytes) - start_pos + 1 - trailing_eol_length
    )
    binary_lines = F.transform(
        split_on_newlines(F.decode(body, "ISO-8859-1")),
        lambda line: F.encode(line, "ISO-8859-1"),
    )
    return F.when(
        F.is_valid_utf8(content), split_on_newlines(body.cast("string"))
    ).otherwise(binary_lines.cast("array<string>"))


def _index_by_split(lines: DataFrame) -> DataFrame:
    if lines.isEmpty():
        return lines.limit(0).withColumn("line_index", F.lit(0))
    split_start = F.col("_metadata.file_block_start")
    tagged_lines = lines.select(
        "*",
        F.spark_partition_id().alias("_task"),
        F.xxhash64("file_id", split_start).alias("_split"),
        split_start.alias("_start"),
        F.monotonically_increasing_id().alias("_place"),
    )
    splits = tagged_lines.groupBy("file_id", "_start", *_SPLIT)
    splits = splits.agg(F.min("_place").alias("first"), F.count("*").alias("size"))
    preceding_count = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("_start")
    ) - F.col("size")
    offsets = splits.select(*_SPLIT, (preceding_count - F.col("first")).alias("_shift"))
    lines_with_offsets = join_lookup(tagged_lines, materialize(offsets), _SPLIT)
    return lines_with_offsets.select(
        *lines.columns, (F.col("_place") + F.col("_shift")).alias("line_index")
    )
