"""Convert raw documents to token ids: quality filtering, near-duplicate removal, decontamination and encoding.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the cluster's shared
directory, so losing an executor only recomputes tasks of the current stage. The filters leave retained rows and
their columns unchanged, even if a column name collides with an operator's. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.corpus import load_corpus
from drawlake.llm.decontamination import find_contamination
from drawlake.llm.jaccard import drop_near_duplicates
from drawlake.llm.quality import score_quality
from drawlake.llm.queries import corpus_quality_model, encode_and_verify
from drawlake.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null and empty texts are dropped."""
    scored_df = score_quality(
        _wrap_in_struct(docs),
        corpus_quality_model(spark, sf_dir),
        text_column="document.text",
    )
    return scored_df.filter(F.col("predicted") == 1).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Identical rows count as duplicates. Rows with no id or no words are excluded from comparison and retained.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap with the benchmark. Rows with no words are retained."""
    flagged_df = find_contamination(
        _wrap_in_struct(docs),
        load_corpus(spark, sf_dir, "benchmark"),
        text_column="document.text",
    )
    return flagged_df.filter(~F.col("contaminated")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null and empty texts have no ids."""
    return encode_and_verify(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` in order to the documents in a corpus directory."""
    docs = load_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct so that added columns cannot overwrite the input columns."""
    return docs.select(F.struct("*").alias("document"))
