"""A compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. A text that resembles the good examples compresses
better with the first. Logistic regression converts the compression gain (bytes saved per input byte) into a
probability. It is fitted on out-of-fold gains: each example is measured with dictionaries trained without it.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.batches import WorkerSingleton, annotate, sanitize_text
from drawlake.scratch import materialize

_COMPRESSION_LEVEL = 3
# Compress texts in chunks. Otherwise, back-references within a long text would outweigh the dictionary.
_PIECE_BYTES = 512
# Smooth each gain with this many bytes of typical text, since very short texts give noisy estimates.
_PRIOR_BYTES = 150
_FOLDS = 3
# Fraction of good chunks used to train the supplementary dictionary, and its size relative to the main one.
_HARD_PIECES, _SUPPLEMENT_SIZE = 0.05, 0.25
# Standard deviation of the Gaussian prior on the slope, which keeps it finite when the classes are separable.
_SLOPE_PRIOR_SCALE = 100
# Log-odds magnitude for a model trained on a single class.
_SATURATED_LOG_ODDS = 20.0

_MODEL_SCHEMA = "bad_dictionary binary, good_dictionary binary, usual_gain double, slope double, intercept double"


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the coefficients that map a text's gain over `usual_gain` to its log-odds of being good."""

    bad_dictionary: bytes
    good_dictionary: bytes
    usual_gain: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([astuple(self)], _MODEL_SCHEMA).coalesce(1).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        bad_dict, good_dict, *calibration = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(bytes(bad_dict), bytes(good_dict), *calibration)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 16 << 20,
    dictionary_bytes: int = 512 << 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a model on the full texts of `docs` that `labels` marks as good (1) or bad (0).

    Up to `max_examples` texts per class, totaling at most `max_bytes`, are sampled by id hash and collected to the
    driver. Examples are weighted by the frequency of their label.

    Rows with a null id, empty text, or invalid or conflicting labels are skipped, and duplicates count once.
    With no bad examples, the model classifies every text as good; with only bad examples, as bad.
    """
    label = F.col(label_column).cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .select(F.col(id_column).alias("id"), label.alias("label"))
        .dropna()
    )
    unique_labels = valid_labels.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    unique_labels = materialize(
        unique_labels.filter(F.col("label") == F.col("highest")).drop("highest")
    )
    label_counts = dict(unique_labels.groupBy("label").count().collect())

    bad_ids, good_ids = (
        unique_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
        for value in (0, 1)
    )
    texts = docs.select(
        F.col(id_column).alias("id"),
        sanitize_text(text_column).cast("binary").alias("text"),
    )
    sampled = texts.join(F.broadcast(bad_ids.union(good_ids)), "id").groupBy(
        "id", "label"
    )
    examples = materialize(
        sampled.agg(F.max("text").alias("text")).filter(F.length("text") > 0)
    )
    bad_texts, good_texts = (
        _collect_within_budget(examples.filter(F.col("label") == value), max_bytes)
        for value in (0, 1)
    )
    if not bad_texts or not good_texts:
        return QualityModel(
            b"",
            b"",
            intercept=-_SATURATED_LOG_ODDS if bad_texts else _SATURATED_LOG_ODDS,
        )
    return fit_to_examples(
        bad_texts,
        good_texts,
        label_counts[1] / (label_counts[0] + label_counts[1]),
        dictionary_bytes,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add `score`, the probability that the full text is good, and `predicted`: 1 if `score >= threshold`, else 0.

    The score depends only on the text. Null and empty texts score 0. Rows are scored independently, with no
    truncation, deduplication or shuffle. Input columns are preserved unless an output column has the same name.
    Empty input returns an empty DataFrame.
    """
    compressors = WorkerSingleton(
        docs.sparkSession, _Compressors, model.bad_dictionary, model.good_dictionary
    )
    calibration = replace(model, bad_dictionary=b"", good_dictionary=b"")
    scored = annotate(
        docs,
        partial(_compute_scores, compressors, calibration),
        [sanitize_text(text_column).cast("binary")],
        "score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_to_examples(
    bad_texts: list[bytes],
    good_texts: list[bytes],
    good_share: float,
    dictionary_bytes: int,
) -> QualityModel:
    """Train the dictionaries and calibrate by cross-validation, with `good_share` as the good class's prior."""
    fold_results = []
    for fold in range(_FOLDS):
        (bad_val, bad_train), (good_val, good_train) = _split(bad_texts, fold), _split(
            good_texts, fold
        )
        compressors = _Compressors(
            *_train_dictionaries(bad_train, good_train, dictionary_bytes)
        )
        fold_results.append(
            [
                *compressors.measure(bad_val + good_val),
                [0] * len(bad_val) + [1] * len(good_val),
            ]
        )
    bytes_saved, sizes, is_good = np.hstack(fold_results)

    weights = np.where(
        is_good, good_share / len(good_texts), (1 - good_share) / len(bad_texts)
    )
    baseline_gain = float(np.average(bytes_saved / sizes, weights=is_good))
    coefficients = _fit_logistic(
        _compute_gains(bytes_saved, sizes, baseline_gain), is_good, weights
    )
    return QualityModel(
        *_train_dictionaries(bad_texts, good_texts, dictionary_bytes),
        baseline_gain,
        *coefficients,
    )


class _Compressors:
    def __init__(self, *dictionaries: bytes):
        self._bad, self._good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            )
            for content in dictionaries
        )

    def measure(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return, per text, the bytes saved by the good dictionary over the bad one, and the uncompressed size."""
        compress_bad = self._bad.compress
        compress_good = self._good.compress
        bytes_saved = [
            sum(
                len(compress_bad(chunk)) - len(compress_good(chunk))
                for chunk in _pieces(text)
            )
            for text in texts
        ]
        return np.array(bytes_saved, float), np.fromiter(map(len, texts), float)


def _compute_scores(
    compressors: WorkerSingleton, line: QualityModel, texts: pa.Array
) -> list[np.ndarray]:
    bytes_saved, sizes = compressors.get().measure(texts.to_pylist())
    return [
        _logistic(
            line.slope * _compute_gains(bytes_saved, sizes, line.usual_gain)
            + line.intercept
        )
        * (sizes > 0)
    ]


def _compute_gains(
    bytes_saved: np.ndarray, sizes: np.ndarray, baseline_gain: float
) -> np.ndarray:
    return (bytes_saved - baseline_gain * sizes) / (sizes + _PRIOR_BYTES)


def _pieces(text: bytes) -> list[bytes]:
    return [
        text[start : start + _PIECE_BYTES]
        for start in range(0, len(text), _PIECE_BYTES)
    ]


def _collect_within_budget(examples: DataFrame, max_bytes: int) -> list[bytes]:
    """Collect full texts in id hash order, skipping any that exceed the remaining byte budget."""
    keyed = examples.select(F.xxhash64("id").alias("key"), "text")
    selected_keys = []
    for key, size in sorted(keyed.select("key", F.length("text")).collect()):
        if size <= max_bytes:
            selected_keys.append(key)
            max_bytes -= size
    keys_df = examples.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.int64())})
    )
    return [
        bytes(text)
        for _, text in sorted(keyed.join(F.broadcast(keys_df), "key").collect())
    ]


def _split(texts: list[bytes], fold: int) -> tuple[list[bytes], list[bytes]]:
    """Return a fold's validation and training sets, using all texts if the latter is empty. Duplicates share a fold."""
    validation, training = [], []
    for text in texts:
        (validation if zlib.crc32(text) % _FOLDS == fold else training).append(text)
    return validation, training or texts


def _train_dictionaries(
    bad: list[bytes], good: list[bytes], size: int
) -> tuple[bytes, bytes]:
    """Train the bad and good dictionaries, extending the latter with a supplement for the lowest-gain good chunks.

    Because bad text is scarcer, passages common to both classes may end up only in the bad dictionary.
    Without the supplement, every good text containing them would be penalized.
    """
    bad, good = (
        list(dict.fromkeys(chunk for text in texts for chunk in _pieces(text)))
        for texts in (bad, good)
    )
    bad_dict = _train_dictionary(bad, size)
    good_dict = _train_dictionary(good, size)
    bytes_saved, _ = _Compressors(bad_dict, good_dict).measure(good)
    hard_indices = np.argsort(bytes_saved, kind="stable")[
        : int(len(good) * _HARD_PIECES)
    ]
    return bad_dict, good_dict + _train_dictionary(
        [good[i] for i in hard_indices], int(size * _SUPPLEMENT_SIZE)
    )


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, split_point=1.0, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on, so use them as a raw-content dictionary.
        return b"\n".join([b"", *samples])[-size:]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit a weighted logistic regression with Newton's method and return its slope and intercept."""
    features = np.stack((values, np.ones(len(values))), axis=1)
    coefficients = np.zeros(2)
    penalty = np.diag([_SLOPE_PRIOR_SCALE**-2, 1e-9]) / len(values)
    for _ in range(50):
        probs = _logistic(features @ coefficients)
        hessian = (
            features.T @ (features * (weights * probs * (1 - probs))[:, None]) + penalty
        )
        coefficients += np.linalg.solve(
            hessian, features.T @ (weights * (targets - probs)) - penalty @ coefficients
        )
    return coefficients.tolist()
