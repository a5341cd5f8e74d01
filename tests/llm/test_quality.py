"""Test the compression-based quality classifier on held-out labels and edge-case input."""

from __future__ import annotations

from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from drawlake.llm.corpus import load_corpus
from drawlake.llm.quality import (
    QualityModel,
    fit_quality_model,
    fit_to_examples,
    score_quality,
)
from drawlake.llm.queries import corpus_quality_model, quality_scores
from tests.helpers import to_counter, make_df
from tests.llm.samples import EDGE_CASE_TEXTS, run_concurrently, prose


def junk(seed: int, words: int) -> str:
    """Generate synthetic low-quality text."""
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def models(spark):
    rows = [(n, prose(n, 150) if n % 2 else junk(n, 150), 7, 7) for n in range(60)]
    rows += [
        (60, None, 7, 7),
        (61, "", 7, 7),
        (None, "no id", 7, 7),
        (62, "disputed", 7, 7),
        *rows[:5],
    ]
    docs_df = make_df(spark, "doc_id bigint, text string, quality int, label int", rows)
    labels = [(n, n % 2) for n in range(62)]
    labels_df = make_df(spark, "doc_id bigint, quality int", labels)
    dirty_labels_df = make_df(
        spark,
        "doc_id bigint, quality int",
        [*labels, *labels, (None, 1), (3, None), (62, 0), (62, 1)],
    )
    return run_concurrently(
        plain=lambda: fit_quality_model(docs_df, labels_df),
        odd=lambda: fit_quality_model(docs_df.repartition(5), dirty_labels_df),
        only_bad=lambda: fit_quality_model(docs_df, labels_df.filter("quality = 0")),
        untaught=lambda: fit_quality_model(docs_df.limit(0), labels_df.limit(0)),
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, larger_dir):
    scored_df = quality_scores(spark, larger_dir).join(
        load_corpus(spark, larger_dir, "labels"), "doc_id"
    )
    score, predicted, label = np.array(
        scored_df.filter("held_out").select("score", "predicted", "quality").collect()
    ).T
    assert predicted[label == 1].mean() >= 0.95 and predicted[label == 0].mean() <= 0.1
    assert np.mean((score - label) ** 2) < 0.03


def test_supplement_reduces_false_negatives_from_shared_boilerplate(spark):
    notices = [prose(n, 80, 10**6).replace("w", "notice") for n in range(8)]
    bad = [junk(n, 100) for n in range(30)] + [
        f"{notices[n % 8]} {junk(30 + n, 100)}" for n in range(32)
    ]
    good = [prose(n, 400, 50_000) for n in range(600)] + [
        f"{notices[n % 8]} {prose(n, 60)}" for n in range(32)
    ]
    bad, good = ([text.encode() for text in texts] for texts in (bad, good))
    rows = [
        (f"{notice} {make_text(2000, 100)}", make_text is prose)
        for notice in notices
        for make_text in (prose, junk)
    ]
    docs_df = make_df(spark, "text string, is_good boolean", rows)

    def count_accepted_by_label() -> Counter:
        model = fit_to_examples(bad, good, good_share=0.9, dictionary_bytes=64 << 10)
        return to_counter(
            score_quality(docs_df, model).filter("predicted = 1"), "is_good"
        )

    with patch("drawlake.llm.quality._HARD_PIECES", 0):
        assert count_accepted_by_label()[True] <= 1
    supplemented_counts = count_accepted_by_label()
    assert supplemented_counts[True] >= 7 and supplemented_counts[False] == 0


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped = F.expr("if(crc32(cast(doc_id AS string)) % 4 = 2, 1 - quality, quality)")
    load_corpus(spark, sample_dir, "labels").withColumn(
        "quality", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    load_corpus(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_quality_model(spark, str(tmp_path)) == corpus_quality_model(
        spark, sample_dir
    )


def test_null_duplicate_and_conflicting_labels_do_not_affect_model(models):
    assert models["odd"].result() == models["plain"].result()


def test_training_examples_are_untruncated_and_within_count_and_byte_limits(spark):
    rows = [(n, prose(n, 150) if n % 2 else junk(n, 5), n % 2) for n in range(60)]
    docs_df = make_df(spark, "doc_id bigint, text string, quality int", rows)
    with patch("drawlake.llm.quality.fit_to_examples") as mock_fit:
        fit_quality_model(docs_df, docs_df, max_examples=10, max_bytes=5000)
    bad, good = mock_fit.call_args.args[:2]
    assert (len(bad), len(good)) == (10, 5) and sum(map(len, good)) <= 5000
    assert {text.decode() for text in bad + good} <= {text for _, text, _ in rows}


def test_scoring_handles_edge_cases_long_texts_and_column_collisions(spark, models):
    mostly_junk = prose(100, 2000) + junk(101, 400_000)
    mostly_good = junk(102, 2000) + prose(103, 50_000)
    texts = [*EDGE_CASE_TEXTS, mostly_junk, mostly_good]
    docs_df = make_df(
        spark, "text string, score int, _result int", [(text, 1, 2) for text in texts]
    )
    rows = score_quality(docs_df, models["plain"].result()).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and scores[None] == scores[""] == 0
    assert scores[mostly_junk] < 0.2 and scores[mostly_good] > 0.8
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.7)
        and row["_result"] == 2
        for row in rows
    )
    assert score_quality(docs_df.limit(0), models["plain"].result()).collect() == []


@pytest.mark.parametrize(("model", "predicted"), [("only_bad", 0), ("untaught", 1)])
def test_prediction_is_constant_when_a_training_class_is_missing(
    spark, models, model, predicted
):
    docs_df = make_df(spark, "text string", [(prose(1, 50),), (junk(2, 50),)])
    assert to_counter(score_quality(docs_df, models[model].result()), "predicted") == {
        predicted: 2
    }


def test_model_save_load_round_trip(spark, models, tmp_path):
    models["plain"].result().save(spark, f"{tmp_path}/model")
    assert QualityModel.load(spark, f"{tmp_path}/model") == models["plain"].result()
