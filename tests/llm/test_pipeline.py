"""Test the corpus pipeline on sample documents plus synthetic test cases."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from drawlake.llm.corpus import CORPUS_SCHEMAS
from drawlake.llm.queries import WORD_TOKENIZER
from drawlake.sources.datasets import get_extract_path
from tests.helpers import make_arrow_table, make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    run_concurrently,
    load_reference_tokenizer,
    prose,
)

EDGE_CASE_SCHEMA = "doc_id bigint, text string, document int, predicted int, contaminated int, id int, ids int"
EDGE_CASE_ROWS = [
    (*row, 1, 0, 1, 2, 3)
    for row in [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (20, prose(0, 50_000))]
]


def write_corpus(folder, **tables: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            make_arrow_table(CORPUS_SCHEMAS[name], tables.get(name, [])),
            get_extract_path(str(folder), name),
        )
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, sample_dir) -> dict[str, list[tuple]]:
    extracts = {
        name: pq.read_table(get_extract_path(sample_dir, name))
        for name in ("documents", "labels", "benchmark")
    }
    tables = {
        name: [tuple(row.values()) for row in table.to_pylist()]
        for name, table in extracts.items()
    }
    good_ids = {doc_id for doc_id, quality, _ in tables["labels"] if quality == 1}
    # Reversing the word order keeps the text high quality without duplicating an existing document.
    words = " ".join(
        text for doc_id, text, *_ in tables["documents"] if doc_id in good_ids
    ).split()[::-7]
    clean, other, prefix, junk = (
        " ".join(words[start : start + 200]) for start in range(0, 800, 200)
    )
    benchmark_text = max((text for _, text in tables["benchmark"]), key=len)
    extra_texts = [
        clean,
        other,
        clean,
        f"{clean} the end",
        f"{prefix} {benchmark_text}",
        junk.upper().replace(" ", "!! "),
        None,
    ]
    tables["documents"] += [
        (10**6 + i, text, None, None, None) for i, text in enumerate(extra_texts)
    ]
    return tables


@pytest.fixture(scope="module")
def outcomes(spark, tables, tmp_path_factory):
    corpus_dir = write_corpus(tmp_path_factory.mktemp("full"), **tables)
    empty_dir = write_corpus(tmp_path_factory.mktemp("none"))
    good_row = (30, tables["documents"][-7][1], 1, 0, 1, 2, 3)
    edge_case_df = make_df(
        spark, EDGE_CASE_SCHEMA, [*EDGE_CASE_ROWS, good_row, good_row]
    ).coalesce(2)
    stages = {
        name: lambda stage=stage: stage(spark, edge_case_df, corpus_dir).collect()
        for name, stage in corpus_pipeline.STAGES
    }
    return good_row, run_concurrently(
        planted=lambda: dict(
            corpus_pipeline.run(spark, corpus_dir).select("doc_id", "ids").collect()
        ),
        empty=lambda: corpus_pipeline.run(spark, empty_dir).collect(),
        **stages,
    )


def test_drops_low_quality_duplicate_and_contaminated_documents_and_encodes_the_rest(
    tables, outcomes
):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    token_ids = outcomes[1]["planted"].result()
    assert {doc_id - 10**6 for doc_id in token_ids if doc_id >= 10**6} == {0, 1}
    assert len(token_ids) > 0.6 * len(tables["documents"])
    texts = {doc_id: text for doc_id, text, *_ in tables["documents"]}
    assert token_ids == {
        doc_id: tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        for doc_id in token_ids
    }


def test_each_stage_handles_edge_cases_and_preserves_colliding_columns(outcomes):
    good_row, results = outcomes
    inputs = Counter([*EDGE_CASE_ROWS, good_row, good_row])
    dropped = {
        name: inputs - Counter(map(tuple, results[name].result()))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert {None, ""} <= {
        row[1] for row in dropped["quality_classifier"]
    } and good_row not in dropped["quality_classifier"]
    assert dropped["jaccard_join"] == {EDGE_CASE_ROWS[11]: 1, good_row: 1}
    assert not dropped["decontamination"]
    assert Counter(row.doc_id for row in results["bpe_encoding"].result()) == Counter(
        r[0] for r in inputs.elements()
    )


def test_empty_corpus(outcomes):
    assert outcomes[1]["empty"].result() == []
