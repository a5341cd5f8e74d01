"""Test BPE encoding and decoding against the `tokenizers` reference implementation."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drawlake.llm.arrays import list_column
from drawlake.llm.bpe import Decoder, decode_ids, encode_texts, text_encoder
from drawlake.llm.chunks import ChunkCache
from drawlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from drawlake.llm.vocabulary import read_tokenizer
from tests.helpers import make_df, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    load_reference_tokenizer,
    prose,
    tricky_texts,
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def coders(request):
    definition = read_tokenizer(request.param)
    return (
        load_reference_tokenizer(request.param),
        text_encoder(definition),
        Decoder(definition),
    )


@given(st.lists(tricky_texts, min_size=1, max_size=20))
@settings(deadline=None)
def test_encoding_matches_reference(coders, texts):
    reference, encoder, _ = coders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert list_column(*encoder.apply(pa.array(texts))).to_pylist() == expected


@given(
    st.lists(
        st.none() | st.lists(st.none() | st.integers(-5, 300) | st.integers(0, 51_000)),
        min_size=1,
    )
)
@settings(deadline=None)
def test_decoding_arbitrary_ids_matches_reference(coders, id_lists):
    reference, _, decoder = coders
    valid_id_lists = (
        [token for token in ids or [] if token is not None and token >= 0]
        for ids in id_lists
    )
    expected = [
        reference.decode(ids, skip_special_tokens=False) for ids in valid_id_lists
    ]
    assert (
        decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_handles_edge_cases_long_texts_and_column_name_collisions(spark, name):
    reference = load_reference_tokenizer(name)
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), "ab" * 20_000]
    docs_df = make_df(
        spark, "text string, IDS int, _result int", [(text, 1, 2) for text in texts]
    ).coalesce(2)
    single_pass = name == WORD_TOKENIZER
    result_df = (
        encode_texts(docs_df, name, decode=True)
        if single_pass
        else decode_ids(encode_texts(docs_df, name), name)
    )
    rows = result_df.collect()
    assert Counter(row.text for row in rows) == Counter(
        texts
    ) and "Exchange" not in get_physical_plan(result_df)
    for text, ids, passthrough, decoded in rows:
        assert (
            ids == reference.encode(text or "", add_special_tokens=False).ids
            and passthrough == 2
        )
        assert decoded == reference.decode(ids, skip_special_tokens=False)
        assert name == WORD_TOKENIZER or decoded == (text or "")


def test_empty_input(spark):
    assert (
        decode_ids(
            encode_texts(make_df(spark, "text string", []), WORD_TOKENIZER),
            WORD_TOKENIZER,
        ).collect()
        == []
    )


def test_cache_eviction_does_not_change_results():
    compute_counts = Counter()

    def to_code_points(chunks: list[str]) -> list[list[int]]:
        compute_counts.update(chunks)
        return [list(map(ord, chunk)) for chunk in chunks]

    cache = ChunkCache(to_code_points, max_bytes=20_000)
    for seed in range(30):
        text = "first " + prose(seed, 20, vocabulary=400)
        assert "".join(map(chr, cache.apply(pa.array([text]))[0])) == text
    assert compute_counts["first"] == 1 and max(compute_counts.values()) > 1


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(read_tokenizer(BYTE_TOKENIZER))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="unsupported"):
        read_tokenizer(str(tmp_path / "other.json"))
