import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_rows_with_duplicates,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm.bpe import Codec, decode_documents, encode_documents
from tillcast.llm.hash_table import HashTable
from tillcast.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from tillcast.llm.texts import Texts
from tillcast.llm.token_counts import count_tokens
from tillcast.llm.vocabulary import Vocabulary, get_tokenizer_path

# Text fragments that cover edge cases in pre-tokenization and normalization.
TEXT_FRAGMENTS = [
    *"'s 't 're 've 'm 'll 'd 'S ' '' s r e l 7 42 ½ ٣ . ?! </w> Σ ΑΣ İ ß ǅ 中文 한 😀 <| |>".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> é ́ ᄀ ᅡ \U00016e40".split(),
    *" \t\n\r\x0b\x0c\x1c\x00\x85\xa0  ​　",
    "  ",
    "hello",
]


def make_tokenizer_edge_case_rows():
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(1_500)
    ]
    texts += [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))
        for size in (48, 49, 900)
    ]
    return [
        *enumerate(texts, 2000),
        *make_rows_with_duplicates(),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, ENCODING_TOKENIZER])
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return Codec(Vocabulary(path))


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=5,
    )
)
def test_encoding_arbitrary_text_matches_reference_tokenizer(codec, library, texts):
    ids, offsets = codec.encode(Texts.of(pa.array(texts, pa.string())))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


def test_document_encoding_and_decoding_match_reference_tokenizer(spark, path, library):
    expected = []
    for doc_id, text, *_ in make_tokenizer_edge_case_rows():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), np.array(ids, "<u4").tobytes(), decoded))
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_tokenizer_edge_case_rows())
    )
    two_pass_df = decode_documents(encode_documents(docs_df, path), path)
    for result_df in (encode_documents(docs_df, path, decode=True), two_pass_df):
        assert collect_sorted_tuples(
            result_df, "doc_id", "n_tokens", "token_ids", "decoded"
        ) == sort_rows(expected)


def test_decoding_invalid_token_ids_matches_reference_tokenizer(codec, library):
    ids = [158, 10**6, 400, 10**6]
    decoded = codec.decode(np.array(ids, np.uint32), np.array([0, 0, 4]))
    assert decoded.to_pylist() == ["", library.decode(ids, skip_special_tokens=False)]


def test_most_byte_pairs_are_not_mergeable(codec):
    assert codec.joinable[ord("t"), ord("h")] and codec.joinable.mean() < 0.2


@pytest.mark.parametrize("limits", [{}, {"table_entries": 5, "cache_entries": 2}])
def test_token_counts_match_reference_regardless_of_table_and_cache_size(spark, limits):
    path = get_tokenizer_path(COUNTING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_tokenizer_edge_case_rows())
    )
    assert collect_sorted_tuples(
        count_tokens(docs_df, path, **limits), "doc_id", "n_tokens"
    ) == sort_rows(
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text, *_ in make_tokenizer_edge_case_rows()
    )


def test_invalid_utf8_is_read_as_replacement_character(spark):
    # The text intentionally contains an invalid UTF-8 byte (0xff).
    docs_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    path = get_tokenizer_path(COUNTING_TOKENIZER)
    assert encode_documents(docs_df, path, decode=True).first().decoded == "a�b"
    assert count_tokens(docs_df, path).first().n_tokens == 3


def test_empty_input_returns_no_rows(spark):
    path = get_tokenizer_path(COUNTING_TOKENIZER)
    empty_df = create_documents_df(spark, [])
    assert (
        count_tokens(empty_df, path).collect()
        == encode_documents(empty_df, path).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config(tmp_path, path):
    config = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a supported"):
        Vocabulary(str(tmp_path / "other.json"))


def test_hash_table_returns_stored_values_and_zero_for_missing_keys():
    keys = np.random.default_rng(0).permutation(5_000).astype(np.uint64) ** 2
    table = HashTable(keys[:2_048], np.arange(1, 2_049))
    expected = [*range(1, 2_049), *[0] * (5_000 - 2_048)]
    assert (
        table.lookup(keys).tolist() == list(map(table.get, keys.tolist())) == expected
    )
