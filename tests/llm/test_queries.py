"""Test the queries against the sample tables using production settings."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tillcast.llm import queries
from tillcast.llm.definitions import read_sql_definition
from tillcast.llm.vocabulary import get_tokenizer_path


@pytest.fixture
def beside_documents(spark, larger_folder):
    documents = pd.read_parquet(f"{larger_folder}/documents.parquet")

    def run_and_join_documents(query) -> pd.DataFrame:
        result_pdf = query(spark, larger_folder).drop("source").toPandas()
        assert sorted(result_pdf.doc_id) == sorted(documents.doc_id)
        return result_pdf.merge(documents, on="doc_id")

    return run_and_join_documents


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_dedup,
        queries.jaccard_join,
        queries.substring_dedup,
        queries.suffix_dedup,
    ],
)
def test_query_matches_reference_sql(spark, sample_folder, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(read_sql_definition(query.__name__)))
    assert_same_rows(query(spark, sample_folder), expected)


def test_each_source_is_within_one_percent_of_target(beside_documents):
    result_pdf = beside_documents(queries.source_mix)
    source_totals = result_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first"}
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * result_pdf["size"].sum())
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.01
    )


def test_40_shards_are_balanced_within_one_document(beside_documents):
    result_pdf = beside_documents(queries.kd_shards)
    shard_sizes = np.bincount(result_pdf.shard, result_pdf["size"], minlength=40)
    assert (
        len(shard_sizes) == 40
        and np.abs(shard_sizes - shard_sizes.mean()).max() <= result_pdf["size"].max()
    )


def test_outliers_match_low_quality_labels(beside_documents, larger_folder):
    labels = pd.read_parquet(f"{larger_folder}/labels.parquet")
    result_pdf = beside_documents(queries.quality_outliers).merge(labels, on="doc_id")
    retention_rates = result_pdf[~result_pdf.base_failed].groupby("quality").kept.mean()
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.99


def test_token_counts_match_reference_tokenizer(beside_documents):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.COUNTING_TOKENIZER))
    for row in beside_documents(queries.token_counts).itertuples():
        n_tokens = len(tokenizer.encode(row.text, add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens) == (len(row.text.encode()), n_tokens)
        assert row.over_limit == (n_tokens > 1024)


def test_bpe_round_trip_digests_match_reference_tokenizer(beside_documents):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.ENCODING_TOKENIZER))
    for row in beside_documents(queries.bpe_round_trip).itertuples():
        token_ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        assert row.n_tokens == len(token_ids)
        assert row.ids_sha256 == sha256(np.array(token_ids, "<u4")).hexdigest()
        assert row.decoded_sha256 == sha256(decoded.encode()).hexdigest()


def test_predicts_language_of_held_out_documents(beside_documents):
    result_pdf = beside_documents(queries.language_id)
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.98
