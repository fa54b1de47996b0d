"""Detection of keys, such as shingles, that occur in more than one distinct text."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm import arrays
from tillcast.llm.documents import text_bytes, text_digest
from tillcast.llm.skew import estimate_hot_keys
from tillcast.llm.tasks import (
    Columns,
    compute_bucket_count,
    map_chunks,
    map_groups,
    deduplicate_within_task,
)
from tillcast.llm.texts import Texts, distinct, pack, unpack

KEYS_PER_BUCKET = 3_000_000
HOT_KEY_COUNT_SENTINEL = np.iinfo(np.uint32).max
_DIGEST_DTYPE = np.dtype([("high", "u8"), ("low", "u8")])
# A packed row holds runs of keys. Each run belongs to one text, whose digest is stored only once.
_PACKED_BUCKET_SCHEMA = "bucket int, digests binary, lengths binary, keys binary"


def find_shared_keys(
    docs: DataFrame,
    extract_keys: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
    expected_keys: float,
    hot_count: int,
) -> DataFrame:
    """Return one row per text that shares a key with a different text.

    ``extract_keys`` returns each text's distinct 64-bit keys and the number of keys per text. The
    result contains the text's ``digest``, its shared ``keys`` (sorted and packed), and their
    document frequencies in ``holders``. Hot keys are salted across tasks, so their frequency is
    reported as ``HOT_KEY_COUNT_SENTINEL``, even if they only occur in duplicates of one text.
    """
    n_buckets = compute_bucket_count(docs.sparkSession, expected_keys, KEYS_PER_BUCKET)
    hot_keys = estimate_hot_keys(docs, lambda texts: extract_keys(texts)[0], hot_count)

    def partition_keys(chunks) -> Iterator[Columns]:
        for chunk in deduplicate_within_task(chunks, ["digest"]):
            digests, _ = unpack(chunk["digest"], _DIGEST_DTYPE)
            keys, lengths = extract_keys(Texts.of(chunk["text"]))
            text_ids = arrays.lengths_to_run_ids(lengths)
            partitioning_keys = keys ^ digests["low"][text_ids] * arrays.isin_sorted(
                keys, hot_keys.value
            )
            yield _pack_by_bucket(
                arrays.hash_bucket(partitioning_keys, n_buckets),
                digests,
                text_ids,
                keys=keys,
            )

    def count_doc_frequencies(packed_rows: pa.Table) -> Iterator[Columns]:
        digests, lengths, keys = _unpack_bucket_rows(packed_rows)
        # Deduplicate runs: copies of a text read by different tasks emit the same run.
        is_first = np.zeros(len(digests), bool)
        is_first[np.unique(_factorize_digests(digests), return_index=True)[1]] = True
        keys = keys[np.repeat(is_first, lengths)]
        digests = digests[is_first]
        offsets = arrays.lengths_to_offsets(lengths[is_first])
        doc_freqs = _count_key_occurrences(keys)
        doc_freqs[arrays.isin_sorted(keys, hot_keys.value)] = HOT_KEY_COUNT_SENTINEL
        shared = np.flatnonzero(doc_freqs > 1)
        text_ids = np.searchsorted(offsets, shared, "right") - 1
        bucket_ids = arrays.hash_bucket(digests["high"], n_buckets)[text_ids]
        yield _pack_by_bucket(
            bucket_ids, digests, text_ids, keys=keys[shared], holders=doc_freqs[shared]
        )

    def group_keys_by_text(packed_rows: pa.Table) -> Iterator[Columns]:
        digests, lengths, keys = _unpack_bucket_rows(packed_rows)
        digest_codes = _factorize_digests(digests)
        text_ids = np.repeat(digest_codes, lengths)
        order = np.lexsort((keys, text_ids))
        offsets = arrays.find_run_offsets(text_ids[order])
        unique_digests = digests[np.unique(digest_codes, return_index=True)[1]]
        yield {
            "digest": pack(unique_digests, np.arange(len(offsets))),
            "keys": pack(keys[order], offsets),
            "holders": pack(
                unpack(packed_rows["holders"], np.uint32)[0][order], offsets
            ),
        }

    bucketed = map_chunks(
        docs.select(text_bytes().alias("text"), text_digest()),
        partition_keys,
        _PACKED_BUCKET_SCHEMA,
    )
    key_counts = map_groups(
        bucketed,
        ["bucket"],
        count_doc_frequencies,
        f"{_PACKED_BUCKET_SCHEMA}, holders binary",
        n_buckets,
    )
    schema = "keys binary, holders binary, digest binary"
    return map_groups(key_counts, ["bucket"], group_keys_by_text, schema, n_buckets)


def _pack_by_bucket(
    bucket_ids: np.ndarray,
    digests: np.ndarray,
    text_ids: np.ndarray,
    **columns: np.ndarray,
) -> Columns:
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    text_ids = text_ids[order]
    bucket_offsets = arrays.find_run_offsets(bucket_ids)
    run_offsets = arrays.find_run_offsets(bucket_ids, text_ids)
    first_runs = np.searchsorted(run_offsets, bucket_offsets)
    return {
        "bucket": bucket_ids[bucket_offsets[:-1]],
        "digests": pack(digests[text_ids[run_offsets[:-1]]], first_runs),
        "lengths": pack(np.diff(run_offsets).astype(np.uint32), first_runs),
        **{
            name: pack(values[order], bucket_offsets)
            for name, values in columns.items()
        },
    }


def _unpack_bucket_rows(packed_rows: pa.Table) -> list[np.ndarray]:
    dtypes = {"digests": _DIGEST_DTYPE, "lengths": np.uint32, "keys": np.uint64}
    return [unpack(packed_rows[name], dtype)[0] for name, dtype in dtypes.items()]


def _factorize_digests(digests: np.ndarray) -> np.ndarray:
    return distinct(pack(digests, np.arange(len(digests) + 1)))[1]


def _count_key_occurrences(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    run_lengths = np.diff(arrays.find_run_offsets(keys[order])).astype(np.uint32)
    counts = np.empty(len(keys), np.uint32)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts
