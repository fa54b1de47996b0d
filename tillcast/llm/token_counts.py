"""Exact token counting using a two-tier lookup of pre-token lengths, without shuffling pre-tokens.

A text's token count is the sum over its pre-tokens, and a small set of frequent pre-tokens makes up
most of any corpus. Their lengths in tokens are broadcast in a compact hash table that is probed one
batch at a time. Misses fall back to the tokenizer, behind an LRU cache kept for the worker's lifetime.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm import arrays
from tillcast.llm.documents import valid_text
from tillcast.llm.hash_table import HashTable
from tillcast.llm.tasks import Columns, add_columns, map_chunks
from tillcast.llm.texts import Texts, distinct
from tillcast.llm.vocabulary import Vocabulary, byte_symbols

_SAMPLE_TASKS = 8
_MAX_SAMPLE_FRACTION = 0.1


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    table_entries: int = 1 << 19,
    cache_entries: int = 1 << 18,
    sample_documents: int = 20_000,
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the ``tokenizers`` library produces for each full text.

    No special tokens are added, but a special token's string in a text counts as that token. Null
    and empty texts have zero tokens, and invalid UTF-8 bytes are treated as U+FFFD. The tokenizer
    must not normalise its input.

    The lookup table holds up to ``table_entries`` entries of 18 to 36 bytes each and is built from a
    random sample of about ``sample_documents`` texts. The table and cache affect only performance.
    """
    vocabulary = Vocabulary(tokenizer_path)
    if vocabulary.normalizers:
        raise ValueError(
            "This tokenizer normalises texts; take their counts from encode_documents"
        )
    length_table = _build_token_length_table(
        docs, vocabulary, table_entries, sample_documents
    )
    counter = docs.sparkSession.sparkContext.broadcast(
        _TokenCounter(vocabulary, length_table, cache_entries)
    )
    return add_columns(
        docs,
        {"text": valid_text()},
        lambda chunk: {"n_tokens": counter.value.count(Texts.of(chunk["text"]))},
        "n_tokens long",
    )


class _TokenCounter:
    def __init__(
        self, vocabulary: Vocabulary, length_table: HashTable, cache_entries: int
    ):
        self._vocabulary = vocabulary
        self._frequent = length_table
        self._cache_entries = cache_entries

    @cached_property
    def _cached_length(self) -> Callable[[bytes], int]:
        return lru_cache(self._cache_entries)(
            _make_token_length_function(self._vocabulary)
        )

    def count(self, texts: Texts) -> np.ndarray:
        segments, special_indices = self._vocabulary.isolate_specials(texts)
        boundaries = self._vocabulary.pre_tokens(segments)
        lengths = self._frequent.lookup(
            texts.hashes(boundaries.starts, boundaries.stops)
        ).astype(np.int32)
        misses = np.flatnonzero(lengths == 0)
        unique_pre_tokens, inverse = distinct(
            texts.cut(boundaries.starts[misses], boundaries.stops[misses])
        )
        fallback_lengths = map(
            self._cached_length, unique_pre_tokens.to_numpy(zero_copy_only=False)
        )
        lengths[misses] = np.fromiter(
            fallback_lengths, np.int32, len(unique_pre_tokens)
        )[inverse]
        counts = arrays.segment_sums(lengths, boundaries.offsets)
        counts[special_indices] = 1
        return arrays.segment_sums(
            counts, np.searchsorted(segments.offsets, texts.offsets)
        )


def _make_token_length_function(vocabulary: Vocabulary) -> Callable[[bytes], int]:
    tokenize = vocabulary.tokenizer.model.tokenize
    symbols = byte_symbols()
    return lambda pre_token: len(
        tokenize(pre_token.decode("latin-1").translate(symbols))
    )


def _build_token_length_table(
    docs: DataFrame, vocabulary: Vocabulary, max_entries: int, sample_documents: int
) -> HashTable:
    """Build a table, keyed by hash, from the top pre-tokens of a fixed number of sample partitions."""
    candidates_per_task = max(1, 2 * max_entries // _SAMPLE_TASKS)

    def find_frequent_pre_tokens(chunks) -> Iterator[Columns]:
        counts = Counter()
        for chunk in chunks:
            texts = Texts.of(chunk["text"])
            boundaries = vocabulary.pre_tokens(texts)
            unique_pre_tokens, inverse = distinct(
                texts.cut(boundaries.starts, boundaries.stops)
            )
            chunk_counts = zip(
                unique_pre_tokens.to_numpy(zero_copy_only=False),
                np.bincount(inverse).tolist(),
            )
            counts.update(dict(chunk_counts))
            if len(counts) > 4 * candidates_per_task:
                counts = Counter(dict(counts.most_common(candidates_per_task)))
        top_counts = {
            pre_token: count
            for pre_token, count in counts.most_common(candidates_per_task)
            if len(pre_token) < 256
        }
        if top_counts:
            top_pre_tokens = Texts.of(pa.array(list(top_counts)))
            yield {
                "key": top_pre_tokens.hashes(
                    top_pre_tokens.offsets[:-1], top_pre_tokens.offsets[1:]
                ).view(np.int64),
                "count": list(top_counts.values()),
                "length": list(
                    map(_make_token_length_function(vocabulary), top_counts)
                ),
            }

    sample_fraction = min(_MAX_SAMPLE_FRACTION, sample_documents / max(docs.count(), 1))
    sample = (
        docs.select("text").sample(sample_fraction, seed=0).repartition(_SAMPLE_TASKS)
    )
    candidates = map_chunks(
        sample.select(valid_text().alias("text")),
        find_frequent_pre_tokens,
        "key long, count long, length short",
    ).toArrow()
    keys, counts, lengths = (column.to_numpy() for column in candidates.columns)
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    top_indices = first_indices[
        np.argsort(-np.bincount(inverse, counts), kind="stable")[:max_entries]
    ]
    return HashTable(
        keys[top_indices].view(np.uint64), lengths[top_indices].astype(np.uint8)
    )
