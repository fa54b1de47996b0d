"""BPE encoding by forced-boundary splitting, and decoding, matching the ``tokenizers`` library.

Two bytes that are not adjacent in any vocabulary token can never be merged, which forces a token
boundary between them. Pre-tokens are split at all such pairs, the fragments are encoded
independently, and their ids are concatenated. This breaks up long runs such as unspaced scripts and
encoded blobs, and lets a whole batch of short fragments be merged in one array operation per step.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.documents import valid_text
from tillcast.llm.hash_table import HashTable
from tillcast.llm.tasks import Columns, add_columns
from tillcast.llm.texts import Texts, distinct, pack, unpack
from tillcast.llm.vocabulary import Vocabulary, byte_symbols, find_whitespace_starts

ID_TYPE = np.dtype("<u4")
_ENCODE_CHUNK_BYTES = 3 << 20
_MAX_BATCHED_SYMBOLS = 48
_REMOVED_SYMBOL = -1


def encode_documents(
    docs: DataFrame, tokenizer_path: str, *, decode: bool = False
) -> DataFrame:
    """Tokenize each full text, adding ``n_tokens`` and ``token_ids`` (little-endian uint32).

    No special tokens are added, but any that appear literally in the text are encoded as such. Null
    and empty texts have no tokens, and invalid UTF-8 is read as U+FFFD. If ``decode`` is true, the
    same pass also adds the ``decoded`` column described in :func:`decode_documents`.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(Vocabulary(tokenizer_path)))

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = codec.value.encode(Texts.of(chunk["text"]))
        columns = {"n_tokens": np.diff(offsets), "token_ids": pack(ids, offsets)}
        return columns | (
            {"decoded": codec.value.decode(ids, offsets)} if decode else {}
        )

    schema = "n_tokens long, token_ids binary" + (", decoded string" if decode else "")
    return add_columns(
        docs, {"text": valid_text()}, encode_chunk, schema, _ENCODE_CHUNK_BYTES
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed ``token_ids`` into a ``decoded`` text column, including special tokens.

    If the tokenizer has no decoder, the raw token strings are joined with spaces. Null ids decode
    to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(
        Codec(Vocabulary(tokenizer_path))
    )
    return add_columns(
        encoded,
        {"ids": F.col("token_ids")},
        lambda chunk: {"decoded": codec.value.decode(*unpack(chunk["ids"], ID_TYPE))},
        "decoded string",
    )


class Codec:
    """BPE encoder and decoder backed by a few megabytes of array lookup tables."""

    def __init__(self, vocabulary: Vocabulary):
        config = vocabulary.config()
        model = config["model"]
        decoder = config["decoder"] and config["decoder"]["type"]
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder} is not supported")
        symbol_to_byte = str.maketrans(
            byte_symbols(), bytes(range(256)).decode("latin-1")
        )

        self._vocabulary = vocabulary
        self._byte_ids = np.array(
            [[ids[symbol + end] for symbol in byte_symbols()] for end in ("", suffix)],
            np.int32,
        )
        self.joinable = np.zeros((256, 256), bool)
        token_bytes = [
            token.removesuffix(suffix).translate(symbol_to_byte).encode("latin-1")
            for token in ids
        ]
        token_bytes = Texts.of(pa.array(token_bytes))
        pair_starts, _ = arrays.window_starts(token_bytes.offsets, 2)
        self.joinable[
            token_bytes.data[pair_starts], token_bytes.data[pair_starts + 1]
        ] = True

        # Merges listed earlier have higher priority. Priority 0 means the pair cannot be merged.
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [[ids[a], ids[b], ids[a + b]] for a, b in merge_pairs], np.int32
        )
        left, right, merged = merges.reshape(-1, 3)[::-1].T
        keys, indices = np.unique(_pair_keys(left, right), return_index=True)
        self._priorities = HashTable(keys, indices.astype(np.int32) + 1)
        self._merged = np.append(np.int32(_REMOVED_SYMBOL), merged)

        id_to_bytes = {
            token_id: (
                token.translate(symbol_to_byte).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in ids.items()
        } | {token_id: token for token, token_id in vocabulary.specials.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )
        self._separator = b"" if decoder else b" "

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        segments, _ = self._vocabulary.isolate_specials(texts)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[segments.offsets] = is_boundary[find_whitespace_starts(texts)] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        unique_words, word_indices = distinct(Texts(texts.data, boundaries).to_arrow())
        encoded = self._encode_words(unique_words).take(word_indices)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
        return encoded.values.to_numpy().view(ID_TYPE), offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            offsets = arrays.lengths_to_offsets(arrays.segment_sums(is_known, offsets))
        separator = pa.scalar(self._separator, pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), separator
        )
        try:
            return joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each special token or word (with its leading whitespace) as a list of ids."""
        specials = self._vocabulary.specials
        special_indices = pc.index_in(words, pa.array(list(specials), words.type))
        texts = Texts.of(
            self._normalise(pc.if_else(special_indices.is_null(), words, b""))
        )
        spans = self._vocabulary.pre_tokens(texts)
        pre_tokens = Texts.of(texts.cut(spans.starts, spans.stops))
        ids = self._encode_pre_tokens(pre_tokens)
        counts = arrays.segment_sums(
            ids != _REMOVED_SYMBOL, pre_tokens.offsets[spans.offsets]
        )

        is_special = special_indices.is_valid().to_numpy(zero_copy_only=False)
        special_ids = np.array(list(specials.values()), np.int32)[
            special_indices.drop_null().to_numpy()
        ]
        ids = np.insert(
            ids[ids != _REMOVED_SYMBOL],
            arrays.lengths_to_offsets(counts)[:-1][is_special],
            special_ids,
        )
        return pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(counts + is_special), ids
        )

    def _normalise(self, words: pa.Array) -> pa.Array:
        normalizers = self._vocabulary.normalizers
        words = words.cast(pa.large_string())
        if not normalizers:
            return words
        is_non_ascii = pc.invert(pc.string_is_ascii(words))
        normalise = self._vocabulary.tokenizer.normalizer.normalize_str
        normalised_non_ascii = list(
            map(normalise, words.filter(is_non_ascii).to_numpy(zero_copy_only=False))
        )
        normalised_ascii = (
            pc.ascii_lower(words) if {"type": "Lowercase"} in normalizers else words
        )
        return pc.replace_with_mask(
            normalised_ascii, is_non_ascii, pa.array(normalised_non_ascii, words.type)
        )

    def _encode_pre_tokens(self, pre_tokens: Texts) -> np.ndarray:
        """Return one entry per byte: each fragment's ids, right-padded with ``_REMOVED_SYMBOL``."""
        data = pre_tokens.data
        ends = pre_tokens.offsets[1:] - 1
        ids = self._byte_ids[0, data]
        ids[ends] = self._byte_ids[1, data[ends]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[pre_tokens.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        is_long = lengths > _MAX_BATCHED_SYMBOLS
        for start, length in zip(starts[is_long], lengths[is_long]):
            self._merge_one(ids[start : start + length])
        self._merge_many(ids, starts[~is_long], lengths[~is_long].astype(np.uint8))
        return ids

    def _merge_many(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place, batching fragments as the rows of a matrix.

        The matrix loses one column per merge. Shorter fragments are added when its width matches
        their length, and fully merged fragments are removed.
        """
        max_length = int(lengths.max(initial=0))
        row_starts = np.zeros(0, np.int64)
        rows = priorities = np.zeros((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            indices = new_starts[:, None] + np.arange(width)
            new_rows, ids[indices] = ids[indices], _REMOVED_SYMBOL
            new_priorities = np.zeros_like(new_rows)
            new_priorities[:, :-1] = self._priority(new_rows[:, :-1], new_rows[:, 1:])
            row_starts = np.append(row_starts, new_starts)
            rows = np.vstack([rows, new_rows])
            priorities = np.vstack([priorities, new_priorities])

            merge_pos = priorities.argmax(axis=1)
            max_priorities = priorities[np.arange(len(merge_pos)), merge_pos]
            can_merge = max_priorities > 0
            ids[row_starts[~can_merge, None] + np.arange(width)] = rows[~can_merge]
            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            row_starts = row_starts[can_merge]
            merge_pos = merge_pos[can_merge]
            shape = (can_merge.sum(), width - 1)
            rows = rows[keep_mask].reshape(shape)
            priorities = priorities[keep_mask].reshape(shape)
            rows[np.arange(len(merge_pos)), merge_pos] = self._merged[
                max_priorities[can_merge]
            ]
            for column in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((column >= 0) & (column < width - 2))
                left = column[row]
                priorities[row, left] = self._priority(
                    rows[row, left], rows[row, left + 1]
                )

    def _merge_one(self, ids: np.ndarray) -> None:
        """Apply BPE merges to a long fragment in place, in O(n log n) using a heap of pairs."""
        symbols, end = ids.tolist(), len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))
        priorities = [*self._priority(ids[:-1], ids[1:]).tolist(), 0]
        heap = [(-priority, pos) for pos, priority in enumerate(priorities) if priority]
        heapq.heapify(heap)
        while heap:
            neg_priority, pos = heapq.heappop(heap)
            if priorities[pos] != -neg_priority:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = (
                int(self._merged[-neg_priority]),
                _REMOVED_SYMBOL,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            priorities[pos] = priorities[removed_pos] = 0
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair_key = symbols[left] << 32 | symbols[next_pos[left]]
                    priorities[left] = self._priorities.get(pair_key)
                    if priorities[left]:
                        heapq.heappush(heap, (-priorities[left], left))
        ids[:] = symbols

    def _priority(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._priorities.lookup(_pair_keys(left, right).ravel()).reshape(
            left.shape
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32 | right).view(np.uint64)
