"""Loading and pre-tokenization for byte-level BPE tokenizers from the ``tokenizers`` library."""

import json
import os
import re
import sys
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tillcast.llm.texts import Texts, WordBoundaries

# Pre-tokenizer pattern for vocabularies with end-of-word markers. Drops whitespace and splits digits.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Contraction suffixes (after the apostrophe) that both supported pre-tokenizers split off.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNKNOWN, _SPACE, _LETTER, _NUMBER, _OTHER = range(5)
_CLASS_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def byte_symbols() -> str:
    """Return each byte's vocabulary symbol. Space and unprintable bytes map to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    )


class Vocabulary:
    """A tokenizer definition, loaded on the driver and sent to the executors with the job.

    Supports byte-level BPE models that use the standard byte-level pre-tokenizer or ``WORD_PATTERN``,
    with at most NFC and lowercase normalisation. Anything else is rejected rather than approximated.
    """

    def __init__(self, path: str):
        self._source = Path(path).read_text(encoding="utf-8")
        config = self.config()
        model = config["model"]
        added_tokens = config["added_tokens"]
        pre_tokenizer_steps = _get_component_steps(
            config["pre_tokenizer"], "pretokenizers"
        )
        self.normalizers = _get_component_steps(config["normalizer"], "normalizers")
        self.keeps_spaces = len(pre_tokenizer_steps) == 1
        self.specials = {
            token["content"].encode(): token["id"] for token in added_tokens
        }

        byte_level_step = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": self.keeps_spaces,
        }
        word_split_step = {
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        expected_steps = (
            [byte_level_step]
            if self.keeps_spaces
            else [word_split_step, byte_level_step]
        )
        allowed_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
        allowed_normalizers += [] if self.keeps_spaces else [_COLLAPSE_SPACES]
        model_options = "dropout", "continuing_subword_prefix", "ignore_merges"
        token_options = "single_word", "lstrip", "rstrip", "normalized"
        is_supported = (
            model["type"] == "BPE"
            and not any(model.get(option) for option in model_options)
            and not any(
                token[option] for token in added_tokens for option in token_options
            )
            and all(symbol in model["vocab"] for symbol in byte_symbols())
            and len(pre_tokenizer_steps) == len(expected_steps)
            and all(
                expected.items() <= step.items()
                for expected, step in zip(expected_steps, pre_tokenizer_steps)
            )
            and all(step in allowed_normalizers for step in self.normalizers)
        )
        if not is_supported:
            raise ValueError(f"{path} is not a supported byte-level BPE tokenizer")

    def config(self) -> dict:
        return json.loads(self._source)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._source)

    def isolate_specials(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Split texts at special tokens, returning all segments and the indices of the special ones."""
        data, match_spans = texts.data.tobytes(), []
        if any(special in data for special in self.specials):
            longest_first = sorted(self.specials, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, stop in pairwise(texts.offsets.tolist()):
                match_spans += [
                    match.span() for match in pattern.finditer(data, start, stop)
                ]
        spans = np.array(match_spans, np.int64).reshape(-1, 2)
        offsets = np.union1d(texts.offsets, spans)
        return Texts(texts.data, offsets), np.searchsorted(offsets, spans[:, 0])

    def pre_tokens(self, texts: Texts) -> WordBoundaries:
        """Find pre-token boundaries from adjacent character classes, matching the tokenizer's regex."""
        data = texts.data
        classes = _classify_bytes(texts.data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[texts.offsets] = True
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        if self.keeps_spaces:
            # Split off the last character of a whitespace run. A space joins the next pre-token.
            last_whitespace = np.flatnonzero(
                (classes == _SPACE) & is_split[1:] & ~is_text_boundary[1:]
            )
            is_split[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
            while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
                last_whitespace -= is_continuation
            is_split[last_whitespace] = True
        else:
            is_split[:-1] |= (classes == _NUMBER) & (data & 0xC0 != 0x80)

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        for suffix in CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[~is_text_boundary[starts + offset]]
                starts = starts[data[starts + offset] == letter]
            is_split[starts + 1], is_split[starts + 1 + len(suffix)] = False, True

        boundaries = np.flatnonzero(is_split)
        starts, stops = boundaries[:-1], boundaries[1:]
        if not self.keeps_spaces:
            is_non_space = classes[starts] != _SPACE
            starts = starts[is_non_space]
            stops = stops[is_non_space]
        return WordBoundaries(starts, stops, np.searchsorted(starts, texts.offsets))


def find_whitespace_starts(texts: Texts) -> np.ndarray:
    """Return the start of each whitespace run. Normalisation and pre-tokens never cross these."""
    is_space = _classify_bytes(texts.data) == _SPACE
    return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return [] if component is None else component.get(key, [component])


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of a valid UTF-8 buffer."""
    class_table = _classify_code_points(np.arange(256)).tobytes()
    classes = np.frombuffer(bytearray(data).translate(class_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = _classify_code_points(code_points).repeat(
        2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify and cache code points via ``tokenizers``, whose Unicode version may not be Python's."""
    class_cache = _get_class_cache()
    if len(uncached := np.unique(code_points[class_cache[code_points] == _UNKNOWN])):
        class_cache[uncached] = _OTHER
        for char_class, pattern in _CLASS_PATTERNS.items():
            matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
            matches = matcher.pre_tokenize_str("".join(map(chr, uncached)))
            class_cache[[ord(char) for char, _ in matches]] = char_class
    return class_cache[code_points]


@cache
def _get_class_cache() -> np.ndarray:
    return np.zeros(sys.maxunicode + 1, np.uint8)
