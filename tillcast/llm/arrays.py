"""Vectorised steps that the operators' tasks share."""

from itertools import pairwise

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_RATIO_32 = np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """The number of its run for each element of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The totals of integers or flags between consecutive offsets, which cover all values."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    totals[filled] = np.add.reduceat(values, offsets[filled], dtype=np.int64)
    return totals


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which no column changes its value."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the runs of set flags. No run crosses an offset."""
    padded = np.concatenate([[False], flags, [False]])
    before, after = padded[:-1], padded[1:]
    edges = before != after
    edges[offsets] = True
    return np.flatnonzero(edges & after), np.flatnonzero(edges & before)


def covered(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in at least one of the ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    # A gap opens wherever all ranges that have begun have ended before the next begins.
    gap_starts = np.append(0, stops)
    gap_stops = np.append(starts, length)
    is_gap = gap_starts <= gap_stops
    edges = np.column_stack([gap_starts[is_gap], gap_stops[is_gap]]).ravel()
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def min_by_label(labels: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The least value of each label from 0 up."""
    least = np.full(int(labels.max()) + 1 if len(labels) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, labels, values)
    return least


def distinct_in_runs(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each of consecutive runs as a sorted set, and the sizes of these sets."""
    values = values.copy()
    offsets = lengths_to_offsets(lengths)
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    return values[is_new[:-1]], segment_sums(is_new[:-1], offsets)


def isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position, a hash of the ``width`` hashes from there on."""
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window of ``width`` that fits."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of ``width`` start that fit into a run, and how many each run has."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts
