"""Lookup tables indexed by Unicode code point, built once per process."""

import sys
import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np


class CharClass(IntEnum):
    OTHER = 0
    UPPER = 1
    LETTER = 2
    MARK = 3
    NUMBER = 4


@cache
def kinds() -> np.ndarray:
    """Return the :class:`CharClass` of each code point.

    Uppercase letters are ``UPPER``; all other letters are ``LETTER``.
    """
    class_by_prefix = {
        "L": CharClass.LETTER,
        "M": CharClass.MARK,
        "N": CharClass.NUMBER,
    }
    categories = np.array(
        list(map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))), "S2"
    )
    table = np.zeros(len(categories), np.uint8)
    prefixes = categories.astype("S1")
    for prefix, char_class in class_by_prefix.items():
        table[prefixes == prefix.encode()] = char_class
    table[categories == b"Lu"] = CharClass.UPPER
    return table


@cache
def folded() -> np.ndarray:
    """Return a table mapping letters and marks to lowercase and all other characters to a space."""
    table = np.arange(len(kinds()), dtype=np.uint32)
    uppercase = np.flatnonzero(kinds() == CharClass.UPPER)
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    table[np.isin(kinds(), [CharClass.OTHER, CharClass.NUMBER])] = ord(" ")
    return table
