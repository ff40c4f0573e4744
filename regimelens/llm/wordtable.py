"""The words of many texts as arrays: places, hashes, and hashes of any run of words.

Punctuation is left out and letters of Latin alphabets count as lower case, so a passage
has the same hashes wherever it stands and whatever marks are glued to its words.

Scripts written without spaces are cut behind characters picked by their hash, into words
about as long as those languages have: the cuts depend on the characters alone, so they
are the same wherever a passage stands.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_SPACES = b" \t\n\r\x0b\x0c\0"
_DIGITS = b"0123456789"
_UPPER = bytes(range(65, 91))
#: For every byte value: 0 punctuation, 1 part of a word, 2 space.
_KIND = np.array([2 if c in _SPACES else bytes([c]).isalnum() or c > 127 for c in range(256)], np.uint8)
_LOWER = np.array([bytes([c]).lower()[0] + 1 for c in range(256)], np.uint64)
_STOP = np.array([c in b".!?\n" for c in range(256)])
_DIGIT = np.array([c in _DIGITS for c in range(256)])
_CAPITAL = np.array([c in _UPPER for c in range(256)])
_MARK, _WORD, _SPACE, _SHORT, _LONG = range(5)
#: Characters beyond ASCII that are not plain letters, by code point: marks, spaces, and scripts without
#: spaces, with words of about two characters (Chinese, Japanese) or four (Thai, Lao, Burmese, Khmer).
_RANGES = (
    (0xA0, 0xA0, _SPACE), (0xA1, 0xA1, _MARK), (0xAB, 0xAB, _MARK), (0xBB, 0xBB, _MARK), (0xBF, 0xBF, _MARK),
    (0x60C, 0x60C, _MARK), (0x61B, 0x61B, _MARK), (0x61F, 0x61F, _MARK), (0x6D4, 0x6D4, _MARK), (0x964, 0x965, _MARK),
    (0xE00, 0xEFF, _LONG), (0x1000, 0x1049, _LONG), (0x104A, 0x104B, _SPACE), (0x104C, 0x109F, _LONG),
    (0x1780, 0x17D3, _LONG), (0x17D4, 0x17D6, _SPACE), (0x17D7, 0x17FF, _LONG), (0x2000, 0x200B, _SPACE),
    (0x2010, 0x2027, _MARK), (0x2028, 0x202F, _SPACE), (0x2030, 0x205E, _MARK), (0x3000, 0x3004, _SPACE),
    (0x3005, 0x3007, _SHORT), (0x3008, 0x303F, _SPACE), (0x3040, 0x30FF, _SHORT), (0x3400, 0x4DBF, _SHORT),
    (0x4E00, 0x9FFF, _SHORT), (0xF900, 0xFAFF, _SHORT), (0xFF01, 0xFF0F, _SPACE), (0xFF1A, 0xFF20, _SPACE),
    (0xFF3B, 0xFF40, _SPACE), (0xFF5B, 0xFF65, _SPACE), (0xFF66, 0xFF9D, _SHORT), (0x20000, 0x3FFFF, _SHORT),
)
_EDGES = np.array([edge for first, last, _ in _RANGES for edge in (first, last + 1)])
_CLASSES = np.array([_WORD] + [kind for _, _, found in _RANGES for kind in (found, _WORD)], np.uint8)
#: Marks beyond ASCII that end a sentence.
_ENDS = np.array([ord(c) for c in "。！？．｡।॥؟۔။។៕"])
_powers = {_FACTOR: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, size: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    known = _powers[base]
    while len(known) < size:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = _powers[base] = np.concatenate([known, known * step])
    return known[:size]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power(_FACTOR, len(values)))])


def _ranges(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def _beyond_ascii(data: np.ndarray, kind: np.ndarray, stop: np.ndarray) -> np.ndarray | None:
    """Correct ``kind`` and ``stop`` where characters of several bytes stand.

    Returns for every byte whether a word ends behind it, as 1, plus 2 within scripts
    without spaces; None if there are no such scripts.
    """
    lead = np.flatnonzero(data >= 0xC2)
    if not len(lead):
        return None
    top = data[lead]
    size = 2 + (top >= 0xE0) + (top >= 0xF0)
    code = top.astype(np.int64) & (0x7F >> size)
    for i in (1, 2, 3):
        longer = size > i
        code[longer] = code[longer] << 6 | data[lead[longer] + i] & 63
    found = _CLASSES[np.searchsorted(_EDGES, code, "right")]
    # A sentence of the scripts with long words ends with a space.
    spaced = lead[found == _LONG] + 3
    stop[spaced[data[spaced] == 32]] = True
    stop[lead[np.isin(code, _ENDS)]] = True
    dense = found >= _SHORT
    for i in range(4):
        inner = (size > i) & (found != _WORD)
        kind[lead[inner] + i] = np.where(dense, _WORD, found)[inner]
    if not dense.any():
        return None
    cuts = np.zeros(len(data), np.uint8)
    for i in range(4):
        inner = dense & (size > i)
        cuts[lead[inner] + i] = 2
    drawn = code.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(30)
    ends = dense & (drawn < np.where(found == _SHORT, 2, 1))
    cuts[lead[ends] + size[ends] - 1] = 3
    return cuts


@dataclass
class Words:
    """One entry per word, in order; ``start`` and ``end`` are bytes of the word's own text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    stops: np.ndarray  # whether a sentence ends behind the word
    digit: np.ndarray  # whether it begins with a digit
    capital: np.ndarray  # whether it begins with a capital, followed by none
    bounds: np.ndarray  # the first word of each text, and the number of words

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        raw = [t.encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
        begins = np.cumsum([0] + [len(r) + 1 for r in raw])[:-1]
        kind, stop = _KIND[data], _STOP[data]
        cuts = _beyond_ascii(data, kind, stop)
        kept = np.flatnonzero(kind).astype(np.int32)
        inside = np.concatenate([[False], kind[kept] == 1, [False]])
        apart = inside[1:] != inside[:-1]
        if cuts is not None:
            near = cuts[kept]
            apart[1:-1] |= (near[:-1] == 3) | (near[:-1] > 1) & (near[1:] < 2) | (near[:-1] < 2) & (near[1:] > 1)
        first = np.flatnonzero(inside[1:] & apart)
        last = np.flatnonzero(inside[:-1] & apart)
        chars = data[kept]
        start, end = kept[first], kept[last - 1] + 1 if len(last) else kept[first]
        stops = np.cumsum(stop, dtype=np.int32)
        following = np.append(start[1:], len(data) - 1) if len(start) else start
        text = np.searchsorted(begins, start, "right") - 1
        # In UTF-8 the accented capitals of Latin-1 stand 32 below their small letters, behind byte C3.
        accented = (np.append(0, chars[:-1])[:len(chars)] == 0xC3) & (chars >= 0x80) & (chars <= 0x9E)
        letters = _LOWER[np.where(accented, chars + 32, chars)]
        second = chars[np.minimum(first + 1, len(chars) - 1)] if len(chars) else chars
        return cls(text, start - begins[text], end - begins[text], _ranges(_sums(letters), first, last),
                   stops[following] > stops[end - 1], _DIGIT[chars[first]], _CAPITAL[chars[first]] & ~_CAPITAL[second],
                   np.searchsorted(text, np.arange(len(texts) + 1)))

    @cached_property
    def sums(self) -> np.ndarray:
        return _sums(self.hash)

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``start`` up to ``end``."""
        return _ranges(self.sums, start, end)
