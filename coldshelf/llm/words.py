"""Words and word windows of many texts at once, as NumPy arrays. For use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")

# Byte translations that turn every separator into a space.
_WHITESPACE_TABLE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
_PUNCTUATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# The five primes of XXH64, and the length from which it reads its input in stripes.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` of each pair, concatenated."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values. Each step doubles the width, so few steps are needed."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        covered += step
    return hashes


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``first[t]`` up to ``first[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> Words:
        """Whatever stands between ASCII white space. A null text has no words."""
        return cls._split(texts, _WHITESPACE_TABLE)

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Runs of ASCII letters, digits and non-ASCII characters, in lower case. A null text has no words."""
        return cls._split(pc.utf8_lower(texts), _PUNCTUATION_TABLE)

    @classmethod
    def ascii_folded(cls, texts: pa.Array) -> Words:
        """Like ``folded``, but only A to Z are put in lower case."""
        return cls._split(texts, _PUNCTUATION_TABLE.lower())

    @classmethod
    def _split(cls, texts: pa.Array, separators: bytes) -> Words:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        offsets = np.cumsum([1] + [len(text) + 1 for text in encoded])
        # The padding allows eight bytes to be read from anywhere in a word.
        data = b" ".join([b"", *encoded, b" " * 8]).translate(separators)
        inside = np.frombuffer(data, np.uint8) != _SPACE
        borders = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = borders[::2].copy()
        ends = borders[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def _read(self, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Up to eight bytes from each position, as one number."""
        return (
            np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[at]
            & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

    def stems(self, lengths: Iterable[int]) -> Iterator[np.ndarray]:
        """For each length up to eight, a hash of so many first bytes of each word."""
        heads = self._read(self.starts, self.ends - self.starts)
        return (mix64(~(heads & _LOW_BYTE_MASKS[length])) for length in lengths)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, of any length."""
        lengths = self.ends - self.starts
        hashes = mix64(self._read(self.starts, lengths)) + lengths.view(np.uint64)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * ranges(np.ones_like(further), further)
        chunks = self._read(self.starts[word] + skipped, lengths[word] - skipped)
        placed = mix64(mix64(chunks) + skipped.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long] += np.add.reduceat(placed, np.cumsum(further) - further)
        return hashes

    def xxhash64(self) -> np.ndarray:
        """XXH64 of each word, with seed 0. Nearly all are shorter than a stripe, and take its steps together."""
        lengths = self.ends - self.starts
        keys = lengths.view(np.uint64) + _P5
        long = np.flatnonzero(lengths >= 8)
        for done in range(0, _STRIPE_BYTES - 8, 8):
            lanes = (
                _rotate_left(self._read(self.starts[long] + done, 8) * _P2, 31) * _P1
            )
            keys[long] = _rotate_left(keys[long] ^ lanes, 27) * _P1 + _P4
            long = long[lengths[long] >= done + 16]
        tails = self._read(self.starts + (lengths & ~7), 8)
        half = np.flatnonzero(lengths & 4 > 0)
        keys[half] = (
            _rotate_left(keys[half] ^ (tails[half] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        )
        tails[half] >>= 32
        for byte in range(3):
            more = np.flatnonzero(lengths & 3 > byte)
            keys[more] = (
                _rotate_left(keys[more] ^ (tails[more] >> 8 * byte & 0xFF) * _P5, 11)
                * _P1
            )
        keys = (keys ^ keys >> 33) * _P2
        keys = (keys ^ keys >> 29) * _P3
        keys ^= keys >> 32
        keys[long] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.spelled(long)), np.uint64, len(long)
        )
        return keys

    def ngrams(self, longest: int) -> Words:
        """All runs of 1 to ``longest`` words of one text, joined by single spaces, in the order of their first word."""
        if longest == 1:
            return self
        lengths = self.ends - self.starts
        each = np.arange(len(self.starts))
        ends = np.cumsum(lengths + 1) - 1
        runs = np.minimum(np.repeat(self.first[1:], self.counts) - each, longest)
        data = b" ".join([*self.data.split(), b" " * 8])
        first = np.append(0, np.cumsum(runs))[self.first]
        return Words(
            data, np.repeat(ends - lengths, runs), ends[ranges(each, runs)], first
        )

    def spelled(self, words: np.ndarray) -> Iterator[bytes]:
        """The bytes of the numbered words."""
        return map(
            self.data.__getitem__,
            map(slice, self.starts[words].tolist(), self.ends[words].tolist()),
        )

    def equal(self, these: np.ndarray, those: np.ndarray) -> np.ndarray:
        """Whether the numbered words have the same bytes, pair by pair."""
        here = self.starts[these]
        there = self.starts[those]
        lengths = self.ends[these] - here
        same = (lengths == self.ends[those] - there) & (
            self._read(here, lengths) == self._read(there, lengths)
        )
        long = np.flatnonzero(same & (lengths > 8))
        further = (lengths[long] - 1) // 8
        pair = np.repeat(long, further)
        skipped = 8 * ranges(np.ones_like(further), further)
        rest = lengths[pair] - skipped
        same[
            pair[
                self._read(here[pair] + skipped, rest)
                != self._read(there[pair] + skipped, rest)
            ]
        ] = False
        return same

    def passage(self, start: int, stop: int) -> bytes:
        """The words ``start`` up to ``stop``, joined by single spaces."""
        text = (
            self.data[self.starts[start] : self.ends[stop - 1]] if start < stop else b""
        )
        return b" ".join(text.split()) if b"  " in text else text
