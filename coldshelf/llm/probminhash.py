"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

The similarity is that of Moulton and Jiang (2018); for sets without repeats it is the plain Jaccard index. The
signature is ProbMinHash1 of Ertl (2020), computed for many texts at once. For use inside tasks.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coldshelf.llm.words import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    ranges,
    find_run_starts,
    window_hashes,
)

# A text's number and a shingle's hash share 64 bits, so that one sort orders both.
_SHINGLE_BITS = 50


class ShingleBags(NamedTuple):
    """Text ``t`` has the distinct, ascending ``shingles[first[t]:first[t + 1]]``, each ``weights`` times."""

    shingles: np.ndarray
    weights: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleBags:
        """Shingles of ``width`` folded words, for up to 16,384 texts. Fewer words, but not none, are one shingle."""
        if len(texts) > 1 << (64 - _SHINGLE_BITS):
            raise ValueError(f"{len(texts)} texts are too many for one block")
        words = Words.folded(texts)
        # Each text is followed by blanks, which fill up the only shingle of a short one.
        first = words.first + width * np.arange(len(texts) + 1)
        padded = np.zeros(first[-1], np.uint64)
        padded[ranges(first[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - (width - 1), words.counts > 0)
        keys = window_hashes(padded, width)[ranges(first[:-1], counts)] >> (
            64 - _SHINGLE_BITS
        )
        keys |= np.repeat(
            np.arange(len(texts), dtype=np.uint64) << _SHINGLE_BITS, counts
        )
        keys.sort()
        distinct = find_run_starts(keys)
        starts = np.searchsorted(distinct, np.append(0, np.cumsum(counts)))
        return cls(
            keys[distinct] & ((1 << _SHINGLE_BITS) - 1),
            np.diff(distinct, append=len(keys)),
            starts,
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.sizes)

    def shares(self) -> np.ndarray:
        """Each shingle's part of the weight of its text."""
        owners = self.owners
        return self.weights / np.bincount(owners, self.weights)[owners]

    def signatures(self, length: int) -> np.ndarray:
        """A row per text. Two rows agree at each place with the probability that is their texts' similarity.

        Every shingle drives a Poisson process, seeded by its hash, whose rate is its share. Each arrival goes to a
        random place, which keeps the shingle that came first. A shingle stops as soon as its time has passed the
        latest of those first arrivals, so a text of n shingles costs about n + length * log(length) draws.
        """
        earliest = np.full((len(self.sizes), length), np.inf)
        winners = np.zeros(earliest.shape, np.uint64)
        shingles = self.shingles
        owners = self.owners
        rates = self.shares()
        seeds = mix64(shingles)
        clocks = np.zeros(len(shingles), np.int64)
        horizon = length * math.log(length + 1)
        while len(shingles):
            draws = np.ceil(rates * horizon).astype(np.int64)
            last = np.cumsum(draws) - 1
            of = np.repeat(np.arange(len(draws)), draws)
            states = (
                seeds[of]
                + ranges(np.ones_like(draws), draws).view(np.uint64) * GOLDEN_GAMMA
            )
            bits = mix64(states)
            # Waiting times are whole numbers, so that their sums do not depend on which texts share a batch.
            waits = (
                np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32) * -(2.0**32)
            ).astype(np.int64)
            elapsed = np.cumsum(waits)
            elapsed += (clocks - np.append(0, elapsed[last[:-1]]))[of]
            times = elapsed / rates[of]
            places = (owners * length)[of] + ((bits & 0xFFFFFFFF) * length >> 32).view(
                np.int64
            )
            np.minimum.at(earliest.ravel(), places, times)
            won = np.flatnonzero(times == earliest.ravel()[places])
            winners.ravel()[places[won]] = shingles[of[won]]

            going = np.flatnonzero(times[last] < earliest.max(axis=1)[owners])
            shingles = shingles[going]
            owners = owners[going]
            rates = rates[going]
            seeds = states[last[going]]
            clocks = elapsed[last[going]]
            horizon = length
        return winners

    def band_keys(self, bands: int, rows: int) -> np.ndarray:
        """A hash of each of the ``bands`` stretches of ``rows`` places in each text's signature."""
        places = np.arange(bands * rows, dtype=np.uint64) * GOLDEN_GAMMA
        return (
            mix64(self.signatures(bands * rows) + places)
            .reshape(-1, bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )


class SimilarityScorer:
    """Exact similarities among the texts of some bags, all of which have shingles."""

    def __init__(self, bags: ShingleBags):
        vocabulary, self._ids = np.unique(bags.shingles, return_inverse=True)
        self._first = bags.first
        self._sizes = bags.sizes
        self._shares = bags.shares()
        self._lookup = np.zeros(len(vocabulary))

    def _aligned(self, text: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every shingle of the others, its share in ``text`` and its share there."""
        own = slice(*self._first[text : text + 2])
        theirs = ranges(self._first[others], self._sizes[others])
        self._lookup[self._ids[own]] = self._shares[own]
        found = self._lookup[self._ids[theirs]]
        self._lookup[self._ids[own]] = 0
        return found, self._shares[theirs]

    def upper_bounds(self, text: int, others: np.ndarray) -> np.ndarray:
        """The similarities if all common shingles were one. Merging shingles never makes texts less similar."""
        here, there = self._aligned(text, others)
        starts = np.cumsum(self._sizes[others]) - self._sizes[others]
        a = np.add.reduceat(here, starts)
        b = np.add.reduceat(there * (here > 0), starts)
        return np.divide(a * b, a + b - a * b, out=np.zeros_like(a), where=a > 0)

    def similarity(self, text: int, other: int) -> float:
        """The sum, over common shingles i, of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i])."""
        here, there = self._aligned(text, np.array([other]))
        x, y = here[here > 0], there[here > 0]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # In this order the y term is the greater up to i, and the x term after it.
        return float(
            np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
        )
