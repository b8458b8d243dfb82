"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in slices of about so many bytes, to bound the arrays below.
SLICE_BYTES = 2 << 20
# Primes and bases of the two polynomials that make up a hash.
_FIELDS = (((1 << 31) - 1, 1_103_515_245), ((1 << 31) - 19, 1_664_525_023))


def fold_table(separators: bytes) -> np.ndarray:
    """For each byte its lower-case ASCII form plus one, or zero for separators."""
    table = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint16) + 1
    table[list(separators)] = 0
    return table


# Words are runs of anything but ASCII white space.
SPACED = fold_table(b" \t\n\r\x0b\x0c")
# Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = fold_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: first row, bytes, and the rows' bounds in them.

    Null texts count as empty. A text longer than a slice has a slice of its own.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.array([], np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


@dataclass
class Words:
    """Words in text order: the row, byte span and 64-bit hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int, base: int, prime: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` (a power of two) powers of the base and of its inverse in a prime field."""
    found = []
    for factor in (base, pow(base, -1, prime)):
        powers = np.ones(1, np.uint64)
        while len(powers) < n:
            powers = np.concatenate([powers, powers * np.uint64(pow(factor, len(powers), prime)) % np.uint64(prime)])
        found.append(powers.astype(np.uint32))
    return tuple(found)


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``, which are from 1 to 511.

    It is made of polynomials read off running sums. Spans have fewer than 2**24 values;
    in longer ones equal spans can get different hashes.
    """
    n = 1 << (max(len(values), SLICE_BYTES) - 1).bit_length()
    values, hashes = values.astype(np.uint64), np.zeros(len(start), np.uint64)
    for prime, base in _FIELDS:
        up, down = _powers(n, base, prime)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=sums[1:])
        hashes <<= np.uint64(32)
        hashes |= (sums[end] - sums[start]) % np.uint64(prime) * down[start] % np.uint64(prime)
    return mixed(hashes)


def word_spans(folded: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts that ``bounds`` marks start and end; separators are zero in ``folded``."""
    inside = np.r_[False, folded != 0, False]
    breaks = np.zeros(len(folded) + 1, bool)
    breaks[bounds] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | breaks)), np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))


def words_of(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Words:
    """The words of the texts that ``bounds`` marks in ``data``, with bytes folded by ``table``."""
    folded = table[data]
    start, end = word_spans(folded, bounds)
    row = np.searchsorted(bounds, start, "right") - 1
    return Words(row, start, end, span_hashes(folded, start, end))


def word_hash(word: str, table: np.ndarray) -> int:
    """The hash that :func:`words_of` gives to a single word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(words_of(data, np.array([0, len(data)]), table).hash[0])
