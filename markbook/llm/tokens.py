"""Token ids of many texts, encoding each different piece of text once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from markbook.llm.words import span_hashes, text_slices

# Different pieces whose ids a worker keeps.
CACHE_PIECES = 1 << 20

_SPACE, _LETTER, _MARK, _CONTROL, _LEAD_2, _LEAD_3 = (
    np.isin(np.arange(256), list(chars))
    for chars in (
        b" \n", b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,!?;:#$%&*",
        b"\t\x0b\x0c\r\x1c\x1d\x1e\x1f", b"\xc2", b"\xe1\xe2\xe3",
    )
)


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that each piece has the tokens it has in the text.

    That is before a run of spaces and line feeds, and between an ASCII letter and
    a punctuation mark. There is no cut after characters that may be white space of
    another kind, as a tokenizer may join them with a space.
    """
    cut = np.zeros(len(data) + 1, bool)
    space = _SPACE[data]
    cut[1:-1] = space[1:] & ~space[:-1] & ~_CONTROL[data[:-1]] | _MARK[data[1:]] & _LETTER[data[:-1]]
    cut[2:-1] &= ~_LEAD_2[data[:-2]]
    cut[3:-1] &= ~_LEAD_3[data[:-3]]
    cut[bounds] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes texts as the tokenizer file says, without special tokens.

    For tokenizers that split texts into words and punctuation before they merge
    characters. Texts are cut where such a split is certain, and every different
    piece is encoded once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task on each core already
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        # hashes of known pieces in order, the number of each, and the bounds of its ids
        self.hashes, self.numbers = np.array([], np.uint64), np.array([], np.int64)
        self.ids, self.bounds = np.array([], np.uint32), np.array([0], np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))
        at = np.searchsorted(self.hashes, hashes)
        self.numbers = np.insert(self.numbers, at, len(self.numbers) + np.arange(len(hashes)))
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, flat])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        return at, self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null text."""
        for _, data, bounds in text_slices(texts):
            start = piece_starts(data, bounds)
            end = np.r_[start[1:], len(data)][: len(start)]
            hashes = span_hashes(data.astype(np.uint16) + 1, start, end)
            hashes, first, place = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.hashes) > CACHE_PIECES:
                self._forget()
            new = np.flatnonzero(~self._known(hashes)[1])
            if len(new):
                text = data.tobytes()
                spans = zip(start[first[new]].tolist(), end[first[new]].tolist())
                self._learn(hashes[new], [text[a:b].decode() for a, b in spans])
            number = self.numbers[self._known(hashes)[0]][place]
            lengths = self.bounds[number + 1] - self.bounds[number]
            ends = np.r_[0, np.cumsum(lengths)]
            ids = self.ids[np.repeat(self.bounds[number] - ends[:-1], lengths) + np.arange(ends[-1])]
            yield from np.split(ids, ends[np.searchsorted(start, bounds[1:-1])]) if len(bounds) > 2 else [ids]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for a tokenizer file, kept while the worker lives."""
    return TextEncoder(path)
