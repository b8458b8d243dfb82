"""Grouping spelling variants: words of a vocabulary that one edit turns into each other.

If two words differ by one edit, they share either the first half of one or its
last half. So a word is looked up twice: its first half is matched exactly and then
extended over the rest with one edit, and the same from its end. Both searches use
an FM-index over delimited words, one of the words as they are and one of the
reversed words. It narrows an interval of suffix ranks by a character at a time.

Words that can match in a search share the first or the last characters, so each
index holds the words of some such keys and is built in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.store import stored

# Characters that words with a common half share at least, so words have twice as many or more.
KEY_LENGTH = 3
# Words of one index, about.
INDEX_WORDS = 1 << 15
# Search states that are extended at once, to bound memory.
STATES = 1 << 13


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The rank of each suffix of ``text`` in sorted order, by prefix doubling."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while rank.max(initial=0) < len(text) - 1:
        behind = np.zeros(len(text), np.int64)
        behind[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(text) + 1) + behind, return_inverse=True)[1]
        step *= 2
    return rank


class WordIndex:
    """An FM-index of different words, given as the code points of all and their lengths.

    The indexed text has every word backwards, with a delimiter (0) on both sides.
    So an interval that stands for the beginning of words is extended by their next character.
    """

    def __init__(self, characters: np.ndarray, lengths: np.ndarray):
        self.alphabet, codes = np.unique(characters, return_inverse=True)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.codes = codes.astype(np.int64) + 1
        # place of each character in the text: words end where they begin in reading order
        text = np.zeros(len(codes) + len(lengths) + 1, np.int64)
        word = np.repeat(np.arange(len(lengths)), lengths)
        offset = np.arange(len(codes)) - self.starts[word]
        text[self.starts[word] + word + lengths[word] - offset] = self.codes
        rank = suffix_ranks(text)
        self.rows = len(text)
        before = np.empty(len(text), np.int64)  # the character before each suffix, by rank
        before[rank] = np.roll(text, 1)
        # a character's places in that order: their number below a rank is found by bisection
        self.places = np.sort(before * (self.rows + 1) + np.arange(self.rows))
        delimiters = np.flatnonzero(text == 0)
        self.word_of_rank = np.full(self.rows, -1)
        self.word_of_rank[rank[delimiters[:-1]]] = np.arange(len(lengths))

    def extended(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of suffix ranks with ``code`` put before their suffixes."""
        at = code * (self.rows + 1)
        return np.searchsorted(self.places, at + low), np.searchsorted(self.places, at + high)

    def _character(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The character at a place of each word; 0 beyond its end."""
        inside = at < self.lengths[word]
        return np.where(inside, self.codes[np.where(inside, self.starts[word] + at, 0)], 0)

    def _finish(self, word: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[np.ndarray]:
        """Pairs of words whose rest from ``at`` on matches exactly."""
        while len(word):
            ended = at == self.lengths[word]
            last_low, last_high = self.extended(np.zeros(1, np.int64), low[ended], high[ended])
            some = last_low < last_high  # words are different, so one at most
            yield np.stack([word[ended][some], self.word_of_rank[last_low[some]]])
            word, at, low, high = word[~ended], at[~ended], low[~ended], high[~ended]
            low, high = self.extended(self.codes[self.starts[word] + at], low, high)
            some = low < high
            word, at, low, high = word[some], at[some] + 1, low[some], high[some]

    def _with_edit(self, word: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[np.ndarray]:
        """Pairs of words that differ by an edit at place ``at`` of the first.

        Of a run of equal characters the last is deleted, and one is added after
        the run, as other places in it give the same word.
        """
        own, following = self._character(word, at), self._character(word, at + 1)
        deleted = (own > 0) & (own != following)
        yield from self._finish(word[deleted], at[deleted] + 1, low[deleted], high[deleted])
        every = np.arange(1, len(self.alphabet) + 1)
        state, code = np.nonzero(own[:, None] != every)
        code = every[code]
        low, high = self.extended(code, low[state], high[state])
        some = low < high
        word, at, own, low, high = word[state][some], at[state][some], own[state][some], low[some], high[some]
        yield from self._finish(word, at, low, high)  # one character more
        replaced = own > 0
        yield from self._finish(word[replaced], at[replaced] + 1, low[replaced], high[replaced])

    def one_edit_apart(self, exact: np.ndarray) -> np.ndarray:
        """All pairs (word, other) that share the word's first ``exact`` characters and
        differ by one edit after them; a pair can occur more than once."""
        found = [np.zeros((2, 0), np.int64)]
        for first in range(0, len(self.lengths), STATES):
            word = np.arange(first, min(first + STATES, len(self.lengths)))
            at = np.zeros(len(word), np.int64)
            low, high = self.extended(np.zeros(1, np.int64), np.zeros(len(word), np.int64), np.full(len(word), self.rows))
            while len(word):
                ready = at >= exact[word]
                found += self._with_edit(word[ready], at[ready], low[ready], high[ready])
                more = at < self.lengths[word]
                word, at, low, high = word[more], at[more], low[more], high[more]
                low, high = self.extended(self.codes[self.starts[word] + at], low, high)
                at = at + 1
        pairs = np.concatenate(found, axis=1)
        return pairs[:, pairs[0] != pairs[1]]


def _search(table: pa.Table) -> pa.Table:
    """Words of one index that are one edit apart; reversed words come from the end of words."""
    words = table.column("word").to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    index = WordIndex(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), lengths)
    backwards = table.column("backwards")[0].as_py()
    word, other = index.one_edit_apart((lengths + backwards) // 2)
    take = lambda column, rows: table.column(column).take(pa.array(rows))
    pairs = pa.table({"word": take("word", word), "near": take("word", other), "near_n": take("n", other)})
    if backwards:
        for i, name in enumerate(["word", "near"]):
            pairs = pairs.set_column(i, name, pc.utf8_reverse(pairs.column(name).combine_chunks()))
    return pairs


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced code point.

    ``words`` has a different ``word`` of at least ``2 * KEY_LENGTH`` code points in
    each row, and its count ``n``. Returns ``word, near, near_n``, each pair both ways.
    """
    forwards = F.struct(F.lit(0).alias("backwards"), F.col("word"))
    ways = F.explode(F.array(forwards, F.struct(F.lit(1).alias("backwards"), F.reverse("word").alias("word"))))
    keyed = words.select("n", ways.alias("way")).select("n", "way.*", F.substring("way.word", 1, KEY_LENGTH).alias("key"))
    # a common beginning is cut into parts, and each two parts have an index
    parts = keyed.groupBy("backwards", "key").agg(F.ceil(F.count("*") / INDEX_WORDS).alias("parts"))
    indexes = F.lit(max(1, words.count() // INDEX_WORDS))
    spread = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("key"), indexes).cast("string")).otherwise(F.concat(F.lit("="), "key"))
    part = F.pmod(F.xxhash64("word"), "parts")
    placed = keyed.join(parts, ["backwards", "key"]).select(
        "backwards", "word", "n", spread.alias("place"), part.alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"),
    )
    groups = placed.groupBy("backwards", "place", F.least("part", "other"), F.greatest("part", "other"))
    return groups.applyInArrow(_search, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word -> root`` to the last; each round doubles the steps taken."""
    forms = stored(forms, "word_forms")
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if forms.join(ahead, "root", "left_semi").isEmpty():
            return forms
        forms = stored(forms.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word_forms")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """For each word its near words and the form that it is a variant of.

    ``words`` has different words of at least six code points and their counts, as
    ``word, n``; null words have no row in the result. Two words are near if they differ by exactly one
    inserted, deleted or replaced code point. A word's ``form`` is its near word of
    largest count, if that is at least ``ratio`` (above 1) times its own; the first in
    code-point order among equal ones. ``root`` follows forms to the last, and is
    the word itself without a form.

    Returns ``word, form, root, n, n_near, form_n``.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")).dropna(), "words")
    near = one_edit_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    found = words.join(near, "word", "left")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = stored(found.select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    ), "near_words")
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


LATIN_RUNS = r"[A-Za-zÀ-ÿ]+"


def words_of_texts(text: Column, pattern: str = LATIN_RUNS) -> Column:
    """The words of a text, as an array: all matches of ``pattern``, with A-Z in lower case; none for a null text."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, capitals, capitals.lower()), F.lit(pattern), F.lit(0))
