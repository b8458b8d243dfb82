"""Spelling variants against an edit distance over all pairs of words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from markbook.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + 1 :] == b[same + 1 :] or a[same:] == b[same + 1 :] or a[same + 1 :] == b[same:]


def _vocabulary() -> list[str]:
    """Made-up words over few letters, so that many are close."""
    chance = random.Random(5)
    words = {"".join(chance.choice("abcé") for _ in range(chance.randint(6, 9))) for _ in range(600)}
    return sorted(words | {"a" * k for k in (6, 7, 8, 3000, 3001)} | {"ab" * 1500, "ab" * 1500 + "a", "😀abcdef", "😁abcdef"})


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    result = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        result[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return result


@pytest.mark.parametrize("index_words", [1 << 15, 40])
def test_variants_equal_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)  # few words: common beginnings are cut into parts
    chance = random.Random(6)
    counts = {w: 5 ** chance.randint(1, 6) for w in _vocabulary()}
    rows = [*counts.items(), (None, 7)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long"))
    assert {r["word"]: tuple(r)[1:] for r in got.collect()} == _expected(counts)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_suffix_ranks_sort_suffixes():
    text = np.random.default_rng(1).integers(0, 3, 200)
    suffixes = [tuple(text[i:]) for i in range(len(text))]
    assert [suffixes[i] for i in np.argsort(spelling.suffix_ranks(text))] == sorted(suffixes)


def test_words_of_texts(spark):
    rows = spark.createDataFrame([("Été DÉJÀ_vu, x2y\n×",), ("",), (None,)], "text string")
    got = [r[0] for r in rows.select(spelling.words_of_texts(rows["text"])).collect()]
    assert got == [["Été", "dÉjÀ", "vu", "x", "y", "×"], [], None]
