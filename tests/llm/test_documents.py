"""Operators on texts against brute-force versions, with small rows and odd ones."""

from __future__ import annotations

import math
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from markbook.llm import decontaminate, language_model, packing, pseudonyms, quality, simhash, token_files, toxicity, words
from tests.conftest import data_root

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu nu xi omicron".split()
SCHEMA = "doc_id long, text string, passages string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    random = np.random.default_rng(3)
    made = [" ".join(random.choice(WORDS, n)) for n in (1, 2, 5, 30, 30, 200, 4000)]
    odd = ["", None, " \n ", "Ünïcode wörds, don't stop!!\tnow", made[3], made[4] + " more"]
    return [(i, t, "kept") for i, t in enumerate(made + odd)] + [(None, "no id", None), (3, made[3], "kept")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_near_duplicates_equal_all_pairs(spark):
    random = np.random.default_rng(5)
    prints = {int(x) for x in random.integers(0, 1 << 62, 60)}
    for x in list(prints):  # chains of near prints
        for _ in range(4):
            x ^= sum(1 << int(b) for b in random.choice(63, 3, replace=False))
            prints.add(x)
    rows = spark.createDataFrame([(x,) for x in prints], "print long")
    links = [tuple(r) for r in simhash.fingerprint_links(rows).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)

    def groups(pairs):
        root = {x: x for x in prints}
        for _ in prints:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    every = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    assert groups(links) == groups(every)


def test_near_duplicates_of_odd_rows(docs, texts):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(texts)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[7]["fingerprint"] == by_id[8]["fingerprint"] == 0
    assert by_id[8]["component_id"] == 7 and by_id[11]["component_id"] == 3
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def item_windows(text: str | None) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return {tuple(words[i : i + 10]) for i in range(max(1, len(words) - 9))} - {()}


def test_benchmark_passages_equal_a_scan(spark, docs, texts):
    passage = texts[5][1].split()
    items = [
        (1, " ".join(passage[20:45])), (2, "Alpha"), (3, None), (3, ""), (4, "words that no text has at all"),
        (5, " ".join(passage[30:60]).upper()), (5, "beta GAMMA"), (6, texts[6][1]), (6, texts[6][1]),
        (None, " - ".join(passage[100:115])), (7, "ünïcode Wörds: don't stop"), (8, " ".join(passage[-12:] + ["more"])),
    ]
    docs = docs.withColumn("items", F.lit("own")).withColumn("digest", F.lit(1)).withColumn("a.b", F.lit(2))
    found = decontaminate.benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["doc_id", "text", "items", "digest", "a.b", "passages"]
    got = found.collect()
    assert len(got) == len(texts)
    rows = {r["doc_id"]: r["passages"] for r in got}
    windows = [(i, w) for i, t in items for w in item_windows(t)]
    for doc_id, text, _ in texts:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        at = [(i, k, len(w)) for i, w in windows for k in range(len(words)) if tuple(words[k : k + len(w)]) == w]
        assert rows[doc_id]["n_words"] == len(words)
        assert rows[doc_id]["hit_words"] == sorted({k + j for _, k, n in at for j in range(n)})
        assert rows[doc_id]["items"] == sorted({str(i) for i, _, _ in at if i})


def test_benchmark_passages_of_empty_tables(spark, docs, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["n"] for r in decontaminate.benchmark_passages(docs, none).selectExpr(
        "size(passages.hit_words) n").collect()] == [0] * len(texts)
    some = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert decontaminate.benchmark_passages(docs.limit(0), some).count() == 0


def test_token_files_give_back_every_text(spark, docs, texts, tokenizer_file, scratch):
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(docs, path, tokenizer_file, end_id=7)
    got = sorted((r["start"], r["doc_id"], r["ids"]) for r in token_files.read_token_files(spark, path).collect() if r["doc_id"])
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for i, t, _ in texts}
    assert [doc_id for _, doc_id, _ in got] == sorted(doc_id for _, doc_id, _ in got)
    assert all(np.frombuffer(ids, "<u4").tolist() == want[doc_id] for _, doc_id, ids in got)
    for block in spark.read.parquet(path).collect():
        for number, doc_id in enumerate(block["doc_ids"]):
            assert token_files.read_document(block, number).tolist() == want[doc_id]
            assert token_files.read_token(block, number, len(want[doc_id]) // 2) == want[doc_id][len(want[doc_id]) // 2]


def test_packing_keeps_documents_and_limits(docs, texts, tokenizer_file):
    limits = packing.Limits(tokens=64, documents=3, attention=4096.0)
    rows = docs.where("octet_length(text) < 200 or text is null")
    packed = packing.pack_documents(rows, tokenizer_file, 0, limits).toPandas()
    assert packed["doc_id"].isna().sum() == 1 and len(packed) == rows.count()
    for _, sequence in packed.assign(n=packed["ids"].map(len) // 4).sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == (sequence["n"].cumsum() - sequence["n"]).tolist()
        assert sequence["n"].sum() <= 64 and len(sequence) <= 3 and (sequence["n"] ** 2).sum() <= 4096


def test_best_fit_heeds_every_limit():
    sequence, offset = packing.best_fit(np.array([40, 40, 20, 20]), packing.Limits(tokens=100, documents=3, attention=2500.0))
    assert len(set(sequence[:2])) == 2  # twice 40 tokens fit, but not their attention cost
    assert len(set(sequence)) == 2 and sorted(offset.tolist()) in ([0, 0, 40, 40], [0, 0, 40, 60])


def test_language_model_knows_its_words(spark):
    train = spark.createDataFrame([("a b a c",), ("a b b",), (None,), ("c a b a b",)], "text string")
    model = language_model.train(train)
    known = ["a", "b", "c"]
    chance = spark.createDataFrame([(f"a {w}",) for w in [*known, "unknown"]] + [("a",)], "text string")
    scores = [r["s"] for r in chance.select(language_model.scores(model, F.col("text")).alias("s")).collect()]
    assert [s["n_known"] for s in scores] == [3, 3, 3, 2, 2] and model.tokens == 16
    assert all(s["score"] < 0 for s in scores)
    assert scores[1]["score"] > scores[3]["score"]  # "b" has followed "a" more often than an unknown word


def _direct_scores(train: list[str], texts: list[str], order: int) -> list[tuple[float, float]]:
    """Both log10 probabilities of each text, straight from the formulas, with dictionaries."""
    cut = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(word for text in train for word in cut(text))
    tables = {order: Counter()}
    for text in train:
        padded = [None] * (order - 1) + cut(text)
        tables[order].update(tuple(padded[i : i + order]) for i in range(len(cut(text))))
    for n in range(order - 1, 0, -1):
        tables[n] = Counter(gram[1:] for gram in tables[n + 1])
    off = {n: language_model.discounts(*(list(t.values()).count(i) for i in (1, 2, 3, 4))) for n, t in tables.items()}

    def chance(gram: tuple) -> float:
        if not gram:
            return 1 / (len(counts) + 1)
        table, less = tables[len(gram)], off[len(gram)]
        following = [c for other, c in table.items() if other[:-1] == gram[:-1]]
        if not following:
            return chance(gram[1:])
        left = sum(less[min(c, 3)] for c in following)
        return (table[gram] - less[min(table[gram], 3)] + left * chance(gram[1:])) / sum(following)

    found, size = [], sum(counts.values())
    for text in texts:
        padded = [None] * (order - 1) + cut(text)
        model = sum(math.log10(chance(tuple(padded[i : i + order]))) for i in range(len(cut(text))))
        found.append((sum(math.log10((counts[w] + 0.1) / (size + 0.1 * (len(counts) + 1))) for w in cut(text)), model))
    return found


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_equals_the_formulas(spark, order):
    random = np.random.default_rng(order)
    train = [" ".join(random.choice(WORDS[:6], n)) for n in random.integers(1, 40, 30)]
    train += ["", None, "once only", "ALPHA alpha " * 300]
    texts = [*train[:5], "", None, "beta unknown alpha", "never seen", "once only once", " ".join(random.choice(WORDS, 50))]
    model = language_model.train(spark.createDataFrame([(t,) for t in train], "text string"), order=order)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    got = rows.select("id", language_model.scores(model, F.col("text")).alias("s")).orderBy("id").collect()
    want = _direct_scores(train, texts, order)
    assert np.allclose([(r["s"]["base_score"], r["s"]["score"]) for r in got], want, rtol=1e-9)


def test_language_model_without_texts(spark):
    model = language_model.train(spark.createDataFrame([], "text string"))
    rows = spark.createDataFrame([("a b",), (None,)], "text string").select(language_model.scores(model, F.col("text")).alias("s"))
    assert [(r["s"]["n_tokens"], r["s"]["n_known"], r["s"]["score"]) for r in rows.collect()] == [(3, 0, 0.0), (1, 0, 0.0)]


def test_pseudonyms_keep_format_and_links():
    card = "455673758689985"
    card += pseudonyms.check_digit(card)
    text = f"Card {card}, born 1980-02-29, call +1 (212) 555-0142, from 10.0.0.255 or jo.7@mail.example.com; {card}."
    new, found = pseudonyms.pseudonymised(text, b"made-up key")  # all values are invented for this test
    assert found == {"card": 2, "date": 1, "phone": 1, "ip": 1, "mail": 1}
    cards = re.findall(r"\b\d{16}\b", new)
    assert cards[0] == cards[1] != card and pseudonyms.check_digit(cards[0][:-1]) == cards[0][-1]
    assert pseudonyms.pseudonymised(text, b"made-up key")[0] == new != pseudonyms.pseudonymised(text, b"other")[0]
    wrong = f"{card[:-1]}{(int(card[-1]) + 1) % 10} 2023-02-30 300.1.1.1"
    assert pseudonyms.pseudonymised(wrong, b"made-up key")[0] == wrong
    seen = {tuple(pseudonyms.permuted([a, b], [10, 26], b"k", "x")) for a in range(10) for b in range(26)}
    assert len(seen) == 260


def _auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean([(a > b) + (a == b) / 2 for a in scores[labels == 1] for b in scores[labels == 0]]))


@pytest.mark.parametrize("module, label", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_labels(spark, module, label):
    base = os.path.join(data_root(), "sf0.1")  # smaller tables have few toxic texts in each language
    docs = spark.read.parquet(f"{base}/documents.parquet").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    docs = docs.select("doc_id", "text", F.col(label).alias("label"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model = module.fit(docs.where(~held))
    rows = docs.where(held).select("label", model.probability(F.col("text")).alias("score")).toPandas()
    assert rows["score"].between(0, 1).all()
    assert _auc(rows["score"].to_numpy(), rows["label"].to_numpy()) > 0.9


@pytest.mark.parametrize("text, score", [  # made-up clauses; "blockhead" is the only insult known here, of weight 4
    ("I will kill you", 0.2 * 3 + 3),
    ("Killing you is my plan", 0.2 * 3 + 3),
    ("you always kill time", 1.5 * 0.2 * 3),
    ("I will not kill you", 0.4 * (0.2 * 3 + 3)),
    ("he said I will kill you", 0.6 * (0.2 * 3 + 3)),
    ("a blockhead", 4),
    ("you are a blockhead", 1.5 * 4),
    ("blockheads like you", 4 + 0.5 * 3),
    ("you are not a blockhead", 1.5 * 0.4 * 4),
    ("they called him a blockhead", 0.6 * 4),
    ("they never said you are a blockhead", 1.5 * 0.6 * 4),
    ("you know. a blockhead", 4),
    ("the skills that you learn", 0),
    ("", 0),
])
def test_clause_scores_by_hand(text, score):
    clauses = list(toxicity.Lexicon({"blockhead": 4.0}).clauses(text))
    assert sum(value for _, value in clauses) == pytest.approx(score)


def test_words_that_accompany_insults_are_none():
    stems, weights = ["insult", "insu", "slur", "copied"], np.array([8.0, 8.0, 7.0, 5.0])
    texts = [np.array(own) for own in ([0, 1, 3], [0, 1, 3], [0, 1, 3], [0, 1, 2], [2], [])]
    assert toxicity.explaining_stems(stems, weights, texts) == {"insult": 8.0, "slur": 7.0}
    assert toxicity.explaining_stems([], np.array([]), texts[-1:]) == {}


@pytest.mark.parametrize("module", [quality, toxicity])
def test_classifiers_without_labels(spark, docs, module):
    model = module.fit(docs.select("doc_id", "text", F.lit(None).cast("int").alias("label")))
    assert {r[0] for r in docs.select(model.probability(F.col("text"))).collect()} == {0.5}


def test_quality_learns_from_texts_without_n_grams(spark):
    texts = [None, "", "ab"] + ["good words follow each other", "bad bad bad xx xx"] * 20
    rows = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    model = quality.fit(rows)
    scores = [r[0] for r in rows.select(model.probability(rows["text"])).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[3] > 0.5 > scores[4]


def test_one_phone_number_has_one_pseudonym():
    forms = ["+1 212 555 0142", "+12125550142", "+1 (212) 555-0142", "(212) 555-0142", "212-555-0142"]  # invented
    new = [pseudonyms.pseudonymised(f"call {form} now", b"made-up key")[0] for form in forms]
    digits = {re.sub(r"\D", "", text)[-10:] for text in new}
    assert len(digits) == 1 and digits != {"2125550142"} and all("+1" in text for text in new[:3])
    assert pseudonyms.pseudonymised("+442071838750", b"k")[0].startswith("+44")


def test_account_and_social_security_numbers():
    text = "IBAN DE89 3704 0044 0532 0130 00, or GB82WEST12345698765432 AND 123-45-6789"  # published examples
    new, found = pseudonyms.pseudonymised(text, b"made-up key")
    assert (found["iban"], found["ssn"]) == (2, 1)
    first, second = re.findall(r"DE[A-Z0-9 ]*\d\b|GB\w+", new)
    for number in (first.replace(" ", ""), second):
        assert int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
    assert [len(part) for part in first.split()] == [4, 4, 4, 4, 4, 2] and "AND" in new and "123-45-6789" not in new
    wrong = "DE88 3704 0044 0532 0130 00 and 000-12-3456"
    assert pseudonyms.pseudonymised(wrong, b"made-up key")[0] == wrong


def test_mail_search_takes_linear_time():
    start = time.perf_counter()
    long = ["a" * 1_000_000 + " @", "a." * 500_000 + "!@x", "@" * 1_000_000, "a@" * 500_000]
    assert [pseudonyms.pseudonymised(text, b"k")[0] for text in long] == long
    assert time.perf_counter() - start < 5
    new, found = pseudonyms.pseudonymised("x._ann.b@mail.example.org,@ bob@b.example", b"made-up key")  # invented
    assert found["mail"] == 2 and new.endswith(".example") and "ann" not in new


def test_words_with_equal_sums_have_different_hashes():
    # swapping the letters of this sequence leaves polynomials modulo a power of two as they are
    turns = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join("ab"[turn ^ flip] for turn in turns) for flip in (0, 1))
    assert words.word_hash(one, words.SPACED) != words.word_hash(other, words.SPACED)
    data = np.frombuffer(b"xy ab ab xyz", np.uint8)
    hashes = words.words_of(data, np.array([0, len(data)]), words.SPACED).hash
    assert hashes[1] == hashes[2] == words.word_hash("AB", words.SPACED) and len(set(hashes.tolist())) == 3


def test_large_groups_of_fingerprints_keep_their_links(spark, monkeypatch):
    random = np.random.default_rng(9)
    # many fingerprints with the same low half, some with near ones
    prints = {int(x) << 32 | 5 for x in random.integers(0, 1 << 31, 300)}
    prints |= {p ^ (1 << int(a)) ^ (1 << int(b)) for p in list(prints)[:60] for a, b in [random.integers(0, 62, 2)]}
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    whole = simhash.connected_components(simhash.fingerprint_links(table)).collect()
    monkeypatch.setattr(simhash, "LARGE_GROUP", 10)
    assert sorted(simhash.connected_components(simhash.fingerprint_links(table)).collect()) == sorted(whole) != []
