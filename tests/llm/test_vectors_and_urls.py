"""Embedding links against all pairs, and URL lists at chosen moments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from markbook.llm import embedding_links, url_lists


def _vectors(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((20, 32))
    rows = [(i, (centres[i % 20] + 0.1 * random.standard_normal(32)).tolist(), i % 2) for i in range(200)]
    odd = [(200, None, 1), (201, [0.0] * 32, 1), (202, [None] + [1.0] * 31, 1), (203, [float("nan")] * 32, 1),
           (204, rows[0][1], None), (205, rows[0][1], 0), (206, [1.0, 2.0], 0)]
    return rows + odd, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


def test_links_equal_all_pairs(spark):
    rows, table = _vectors(spark)
    got = {r["vec_id"]: r for r in embedding_links.near_duplicate_vectors(table).collect()}
    good = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows if i < 200 or i == 205]
    for i, v, label in good:
        cosines = [(j, v @ w / np.linalg.norm(v) / np.linalg.norm(w)) for j, w, other in good if other == label and j != i]
        assert got[i]["n_links"] == sum(c >= 0.98 for _, c in cosines)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (200, 201, 202, 203, 204, 206))
    assert len(got) == len(rows)


def test_small_blocks_find_the_same_links(spark, monkeypatch):
    _, table = _vectors(spark)
    whole = sorted(embedding_links.near_duplicate_vectors(table).collect())
    for few in (16, 2):  # many blocks of one slice, and few blocks of several slices
        monkeypatch.setattr(embedding_links, "BLOCK_ROWS", 20)
        monkeypatch.setattr(embedding_links, "FEW_BLOCKS", few)
        assert sorted(embedding_links.near_duplicate_vectors(table).collect()) == whole


def test_large_label_has_all_its_links(spark):
    random = np.random.default_rng(3)
    first = random.standard_normal((20_000, 64))
    first /= np.linalg.norm(first, axis=1)[:, None]
    aside = random.standard_normal(first.shape)
    aside -= (aside * first).sum(axis=1)[:, None] * first
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    second = 0.981 * first + np.sqrt(1 - 0.981**2) * aside  # each has one partner, just above the threshold
    table = spark.createDataFrame(
        pa.table({"vec_id": range(40_000), "embedding": list(np.concatenate([first, second])), "label": [1] * 40_000})
    )
    got = embedding_links.near_duplicate_vectors(table)
    assert got.where("n_links = 1 AND component_id = vec_id % 20000").count() == 40_000


def test_lists_hold_at_the_time_of_the_fetch(spark):
    changes = spark.sql("""SELECT * FROM VALUES
        ('spam', 'bad.example', date'2024-01-10', true), ('spam', 'bad.example', date'2024-02-01', false),
        ('ads', 'site.example/ads', date'2024-01-01', true) AS t(list, entry, changed_at, listed)""")
    captures = spark.sql("""SELECT * FROM VALUES
        (1, 'http://www.Bad.example/x', date'2024-01-09'), (2, 'http://www.bad.example/x', date'2024-01-10'),
        (3, 'http://bad.example', date'2024-02-01'), (4, 'https://site.example/ads/1?q', date'2024-03-01'),
        (5, 'https://site.example/adsense', date'2024-03-01'), (6, null, date'2024-03-01'), (7, 'no url', null)
        AS t(page_id, url, fetched_at)""")
    got = {r["page_id"]: r["lists"] for r in url_lists.judge_captures(captures, changes).collect()}
    assert got == {1: [], 2: ["spam"], 3: [], 4: ["ads"], 5: [], 6: [], 7: []}


def test_capitals_count_in_paths_only(spark):
    changes = spark.sql("""SELECT * FROM VALUES
        ('ads', ' WWW.Site.example/Ads/Top ', date'2024-01-01', true), ('spam', 'Bad.Example', date'2024-01-01', true)
        AS t(list, entry, changed_at, listed)""")
    captures = spark.sql("""SELECT * FROM VALUES
        (1, 'http://www.site.example/Ads/Top/1', date'2024-03-01'), (2, 'http://Www.Site.Example/Ads/Top', date'2024-03-01'),
        (3, 'http://www.site.example/ads/top', date'2024-03-01'), (4, 'http://bad.example/X', date'2024-03-01')
        AS t(page_id, url, fetched_at)""")
    got = {r["page_id"]: r["lists"] for r in url_lists.judge_captures(captures, changes).collect()}
    assert got == {1: ["ads"], 2: ["ads"], 3: [], 4: ["spam"]}


def test_unusual_urls_have_their_host(spark):
    urls = ["http://a.bad.example/x|y", "http://bad.example/a b", "http://bad.example/{id}", "http://bad.example/100%", "http://my_host.bad.example/",
            "HTTPS://user:word@Bad.Example.:8080?q", " http://bad.example#top", "http://good.example/?u=http://bad.example/", "http://", "bad.example"]
    captures = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").selectExpr("*", "date'2024-03-01' AS fetched_at")
    changes = spark.sql("SELECT 'spam' AS list, 'bad.example' AS entry, date'2024-01-01' AS changed_at, true AS listed")
    got = url_lists.judge_captures(captures, changes).where("blocked").collect()
    assert sorted(r["page_id"] for r in got) == [0, 1, 2, 3, 4, 5, 6]
