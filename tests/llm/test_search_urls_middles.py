"""Ranked search, URL filter and fill-in-the-middle texts as whole queries, against plain versions, on small tables made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tramline.llm import fill_in_middle, queries, ranked_search, url_filter
from tramline.llm.text_arrays import text_runs

WORDS = ["the", "Old", "mill", "été", "río", "42", "漢字", "of", "runs", "by", "Ämter", "x"]
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def small(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with copies, ties, nulls, marks of the operators themselves, very long and empty texts, and columns with clashing names."""
    rng, path = random.Random(5), str(tmp_path_factory.mktemp("tables"))
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(WORDS, k=rng.choice([1, 3, 20, 60]))) for _ in range(200)]
    texts += texts[:60] + [texts[0]] * 40
    texts += [None, "", " .,; ", "a <P> b", "<M>", "<<S", "é" * 9000, " ".join(WORDS * 4000), "🙂"]
    rng.shuffle(texts)
    rows = [(i * 3, t, i, "a", b"b") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n long, first string, bag binary").repartition(5).write.parquet(f"{path}/documents.parquet")
    items = [(0, "The old mill of the río"), (1, "漢字 42 42"), (2, None), (3, "unknown"), (4, ""), (5, "The old mill of the río"), (None, "x")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def plain_search(docs, items):
    """Scores of every document for every item, straight from the definition."""
    bags = {i: Counter(TERM.findall(small(t or ""))) for i, t in docs}
    sizes = {i: sum(b.values()) for i, b in bags.items()}
    count, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    held = Counter(term for b in bags.values() for term in b)
    for item, text in items:
        scores = []
        for doc, bag in bags.items():
            m = 25 + (75 * sizes[doc] * count) // total
            terms = TERM.findall(small(text or ""))
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * ((1000000000 * bag[t]) // (1000 * bag[t] + 8 * m)) for t in terms)
            if score > 0:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:10], 1):
            yield item, rank, doc, -score


def test_search_equals_plain_scores(spark, folder, monkeypatch):
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    expected = sorted(plain_search(docs, items), key=str)
    assert sorted(map(tuple, queries.item_search(spark, folder).collect()), key=str) == expected
    # Blocks of items and of classes as small as they get.
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 40)
    monkeypatch.setattr(ranked_search, "TABLE_BYTES", 1)
    assert sorted(map(tuple, queries.item_search(spark, folder).collect()), key=str) == expected


def test_search_in_empty_tables(spark, folder):
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    assert ranked_search.ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_search(docs, items.limit(0)).count() == 0


def test_middles_follow_the_draws_and_restore_the_text(spark, folder):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.middles_filled_in(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        digest = hashlib.sha256(f"1:{row['doc_id']}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        form = "spm" if h[3] % 100 < 20 else "psm"
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            form, a, b = "plain", None, None
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (row["form"], row["n"], row["prefix_chars"], row["middle_chars"]) == (form, len(text), a, None if a is None else b - a)
        assert row["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_shared_passages_give_the_same_chunks_and_any_cut_is_found():
    rng = random.Random(3)
    passage = "".join(rng.choices("abcé漢🙂 ", k=20000))
    texts = [passage[:7] + passage, "other start " + passage, "x" * 9000, "", "é"]
    summaries, chunks = fill_in_middle.Summaries(), []
    for data, offsets in text_runs(pa.array(texts)):
        candidates = fill_in_middle.border_candidates(data)
        for text, start, stop in zip(texts, offsets.tolist(), offsets.tolist()[1:], strict=False):
            borders = fill_in_middle.chunk_borders(candidates, start, stop)
            cut = fill_in_middle.CutText(data.tobytes(), borders, summaries)
            chunks.append({data[a:b].tobytes() for a, b in zip(borders, borders[1:], strict=False)})
            assert [cut.place(k) - start for k in range(0, len(text) + 1, 97)] == [len(text[:k].encode()) for k in range(0, len(text) + 1, 97)]
    assert len(chunks[0] & chunks[1]) > 0.8 * len(chunks[0])
    few = fill_in_middle.Summaries(limit=10)
    assert [few.count(c) for c in ("éé".encode(), b"12345678", "éé".encode())] == [2, 8, 2] and few.size <= 10


URLS = [
    ("HTTP://WWW.Example.COM/en/1?x=/fr/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("https://a.example.com/en/#top", "a.example.com", "/en/", "example.com/en/", "block"),
    ("https://example.com/de/", "example.com", "/de/", "com/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("ftp://b.net/es/4", "b.net", "/es/4", "net/es/", "block"),
    ("http://telecom/x://y", "telecom", "/x://y", None, None),
    ("http://shop.com?to=http://b.net/es/", "shop.com", "", None, None),
    ("no scheme.com/", "", "", None, None),
    (None, "", "", None, None),
    ("", "", "", None, None),
]


def test_url_rules_and_verdicts_of_the_models(spark, tmp_path):
    rng = random.Random(4)
    good = [f"https://{rng.choice(['www', 'm', 'blog'])}.{''.join(rng.choices(['ri', 'ver', 'mil', 'lo', 'ta'], k=4))}.org/{rng.choice(['en', 'fr'])}/{i}" for i in range(300)]
    bad = [f"https://{rng.choice(['www', 'm'])}.{rng.choice(['casino-win', 'free-casinos', 'poker-win'])}{rng.randrange(9)}.org/{rng.choice(['en', 'fr'])}/{i}" for i in range(60)]
    # Made up to look like an unwanted site without holding an unwanted word.
    unlisted = ["https://m.casin0-win3.org/en/77", "https://www.free-casin0s.org/en/5"]
    urls = [u[0] for u in URLS] + good + bad + unlisted
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = [r.asDict() for r in queries.judged_urls(spark, str(tmp_path)).orderBy("page_id").collect()]
    assert len(rows) == len(urls)
    for row, (_, host, path, rule, verdict) in zip(rows, URLS, strict=False):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert verdict in (None, row["verdict"]) and row["verdict"] in ("allow", "block")
    verdicts = [r["verdict"] for r in rows[len(URLS) :]]
    assert verdicts[:300].count("allow") >= 297 and verdicts[300:].count("block") >= 61


def test_character_model_is_a_distribution():
    texts = ["abab/1", "abba/2", "", "é"]
    context, gram, _ = (np.concatenate(parts, -1) for parts in zip(*[url_filter.grams(*run) for run in text_runs(pa.array(texts))], strict=True))
    model = url_filter.learn(context.ravel(), gram.ravel())
    letters = np.arange(256, dtype=np.uint64)
    for place in range(context.shape[1]):
        own = np.repeat(context[:, place : place + 1], 256, 1)
        assert np.exp(model.log_likelihood(own, own | letters)).sum() == pytest.approx(1)


def test_urls_of_one_kind_or_none_are_allowed(spark, tmp_path):
    for name, urls in (("none", []), ("one", [(1, "https://river.org/en/")])):
        spark.createDataFrame(urls, "page_id long, url string").write.parquet(f"{tmp_path}/{name}/pages.parquet")
        assert [r["verdict"] for r in queries.judged_urls(spark, f"{tmp_path}/{name}").collect()] == ["allow"] * len(urls)
