"""Training-data operators against plain versions, on small made-up texts with nulls, empty and long ones, and repeats."""

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tramline.llm import bpe, fingerprints, language_model, nearest, near_duplicates, packing, quality, queries, secrets, sharding, toxicity

WORDS = ["The", "river", "runs", "past", "old", "mills", "and", "quiet", "farms,", "while", "boats", "drift", "to", "sea."]


def text(rng, words):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [text(rng, n) for n in (1, 2, 30, 200, 3000)] + [None, "", " \n", "é漢🙂 don't", "x" * 20000]
    texts += [texts[3], texts[3] + " more"]
    # The extra columns have names that the operators use themselves.
    rows = [(i, t, i, "a") for i, t in enumerate(texts)] + [(3, texts[3], 3, "a"), (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row long, word string").repartition(3).checkpoint()


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = docs.select("text", bpe.encode(F.col("text")).alias("ids")).select("*", bpe.decode(F.col("ids")).alias("decoded")).collect()
    for row in got:
        assert np.frombuffer(row["ids"], "<u4").tolist() == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_tree_encoding_of_odd_strings(monkeypatch):
    monkeypatch.setattr(bpe, "LEAF", 8)
    encoder, rng = bpe.encoder(bpe.rank_file(None)), random.Random(2)
    for _ in range(300):
        odd = "".join(rng.choices(["a", "the", "'", "'s", "'ll", " ", "  ", "\n", "é", "7", "!", "<|endoftext|>", "ing"], k=80))
        assert encoder.encode(odd).tolist() == encoder.bpe.encode(odd, allowed_special="all")


def test_very_long_blanks_are_encoded_like_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = bpe.encoder(bpe.rank_file(None))
    for blank, n in ((" ", 2_000_000), ("\n", 2_000_000), ("\u2003\t", 70_000), (" \x1c", 70_000)):
        for text in (f"some words{blank * n}and more", f"it{blank * n}\n'll", blank * n):
            assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_covers_every_token_once(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), "doc_id", "text").collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for doc in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        own = sorted((r for r in rows if r["doc_id"] == doc["doc_id"]), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [2]
        assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 4096 and r["doc_tokens"] == len(ids) for r in own)


def test_shards_are_even_and_gapless(spark, docs):
    for rows, shards in ((docs, 4), (spark.range(5003).withColumnRenamed("id", "doc_id"), 16), (docs.limit(0), 4)):
        places = {}
        for r in sharding.shuffle_into_shards(rows, ["doc_id"], shards).collect():
            places.setdefault(r["shard"], []).append(r["slot"])
        sizes = [len(places.get(s, [])) for s in range(shards)]
        assert max(sizes) - min(sizes) <= 1
        assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())


def test_fingerprints(docs):
    signed = fingerprints.sign(fingerprints.add_words(docs, "text", "words"), ["doc_id", "text"], "words", "signature")
    signed = signed.select("doc_id", "signature", fingerprints.written(F.col("signature")).alias("print"))
    prints = {r["doc_id"]: r["print"] for r in signed.collect()}
    assert prints[3] == prints[10] != prints[4] and prints[5] == prints[6] == prints[7] == ""
    pair = signed.alias("a").join(signed.alias("b"), F.expr("a.doc_id = 3 and b.doc_id in (5, 10, 11)"))
    near = {r[0]: r[1] for r in pair.select("b.doc_id", fingerprints.likeness(F.col("a.signature"), F.col("b.signature"))).collect()}
    assert near[5] == 0 and near[10] == 1 and 0.9 < near[11] <= 1


def test_fingerprints_weigh_repeated_words(spark):
    rng, pairs = random.Random(8), []
    for i in range(300):
        # One word makes up most of both texts; the others differ in part.
        common, own = [f"c{i}w{k}" for k in range(rng.randrange(1, 60))], [f"o{i}w{k}" for k in range(rng.randrange(60))]
        pairs.append((" ".join([f"often{i}"] * rng.randrange(50, 150) + common), " ".join([f"often{i}"] * rng.randrange(50, 150) + common[::2] + own)))
    table = spark.createDataFrame(pairs, "a string, b string")
    for text, name in (("a", "x"), ("b", "y")):
        by = table.columns
        table = fingerprints.sign(fingerprints.add_words(table, text, "words"), by, "words", name)
    off = []
    for row in table.select("a", "b", fingerprints.likeness(F.col("x"), F.col("y")).alias("near")).collect():
        a, b = Counter(row["a"].split()), Counter(row["b"].split())
        off.append(row["near"] - (a & b).total() / (a | b).total())
    # 64 samples have a standard error of 0.0625 at most.
    assert abs(np.mean(off)) < 0.015 and np.std(off) < 0.07


def test_fingerprints_of_fractional_weights(spark):
    rng, bags = random.Random(9), []
    for i in range(300):
        terms = [1000 * i + k for k in range(rng.randrange(2, 40))]
        bags.append([[(k, rng.choice([0.01, 0.3, 1.7, 250.5]) * rng.random()) for k in terms if rng.random() < 0.9] for _ in "ab"])
    unfit = [(7, 0.0), (8, -1.0), (9, None), (10, float("nan")), (11, float("inf"))]
    rows = [(i, side, bag + unfit) for i, pair in enumerate(bags) for side, bag in enumerate(pair)] + [(-1, 0, unfit), (-1, 1, None)]
    table = spark.createDataFrame(rows, "id long, side int, terms array<struct<term: long, weight: double>>")
    signed = fingerprints.sign(table, ["id", "side"], "terms", "signature")
    both = signed.where("side = 0").select("id", F.col("signature").alias("a")).join(signed.where("side = 1").select("id", F.col("signature").alias("b")), "id")
    near = {r["id"]: r["near"] for r in both.select("id", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near.pop(-1) == 1 and len(near) == len(bags)
    off = []
    for i, (a, b) in enumerate((dict(a), dict(b)) for a, b in bags):
        all_terms = a.keys() | b.keys()
        most = sum(max(a.get(k, 0), b.get(k, 0)) for k in all_terms)
        off.append(near[i] - (sum(min(a.get(k, 0), b.get(k, 0)) for k in all_terms) / most if most else 1))
    assert abs(np.mean(off)) < 0.015 and np.std(off) < 0.075

def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), []
    for _ in range(12):
        base = text(rng, 60).split()
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(60)] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    texts += [None, "", "one two", "ONE two"]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                label = [label[j] if x == label[i] else x for x in label] if label[i] != label[j] else label
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r["doc_id"]: r["component"] for r in found}
    groups = {}
    for i, x in enumerate(label):
        groups.setdefault(x, set()).add(got[i] if got[i] is not None else f"alone {i}")
    assert all(len(g) == 1 for g in groups.values()) and len(set().union(*groups.values())) == len(groups)


def test_nearest_equals_brute_force(spark):
    random_ = np.random.default_rng(4)
    vectors = [(i, random_.normal(size=8).astype("f4").tolist()) for i in range(300)]
    vectors += [(300, vectors[5][1]), (301, vectors[5][1]), (302, None), (303, [0.0] * 8), (304, [math.nan] * 8), (305, [1.0, None] * 4)]
    table = spark.createDataFrame(vectors, "id long, v array<float>")
    # Few queries in one block, and so many blocks that they take several rounds.
    for queries_, rows in ((20, 512), (150, 1)):
        got = {}
        for r in nearest.nearest(table.where(f"id < {queries_}"), table, "id", "v", 4, lanes=3, query_rows=rows).orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 9)))
        for q in range(queries_):
            each = sorted((math.dist(vectors[q][1], v), i) for i, v in vectors[:302] if i != q)[:4]
            assert got[q] == [(i, round(d, 9)) for d, i in each]
    assert nearest.nearest(table.limit(0), table, "id", "v").count() == nearest.nearest(table, table.limit(0), "id", "v").count() == 0


def test_language_model(spark):
    # "b" always follows "a", which word counts alone cannot tell.
    rng = random.Random(5)
    texts = [(i, " ".join(rng.choice(["a b", "c d", "e f"]) for _ in range(400))) for i in range(60)] + [(60, None), (61, "unseen words")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    counts = language_model.count_words(table.where("doc_id < 60"), "text").checkpoint()
    corpus = language_model.frequent_words(counts)
    model = language_model.train(table.where("doc_id < 60"), "text", corpus)
    every = np.arange(len(model.near))
    assert np.allclose(np.exp(model.log_probability(np.full_like(every, 5), np.full_like(every, 7), every)).sum(), 1, atol=1e-3)
    rows = {r["doc_id"]: r for r in language_model.score_texts(table, "doc_id", "text", counts, corpus, model).collect()}
    assert rows[0]["n_tokens"] == rows[0]["n_known"] == 801 and rows[0]["score"] > rows[0]["base_score"] + 20
    assert rows[60]["n_tokens"] == 1 and (rows[61]["n_tokens"], rows[61]["n_known"]) == (3, 1)


def test_known_words_and_base_scores_equal_plain_counts(spark, docs, tmp_path, monkeypatch):
    # With few frequent words most counts have to be joined.
    frequent_words = language_model.frequent_words
    monkeypatch.setattr(language_model, "frequent_words", lambda counts: frequent_words(counts, 128))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    held_out = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}

    def tokens(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall("[^\x20\x09-\x0d]+", lower), None]

    counts = Counter(t for i, text in rows if not held_out[i] for t in tokens(text))
    total = sum(counts.values())
    want = []
    for i, text in rows:
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text))
        want.append((i, held_out[i], len(tokens(text)), sum(t in counts for t in tokens(text)), total, round(base, 6)))
    got = [(*tuple(r)[:5], round(r["base_score"], 6)) for r in queries.text_log_probability(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_language_model_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    counts = language_model.count_words(none, "text").checkpoint()
    corpus = language_model.frequent_words(counts)
    model = language_model.train(none, "text", corpus)
    assert language_model.score_texts(none, "doc_id", "text", counts, corpus, model).count() == 0
    one = spark.createDataFrame([(1, "unseen")], "doc_id long, text string")
    [row] = language_model.score_texts(one, "doc_id", "text", counts, corpus, model).collect()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (2, 0, 0) and row["score"] < 0


def test_language_model_learns_the_order_of_rarer_words(spark):
    # Of 4000 equally frequent words, those of one half always follow one of the other half.
    rng = random.Random(10)
    texts = [(i, " ".join(f"a{rng.randrange(2000)} b{rng.randrange(2000)}" for _ in range(1000))) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(2).checkpoint()
    counts = language_model.count_words(table, "text").checkpoint()
    corpus = language_model.frequent_words(counts)
    assert len(set(corpus.entry)) == 4001
    model = language_model.train(table, "text", corpus)
    gain = [r["score"] - r["base_score"] for r in language_model.score_texts(table, "doc_id", "text", counts, corpus, model).collect()]
    # Knowing the half is worth log10(2) a word, 602 a text.
    assert min(gain) > 300


def test_secrets_equal_regular_expressions():
    # Made-up keys and near misses.
    rng = random.Random(6)
    parts = ["token", "SECRET", "api_key", "AKIA", "ABCDEF0123", "=", ":", " ", '"', "abcdef0123", "\n", "é", ",", "x", "0123456789abcdef"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)] + ["f" * 5000, "", None, "token=" + "a" * 5000]
    rules = [
        (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
        (re.compile("AKIA[A-Z0-9]+"), 0, 18),
        (re.compile("[0-9a-f]+"), 0, 16),
    ]
    for value, found in zip(texts, secrets.spans(pa.array(texts), secrets.RULES[:3]), strict=True):
        assert found == sorted((m.start(), m.end(), i) for i, (r, g, n) in enumerate(rules) for m in r.finditer(value or "") if len(m[g]) >= n)
    assert secrets.replaced("a token=abcdefghijklmn b", [(2, 22, 0), (8, 22, 2)], "#") == "a # b"


def test_private_keys_are_redacted_whole():
    # Made-up keys: random base64 characters.
    rng = random.Random(9)
    lines = ["".join(rng.choices("ABCXYZabcxyz0189+/", k=64)) for _ in range(20)] + ["Qx7/a9=="]
    rsa = ("-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""])
    pgp = ("-----BEGIN PGP PRIVATE KEY BLOCK-----", "-----END PGP PRIVATE KEY BLOCK-----", ["Version: GnuPG v2.0.22 (GNU/Linux)", ""])
    gaps = ("\n", "\r\n", "\\n", "\n    ", "\n> ", " ")
    for (begin, end, info), gap in itertools.product((rsa, pgp), gaps):
        for body in (lines, info + lines):
            whole, cut = gap.join([begin, *body, end]), gap.join([begin, *body])
            texts = [f"é before {whole}\n\nafter -- it {whole}.", f"before {cut}", f"before {cut}\n\n(after)", f"{begin} opens a key - no more"]
            found = [secrets.replaced(t, row, "#") for t, row in zip(texts, secrets.spans(pa.array(texts), secrets.RULES), strict=True)]
            assert found == ["é before #\n\nafter -- it #.", "before #", "before #\n\n(after)", "# opens a key - no more"]


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(7)
    # "grubble" stands for an insult; poor texts shout.
    rows = [(text(rng, 40) + (" grubble" + rng.choice(["s", "r", "d"]) if i % 3 == 0 else ""), i % 3 == 0, i % 2 == 0) for i in range(600)]
    rows = [(t.upper() if poor else t, int(toxic), int(not poor)) for t, toxic, poor in rows]
    table = spark.createDataFrame(rows, "text string, toxic int, good int").repartition(2).checkpoint()
    known, new = spark.createDataFrame(rows[:400], table.schema), spark.createDataFrame([*rows[400:], (None, 0, 1)], table.schema)
    graded = toxicity.toxicity(toxicity.fit_toxicity(known.withColumnRenamed("toxic", "target")), F.col("text"))
    good = quality.quality_score(quality.fit_quality(known.withColumnRenamed("good", "target")), F.col("text"))
    got = new.select("*", graded["toxic"].alias("p"), good.alias("q")).collect()
    assert sum((r["p"] > 0.5) == r["toxic"] for r in got) >= 198
    assert sum((r["q"] > 0.5) == r["good"] for r in got if r["text"]) >= 195
    assert all(0 <= r["q"] <= 1 for r in got)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == packing.pack(none, "doc_id", "text").count() == 0
    assert quality.fit_quality(none.withColumn("target", F.lit(1))) is None and toxicity.fit_toxicity(none.withColumn("target", F.lit(1))) is None
    assert none.select(bpe.encode(F.col("text")), secrets.redact_secrets(F.col("text"))).count() == 0
