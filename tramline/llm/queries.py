"""The operators of this package applied to whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm import bpe, fill_in_middle, language_model, nearest, near_duplicates, packing, quality, ranked_search, secrets, sharding, toxicity, url_filter
from tramline.llm.samples import labelled_sample, odds_correction, remainder

QUALITY_SAMPLE = 3000
TOXIC_SAMPLE = 4000
# Probability of any toxicity from which a document counts as toxic.
TOXIC_FROM = 0.4
BASE_SECRETS = ("assign", "access", "hex")
URL_SAMPLE = 5000
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
# Words of gambling, adult, advertising and fraud sites.
UNWANTED = (
    "adult", "banner", "bets?\\b", "casino", "doubleclick", "gambl", "jackpot", "lottery", "malware", "phish", "poker", "porn", "spam",
    "torrent", "tracker", "viagra", "warez", "xxx", "\\bads?\\b",
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its token ids and of the decoded text."""
    ids = table(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.FactorisationMachine | None:
    """Fit to at most QUALITY_SAMPLE labelled documents of each class."""
    sample = labelled_sample(documents, labels, "quality", QUALITY_SAMPLE, ["text", "n_chars"])
    return quality.fit_quality(sample, "text", ("n_chars",), odds_correction(labels, "quality", QUALITY_SAMPLE))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality_model(documents, labels.where(remainder(F.col("doc_id"), 3) != 1))
    scored = documents.select("doc_id", quality.quality_score(model, F.col("text"), F.col("n_chars")).alias("score"))
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors to every hundredth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors.where("vec_id % 100 = 0"), vectors, "vec_id", "embedding", 10)


def text_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them, and by word counts alone."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    known = documents.where(~held_out)
    counts = language_model.count_words(known, "text").checkpoint()
    corpus = language_model.frequent_words(counts)
    scored = language_model.score_texts(documents, "doc_id", "text", counts, corpus, language_model.train(known, "text", corpus))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = table(spark, data_dir, "documents").select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(rows, ["doc_id", "size", "text_crc32"], 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 4096 tokens."""
    packed = packing.pack(table(spark, data_dir, "documents"), "doc_id", "text")
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one document of each to keep."""
    found = near_duplicates.near_duplicates(table(spark, data_dir, "documents"), size=3, percent=85)
    smallest = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("_smallest"))
    component = F.coalesce("_smallest", "doc_id")
    return found.join(smallest, "component", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def toxic_model(documents: DataFrame, labels: DataFrame) -> toxicity.OrdinalModel | None:
    """Fit to at most TOXIC_SAMPLE labelled documents of each class."""
    return toxicity.fit_toxicity(labelled_sample(documents, labels, "toxic", TOXIC_SAMPLE, ["text"]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity, likeliest grade and toxicity of every document."""
    documents = table(spark, data_dir, "documents")
    model = toxic_model(documents, table(spark, data_dir, "labels"))
    graded = documents.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("found"))
    return graded.select("doc_id", "found.severity", "found.grade", F.col("found.toxic").alias("probability"), (F.col("found.toxic") >= TOXIC_FROM).alias("toxic"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, a digest of their spans, and all spans."""
    found = table(spark, data_dir, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("found"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of(*kinds):
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    base = of(*BASE_SECRETS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_SECRETS]
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def item_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return ranked_search.ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: by URL_RULES, else by how its characters read.

    No URL comes with a label, so those with an unwanted word teach what to reject, and all others what to accept.
    """
    pages = table(spark, data_dir, "pages").select("page_id", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path"))
    read = F.concat("host", "path")
    target = F.lower(read).rlike("|".join(UNWANTED)).cast("int").alias("target")
    labels = pages.select(F.col("page_id").alias("doc_id"), target)
    sample = labelled_sample(pages.select(F.col("page_id").alias("doc_id"), read.alias("text")), labels, "target", URL_SAMPLE, ["text"])
    model = url_filter.fit_url_filter(sample, odds_correction(labels, "target", URL_SAMPLE))
    rule = url_filter.fitting_rule(F.col("host"), F.col("path"), URL_RULES)
    verdicts = F.create_map(*[F.lit(x) for pair in URL_RULES.items() for x in pair])
    judged = pages.select("page_id", "host", "path", rule.alias("rule"), url_filter.rejection(model, read).alias("rejection"))
    by_model = F.when(F.col("rejection") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], by_model).alias("verdict"), "rejection")


def middles_filled_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, where it was cut, and digests of the output and of the text restored from it."""
    changed = fill_in_middle.fill_in_middle(F.col("text"), fill_in_middle.draws(F.col("doc_id")))
    made = table(spark, data_dir, "documents").select("doc_id", changed.alias("made")).select("doc_id", "made.*")
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )
