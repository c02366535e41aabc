"""Named corpus jobs: each takes (spark, root), `root` being a folder of Parquet tables, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.llm import decontamination, html_text, licences, mixing, near_duplicates, personal_data, secret_scan, toxicity, vector_search


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id):
    """A fixed fifth of the documents, by their ids, from which nothing is learnt."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity with a model learnt from labelled documents that aren't held out."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    model = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Tell for every document how many of its words lie in benchmark passages, and of which items."""
    hits = decontamination.benchmark_hits(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents so that sources weigh 1, 2, 3, repeating, none more than three times its size."""
    mixed = mixing.mix_sources(_read(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Give every document its class of near copies and the number of documents it is linked to."""
    return near_duplicates.near_duplicates(_read(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """List the places of personal data in every document, with digests of those with known formats."""
    found = personal_data.personal_data(_read(spark, root, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.KINDS))
    return found.select("doc_id", *(personal_data.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in personal_data.KINDS),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """List the licences that every document states, and what it holds of incomplete notices."""
    return licences.scan_licences(_read(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the article of every web page."""
    return html_text.extract_main_text(_read(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Find the 20 best matches of every twentieth vector among all others."""
    return vector_search.top_k(_read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """List the places of secrets in every document, with a digest of those in known formats."""
    found = secret_scan.find_secrets(_read(spark, root, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id", *(personal_data.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in secret_scan.KINDS),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
