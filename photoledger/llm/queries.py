"""Each operator applied to the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from photoledger.llm import decontamination, exact_dedup, language, licenses, mixing, near_dedup, nearest, page_text, phrases
from photoledger.llm import resampling, toxicity, url_filter
from photoledger.llm import personal_data as pii
from photoledger.llm.text import prepare_workers
from photoledger.session import ensure_utc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: a fixed share, chosen by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


#: Parts of the example domains and whether their pages may be used.
SITE_RULES = (
    url_filter.prefix_rule("allow", "org/"),
    url_filter.prefix_rule("block", "example.org/es/"),
    url_filter.prefix_rule("block", "example.org/en/1"),
    url_filter.prefix_rule("allow", "com/fr/"),
    url_filter.prefix_rule("block", "com/de/"),
)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used: by the site rules, else by spam words in its URL.

    ``rule`` names a site rule only; ``spam_rule`` names the words that decided otherwise.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    by_site = url_filter.judge_urls(pages, SITE_RULES).withColumnsRenamed({"rule": "site_rule", "verdict": "site_verdict"})
    judged = url_filter.judge_urls(by_site, url_filter.SPAM_RULES)
    verdict = F.when(F.col("site_rule").isNull(), F.col("verdict")).otherwise(F.col("site_verdict"))
    spam = F.when(F.col("site_rule").isNull(), F.col("rule"))
    return judged.select("page_id", "host", "path", F.col("site_rule").alias("rule"), verdict.alias("verdict"), spam.alias("spam_rule"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal document that stays for it."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that small sources get a larger share."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    prepare_workers(spark)
    return near_dedup.near_copies(_table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text."""
    prepare_workers(spark)
    return decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in each document."""
    prepare_workers(spark)
    return licenses.license_notices(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    prepare_workers(spark)
    docs = _table(spark, folder, "documents")
    model = language.learn(docs.where(~_held_out(4, 2)))
    found = language.predict(docs, model)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    prepare_workers(spark)
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.learn(docs, labels.where(~_held_out(3, 1)))
    found = toxicity.score(docs, model)
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    prepare_workers(spark)
    return page_text.extract_main_text(_table(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = _table(spark, folder, "documents")
    found = pii.find_personal_data(docs, pii.learn(docs))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in (*pii.KINDS, "secret")]
    digest = F.sha2(pii.listing(*pii.KINDS), 256).alias("base_sha256")
    return found.select("doc_id", *counts[:4], digest, pii.listing(*pii.KINDS, "secret").alias("spans"), counts[4])


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(_table(spark, folder, "documents"))
