"""The operators over the tables of a corpus folder (documents, labels, pages, benchmark).

Each function takes the session and the folder and returns the operator's full
result with its production settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.llm import decontaminate, license_scan, page_text, piece_lattice, repeated_passages, simhash, target_sampling, toxicity, url_rules, vector_codes
from wellspark.sources.tables import read_table

#: The longest rule that fits a page decides.
CRAWL_RULES = (
    url_rules.SiteRule("com", "/", "allow"),
    url_rules.SiteRule("example.com", "/en/", "block"),
    url_rules.SiteRule("www.example.com", "/en/", "allow"),
    url_rules.SiteRule("net", "/es/", "block"),
    url_rules.SiteRule("net", "/fr/", "block"),
)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents name or quote a licence, and how much of its text."""
    return license_scan.find_licenses(read_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of the held-out fifth stay unseen."""
    return toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the site rules above; pages without a rule may."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), url_rules.rule_table(spark, CRAWL_RULES))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_main_text(read_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or with small edits."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of the 32k piece vocabulary."""
    return piece_lattice.encode_corpus(read_table(spark, folder, "documents"), piece_lattice.Vocabulary.load())


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Likeness of every document to the benchmark's texts, and the twentieth drawn by it."""
    return target_sampling.resample_to_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as eight codes of sixteen entries, and what that loses."""
    return vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes that stand earlier in the corpus."""
    return repeated_passages.remove_repeats(read_table(spark, folder, "documents")).drop("kept")
