"""Jobs that apply the operators to the tables of a folder and return one row per document, page or vector.

The tables are ``documents``, ``labels``, ``pages`` and ``embeddings``, each
stored as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import blocks, bpe, fingerprints, lattice, minhash, mixing, phrases, quality, rules, secrets, urls, warc, whitening
from tickflow.llm.common import stored, word_count
from tickflow.session import fresh_dir
from tickflow.sources.tables import read_parquet, table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, name))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, given its text, source and language, and whether it is kept."""
    found = quality.classify(read(spark, folder, "documents").select("doc_id", "source", "lang", "text"),
                             read(spark, folder, "labels"), F.col("source"), F.col("lang"), columns=["doc_id"])
    return found.select("row.doc_id", "evidence", "company", "quality", "kept")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials and random-looking tokens in every document."""
    found = secrets.scan(read(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {k})) as long)").alias(f"n_{kind}")
              for k, kind in enumerate(secrets.KINDS[:3])]
    return found.select("row.doc_id", *counts, F.sha2(secrets.listed("base"), 256).alias("base_sha256"),
                        secrets.listed("spans").alias("spans"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = blocks.main_text(read(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_blocks")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's decision for every document."""
    found = rules.ledger(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        (~rules.passes("base")).alias("base_failed"), rules.passes("2").alias("kept"), "failed")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    return bpe.digests(bpe.encode(read(spark, folder, "documents"), bpe.default_ranks()))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return minhash.near_duplicates(read(spark, folder, "documents"))


def link_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return lattice.near_duplicates(read(spark, folder, "embeddings"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, so that each source meets its share."""
    sizes = read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix(stored(sizes, "sizes")).select("row.doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"), "copies")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, by rule or by the language models."""
    found = urls.judge(read(spark, folder, "pages").select("page_id", "url"))
    return found.select("row.page_id", "host", "path", "rule", "verdict", "score")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives in the shared work folder and list the records read back from them."""
    archives = fresh_dir(spark, "archives")
    return warc.read(warc.write(read(spark, folder, "pages"), archives), archives).drop("url", "payload")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return fingerprints.compare_edited(read(spark, folder, "documents"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that hold together best in the documents of each language."""
    return phrases.collocations(read(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the main components of all, scaled to variance one."""
    return whitening.whiten(read(spark, folder, "embeddings"))
