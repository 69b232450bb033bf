"""Pipeline that turns raw documents into a tokenised training mix, one stored stage after the other.

Documents need the columns ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``; other columns of any name pass through all stages but the last.
A null text counts as empty everywhere.  Rows that repeat an id are documents
of their own, except that near duplicates stay or go by their id.  Equal
documents with different ids are near duplicates, of which the one with the
smallest id stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import bpe, minhash, mixing, quality, secrets
from tickflow.llm.common import stored, word_count
from tickflow.llm.jobs import read


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; an unknown source or language is one of its own."""
    judged = quality.classify(docs, read(spark, sf_dir, "labels"), F.col("source"), F.col("lang"))
    return judged.where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; those without words or without an id all stay."""
    dropped = minhash.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(stored(dropped, "dropped"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; a text without any stays as it is, null included."""
    redacted = secrets.scan(docs).select("row", secrets.redacted().alias("clean"), F.size("spans").alias("n"))
    changed = {"text": F.when(F.col("n") > 0, F.col("clean")).otherwise(F.col("row.text")),
               "n_chars": F.when(F.col("n") > 0, F.length("clean")).otherwise(F.col("row.n_chars"))}
    return redacted.select(*[changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's share asks: not at all, or up to three times.

    Documents without words are taken once, and those without a source share one.
    """
    size = max(docs.columns, key=len) + "_words"  # longer than every other name
    mixed = mixing.mix(docs.withColumn(size, word_count(F.col("text"))), size_col=size)
    copies = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return copies.select(*[F.col(f"row.{c}") for c in docs.columns])


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: one row per document taken, with its ids as little-endian 32-bit integers."""
    encoded = bpe.encode(docs, bpe.default_ranks())
    return encoded.select("doc_id", F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is stored before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
