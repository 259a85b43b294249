"""Jobs over a folder with the corpus tables: documents, benchmark, embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, languages, leaks, line_rules, mixing, ngram_scores, repeats, search, secrets, simhash, suffixes, weak_labels
from tillroll.sources.tables import read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from models of the labelled ones."""
    return languages.languages(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (hexadecimal) and the first document of its group."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = simhash.simhash_groups(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return leaks.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def vocabulary(spark: SparkSession) -> bpe.Vocabulary:
    """The vocabulary for many languages in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.Vocabulary.load(spark, f"file://{path}")


def round_trip(docs: DataFrame, words: bpe.Vocabulary) -> DataFrame:
    """Every document's tokens and the bytes that they decode to, as digests."""
    tokens = bpe.encode(docs.select("doc_id", "text"), words)
    tokens = tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode(tokens, words).select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document."""
    return round_trip(read_table(spark, folder, "documents"), vocabulary(spark))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line statistics and whether it survives line-by-line cleaning."""
    return line_rules.line_quality(read_table(spark, folder, "documents")).drop("cleaned")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts and a digest of the known formats, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.log_ratios(secrets.labelled_tokens(docs)))
    count = lambda name: F.size(F.filter("known", lambda x: x["name"] == name)).cast("long").alias(f"n_{name}")
    digest = F.sha2(secrets.listed(F.col("known")).cast("binary"), 256)
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest.alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))


def weak_label_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality and toxicity, learned from heuristics without labels."""
    return weak_labels.scores(read_table(spark, folder, "documents"))


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual every document's words are, by the counts of all others."""
    return ngram_scores.backoff_scores(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat passages of earlier ones, and what is left."""
    found = repeats.without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document repeat earlier strings of 100 bytes, and what is left."""
    found = suffixes.without_repeated_strings(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that brings the sources to target weights."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.with_copies(read_table(spark, folder, "documents")).select("row.doc_id", "size", "source_size", "target", taken)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
