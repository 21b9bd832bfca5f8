"""Runnable jobs: each applies one operator to whole tables of a folder.

A job takes (spark, folder), where the folder holds one Parquet table per name, and returns a
DataFrame. Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    license_scan,
    line_dedup,
    ngram_model,
    piece_bpe,
    simhash_dedup,
    token_counts,
    toxicity,
    url_rules,
)
from innkeep.session import scratch_path

URL_RULES = [  # host, path, verdict
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int):
    """A document's fold, from 0 to ``parts`` - 1, by its doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a model of the corpus. A tenth is held out from it."""
    docs, held_out = table(spark, folder, "documents"), F.coalesce(fold(10) == 0, F.lit(False))
    model = ngram_model.train(docs.where(~held_out), scratch_path(spark, "ngrams"))
    return ngram_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.totals.tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that are close to each other under one label."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"), least=0.93)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, and the licence each one names."""
    templates = spark.createDataFrame(license_scan.TEMPLATES, "licence string, text string")
    return license_scan.find_licences(table(spark, folder, "documents"), templates)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or nearly."""
    return decontamination.contaminated_pairs(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A quarter of them is held out from learning."""
    docs, held_out = table(spark, folder, "documents"), fold(4) == 2
    labels = table(spark, folder, "labels").where(~held_out)
    score = toxicity.score(toxicity.train(docs, labels))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 4-word shingles differ in few bits."""
    return simhash_dedup.near_duplicates(table(spark, folder, "documents"), size=4, most_bits=4)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the url rules allow, and the rule that decided."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), limit=2048)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return byte_bpe.round_trip_digests(table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def piece_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    ids = table(spark, folder, "documents").select("doc_id", piece_bpe.encoded(F.col("text"), model).alias("ids"))
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(piece_bpe.decoded(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256"),
    )
