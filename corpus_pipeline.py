"""Preparation of a text corpus: toxic documents, repeated passages, near-duplicates and benchmark
leaks go, and what remains is encoded to token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last return the
columns of ``docs``. ``run`` writes the result of each stage as Parquet below the shared folder in
``spark.checkpoint.dir`` and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import byte_bpe, decontamination, line_dedup, simhash_dedup, toxicity
from innkeep.llm.jobs import table, tokenizer_file
from innkeep.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learned from the labels doesn't call toxic."""
    classifier = toxicity.train(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.score(classifier) < toxicity.THRESHOLD)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one has; n_chars follows the text."""
    cut = line_dedup.remove_repeated_passages(docs)
    lengths = {"n_chars": F.length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    return cut.withColumns(lengths).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the document of the smallest doc_id. Rows without a doc_id
    stay; rows that share one stay or go together."""
    groups = simhash_dedup.near_duplicates(docs, size=4, most_bits=4)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, exactly or nearly."""
    found = decontamination.with_matches(docs.select(F.struct("*").alias("row"), "text"), table(spark, folder, "benchmark"))
    return found.where(F.size("matches") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and the byte-level BPE ids of the text, as little-endian unsigned 32-bit numbers."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after every stage."""
    docs, path = table(spark, folder, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
