"""Filter, deduplicate, decontaminate and tokenise a corpus, one written table per stage.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import byte_bpe, contamination, line_dedup, simhash, toxicity
from tickwise.session import scratch_folder
from tickwise.sources.tables import read_table


def toxicity_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that do not score as toxic, judged by a lexicon learned from all labels."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels")))


def line_dedup_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones already have."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def decontamination_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a twentieth or more."""
    return contamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def token_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = docs.select("doc_id", byte_bpe.encoder(ranks)("text").alias("ids"))
    return ids.select("doc_id", "ids", byte_bpe.decoder(ranks)("ids").cast("string").alias("text"))


STAGES = [
    ("toxicity", toxicity_stage),
    ("line dedup", line_dedup_stage),
    ("near duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("byte-level BPE", token_stage),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    folder = scratch_folder(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
