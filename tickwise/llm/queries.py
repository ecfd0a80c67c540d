"""The operators applied to the tables of a folder, one job per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import (
    byte_bpe,
    chat,
    contamination,
    infill,
    line_dedup,
    ngram_lm,
    packing,
    page_text,
    simhash,
    token_files,
    toxicity,
    vector_search,
    whitening,
)
from tickwise.llm.text import cut_lineage
from tickwise.session import scratch_folder
from tickwise.sources.tables import read_table

TOXIC_FROM = 0.7


def id_bucket(key: str, buckets: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text, for a stable split of documents."""
    return F.crc32(F.col(key).cast("string")) % buckets


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's toxicity, learning only from labels outside the held-out third."""
    documents = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(id_bucket("doc_id", 3) != 1)
    model = toxicity.fit_toxicity(documents, labels)
    return documents.select(
        "doc_id", F.coalesce(id_bucket("doc_id", 3) == 1, F.lit(False)).alias("held_out"), model.scorer()("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and name its near-duplicate group after the group's least id."""
    groups = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tell for every document which benchmark items it holds passages of and how many of its words they cover."""
    found = contamination.find_contamination(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "shared.n_words", "shared.n_hit", F.size("shared.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("shared.items", ","), 256).alias("items_sha256"), contamination.is_contaminated("shared").alias("contaminated"),
    )


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def byte_bpe_round_trip(spark: SparkSession, base_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids again and return digests of both."""
    ranks = byte_bpe.read_ranks(ranks_file or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = read_table(spark, base_dir, "documents").select("doc_id", byte_bpe.encoder(ranks)("text").alias("ids"))
    return ids.select("doc_id", "ids", byte_bpe.decoder(ranks)("ids").alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_id_files(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Write every document's token ids to packed files in id order and return what the files hold."""
    with open(model_file or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as model:
        text = model.read()
    folder = scratch_folder(spark, "token-ids")
    files = token_files.write_token_files(read_table(spark, base_dir, "documents"), text, folder)
    return token_files.read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Each conversation (conv_id, turn, role, text) as a tree without forks: a turn answers the turn before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return conversations.select(
        F.struct("conv_id").alias("tree"), node.alias("node"), (node - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read the texts back and return digests of their turns and loss masks."""
    formatted = cut_lineage(chat.format_branches(cut_lineage(reply_chains(conversations))))
    read = formatted.select(
        "tree.conv_id", "formatted", chat.parse_turns("formatted").alias("turns"),
        chat.masked_text("formatted", chat.loss_spans("formatted")).alias("learned"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a bigram model of the four fifths that are not held out."""
    documents = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(id_bucket("doc_id", 5) == 1, F.lit(False))
    model, words = ngram_lm.fit_bigrams(documents.where(~held_out))
    return ngram_lm.score_texts(documents, model, words).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def line_dedup_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents already have."""
    return line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, base_dir, "pages")
    extract = page_text.fit_labeller(pages).extractor()
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def infilled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, rebuild its text and return digests of both."""
    made = infill.fill_in_middle(read_table(spark, base_dir, "documents"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(infill.restored("output", "form"), 256).alias("restored_sha256"),
    )


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector on the eight strongest principal components of all vectors, scaled to unit variance."""
    rows = whitening.fixed_point(read_table(spark, base_dir, "embeddings"), scale=1024, offset=100_000)
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = whitening.fit_whitening(rows, components=8)
    if model is None:
        return spark.createDataFrame([], columns)
    shares = F.array(*map(F.lit, model.explained.tolist()))
    error = whitening.identity_error(rows, model)
    return whitening.whitened(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("i")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def packed_documents(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokenise every document and pack the pieces into as few sequences of 2,048 ids as best-fit finds."""
    with open(model_file or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as model:
        pieces = packing.cut_documents(read_table(spark, base_dir, "documents"), model.read(), capacity=2048, end_id=0)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, capacity=2048)
