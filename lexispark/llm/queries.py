"""Corpus jobs over a folder of tables: each runs one operator on the whole table it is meant for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm import (chat, divergence, exact, language, minhash, mixing, packing, quality, repeats, similar, tokens,
                           toxicity)
from lexispark.llm.common import labelled_sample
from lexispark.session import ship_package, work_dir
from lexispark.tables import read_table

# Appended to every document in token streams and training sequences.
END_ID = 2
SEQUENCE_LENGTH = 1024


def documents(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, root, "documents")


def held_out(parts: int, part: int):
    """Marks one of ``parts`` folds of the documents, chosen by the checksum of the id's digits."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Copies of each document in a mix whose sources weigh 5, 2 and 1 in turn."""
    return mixing.mix(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def digest_conversations(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Format ``messages`` for training, store them, read them back and digest what was read."""
    ship_package(spark)
    tokenizer = tokens.default_tokenizer()
    path = work_dir(spark, "conversations")
    formatted = chat.format_conversations(messages, tokenizer)
    formatted.write.parquet(path)
    read = chat.read_conversations(spark.read.schema(formatted.schema).parquet(path), tokenizer)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model that never saw the held-out fold."""
    scores = language.score_language(documents(spark, root), ~held_out(7, 2))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def join_similar(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document and its number of similar documents."""
    return similar.similar_documents(documents(spark, root))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether fixed limits and learned rules keep it."""
    docs = documents(spark, root)
    rules = quality.learn_rules(labelled_sample(docs, read_table(spark, root, "labels"), "quality"))
    judged = quality.judge_quality(docs, rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Placement of every document's token pieces in training sequences."""
    return packing.pack(documents(spark, root), tokens.default_tokenizer(), END_ID, SEQUENCE_LENGTH)


def learn_toxicity(spark: SparkSession, root: str) -> toxicity.Lexicon:
    """The lexicon learned from a bounded sample of the labelled documents outside the test fold."""
    labels = read_table(spark, root, "labels").where(~held_out(5, 0))
    return toxicity.learn_lexicon(labelled_sample(documents(spark, root), labels, "toxic"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; held_out marks the fold that the lexicon never saw."""
    scores = toxicity.score_toxicity(documents(spark, root), learn_toxicity(spark, root))
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays."""
    return exact.copy_groups(documents(spark, root))


def index_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and list where each document lies in their stream."""
    path = work_dir(spark, "token-files")
    tokens.write_token_files(documents(spark, root), path, tokens.default_tokenizer(), END_ID)
    return tokens.token_index(spark, path)


def cut_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 100-byte passages that occur earlier."""
    return repeats.cut_repeats(documents(spark, root)).drop("kept")


def compare_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far every source's words lie from the other sources of its language, and its typical terms."""
    return divergence.source_divergence(documents(spark, root))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The component of near-duplicate documents that every document belongs to."""
    return minhash.near_duplicates(documents(spark, root))
