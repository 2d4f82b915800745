"""Exact deduplication that no large group of copies can slow down.

Texts are equal when they are identical after every run of ASCII white space becomes one space.
Groups are formed in three stages, each of which compares whole texts, not only their digests:
each map task folds its own copies, the folded rows of a text meet per salt, and the winners of
the salts are combined. A text that fills a third of the corpus reaches the last stage as at most
``SALTS`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.common import SALTS, SPACE_RUN, attach, free_name, stored


def _texts(docs: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    body = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE_RUN, " ")
    return docs.select(F.col(id_col).alias("doc_id"), *others, body.alias("body")).withColumn(
        "text_sha256", F.sha2("body", 256))


def _members(texts: DataFrame) -> DataFrame:
    """Every row of ``texts`` without its body, with the keep_id and group_size of its text."""
    salted = texts.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS))).groupBy(
        "text_sha256", "salt", "body").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    groups = salted.groupBy("text_sha256", "body").agg(
        F.min("doc_id").alias("keep_id"), F.sum("n").alias("group_size")).drop("body")
    return attach(texts.drop("body"), stored(groups, "copy-groups"), "text_sha256", "group_size", "doc_id").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns doc_id, keep_id (the smallest id of the group), group_size, kept and text_sha256 (of
    the normalised text). A null text counts as empty. Rows that repeat an id and its text count
    each towards group_size and share one verdict. A row without an id gives way to any that has
    one. An empty table gives no rows; other columns are ignored.
    """
    return _members(_texts(docs, id_col, text_col)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts; columns unchanged.

    The row with the smallest id stays, and one of them if several have it or none has an id. Ids
    may be missing or repeat, so rows are told apart by a key that is stored with them.
    """
    row = free_name(docs, "_row")
    keyed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    copies = stored(_members(_texts(keyed, id_col, text_col, row)).where("group_size > 1").select(
        row, "text_sha256", "kept"), "copies")
    winners = copies.where("kept").groupBy("text_sha256").agg(F.min(row).alias(row))
    lost = copies.join(winners, row, "left_anti").select(row)
    return keyed.join(lost, row, "left_anti").select(docs.columns)
