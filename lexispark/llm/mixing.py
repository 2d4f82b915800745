"""Mixing sources to target weights by entropy balancing.

Each source is to contribute a target number of words. Among all rates that meet the targets,
entropy balancing takes those closest to one copy of every document (in relative entropy over
words); they are exponentials of one multiplier per source, which Newton's method finds on the
convex dual. The rates are then rounded to whole copies so that each source's words still meet
its target. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexispark.llm.common import WORD, free_name, stored

# Newton steps on a source's dual. A step shrinks the rate by at most a factor of e until the
# last few, which converge quadratically, so this reaches every rate above exp(-90).
NEWTON_STEPS = 96
# Documents rounded together. Rounding errors are passed on within such a group.
ROUNDED_TOGETHER = 256


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """Add each source's target words: all words shared by weight, capped, the excess reshared.

    ``sources`` has one row per source with its words in source_size. Sources take ``weights`` in
    turn by code point, null last. A source is capped at ``max_repeat`` times its size; ordered by
    size per weight, the capped ones come first, so running totals tell where sharing is level.
    """
    ranked = sources.withColumn("_rank", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("_weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(max_repeat))
    by_room = Window.orderBy(limit / F.col("_weight"), "_rank")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    # Capping a source raises the level while it has less than its share and lowers it after.
    level = ranked.withColumn("_level", left / F.sum("_weight").over(onward))
    level = level.withColumn("_level", F.max("_level").over(everything))
    return level.withColumn("target", F.least(
        limit, F.col("_level") * F.col("_weight"))).drop("_rank", "_weight", "_level")


def tilted_rate(size: Column, target: Column, max_repeat: float) -> Column:
    """Copies per document of a source: exp of the multiplier that minimises its dual
    size * exp(m) - target * m, by Newton's method from 0."""
    share = target / size
    multiplier = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0),
                             lambda m, _: m - 1 + share * F.exp(-m))
    return F.when((size > 0) & (target > 0), F.least(F.exp(multiplier), F.lit(float(max_repeat)))).otherwise(1.0)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (5, 2, 1), max_repeat: int = 3) -> DataFrame:
    """How many copies of each document a mix by ``weights`` takes.

    Returns one row per document: doc_id, source, size (words), source_size, target (words wanted
    of its source), rate, copies (0 to ``max_repeat``) and taken (copies * size). Rounding goes
    through a group's documents from the largest to the smallest and corrects what the larger ones
    left over, so a source misses its target by about its smallest documents. The result depends
    on the rows alone, not on their order. A null source is a source; a null or empty text has
    size 0 and the copies of its source's rate; repeated rows are separate documents.
    """
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_n"))
    sources = source_targets(sources, weights, max_repeat).withColumn(
        "rate", tilted_rate(F.col("source_size"), F.col("target"), max_repeat))
    # Read back from files, so that the planner knows its true size when it chooses the join.
    sources = stored(sources, "mix-sources").withColumnRenamed("source", "_source")
    groups = F.ceil(F.col("_n") / ROUNDED_TOGETHER)
    item = F.struct((-F.col("size")).alias("order"), F.xxhash64("doc_id", "size").alias("tie"), "doc_id", "size")
    grouped = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).groupBy(
        "source", "source_size", "target", "rate",
        F.pmod(F.xxhash64("doc_id", "size"), groups).alias("_group")).agg(F.array_sort(F.collect_list(item)).alias("items"))

    def rounded(acc: Column, doc: Column) -> Column:
        wanted = doc["size"] * F.col("rate") + acc["over"]
        whole = F.when(doc["size"] > 0, F.round(wanted / doc["size"])).otherwise(F.round(F.col("rate")))
        whole = F.greatest(F.floor(F.col("rate") + 1e-9), F.least(F.ceil(F.col("rate") - 1e-9), whole)).cast("int")
        return F.struct((wanted - whole * doc["size"]).cast("double").alias("over"),
                        F.concat(acc["copies"], F.array(whole)).alias("copies"))

    start = F.struct(F.lit(0.0).alias("over"), F.array().cast("array<int>").alias("copies"))
    copies = F.aggregate("items", start, rounded, lambda acc: acc["copies"])
    return grouped.withColumn("_pair", F.explode(F.arrays_zip("items", copies.alias("copies")))).select(
        F.col("_pair.items.doc_id").alias("doc_id"), "source", F.col("_pair.items.size").alias("size"),
        "source_size", "target", "rate", F.col("_pair.copies").alias("copies"),
        (F.col("_pair.copies") * F.col("_pair.items.size")).alias("taken"))


def mixed(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; columns unchanged.

    Options are those of :func:`mix`. Rows that share id and source get the same copies.
    """
    plan = mix(docs, id_col, source_col=source_col, **options).groupBy("doc_id", "source").agg(
        F.max("copies").alias("_copies")).where("_copies > 0").toDF("_id", "_source", "_copies")
    both = docs[id_col].eqNullSafe(plan["_id"]) & docs[source_col].eqNullSafe(plan["_source"])
    turn = free_name(docs, "_turn")
    return docs.join(plan, both).select(
        *[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), plan["_copies"])).alias(turn)).drop(turn)
