"""Cross-references between dictionary entries: link targets, rankings and PageRank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexispark.functions.urls import ENTRY_SCHEME, entry_href
from lexispark.operators.skew import broadcast_if_small, skew_join
from lexispark.session import stored

KEY = ("archive", "identifier")


def link_table(facts: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One row per internal link of each page with its rewritten cross-reference target."""
    return (facts.select(*key, F.explode("links").alias("l"))
            .select(*key, F.col("l.pos").alias("pos"),
                    entry_href("l.title", "l.own_text", "l.full_text", "l.href").alias("href")))


def link_targets(links: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Links whose target is a dictionary entry, with the target text after 'entry://'."""
    return (links.where(F.col("href").startswith(ENTRY_SCHEME))
            .select(*key, F.substr("href", F.lit(len(ENTRY_SCHEME) + 1)).alias("target")))


def top_link_targets(links: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` targets linked from most pages per archive, with their total link counts."""
    per_target = (link_targets(links).groupBy("archive", "target")
                  .agg(F.count_distinct("identifier").alias("n_pages"),
                       F.count(F.lit(1)).alias("n_links")))
    w = Window.partitionBy("archive").orderBy(F.desc("n_pages"), F.asc("target"))
    return (per_target.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("archive", F.col("rank").cast("int").alias("rank"), "target", "n_pages", "n_links"))


def broken_targets(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Cross-reference targets that no entry of the same archive has as its headword.

    Targets are counted per archive first, so partial aggregation folds a popular target
    map-side and the anti join then compares one row per distinct target with one row per
    distinct headword; no key repeats on either side. ``n_pages`` counts linking pages and
    ``n_links`` every link, repeats included.
    """
    per_target = (link_targets(links).groupBy("archive", "target")
                  .agg(F.count_distinct("identifier").alias("n_pages"), F.count(F.lit(1)).alias("n_links")))
    names = nodes.select("archive", F.col("name").alias("target")).distinct()
    return (per_target.join(names, ["archive", "target"], "left_anti")
            .select("archive", "target", "n_pages", "n_links"))


def orphans(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Entries (archive, identifier and more) that no other entry of their archive links to.

    The first and the last page linking to a headword tell whether any page but the entry itself
    does, so an entry is never paired with all the pages that link to it.
    """
    pages = (link_targets(links).groupBy("archive", F.col("target").alias("name"))
             .agg(F.min("identifier").alias("_first"), F.max("identifier").alias("_last")))
    linked = (entries.select(*KEY, "name").join(pages, ["archive", "name"])
              .where("_first <> identifier or _last <> identifier").select(*KEY).distinct())
    return entries.join(linked, list(KEY), "left_anti")


def link_rank(spark, nodes: DataFrame, links: DataFrame, damping: float = 0.85,
              tol: float = 1e-10, check_every: int = 10) -> DataFrame:
    """PageRank of every entry in its archive's cross-reference graph.

    Uniform teleport over the archive's N entries; entries without out-links spread their
    score evenly over all N. Both terms are multiples of the all-ones vector, so the scores
    are proportional to the solution y of y = damping * P^T y + 1 (P the link matrix, rows of
    entries without out-links zero), normalised to sum 1 per archive at the end.

    A link names a headword and leads to every entry under it. Those entries all receive the same,
    except that an entry linking to its own headword sends itself nothing. So the iteration runs
    over headwords: the graph has no more links than the pages, however many entries share a
    headword. With x(h) = 1 + damping * (what linking pages send to each entry under h), an entry
    under h has y = x(h), or x(h) * n / (n + damping) if it links to h and to n other entries.

    Each iteration sends x along the links and sums what arrives; ``check_every`` iterations run
    as one job, whose result is stored. Iteration stops once no x changes by more than ``tol`` / 4
    of itself; the error in L1, relative to an archive's total, is then at most
    damping / (1 - damping) * ``tol``.
    """
    entries = nodes.groupBy(*KEY).agg(F.array_sort(F.collect_set("name")).alias("names"))
    # A headword is known by the smallest identifier under it.
    headwords = stored(entries.groupBy("archive", "names").agg(
        F.min("identifier").alias("headword"), F.count("identifier").alias("n_entries")), "headwords")
    entries = stored(entries.join(headwords, ["archive", "names"]).select(*KEY, "headword"), "headword-entries")
    found = stored(_headword_links(entries, headwords, links), "headword-links")

    weight = F.lit(1.0) / (F.col("n_out") + damping * F.col("to_own"))
    # A link of no weight from each headword to itself keeps its last x beside the new one.
    unchanged = headwords.select("archive", "headword", F.col("headword").alias("to"), F.lit(0.0).alias("weight"))
    graph = stored(found.where("n_out > 0").select("archive", "headword", "to", weight.alias("weight"))
                   .unionByName(unchanged).groupBy("archive", "headword", "to").agg(F.sum("weight").alias("weight")),
                   "headword-graph")
    state = headwords.select("archive", "headword", F.lit(1.0).alias("x"))
    change = 1.0
    while change > tol / 4:
        for _ in range(check_every):
            sent = graph.join(state.select("archive", "headword", "x").hint("shuffle_hash"), ["archive", "headword"])
            state = (sent.groupBy("archive", F.col("to").alias("headword"))
                     .agg((F.lit(1.0) + damping * F.sum(F.col("x") * F.col("weight"))).alias("x"),
                          F.max(F.when(F.col("headword") == F.col("to"), F.col("x"))).alias("old")))
        state = stored(state, "headword-scores")
        change = state.agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0] or 0.0

    pages = found.groupBy("archive", F.col("to").alias("headword")).agg(F.count(F.lit(1)).alias("n_pages"))
    to_own = found.where("headword = to").select(*KEY, "n_out")
    scores = stored(entries.join(state, ["archive", "headword"]).join(pages, ["archive", "headword"], "left")
                    .join(to_own, list(KEY), "left")
                    .select(*KEY, F.when(F.col("n_out") > 0, F.col("x") * F.col("n_out") / (F.col("n_out") + damping))
                            .otherwise(F.col("x")).alias("y"),
                            (F.coalesce("n_pages", F.lit(0)) - F.col("n_out").isNotNull().cast("bigint"))
                            .alias("in_degree")), "link-scores")
    # One row per archive: the number of archives bounds it.
    totals = broadcast_if_small(scores.groupBy("archive").agg(F.sum("y").alias("_total")))
    return scores.join(totals, "archive").select(*KEY, (F.col("y") / F.col("_total")).alias("score"), "in_degree")


def _headword_links(entries: DataFrame, headwords: DataFrame, links: DataFrame) -> DataFrame:
    """One row per page and headword ``to`` it links to, with the page's own ``headword``.

    ``to_own`` is 1 if the page links to its own headword; ``n_out`` counts the other entries that
    the page leads to. Many pages link to a few popular headwords, hence ``skew_join``.
    """
    targets = stored(link_targets(links).distinct(), "link-targets")
    names = headwords.select("archive", F.explode("names").alias("target"), F.col("headword").alias("to"), "n_entries")
    page = Window.partitionBy(*KEY)
    return (skew_join(targets, names, ["archive", "target"], "inner").select(*KEY, "to", "n_entries").distinct()
            .join(entries, list(KEY), "left")
            .withColumn("to_own", F.max((F.col("to") == F.col("headword")).cast("int")).over(page))
            .withColumn("n_out", F.sum("n_entries").over(page) - F.col("to_own"))
            .drop("n_entries"))
