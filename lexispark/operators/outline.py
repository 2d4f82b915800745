"""Document outlines: numbered headings, heading trees, tables of contents, back matter.

Headings come from ``page_facts(..., ["headings", "toc"])``. Each page's headings arrive as
one ordered array, which ``outline_array`` numbers and nests in place with a left fold, so
the page jobs need no shuffle. Heading tables in row form (from any source) are handled by
the window operators ``number_headings`` and ``nest_headings``, which follow the same rules
with running counts partitioned by page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexispark.operators.skew import broadcast_if_small

KEY = ("archive", "identifier")
NBSP = "\u00a0"


def explode_headings(facts: DataFrame, key: Sequence[str] = KEY, outer: bool = False) -> DataFrame:
    """One row per heading: key, pos, level, heading_id, text (plus has_toc when present)."""
    extra = ["has_toc"] if "has_toc" in facts.columns else []
    gen = F.explode_outer("headings") if outer else F.explode("headings")
    return (facts.select(*key, *extra, gen.alias("h"))
            .select(*key, *extra, "h.pos", "h.level", "h.heading_id", "h.text"))


def number_headings(headings: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Hierarchical section number of every heading: counters per level, reset by shallower ones."""
    running = Window.partitionBy(*key).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    lvl = F.col("level")
    c2 = F.sum((lvl == 2).cast("int")).over(running)
    with2 = headings.withColumn("c2", c2)
    w3 = Window.partitionBy(*key, "c2").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    with3 = with2.withColumn("c3", F.sum((lvl == 3).cast("int")).over(w3))
    w4 = Window.partitionBy(*key, "c2", "c3").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    with4 = with3.withColumn("c4", F.sum((lvl == 4).cast("int")).over(w4))
    number = (F.when(lvl == 2, F.col("c2").cast("string"))
              .when(lvl == 3, F.concat_ws(".", "c2", "c3"))
              .otherwise(F.concat_ws(".", "c2", "c3", "c4")))
    return with4.withColumn("number", number).drop("c2", "c3", "c4")


def nest_headings(headings: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Parent of each heading and whether the table of contents lists it.

    With F the level of the first heading, listing stops at the first heading shallower than
    F. Before that, a level-F heading is listed; a level-(F+1) heading is listed under the
    last level-F one; a level-(F+2) heading is listed only when the nearest earlier heading
    of smaller level is at level F+1, which becomes its parent.
    """
    page = Window.partitionBy(*key)
    before = Window.partitionBy(*key).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    lvl = F.col("level")
    step1 = headings.withColumn("_first", F.min_by("level", "pos").over(page))
    step2 = step1.select(
        "*",
        F.min(F.when(lvl < F.col("_first"), F.col("pos"))).over(page).alias("_stop"),
        F.last(F.when(lvl == 2, F.col("pos")), ignorenulls=True).over(before).alias("_last2"),
        F.last(F.when(lvl <= 3, F.col("pos")), ignorenulls=True).over(before).alias("_last23"),
        F.last(F.when(lvl <= 3, lvl), ignorenulls=True).over(before).alias("_last23_level"),
    )
    first = F.col("_first")
    live = F.col("_stop").isNull() | (F.col("pos") < F.col("_stop"))
    listed = live & ((lvl == first) | (lvl == first + 1)
                     | ((lvl == first + 2) & (F.col("_last23_level") == first + 1)))
    parent = F.when(listed & (lvl > first),
                    F.when(lvl == 3, F.col("_last2")).otherwise(F.col("_last23")))
    return (step2.withColumn("listed", F.coalesce(listed, F.lit(False)))
            .withColumn("parent_pos", parent.cast("int"))
            .drop("_first", "_stop", "_last2", "_last23", "_last23_level"))


def outline(headings: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Headings with number, listed and parent_pos."""
    return nest_headings(number_headings(headings, key), key)


OUTLINE_ITEM = ("struct<pos:int,level:int,heading_id:string,text:string,number:string,"
                "listed:boolean,parent_pos:int>")
_FOLD_STATE = (f"struct<c2:int,c3:int,c4:int,first:int,stopped:boolean,last2:int,last23:int,"
               f"last23_level:int,items:array<{OUTLINE_ITEM}>>")


def outline_array(headings: Column) -> Column:
    """A page's headings array with number, listed and parent_pos, by one left fold.

    Same rules as ``number_headings`` and ``nest_headings``, but over the ordered array a page
    scan yields, so a page's outline needs no shuffle: counters c2..c4 reset by shallower
    headings give the number; the first level F, whether a heading shallower than F has been
    seen, and the last level-2 and last level-2-or-3 headings give listing and parent.
    """
    zero = F.struct(F.lit(0).alias("c2"), F.lit(0).alias("c3"), F.lit(0).alias("c4"),
                    F.lit(None).cast("int").alias("first"), F.lit(False).alias("stopped"),
                    F.lit(None).cast("int").alias("last2"), F.lit(None).cast("int").alias("last23"),
                    F.lit(None).cast("int").alias("last23_level"),
                    F.array().cast(f"array<{OUTLINE_ITEM}>").alias("items")).cast(_FOLD_STATE)

    def step(acc, h):
        lvl, pos = h["level"], h["pos"]
        c2 = acc["c2"] + (lvl == 2).cast("int")
        c3 = F.when(lvl == 2, F.lit(0)).otherwise(acc["c3"] + (lvl == 3).cast("int"))
        c4 = F.when(lvl <= 3, F.lit(0)).otherwise(acc["c4"] + (lvl == 4).cast("int"))
        number = (F.when(lvl == 2, c2.cast("string"))
                  .when(lvl == 3, F.concat_ws(".", c2, c3))
                  .otherwise(F.concat_ws(".", c2, c3, c4)))
        first = F.coalesce(acc["first"], lvl)
        stopped = acc["stopped"] | (lvl < first)
        listed = ~stopped & ((lvl == first) | (lvl == first + 1)
                             | ((lvl == first + 2) & F.coalesce(acc["last23_level"] == first + 1, F.lit(False))))
        parent = F.when(listed & (lvl > first), F.when(lvl == 3, acc["last2"]).otherwise(acc["last23"]))
        item = F.struct(pos.alias("pos"), lvl.alias("level"), h["heading_id"].alias("heading_id"),
                        h["text"].alias("text"), number.alias("number"), listed.alias("listed"),
                        parent.alias("parent_pos")).cast(OUTLINE_ITEM)
        return F.struct(c2.alias("c2"), c3.alias("c3"), c4.alias("c4"), first.alias("first"),
                        stopped.alias("stopped"),
                        F.when(lvl == 2, pos).otherwise(acc["last2"]).alias("last2"),
                        F.when(lvl <= 3, pos).otherwise(acc["last23"]).alias("last23"),
                        F.when(lvl <= 3, lvl).otherwise(acc["last23_level"]).alias("last23_level"),
                        F.concat(acc["items"], F.array(item)).alias("items")).cast(_FOLD_STATE)

    ordered = F.array_sort(F.coalesce(headings, F.array().cast(
        "array<struct<pos:int,level:int,heading_id:string,text:string>>")))
    return F.aggregate(ordered, zero, step, lambda acc: acc["items"])


def page_outlines(facts: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per page: key, has_toc (when scanned) and ``outline``, the folded headings array."""
    extra = ["has_toc"] if "has_toc" in facts.columns else []
    return facts.select(*key, *extra, outline_array(F.col("headings")).alias("outline"))


def explode_outline(pages: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One row per heading of ``page_outlines``: pos, level, heading_id, text, number, listed,
    parent_pos."""
    return pages.select(*key, F.inline("outline"))


def toc_of_pages(pages: DataFrame, key: Sequence[str] = KEY, min_headings: int = 3) -> DataFrame:
    """``build_toc`` over ``page_outlines``: the contents are read off each page's own array."""
    def item(x: Column) -> Column:
        return F.struct(F.concat(F.lit("#"), x["heading_id"]).alias("href"),
                        F.concat(x["number"], F.lit(NBSP), x["text"]).alias("label"),
                        x["level"].alias("level"), x["parent_pos"].alias("parent_pos"))

    n = F.size("outline")
    return (pages.where((n >= min_headings) & ~F.col("has_toc"))
            .select(*key, n.cast("int").alias("n_headings"),
                    F.transform(F.filter("outline", lambda x: x["listed"]), item).alias("toc")))


def depth_profile_of_pages(pages: DataFrame, min_headings: int = 3) -> DataFrame:
    """``outline_depth_profile`` over ``page_outlines``; only the per-archive counts shuffle."""
    listed_levels = F.transform(F.filter("outline", lambda x: x["listed"]), lambda x: x["level"])
    n = F.size("outline")
    per_page = pages.select("archive", F.size(F.array_distinct(listed_levels)).cast("int").alias("depth"),
                            n.alias("n_headings"), ((n >= min_headings) & ~F.col("has_toc")).alias("_with"))
    return (per_page.groupBy("archive", "depth")
            .agg(F.count(F.lit(1)).alias("n_pages"), F.sum("n_headings").alias("n_headings"),
                 F.count_if("_with").alias("n_with_toc")))


def build_toc(outlined: DataFrame, key: Sequence[str] = KEY, min_headings: int = 3) -> DataFrame:
    """Table of contents of every page with at least ``min_headings`` headings and no toc box.

    ``outlined`` needs has_toc from the page scan. Items are the listed headings in order.
    """
    item = F.struct(F.col("pos"), F.concat(F.lit("#"), F.col("heading_id")).alias("href"),
                    F.concat(F.col("number"), F.lit(NBSP), F.col("text")).alias("label"),
                    F.col("level"), F.col("parent_pos"))
    pages = (outlined.groupBy(*key)
             .agg(F.count(F.lit(1)).cast("int").alias("n_headings"),
                  F.max(F.col("has_toc").cast("int")).alias("_toc"),
                  F.collect_list(F.when(F.col("listed"), item)).alias("_items")))
    toc = F.transform(F.array_sort("_items"), lambda x: x.dropFields("pos"))
    return (pages.where((F.col("n_headings") >= min_headings) & (F.col("_toc") == 0))
            .select(*key, "n_headings", toc.alias("toc")))


def outline_depth_profile(outlined: DataFrame, key: Sequence[str] = KEY, min_headings: int = 3) -> DataFrame:
    """Per archive and outline depth: pages, their headings, and pages that get a toc.

    ``outlined`` keeps pages without headings as one row with NULL pos (explode_outer).
    """
    per_page = (outlined.groupBy(*key)
                .agg(F.count("pos").alias("n_headings"),
                     F.count_distinct(F.when(F.col("listed"), F.col("level"))).cast("int").alias("depth"),
                     F.max(F.col("has_toc").cast("int")).alias("_toc")))
    with_toc = (F.col("n_headings") >= min_headings) & (F.col("_toc") == 0)
    return (per_page.groupBy("archive", "depth")
            .agg(F.count(F.lit(1)).alias("n_pages"), F.sum("n_headings").alias("n_headings"),
                 F.count_if(with_toc).alias("n_with_toc")))


def flag_back_matter(anchors: DataFrame, rules: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Back-matter sections to show collapsed, per encyclopedia page and rule heading id.

    ``anchors`` holds per page the first element of each id and its nearest numbered section
    (``page_facts(..., ["anchors"])`` with a ``lang`` column kept). Rules are matched by an
    equi-join on (lang, id); the rule table is broadcast only after its size is checked.
    """
    wanted = broadcast_if_small(
        rules.where(F.col("project") == "wiki").select("lang", "heading_id").distinct())
    ids = anchors.select(*key, "lang", F.explode("anchors").alias("a")).select(
        *key, "lang", F.col("a.id").alias("heading_id"), F.col("a.section_id").alias("section_id"))
    return (ids.join(wanted, ["lang", "heading_id"], "inner")
            .where(F.col("section_id").isNotNull())
            .select(*key, "heading_id", "section_id"))
