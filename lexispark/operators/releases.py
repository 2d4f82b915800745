"""What changed between two dumps of the same projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.operators.skew import broadcast_if_small
from lexispark.session import stored

ARTICLE = ["lang", "project", "identifier"]


def newest_digests(records: DataFrame) -> DataFrame:
    """Name, instant and page digest of every article's newest record, over all its archives.

    Only digests are shuffled, first by revision, so a hot article is spread. Where the newest
    instant and name come with different pages, the smallest page counts; pages are read again for
    those articles alone.
    """
    at = [*ARTICLE, "modified_at", "name"]
    page = F.sha2("html", 256)
    revisions = records.select(*at, page.alias("page")).groupBy(*at).agg(F.min("page").alias("page"), F.max("page").alias("other"))
    rank = F.struct((-F.unix_micros("modified_at")).alias("age"), "name", "modified_at", "page", "other")
    newest = stored(revisions.groupBy(*ARTICLE).agg(F.min(rank).alias("r")).select(
        *ARTICLE, "r.name", "r.modified_at", "r.page", "r.other"), "newest-digests")
    tied = newest.where("page <> other")
    if not tied.isEmpty():
        settled = records.join(tied.select(*at), at, "left_semi").groupBy(*ARTICLE).agg(F.min("html").alias("html"))
        newest = newest.join(settled.select(*ARTICLE, page.alias("first")), ARTICLE, "left").withColumn(
            "page", F.coalesce("first", "page"))
    return newest.select(*ARTICLE, "name", "modified_at", "page")


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Articles added, removed, renamed or edited between two sets of records.

    An article is a project's identifier, whatever archive holds it. Only projects that both sets
    have are compared, and equal names and pages are no change, even with another instant.
    """
    sides = []
    for side, records in (("old", old), ("new", new)):
        sides.append(newest_digests(records).select(*ARTICLE, *(F.col(c).alias(f"{side}_{c}") for c in ("name", "modified_at", "page"))))
    before, after = sides
    shared = before.select("lang", "project").distinct().join(after.select("lang", "project").distinct(), ["lang", "project"])
    change = (F.when(F.col("old_name").isNull(), "added").when(F.col("new_name").isNull(), "removed")
              .when(F.col("old_name") != F.col("new_name"), "renamed")
              .when(F.col("old_page") != F.col("new_page"), "edited"))
    return (before.join(after, ARTICLE, "full").withColumn("change", change).where("change IS NOT NULL")
            .join(broadcast_if_small(shared), ["lang", "project"], "left_semi")
            .select(*ARTICLE, "change", "old_name", "new_name", "old_modified_at", "new_modified_at"))
