"""Jobs that turn the finished dictionary into further products for readers and editors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark import tables as tb
from lexispark.operators.lookups import request_lang
from lexispark.operators.pages import clean_pages, page_facts
from lexispark.operators.records import parse_articles
from lexispark.operators.releases import release_changes as changes_between
from lexispark.operators.revisions import newest_per_key
from lexispark.operators.suggestions import closest_headwords
from lexispark.plans.jobs import KEY, Build
from lexispark.profiles import archive_lang, archive_project
from lexispark.session import stored
from lexispark.sources.archives import lines_of_archives
from lexispark.sources.tables import read_search_index, write_search_index


def extract_definitions(spark: SparkSession, root: str) -> DataFrame:
    """The numbered definitions of every newest dictionary entry, under their word-class headings."""
    latest = Build(spark, root).latest.where(F.col("project") == "wiktionary")
    facts = page_facts(latest, ["definitions"], keep=[*KEY, "name"])
    return facts.select(*KEY, "name", F.inline("definitions"))


def search_index(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Full-text index of the cleaned dictionary: how often each entry's visible text holds each term.

    An entry is the newest revision that cleaning accepts. The index is written under ``output``,
    by default a fresh folder in the checkpoint folder, so that a term is found without reading
    the rest (``sources.tables.find_term``).
    """
    b = Build(spark, root)
    accepted = clean_pages(b.records, b.rules, keep=[*KEY, "name", "modified_at", "html"], with_content=False).where("status = 'ok'")
    newest = newest_per_key(accepted).withColumn("lang", archive_lang("archive")).withColumn("project", archive_project("archive"))
    facts = page_facts(newest, ["terms"], rules=b.rules, keep=KEY)
    path = output or b.out_dir("search-index")
    write_search_index(facts.select(*KEY, F.explode("terms").alias("term", "n")), path)
    return read_search_index(spark, path)


def suggest_headwords(spark: SparkSession, root: str) -> DataFrame:
    """The headwords closest to every word that readers asked for in vain."""
    b = Build(spark, root)
    headwords = stored(b.latest_names.where(F.col("project") == "wiktionary").select(
        "lang", F.col("name").alias("headword")).distinct(), "headwords")
    asked = b.requests.where("word IS NOT NULL").select(request_lang("lang").alias("lang"), "word").distinct()
    missed = asked.join(headwords.withColumnRenamed("headword", "word"), ["lang", "word"], "left_anti")
    return closest_headwords(missed, headwords)


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    """Release notes: how the articles of the shipped archives differ from the stored dump."""
    b = Build(spark, root)
    lines = lines_of_archives(b.table(tb.DUMP_ARCHIVES)).where("error IS NULL")
    return changes_between(b.records, parse_articles(lines))
