"""Builds that can stop and resume: from stored dump lines, or from archives as they are shipped.

Both clean shard by shard and keep what is finished (``streaming.cleaning``). They write under
``output``, by default a fresh folder in the checkpoint folder; a run with the same ``output`` goes on
where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark import tables as tb
from lexispark.functions.text import fold_lines, format_entry
from lexispark.operators import ledger as lg
from lexispark.operators.bins import assign_bins
from lexispark.operators.modules import export_modules, module_requests, write_module_table, write_request_urls
from lexispark.operators.pages import clean_lines
from lexispark.operators.records import LINE_COLUMNS, write_quarantine
from lexispark.operators.revisions import newest_per_key, write_entries
from lexispark.plans.jobs import Build
from lexispark.profiles import Profile
from lexispark.sources.archives import lines_of_archives
from lexispark.sources.tables import path_exists, write_dictionary_text
from lexispark.streaming.cleaning import BATCH_BYTES, clean_in_batches, cleaned_rows

ROWS = ("archive string, shard string, line_no bigint, identifier bigint, name string, modified_at timestamp, "
        "base_url string, module_url string, content string, html string, raw string, error string, status string, bin int")
FAILURES = ("invalid", "failed")


def _once(spark: SparkSession, path: str, write) -> None:
    """Call ``write(path)`` unless an earlier run finished that output."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write(path)


def _export(spark: SparkSession, entries: DataFrame, output: str) -> None:
    """Write the dictionary text, the module table and the stylesheet request URLs of ``entries``,
    which have archive, identifier, entry, base_url and module_url."""
    modules = export_modules(entries)
    _once(spark, f"{output}/text", lambda path: write_dictionary_text(entries, path))
    _once(spark, f"{output}/modules", lambda path: write_module_table(modules, path))
    _once(spark, f"{output}/request-urls", lambda path: write_request_urls(module_requests(modules), path))


def clean_pending_shards(spark: SparkSession, root: str, output: str | None = None, mode: str = "greedy",
                         batch_bytes: int = BATCH_BYTES, max_batches: int | None = None) -> DataFrame:
    """Clean every shard that the ingestion ledger doesn't show as finished, and stage its entries.

    Returns the staged entries of the finished batches: one row per dump line that cleaning accepts,
    with its identifier bin and its content on one line. Rejected lines go to ``{output}/quarantine``
    with their text. That and the export (dictionary text, module table, request URLs of the newest
    staged entries) are held back until no shard is pending; ``max_batches`` ends a run before.
    """
    b = Build(spark, root)
    output = output or b.out_dir("pending-shards")

    def clean(chosen: list[tuple[str, str]]) -> DataFrame:
        # The names reach the scan, so row groups of other shards are skipped.
        named = b.lines.where(F.col("archive").isin(sorted({a for a, _ in chosen})) & F.col("shard").isin(sorted({s for _, s in chosen})))
        picked = F.broadcast(spark.createDataFrame(chosen, "archive string, shard string"))
        rows = clean_lines(named.join(picked, ["archive", "shard"], "left_semi"), b.rules, mode)
        return assign_bins(rows, b.members).withColumn("content", fold_lines("content")).drop("n_bins", "n_pruned", "lang", "project")

    complete = clean_in_batches(spark, output, lambda done: lg.pending_shards(b.members, b.ledger.unionByName(done)),
                                clean, ("status", "archive", "bin"), batch_bytes, max_batches)
    rows = cleaned_rows(spark, output, ROWS)
    staged = rows.where(F.col("status") == "ok").select(
        *LINE_COLUMNS, "identifier", "name", "modified_at", "bin", "base_url", "module_url", "content")
    if complete:
        _once(spark, f"{output}/quarantine", lambda path: write_quarantine(rows.where(F.col("status").isin(*FAILURES)), path, "overwrite"))
        newest = newest_per_key(staged.withColumnRenamed("content", "html"), carry=("base_url", "module_url"))
        prefix = F.regexp_extract("archive", r"\A(.*?wik(i|tionary))", 1)
        _export(spark, newest.withColumn("entry", format_entry("name", "html", prefix)), output)
    return staged


def build_from_archives(spark: SparkSession, root: str, profile: Profile = Profile(), output: str | None = None,
                        batch_bytes: int = BATCH_BYTES, max_batches: int | None = None) -> DataFrame:
    """The whole dictionary of one profile from the table of dump archives.

    Returns the newest accepted revision of every article over all archive files of the profile, as
    an entry block with its stylesheet URLs. Archives are read in place, in batches of files.
    Unreadable files, invalid lines and failed records go to ``{output}/quarantine``. A build whose
    entries exist is not repeated. ``max_batches`` ends a run early, with no entries yet.
    """
    b = Build(spark, root)
    output = output or b.out_dir("archive-build")
    files = b.table(tb.DUMP_ARCHIVES).where(F.col("archive").startswith(profile.prefix)).withColumn(
        "shard", F.col("file_id").cast("string"))
    sizes = files.select("archive", "shard", F.octet_length("content").alias("size_bytes"), F.lit(1).alias("rank"))

    def clean(chosen: list[tuple[str, str]]) -> DataFrame:
        lines = lines_of_archives(files.where(F.col("file_id").isin([int(shard) for _, shard in chosen])))
        readable = clean_lines(lines.where(F.col("error").isNull()), b.rules, profile.mode, keep=["html"])
        rows = readable.withColumn("content", fold_lines("content")).withColumn(
            "html", F.when(F.col("status") == "ok", F.col("html"))).drop("n_pruned", "lang", "project")
        return rows.unionByName(lines.where(F.col("error").isNotNull()).withColumn("status", F.lit("invalid")), allowMissingColumns=True)

    entries = f"{output}/entries"
    if not path_exists(spark, f"{entries}/_SUCCESS"):
        if not clean_in_batches(spark, output, lambda done: sizes.join(lg.done_shards(done), ["archive", "shard"], "left_anti"),
                                clean, batch_bytes=batch_bytes, max_batches=max_batches):
            return spark.createDataFrame([], ENTRY)
        rows = cleaned_rows(spark, output, ROWS)
        _once(spark, f"{output}/quarantine", lambda path: write_quarantine(rows.where(F.col("status").isin(*FAILURES)), path, "overwrite"))
        newest = newest_per_key(rows.where(F.col("status") == "ok"), ["identifier"], carry=("content", "base_url", "module_url"))
        write_entries(newest.select("identifier", "name", "modified_at", "base_url", "module_url", format_entry(
            "name", "content", F.lit(profile.prefix)).alias("entry")), entries)
    built = spark.read.schema(ENTRY).parquet(entries)
    _export(spark, built.withColumn("archive", F.lit(profile.prefix)), output)
    return built


ENTRY = "identifier bigint, name string, modified_at timestamp, base_url string, module_url string, entry string"
