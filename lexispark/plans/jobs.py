"""Jobs of a dictionary build. Each takes a session and the folder holding the input tables.

Every job composes the operators of this package over the whole input tables and returns a
DataFrame. Jobs that produce files write them under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark import session as sess
from lexispark import tables as tb
from lexispark.functions.headwords import good_headword
from lexispark.functions.text import fold_lines as fold_lines_col
from lexispark.functions.text import fold_sql
from lexispark.functions.text import format_entry as format_entry_col
from lexispark.functions.times import parse_instant
from lexispark.functions.urls import full_image_url as full_image_url_col
from lexispark.operators import bins as bn
from lexispark.operators import ledger as lg
from lexispark.operators import links as lk
from lexispark.operators import lookups as lu
from lexispark.operators import modules as md
from lexispark.operators import outline as ol
from lexispark.operators import quality as qa
from lexispark.operators import revisions as rv
from lexispark.operators.pages import clean_lines, clean_pages, page_facts
from lexispark.operators.records import decode_lines
from lexispark.operators.records import parse_articles as parse_records
from lexispark.operators.records import quarantine_records as quarantine_lines
from lexispark.operators.records import read_quarantine, with_value, write_quarantine
from lexispark.operators.rules import select_profile_rules as select_rules
from lexispark.operators.rules import rule_yield as rule_yield_of
from lexispark.operators.skew import broadcast_if_small, skew_join
from lexispark.operators.rules import supported_rules
from lexispark.profiles import Profile, archive_lang, archive_project
from lexispark.sources import tables as out
from lexispark.sources.dump import read_dump as read_dump_lines

KEY = ["archive", "identifier"]
LINE_KEY = ["archive", "shard", "line_no", "identifier"]


class Build:
    """Inputs of one build, read lazily from ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = sess.prepare(spark)
        self.root = root

    def table(self, name: str) -> DataFrame:
        return tb.read_table(self.spark, self.root, name)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table(tb.DUMP_LINES)

    @cached_property
    def members(self) -> DataFrame:
        return self.table(tb.ARCHIVE_MEMBERS)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table(tb.INGEST_LEDGER)

    @cached_property
    def requests(self) -> DataFrame:
        return self.table(tb.LOOKUP_REQUESTS)

    @cached_property
    def prune_rules(self) -> DataFrame:
        return self.table(tb.PRUNE_RULES)

    @cached_property
    def collapse_rules(self) -> DataFrame:
        return self.table(tb.COLLAPSE_RULES)

    @cached_property
    def records(self) -> DataFrame:
        return parse_records(self.lines)

    @cached_property
    def latest(self) -> DataFrame:
        return rv.newest_entries(self.records)

    @cached_property
    def latest_names(self) -> DataFrame:
        return rv.newest_names(self.records)

    @cached_property
    def rules(self) -> list[tuple]:
        return supported_rules(self.prune_rules)

    def out_dir(self, name: str) -> str:
        return sess.work_dir(self.spark, name)


# -- scans and records --------------------------------------------------------------------
def list_shards(spark: SparkSession, root: str) -> DataFrame:
    """NDJSON members of each archive in archive order, first copies marked."""
    return lg.list_shards(Build(spark, root).members)


def read_dump(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every NDJSON member with its length."""
    return read_dump_lines(Build(spark, root).lines)


def parse_articles(spark: SparkSession, root: str) -> DataFrame:
    """Valid article revisions of the dump with typed fields."""
    return Build(spark, root).records


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are not valid records, with the reason; written partitioned by shard."""
    b = Build(spark, root)
    path = b.out_dir("quarantine")
    write_quarantine(quarantine_lines(b.lines), path, mode="overwrite")
    return read_quarantine(spark, path)


def parse_modified_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date_modified text of JSON objects with the instant it names."""
    b = Build(spark, root)
    objects = with_value(b.lines, "raw").select(F.col("_v").alias("v"))
    typed = objects.where(F.schema_of_variant("v").startswith("OBJECT")).select(
        F.schema_of_variant(F.variant_get("v", "$.date_modified", "variant")).alias("t"),
        F.try_variant_get("v", "$.date_modified", "string").alias("date_text"))
    return (typed.where(F.col("t") == "STRING").groupBy("date_text")
            .agg(F.count(F.lit(1)).alias("n_lines"))
            .select("date_text", parse_instant("date_text").alias("modified_at"), "n_lines"))


def filter_headwords(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary records whose headword uses only lookup-key characters."""
    r = Build(spark, root).records
    return (r.where((F.col("project") == "wiktionary") & good_headword("name"))
            .select("archive", "shard", "line_no", "identifier", "name"))


def select_profile_rules(spark: SparkSession, root: str, project: str = "wiktionary",
                         lang: str = "en", mode: str = "greedy") -> DataFrame:
    """Pruning rules of one profile, with unsupported rules flagged."""
    return select_rules(Build(spark, root).prune_rules, project, lang, mode)


def assign_bins(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic identifier bin of every valid record."""
    b = Build(spark, root)
    return bn.assign_bins(b.records, b.members).select("archive", "shard", "line_no", "identifier",
                                                       "n_bins", "bin")


def write_staged_bins(spark: SparkSession, root: str) -> DataFrame:
    """Append valid records as NDJSON per bin and report what each bin received."""
    b = Build(spark, root)
    path = b.out_dir("staged")
    bn.write_staged(bn.assign_bins(b.records, b.members), path)
    staged = spark.read.json(path, schema="identifier bigint, name string, date_modified string, "
                                          "html string, archive string, bin int")
    return bn.staged_bin_report(staged).select("archive", "bin", "n_records", "n_identifiers")


def bin_balance(spark: SparkSession, root: str) -> DataFrame:
    """How evenly identifier bins share the valid records of each archive."""
    b = Build(spark, root)
    return bn.bin_balance(bn.assign_bins(b.records, b.members))


def sample_shards(spark: SparkSession, root: str, n_shards: int = 2, n_lines: int = 1000) -> DataFrame:
    """First lines of the first shards of each archive."""
    b = Build(spark, root)
    return lg.sample_shards(b.lines, b.members, n_shards, n_lines)


def check_dump_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Disagreements between listings, stored lines and the ledger."""
    b = Build(spark, root)
    return lg.check_manifest(b.lines, b.members, b.ledger)


def shard_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per shard line, record, quarantine, blank and article counts."""
    return qa.shard_quality_report(decode_lines(Build(spark, root).lines))


def replayed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines stored more than once in an archive."""
    return qa.replayed_lines(Build(spark, root).lines)


def approx_distinct_headwords(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct headwords and identifiers per archive."""
    return qa.approx_distinct_headwords(Build(spark, root).records)


# -- revisions ----------------------------------------------------------------------------
def latest_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid revision of every article, written as a ZSTD Parquet entry table."""
    b = Build(spark, root)
    path = b.out_dir("entries")
    rv.write_entries(rv.latest_revisions(b.records), path)
    return spark.read.parquet(path)


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every article's revisions, written as a history table."""
    b = Build(spark, root)
    path = b.out_dir("history")
    rv.revision_history(b.records).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_as_of(spark: SparkSession, root: str, cutoff: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """The dictionary as it stood at ``cutoff``."""
    return rv.latest_as_of(Build(spark, root).records, cutoff)


def changed_entries_since(spark: SparkSession, root: str, since: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """Articles whose newest revision is after ``since``, new or updated."""
    return rv.changed_since(Build(spark, root).records, since)


def merge_new_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Upsert records of unfinished shards into the entry table built from finished ones."""
    b = Build(spark, root)
    done = broadcast_if_small(lg.done_shards(b.ledger))
    old = b.records.join(done, ["archive", "shard"], "left_semi")
    new = b.records.join(done, ["archive", "shard"], "left_anti")
    table = b.out_dir("entry-table")
    out.write_entry_table(rv.newest_per_key(old), table)
    staged = out.upsert_entries(spark, new, table, b.out_dir("staging"))
    merged = out.read_entry_table(spark, table).select(*out.ENTRY_COLUMNS)
    sources = staged.select(*KEY, "source")
    return (merged.join(sources, KEY, "left")
            .select(*out.ENTRY_COLUMNS, F.coalesce("source", F.lit("existing")).alias("source")))


def headword_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Headwords shared by several articles of one archive."""
    return qa.headword_collisions(Build(spark, root).latest_names)


def approx_page_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate page size quantiles of the newest entries per archive."""
    return qa.approx_page_size_quantiles(Build(spark, root).latest)


# -- page jobs ----------------------------------------------------------------------------
def extract_modules(spark: SparkSession, root: str) -> DataFrame:
    """Base URL and stylesheet loader URL of every record; 'failed' when one is missing."""
    f = page_facts(Build(spark, root).records, ["modules"], keep=LINE_KEY)
    ok = F.col("base_url").isNotNull() & F.col("module_url").isNotNull()
    return f.select(*LINE_KEY, "base_url", "module_url",
                    F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"))


def select_language_section(spark: SparkSession, root: str) -> DataFrame:
    """The wanted language section of every dictionary record that has one."""
    r = Build(spark, root).records.where(F.col("project") == "wiktionary")
    f = page_facts(r, ["section"], keep=LINE_KEY)
    return (f.where(F.col("section_id").isNotNull())
            .select(*LINE_KEY, "section_id", "n_subsections",
                    F.col("n_section_headings").alias("n_headings")))


def retitle_section(spark: SparkSession, root: str) -> DataFrame:
    """Language section of every newest dictionary entry, headed by its headword."""
    latest = Build(spark, root).latest.where(F.col("project") == "wiktionary")
    f = page_facts(latest, ["retitled"], keep=("archive", "identifier", "name"))
    return f.where(F.col("section_html").isNotNull()).select(*KEY, "name", "section_html")


def _pruned(b: Build, action: str) -> DataFrame:
    """Write every newest page as one kind of rule leaves it; return the counts of removed elements."""
    pages = page_facts(b.latest, [f"prune_{action}"], rules=b.rules)
    path = b.out_dir(f"pages-{action}")
    pages.write.parquet(path)
    return b.spark.read.schema(pages.schema).parquet(path).select(*KEY, "n_pruned")


def prune_elements(spark: SparkSession, root: str) -> DataFrame:
    """Newest pages without the elements that the profile's drop rules match, and how many those were."""
    return _pruned(Build(spark, root), "drop")


def prune_sections(spark: SparkSession, root: str) -> DataFrame:
    """Newest pages without the elements whose first child element is boilerplate, and how many those were."""
    return _pruned(Build(spark, root), "drop_parent")


def rule_yield(spark: SparkSession, root: str) -> DataFrame:
    """What each pruning rule removes from the newest pages of each archive.

    Profile per archive: its project and language in greedy mode, as in the cleaning pass.
    One row per (archive, rule) that removes anything: the pages it touches, the elements it
    removes (nested ones counted) and their source length in characters. It shows which
    rules do the work and which never fire, for whoever edits the rule table.
    """
    b = Build(spark, root)
    f = page_facts(b.latest, ["rule_hits"], rules=b.rules)
    return rule_yield_of(f, b.prune_rules)


def image_table(spark: SparkSession, root: str) -> DataFrame:
    """Every image of the newest entries with its full-resolution URL."""
    f = page_facts(Build(spark, root).latest, ["images"])
    return (f.select(*KEY, F.explode("images").alias("i"))
            .select(*KEY, F.col("i.pos").alias("pos"), F.col("i.src").alias("src"),
                    full_image_url_col("i.src").alias("truesrc")))


def full_image_url(spark: SparkSession, root: str) -> DataFrame:
    """Full-resolution URL of every distinct image source in the dump."""
    f = page_facts(Build(spark, root).records, ["images"], keep=("archive",))
    srcs = f.select(F.explode("images.src").alias("src")).distinct()
    return srcs.select("src", full_image_url_col("src").alias("url"))


def entry_href(spark: SparkSession, root: str) -> DataFrame:
    """Cross-reference target of every internal link of the newest entries."""
    f = page_facts(Build(spark, root).latest, ["links"])
    return lk.link_table(f)


def top_link_targets(spark: SparkSession, root: str) -> DataFrame:
    """The most linked cross-reference targets per archive."""
    f = page_facts(Build(spark, root).latest, ["links"])
    return lk.top_link_targets(lk.link_table(f))


def broken_cross_references(spark: SparkSession, root: str) -> DataFrame:
    """Cross-reference targets of the newest entries that match no headword of their archive.

    These are the dead links of the finished dictionary, with how many pages link to each,
    so editors can fix the most visible first. Each newest page is scanned once; its links
    and headword are kept for the two sides of the anti join.
    """
    b = Build(spark, root)
    facts = page_facts(b.latest, ["links"], keep=("archive", "identifier", "name")).persist()
    return lk.broken_targets(lk.link_table(facts), facts.select("archive", "identifier", "name"))


def orphan_entries(spark: SparkSession, root: str) -> DataFrame:
    """Newest entries that no other entry of their archive links to."""
    b = Build(spark, root)
    path = b.out_dir("link-facts")
    facts = page_facts(b.latest, ["links"], keep=("archive", "identifier", "name", "modified_at"))
    facts.write.parquet(path)
    facts = spark.read.schema(facts.schema).parquet(path)
    return lk.orphans(facts.select("archive", "identifier", "name", "modified_at"), lk.link_table(facts))


def link_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every newest entry in its archive's cross-reference graph.

    Each newest page is scanned once; its links and headword (not the page) are stored for the
    nodes and the links between them.
    """
    b = Build(spark, root)
    facts = sess.stored(page_facts(b.latest, ["links"], keep=("archive", "identifier", "name")), "link-facts")
    return lk.link_rank(spark, facts.select("archive", "identifier", "name"), lk.link_table(facts))


def section_languages(spark: SparkSession, root: str) -> DataFrame:
    """Newest dictionary entries carrying a section for each language."""
    latest = Build(spark, root).latest.where(F.col("project") == "wiktionary")
    return qa.section_languages(page_facts(latest, ["languages"]))


def _cleaned(b: Build, records: DataFrame, mode: str = "greedy", with_content: bool = True) -> DataFrame:
    keep = ["archive", "shard", "line_no", "identifier", "name", "modified_at", "lang", "project"]
    return clean_pages(records, b.rules, mode, keep=keep, with_content=with_content)


def record_outcomes(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """What cleaning does with every valid record, for its archive's profile in greedy mode.

    The dump is read once. The outcomes are written under ``output`` (a fresh folder in the
    checkpoint folder by default) with the raw line of failed records, which then go to
    ``{output}/quarantine``.
    """
    b = Build(spark, root)
    work = output or b.out_dir("outcomes")
    c = clean_lines(b.lines, b.rules, with_content=False).where(F.col("status") != "invalid").select(
        "archive", "shard", "line_no", "identifier", "raw", "error", "status")
    c.write.mode("overwrite").partitionBy("status").parquet(f"{work}/outcomes")
    outcomes = spark.read.schema(c.schema).parquet(f"{work}/outcomes")
    write_quarantine(outcomes.where(F.col("status") == "failed"), f"{work}/quarantine", mode="overwrite")
    return outcomes.select("archive", "shard", "line_no", "identifier", "status")


def publication_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Articles whose newest revision cleaning rejects, and the older revision published instead, if any.

    Only the newest pages are cleaned first; older ones are read just for the rejected articles.
    """
    b = Build(spark, root)
    newest = clean_pages(rv.newest_entries(b.records), b.rules, keep=[*KEY, "name", "modified_at"], with_content=False)
    rejected = sess.stored(newest.where(F.col("status") != "ok").select(*KEY, "name", "modified_at", "status"), "rejected")
    older = _cleaned(b, skew_join(b.records, rejected.select(*KEY), KEY, "left_semi"), with_content=False)
    published = rv.newest_names(older.where(F.col("status") == "ok")).select(
        *KEY, F.col("name").alias("published_name"), F.col("modified_at").alias("published_at"))
    return rejected.join(published, KEY, "left")


def clean_articles(spark: SparkSession, root: str, profile: Profile = Profile()) -> DataFrame:
    """Every record of one profile's archives cleaned in one pass, with its status."""
    b = Build(spark, root)
    recs = b.records.where((F.col("project") == profile.project) & (F.col("lang") == profile.lang))
    c = _cleaned(b, recs, profile.mode)
    return c.select("archive", "shard", "line_no", "identifier", "name", "modified_at", "status",
                    "error", "base_url", "module_url", "n_pruned",
                    fold_lines_col("content").alias("content"))


# -- entry text and modules -----------------------------------------------------------------
def fold_lines(spark: SparkSession, root: str) -> DataFrame:
    """Newest entries' html folded onto one line."""
    return Build(spark, root).latest.select(*KEY, fold_lines_col("html").alias("folded"))


FOLD_LINES_SQL = f"WITH {rv.LATEST_CTE} SELECT archive, identifier, {fold_sql('html')} AS folded FROM latest"

_HEADER_SQL = ("'<link href=\"' || lang || project || '.css\" rel=\"stylesheet\" type=\"text/css\"/> "
               "<script src=\"' || lang || project || '.js\" type=\"text/javascript\"></script>'")

FORMAT_ENTRY_SQL = (f"WITH {rv.LATEST_CTE} SELECT archive, identifier, name || chr(10) || {_HEADER_SQL} "
                    f"|| chr(10) || {fold_sql('html')} || chr(10) || '</>' AS entry FROM latest")


def _prefix():
    return F.concat(F.col("lang"), F.col("project"))


def format_entry(spark: SparkSession, root: str) -> DataFrame:
    """Four-line block of every newest entry; blocks are written as plain text."""
    b = Build(spark, root)
    blocks = b.latest.select(*KEY, format_entry_col("name", fold_lines_col("html"), _prefix()).alias("entry"))
    path = b.out_dir("entry-text")
    blocks.write.parquet(f"{path}-blocks")
    blocks = spark.read.schema(blocks.schema).parquet(f"{path}-blocks")
    out.write_dictionary_text(blocks, path)
    return blocks


def _module_facts(b: Build) -> DataFrame:
    return page_facts(b.latest, ["modules"])


def export_modules(spark: SparkSession, root: str) -> DataFrame:
    """Stylesheet references of the newest entries, written as a two-column table."""
    b = Build(spark, root)
    table = md.export_modules(_module_facts(b)).persist()
    md.write_module_table(table, b.out_dir("modules"))
    return table


def module_names(spark: SparkSession, root: str) -> DataFrame:
    """Module list of every newest entry's stylesheet loader URL."""
    return md.entry_module_names(_module_facts(Build(spark, root)))


def distinct_modules(spark: SparkSession, root: str) -> DataFrame:
    """Modules the newest entries of each archive need."""
    return md.distinct_modules(md.export_modules(_module_facts(Build(spark, root))))


def module_usage_top(spark: SparkSession, root: str) -> DataFrame:
    """The most used modules per archive."""
    return md.module_usage_top(md.distinct_modules(md.export_modules(_module_facts(Build(spark, root)))))


def url_template(spark: SparkSession, root: str) -> DataFrame:
    """Per archive base URL and loader URL text around the module list."""
    return md.url_template(md.export_modules(_module_facts(Build(spark, root))))


def stylesheet_request_urls(spark: SparkSession, root: str) -> DataFrame:
    """Batched request URLs for the modules of the newest entries."""
    b = Build(spark, root)
    table = md.export_modules(_module_facts(b)).persist()
    md.write_module_table(table, b.out_dir("modules"))
    requests = md.module_requests(table)
    path = b.out_dir("request-urls")
    requests.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    md.write_request_urls(result, b.out_dir("request-url-list"))
    return result


# -- outlines -------------------------------------------------------------------------------
def _page_outlines(b: Build, parts: tuple[str, ...] = ("headings",)) -> DataFrame:
    """Each newest page's folded outline, computed in the page's own row (no shuffle)."""
    return ol.page_outlines(page_facts(b.latest, list(parts)))


def extract_headings(spark: SparkSession, root: str) -> DataFrame:
    """h2-h4 headings with an id of every newest entry, in document order."""
    f = page_facts(Build(spark, root).latest, ["headings"])
    return ol.explode_headings(f).select(*KEY, "pos", "level", "heading_id", "text")


def number_headings(spark: SparkSession, root: str) -> DataFrame:
    """Hierarchical section number of every heading."""
    return ol.explode_outline(_page_outlines(Build(spark, root))).select(*KEY, "pos", "level", "number")


def nest_headings(spark: SparkSession, root: str) -> DataFrame:
    """Parent of every heading and whether the table of contents lists it."""
    return ol.explode_outline(_page_outlines(Build(spark, root))).select(*KEY, "pos", "listed", "parent_pos")


def build_toc(spark: SparkSession, root: str) -> DataFrame:
    """Numbered table of contents of pages with enough headings and no contents box."""
    return ol.toc_of_pages(_page_outlines(Build(spark, root), ("headings", "toc")))


def outline_depth_profile(spark: SparkSession, root: str) -> DataFrame:
    """Pages per archive by number of listed outline levels."""
    return ol.depth_profile_of_pages(_page_outlines(Build(spark, root), ("headings", "toc")))


def flag_back_matter(spark: SparkSession, root: str) -> DataFrame:
    """Back-matter sections of encyclopedia pages to show collapsed."""
    b = Build(spark, root)
    latest = b.latest.where(F.col("project") == "wiki")
    f = page_facts(latest, ["anchors"], keep=("archive", "identifier", "lang"))
    return ol.flag_back_matter(f, b.collapse_rules)


# -- look-ups -------------------------------------------------------------------------------
def _dictionary(b: Build) -> DataFrame:
    return b.latest_names.where(F.col("project") == "wiktionary").select("archive", "identifier", "name", "lang")


def dictionary_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Entries answering every reader look-up; entries are also written as a lookup table."""
    b = Build(spark, root)
    entries = _dictionary(b).persist()
    out.write_lookup_table(entries, b.out_dir("lookup-table"))
    return lu.dictionary_lookup(b.requests, entries)


def lookup_hit_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of look-ups the dictionary answers, per language."""
    b = Build(spark, root)
    return lu.hit_rate_daily(lu.request_hits(b.requests, _dictionary(b)))


def trending_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Most requested words per day and language."""
    return lu.trending_lookups(Build(spark, root).requests)


def missed_lookups_top(spark: SparkSession, root: str) -> DataFrame:
    """Most requested words the dictionary cannot answer."""
    b = Build(spark, root)
    return lu.missed_lookups_top(lu.request_hits(b.requests, _dictionary(b)))


def approx_frequent_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Estimated heavy-hitter words among look-ups."""
    return lu.approx_frequent_words(Build(spark, root).requests)


# -- ledger and incremental ingestion --------------------------------------------------------
def pending_shards(spark: SparkSession, root: str, limit: int = 0) -> DataFrame:
    """Next unfinished shards per archive in archive order."""
    b = Build(spark, root)
    return lg.pending_shards(b.members, b.ledger, limit)


def ingest_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per archive ingestion progress and whether export may start."""
    b = Build(spark, root)
    return lg.ingest_progress(b.members, b.ledger)


def ledger_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every shard of the progress ledger."""
    return lg.ledger_state(Build(spark, root).ledger)


def ingest_pending_records(spark: SparkSession, root: str, shards_per_batch: int = 2) -> DataFrame:
    """Resumable ingestion of every unfinished shard, run to completion."""
    from lexispark.streaming.ingest import ingest_pending, read_ingested

    b = Build(spark, root)
    work = b.out_dir("ingest")
    ingest_pending(spark, b.lines, b.members, b.ledger, f"{work}/ledger", f"{work}/records",
                   f"{work}/quarantine", shards_per_batch)
    return read_ingested(spark, f"{work}/records", b.records.schema)


def stream_latest_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Streaming upkeep of the newest revision per article over the dump line files."""
    from lexispark.streaming.revisions import stream_latest_revisions as run

    b = Build(spark, root)
    work = b.out_dir("stream-entries")
    source, files = tb.stream_source(spark, root, tb.DUMP_LINES)
    run(spark, source, f"{work}/entries", f"{work}/quarantine", f"{work}/checkpoint", files_per_trigger=None, file_glob=files)
    entries = out.read_entry_table(spark, f"{work}/entries")
    return entries.select(*out.ENTRY_COLUMNS, archive_lang("archive").alias("lang"),
                          archive_project("archive").alias("project"))


def lookup_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Streaming hourly look-up counts per language."""
    from lexispark.streaming.lookups import lookup_counts_hourly as run

    b = Build(spark, root)
    work = b.out_dir("hourly-lookups")
    source, files = tb.stream_source(spark, root, tb.LOOKUP_REQUESTS)
    run(spark, source, f"{work}/counts", f"{work}/checkpoint", files_per_trigger=None, file_glob=files)
    return spark.read.parquet(f"{work}/counts")


# -- whole pipelines ------------------------------------------------------------------------
def clean_and_stage_articles(spark: SparkSession, root: str, mode: str = "greedy") -> DataFrame:
    """Parse, clean and stage every record; failures and invalid lines go to quarantine.

    The dump is read once: the cleaned result is written partitioned by status, with the raw
    line of what failed, and every output is derived from that copy.
    """
    b = Build(spark, root)
    work = b.out_dir("stage")
    cleaned = clean_lines(b.lines, b.rules, mode)
    cleaned.write.mode("overwrite").partitionBy("status").parquet(f"{work}/cleaned")
    staged = spark.read.schema(cleaned.schema).parquet(f"{work}/cleaned")
    ok = staged.where(F.col("status") == "ok")
    binned = bn.assign_bins(ok.withColumn("html", fold_lines_col("content")), b.members)
    bn.write_staged(binned, f"{work}/bins")
    write_quarantine(staged.where(F.col("status").isin("invalid", "failed")), f"{work}/quarantine", mode="overwrite")
    return (staged.where(F.col("status") != "invalid").groupBy("archive", "status")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("identifier").alias("n_identifiers")))


def _newest_clean_entries(b: Build, mode: str = "greedy", with_raw_size: bool = False) -> DataFrame:
    records = b.records.withColumn("raw_chars", F.length("html")) if with_raw_size else b.records
    keep = ["archive", "shard", "line_no", "identifier", "name", "modified_at", "lang", "project"]
    keep += ["raw_chars"] if with_raw_size else []
    cleaned = clean_pages(records, b.rules, mode, keep=keep).where(F.col("status") == "ok")
    carry = ["raw_chars"] if with_raw_size else []
    content = cleaned.select("archive", "identifier", "name", "modified_at", *carry,
                             fold_lines_col("content").alias("html"))
    return rv.newest_per_key(content, carry=carry)


def entry_size_report(spark: SparkSession, root: str, mode: str = "greedy") -> DataFrame:
    """Per archive, how much of each newest page its cleaned dictionary entry keeps.

    Entries are those of the dictionary text (newest revision among the records that clean
    successfully, content folded onto one line); sizes are characters of the page and of the
    entry content. A page whose entry keeps almost nothing points at a rule or a page layout
    that removes the article itself.
    """
    newest = _newest_clean_entries(Build(spark, root), mode, with_raw_size=True)
    return qa.entry_size_report(newest.select("archive", "raw_chars", F.length("html").alias("clean_chars")))


def export_dictionary_text(spark: SparkSession, root: str, mode: str = "greedy") -> DataFrame:
    """Dictionary source text: one block per newest cleaned entry, one folder per archive."""
    b = Build(spark, root)
    newest = _newest_clean_entries(b, mode)
    prefix = F.concat(archive_lang("archive"), archive_project("archive"))
    blocks = newest.select(*KEY, format_entry_col("name", "html", prefix).alias("entry"))
    path = b.out_dir("dictionary-text")
    out.write_dictionary_text(blocks, path)
    return out.read_dictionary_text(spark, path)


def build_dictionary(spark: SparkSession, root: str, output: str | None = None,
                     mode: str = "greedy") -> DataFrame:
    """The whole build: cleaned newest entries, entry text, module table and request URLs.

    Work whose output already holds a ``_SUCCESS`` marker is skipped, so a rerun with the
    same ``output`` only finishes what is missing.
    """
    b = Build(spark, root)
    output = output or b.out_dir("dictionary")
    entries_path, text_path = f"{output}/entries", f"{output}/text"
    modules_path, urls_path = f"{output}/modules", f"{output}/request_urls"
    if not out.path_exists(spark, f"{entries_path}/_SUCCESS"):
        cleaned = _cleaned(b, b.records, mode).where(F.col("status") == "ok")
        content = cleaned.select("archive", "identifier", "name", "modified_at", "lang", "project",
                                 "base_url", "module_url", fold_lines_col("content").alias("content"))
        best = content.groupBy(*KEY).agg(F.min(F.struct(
            (-F.unix_micros("modified_at")).alias("neg_ts"), "name", "content", "modified_at",
            "base_url", "module_url", "lang", "project")).alias("b"))
        best.select(*KEY, "b.name", "b.modified_at", "b.content", "b.base_url", "b.module_url",
                    "b.lang", "b.project").write.mode("overwrite").option("compression", "zstd").parquet(entries_path)
    entries = spark.read.parquet(entries_path)
    if not out.path_exists(spark, f"{text_path}/_SUCCESS"):
        out.write_dictionary_text(entries.select(*KEY, format_entry_col(
            "name", "content", F.concat("lang", "project")).alias("entry")), text_path)
    if not out.path_exists(spark, f"{modules_path}/_SUCCESS"):
        md.write_module_table(md.export_modules(entries), modules_path)
    if not out.path_exists(spark, f"{urls_path}/_SUCCESS"):
        md.module_requests(md.export_modules(entries)).write.mode("overwrite").parquet(urls_path)
    return entries
