"""Revision selection: newest revision per article, history, point-in-time and change sets.

The newest revision is chosen by an aggregation rather than a window. Partial aggregation
collapses a hot article's rows inside every map task before the shuffle, so no task ever
receives all rows of one identifier; a window would send them all to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexispark.profiles import archive_lang, archive_project
from lexispark.session import stored

KEY = ("archive", "identifier")


def revision_rank(ts: str = "modified_at", name: str = "name", html: str = "html") -> Column:
    """Orderable struct whose minimum is the preferred revision.

    Latest instant first, then the smallest name, then the smallest html, by code point
    (binary UTF-8 order equals code point order).
    """
    return F.struct((-F.unix_micros(F.col(ts))).alias("neg_ts"), F.col(name).alias("name"),
                    F.col(html).alias("html"), F.col(ts).alias("modified_at"))


def revision_digest(ts: str = "modified_at", name: str = "name", html: str = "html") -> list[Column]:
    """Compact identity of a revision (instant, name, html) for counting distinct revisions.

    Two independent hashes plus the length of the page: 96 hash bits per revision, compared
    only among the few revisions of one article.
    """
    return [F.col(ts), F.col(name), F.xxhash64(F.col(html)).alias("_h1"),
            F.hash(F.col(html)).alias("_h2"), F.length(F.col(html)).alias("_len")]


def newest_per_key(records: DataFrame, key: Sequence[str] = KEY,
                   extra: Sequence[Column] = (), carry: Sequence[str] = ()) -> DataFrame:
    """One row per key holding the preferred revision's name, modified_at and html.

    ``carry`` names further columns taken from the preferred row; they follow the ranking
    fields, so they never change which row is preferred. ``extra`` are more aggregates.
    """
    rank = revision_rank()
    if carry:
        rank = F.struct(*[rank.getField(f).alias(f) for f in ("neg_ts", "name", "html", "modified_at")],
                        *[F.col(c).alias(c) for c in carry])
    best = records.groupBy(*key).agg(F.min(rank).alias("_best"), *extra)
    others = [c for c in best.columns if c not in (*key, "_best")]
    return best.select(*key, F.col("_best.name").alias("name"),
                       F.col("_best.modified_at").alias("modified_at"),
                       F.col("_best.html").alias("html"),
                       *[F.col(f"_best.{c}").alias(c) for c in carry], *others)


def newest_names(records: DataFrame, key: Sequence[str] = KEY, extra: Sequence[Column] = ()) -> DataFrame:
    """Headword and instant of every key's newest revision, without its page.

    Revisions are ranked by latest instant, then smallest name. When two revisions share the
    instant and the name, the page breaks the tie in the full ranking, but the name is the
    same either way; so this gives the name of ``newest_per_key`` while shuffling a few
    bytes per record instead of pages. Adds the archive's ``lang`` and ``project``, and any
    ``extra`` aggregates.
    """
    rank = F.struct((-F.unix_micros(F.col("modified_at"))).alias("neg_ts"), F.col("name"), F.col("modified_at"))
    best = records.groupBy(*key).agg(F.min(rank).alias("_b"), *extra)
    others = [c for c in best.columns if c not in (*key, "_b")]
    return best.select(*key, F.col("_b.name").alias("name"), F.col("_b.modified_at").alias("modified_at"),
                       archive_lang("archive").alias("lang"), archive_project("archive").alias("project"),
                       *others)


def count_revisions(records: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Number of distinct (modified_at, name, html) per key, shuffling digests, not pages."""
    return (records.select(*key, *revision_digest()).distinct()
            .groupBy(*key).agg(F.count(F.lit(1)).alias("n_revisions")))


def newest_entries(records: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Newest valid revision of every (archive, identifier) with the archive's lang and project.

    The result does not depend on row order or shard; the records are read and shuffled once.
    """
    return newest_per_key(records, key).select(
        *key, "name", "modified_at", "html", archive_lang("archive").alias("lang"),
        archive_project("archive").alias("project"))


def latest_revisions(records: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """:func:`newest_entries` with the number of distinct revisions of each article.

    Replays are one revision. Counting reads the records a second time but shuffles only digests,
    spread by revision, so an article with very many revisions is never held by one task.
    """
    return newest_entries(records, key).join(count_revisions(records, key), list(key))


def latest_as_of(records: DataFrame, cutoff: str, key: Sequence[str] = KEY) -> DataFrame:
    """The dictionary as it stood at ``cutoff``: newest revision not after that instant."""
    at = F.lit(cutoff).cast("timestamp")
    return (newest_names(records.where(F.col("modified_at") <= at), key)
            .select(*key, "name", "modified_at"))


def changed_since(records: DataFrame, since: str, key: Sequence[str] = KEY) -> DataFrame:
    """Articles whose newest revision is after ``since``: 'updated' if one existed before."""
    at = F.lit(since).cast("timestamp")
    had_old = F.max((F.col("modified_at") <= at).cast("int")).alias("_had_old")
    best = newest_names(records, key, extra=[had_old])
    return (best.where(F.col("modified_at") > at)
            .select(*key, "name", "modified_at",
                    F.when(F.col("_had_old") == 1, F.lit("updated")).otherwise(F.lit("new"))
                    .alias("change")))


def revision_history(records: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Validity intervals of every article's revisions, the current one marked.

    Per key and instant the preferred record is kept; ``n_copies`` counts the input lines
    equal to it. Each interval ends at the key's next later instant. Digests stand in for the
    pages, which are compared only where two revisions share their instant and name.
    """
    instant = [*key, "modified_at"]
    copies = records.groupBy(*key, *revision_digest()).agg(F.count(F.lit(1)).alias("n_copies"))
    names = copies.groupBy(*instant, "name").agg(F.count(F.lit(1)).alias("n_pages"),
                                                 F.min("n_copies").alias("n_copies"))
    kept = stored(names.groupBy(*instant).agg(F.min(F.struct("name", "n_pages", "n_copies")).alias("_k"))
                  .select(*instant, "_k.*"), "instants")
    # Stored on its own, this mostly tiny table has a known size, so Spark can broadcast it.
    tied = stored(kept.where("n_pages > 1").select(*instant, "name"), "tied-instants")
    settled = (records.join(tied, [*instant, "name"], "left_semi")
               .groupBy(*instant, "name", "html").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*instant).agg(F.min(F.struct("html", "n")).getField("n").alias("_n")))
    per_instant = kept.join(settled, instant, "left").select(
        *key, F.col("modified_at").alias("valid_from"), "name", F.coalesce("_n", "n_copies").alias("n_copies"))
    return (with_next(per_instant, key, "valid_from", "valid_to")
            .select(*key, "valid_from", "valid_to", "name",
                    F.col("valid_to").isNull().alias("is_current"), "n_copies"))


def with_next(rows: DataFrame, key: Sequence[str], at: str, following: str) -> DataFrame:
    """Add the next later value of ``at`` within ``key``; rows are unique on both.

    Rows are stored in files that each cover a range of (key, at), so a key with very many rows
    is spread over files. The next value is found within a file, or else is the first of the
    next file.
    """
    order = [*key, at]
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order), "ranges")
    ranged = ranged.withColumn("_file", F.col("_metadata.file_path"))
    first = ranged.groupBy("_file").agg(F.min(F.struct(*order)).alias("_first"))
    # One row per file, so a single task orders them.
    borders = first.select("_file", F.lead("_first").over(Window.orderBy("_first")).alias("_next"))
    same_key = F.lit(True)
    for c in key:
        same_key &= F.col(c).eqNullSafe(F.col("_next").getField(c))
    inside = F.lead(at).over(Window.partitionBy("_file", *key).orderBy(at))
    return (ranged.withColumn(following, inside).join(F.broadcast(borders), "_file")
            .withColumn(following, F.coalesce(following, F.when(same_key, F.col("_next").getField(at))))
            .drop("_file", "_next"))


def _better(a_ts: Column, a_name: Column, a_html: Column,
            b_ts: Column, b_name: Column, b_html: Column) -> Column:
    """True when revision b is strictly preferred over revision a."""
    return ((b_ts > a_ts)
            | ((b_ts == a_ts) & (b_name < a_name))
            | ((b_ts == a_ts) & (b_name == a_name) & (b_html < a_html)))


def merge_revisions(existing: DataFrame, batch: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Upsert a batch of records into an entry table so each key keeps its newest revision.

    ``source`` is 'existing' when the kept row is the table's (also when equal), else 'new'.
    """
    incoming = newest_per_key(batch, key).select(
        *key, *[F.col(c).alias(f"_n_{c}") for c in ("name", "modified_at", "html")])
    current = existing.select(*key, *[F.col(c).alias(f"_e_{c}") for c in ("name", "modified_at", "html")])
    joined = current.join(incoming, list(key), "full_outer")
    take_new = F.col("_e_modified_at").isNull() | (
        F.col("_n_modified_at").isNotNull()
        & _better(F.col("_e_modified_at"), F.col("_e_name"), F.col("_e_html"),
                  F.col("_n_modified_at"), F.col("_n_name"), F.col("_n_html")))

    def pick(c: str) -> Column:
        return F.when(take_new, F.col(f"_n_{c}")).otherwise(F.col(f"_e_{c}")).alias(c)

    return joined.select(*key, pick("name"), pick("modified_at"), pick("html"),
                         F.when(take_new, F.lit("new")).otherwise(F.lit("existing")).alias("source"))


def write_entries(entries: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an entry table as ZSTD-compressed Parquet."""
    entries.write.mode(mode).option("compression", "zstd").parquet(path)


# -- DuckDB statements of the same results, used as test oracles ------------------------------
def newest_cte(name: str, source: str) -> str:
    """CTE ``name``: the preferred row per (archive, identifier) of CTE ``source``."""
    return f"""
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY archive, identifier
                                 ORDER BY modified_at DESC, name, html) AS rn
    FROM {source}) AS t WHERE rn = 1)"""


def _latest_cte() -> str:
    from lexispark.operators.records import RECORDS_CTE
    return RECORDS_CTE + "," + newest_cte("best", "records") + """,
nrev AS (
  SELECT archive, identifier, count(*) AS n_revisions
  FROM (SELECT DISTINCT archive, identifier, modified_at, name, html FROM records) AS d
  GROUP BY ALL),
latest AS (
  SELECT b.archive, b.identifier, b.name, b.modified_at, b.html, b.lang, b.project, n.n_revisions
  FROM best AS b JOIN nrev AS n USING (archive, identifier))"""


LATEST_CTE = _latest_cte()

LATEST_REVISIONS_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

STREAM_LATEST_REVISIONS_SQL = (f"WITH {LATEST_CTE} SELECT archive, identifier, name, modified_at, html, "
                               "lang, project FROM latest")

REVISION_HISTORY_SQL = f"""
WITH {LATEST_CTE},
copies AS (SELECT archive, identifier, modified_at, name, html, count(*) AS n_copies
           FROM records GROUP BY ALL),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY archive, identifier, modified_at
                                                     ORDER BY name, html) AS rn FROM copies) AS c
         WHERE rn = 1),
spans AS (SELECT archive, identifier, modified_at AS valid_from,
                 lead(modified_at) OVER (PARTITION BY archive, identifier ORDER BY modified_at) AS valid_to,
                 name, n_copies FROM kept)
SELECT archive, identifier, valid_from, valid_to, name, valid_to IS NULL AS is_current, n_copies FROM spans"""

LATEST_AS_OF_SQL = f"""
WITH {LATEST_CTE},
early AS (SELECT * FROM records WHERE modified_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
{newest_cte("newest_early", "early").strip()}
SELECT archive, identifier, name, modified_at FROM newest_early"""

CHANGED_ENTRIES_SINCE_SQL = f"""
WITH {LATEST_CTE}
SELECT archive, identifier, name, modified_at,
       CASE WHEN EXISTS (SELECT 1 FROM records AS r WHERE r.archive = l.archive
                         AND r.identifier = l.identifier
                         AND r.modified_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00')
            THEN 'updated' ELSE 'new' END AS change
FROM latest AS l WHERE modified_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'"""

MERGE_NEW_REVISIONS_SQL = f"""
WITH {LATEST_CTE},
done AS (SELECT DISTINCT archive, shard FROM ingest_ledger WHERE done),
old_records AS (SELECT r.* FROM records AS r SEMI JOIN done USING (archive, shard)),
new_records AS (SELECT r.* FROM records AS r ANTI JOIN done USING (archive, shard)),
{newest_cte("e", "old_records").strip()},
{newest_cte("n", "new_records").strip()},
pairs AS (
  SELECT coalesce(e.archive, n.archive) AS archive, coalesce(e.identifier, n.identifier) AS identifier,
         e.name AS e_name, e.modified_at AS e_ts, e.html AS e_html,
         n.name AS n_name, n.modified_at AS n_ts, n.html AS n_html,
         e.archive IS NULL OR (n.archive IS NOT NULL AND (n.modified_at > e.modified_at
           OR (n.modified_at = e.modified_at AND n.name < e.name)
           OR (n.modified_at = e.modified_at AND n.name = e.name AND n.html < e.html))) AS take_new
  FROM e FULL OUTER JOIN n ON e.archive = n.archive AND e.identifier = n.identifier)
SELECT archive, identifier,
       CASE WHEN take_new THEN n_name ELSE e_name END AS name,
       CASE WHEN take_new THEN n_ts ELSE e_ts END AS modified_at,
       CASE WHEN take_new THEN n_html ELSE e_html END AS html,
       CASE WHEN take_new THEN 'new' ELSE 'existing' END AS source
FROM pairs"""
