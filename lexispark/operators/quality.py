"""Data-quality reports over dump lines and entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.functions.text import strip_ws


def shard_quality_report(decoded: DataFrame) -> DataFrame:
    """Per shard: lines, valid records, quarantined and blank lines, distinct articles.

    ``decoded`` is the output of ``decode_lines`` (one row per line with its ``error``).
    """
    valid = F.col("error").isNull()
    return (decoded.groupBy("archive", "shard")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(valid).alias("n_valid"),
                 F.count_if(~valid).alias("n_quarantined"),
                 F.count_if(strip_ws("raw") == "").alias("n_blank"),
                 F.count_distinct(F.when(valid, F.col("identifier"))).alias("n_identifiers")))


def replayed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line texts stored more than once in an archive.

    Lines are grouped by their SHA-256 digest and length, so the shuffle moves 32-byte digests
    instead of whole pages.
    """
    digested = (lines.where(strip_ws("raw") != "")
                .select("archive", "shard", F.sha2(F.col("raw"), 256).alias("digest"),
                        F.length("raw").alias("_len")))
    return (digested.groupBy("archive", "digest", "_len")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct("shard").alias("n_shards"))
            .where(F.col("n_copies") > 1).select("archive", "digest", "n_copies", "n_shards"))


def headword_collisions(entries: DataFrame) -> DataFrame:
    """Headwords held by several articles of one archive, compared exactly."""
    ids = entries.groupBy("archive", "name").agg(F.array_sort(F.collect_set("identifier")).alias("identifiers"))
    return (ids.select("archive", "name", F.size("identifiers").cast("bigint").alias("n_identifiers"),
                       "identifiers")
            .where(F.col("n_identifiers") >= 2))


def approx_distinct_headwords(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct headwords and identifiers per archive."""
    return (records.groupBy("archive")
            .agg(F.approx_count_distinct("name", rsd).cast("double").alias("names_est"),
                 F.approx_count_distinct("identifier", rsd).cast("double").alias("ids_est")))


def approx_page_size_quantiles(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of page sizes (code points) per archive; max and count exact."""
    size = F.length("html")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (entries.groupBy("archive")
            .agg(F.count(F.lit(1)).alias("n_pages"), q.alias("_q"), F.max(size).cast("bigint").alias("max_size"))
            .select("archive", "n_pages", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"),
                    "max_size"))


def entry_size_report(entries: DataFrame, nearly_empty: float = 0.05, accuracy: int = 10_000) -> DataFrame:
    """Per archive, how much of each page its cleaned entry keeps.

    ``entries`` holds archive, raw_chars (the page) and clean_chars (the entry text), one row
    per entry. kept_share is clean over raw characters for the whole archive; p10/p50/p90
    estimate the per-entry share (rank error under 1/accuracy); n_nearly_empty counts
    entries that keep less than ``nearly_empty`` of their page.
    """
    share = F.when(F.col("raw_chars") > 0, F.col("clean_chars") / F.col("raw_chars"))
    q = F.percentile_approx(share, [0.1, 0.5, 0.9], accuracy)
    return (entries.groupBy("archive")
            .agg(F.count(F.lit(1)).alias("n_entries"), F.sum("raw_chars").cast("bigint").alias("raw_chars"),
                 F.sum("clean_chars").cast("bigint").alias("clean_chars"), q.alias("_q"),
                 F.count_if(share < nearly_empty).alias("n_nearly_empty"))
            .select("archive", "n_entries", "raw_chars", "clean_chars",
                    (F.col("clean_chars") / F.col("raw_chars")).alias("kept_share"),
                    F.col("_q")[0].alias("p10_kept"), F.col("_q")[1].alias("p50_kept"),
                    F.col("_q")[2].alias("p90_kept"), "n_nearly_empty"))


def section_languages(facts: DataFrame) -> DataFrame:
    """Per dictionary archive and language, the entries carrying that language's section."""
    return (facts.select("archive", "identifier", F.explode("languages").alias("language"))
            .groupBy("archive", "language").agg(F.count(F.lit(1)).alias("n_entries")))


# -- DuckDB statements of the same results, used as test oracles ------------------------------
# Lines that are empty or only Python white space.
_BLANK = ("regexp_full_match(raw, '[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}"
          "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*')")


def _shard_quality_sql() -> str:
    from lexispark.operators.records import DECODED_LINES_CTE
    return f"""
WITH {DECODED_LINES_CTE}
SELECT archive, shard, count(*) AS n_lines, count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE NOT valid) AS n_quarantined, count(*) FILTER (WHERE {_BLANK}) AS n_blank,
       count(DISTINCT CASE WHEN valid THEN identifier END) AS n_identifiers
FROM decoded GROUP BY 1, 2"""


SHARD_QUALITY_REPORT_SQL = _shard_quality_sql()

REPLAYED_LINES_SQL = f"""
SELECT archive, sha256(raw) AS digest, count(*) AS n_copies, count(DISTINCT shard) AS n_shards
FROM dump_lines WHERE NOT {_BLANK} GROUP BY archive, raw HAVING count(*) > 1"""


def _collisions_sql() -> str:
    from lexispark.operators.revisions import LATEST_CTE
    return f"""
WITH {LATEST_CTE}
SELECT archive, name, count(DISTINCT identifier) AS n_identifiers,
       list_sort(list(DISTINCT identifier)) AS identifiers
FROM latest GROUP BY 1, 2 HAVING count(DISTINCT identifier) >= 2"""


HEADWORD_COLLISIONS_SQL = _collisions_sql()
