"""Identifier bins: every revision of an article lands in the same staged bin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.operators.ledger import NDJSON
from lexispark.operators.skew import broadcast_if_small
from lexispark.session import stored

BINS_PER_SHARD = 3
# Times are staged to the microsecond, so revisions keep their order.
STAGED_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def bin_counts(members: DataFrame) -> DataFrame:
    """n_bins of each archive that lists NDJSON members: 3 times their distinct names."""
    return (members.where(F.col("member").contains(NDJSON)).groupBy("archive")
            .agg((F.lit(BINS_PER_SHARD) * F.count_distinct("member")).cast("int").alias("n_bins")))


def assign_bins(records: DataFrame, members: DataFrame) -> DataFrame:
    """Attach n_bins and bin = identifier modulo n_bins, never negative.

    An archive that lists no NDJSON members has 3 bins. Only the listing is read ahead, not the records.
    """
    bins = broadcast_if_small(bin_counts(members))
    return (records.join(bins, "archive", "left")
            .withColumn("n_bins", F.coalesce("n_bins", F.lit(BINS_PER_SHARD)))
            .withColumn("bin", F.pmod(F.col("identifier"), F.col("n_bins").cast("bigint")).cast("int")))


def staged_bin_report(binned: DataFrame, records: Column | None = None) -> DataFrame:
    """Records and distinct identifiers received by every used bin.

    ``records`` is the number of records that a row stands for, by default one.
    """
    return (binned.groupBy("archive", "bin")
            .agg(F.sum(F.lit(1) if records is None else records).alias("n_records"), F.count_distinct("identifier").alias("n_identifiers")))


def write_staged(binned: DataFrame, path: str) -> None:
    """Append staged records as NDJSON, one folder per archive and bin.

    The rows are rebalanced on (archive, bin) first, so each bin gets few files rather than
    one per task; adaptive execution splits a bin that a hot article makes too large over
    several tasks and merges small ones.
    """
    (binned.select("archive", "bin", "identifier", "name", F.col("modified_at").alias("date_modified"), "html")
     .hint("rebalance", "archive", "bin")
     .write.mode("append").option("timestampFormat", STAGED_TIME).partitionBy("archive", "bin").json(path))


STAGED_SCHEMA = ("identifier bigint, name string, date_modified timestamp, html string, "
                 "archive string, bin int")


def read_staged(spark, path: str) -> DataFrame:
    """Typed scan of staged bins; the time text becomes an instant, read in the session zone."""
    return (spark.read.schema(STAGED_SCHEMA).option("timestampFormat", STAGED_TIME).json(path)
            .select("archive", "bin", "identifier", "name", F.col("date_modified").alias("modified_at"), "html"))


def bin_balance(binned: DataFrame) -> DataFrame:
    """How evenly bins share the records of each archive, and its hottest identifier.

    The records are read once, to count them by article; all else comes from these counts.
    """
    articles = stored(binned.groupBy("archive", "n_bins", "bin", "identifier").agg(F.count(F.lit(1)).alias("n")), "article-counts")
    report = staged_bin_report(articles, F.col("n")).join(articles.select("archive", "n_bins").distinct(), "archive")
    per_archive = (report.groupBy("archive")
                   .agg(F.first("n_bins").alias("n_bins"), F.count(F.lit(1)).cast("int").alias("n_used"),
                        F.max("n_records").alias("max_records"), F.min("n_records").alias("min_records"),
                        F.sum("n_records").alias("_total")))
    top = (articles.groupBy("archive").agg(F.max(F.struct(F.col("n"), F.bitwise_not("identifier").alias("not_id"))).alias("_t"))
           .select("archive", F.bitwise_not("_t.not_id").alias("top_identifier"), F.col("_t.n").alias("top_records")))
    return (per_archive.join(top, "archive")
            .select("archive", "n_bins", "n_used", "max_records", "min_records",
                    (F.col("max_records") / (F.col("_total") / F.col("n_bins"))).alias("skew"),
                    "top_identifier", "top_records"))


# -- DuckDB statements of the same results, used as test oracles ------------------------------
def _binned_cte() -> str:
    from lexispark.operators.records import RECORDS_CTE
    return RECORDS_CTE + """,
nb AS (SELECT a.archive, 3 * greatest(coalesce(m.n, 0), 1) AS n_bins
       FROM (SELECT DISTINCT archive FROM records) AS a
       LEFT JOIN (SELECT archive, count(DISTINCT member) AS n FROM archive_members
                  WHERE contains(member, '.ndjson') GROUP BY 1) AS m USING (archive)),
binned AS (SELECT r.*, CAST(n_bins AS INTEGER) AS n_bins,
                  CAST(((identifier % n_bins) + n_bins) % n_bins AS INTEGER) AS bin
           FROM records AS r JOIN nb USING (archive))"""


BINNED_CTE = _binned_cte()

ASSIGN_BINS_SQL = f"WITH {BINNED_CTE} SELECT archive, shard, line_no, identifier, n_bins, bin FROM binned"

WRITE_STAGED_BINS_SQL = f"""
WITH {BINNED_CTE}
SELECT archive, bin, count(*) AS n_records, count(DISTINCT identifier) AS n_identifiers
FROM binned GROUP BY 1, 2"""

BIN_BALANCE_SQL = f"""
WITH {BINNED_CTE},
per_bin AS (SELECT archive, bin, any_value(n_bins) AS n_bins, count(*) AS n FROM binned GROUP BY 1, 2),
per_id AS (SELECT archive, identifier, count(*) AS n FROM binned GROUP BY 1, 2),
top AS (SELECT archive, (list(identifier ORDER BY n DESC, identifier))[1] AS top_identifier,
               max(n) AS top_records FROM per_id GROUP BY 1)
SELECT p.archive, CAST(any_value(p.n_bins) AS INTEGER) AS n_bins, CAST(count(*) AS INTEGER) AS n_used,
       max(p.n) AS max_records, min(p.n) AS min_records,
       max(p.n) / (sum(p.n) / any_value(p.n_bins)) AS skew,
       any_value(t.top_identifier) AS top_identifier, any_value(t.top_records) AS top_records
FROM per_bin AS p JOIN top AS t USING (archive) GROUP BY p.archive"""
