"""Archive listings and the ingestion ledger: work items, progress, pending shards, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NDJSON = ".ndjson"


def list_shards(members: DataFrame) -> DataFrame:
    """NDJSON members of every archive in archive order; ``first`` marks a name's first copy."""
    w = Window.partitionBy("archive", "member")
    return (members.where(F.col("member").contains(NDJSON))
            .select("archive", F.col("member").alias("shard"), "ordinal", "size_bytes",
                    (F.col("ordinal") == F.min("ordinal").over(w)).alias("first")))


def distinct_shards(members: DataFrame) -> DataFrame:
    """One row per NDJSON member name of an archive, at its smallest ordinal."""
    return (members.where(F.col("member").contains(NDJSON))
            .groupBy("archive", F.col("member").alias("shard"))
            .agg(F.min("ordinal").alias("ordinal"), F.min_by("size_bytes", "ordinal").alias("size_bytes")))


def done_shards(ledger: DataFrame) -> DataFrame:
    """Shards with at least one finished attempt."""
    return ledger.where(F.col("done")).select("archive", "shard").distinct()


def pending_shards(members: DataFrame, ledger: DataFrame, limit: int = 0) -> DataFrame:
    """Unfinished shards of each archive in archive order; with ``limit`` > 0 only the first ones."""
    pending = distinct_shards(members).join(done_shards(ledger), ["archive", "shard"], "left_anti")
    w = Window.partitionBy("archive").orderBy("ordinal", "shard")
    ranked = pending.withColumn("rank", F.row_number().over(w).cast("int"))
    if limit > 0:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select("archive", "shard", "ordinal", "size_bytes", "rank")


def ingest_progress(members: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per archive: shards done and left, seconds spent on listed shards, and completeness."""
    shards = distinct_shards(members).select("archive", "shard")
    per_shard = (ledger.groupBy("archive", "shard")
                 .agg(F.max(F.col("done").cast("int")).alias("_done"), F.sum("run_time").alias("_time")))
    joined = shards.join(per_shard, ["archive", "shard"], "left")
    return (joined.groupBy("archive")
            .agg(F.count_if(F.col("_done") == 1).alias("n_done"),
                 F.count_if(F.coalesce(F.col("_done"), F.lit(0)) == 0).alias("n_left"),
                 F.coalesce(F.sum("_time"), F.lit(0.0)).alias("run_time"))
            .withColumn("complete", F.col("n_left") == 0))


def ledger_state(ledger: DataFrame) -> DataFrame:
    """Current state of every shard named in the append-only ledger.

    run_time comes from the latest finished attempt, or from the latest attempt when none
    finished; among equal batches the largest known run_time wins.
    """
    latest = F.max(F.struct(F.col("done"), F.col("batch_id"), F.col("run_time")))
    return (ledger.groupBy("archive", "shard")
            .agg(F.bool_or("done").alias("done"), F.count(F.lit(1)).alias("attempts"),
                 F.max("batch_id").alias("last_batch"), latest.alias("_l"))
            .select("archive", "shard", "done", "attempts", "last_batch",
                    F.col("_l.run_time").alias("run_time")))


def check_manifest(lines: DataFrame, members: DataFrame, ledger: DataFrame) -> DataFrame:
    """Disagreements between listings, stored lines and the ledger, one row per problem."""
    listed = members.select("archive", F.col("member").alias("shard")).distinct()
    stored = lines.groupBy("archive", "shard").agg(F.count(F.lit(1)).alias("n"))
    unlisted = (stored.join(listed, ["archive", "shard"], "left_anti")
                .select("archive", "shard", F.lit("unlisted").alias("kind"), "n"))
    empty = (listed.where(F.col("shard").contains(NDJSON))
             .join(stored.select("archive", "shard"), ["archive", "shard"], "left_anti")
             .select("archive", "shard", F.lit("empty").alias("kind"), F.lit(0).cast("bigint").alias("n")))
    repeated = (members.groupBy("archive", F.col("member").alias("shard"))
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .select("archive", "shard", F.lit("repeated").alias("kind"), "n"))
    unknown = (ledger.join(listed, ["archive", "shard"], "left_anti")
               .groupBy("archive", "shard").agg(F.count(F.lit(1)).alias("n"))
               .select("archive", "shard", F.lit("ledger_unknown").alias("kind"), "n"))
    return unlisted.unionByName(empty).unionByName(repeated).unionByName(unknown)


def sample_shards(lines: DataFrame, members: DataFrame, n_shards: int = 2, n_lines: int = 1000) -> DataFrame:
    """Debug sample: lines numbered below ``n_lines`` of the first ``n_shards`` shards per archive."""
    w = Window.partitionBy("archive").orderBy("ordinal", "shard")
    first = (distinct_shards(members).withColumn("_r", F.row_number().over(w))
             .where(F.col("_r") <= n_shards).select("archive", "shard"))
    # ``first`` holds at most n_shards rows per archive, so broadcasting it is bounded.
    return (lines.where(F.col("line_no") < n_lines)
            .join(F.broadcast(first), ["archive", "shard"], "left_semi")
            .select("archive", "shard", "line_no", "raw"))


# -- DuckDB statements of the same results, used as test oracles ------------------------------
LIST_SHARDS_SQL = """
SELECT archive, member AS shard, ordinal, size_bytes,
       ordinal = min(ordinal) OVER (PARTITION BY archive, member) AS first
FROM archive_members WHERE contains(member, '.ndjson')"""

_SHARDS_CTE = """
shards AS (SELECT archive, member AS shard, min(ordinal) AS ordinal,
                  arg_min(size_bytes, ordinal) AS size_bytes
           FROM archive_members WHERE contains(member, '.ndjson') GROUP BY 1, 2),
finished AS (SELECT DISTINCT archive, shard FROM ingest_ledger WHERE done)"""

PENDING_SHARDS_SQL = f"""
WITH {_SHARDS_CTE}
SELECT archive, shard, ordinal, size_bytes,
       CAST(row_number() OVER (PARTITION BY archive ORDER BY ordinal, shard) AS INTEGER) AS rank
FROM shards ANTI JOIN finished USING (archive, shard)"""

INGEST_PROGRESS_SQL = f"""
WITH {_SHARDS_CTE},
per_shard AS (SELECT archive, shard, bool_or(done) AS d, sum(run_time) AS t
              FROM ingest_ledger GROUP BY 1, 2),
joined AS (SELECT s.archive, coalesce(p.d, false) AS d, p.t FROM shards AS s
           LEFT JOIN per_shard AS p USING (archive, shard))
SELECT archive, count(*) FILTER (WHERE d) AS n_done, count(*) FILTER (WHERE NOT d) AS n_left,
       coalesce(sum(t), 0.0) AS run_time, count(*) FILTER (WHERE NOT d) = 0 AS complete
FROM joined GROUP BY 1"""

LEDGER_STATE_SQL = """
SELECT archive, shard, bool_or(done) AS done, count(*) AS attempts, max(batch_id) AS last_batch,
       (list(run_time ORDER BY done DESC, batch_id DESC, run_time DESC NULLS LAST))[1] AS run_time
FROM ingest_ledger GROUP BY 1, 2"""

CHECK_DUMP_MANIFEST_SQL = """
WITH listed AS (SELECT DISTINCT archive, member AS shard FROM archive_members),
stored AS (SELECT archive, shard, count(*) AS n FROM dump_lines GROUP BY 1, 2)
SELECT archive, shard, 'unlisted' AS kind, n FROM stored ANTI JOIN listed USING (archive, shard)
UNION ALL
SELECT archive, shard, 'empty', CAST(0 AS BIGINT) FROM listed
WHERE contains(shard, '.ndjson') AND NOT EXISTS (
  SELECT 1 FROM stored AS s WHERE s.archive = listed.archive AND s.shard = listed.shard)
UNION ALL
SELECT archive, member, 'repeated', count(*) FROM archive_members GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT archive, shard, 'ledger_unknown', count(*) FROM ingest_ledger
ANTI JOIN listed USING (archive, shard) GROUP BY 1, 2"""

SAMPLE_SHARDS_SQL = f"""
WITH {_SHARDS_CTE},
picked AS (SELECT archive, shard FROM (
  SELECT *, row_number() OVER (PARTITION BY archive ORDER BY ordinal, shard) AS r FROM shards) AS s
  WHERE r <= 2)
SELECT archive, shard, line_no, raw FROM dump_lines SEMI JOIN picked USING (archive, shard)
WHERE line_no < 1000"""


def _ingest_pending_sql() -> str:
    from lexispark.operators.records import RECORDS_CTE
    return f"""
WITH {RECORDS_CTE}, {_SHARDS_CTE.strip()},
pending AS (SELECT archive, shard FROM shards ANTI JOIN finished USING (archive, shard))
SELECT r.* FROM records AS r SEMI JOIN pending USING (archive, shard)"""


INGEST_PENDING_RECORDS_SQL = _ingest_pending_sql()
