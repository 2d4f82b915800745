"""Resumable ingestion of unfinished shards, driven by the progress ledger.

Each batch takes the next pending shards in archive order, writes their valid records into
the output table with dynamic partition overwrite on (archive, shard), writes their invalid
lines to quarantine the same way, and only then appends the shards to the ledger. A stop at
any point repeats at most the unfinished batch, whose folders are overwritten, so no record
is delivered twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.operators.ledger import pending_shards
from lexispark.operators.records import RECORD_COLUMNS, decode_lines
from lexispark.sources.tables import path_exists

LEDGER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("shard", T.StringType()),
    T.StructField("done", T.BooleanType()), T.StructField("run_time", T.DoubleType()),
    T.StructField("batch_id", T.LongType())])


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def ingest_pending(spark: SparkSession, lines: DataFrame, members: DataFrame, ledger: DataFrame,
                   ledger_path: str, output: str, quarantine: str, shards_per_batch: int = 4,
                   max_batches: int | None = None) -> int:
    """Ingest pending shards batch by batch; returns the number of batches run.

    ``ledger`` seeds the job's own ledger at ``ledger_path`` on the first run; later runs
    resume from that ledger. ``max_batches`` stops early, as an interrupted run would.
    """
    if not path_exists(spark, ledger_path):
        ledger.select(*[f.name for f in LEDGER_SCHEMA]).write.mode("overwrite").parquet(ledger_path)
    runs = 0
    while max_batches is None or runs < max_batches:
        current = read_ledger(spark, ledger_path)
        batch = pending_shards(members, current, limit=0)
        # The pending list has one row per unfinished shard: small enough to rank globally.
        w_rank = F.row_number().over(Window.orderBy("rank", "archive"))
        chosen = [(r.archive, r.shard) for r in
                  batch.withColumn("_g", w_rank).where(F.col("_g") <= shards_per_batch).collect()]
        if not chosen:
            break
        batch_id = (current.agg(F.max("batch_id")).first()[0] or 0) + 1
        started = time.time()
        picked = spark.createDataFrame(chosen, "archive string, shard string")
        # Literal name lists (at most shards_per_batch each) reach the Parquet scan, so row
        # groups of other shards are skipped; the semi join keeps exactly the chosen pairs.
        candidates = lines.where(F.col("archive").isin(sorted({a for a, _ in chosen}))
                                 & F.col("shard").isin(sorted({s for _, s in chosen})))
        decoded = decode_lines(candidates.join(F.broadcast(picked), ["archive", "shard"], "left_semi")).persist()
        (decoded.where(F.col("error").isNull()).select(*RECORD_COLUMNS)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("archive", "shard").parquet(output))
        (decoded.where(F.col("error").isNotNull()).select("archive", "shard", "line_no", "raw", "error")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("archive", "shard").parquet(quarantine))
        decoded.unpersist()
        elapsed = time.time() - started
        rows = [(a, s, True, elapsed / len(chosen), batch_id) for a, s in chosen]
        spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
        runs += 1
    return runs


def read_ingested(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The ingested records, in parse_articles column order."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output).select(*RECORD_COLUMNS)
