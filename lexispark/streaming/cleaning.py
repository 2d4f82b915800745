"""Resumable cleaning, in batches that the progress ledger commits.

A batch's cleaned rows go to a folder of their own, and only then does one append to the ledger name
the batch and its shards as done. Readers see the batches that the ledger names. So a stop at any
point loses no row and delivers none twice: what an unfinished batch wrote is never read, and its
shards are still pending.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexispark.operators.skew import broadcast_if_small
from lexispark.sources.tables import path_exists
from lexispark.streaming.ingest import LEDGER_SCHEMA, read_ledger

BATCH_BYTES = 64 << 30
BATCH_SHARDS = 500


def next_batch(pending: DataFrame, batch_bytes: int) -> list[tuple[str, str]]:
    """The first pending shards (archive, shard) of about ``batch_bytes`` together, at least one and at
    most BATCH_SHARDS. ``pending`` has one small row per shard, with its place and size_bytes."""
    order = Window.orderBy("rank", "archive", "shard")
    before = F.coalesce(F.sum("size_bytes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ordered = pending.select("archive", "shard", F.row_number().over(order).alias("n"), before.alias("before"))
    return [(r.archive, r.shard) for r in ordered.where(
        (F.col("n") == 1) | (F.col("before") < batch_bytes)).orderBy("n").limit(BATCH_SHARDS).collect()]


def own_ledger(spark: SparkSession, work: str) -> DataFrame:
    """The batches that cleaning under ``work`` has finished."""
    path = f"{work}/ledger"
    return read_ledger(spark, path) if path_exists(spark, path) else spark.createDataFrame([], LEDGER_SCHEMA)


def clean_in_batches(spark: SparkSession, work: str, pending: Callable[[DataFrame], DataFrame],
                     clean: Callable[[list[tuple[str, str]]], DataFrame], folders: Sequence[str] = ("status",),
                     batch_bytes: int = BATCH_BYTES, max_batches: int | None = None) -> bool:
    """Clean all pending shards under the folder ``work``; True when none is left.

    ``pending`` gives the shards that are open after the batches in a ledger, ``clean`` the cleaned
    rows of the chosen ones, which are written by the columns ``folders``. A later run with the same
    ``work`` goes on where this one ends. ``max_batches`` ends the run early.
    """
    runs = 0
    while chosen := next_batch(pending(own_ledger(spark, work)), batch_bytes):
        if runs == max_batches:
            return False
        batch = (own_ledger(spark, work).agg(F.max("batch_id")).first()[0] or 0) + 1
        while path_exists(spark, f"{work}/cleaned/batch={batch}"):
            batch += 1  # left by a stopped run
        started = time.time()
        clean(chosen).hint("rebalance", *folders).write.partitionBy(*folders).parquet(f"{work}/cleaned/batch={batch}")
        seconds = (time.time() - started) / len(chosen)
        done = spark.createDataFrame([(a, s, True, seconds, batch) for a, s in chosen], LEDGER_SCHEMA)
        # One file, so that the batch counts whole or not at all.
        done.coalesce(1).write.mode("append").parquet(f"{work}/ledger")
        runs += 1
    return True


def cleaned_rows(spark: SparkSession, work: str, schema: str) -> DataFrame:
    """The rows of all finished batches under ``work``, with the columns of ``schema``."""
    if not path_exists(spark, f"{work}/cleaned"):
        return spark.createDataFrame([], schema)
    finished = broadcast_if_small(own_ledger(spark, work).select(F.col("batch_id").alias("batch")).distinct())
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(f"{work}/cleaned")
    return rows.join(finished, "batch", "left_semi").drop("batch")
