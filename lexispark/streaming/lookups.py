"""Hourly look-up counts maintained by a streaming aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.operators.lookups import request_lang


def hourly_word_counts(stream: DataFrame) -> DataFrame:
    """Requests per UTC hour, language and word (NULL words included).

    This is the streaming state: one small row per distinct word of an hour, hashed over the
    shuffle partitions, so neither a busy hour nor a hot word becomes one task's group.
    """
    return (stream.groupBy(F.date_trunc("hour", "requested_at").alias("hour"),
                           request_lang("lang").alias("lang"), F.col("word"))
            .agg(F.count(F.lit(1)).alias("n")))


def hourly_counts(word_counts: DataFrame) -> DataFrame:
    """Per hour and language: requests, and distinct non-NULL words."""
    return (word_counts.groupBy("hour", "lang")
            .agg(F.sum("n").cast("bigint").alias("n_requests"), F.count("word").alias("n_words")))


def lookup_counts_hourly(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_trigger: int | None = 1, max_batches: int | None = None,
                         file_glob: str = "*.parquet") -> None:
    """Count look-ups per hour and language as request files arrive.

    The aggregation state (requests per hour, language and word) lives in the checkpoint, so
    a restarted query resumes without counting a row twice. No watermark: late requests of
    any age still count, so state keeps every distinct word of every hour, which exact
    distinct counts need. Every trigger folds the state into the hourly table with a
    partially aggregated group-by and rewrites that small table. A trigger takes at most
    ``files_per_trigger`` files, or with None all that have arrived, so a backlog costs one rewrite.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source).schema
    limit = {} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}
    stream = (spark.readStream.schema(schema).options(**limit)
              .option("pathGlobFilter", file_glob).parquet(source))
    done = {"n": 0}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_counts(batch).write.mode("overwrite").parquet(table)
        done["n"] += 1

    query = (hourly_word_counts(stream).writeStream.outputMode("complete").foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and done["n"] < max_batches:
            query.awaitTermination(0.2)
        query.stop()
