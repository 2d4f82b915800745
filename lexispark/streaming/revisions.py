"""Keep the newest revision of every article up to date while dump lines arrive.

Structured Streaming reads dump line files; every micro-batch is decoded, its invalid lines
are written to quarantine and its valid records are upserted into the bucketed entry table
(``upsert_entries``). The upsert keeps the newest revision, so late or replayed lines never
replace a newer one, and replaying a batch after a restart changes nothing. No watermark is
used: a revision of any age may be an article's only one. The stream itself is stateless;
its checkpoint holds only the file offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.operators.records import decode_lines, write_quarantine
from lexispark.sources.tables import DEFAULT_BUCKETS, upsert_entries


def stream_latest_revisions(spark: SparkSession, source: str, table: str, quarantine: str,
                            checkpoint: str, files_per_trigger: int | None = 1,
                            n_buckets: int = DEFAULT_BUCKETS, available_now: bool = True,
                            max_batches: int | None = None, file_glob: str = "*.parquet") -> None:
    """Run the stream over the dump line Parquet files under ``source`` until caught up.

    ``source`` is a folder; ``file_glob`` selects its files, which arrive in any order. A micro-batch
    takes at most ``files_per_trigger`` of them, or with None all that have arrived. Each batch
    rewrites the buckets it touches, so a backlog is best taken in one.

    ``max_batches`` stops the query after that many micro-batches (to test restarts).
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source).schema
    limit = {} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}
    stream = (spark.readStream.schema(schema).options(**limit)
              .option("pathGlobFilter", file_glob).parquet(source))
    done = {"n": 0}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The raw line is kept only for quarantine.
        decoded = decode_lines(batch).withColumn("raw", F.when(F.col("error").isNotNull(), F.col("raw"))).persist()
        write_quarantine(decoded.where(F.col("error").isNotNull()), f"{quarantine}/batch_id={batch_id}", mode="overwrite")
        valid = decoded.where(F.col("error").isNull())
        upsert_entries(spark, valid, table, f"{checkpoint}/_staging", n_buckets)
        decoded.unpersist()
        done["n"] += 1

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{checkpoint}/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and done["n"] < max_batches:
            query.awaitTermination(0.2)
        query.stop()
