"""Reader look-ups against the finished dictionary: answers, hit rates, trends, misses."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.functions.text import strip_ws, ws_sql
from lexispark.operators.skew import skew_join


def request_lang(lang="lang"):
    """A request's language: trimmed of white space and lower-cased."""
    return F.lower(strip_ws(lang))


def dictionary_keys(entries: DataFrame) -> DataFrame:
    """Lookup keys (lang, word, identifier, name) of dictionary entries."""
    return entries.select("lang", F.col("name").alias("word"), "identifier", "name")


def dictionary_lookup(requests: DataFrame, entries: DataFrame, share: float = 0.001) -> DataFrame:
    """Entries whose headword equals the requested word exactly, in the requested language.

    A request without a match (or without a word) gives one row with NULL identifier and
    name. A tenth of requests may ask for one word, so words holding ``share`` of the
    requests join by broadcast and the rest by shuffle (``skew_join``).
    """
    req = requests.select("request_id", request_lang("lang").alias("lang"), "word")
    return (skew_join(req, dictionary_keys(entries), ["lang", "word"], "left", share)
            .select("request_id", "identifier", "name"))


def request_hits(requests: DataFrame, entries: DataFrame, share: float = 0.001) -> DataFrame:
    """Every request with its day, language and whether any entry answers it."""
    keys = dictionary_keys(entries).select("lang", "word").distinct().withColumn("_hit", F.lit(True))
    req = requests.select("request_id", "requested_at", request_lang("lang").alias("lang"), "word")
    return (skew_join(req, keys, ["lang", "word"], "left", share)
            .select("request_id", F.to_date("requested_at").alias("day"), "lang", "word",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("hit")))


def hit_rate_daily(hits: DataFrame) -> DataFrame:
    """Daily share of requests the dictionary answers, per language."""
    return (hits.groupBy("day", "lang")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count("word").alias("n_words"),
                 F.count_if("hit").alias("n_hits"))
            .withColumn("hit_rate", F.col("n_hits") / F.col("n_requests")))


def trending_lookups(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested words per UTC day and language."""
    counts = (requests.where(F.col("word").isNotNull())
              .groupBy(F.to_date("requested_at").alias("day"), request_lang("lang").alias("lang"), "word")
              .agg(F.count(F.lit(1)).alias("n_requests")))
    w = Window.partitionBy("day", "lang").orderBy(F.desc("n_requests"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("day", "lang", F.col("rank").cast("int").alias("rank"), "word", "n_requests"))


def missed_lookups_top(hits: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` (lang, word) pairs asked most often that no entry answers."""
    counts = (hits.where(~F.col("hit") & F.col("word").isNotNull())
              .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n_requests")))
    w = Window.orderBy(F.desc("n_requests"), F.asc("lang"), F.asc("word"))
    top = counts.orderBy(F.desc("n_requests"), F.asc("lang"), F.asc("word")).limit(n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "lang", "word", "n_requests")


# -- heavy hitters ---------------------------------------------------------------------------
SUMMARY = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType()),
                        T.StructField("rows", T.LongType())])


def _misra_gries(counters: int):
    """Per-task frequent-items summary with at most ``counters`` words.

    Each batch's exact counts are merged into the summary; when it outgrows the bound, the
    (counters+1)-th largest count is subtracted from all and non-positive ones dropped. Every
    estimate undercounts by at most rows / (counters + 1), and summaries add up across tasks.
    """
    def run(batches):
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            words = batch.column("word").to_pandas()
            rows += len(words)
            summary = summary.add(words.value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = np.partition(summary.to_numpy(), len(summary) - counters - 1)[len(summary) - counters - 1]
                summary = summary[summary > cut] - cut
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(summary.index) + [None], type=pa.string()),
             pa.array(list(summary.to_numpy()) + [0], type=pa.int64()),
             pa.array([0] * len(summary) + [rows], type=pa.int64())],
            names=["word", "n", "rows"])
    return run


def approx_frequent_words(requests: DataFrame, counters: int = 4000, share: float = 0.0075) -> DataFrame:
    """Words asked at least about ``share`` of the time, estimated from mergeable summaries.

    With 4000 counters the total undercount is at most n/4001 (0.025 % of n), so words with at
    least 1 % of requests always appear and words under 0.5 % never do. No exact per-word
    count is computed; the shuffle carries at most ``counters`` rows per task.
    """
    words = requests.where(F.col("word").isNotNull()).select("word")
    summaries = words.mapInArrow(_misra_gries(counters), SUMMARY)
    summaries = summaries.persist()
    total = summaries.agg(F.sum("rows")).first()[0] or 0
    merged = summaries.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("est_count"))
    return (merged.where(F.col("est_count") >= F.lit(total * share))
            .select("word", F.col("est_count").cast("bigint").alias("est_count")))


# -- DuckDB statements of the same results, used as test oracles ------------------------------
_WS = ws_sql()


def _lookup_cte() -> str:
    from lexispark.operators.revisions import LATEST_CTE
    return f"""{LATEST_CTE},
entries AS (SELECT lang, name, identifier FROM latest WHERE project = 'wiktionary'),
req AS (SELECT request_id, requested_at, CAST(timezone('UTC', requested_at) AS DATE) AS day,
               lower(trim(lang, {_WS})) AS lang, word FROM lookup_requests),
hits AS (SELECT req.*, EXISTS (SELECT 1 FROM entries AS e WHERE e.lang = req.lang AND e.name = req.word)
                AS hit FROM req)"""


LOOKUP_CTE = _lookup_cte()

DICTIONARY_LOOKUP_SQL = f"""
WITH {LOOKUP_CTE}
SELECT request_id, e.identifier, e.name FROM req
LEFT JOIN entries AS e ON req.lang = e.lang AND req.word = e.name"""

LOOKUP_HIT_RATE_DAILY_SQL = f"""
WITH {LOOKUP_CTE}
SELECT day, lang, count(*) AS n_requests, count(word) AS n_words, count(*) FILTER (WHERE hit) AS n_hits,
       count(*) FILTER (WHERE hit) / count(*) AS hit_rate
FROM hits GROUP BY 1, 2"""

TRENDING_LOOKUPS_SQL = f"""
WITH req AS (SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day,
                    lower(trim(lang, {_WS})) AS lang, word FROM lookup_requests WHERE word IS NOT NULL),
counts AS (SELECT day, lang, word, count(*) AS n_requests FROM req GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day, lang ORDER BY n_requests DESC, word) AS r
           FROM counts)
SELECT day, lang, CAST(r AS INTEGER) AS rank, word, n_requests FROM ranked WHERE r <= 10"""

MISSED_LOOKUPS_TOP_SQL = f"""
WITH {LOOKUP_CTE},
counts AS (SELECT lang, word, count(*) AS n_requests FROM hits WHERE NOT hit AND word IS NOT NULL
           GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (ORDER BY n_requests DESC, lang, word) AS r FROM counts)
SELECT CAST(r AS INTEGER) AS rank, lang, word, n_requests FROM ranked WHERE r <= 100"""

LOOKUP_COUNTS_HOURLY_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS hour,
       lower(trim(lang, {_WS})) AS lang, count(*) AS n_requests, count(DISTINCT word) AS n_words
FROM lookup_requests GROUP BY 1, 2"""
