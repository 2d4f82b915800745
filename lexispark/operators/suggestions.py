"""Closest headwords for words that the dictionary does not hold, to correct typing errors."""

from __future__ import annotations

from unicodedata import normalize

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MAX_DISTANCE = 2


@F.pandas_udf(StringType())
def folded(text: pd.Series) -> pd.Series:
    """Text without outer white space, in lower case and composed form."""
    return text.map(lambda t: None if t is None else normalize("NFC", t.strip().lower()))


def _piece(length: str, i: str) -> tuple[str, str]:
    """SQL for the start and size of piece ``i`` when ``length`` characters are cut into three."""
    longer = f"(3 - {length} % 3)"
    return (f"({i} * ({length} div 3) + greatest(0, {i} - {longer}))", f"({length} div 3 + if({i} >= {longer}, 1, 0))")


def closest_headwords(words: DataFrame, headwords: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` headwords nearest to each word, at most two edits away.

    ``words`` (lang, word) and ``headwords`` (lang, headword) are compared folded; an edit inserts,
    deletes or replaces one code point. Two edits leave one of three pieces of a headword whole, and
    shift it by two places at most. So words meet headwords by an equi-join on pieces, and only
    those that meet are compared. Returns lang, word, rank, headword and distance.
    """
    start, size = _piece("length", "i")
    heads = headwords.select("lang", "headword", folded("headword").alias("head")).withColumn("length", F.char_length("head"))
    heads = heads.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(2)))).withColumn(
        "piece", F.expr(f"substring(head, {start} + 1, {size})"))
    typed = words.select("lang", "word", folded("word").alias("typed")).withColumn("chars", F.char_length("typed"))
    typed = typed.withColumn("length", F.explode(F.expr(
        f"sequence(greatest(chars - {MAX_DISTANCE}, 0), chars + {MAX_DISTANCE})"))).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.lit(2))))
    places = f"sequence(greatest({start} - {MAX_DISTANCE}, 0), least({start} + {MAX_DISTANCE}, chars - {size}))"
    typed = typed.where(f"greatest({start} - {MAX_DISTANCE}, 0) <= least({start} + {MAX_DISTANCE}, chars - {size})").withColumn(
        "piece", F.explode(F.expr(f"array_distinct(transform({places}, at -> substring(typed, at + 1, {size})))")))
    near = typed.join(heads, ["lang", "length", "i", "piece"]).withColumn(
        "distance", F.levenshtein("typed", "head", MAX_DISTANCE)).where("distance >= 0")
    near = near.groupBy("lang", "word", "headword").agg(F.min("distance").alias("distance"))
    best = Window.partitionBy("lang", "word").orderBy("distance", "headword")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "lang", "word", "rank", "headword", "distance")
