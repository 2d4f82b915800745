"""Dump lines: the table form of NDJSON members inside dump archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.operators.ledger import NDJSON


def read_dump(lines: DataFrame) -> DataFrame:
    """Every stored line of every NDJSON member, unchanged, with its length in code points.

    Repeated rows (a member stored twice) stay repeated; members missing from the listing
    still count.
    """
    return (lines.where(F.col("shard").contains(NDJSON))
            .select("archive", "shard", "line_no", "raw", F.char_length("raw").cast("bigint").alias("n_chars")))
