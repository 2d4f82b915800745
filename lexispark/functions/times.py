"""Strict ISO-8601 instants as written in dumps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS, optional fraction, then 'Z' or a +HH:MM / -HH:MM offset; nothing around.
ISO_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_instant(text: Column | str) -> Column:
    """The instant a date_modified text names, or NULL when it is malformed or impossible.

    Offsets are applied; digits beyond microseconds are truncated by the cast.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp"))
