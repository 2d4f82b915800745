"""Join helpers for small dimension tables and hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000
# Tasks that share a hot key whose matching rows are too many to broadcast.
SALTS = 64


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; larger sides join by shuffle."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _all_not_null(on: Sequence[str]):
    cond = F.col(on[0]).isNotNull()
    for c in on[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def hot_keys(df: DataFrame, on: Sequence[str], share: float = 0.001) -> DataFrame:
    """Keys that hold at least ``share`` of the rows of ``df``; NULL keys are never hot.

    At most 1/share keys can pass, so the result has a proven size bound. The per-key counts
    fold map-side before their shuffle, so the count itself is not skewed.
    """
    counts = df.where(_all_not_null(on)).groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    return counts.where(F.col("_n") >= F.lit(max(1.0, share * total))).select(*on)


def skew_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left",
              share: float = 0.001) -> DataFrame:
    """Equi-join where a few keys may hold a large share of ``big``'s rows.

    Keys holding at least ``share`` of ``big`` (at most 1/share of them) are split off: their
    rows of ``big`` join ``small``'s matching rows by broadcast, when a count proves those
    small, so a hot key is spread over every map task; else they are dealt over SALTS tasks, each
    of which gets a copy of the matching rows. All other rows join by an ordinary shuffle, and
    nothing is replicated for them. ``how`` must keep every ``big`` row at most
    once per match ('inner', 'left', 'left_outer', 'left_semi', 'left_anti').
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"skew_join does not support how={how!r}")
    on = list(on)
    hot = F.broadcast(hot_keys(big, on, share))
    big_hot = big.join(hot, on, "left_semi")
    big_cold = big.join(hot, on, "left_anti")
    small_hot = small.join(hot, on, "left_semi")
    if small_hot.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
        joined = big_hot.join(F.broadcast(small_hot), on, how)
    else:
        salted = big_hot.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(SALTS)).cast("int"))
        copies = small_hot.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = salted.join(copies, [*on, "_salt"], how).drop("_salt")
    return joined.unionByName(big_cold.join(small, on, how))
