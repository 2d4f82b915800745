"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
import time

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["dump_lines", "archive_members", "ingest_ledger", "lookup_requests", "prune_rules",
          "collapse_rules"]


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR, such as 'sf0.01' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from lexispark.session import build_session

    spark = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8",
                                         "spark.driver.memory": "8g"})
    spark.sparkContext.setLogLevel("ERROR")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lexispark-test-ckpt-"))
    yield spark
    spark.stop()


def duck(folder: str):
    """A DuckDB connection with the input tables of ``folder`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=repr)
