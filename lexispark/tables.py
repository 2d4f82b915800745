"""Named input tables of a dictionary build, stored as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DUMP_LINES = "dump_lines"
DUMP_ARCHIVES = "dump_archives"
ARCHIVE_MEMBERS = "archive_members"
INGEST_LEDGER = "ingest_ledger"
LOOKUP_REQUESTS = "lookup_requests"
PRUNE_RULES = "prune_rules"
COLLAPSE_RULES = "collapse_rules"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the build from ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream a table from, be it one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(root, name), "*.parquet") if status.isDirectory() else (root, f"{name}.parquet")
