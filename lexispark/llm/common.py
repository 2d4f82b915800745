"""Helpers shared by the corpus operators: stored intermediates, hot-key joins, text buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.session import shuffles_freed, stored, work_dir

# A run of ASCII white space, and a word between such runs. bytes.split() cuts the same words.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Keys holding this share of all rows are spread over SALTS joins keys; at most 1/HOT_SHARE exist.
HOT_SHARE = 0.002
SALTS = 64


def attach(rows: DataFrame, table: DataFrame, key: str, weight: str, spread_by: str) -> DataFrame:
    """Left-join ``table``, unique on ``key``, to ``rows`` when a few keys hold many rows.

    ``weight`` is the table's column with the number of rows of each key. A hot key's table row
    is copied to ``SALTS`` salts and its rows are dealt over them by the hash of ``spread_by``.
    Only the list of hot keys, at most 1/HOT_SHARE long, is broadcast.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    is_hot = F.col(weight) >= F.lit(max(SALTS, HOT_SHARE * total))
    hot = F.broadcast(table.where(is_hot).select(key, F.lit(True).alias("_hot")))
    dealt = rows.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
        .otherwise(0)).drop("_hot")
    copies = table.withColumn("_salt", F.explode(
        F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(copies, [key, "_salt"], "left").drop("_salt")


def blocks(docs: DataFrame, key: Column, per_partition: int = 4) -> tuple[DataFrame, int]:
    """Deal ``docs`` over blocks by the hash of ``key``; a block is what one task call handles.

    Their number follows the session's shuffle partitions, which are sized to the data. All
    uses of the returned frame within one query share its single shuffle.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64(key), F.lit(n * per_partition)).cast("int")
    return docs.withColumn("block", block).repartition(n, "block"), n * per_partition


def blocks_by_size(docs: DataFrame, key: Column, text: str, block_bytes: int = 4 << 20) -> tuple[DataFrame, int]:
    """Deal ``docs`` over blocks of about ``block_bytes`` bytes of ``text`` by the hash of ``key``.

    A block needs the same memory at every size of the corpus and of the session's partitions.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.withColumn("block", F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")).repartition(n, "block"), n_blocks


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, made longer until no column of ``docs`` has that name."""
    taken = {c.lower() for c in docs.columns}
    while wanted in taken:
        wanted += "_"
    return wanted


@contextmanager
def bucket_table(spark: SparkSession, key: str, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A new table in the shared folder, bucketed by ``key``. Yields a function that adds rows to it
    and returns the whole table.

    Groupings by ``key`` read the buckets in place instead of shuffling the rows. The catalog holds
    the table only inside the context; its files stay.
    """
    path = work_dir(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add(df: DataFrame) -> DataFrame:
        with shuffles_freed(spark):
            (df.write.mode("append").bucketBy(n, key).option("path", path).option("compression", "zstd")
             .saveAsTable(table))
        return spark.table(table)

    try:
        yield add
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def bucketed(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write ``df`` as a table bucketed by ``key``, and read it back."""
    with bucket_table(df.sparkSession, key, name) as add:
        return add(df)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each row starts (one more at
    the end). Nulls are empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch | pa.Table, column: str, limit: int = 4 << 20):
    """Cut ``batch`` into runs of whole rows of about ``limit`` text bytes, to bound memory."""
    _, at = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def mix64(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
STEP = np.uint64(0xD6E8FEB86659FD93)


def powers(n: int) -> np.ndarray:
    """STEP to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def runs(raw: np.ndarray, at: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of bytes marked ``inside``, cut at row borders: first byte, end, 64-bit hash, row."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64), starts
    size = ends - starts
    begin = np.cumsum(size) - size
    place = np.arange(size.sum(), dtype=np.int32) - np.repeat(begin.astype(np.int32), size)
    codes = BYTE_CODES[raw[inside]] * powers(int(size.max()))[place]
    hashes = mix64(np.add.reduceat(codes, begin) + size.astype(np.uint64))
    return starts, ends, hashes, np.searchsorted(at, starts, "right") - 1


def in_words(raw: np.ndarray) -> np.ndarray:
    """Marks the bytes that are not ASCII white space."""
    return ~((raw == 32) | ((raw >= 9) & (raw <= 13)))


def windows(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive items within one row, and the index of each one's first item."""
    count = max(len(hashes) - n + 1, 0)
    h = np.zeros(count, np.uint64)
    for i in range(n):
        h = h * STEP + hashes[i:i + count]
    whole = np.flatnonzero(rows[:count] == rows[n - 1:n - 1 + count])
    return mix64(h[whole]), whole


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 10_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts and labels of at most ``max_rows`` labelled documents, to fit a classifier on.

    Returns text and label (0 or 1). The ids with the smallest hash are taken, so the choice does
    not depend on row order; their bounded list is broadcast, and no text is shuffled. Equal texts
    with the same label count once. Null labels are left out.
    """
    chosen = labels.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label")).where(
        "label IN (0, 1)").orderBy(F.xxhash64("_id"), "_id", "label").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(chosen), "_id").select("text", "label").distinct(), "labelled-sample")
