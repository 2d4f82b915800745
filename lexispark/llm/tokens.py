"""Exact token ids at the speed of a look-up, and token files that Spark can read in parallel.

Byte-level tokenizers split a text before they merge bytes, and never merge across a split. So the
ids of a text are those of its pieces in order, and each different piece needs encoding only once.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexispark.llm.common import pieces

# The split of byte-level BPE vocabularies: contractions, letters, digits, signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Any white space but spaces and line breaks, and the mark that separates pieces below.
OTHER_SPACE = re.compile(r"[^\S \n]|\0")
# Pieces that one worker remembers, about 130 MB. The first ones seen are the frequent ones.
REMEMBERED = 500_000
# The letters that byte-level vocabularies write for the 256 bytes: printable ones for themselves,
# the others, in order, from code point 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: b if b in PRINTABLE else 256 + b - sum(p < b for p in PRINTABLE) for b in range(256)}
SPACE_LETTER = chr(BYTE_LETTERS[ord(" ")])


def load_tokenizer(path: str) -> str:
    """The tokenizer file as text, to be handed to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@functools.lru_cache(maxsize=1)
def worker_encoder(tokenizer: str, end_id: int) -> Encoder:
    """The encoder of this worker process, which keeps what it learned from one task to the next."""
    return Encoder(tokenizer, end_id)


class Pieces(dict[str, bytes]):
    """The ids of pieces that a tokenizer encodes independently; a new piece is encoded when asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        """Words of letters go straight to the merge model; others are cut into parts, looked up one by one."""
        word, joined = piece[1:] if piece[0] == " " else piece, False
        if word.isalpha():
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            found = self.merge(SPACE_LETTER + letters if word is not piece else letters)
            ids = array("I", [token.id for token in found]).tobytes()
        elif piece[-1] in ".," and word[:-1].isalpha():
            ids, joined = self[piece[:-1]] + self[piece[-1]], True
        elif len(parts := SPLIT.findall(piece)) > 1:
            ids, joined = b"".join(map(self.__getitem__, parts)), True
        else:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        # Joined pieces are cheap to make again, so they leave half of the room to single ones.
        if len(self) < (REMEMBERED // 2 if joined else REMEMBERED):
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts to the bytes of their ids (little-endian, unsigned, 32 bits each)."""

    def __init__(self, tokenizer: str, end_id: int | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        loaded = Tokenizer.from_str(tokenizer)
        loaded.encode_special_tokens = True
        self.end = b"" if end_id is None else np.uint32(end_id).astype("<u4").tobytes()
        self.known = Pieces(loaded)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Null texts count as empty."""
        known = self.known.__getitem__
        return [b"".join(map(known, self._cut(text))) + self.end if text else self.end for text in texts]

    @staticmethod
    def _cut(text: str) -> list[str]:
        """Parts that the tokenizer encodes independently; a word keeps the space before it.

        Single spaces and line breaks between words are cut quickly, other white space takes SPLIT.
        """
        if (text[0].isspace() or text[-1].isspace() or "  " in text or " \n" in text or "\n " in text or "\n\n" in text
                or not text.replace("\n", "").isprintable() and OTHER_SPACE.search(text)):
            return SPLIT.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def _ids(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, end_id)
        for batch in batches:
            for part in pieces(batch, "text"):
                ids = encoder.encode(part["text"].to_pylist())
                size = np.array([len(x) // 4 for x in ids], np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()),
                                                 pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(size), lists], ["doc_id", "n_tokens", "ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens int, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every document's token ids, then ``end_id``, as ORC files in ascending id order.

    Columns: doc_id, n_tokens, ids. ORC run-length encodes the integers; each stripe is a unit of
    parallel reading, and row indexes and Bloom filters on doc_id let a reader of some documents
    skip stripes and row groups by metadata. A null text has only the end id; rows without id come
    first; repeated rows are written each. ``path`` must not exist.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(id_col, text_col).repartitionByRange(n, id_col).sortWithinPartitions(id_col)
    (_ids(ordered, tokenizer, end_id, id_col, text_col).write.option("compression", "zstd")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.row.index.stride", "1000").option("orc.stripe.size", str(32 << 20)).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, n_tokens, ids. Filters on doc_id prune stripes."""
    return spark.read.schema("doc_id long, n_tokens int, ids array<int>").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the token stream that the files form together.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32. Starts are
    running sums within each file plus the totals of the files before it, so no task sees more
    than one file's rows, and the totals come from the narrow columns alone.
    """
    tokens = read_token_files(spark, path).withColumn("file", F.col("_metadata.file_path"))
    totals = tokens.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(
        Window.unboundedPreceding, -1))
    totals = totals.select("file", F.coalesce(before, F.lit(0)).alias("before"))

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch["ids"].values.to_numpy().astype("<i4", copy=False), batch["ids"].offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_tokens"], batch["file"], pa.array(crc, pa.int64())],
                                             ["doc_id", "n_tokens", "file", "ids_crc32"])

    rows = tokens.select("doc_id", "n_tokens", "file", "ids").mapInArrow(
        checksum, "doc_id long, n_tokens int, file string, ids_crc32 long")
    earlier = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(totals, "file").select(
        "doc_id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("start"),
        F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")
