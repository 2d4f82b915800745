"""Packing tokenised documents into training sequences by best-two-fit."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.common import pieces, stored
from lexispark.llm.tokens import worker_encoder

# Pieces packed together. Each such block leaves at most about one sequence half empty.
PACKED_TOGETHER = 10_000


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every length, 1 to ``room``.

    A bin is filled greedily: the longest piece left, then the longest that still fits. While a
    gap remains, its smallest piece goes back if two unpacked pieces fill the widened gap better.
    """
    count = np.bincount(lengths, minlength=room + 1)
    sizes = np.arange(room + 1)
    fits = np.maximum.accumulate(np.where(count > 0, sizes, 0))  # the longest piece left up to a length
    bins: list[list[int]] = []

    def take(size: int, n: int) -> None:
        count[size] -= n
        if count[size] == 0 or (n < 0 and count[size] == -n):
            fits[:] = np.maximum.accumulate(np.where(count > 0, sizes, 0))

    while fits[room]:
        held, gap = [], room
        while fits[gap]:
            size = int(fits[gap])
            take(size, 1)
            held.append(size)
            gap -= size
        while gap and len(held) > 1:
            small = min(held)
            wide = gap + small
            first = sizes[1:wide]
            pair = np.where(count[first] > 0, first + fits[wide - first], 0)
            # Two pieces of one length need two of them; a lone one pairs with a shorter piece.
            lone = (fits[wide - first] == first) & (count[first] == 1)
            pair[lone] = (first + fits[first - 1])[lone]
            pair[pair == first] = 0
            best = int(pair.argmax()) if len(pair) else 0
            if not len(pair) or pair[best] <= small:
                break
            a = int(first[best])
            b = int(pair[best]) - a
            held.remove(small)
            take(a, 1)
            take(b, 1)
            take(small, -1)
            held += [a, b]
            gap = wide - a - b
        bins.append(held)
    size = np.array([s for held in bins for s in held], np.int64)
    number = np.repeat(np.arange(len(bins)), [len(held) for held in bins])
    offset = np.concatenate([np.cumsum([0, *held[:-1]]) for held in bins]) if bins else size
    result, at = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order, slots = np.argsort(lengths, kind="stable"), np.argsort(size, kind="stable")
    result[order], at[order] = number[slots], offset[slots]
    return result, at


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's ids, with ``end_id`` at the end, into pieces of at most ``room`` ids.

    Only longer documents are cut; then the first piece takes the remainder. Returns doc_id,
    piece, start, length and ids_crc32.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, end_id)
        for batch in batches:
            for part in pieces(batch, "text"):
                out = []
                for row, ids in enumerate(encoder.encode(part["text"].to_pylist())):
                    n = len(ids) // 4
                    ends = range(n % room or room, n + 1, room) if n > room else [n]
                    start = 0
                    for k, end in enumerate(ends):
                        out.append((row, k, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                        start = end
                row, k, start, length, crc = np.array(out, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(k.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, end_id: int, room: int = 1024,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place all documents' token pieces in sequences of at most ``room`` ids.

    Returns the columns of :func:`token_pieces` with sequence_id and offset. Pieces in a sequence
    follow each other without gaps. Pieces are dealt by hash over blocks of about
    PACKED_TOGETHER and packed there, so any number of them packs in parallel. A null or empty
    text is one piece with only the end id; repeated rows are packed each; an empty table gives
    no rows.
    """
    cut = stored(token_pieces(docs, tokenizer, end_id, room, id_col, text_col), "token-pieces")
    n = max(1, math.ceil(cut.count() / PACKED_TOGETHER))
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n)).alias("block")

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        number, offset = best_two_fit(table["length"].to_numpy(), room)
        sequence = table["block"].to_numpy() * (1 << 32) + number
        return table.drop_columns(["block"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema.fields)
    return cut.select("*", block).groupBy("block").applyInArrow(place, schema + ", sequence_id long, offset long")
