"""Removing passages that repeat anywhere in the corpus, by grouping windows of bytes in two passes.

A passage repeats when ``length`` bytes equal ``length`` bytes that start earlier. The first pass
groups these windows by a digit that the bytes themselves choose: of the 32-byte grams in a window,
the one with the smallest hash. Neighbouring windows share their digit, so a run of them travels as
one row, and windows whose digit occurs once are done. The second pass groups the rest by a 64-bit
hash of all their bytes. Windows with equal hashes count as equal; their bytes are not compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.common import BYTE_CODES, STEP, blocks, mix64, pieces, text_bytes

GRAM = 32
# A digit with more occurrences is split: its windows are dealt out one by one by a hash of all their bytes.
SPLIT_ABOVE = 5_000
# Windows sorted at once by one task; more are sorted in several turns.
SORTED_TOGETHER = 4_000_000
# Low bits of a gram's hash that give way to its position. Longer texts are looked at in parts.
PLACE_BITS = 22
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def grams(raw: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from every position on; the last positions have none."""
    h, width = BYTE_CODES[raw], 1
    while width < GRAM:
        h = h[:-width] * STEP + h[width:] if len(h) > width else h[:0]
        h ^= h >> np.uint64(29)
        width *= 2
    return mix64(h)


def window_codes(gram: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of all ``length`` bytes from each start on, joined from the grams that cover them."""
    h = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - GRAM, GRAM), length - GRAM]:
        h = mix64(h * STEP + gram[starts + offset])
    return h


def smallest_grams(gram: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` consecutive grams, the position of the one with the smallest hash.

    The low bits of a hash are replaced by its position in the part: that tells where the smallest
    one lies, and of equal grams the first counts, so equal windows that overlap have digits of
    their own. Parts overlap, so that no position exceeds its bits and no window is cut.
    """
    low = np.uint64((1 << PLACE_BITS) - 1)
    found = np.empty(max(len(gram) - span + 1, 0), np.int64)
    step = (1 << PLACE_BITS) - span + 1
    for begin in range(0, len(found), step):
        part = gram[begin:begin + step + span - 1]
        least, width = (part & ~low) | np.arange(len(part), dtype=np.uint64), 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if span > width:
            least = np.minimum(least[:-(span - width)], least[span - width:])
        found[begin:begin + step] = (least & low).astype(np.int64) + begin
    return found


def digits(raw: np.ndarray, at: np.ndarray, gram: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one digit: first start, number of windows, digit, row."""
    room = np.maximum(np.diff(at) - length + 1, 0)
    if not room.sum():
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), none
    row = np.repeat(np.arange(len(room)), room)
    starts = np.arange(len(row)) + np.repeat(at[:-1] - (np.cumsum(room) - room), room)
    chosen = smallest_grams(gram, length - GRAM + 1)[starts]
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])]))
    return starts[first], np.diff(np.append(first, len(starts))), gram[chosen[first]], row[first]


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of runs: their start and the run each belongs to."""
    run = np.repeat(np.arange(len(first)), count)
    return first[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count), run


def _later(codes: np.ndarray) -> np.ndarray:
    """Marks the items that equal an earlier one."""
    order = np.argsort(codes, kind="stable")
    marks = np.zeros(len(codes), bool)
    marks[order[1:][codes[order][1:] == codes[order][:-1]]] = True
    return marks


def _intervals(starts: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge windows at consecutive starts of one group: index of the first, start, end."""
    if not len(starts):
        return starts, starts, starts
    first = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(group) != 0)]))
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    return first, starts[first], starts[last] + length


def _ordered(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A block's documents in corpus order, their ids, and their bytes end to end."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = table["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy()
    return table, ids, *text_bytes(table["text"])


# Rows between the passes. With bytes: a run of windows to group by them. Without: bytes lo to hi of
# a document that are known to repeat. A document is named by its block and its place in there.
BETWEEN = "digit long, doc_id long, block int, row int, lo long, hi long, bytes binary"


def _between(**columns) -> pa.Table:
    kinds = {"digit": pa.int64(), "doc_id": pa.int64(), "block": pa.int32(), "row": pa.int32(),
             "lo": pa.int64(), "hi": pa.int64(), "bytes": pa.binary()}
    return pa.table({c: pa.array(columns[c], kind) for c, kind in kinds.items()})


def cut_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same one; passages never
    cross documents and may overlap, and repeats are judged on the input. Returns one row per
    document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the
    remaining bytes). Null texts are empty. Ids are integers; rows without one come last, and rows
    that share one are ordered by text. ``length`` lies between 64 and 159.
    """
    dealt, n_blocks = blocks(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
                             F.col("doc_id"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def first_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                raw, at = text_bytes(part["text"])
                _, _, digit, row = digits(raw, at, grams(raw), length)
                block = part["block"].to_numpy()[row]
                order = np.lexsort((digit, block))
                digit, block = digit[order], block[order]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(block) != 0) | (digit[1:] != digit[:-1])])) \
                    if len(digit) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digit[new].view(np.int64)), pa.array(block[new], pa.int32()),
                     pa.array(np.diff(np.append(new, len(digit))), pa.int32())], ["digit", "block", "n"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tell every block which of its digits occur more than once, and how often."""
        held = [[batch[c].to_numpy() for c in ("digit", "block", "n")] for batch in batches]
        if held:
            digit, block, count = (np.concatenate(x) for x in zip(*held))
            _, which = np.unique(digit, return_inverse=True)
            total = np.bincount(which, count)[which].astype(np.int64)
            some = total > 1
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (digit, block, total)], ["digit", "block", "total"])

    shared = dealt.mapInArrow(first_digits, "digit long, block int, n int").repartition(n, "digit").mapInArrow(
        repeated, "digit long, block int, total long")

    def open_runs(table: pa.Table, known: pa.Table) -> pa.Table:
        """A block's runs with a repeated digit. Windows that repeat within the block are settled."""
        table, ids, raw, at = _ordered(table)
        if not len(known) or not len(table):
            return _between(digit=[], doc_id=[], block=[], row=[], lo=[], hi=[], bytes=[])
        block, gram = table["block"][0].as_py(), grams(raw)
        first, count, digit, row = digits(raw, at, gram, length)
        told, where = np.unique(known["digit"].to_numpy().view(np.uint64), return_index=True)
        total = known["total"].to_numpy()[where]
        slot = np.minimum(np.searchsorted(told, digit), len(told) - 1)
        open_ = told[slot] == digit
        first, count, digit, row, total = first[open_], count[open_], digit[open_], row[open_], total[slot[open_]]
        start, run = _spread(first, count)
        code = window_codes(gram, start, length)
        again = _later(code)
        at_first, lo, hi = _intervals(start[again], row[run[again]], length)
        settled_row = row[run[again]][at_first] if len(lo) else lo
        # What is left of each run, from its first to its last window that is new to the block.
        fresh, owner = start[~again], run[~again]
        split = total[owner] > SPLIT_ABOVE
        edge = np.flatnonzero(np.concatenate([[True], np.diff(owner[~split]) != 0])) if (~split).any() else np.zeros(0, np.int64)
        end = np.concatenate([edge[1:], [(~split).sum()]])[:len(edge)] - 1
        begin = np.concatenate([fresh[~split][edge], fresh[split]])
        stop = np.concatenate([fresh[~split][end], fresh[split]]) + length
        digit = np.concatenate([digit[owner[~split][edge]], code[~again][split]])
        open_row = np.concatenate([row[owner[~split][edge]], row[owner[split]]])
        data = raw.tobytes()
        rows = np.concatenate([open_row, settled_row]).astype(np.int64)
        return _between(
            digit=np.concatenate([digit, mix64(settled_row.astype(np.uint64))]).view(np.int64), doc_id=ids[rows],
            block=np.full(len(rows), block), row=rows, lo=np.concatenate([begin, lo]) - at[rows],
            hi=np.concatenate([stop, hi]) - at[rows],
            bytes=[data[a:b] for a, b in zip(begin.tolist(), stop.tolist())] + [None] * len(lo))

    runs = dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(open_runs, BETWEEN)

    def last_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group the open windows by a hash of all their bytes; all but the earliest of a group repeat."""
        held = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if held is None:
            return
        names = ["block", "row", "lo", "hi"]
        settled = held.filter(held["bytes"].is_null()).select(names)
        yield from settled.to_batches()
        held = held.filter(held["bytes"].is_valid())
        turn = mix64(held["digit"].to_numpy().view(np.uint64))
        n_turns = int((held["hi"].to_numpy() - held["lo"].to_numpy() - length + 1).sum() // SORTED_TOGETHER + 1)
        for k in range(n_turns):
            part = held.filter(pa.array(turn % np.uint64(n_turns) == k)).sort_by(
                [(c, "ascending") for c in ("doc_id", "block", "row", "lo")])
            if not len(part):
                continue
            lo = part["lo"].to_numpy()
            count = part["hi"].to_numpy() - lo - length + 1
            data = np.frombuffer(b"".join(part["bytes"].to_pylist()), np.uint8)
            start, run = _spread(np.cumsum(count + length - 1) - (count + length - 1), count)
            code = window_codes(grams(data), start, length)
            again = _later(mix64(code + part["digit"].to_numpy().view(np.uint64)[run] * GOLDEN))
            offset = lo - (np.cumsum(count + length - 1) - (count + length - 1))
            start, run = start[again], run[again]
            first, a, b = _intervals(start, run, length)
            owner = run[first] if len(first) else first
            yield pa.RecordBatch.from_arrays(
                [pa.array(part["block"].to_numpy()[owner]), pa.array(part["row"].to_numpy()[owner]),
                 pa.array(a + offset[owner]), pa.array(b + offset[owner])], names)

    removed = runs.repartition(n, "digit").mapInArrow(last_pass, "block int, row int, lo long, hi long")

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        table, _, raw, at = _ordered(table)
        cover = np.zeros(len(raw) + 1, np.int64)
        base = at[spans["row"].to_numpy()]
        np.add.at(cover, base + spans["lo"].to_numpy(), 1)
        np.add.at(cover, base + spans["hi"].to_numpy(), -1)
        gone = np.cumsum(cover[:-1]) > 0
        sums = np.concatenate([[0], np.cumsum(gone)])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        borders = at[:-1][at[:-1] < len(raw)]
        begins[borders] = gone[borders]
        spans_before = np.concatenate([[0], np.cumsum(begins)])
        kept = [raw[a:b][~gone[a:b]].tobytes() for a, b in zip(at[:-1], at[1:])]
        return pa.table({
            "doc_id": table["doc_id"], "n_bytes": pa.array(np.diff(at)), "n_removed": pa.array(np.diff(sums[at])),
            "n_spans": pa.array(np.diff(spans_before[at])),
            "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            "kept": pa.array(kept, pa.binary())})

    return dealt.groupBy("block").cogroup(removed.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
