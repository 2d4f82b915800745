"""Chat formatting: conversations as one token sequence each, with a mask for the loss.

A conversation is rendered whole, encoded once with character offsets, and the spans of the
assistant's texts are matched with the tokens' spans by binary search. Control strings are special
tokens, so no token reaches across the border of a text, and texts that contain them are escaped.
"""

from __future__ import annotations

import functools
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TURN = re.compile(r"<\|start\|>(.*?)<\|message\|>(.*?)<\|end\|>", re.S)
# Every control string begins with "<|". In texts, one more backslash goes between the two.
OPENS, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` restores it exactly."""
    return OPENS.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]], trained_role: str) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as text, and the spans of the texts to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + MESSAGE, escape(text)
        if role == trained_role and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


@functools.lru_cache(maxsize=1)
def _with_controls(tokenizer: str) -> Tokenizer:
    """The tokenizer with the control strings, which a worker process keeps from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    loaded = Tokenizer.from_str(tokenizer)
    loaded.add_special_tokens([START, MESSAGE, END])
    return loaded


def mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Marks the tokens whose characters meet a span. Both lists are in ascending order."""
    marked = np.zeros(len(offsets), bool)
    for first, last in spans:
        a = bisect_right(offsets, first, key=lambda token: token[1])
        marked[a:bisect_left(offsets, last, key=lambda token: token[0])] = True
    return marked


def _rows(lists: pa.ListArray) -> list[np.ndarray]:
    """The rows of a list column as arrays."""
    at, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in zip(at[:-1], at[1:])]


def format_conversations(messages: DataFrame, tokenizer: str, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted (text), ids and loss_mask (one per id).

    ``messages`` has conv_id, turn, role and text; turns are ordered by turn, then role and text.
    Null roles and texts count as empty, repeated rows are turns of their own, and rows without
    conv_id form one conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _with_controls(tokenizer)
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                made = [render([(t["role"], t["text"]) for t in turns], trained_role) for turns in part["turns"].to_pylist()]
                encoded = encoder.encode_batch([text for text, _ in made], add_special_tokens=False)
                yield pa.RecordBatch.from_arrays(
                    [part["conv_id"], pa.array([text for text, _ in made], pa.string()),
                     pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                     pa.array([mask(e.offsets, spans) for e, (_, spans) in zip(encoded, made)], pa.list_(pa.bool_()))],
                    ["conv_id", "formatted", "ids", "loss_mask"])

    kind = messages.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"conv_id {kind}, formatted string, ids array<int>, loss_mask array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Decode formatted conversations from ids and mask alone.

    Returns conv_id, turns (role and text, unescaped), loss_text (all text under the mask,
    unescaped) and formatted_chars.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _with_controls(tokenizer)
        for batch in batches:
            turns, learned, size = [], [], []
            for row, marks in zip(_rows(batch["ids"]), _rows(batch["loss_mask"])):
                ids = row.tolist()
                text = decoder.decode(ids, skip_special_tokens=False)
                turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)])
                edges = np.flatnonzero(np.diff(marks, prepend=False, append=False)).reshape(-1, 2)
                learned.append("".join(unescape(decoder.decode(ids[a:b], skip_special_tokens=False)) for a, b in edges))
                size.append(len(text))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(turns, kind), pa.array(learned, pa.string()),
                                              pa.array(size, pa.int64())], ["conv_id", "turns", "loss_text", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "ids", "loss_mask").mapInArrow(
        run, f"conv_id {kind}, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")
