"""Language-model scores from a probabilistic suffix tree over words.

The model predicts the next word from the longest suffix of the preceding text that is a state of
the tree. A context becomes a state when it occurs often enough and its own next-word distribution
predicts left-out words better than that of its suffix. All thresholds are fixed counts, so the tree
grows with the corpus. It is never gathered in one place: documents are dealt over blocks, and each
block is told the corpus counts of the word sequences that it holds itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.llm.common import STEP, blocks_by_size, bucket_table, bucketed, in_words, mix64, runs, text_bytes

# Words with fewer training occurrences are predicted through the class of their ending.
MIN_WORD = 8
CLASSES = 256
# Training occurrences from which on a context can be a state.
MIN_CONTEXT = 16
# Longest context in words.
DEPTH = 3
# How many observations the suffix's distribution counts for in that of a state.
PRIOR = 16.0
# The token that ends every text.
END = np.uint64(0x5BF0363546290F00)


def tokens(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by END, and where texts start.

    A to Z are lower-cased. The low bits of a hash are the class of the word's last three bytes.
    """
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    starts, ends, word, row = runs(raw, at, in_words(raw))
    tail = np.zeros(len(word), np.uint64)
    for back in (1, 2, 3):
        tail = tail * np.uint64(256) + np.where(ends - back >= starts, raw[np.maximum(ends - back, 0)], 0).astype(np.uint64)
    low = np.uint64(CLASSES - 1)
    size = np.bincount(row, minlength=len(at) - 1) + 1 if len(row) else np.ones(len(at) - 1, np.int64)
    first = np.concatenate([[0], np.cumsum(size)])
    out = np.full(first[-1], END, np.uint64)
    out[np.arange(len(word)) + row] = (word & ~low) | (mix64(tail) & low)
    return out, first


# Sums travel in bulk: one row holds all items of one block that belong to one part of all hashes.
ITEMS = "part int, block int, item array<long>, n array<float>"
# The answer to such a row: the corpus sum of each of its items, in their order. The items are not
# sent back or stored, as the block finds them again in its texts.
SUMS = "part int, block int, length int, n array<double>"


def distinct(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes in ascending order, and the place of every code among them.

    The same as np.unique, but faster. Where codes repeat much, they are looked up in a hash table.
    Else plain numbers are sorted instead of places: the low bits of each code make room for its
    place. Codes that differ in those bits alone are rare among hashes, and left to np.unique.
    """
    if not len(code):
        return code, np.zeros(0, np.int64)
    some = code[::len(code) // 4096 + 1]
    if 4 * len(np.unique(some)) < 3 * len(some):
        table = pa.array(code).dictionary_encode()
        item, at = np.unique(table.dictionary.to_numpy(), return_inverse=True)
        return item, at[table.indices.to_numpy()]
    low = np.uint64((1 << len(code).bit_length()) - 1)
    key = np.sort((code & ~low) | np.arange(len(code), dtype=np.uint64))
    order = (key & low).astype(np.int64)
    ascending = code[order]
    new = np.concatenate([[True], ascending[1:] != ascending[:-1]])
    if (new[1:] & ((key[1:] ^ key[:-1]) <= low)).any():
        return np.unique(code, return_inverse=True)
    which = np.empty(len(code), np.int64)
    which[order] = np.cumsum(new) - 1
    return ascending[new], which


def pack(code: np.ndarray, n: np.ndarray, parts: int, block: int) -> pa.Table:
    """The sum of ``n`` over each different code of a block. A part is a range of codes."""
    item, which = distinct(code)
    part = ((item >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    first = np.flatnonzero(np.concatenate([[True], np.diff(part) != 0])) if len(item) else np.zeros(0, np.int64)
    ends = pa.array(np.append(first, len(item)), pa.int32())
    return pa.table({"part": part[first], "block": np.full(len(first), block, np.int32),
                     "item": pa.ListArray.from_arrays(ends, pa.array(item.view(np.int64))),
                     "n": pa.ListArray.from_arrays(ends, pa.array(np.bincount(which, n, len(item)).astype(np.float32)))})


# In place of a sequence's length: which contexts are states, and the totals of a part's words. These are
# the number of different words in training, that of all words, and for each class that of its rare words.
STATES, TOTALS = 0, -1


def told_sums(items: DataFrame, length: int) -> DataFrame:
    """Corpus sums of ``items`` for the blocks that hold them.

    ``length`` is the number of words of each item; for single words, TOTALS are added. For STATES, the
    blocks are told 1 for a positive sum, else 0. An item has at most one entry a block, so none is hot.
    """
    def add_up(table: pa.Table) -> pa.Table:
        item, n = (table[c].combine_chunks() for c in ("item", "n"))
        code, count = item.flatten().to_numpy().view(np.uint64), n.flatten().to_numpy()
        # Codes of one part share their high bits.
        _, which = distinct(mix64(code))
        total = np.bincount(which, count)
        each = (total > 0 if length == STATES else total)[which].astype(float)
        ends = np.concatenate([[0], np.cumsum(item.value_lengths().to_numpy())])
        told = pa.table({"part": table["part"], "block": table["block"], "length": np.full(len(table), length, np.int32),
                         "n": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(each))})
        if length != 1:
            return told
        group = (code & np.uint64(CLASSES - 1)).astype(np.int64)
        rare = np.bincount(group, np.where(each < MIN_WORD, count, 0), CLASSES)
        totals = pa.array([[(total > 0).sum(), total.sum(), *rare]], pa.list_(pa.float64()))
        return pa.concat_tables([told, pa.table({"part": table["part"][:1], "block": table["block"][:1],
                                                 "length": np.full(1, TOTALS, np.int32), "n": totals})])

    return items.groupBy("part").applyInArrow(add_up, SUMS).repartition("block")


@dataclass
class Level:
    """Sequences of one length whose context, all but the last symbol, is frequent."""

    at: np.ndarray  # the token that ends each sequence
    context: np.ndarray  # hash of the context
    before: np.ndarray  # training occurrences of the context
    code: np.ndarray  # hash of the sequence


class Block:
    """The symbols of a block's texts. A text starts after an END; one stands before the first text.

    A frequent word is its own symbol; a rare one has its class, which was seen ``classes`` times.
    """

    def __init__(self, table: pa.Table, told: pa.Table, classes: np.ndarray):
        self.number, self.told = table["block"][0].as_py(), told
        lists = table["words"].combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        word, which = distinct(lists.flatten().to_numpy().view(np.uint64))
        count, group = self.answers(1), word & np.uint64(CLASSES - 1)
        which = np.concatenate([which[-1:], which])
        self.symbol = np.where(count >= MIN_WORD, word, group)[which]
        self.seen = np.where(count >= MIN_WORD, count, classes[group.astype(np.int64)])[which]
        self.word_count = count[which]
        self.learn = np.concatenate([[False], np.repeat(table["learned"].to_numpy(), size)])
        self.first = np.cumsum(size) - size + 1
        self.place = np.arange(len(self.symbol)) - np.repeat(np.append(0, self.first), np.append(1, size))

    def answers(self, length: int) -> np.ndarray:
        """The corpus sums of the block's different items of ``length``, in the order of their codes."""
        told = self.told.filter(pa.compute.equal(self.told["length"], length))
        return told.sort_by("part")["n"].combine_chunks().flatten().to_numpy()

    def sums(self, code: np.ndarray, length: int) -> np.ndarray:
        """The corpus sum of every code."""
        return self.answers(length)[distinct(code)[1]]

    def shortest(self) -> Level:
        none = np.zeros(0, np.uint64)
        return Level(np.arange(len(self.symbol)), none, none, mix64(self.symbol))

    def longer(self, level: Level, n: np.ndarray, length: int) -> Level:
        """The sequences of ``length`` symbols that go on where those of ``level``, seen ``n`` times, end."""
        at = level.at + 1
        often = (n >= MIN_CONTEXT) & (at < len(self.symbol))
        often[often] = self.place[at[often]] >= length - 2
        at, context = at[often], level.code[often]
        return Level(at, context, n[often], mix64(context * STEP + self.symbol[at]))


def _hash_words(table: pa.Table) -> pa.Table:
    word, first = tokens(*text_bytes(table["text"]))
    words = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(word.view(np.int64)))
    return table.select(["block", "doc_id", "learned"]).append_column("words", words)


def _count_words(parts: int):
    """Counts every different word of a block in its training texts."""
    def run(table: pa.Table) -> pa.Table:
        words = table["words"].combine_chunks()
        learn = np.repeat(table["learned"].to_numpy(), words.value_lengths().to_numpy())
        return pack(words.flatten().to_numpy().view(np.uint64), learn, parts, table["block"][0].as_py())
    return run


def _count(length: int, parts: int, classes: np.ndarray):
    """Counts the sequences of ``length`` symbols in a block's training texts."""
    def run(table: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(table, told, classes)
        level = block.longer(block.shortest(), block.seen, 2)
        for longer in range(3, length + 1):
            level = block.longer(level, block.sums(level.code, longer - 1), longer)
        return pack(level.code, block.learn[level.at], parts, block.number)
    return run


def _gains(total: int, parts: int, classes: np.ndarray):
    """How much better each context predicts a block's training words than its suffix does, in nats.
    Every word is left out of the counts that predict it."""
    def run(table: pa.Table, told: pa.Table) -> pa.Table:
        block, contexts, gains = Block(table, told, classes), [], []
        level, n = block.shortest(), block.seen
        p = np.maximum(n, 1) / total
        for length in range(2, DEPTH + 2):
            level = block.longer(level, n, length)
            n, learn = block.sums(level.code, length), block.learn[level.at]
            better = (np.maximum(n - 1, 0) + PRIOR * p[level.at]) / (level.before - 1 + PRIOR)
            contexts.append(level.context)
            gains.append(np.where(learn, np.log(better / p[level.at]), 0))
            p[level.at] = better
        return pack(np.concatenate(contexts), np.concatenate(gains), parts, block.number)
    return run


def _score(total: int, vocabulary: int, classes: np.ndarray):
    """Scores each text without context, and adds what the states of the tree know better."""
    def run(table: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(table, told, classes)
        level, n = block.shortest(), block.seen
        root = np.maximum(n, 1) / max(total, 1)
        p, found = root.copy(), []
        for length in range(2, DEPTH + 2):
            level = block.longer(level, n, length)
            n = block.sums(level.code, length)
            found.append((level, n))
        state = block.sums(np.concatenate([level.context for level, _ in found]), STATES) > 0
        for level, n in found:
            here, state = state[:len(n)], state[len(n):]
            at = level.at[here]
            p[at] = (n[here] + PRIOR * p[at]) / (level.before[here] + PRIOR)
        known = block.word_count > 0
        add = lambda x: np.add.reduceat(x, block.first)
        base = add(np.log10((block.word_count + 1) / (total + vocabulary + 1)))
        return pa.table({
            "doc_id": table["doc_id"], "learned": table["learned"], "n_tokens": add(np.ones(len(known), np.int64)),
            "n_known": add(known.astype(np.int64)), "base_score": base,
            "score": base + add(np.where(known, np.log10(p / root), 0))})
    return run


def score_language(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows where ``learn`` holds.

    Returns doc_id, learned, n_tokens (words and one end), n_known (tokens that occur in training),
    train_tokens, base_score (each token by its training count plus one, without context) and score
    (by the suffix tree). Words that training lacks share the probability of one unseen token, as
    in base_score. Null and empty texts have the end alone; a null ``learn`` means no; repeated rows
    count each. Without training rows both scores are 0.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(text_col).alias("text"))
    dealt, parts = blocks_by_size(rows, F.col("doc_id"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    texts = bucketed(dealt.groupBy("block").applyInArrow(
        _hash_words, f"block int, doc_id {kind}, learned boolean, words array<long>"), "block", "word-hashes").groupBy("block")

    # All sums are kept in one table by block, so no later step shuffles them again.
    with bucket_table(docs.sparkSession, "block", "corpus-sums") as add:
        told = add(told_sums(texts.applyInArrow(_count_words(parts), ITEMS), 1))
        totals = (told.where(F.col("length") == TOTALS).select(F.posexplode("n"))
                  .groupBy("pos").agg(F.sum("col")).orderBy("pos").collect())
        vocabulary, total, *rare = (int(n) for _, n in totals or [(0, 0)] * (CLASSES + 2))
        classes = np.array(rare, float)
        for length in range(2, DEPTH + 2):
            counted = texts.cogroup(told.groupBy("block")).applyInArrow(_count(length, parts, classes), ITEMS)
            told = add(told_sums(counted, length))
        gains = texts.cogroup(told.groupBy("block")).applyInArrow(_gains(max(total, 1), parts, classes), ITEMS)
        told = add(told_sums(gains, STATES))
    return texts.cogroup(told.groupBy("block")).applyInArrow(
        _score(total, vocabulary, classes),
        f"doc_id {kind}, learned boolean, n_tokens long, n_known long, base_score double, score double"
    ).withColumn("train_tokens", F.lit(total).cast("long"))
