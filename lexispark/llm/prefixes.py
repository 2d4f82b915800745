"""A prefix trie of conversations: which openings they share, and how many tokens sharing saves.

Every turn has an id of fixed width, so a conversation is a key of turn ids and equal openings are
equal beginnings of keys. Keys are sorted over the cluster and cut into blocks; each block becomes
an adaptive radix tree, whose inner nodes change their layout as they grow and whose chains of
single children are one compressed path. Nodes of the trie stand at the byte depths where a turn
ends. A trie node that reaches over the border of a block is added up from its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexispark.llm.common import stored
from lexispark.operators.skew import broadcast_if_small

# Bytes of a turn's id: the first half of the SHA-256 digest of role and text.
WIDTH = 16
# Bytes of keys in one radix tree.
BYTES_TOGETHER = 8 << 20
# Conversation ids joined into one piece of text before hashing.
IDS_TOGETHER = 50_000


class Node:
    """A node of an adaptive radix tree; ``path`` holds the bytes from its parent to itself.

    Up to 16 children stand beside their sorted labels. Up to 48 are found through a table from
    label to place. Beyond, every label has a slot of its own and ``labels`` is None.
    """

    __slots__ = ("path", "entry", "labels", "kids")

    def __init__(self, path: bytes, entry: int | None = None):
        self.path, self.entry, self.labels, self.kids = path, entry, bytearray(), []

    def find(self, label: int) -> Node | None:
        if self.labels is None:
            return self.kids[label]
        place = self.labels[label] - 1 if len(self.labels) == 256 else self.labels.find(label)
        return self.kids[place] if place >= 0 else None

    def put(self, label: int, kid: Node) -> None:
        """Add ``kid`` or let it take the place of the child with its label."""
        if self.labels is None:
            self.kids[label] = kid
        elif len(self.labels) == 256:
            if self.labels[label]:
                self.kids[self.labels[label] - 1] = kid
            elif len(self.kids) < 48:
                self.kids.append(kid)
                self.labels[label] = len(self.kids)
            else:
                self.kids = [self.kids[place - 1] if place else None for place in self.labels]
                self.labels = None
                self.kids[label] = kid
        elif (place := self.labels.find(label)) >= 0:
            self.kids[place] = kid
        elif len(self.kids) < 16:
            place = sum(other < label for other in self.labels)
            self.labels.insert(place, label)
            self.kids.insert(place, kid)
        else:
            table = bytearray(256)
            for place, other in enumerate(self.labels):
                table[other] = place + 1
            self.labels = table
            self.put(label, kid)

    def children(self) -> list[Node]:
        return [kid for kid in self.kids if kid is not None]


def insert(root: Node, key: bytes, entry: int) -> None:
    """Add ``key`` to the tree; a path that it leaves midway is split there."""
    node, at = root, 0
    while at < len(key):
        kid = node.find(key[at])
        if kid is None:
            node.put(key[at], Node(key[at:], entry))
            return
        if not key.startswith(kid.path, at):
            shared = len(commonprefix([kid.path, key[at:at + len(kid.path)]]))
            upper = Node(kid.path[:shared])
            kid.path = kid.path[shared:]
            upper.put(kid.path[0], kid)
            node.put(key[at], upper)
            kid = upper
        node, at = kid, at + len(kid.path)
    node.entry = entry


def prefix_ids(key: bytes) -> list[bytes]:
    """A digest of every beginning of ``key`` that ends with a turn, the empty one first."""
    digest, ids = hashlib.sha256(), [b""]
    for at in range(0, len(key), WIDTH):
        digest.update(key[at:at + WIDTH])
        ids.append(digest.digest()[:WIDTH])
    return ids


FIELDS = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])


def trie_nodes(before: bytes | None, block: list[dict]) -> pa.RecordBatch:
    """The trie nodes of a block of sorted keys.

    ``before`` is the last key in front of the block. What it shares with the block was counted
    there as a new node, so here it is not new, and the sums over all blocks are right. Nodes that
    other blocks may hold too carry an id in ``node``, and their children name it in ``parent``.
    """
    root = Node(b"")
    if before is not None:
        insert(root, before, -1)
    for i, entry in enumerate(block):
        insert(root, entry["key"], i)
    order = [(root, -1, 0)]
    for at, (node, start, _) in enumerate(order):
        order += [(kid, max(start, 0) + len(node.path), at) for kid in node.children()]
    ids, earlier_ids = prefix_ids(block[-1]["key"]), prefix_ids(before or b"")
    rows: list[list] = []
    known: list[bool] = []
    # Of each tree node: conversations, smallest id, leaves, saved bytes, topmost trie nodes, whether
    # the key before passes, whether the last key passes, and any entry below.
    sums = [[0, None, 0, 0, [], False, False, None] for _ in order]
    for at in reversed(range(len(order))):
        node, start, up = order[at]
        n, first, leaves, saved, tops, seen, last, some = sums[at]
        end, ends = max(start, 0) + len(node.path), None
        if node.entry == -1:
            seen = True
            leaves -= bool(node.kids)  # was a leaf until this block went on from it
        elif node.entry is not None:
            entry = block[node.entry]
            n += entry["n"]
            first = entry["conv_id"] if first is None else min(first, entry["conv_id"])
            leaves += not node.kids
            last, some, ends = last or node.entry == len(block) - 1, node.entry, entry["ends"]
        for depth in range(end // WIDTH, start // WIDTH, -1) if n else ():
            size = block[some]["sizes"][depth - 1] if depth else 0
            saved += n * size - (0 if seen else size)
            shared = ids[depth] if last else earlier_ids[depth] if seen else None
            for top in tops:
                rows[top][1], rows[top][4] = shared, first if shared is None else None
            rows.append([shared, None, depth, first, None, n, sum(not known[top] for top in tops), leaves, saved,
                         ends if depth * WIDTH == end else None])
            known.append(seen)
            tops = [len(rows) - 1]
        if at:
            total = sums[up]
            total[0] += n
            total[1] = first if total[1] is None else total[1] if first is None else min(total[1], first)
            total[2] += leaves
            total[3] += saved
            total[4] += tops
            total[5], total[6], total[7] = total[5] or seen, total[6] or last, total[7] if some is None else some
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FIELDS)], schema=FIELDS)


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold sorted conversations with equal keys: their number, smallest id and joined ids."""
    key, sizes, ids = None, None, []
    out: list[tuple] = []

    def fold() -> None:
        if ids:
            out.append((key, sizes, ids[0], len(ids), ",".join(map(str, ids))))

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * 5
        types = [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["key", "sizes", "conv_id", "n", "ids"])

    for batch in batches:
        for next_key, next_sizes, conv_id in zip(*(batch[c].to_pylist() for c in ("key", "sizes", "conv_id"))):
            if next_key != key or len(ids) == IDS_TOGETHER:
                fold()
                key, sizes, ids = next_key, next_sizes, []
            ids.append(conv_id)
        yield flush()
        out.clear()
    fold()
    yield flush()


def _different_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key from its sorted pieces, with the digest of all its ids; ``part`` is the task."""
    part, now, digest = TaskContext.get().partitionId(), None, None
    out: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * 6
        types = [pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["part", "key", "sizes", "conv_id", "n", "ends"])

    for batch in batches:
        for row in batch.to_pylist():
            if now is not None and row["key"] == now["key"]:
                now["n"] += row["n"]
                digest.update(b"," + row["ids"].encode())
                continue
            if now is not None:
                out.append((part, now["key"], now["sizes"], now["conv_id"], now["n"], digest.hexdigest()))
            now, digest = row, hashlib.sha256(row["ids"].encode())
        yield flush()
        out.clear()
    if now is not None:
        out.append((part, now["key"], now["sizes"], now["conv_id"], now["n"], digest.hexdigest()))
    yield flush()


def _build_tries(batches: Iterator[pa.RecordBatch], keys_together: int) -> Iterator[pa.RecordBatch]:
    """Cut the sorted keys of each part into blocks and give the trie nodes of each."""
    before, part, block, size = None, None, [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if block and (row["part"] != part or len(block) == keys_together or size > BYTES_TOGETHER):
                yield trie_nodes(before, block)
                before, block, size = block[-1]["key"], [], 0
            if row["part"] != part:
                before, part = None, row["part"]
            if row["n"] == 0:
                before = row["key"]
            else:
                block.append(row)
                size += len(row["key"])
    if block:
        yield trie_nodes(before, block)


def conversation_prefixes(messages: DataFrame, conversations: DataFrame | None = None,
                          keys_together: int = 20_000) -> DataFrame:
    """One row per different opening of the conversations, from the empty one to whole conversations.

    ``messages`` has conv_id (an integer), turn, role and text. Turns are taken in order, null
    first; a null role or text counts as empty. ``conversations`` may list further conv_ids, whose
    conversations have no turns. Messages without a conv_id are left out, and repeated rows are
    turns of their own. Other columns are ignored, and without conversations there are no rows.
    At most ``keys_together`` different conversations are held in one radix tree.

    Returns, per opening of ``depth`` turns: conv_id (the smallest one that begins so),
    parent_conv_id (that of the opening without its last turn), n_convs, n_children (openings with
    one turn more), n_leaves (whole conversations below that none continues), saved_tokens (bytes
    of text that are stored once instead of once per conversation, from this node down) and
    ends_sha256 (digest of the ids, joined by commas, of the conversations that end here).
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = messages.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * WIDTH).alias("id"),
                 F.octet_length(text).alias("size")).alias("t"))
    if conversations is not None:
        turns = turns.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    # collect_list leaves nulls out, so a conversation without turns has an empty key.
    keys = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.id", "")).alias("key"), F.col("t.size").alias("sizes"))
    pieces = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        _join_ids, "key binary, sizes array<int>, conv_id long, n long, ids string")
    different = stored(pieces.repartitionByRange("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        _different_keys, "part int, key binary, sizes array<int>, conv_id long, n long, ends string"), "conversation-keys")
    # One row per part: the last key of the part in front of it.
    before = different.groupBy("part").agg(F.max("key").alias("key")).select(
        "part", F.lag("key").over(Window.orderBy("part")).alias("key"), F.lit(0).cast("long").alias("n")).where("key IS NOT NULL")
    schema = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'string' if f.type == pa.string() else 'long'}"
                       for f in FIELDS)
    nodes = stored(different.unionByName(before, allowMissingColumns=True).repartition("part").sortWithinPartitions(
        "part", "key", "n").mapInArrow(lambda batches: _build_tries(batches, keys_together), schema), "trie-parts")

    merged = stored(nodes.where("node IS NOT NULL").groupBy("node", "depth").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256")), "trie-borders")
    parents = broadcast_if_small(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    whole = nodes.where("node IS NULL").unionByName(merged, allowMissingColumns=True)
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
