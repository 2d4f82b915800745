"""Near-duplicate texts by a chosen-path join on word shingles.

Texts are similar when the Jaccard similarity of their sets of five-word shingles reaches the
threshold. Every set is split recursively: at each node of a path, shared randomness picks about
1/threshold of its shingles, and each pick leads to a child node. Similar sets keep meeting at
nodes, others part ways, so only sets that reach the same leaf are compared. Runs repeat until a
pair at the threshold meets with the wanted probability. Sets that meet are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.common import attach, free_name, in_words, mix64, pieces, runs, stored, text_bytes, windows

SHINGLE = 5
# Sets compared by one call; larger groups are cut into pairs of such blocks.
COMPARED_TOGETHER = 1024
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different shingle hashes of every row, sorted by row and hash, and where each row starts.

    A text of fewer than SHINGLE words has one shingle of all its words, one without words none.
    """
    n = len(at) - 1
    _, _, word, row = runs(raw, at, in_words(raw))
    size = np.bincount(row, minlength=n) if len(row) else np.zeros(n, np.int64)
    many, first = windows(word, row, SHINGLE)
    begin = np.cumsum(size) - size
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    few = np.array([mix64(np.array([hash_words(word[begin[r]:begin[r] + size[r]])], np.uint64))[0] for r in short], np.uint64)
    hashes, rows = np.concatenate([many, few]), np.concatenate([row[first], short]).astype(np.int64)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(n + 1))


def hash_words(word: np.ndarray) -> int:
    h = len(word)
    for w in word.tolist():
        h = (h * 0xD6E8FEB86659FD93 + w) % (1 << 64)
    return h


def path_depth(n_sets: int) -> int:
    """Levels of a path: one more for every tenfold number of sets, so leaves stay small."""
    return max(3, math.ceil(math.log10(max(n_sets, 1))) - 1)


def runs_needed(depth: int, recall: float) -> int:
    """Runs after which two sets at the threshold have met with probability ``recall``.

    Their common nodes form a branching process with one child on average: it lives on to the
    next level with probability 1 - exp(-p).
    """
    p = 1.0
    for _ in range(depth):
        p = 1 - math.exp(-p)
    return math.ceil(math.log(1 - recall) / math.log(1 - p))


def leaves(hashes: np.ndarray, at: np.ndarray, threshold: float, depth: int, n_runs: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaf ids that each row's set reaches, and their rows.

    A node picks the shingles whose hash lies in an arc that starts at a place drawn from the path
    so far; the arc is as long as 1/threshold shingles of the set take up on average and goes on at
    the lowest hash where it passes the highest. Hashes are sorted, so a pick is a binary search.
    """
    size = np.diff(at)
    rows = np.flatnonzero(size)
    bits, whole = np.uint64(40), np.uint64(1 << 40)
    keys = (np.repeat(np.arange(len(size)), size).astype(np.uint64) << bits) | (hashes >> np.uint64(24))
    arc = np.minimum((1 << 40) / (threshold * np.maximum(size, 1)), float((1 << 40) - 1)).astype(np.uint64)
    row = np.tile(rows, n_runs)
    path = np.repeat(mix64(np.arange(1, n_runs + 1, dtype=np.uint64) * GOLDEN), len(rows))
    for _ in range(depth):
        start = mix64(path + GOLDEN) >> np.uint64(24)
        stop, base = start + arc[row], row.astype(np.uint64) << bits
        lo, hi = np.searchsorted(keys, base + start), np.searchsorted(keys, base + np.minimum(stop, whole))
        over = np.flatnonzero(stop > whole)
        lo = np.concatenate([lo, np.searchsorted(keys, base[over])])
        hi = np.concatenate([hi, np.searchsorted(keys, base[over] + stop[over] - whole)])
        path, row = np.concatenate([path, path[over]]), np.concatenate([row, row[over]])
        picks = hi - lo
        total = np.cumsum(picks)
        pick = np.arange(total[-1] if len(total) else 0) - np.repeat(total - picks - lo, picks)
        path = mix64(np.repeat(path, picks) * np.uint64(3) + hashes[pick])
        row = np.repeat(row, picks)
    return path, row


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: node and root (the smallest node) of all nodes
    that have an edge to another node.

    Alternates two steps that hang every node's neighbours on its smallest neighbour, first the
    larger neighbours and then the smaller ones, until nothing changes. Every step is stored in
    the shared folder, and hubs are spread over salts.
    """
    edge = F.struct(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    now = stored(edges.where("a <> b").select(edge.alias("e")).select("e.*").distinct(), "edges")
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                now.select("lo", "lo").distinct())
        seen = state
        both = now.select(F.col("lo").alias("u"), F.col("hi").alias("v")).union(now.select("hi", "lo"))
        least = stored(both.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n")), "smallest")
        now = attach(now.withColumnRenamed("lo", "u"), least, "u", "n", "hi").select(
            "hi", F.least("u", "m").alias("lo")).distinct()
        now = stored(now, "edges")
        least = stored(now.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n")), "smallest")
        hung = attach(now, least, "hi", "n", "lo").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        now = stored(hung.union(least.select("hi", F.col("m").alias("lo"))).distinct(), "edges")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shingles in common of every set on the left with every one on the right."""
    every = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    values, column, count = np.unique(every, return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column][shared[column]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 2048
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        marks = np.zeros((len(left) + len(right), width), np.float32)
        marks[owner[a:b], column[a:b] - start] = 1
        common += marks[:len(left)] @ marks[len(left):].T
    return common


def smallest_reached(hit: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column of ``hit`` leads to over any number of hits.

    ``left`` and ``right`` are the ids of the rows and of the columns.
    """
    to_left, to_right, todo = left.copy(), right.copy(), hit.any(1)
    while todo.any():
        rows, columns = np.zeros(len(left), bool), np.zeros(len(right), bool)
        new = np.array([todo.argmax()])
        while len(new):
            rows[new] = True
            new = np.flatnonzero(hit[new].any(0) & ~columns)
            columns[new] = True
            new = np.flatnonzero(hit.T[new].any(0) & ~rows)
        to_left[rows] = to_right[columns] = min(left[rows].min(), right[columns].min())
        todo &= ~rows
    return to_left, to_right


def _compare(threshold: float):
    """Per cell (two blocks of one group): each set's similar documents, and a link to the smallest
    id that it is connected with inside the cell."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("root", "ascending"), ("i", "ascending"), ("j", "ascending"), ("id", "ascending")])
        root, i, j, own, ids, copies = (table[c].to_numpy() for c in ("root", "i", "j", "own", "id", "copies"))
        sets = table["shingles"].combine_chunks()
        values, at = sets.values.to_numpy(), sets.offsets.to_numpy()
        edges = np.flatnonzero((np.diff(root) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0)) + 1
        out_id, out_links, out_to = [], [], []
        for a, b in zip([0, *edges], [*edges, len(root)]):
            rows = np.arange(a, b)
            rows = rows[np.unique(ids[a:b], return_index=True)[1]]
            left, right = (rows[own[rows] == side[a]] for side in (i, j))
            if not len(left) or not len(right):
                continue
            size = at[1:] - at[:-1]
            common = overlaps([values[at[r]:at[r + 1]] for r in left], [values[at[r]:at[r + 1]] for r in right])
            similar = common >= threshold * (size[left][:, None] + size[right][None, :] - common) - 1e-3
            similar &= ids[left][:, None] != ids[right][None, :]
            to_left, to_right = smallest_reached(similar, ids[left], ids[right])
            sides = [(left, right, similar, to_left)] + ([(right, left, similar.T, to_right)] if i[a] != j[a] else [])
            for me, other, hit, to in sides:
                some = hit.any(1)
                out_id.append(ids[me][some])
                out_links.append((hit @ copies[other])[some])
                out_to.append(to[some])
        join = lambda x: np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64)
        return pa.table({"id": join(out_id), "links": join(out_links), "to": join(out_to)})
    return run


def similar_documents(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    n_links counts the other documents whose shingle sets have a Jaccard similarity of at least
    ``threshold``; class_id is the smallest id that such links lead to, over any number of steps.
    Each pair at the threshold is found with probability ``recall``, closer pairs more surely;
    equal sets always, and what is found is compared exactly. Documents without words link to
    nothing. Ids are integers; rows that repeat an id with its text count as documents each.
    """
    depth = path_depth(docs.count())
    n_runs = runs_needed(depth, recall)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                hashes, at = shingle_sets(*text_bytes(part["text"]))
                leaf, row = leaves(hashes, at, threshold, depth, n_runs)
                order = np.argsort(row, kind="stable")
                starts = np.searchsorted(row[order], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], set_keys(hashes, at),
                     pa.ListArray.from_arrays(pa.array(starts), pa.array(leaf[order].view(np.int64)))],
                    ["doc_id", "set_key", "leaves"])

    members = stored(rows.mapInArrow(split, "doc_id long, set_key binary, leaves array<long>"), "shingle-sets")
    # Documents with equal sets are one set from here on, named by the smallest id.
    sets = members.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("leaves").alias("leaves"))
    sets = stored(sets, "different-sets")
    at_leaf = sets.where("id IS NOT NULL").select("id", F.explode(F.array_distinct("leaves")).alias("leaf"))
    met = at_leaf.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("b")).where("n > 1")
    met = attach(at_leaf, stored(met, "shared-leaves"), "leaf", "n", "id").where("b IS NOT NULL")
    groups = stored(components(met.select(F.col("id").alias("a"), "b")), "candidate-groups")

    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.col("n") / COMPARED_TOGETHER).cast("int")
    candidates = attach(groups, stored(sizes, "group-sizes"), "root", "n", "node").select(
        "node", "root", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"))
    candidates = candidates.join(sets.select(F.col("id").alias("node"), "set_key", "copies"), "node")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                hashes, at = shingle_sets(*text_bytes(part["text"]))
                shingles = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64)))
                same = pa.compute.equal(set_keys(hashes, at), part["set_key"])
                columns = [part[c] for c in ("doc_id", "root", "blocks", "own", "copies")]
                yield pa.RecordBatch.from_arrays([*columns, shingles], ["id", "root", "blocks", "own", "copies", "shingles"]).filter(same)

    texts = rows.join(candidates, rows["doc_id"] == candidates["node"]).select(
        "doc_id", "root", "blocks", "own", "copies", "set_key", "text").mapInArrow(
        look_up, "id long, root long, blocks int, own int, copies long, shingles array<long>")
    # A set meets every block of its group, its own included: one cell for each pair of blocks.
    cells = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "root", "own", "copies", "shingles", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 8
    compared = cells.groupBy(F.pmod(F.xxhash64("root", "i", "j"), F.lit(n)).alias("cell")).applyInArrow(
        _compare(threshold), "id long, links long, to long")
    compared = stored(compared, "similar-sets")
    classes = components(compared.select(F.col("id").alias("a"), F.col("to").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    found = sets.select("set_key", "id", "copies").join(links, "id", "left").join(
        classes.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", "copies", F.coalesce("root", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return attach(members.select("doc_id", "set_key"), stored(found, "set-classes"), "set_key", "copies", "doc_id").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def set_keys(hashes: np.ndarray, at: np.ndarray) -> pa.Array:
    """A 128-bit digest of every row's set; null for an empty set."""
    size = np.diff(at)
    total = lambda x: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])[at])
    keys = np.stack([mix64(total(hashes) + size.astype(np.uint64)), mix64(total(mix64(hashes ^ GOLDEN)))], 1)
    flat = keys.tobytes()
    return pa.array([flat[16 * i:16 * i + 16] if s else None for i, s in enumerate(size)], pa.binary())


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of every class of similar documents; columns unchanged.

    The row with the smallest id stays, and one of them if several have it or none has an id. Ids
    may be missing or repeat, so rows are told apart by a key that is stored with them. Of repeated
    rows one stays. Rows without words, null texts included, all stay.
    """
    row = free_name(docs, "_row")
    keyed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    linked = similar_documents(keyed, id_col=row, text_col=text_col, **options).where("n_links > 0").select(
        F.col("doc_id").alias("row"), "class_id")
    ids = keyed.select(F.col(row).alias("row"), F.col(id_col).alias("id"))
    members = stored(linked.join(ids, "row"), "similar-rows")
    first = F.min(F.struct(F.isnull("id").alias("missing"), "id", "row"))
    winners = members.groupBy("class_id").agg(first.alias("first")).select("first.row")
    lost = members.join(winners, "row", "left_anti").select(F.col("row").alias(row))
    return keyed.join(lost, row, "left_anti").select(docs.columns)
